"""Evaluation metrics against hand counts and Spark's multiclass evaluator."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from quarry.operators import metrics as M

PAIRS = [("a", "a")] * 5 + [("a", "b")] * 2 + [("b", "b")] * 3 + [("b", "c")] + [("c", "a")] * 2


def test_confusion_and_per_class(spark):
    scored = spark.createDataFrame(PAIRS, "label string, predicted string")
    confusion = M.confusion_matrix(scored)
    assert sum(r["count"] for r in confusion.collect()) == len(PAIRS)
    per = {r["class"]: r for r in M.per_class_metrics(confusion).collect()}
    a = per["a"]
    assert (a["n_true"], a["n_pred"], a["tp"]) == (7, 7, 5)
    assert math.isclose(a["precision"], 5 / 7) and math.isclose(a["recall"], 5 / 7)
    assert math.isclose(a["fpr"], 2 / (13 - 7))
    c = per["c"]
    assert (c["tp"], c["precision"], c["recall"], c["f1"]) == (0, 0.0, 0.0, 0.0)


def test_weighted_metrics_match_evaluator(spark):
    scored = spark.createDataFrame(PAIRS, "label string, predicted string")
    summary = M.summary_metrics(M.confusion_matrix(scored)).first()
    codes = {"a": 0.0, "b": 1.0, "c": 2.0}
    mapping = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    numeric = scored.select(mapping[F.col("label")].alias("label"), mapping[F.col("predicted")].alias("prediction"))
    for ours, theirs in [
        ("accuracy", "accuracy"),
        ("weighted_precision", "weightedPrecision"),
        ("weighted_recall", "weightedRecall"),
        ("weighted_f1", "f1"),
        ("weighted_fpr", "weightedFalsePositiveRate"),
    ]:
        expected = MulticlassClassificationEvaluator(metricName=theirs).evaluate(numeric)
        assert math.isclose(summary[ours], expected, rel_tol=1e-9), ours


def test_metric_for_class_closed_form(spark):
    scored = spark.createDataFrame(PAIRS, "label string, predicted string")
    row = M.metric_for_class(scored, "a").first()
    r = 5 / 7
    assert math.isclose(row["accuracy"], r) and row["weighted_precision"] == 1.0
    assert math.isclose(row["weighted_f1"], 2 * r / (1 + r))
    empty = M.metric_for_class(scored, "zzz").first()
    assert tuple(empty) == (0.0, 0.0, 0.0, 0.0)
