"""Classifiers: invariants on separable invented data, and save/load."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from quarry.operators import classify as C


@pytest.fixture(scope="module")
def separable(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        label = "yes" if i % 3 == 0 else "no"
        shift = 4.0 if label == "yes" else 0.0
        rows.append((label, Vectors.dense([abs(rng.normal(shift, 1.0)), float(i % 2), abs(rng.normal(1.0, 0.5))])))
    return spark.createDataFrame(rows, ["label", "features"])


@pytest.mark.parametrize("learner", ["decision_tree", "random_forest", "logistic_regression", "naive_bayes", "linear_svm"])
def test_learners_beat_majority(separable, learner):
    row = C.holdout_experiment(separable, learner, seed=5).first()
    assert row["n_train"] + row["n_test"] + row["n_skipped"] == 400
    assert row["accuracy"] >= 0.8  # the majority class holds two thirds


def test_label_index_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",), ("a",), (None,)], "class string")
    got = [tuple(r) for r in C.index_labels(df, "class").orderBy("index").collect()]
    assert got == [("a", 0, 2), ("b", 1, 2), ("c", 2, 1)]


def test_table_classifier_scores_every_row_and_survives_reload(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(300):
        kind = ["tcp", "udp", "icmp"][i % 3]
        label = "attack." if kind == "icmp" else "normal."
        rows.append((i, kind, float(rng.normal(10 if label == "attack." else 0, 1)), label if i % 50 else None))
    train = spark.createDataFrame(rows, "id bigint, proto string, bytes double, class string")
    model = C.fit_table_classifier(train, "class", ["id"], "decision_tree")
    # Made-up new rows: an unseen protocol, a null and a NaN.
    new = spark.createDataFrame(
        [(1000, "quic", 9.0), (1001, None, float("nan")), (1002, "tcp", None)], "id bigint, proto string, bytes double"
    )
    scored = {r["id"]: r["predicted_label"] for r in model.score(new).collect()}
    assert set(scored) == {1000, 1001, 1002} and set(scored.values()) <= {"attack.", "normal."}
    path = str(tmp_path / "classifier")
    model.save(path)
    model.save(path)
    loaded = PipelineModel.load(path)
    again = {r["id"]: r["predicted_label"] for r in loaded.transform(new).collect()}
    assert again == scored
    test = spark.createDataFrame([(5, "icmp", 11.0, "attack."), (6, "tcp", 0.0, "unknown."), (7, "udp", 0.1, None)],
                                 "id bigint, proto string, bytes double, class string")
    evaluated, skipped = C.evaluate_table_classifier(model, test, "class")
    assert skipped == 2 and evaluated.count() == 1


def test_classifiers_are_compared_on_the_same_rows(spark):
    rows = [("yes" if i % 3 == 0 else "no", Vectors.dense([float(i % 3 == 0) * 5 + i % 2, float(i % 11)])) for i in range(300)]
    odd = [("maybe", Vectors.dense([1.0, 1.0])), (None, Vectors.dense([1.0, 1.0])), ("yes", Vectors.dense([-1.0, 1.0]))]
    learners = ["decision_tree", "random_forest", "logistic_regression", "naive_bayes", "linear_svm"]
    found = C.compare_classifiers(spark.createDataFrame(rows + odd, ["label", "features"]), learners, "yes", "no").collect()
    assert [r["learner"] for r in found] == learners
    assert len({(r["n_train"], r["n_test"], r["tp"] + r["fn"]) for r in found}) == 1
    for r in found:
        assert r["n_train"] + r["n_test"] == 300 and r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["n_test"] > 0
        assert r["accuracy"] == (r["tp"] + r["tn"]) / r["n_test"]
    assert found[0]["accuracy"] == found[0]["precision"] == found[0]["recall"] == found[0]["f1"] == 1.0
