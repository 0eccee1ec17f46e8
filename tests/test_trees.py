"""Trees over wide sparse vectors."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from quarry.operators import classify as C

WIDTH = 700_000


def _rows(spark, n=600):
    """Invented rows: one slot in three tells the class, a number splits one class further, the rest is a one-hot block."""
    rows = []
    for i in range(n):
        label = "a" if i % 3 == 0 else "b" if i % 40 < 20 else "c"
        entries = {0: float(i % 3 == 0), 1: float(i % 40) - 5, 10 + i * 1000: 1.0}
        rows.append((i, label, Vectors.sparse(WIDTH, {s: v for s, v in entries.items() if v})))
    return spark.createDataFrame(rows, ["id", "label", "features"])


@pytest.fixture
def wide_from_three_slots(monkeypatch):
    monkeypatch.setattr(C, "WIDE", 2)


@pytest.mark.parametrize("learner", ["decision_tree", "random_forest"])
def test_sparse_trees_learn_numbers_and_categories(spark, tmp_path, wide_from_three_slots, learner):
    rows = []
    for i in range(900):
        kind, number = float(i % 5), float(i % 37) - 8
        rows.append(("x" if kind in (1.0, 3.0) else "y" if number > 6 else "z", Vectors.dense([kind, number, float(i % 2)])))
    df = spark.createDataFrame(rows, ["label", "features"])
    fitted = C.fit_classifier(df, learner)
    scored = fitted.scorer.transform(df)
    right = scored.filter(f"label = {C.PREDICTED_LABEL}").count()
    assert right == 900 if learner == "decision_tree" else right > 800
    path = str(tmp_path / "trees")
    fitted.scorer.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(df)
    assert again.select("probability", C.PREDICTED_LABEL).collect() == scored.select("probability", C.PREDICTED_LABEL).collect()


def test_one_class_and_empty_vectors_give_a_single_leaf(spark, wide_from_three_slots):
    df = spark.createDataFrame([("only", Vectors.sparse(3, {}))] * 5, ["label", "features"])
    scored = C.fit_classifier(df, "decision_tree").scorer.transform(df)
    assert [r[C.PREDICTED_LABEL] for r in scored.collect()] == ["only"] * 5


def test_trees_take_vectors_too_wide_to_fill(spark):
    df = _rows(spark)
    scored = C.fit_classifier(df, "decision_tree").scorer.transform(df)
    assert scored.filter(f"label = {C.PREDICTED_LABEL}").count() == 600
