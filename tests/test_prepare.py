"""Filling gaps and encoding vectors, on invented rows."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from quarry.operators import encode as E


def test_index_categories_order(spark):
    df = spark.createDataFrame([("M",), ("M ",), ("m",), ("M",), ("m",), (None,)], "sex string")
    got = sorted((r["value"], r["index"], r["count"]) for r in E.index_categories(df).collect())
    assert got == [("M", 0, 2), ("M ", 2, 1), ("m", 1, 2)]


def _arrays(df):
    return {r[0]: list(r[-1]) for r in E.features_as_array(df).collect()}


def test_slot_orders_quarantine_and_unseen_values(spark):
    df = spark.createDataFrame(
        [(1, 1.0, "b", "y"), (2, 2.0, "a", "y"), (3, 3.0, "b", "x"), (4, None, "a", "y"), (5, float("nan"), "c", "y"), (6, 6.0, None, "y")],
        "id bigint, x double, s string, label string",
    )
    labelled = E.prepare(df, ["id"], ["x"], ["s"], label="label", symbolic_first=True)
    assert sorted(r["id"] for r in labelled.quarantined.collect()) == [4, 5, 6]
    assert _arrays(labelled.prepared) == {1: [1.0, 0.0, 1.0], 2: [0.0, 1.0, 2.0], 3: [1.0, 0.0, 3.0]}
    unlabelled = E.prepare(df, ["id"], ["x"], ["s", "label"], symbolic_first=False)
    assert _arrays(unlabelled.prepared)[3] == [3.0, 1.0, 0.0, 0.0, 1.0]
    new = spark.createDataFrame([(7, 4.0, "zz", "q")], "id bigint, x double, s string, label string")
    zeros = E.encode(E.with_unseen(labelled.encoder, "zeros"), new, ["id"])
    assert _arrays(zeros) == {7: [0.0, 0.0, 4.0]}
    with pytest.raises(Exception):
        E.encode(labelled.encoder, new, ["id"]).collect()


def test_no_feature_left_raises(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, label string")
    with pytest.raises(ValueError):
        E.prepare(df, ["id"], [], [], label="label")


def test_one_hot_null_gives_zeros(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, None)], "id bigint, s string")
    got = {r["id"]: list(r["s_onehot"]) for r in E.one_hot(df, "s", ["id"]).collect()}
    assert got == {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [1.0, 0.0], 4: [0.0, 0.0]}


def test_densify_moves_column_last(spark):
    from pyspark.ml.linalg import SparseVector, VectorUDT
    from pyspark.sql import types as T

    from quarry.functions.vectors import densify_vectors

    schema = T.StructType([T.StructField("features", VectorUDT()), T.StructField("id", T.LongType())])
    df = spark.createDataFrame([(SparseVector(3, {1: 2.0}), 1)], schema)
    out = densify_vectors(df)
    assert out.columns == ["id", "features"]
    assert list(out.select(vector_to_array(F.col("features"))).first()[0]) == [0.0, 2.0, 0.0]


def test_vocabulary_spans_ranges_and_survives_saving(spark, tmp_path):
    """Twenty thousand values, numbered over several ranges, and encoded without a broadcast."""
    from collections import Counter

    from quarry.operators.vocabulary import VocabularyEncoder, fit_vocabulary_encoder

    rows = [(i, f"v{i * i % 20_011}", "ab"[i % 2], float(i % 3)) for i in range(30_000)]
    df = spark.createDataFrame(rows, "id bigint, wide string, narrow string, x double").repartition(6)
    order = {c: {v: k for k, (v, _) in enumerate(sorted(Counter(r[j] for r in rows).items(), key=lambda p: (-p[1], p[0])))} for c, j in (("wide", 1), ("narrow", 2))}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        encoder = fit_vocabulary_encoder(df, ["x"], ["wide", "narrow"], symbolic_first=False)
        encoder.write().overwrite().save(str(tmp_path / "encoder"))
        loaded = VocabularyEncoder.load(str(tmp_path / "encoder"))
        assert loaded.getOrDefault(loaded.vocabularyPath).startswith(str(tmp_path))
        encoded = {r["id"]: r["features"] for r in loaded.transform(df).select("id", "features").collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    width = 1 + len(order["wide"]) + 2
    for i, wide, narrow, x in rows[::97]:
        expected = {1 + order["wide"][wide]: 1.0, 1 + len(order["wide"]) + order["narrow"][narrow]: 1.0} | ({0: x} if x else {})
        assert encoded[i].size == width and dict(zip(encoded[i].indices.tolist(), encoded[i].values.tolist())) == expected


def test_rows_are_not_shuffled_to_find_the_slots_of_few_values(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("a", 3.0)], "s string, x double")
        encoded = E.fit_vector_encoder(df, ["x"], ["s"], True).transform(df)
        plan = encoded._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert [r["features"].toArray().tolist() for r in encoded.orderBy("x").collect()] == [[1, 0, 1], [0, 1, 2], [1, 0, 3]]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
