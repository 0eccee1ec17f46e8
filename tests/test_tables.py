"""Table operators on small invented tables with nulls, NaN and repeated rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import tables as T

ROWS = [
    (3, "b", 1.5, None),
    (1, "a", float("nan"), 7),
    (2, None, 2.0, 8),
    (1, "a", float("nan"), 7),
    (4, "c", None, None),
]
SCHEMA = "id bigint, s string, x double, n int"


def test_profile_roles_and_count(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("t", F.current_timestamp())
    got = [tuple(r) for r in T.table_profile(df).orderBy("position").collect()]
    assert got == [
        (0, "id", "bigint", "numeric", 5),
        (1, "s", "string", "symbolic", 5),
        (2, "x", "double", "numeric", 5),
        (3, "n", "int", "numeric", 5),
        (4, "t", "timestamp", "other", 5),
    ]


def test_drop_by_role_keeps_order(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert T.drop_symbolic(df).columns == ["id", "x", "n"]
    assert T.drop_numeric(df).columns == ["s"]


def test_rows_at_counts_repeats_and_skips_missing_positions(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["position"]: r["id"] for r in T.rows_at(df, [0, 1, 2, 4, 9], ["id"]).collect()}
    assert got == {0: 1, 1: 1, 2: 2, 4: 4}


def test_rows_at_takes_any_key_type_and_repeated_keys(spark):
    df = spark.range(0, 2000).select((F.col("id") * 7 % 2000).alias("k"), F.lit("v").alias("v"))
    wanted = [0, 5, 999, 1500, 1999, 2500]
    assert sorted(map(tuple, T.rows_at(df, wanted, ["k"]).collect())) == [(p, p, "v") for p in wanted if p < 2000]
    # A third of the rows share one string key, and some have none.
    text = F.when(F.col("k") % 3 == 0, "same").when(F.col("k") % 50 == 1, None).otherwise(F.col("k").cast("string"))
    named = df.select(text.alias("s"), "k")
    in_order = sorted(map(tuple, named.collect()), key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    got = {r["position"]: (r["s"], r["k"]) for r in T.rows_at(named, wanted, ["s", "k"]).collect()}
    assert got == {p: in_order[p] for p in wanted if p < 2000}
    assert T.rows_at(df.limit(0), wanted, ["k"]).count() == 0


def test_update_attribute_keeps_type_and_other_values(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = T.update_attribute(df, "n", F.col("n") == 7, None)
    assert out.schema["n"].dataType.simpleString() == "int"
    assert sorted(r["n"] for r in out.collect() if r["n"] is not None) == [8]


def test_split_is_disjoint_complete_and_repeatable(spark):
    df = spark.range(0, 5000)
    a = T.train_test_split(df, (0.9, 0.1), seed=3)
    b = T.train_test_split(df, (0.9, 0.1), seed=3)
    parts = dict(a.groupBy("part").count().collect())
    assert sum(parts.values()) == 5000 and set(parts) == {"train", "test"}
    assert abs(parts["test"] - 500) < 5 * (0.09 * 5000) ** 0.5 + 1
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_sample_is_seeded_sub_multiset(spark):
    df = spark.range(0, 4000)
    s1 = sorted(r[0] for r in T.sample_rows(df, 0.1, 10).collect())
    s2 = sorted(r[0] for r in T.sample_rows(df, 0.1, 10).collect())
    assert s1 == s2 and len(set(s1)) == len(s1)
    assert abs(len(s1) - 400) < 5 * (0.09 * 4000) ** 0.5 + 1


def test_replicate_and_distinct_with_nan_and_null(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert T.replicate_rows(df, 1).count() == 5
    assert T.replicate_rows(df, 3).count() == 15
    assert T.distinct_rows(T.replicate_rows(df, 3)).count() == 4
    assert tuple(T.replicate_then_distinct(df, 5).first()) == (5, 25, 4)


def test_first_rows_in_order(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert [r["id"] for r in T.first_rows(df, ["id"], 3).collect()] == [1, 1, 2]
