"""Random draws depend on the rows and the seed, not on partitions."""

from __future__ import annotations

from quarry.operators import classify
from quarry.operators import tables as T
from quarry.operators.kmeans import sample_centers


def test_same_rows_in_any_partitioning(spark):
    df = spark.createDataFrame([(i // 2, float(i % 7)) for i in range(400)] + [(None, None)], "k long, v double")
    draws = [lambda d: T.sample_rows(d, 0.3, 5), lambda d: T.train_test_split(d, seed=5), lambda d: sample_centers(d, 9, 5)]
    for draw in draws:
        found = [sorted(map(str, draw(df.repartition(n)).collect())) for n in (1, 3, 8)]
        assert found[0] == found[1] == found[2] and found[0]


def test_equal_rows_are_drawn_separately(spark):
    equal = spark.range(1).selectExpr("explode(array_repeat(1, 2000)) AS v")
    assert 500 < T.sample_rows(equal, 0.3).count() < 700


def test_only_repeated_rows_are_shuffled(spark, tmp_path):
    spark.range(500).selectExpr("id", "id % 7 AS v").write.parquet(str(tmp_path / "keyed"))
    keyed = spark.read.parquet(str(tmp_path / "keyed"))
    plan = T.sample_rows(keyed, 0.5)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    twice = keyed.unionByName(keyed.where("id < 20"))
    drawn = T.with_draw(twice, "draw", 3)
    assert drawn.count() == 520 == drawn.select("draw").distinct().count()
    # Rows without a twin are drawn alike in both tables.
    alone = T.with_draw(keyed, "draw", 3).where("id >= 20")
    assert alone.exceptAll(drawn.where("id >= 20")).isEmpty()


def test_classifier_leaves_out_a_column_without_values(spark):
    rows = [(i, float(i % 2), None, "even" if i % 2 == 0 else "odd") for i in range(60)]
    df = spark.createDataFrame(rows, "id long, a double, gone double, label string")
    fitted = classify.fit_table_classifier(df, "label", ["id"])
    assert fitted.score(df).filter("label <> predicted_label").isEmpty()
