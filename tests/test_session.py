"""Spreading tables over tasks."""

from __future__ import annotations

from quarry import session


def test_tables_are_spread_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    assert session.spread(spark.range(0, 1000, 1, 8)).rdd.getNumPartitions() == 20
    wide = spark.range(0, 100, 1, 8)
    assert session.spread(wide) is wide


def test_rows_that_must_be_shuffled_are_kept_for_several_passes(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    narrow, wide = spark.range(0, 1000, 1, 8), spark.range(0, 100, 1, 8)
    with session.spread_once(narrow) as rows:
        assert rows.rdd.getNumPartitions() == 20 and rows.is_cached and rows.count() == 1000
    assert not rows.is_cached
    with session.spread_once(wide) as rows:
        assert rows is wide and not rows.is_cached


def test_long_scans_need_no_shuffle_where_rows_are_only_passed_on(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    long = spark.range(0, 1000, 1, 8)
    assert session.spread(long, held=False) is long
    assert session.spread(long.limit(3).coalesce(1), held=False).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
