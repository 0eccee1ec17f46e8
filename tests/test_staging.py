"""Prepared tables across stops and changed inputs, on invented rows."""

from __future__ import annotations

import pytest

from quarry import session
from quarry.plans import staging


def _write(spark, folder, n):
    rows = [(i, "normal." if i % 3 else "flood.", "tcp" if i % 2 else "udp", "http", "SF", i % 2, 1, 0, 0, float(i) if i else None) for i in range(n)]
    schema = "conn_id bigint, class string, protocol_type string, service string, flag string, land int, logged_in int, is_host_login int, is_guest_login int, rate double"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/connections.parquet")


def test_layouts_survive_a_stop_and_follow_the_input(spark, tmp_path, monkeypatch):
    _write(spark, tmp_path, 30)
    write = staging.stage_layouts

    def stopped(*args):
        write(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(staging, "stage_layouts", stopped)
    with pytest.raises(KeyboardInterrupt):
        staging.stage_connections_all_layouts(spark, str(tmp_path))
    monkeypatch.setattr(staging, "stage_layouts", write)
    summary = lambda: {r["layout"]: tuple(r)[1:] for r in staging.stage_connections_all_layouts(spark, str(tmp_path)).collect()}
    first = summary()
    assert first["association"] == (30, 0, 11, 30 * 8)
    assert first["clustering"][:2] == first["classification"][:2] == (29, 1)
    assert first["clustering"][2] == first["classification"][2] + 2 and first["clustering"][3] == first["classification"][3] + 29
    monkeypatch.setattr(session, "_memo", {})  # as in a new session
    monkeypatch.setattr(staging, "stage_layouts", stopped)
    assert summary() == first
    monkeypatch.setattr(staging, "stage_layouts", write)
    _write(spark, tmp_path, 12)
    assert summary()["association"][0] == 12


def test_layouts_hold_what_single_runs_hold(spark, tmp_path):
    _write(spark, tmp_path, 25)
    staging.stage_connections_all_layouts(spark, str(tmp_path))
    version = session.table_version(spark, str(tmp_path), "connections")
    base = f"{session.checkpoint_root(spark)}/quarry-prepared/connections_layouts-{version}"
    for layout, labelled in (("clustering", False), ("classification", True)):
        whole = spark.read.parquet(f"{base}/{layout}/table").collect()
        assert sorted(whole) == sorted(staging.staged(spark, str(tmp_path), staging.CONNECTIONS, labelled).read(spark).collect())
