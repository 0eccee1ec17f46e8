"""The choice of a cluster count, against brute force over all pairs of rows."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import cluster_count
from quarry.operators.cluster_count import choose_cluster_count


def _measures(x, centers):
    """(cost, silhouette) by comparing every pair of rows."""
    to_center = ((x[:, None] - centers[None]) ** 2).sum(2)
    cluster = to_center.argmin(1)
    pairs = ((x[:, None] - x[None]) ** 2).sum(2)
    used = np.unique(cluster)
    scores = []
    for i, own in enumerate(cluster):
        mates = (cluster == own).sum() - 1
        if len(used) < 2 or not mates:
            scores.append(0.0)
            continue
        a = pairs[i, cluster == own].sum() / mates
        b = min(pairs[i, cluster == c].mean() for c in used if c != own)
        scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return to_center.min(1).sum(), np.mean(scores) if len(used) > 1 else None


def _frame(spark, x):
    return spark.createDataFrame([([float(v) for v in row],) for row in x], "features array<double>")


def test_three_groups_are_found_and_measures_follow_from_the_centres(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(m, 0.5, size=(40, 3)) for m in (0, 200, 500)] + [np.zeros((6, 3)), [[900.0, 0.0, 0.0]]])
    rows = choose_cluster_count(_frame(spark, x), [2, 3, 4, 6]).collect()
    assert [r["k"] for r in rows] == [2, 3, 4, 6] == [len(r["centers"]) for r in rows]
    for r in rows:
        cost, score = _measures(x, np.array(r["centers"]))
        assert r["cost"] == pytest.approx(cost) and r["silhouette"] == pytest.approx(score)
        cluster = ((x[:, None] - np.array(r["centers"])[None]) ** 2).sum(2).argmin(1)
        means = np.array([x[cluster == c].mean(0) if (cluster == c).any() else r["centers"][c] for c in range(r["k"])])
        assert _measures(x, means)[0] >= 0.98 * r["cost"]
    best = max(rows, key=lambda r: (r["silhouette"], -r["k"]))["k"]
    assert [r["k"] for r in rows if r["best"]] == [best]


def test_few_different_vectors(spark):
    rows = choose_cluster_count(_frame(spark, [[1.0, 0.0]] * 5 + [[3.0, 0.0]] * 2), [2, 3]).collect()
    assert [(r["k"], len(r["centers"]), r["cost"], r["silhouette"], r["best"]) for r in rows] == [(2, 2, 0.0, 1.0, True), (3, 2, 0.0, 1.0, False)]
    alone = choose_cluster_count(_frame(spark, [[1.0]] * 3), [2]).first()
    assert (alone["centers"], alone["cost"], alone["silhouette"], alone["best"]) == ([[1.0]], 0.0, None, False)
    nothing = choose_cluster_count(_frame(spark, [[1.0]]).limit(0), [2]).first()
    assert (nothing["centers"], nothing["cost"], nothing["silhouette"], nothing["best"]) == ([], 0.0, None, False)


def test_vectors_are_packed_once_for_all_passes(spark, monkeypatch):
    packed, widths = cluster_count.B.packed, []
    monkeypatch.setattr(cluster_count.B, "packed", lambda width: widths.append(width) or packed(width))
    x = np.array([[0.0, 1.0], [0.0, 2.0], [50.0, 1.0], [51.0, 1.0]])
    assert [r["k"] for r in choose_cluster_count(_frame(spark, x), [2, 3]).collect() if r["best"]] == [2]
    assert widths == [2]
