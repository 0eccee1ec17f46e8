"""Choosing the number of clusters: one k-means model per count, all fitted in the same passes.

The centres of all models stand one after the other. Each pass over the persisted blocks of vectors finds, for every row,
the nearest centre of each model, so the number of scans doesn't grow with the number of counts tried. Two more
passes give cost and silhouette. The driver holds centres and sums of clusters only.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import batched as B
from quarry.functions.vectors import as_array, as_parts
from quarry.session import spread

CHOICE_SCHEMA = "k int, centers array<array<double>>, cost double, silhouette double, best boolean"


def distinct_start(data: DataFrame, k: int, seed: int, features_col: str = "features") -> np.ndarray:
    """``k`` different vectors drawn at random (all, if there are fewer), in the order drawn.

    Each vector's draw is a hash, so only hashes are shuffled, and the start is the same on any cluster.
    """
    vectors = data.select(as_array(data, features_col).alias("f"))
    drawn = vectors.withColumn("draw", F.xxhash64(F.lit(seed), "f"))
    first = [r[0] for r in drawn.select("draw").distinct().orderBy("draw").limit(k).collect()]
    rows = drawn.filter(F.col("draw").isin(first)).dropDuplicates(["draw"]).orderBy("draw").collect()
    return np.array([r["f"] for r in rows], np.float64)


def _totals(data: DataFrame, kernel, shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """(counts, values by cluster and slot) of what a kernel emits, added up by Spark."""
    found = data.mapInArrow(kernel, B.PARTIAL_SCHEMA).groupBy("cluster", "slot").agg(F.sum("value").alias("value")).toArrow()
    cluster, slot, value = (found.column(c).to_numpy() for c in ("cluster", "slot", "value"))
    totals = np.zeros((shape[0], shape[1] + 1))
    totals[cluster, slot + 1] = value
    return totals[:, 0], totals[:, 1:]


def choose_cluster_count(
    data: DataFrame, counts: Sequence[int], seed: int = 10, max_iter: int = 20, epsilon: float = 1e-4, features_col: str = "features"
) -> DataFrame:
    """Euclidean k-means for every count, and which count has the best mean silhouette.

    (k, centers, cost, silhouette, best). Starts are different vectors drawn at random; a model has fewer than k centres
    only if the data has fewer different vectors. Passes end after ``max_iter`` updates, or when no centre of any
    model moved more than ``epsilon``. Cost is the sum of squared distances to the nearest centre. The silhouette uses squared
    Euclidean distance, counts a row alone in its cluster as 0, and is null with fewer than two
    clusters in use. The lowest count wins ties. Without rows, a model has no centres and cost 0.
    """
    counts = sorted(set(counts))
    if not counts or counts[0] < 1:
        raise ValueError("cluster counts must be positive")
    start = distinct_start(data, counts[-1], seed, features_col)
    if not len(start):
        return data.sparkSession.createDataFrame([(k, [], 0.0, None, False) for k in counts], CHOICE_SCHEMA)
    vectors = data.select(as_parts(data, features_col).alias("f"))
    blocks = vectors.mapInArrow(B.packed(start.shape[1]), B.PACKED_SCHEMA)
    prepared = spread(blocks, counted=vectors).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ends = np.cumsum([min(k, len(start)) for k in counts]).tolist()
        models = list(zip([0, *ends], ends))
        centers = np.concatenate([start[: end - first] for first, end in models])

        def means() -> tuple[np.ndarray, np.ndarray]:
            sizes, sums = _totals(prepared, B.model_sums(centers, models), centers.shape)
            return sizes, np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centers)

        sizes, moved = means()
        for _ in range(max_iter):
            still = ((moved - centers) ** 2).sum(axis=1).max() <= epsilon * epsilon
            centers = moved
            sizes, moved = means()
            if still:
                break
        _, squares = _totals(prepared, B.spread_sums(centers, moved, models), (len(centers), 2))
        spreads = squares[:, 1] / np.maximum(sizes, 1)
        _, scores = _totals(prepared, B.silhouette_sums(centers, moved, spreads, sizes, models), (len(centers), 1))
    finally:
        prepared.unpersist()
    rows = []
    for k, (first, end) in zip(counts, models):
        part = slice(first, end)
        score = float(scores[part].sum() / sizes[part].sum()) if (sizes[part] > 0).sum() > 1 else None
        rows.append((k, centers[part].tolist(), float(squares[part, 0].sum()), score))
    best = max((r for r in rows if r[3] is not None), key=lambda r: (r[3], -r[0]), default=(None,))[0]
    return data.sparkSession.createDataFrame([(*r, r[0] == best) for r in rows], CHOICE_SCHEMA)
