"""Nearest neighbours by cosine, with cross-polytope hashing.

Three rounds of random sign flips and Hadamard transforms turn a vector; the signed
axis it then lies closest to is its bucket. Several tables turn it differently.
A query looks into its most promising buckets of every table, and what it finds there is
ranked by exact cosines. How many buckets are promising is measured on a sample of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.store import materialize

TABLES = 4
BUCKET_ROWS = 2048
#: Vectors and queries compared at once in one task.
GROUP_VECTORS, GROUP_QUERIES = 16_384, 2_048
SAMPLE = 200


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """List column as a matrix of doubles; shorter vectors end in zeros. Scaled by powers of two, which changes no cosine."""
    lists = vectors.cast(pa.large_list(pa.float64()))
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.ldexp(out, -np.frexp(np.abs(out).max(axis=1, initial=0))[1][:, None])


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosines of matching rows; equal vectors give equal results wherever they stand."""
    dot = lambda a, b: np.multiply(a, b).sum(axis=1)
    return dot(left, right) / np.sqrt(dot(left, left) * dot(right, right))


def _nearest(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query row, vector row, cosine) of each query's k nearest vectors with another id, ties to smaller ids."""
    unit = lambda m: m / np.linalg.norm(m, axis=1, keepdims=True)
    rough = unit(queries) @ unit(vectors).T
    rough[own[:, None] == ids] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, [-k]] if k < len(ids) else np.full((len(own), 1), -2.0)
    # The product rounds differently from place to place, so whatever comes close is measured again.
    q, v = np.nonzero(rough >= np.maximum(least, -2) - 1e-9)
    exact = np.concatenate([_cosines(queries[q[i : i + 65_536]], vectors[v[i : i + 65_536]]) for i in range(0, len(q), 65_536)] or [np.zeros(0)])
    order = np.lexsort((ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    first = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[first], v[first], exact[first]


@dataclass(frozen=True)
class PolytopeTables:
    """Hash tables: each joins the nearest axes after `hashes` different turns into one bucket number."""

    width: int
    hashes: int
    tables: int = TABLES
    seed: int = 1

    @property
    def axes(self) -> int:
        """Signed axes of the width's next power of two."""
        return 2 << max(0, self.width - 1).bit_length()

    @property
    def buckets(self) -> int:
        return self.axes**self.hashes

    @cached_property
    def _signs(self) -> np.ndarray:
        return np.random.default_rng(self.seed).choice([-1.0, 1.0], (self.tables, self.hashes, 3, self.axes // 2))

    def _turn(self, unit: np.ndarray, table: int, hash_: int) -> np.ndarray:
        """Vectors after three rounds of sign flips and fast Hadamard transforms."""
        size = self.axes // 2
        turned = np.zeros((len(unit), size))
        turned[:, : self.width] = unit
        for signs in self._signs[table, hash_]:
            turned *= signs
            step = 1
            while step < size:
                pairs = turned.reshape(len(unit), -1, 2, step)
                turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(unit), size)
                step *= 2
            turned /= math.sqrt(size)
        return turned

    def probes(self, vectors: np.ndarray, table: int, count: int) -> np.ndarray:
        """Each vector's `count` most promising buckets, best first; the first is its own."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        count = min(count, self.buckets)
        places = np.zeros((1, 0), np.int64)
        for _ in range(self.hashes):  # the places in each turn's order that the best `count` buckets can have
            more = np.arange(min(count, self.axes))
            places = np.concatenate([np.repeat(places, len(more), 0), np.tile(more, len(places))[:, None]], 1)
            places = places[np.prod(places + 1.0, axis=1) <= count]
        bucket, loss = np.zeros((len(unit), len(places)), np.int64), np.zeros((len(unit), len(places)))
        for h in range(self.hashes):
            turned = self._turn(unit, table, h)
            signed = np.concatenate([turned, -turned], 1)
            order = np.argsort(-signed, axis=1, kind="stable")
            ranked = np.take_along_axis(signed, order, 1)
            bucket = bucket * self.axes + order[:, places[:, h]]
            loss += (ranked[:, :1] - ranked[:, places[:, h]]) ** 2
        best = np.argsort(loss, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(bucket, best, 1)


def _usable(vector: Column) -> Column:
    """Not null, no null or non-finite component, and not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _first(rows: DataFrame, by: str, order: str, n: int) -> DataFrame:
    """The n first rows of each group; Spark drops the others before they are shuffled."""
    place = F.row_number().over(Window.partitionBy(by).orderBy(order))
    return rows.withColumn("place", place).where(F.col("place") <= n).drop("place")


def _place(rows: DataFrame, tables: PolytopeTables, count: int) -> DataFrame:
    """(bucket, id, vector) for the `count` best buckets of each table; bucket numbers differ between tables."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                matrix = _matrix(part.column("vector"), tables.width)
                for table in range(tables.tables):
                    buckets = tables.probes(matrix, table, count)
                    rows = pa.array(np.repeat(np.arange(part.num_rows), buckets.shape[1]))
                    numbers = pa.array(buckets.ravel() * tables.tables + table)
                    yield pa.RecordBatch.from_arrays([numbers, part.column("id").take(rows), part.column("vector").take(rows)], ["bucket", "id", "vector"])

    return rows.mapInArrow(hashed, f"bucket long, id long, vector {rows.schema['vector'].dataType.simpleString()}")


def _split(rows: DataFrame, sizes: DataFrame, own: str, other: str) -> DataFrame:
    """Deal rows of large buckets to `own` parts each, and copy them to all `other` parts."""
    dealt = rows.join(sizes, "bucket").withColumn(own, F.pmod(F.xxhash64("id"), own))
    return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))


def _search(index: DataFrame, queries: DataFrame, tables: PolytopeTables, probes: int, k: int) -> DataFrame:
    """(query, id, score): the k best that each query finds in its buckets."""
    asked = _place(queries, tables, probes)
    parts = lambda size: F.ceil(F.count("*") / size).cast("long")
    sizes = index.groupBy("bucket").agg(parts(GROUP_VECTORS).alias("vectors"))
    sizes = sizes.join(asked.groupBy("bucket").agg(parts(GROUP_QUERIES).alias("queries")), "bucket")
    width = tables.width

    def compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows:
            ids, own = (t.column("id").to_numpy() for t in (vectors, queries))
            against = _matrix(vectors.column("vector").combine_chunks(), width)
            wanted = _matrix(queries.column("vector").combine_chunks(), width)
            for start in range(0, len(own), 256):
                block = slice(start, start + 256)
                q, v, score = _nearest(wanted[block], own[block], against, ids, k)
                found.append(pa.table({"query": own[block][q], "id": ids[v], "score": score}))
        return pa.concat_tables(found) if found else pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    groups = ["bucket", "vectors", "queries"]
    sides = _split(index, sizes, "vectors", "queries").groupBy(groups), _split(asked, sizes, "queries", "vectors").groupBy(groups)
    found = sides[0].cogroup(sides[1]).applyInArrow(compare, "query long, id long, score double")
    return _best(found, k)


def _best(found: DataFrame, k: int) -> DataFrame:
    """Each query's k best different finds, with their rank."""
    single = found.repartition("query").groupBy("query", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return single.withColumn("rank", rank).where(F.col("rank") <= k)


def _probes_needed(vectors: DataFrame, queries: DataFrame, tables: PolytopeTables, k: int, recall: float) -> int:
    """Buckets to look into per table so that `recall` of the sample's true neighbours are found.

    The sample is `SAMPLE` queries, drawn by their ids and compared with all vectors.
    """
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    own, wanted = sample.column("id").to_numpy(), _matrix(sample.column("vector").combine_chunks(), tables.width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("id").to_numpy()
                q, v, score = _nearest(wanted, own, _matrix(batch.column("vector"), tables.width), ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(ids[v]), pa.array(score), batch.column("vector").take(pa.array(v))], ["query", "id", "score", "vector"])

    kind = vectors.schema["vector"].dataType.simpleString()
    near = vectors.mapInArrow(compare, f"query long, id long, score double, vector {kind}")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    true = near.withColumn("rank", place).where(F.col("rank") <= k).toArrow()
    if not true.num_rows:
        return 1
    rows, neighbours = true.column("query").to_numpy(), _matrix(true.column("vector").combine_chunks(), tables.width)
    most = 1
    while True:
        needed = np.full(len(rows), tables.buckets)
        for table in range(tables.tables):
            held, looked = tables.probes(neighbours, table, 1), tables.probes(wanted, table, most)[rows]
            hit = held == looked
            needed = np.minimum(needed, np.where(hit.any(axis=1), hit.argmax(axis=1), tables.buckets))
        if np.mean(needed < most) >= recall or most >= tables.buckets:
            return min(tables.buckets, int(np.quantile(needed, recall, method="higher")) + 1)
        most = min(4 * most, tables.buckets)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 5, id: str = "vec_id", vector: str = "embedding", recall: float = 0.95, tables: int = TABLES
) -> DataFrame:
    """(query, rank, id, score): the k nearest other rows of every row for which `queries` holds.

    Score is the cosine of the vectors as given, in double precision; ties go to smaller ids.
    About `recall` of the true neighbours are found. A query that finds fewer than k rows
    looks into more buckets until it has them or has seen every row. Vectors that are null, all zeros, or hold a null or
    non-finite component take no part, nor do rows without an id; shorter vectors count as ending in zeros. Of rows with the same
    id the least vector counts. Other columns only serve `queries`. Without usable vectors the result is empty.
    """
    rows = vectors.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked"))
    rows = materialize(_first(rows.where(_usable(F.col("vector"))), "id", "vector", 1))
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked = rows.where("asked").drop("asked")
    if not count:
        return asked.select(F.col("id").alias("query"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score"))
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    distinct = materialize(_first(rows.drop("asked"), "vector", "id", k + 1))
    axes = PolytopeTables(width, 1).axes
    built = PolytopeTables(width, max(1, round(math.log(max(1, count / BUCKET_ROWS), axes))), tables)
    probes = _probes_needed(distinct, asked, built, k, recall)
    index = materialize(_place(distinct, built, 1))
    found = materialize(_search(index, asked, built, probes, k))
    enough = min(k, count - 1)
    while probes < built.buckets:
        satisfied = found.groupBy("query").count().where(F.col("count") >= enough)
        short = materialize(asked.join(satisfied, F.col("id") == F.col("query"), "left_anti"))
        if short.isEmpty():
            break
        probes = min(4 * probes, built.buckets)
        more = _search(index, short, built, probes, k)
        found = materialize(found.join(short.select(F.col("id").alias("query")), "query", "left_anti").unionByName(more))
    return found.select("query", "rank", "id", "score")
