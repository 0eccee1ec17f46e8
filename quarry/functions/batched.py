"""Arrow-batched kernels for feature vectors: assembling them, and distances for k-means.

Vectors cross into Python as their parts (slots and values), a batch at a time, and are
never widened to all slots. Slots that many rows fill are compared column by column. In the others a distance to a
centre is what the row's non-zero slots add to a remainder that only depends on the centre, so its cost follows the
non-zero slots. Only the feature column crosses; other columns stay in the JVM.

* ``assemble_udf``: a sparse vector from numeric columns and one-hot slots;
* ``nearest_udf``: index of the nearest centre (lowest index on ties);
* ``distances_udf``: the k distances of a row, as an array;
* ``packed``: a ``mapInArrow`` function that stores vectors in the form that the distances take, for many passes;
* ``partial_sums``: a ``mapInArrow`` function that emits counts and component sums per
  cluster (the map-side half of a Lloyd update; Spark adds them up);
* ``model_sums``, ``spread_sums`` and ``silhouette_sums``: the same for several models at once, whose centres
  stand one after the other, and the sums that cost and silhouette follow from.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.distances import CHEBYSHEV, EUCLIDEAN, MANHATTAN, SQUARED_EUCLIDEAN

# Ship these kernels by value, so Python workers need NumPy and PyArrow but not
# this package (on a cluster it may still be shipped with --py-files).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Counts have slot -1.
PARTIAL_SCHEMA = "cluster int, slot int, value double"
VALUE_SCHEMA = "slot int, value double, n bigint"
#: Slots compared directly, because a large centre value would round away small differences in the remainder.
DIRECT_SLOTS = 64
#: A slot that more than this share of a block's rows fill is held as a whole column.
FILLED = 0.1
_PARTS = {"filled": np.int64, "columns": np.float64, "owner": np.int32, "slots": np.int32, "values": np.float64}
PACKED_SCHEMA = "n_rows int, n_filled int, n_entries int, " + ", ".join(f"{name} binary" for name in _PARTS)


@dataclass(frozen=True)
class Rows:
    """Sparse rows: the non-zero values, their slots, and where each row's part starts."""

    starts: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.starts))


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])


def sparse_rows(vectors: pa.Array | np.ndarray, width: int | None) -> Rows:
    """Rows of a column of vector parts or of lists, or of a matrix; all must have ``width`` slots, if it is given."""
    if isinstance(vectors, np.ndarray):
        vectors = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel(), pa.float64()), vectors.shape[1]).cast(pa.list_(pa.float64()))
    if vectors.null_count:
        raise ValueError("feature vectors must not be null")
    parts = vectors.field("values") if pa.types.is_struct(vectors.type) else vectors
    sizes = np.diff(parts.offsets.to_numpy()).astype(np.int64)
    values = parts.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    slots = np.arange(len(values)) - np.repeat(_starts(sizes)[:-1], sizes)
    widths = sizes
    if pa.types.is_struct(vectors.type):
        sparse = vectors.field("type").to_numpy(zero_copy_only=False) == 0
        slots[np.repeat(sparse, sizes)] = vectors.field("indices").flatten().to_numpy(zero_copy_only=False)
        widths = np.where(sparse, vectors.field("size").fill_null(0).to_numpy(zero_copy_only=False), sizes)
    if width is not None and (widths != width).any():
        raise ValueError(f"every feature vector must have {width} components")
    held = values != 0
    return Rows(_starts(np.bincount(np.repeat(np.arange(len(sizes)), sizes)[held], minlength=len(sizes))), slots[held], values[held])


@dataclass(frozen=True)
class Block:
    """Rows by slot: the slots that many rows fill as whole columns, and what is left as single entries."""

    size: int
    filled: np.ndarray
    columns: np.ndarray
    owner: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return self.size


def _columns(block: Block, chosen: np.ndarray) -> Block:
    """The entries of ``block`` with the ``chosen`` slots as whole columns."""
    place = np.full(max(block.slots.max(initial=-1), chosen.max(initial=-1)) + 1, -1)
    place[chosen] = np.arange(len(chosen))
    found = place[block.slots]
    held = found >= 0
    columns = np.zeros((len(chosen), len(block)))
    columns[found[held], block.owner[held]] = block.values[held]
    return Block(len(block), chosen, columns, block.owner[~held], block.slots[~held], block.values[~held])


def block_of(rows: Rows, share: float = FILLED) -> Block:
    """``rows`` with the slots that more than ``share`` of them fill as columns.

    With a share of 1 there are none. A row's distances then don't depend on the rows beside it, not even in their last digit.
    """
    whole = Block(len(rows), np.zeros(0, np.int64), np.zeros((0, len(rows))), rows.owner, rows.slots, rows.values)
    return _columns(whole, np.flatnonzero(np.bincount(rows.slots) > share * len(rows)))


def packed(width: int):
    """A ``mapInArrow`` function that turns batches of one column of vector parts or array<double> into compressed blocks, for many passes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = block_of(sparse_rows(batch.column(0), width))
            parts = [np.ascontiguousarray(getattr(block, name), kind) for name, kind in _PARTS.items()]
            stored = [pa.array([pa.compress(part.tobytes(), "lz4", asbytes=True)], pa.binary()) for part in parts]
            sizes = [pa.array([n], pa.int32()) for n in (len(block), len(block.filled), len(block.slots))]
            yield pa.RecordBatch.from_arrays([*sizes, *stored], names=["n_rows", "n_filled", "n_entries", *_PARTS])

    return run


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Block]:
    """The rows of batches that hold packed blocks, or one column of vector parts or array<double>."""
    for batch in batches:
        if "n_filled" not in batch.schema.names:
            yield block_of(sparse_rows(batch.column(0), width))
            continue
        for i in range(len(batch)):
            rows, filled, entries = (batch.column(name)[i].as_py() for name in ("n_rows", "n_filled", "n_entries"))
            lengths = {"filled": filled, "columns": filled * rows}
            parts = {}
            for name, kind in _PARTS.items():
                size = lengths.get(name, entries) * np.dtype(kind).itemsize
                parts[name] = np.frombuffer(pa.decompress(batch.column(name)[i].as_buffer(), size, "lz4"), kind)
            parts["columns"] = parts["columns"].reshape(filled, rows)
            yield Block(rows, **parts)


def _largest_at_zeros(rest: Block, center: np.ndarray, far: np.ndarray) -> None:
    """Raise ``far`` to the largest centre value among the slots where a row is zero. Entries are ordered by slot."""
    size = np.abs(center)
    order = np.flatnonzero(size > np.fmin.reduce(far, initial=np.inf))
    order = order[np.argsort(-size[order], kind="stable")]
    pending = np.arange(len(rest))
    for slot in order:
        pending = pending[far[pending] < size[slot]]
        if not len(pending):
            return
        first, last = np.searchsorted(rest.slots, [slot, slot + 1])
        held = np.zeros(len(rest), bool)
        held[rest.owner[first:last]] = True
        far[pending[~held[pending]]] = size[slot]
        pending = pending[held[pending]]


def distances(x: Block | np.ndarray, centers: np.ndarray, name: str) -> np.ndarray:
    """(n, k) distances; Euclidean is returned squared when ``name`` is squared_euclidean."""
    if name not in (EUCLIDEAN, SQUARED_EUCLIDEAN, MANHATTAN, CHEBYSHEV):
        raise ValueError(f"unknown distance {name!r}")
    block = block_of(sparse_rows(x, centers.shape[1])) if isinstance(x, np.ndarray) else x
    largest = np.abs(centers).max(axis=0)
    largest[block.filled] = 0
    direct = np.flatnonzero(largest > 1)
    if len(direct) > DIRECT_SLOTS:
        direct = np.sort(np.argpartition(-largest, DIRECT_SLOTS)[:DIRECT_SLOTS])
    rest = _columns(block, direct)
    if name == CHEBYSHEV:
        order = np.argsort(rest.slots, kind="stable")
        rest = Block(len(rest), rest.filled, rest.columns, rest.owner[order], rest.slots[order], rest.values[order])
    whole = np.concatenate([block.filled, direct])
    out, apart = np.zeros((len(centers), len(block))), np.empty(len(block))
    for far, center in zip(out, centers):
        for values, c in zip(chain(block.columns, rest.columns), center[whole]):
            np.subtract(values, c, out=apart)
            if name == CHEBYSHEV:
                np.maximum(far, np.abs(apart, out=apart), out=far)
            else:
                far += np.abs(apart, out=apart) if name == MANHATTAN else np.multiply(apart, apart, out=apart)
        center = center.copy()
        center[whole] = 0
        there = center[rest.slots]
        if name == CHEBYSHEV:
            np.maximum.at(far, rest.owner, np.abs(rest.values - there))
            _largest_at_zeros(rest, center, far)
        elif name == MANHATTAN:
            far += np.abs(center).sum() + np.bincount(rest.owner, np.abs(rest.values - there) - np.abs(there), len(block))
        else:
            far += (center * center).sum() + np.bincount(rest.owner, rest.values * (rest.values - 2 * there), len(block))
    np.maximum(out, 0, out=out)
    return (np.sqrt(out) if name == EUCLIDEAN else out).T


def nearest(x: Block | np.ndarray, centers: np.ndarray, name: str) -> np.ndarray:
    """Index of the nearest centre per row; ``argmin`` keeps the lowest index on ties."""
    if not len(x):
        return np.empty(0, dtype=np.int32)
    ranking = SQUARED_EUCLIDEAN if name == EUCLIDEAN else name
    return np.argmin(distances(x, centers, ranking), axis=1).astype(np.int32)


def _centers(centers: Sequence[Sequence[float]]) -> np.ndarray:
    c = np.asarray(centers, dtype=np.float64)
    if c.ndim != 2 or c.shape[0] == 0:
        raise ValueError("centres must be a non-empty list of equal-length vectors")
    return c


def nearest_udf(features: Column, centers: Sequence[Sequence[float]], name: str) -> Column:
    """Column: index of the nearest centre for a column of vector parts or array<double>."""
    c = _centers(centers)

    @F.arrow_udf("int")
    def nearest_center_index(values: pa.Array) -> pa.Array:
        return pa.array(nearest(block_of(sparse_rows(values, c.shape[1]), 1), c, name), type=pa.int32())

    return nearest_center_index(features)


def distances_udf(features: Column, centers: Sequence[Sequence[float]], name: str) -> Column:
    """Column: array of the k distances of a column of vector parts or array<double>."""
    c = _centers(centers)

    @F.arrow_udf("array<double>")
    def center_distance_list(values: pa.Array) -> pa.Array:
        d = distances(block_of(sparse_rows(values, c.shape[1]), 1), c, name)
        offsets = np.arange(0, d.size + 1, c.shape[0], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(d.ravel()))

    return center_distance_list(features)


def entries_udf(parts: Column) -> Column:
    """Column: the non-zero slots and values of vector parts as bytes, equal exactly for equal components. Null gives no bytes."""
    empty = F.struct(F.lit(0), F.lit(0), F.array(), F.array()).cast("struct<type:tinyint,size:int,indices:array<int>,values:array<double>>")

    @F.arrow_udf("binary")
    def entry_bytes(vectors: pa.Array) -> pa.Array:
        rows = sparse_rows(vectors, None)
        entries = np.empty(len(rows.slots), [("slot", np.int32), ("value", np.float64)])
        entries["slot"], entries["value"] = rows.slots, np.where(np.isnan(rows.values), np.nan, rows.values)
        starts = pa.array(rows.starts * entries.itemsize, pa.int32())
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, starts.buffers()[1], pa.py_buffer(entries.tobytes())])

    return entry_bytes(F.coalesce(parts, empty))


def _rounded_up(values: np.ndarray) -> np.ndarray:
    """The least numbers of 13 significant bits that aren't below ``values``."""
    spare = np.int64((1 << 40) - 1)
    bits = values.view(np.int64)
    # Numbers below zero grow by losing bits, others by reaching the next number that needs no more of them.
    near = ((bits + np.where(values > 0, spare, np.int64(0))) & ~spare).view(np.float64)
    return np.where(np.isfinite(values), near, values)


def value_counts(wanted: np.ndarray | None = None, most: int | None = None, rounded: bool = False):
    """A ``mapInArrow`` function over vector parts: how often each slot holds each non-zero value, batch by batch.

    ``wanted`` tells for each slot whether it is counted. Of a slot with more than ``most`` values in a batch only one
    more than that is handed on, which is enough to tell that there are too many.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sparse_rows(batch.column(0), None)
            slots, values = rows.slots, rows.values
            if wanted is not None:
                slots, values = slots[wanted[slots]], values[wanted[slots]]
            if rounded:
                values = _rounded_up(values)
            order = np.lexsort((values, slots))
            slots, values = slots[order], values[order]
            first = np.flatnonzero(np.concatenate([np.ones(min(len(slots), 1), bool), (slots[1:] != slots[:-1]) | (values[1:] != values[:-1])]))
            counts = np.diff(first, append=len(slots))
            slots, values = slots[first], values[first]
            if most is not None:
                held = np.arange(len(slots)) - np.searchsorted(slots, slots) <= most
                slots, values, counts = slots[held], values[held], counts[held]
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(values), pa.array(counts, pa.int64())], names=["slot", "value", "n"])

    return run


def _sums(keys: np.ndarray, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(key, sum of its values) for the keys that occur, all below ``size``."""
    if size <= 4 * len(keys):
        return np.arange(size), np.bincount(keys, values, size)
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, values)


def _cluster_sums(block: Block, cluster: np.ndarray, k: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cluster, slot, sum of the values there)."""
    keys, sums = _sums(cluster.astype(np.int64)[block.owner] * width + block.slots, block.values, k * width)
    whole = [np.bincount(cluster, column, k) for column in block.columns]
    clusters = np.concatenate([keys // width, np.tile(np.arange(k), len(whole))])
    return clusters, np.concatenate([keys % width, np.repeat(block.filled, k)]), np.concatenate([sums, *whole])


def partial_sums(centers: Sequence[Sequence[float]], name: str, with_sums: bool = True):
    """A ``mapInArrow`` function over packed blocks, or batches of one column of vector parts or array<double>."""
    c = _centers(centers)
    k, width = c.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches, width):
            cluster = nearest(rows, c, name)
            parts = [(np.arange(k), np.full(k, -1), np.bincount(cluster, minlength=k).astype(np.float64))]
            if with_sums:
                parts.append(_cluster_sums(rows, cluster, k, width))
            clusters, slots, values = (np.concatenate(column) for column in zip(*parts))
            held = values != 0
            columns = [pa.array(clusters[held], pa.int32()), pa.array(slots[held], pa.int32()), pa.array(values[held])]
            yield pa.RecordBatch.from_arrays(columns, names=["cluster", "slot", "value"])

    return run


def _chosen(far: np.ndarray, models: Sequence[tuple[int, int]]) -> Iterator[np.ndarray]:
    """For each model, given by its first centre and the end of its centres, the nearest one per row."""
    return (first + np.argmin(far[:, first:end], axis=1) for first, end in models)


def _records(clusters: np.ndarray, slots: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(clusters, pa.int32()), pa.array(slots, pa.int32()), pa.array(values, pa.float64())]
    return pa.RecordBatch.from_arrays(columns, names=["cluster", "slot", "value"])


def model_sums(centers: np.ndarray, models: Sequence[tuple[int, int]]):
    """A ``mapInArrow`` function: counts (slot -1) and component sums of each cluster of every model, Euclidean."""
    k, width = centers.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches, width):
            for cluster in _chosen(distances(rows, centers, SQUARED_EUCLIDEAN), models):
                sizes = np.bincount(cluster, minlength=k)
                held = np.flatnonzero(sizes)
                yield _records(held, np.full(len(held), -1), sizes[held])
                clusters, slots, sums = _cluster_sums(rows, cluster, k, width)
                held = sums != 0
                yield _records(clusters[held], slots[held], sums[held])

    return run


def spread_sums(centers: np.ndarray, means: np.ndarray, models: Sequence[tuple[int, int]]):
    """A ``mapInArrow`` function: squared distances of each cluster's rows to its centre (slot 0) and mean (slot 1), added up."""
    k, width = centers.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches, width):
            to_center, to_mean = (distances(rows, c, SQUARED_EUCLIDEAN) for c in (centers, means))
            for cluster in _chosen(to_center, models):
                for slot, far in enumerate((to_center, to_mean)):
                    yield _records(np.arange(k), np.full(k, slot), np.bincount(cluster, far[np.arange(len(rows)), cluster], k))

    return run


def silhouette_sums(centers: np.ndarray, means: np.ndarray, spreads: np.ndarray, sizes: np.ndarray, models: Sequence[tuple[int, int]]):
    """A ``mapInArrow`` function: the silhouettes of each cluster's rows, added up (slot 0).

    The mean squared distance from a row to a cluster is that to the cluster's mean plus the cluster's own
    mean squared distance to it (``spreads``), so no pair of rows is compared.
    """
    k, width = centers.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches, width):
            each = np.arange(len(rows))
            apart = np.where(sizes > 0, distances(rows, means, SQUARED_EUCLIDEAN) + spreads, np.inf)
            for (first, end), cluster in zip(models, _chosen(distances(rows, centers, SQUARED_EUCLIDEAN), models)):
                others = apart[:, first:end].copy()
                others[each, cluster - first] = np.inf
                n = sizes[cluster]
                own, other = apart[each, cluster] * n / np.maximum(n - 1, 1), others.min(axis=1)
                largest = np.maximum(own, other)
                counted = (n > 1) & (largest > 0) & np.isfinite(other)
                score = np.divide(other - own, largest, out=np.zeros(len(rows)), where=counted)
                yield _records(np.arange(k), np.zeros(k), np.bincount(cluster, score, k))

    return run


def assemble_udf(blocks: Sequence[tuple[Column, int, bool]], width: int) -> Column:
    """Column: a sparse vector of ``width`` slots from (column, first slot, one-hot) blocks in slot order.

    A numeric column fills one slot with its value. A one-hot column holds the place of the 1 in its block, or
    null for none.
    """
    layout = [(first, one_hot) for _, first, one_hot in blocks]

    @F.arrow_udf(VectorUDT())
    def sparse_vector(*columns: pa.Array) -> pa.Array:
        n = len(columns[0])
        slots, values = np.empty((n, len(layout)), np.int32), np.empty((n, len(layout)))
        for j, ((first, one_hot), column) in enumerate(zip(layout, columns)):
            if one_hot:
                slots[:, j] = first + column.fill_null(0).to_numpy(zero_copy_only=False)
                values[:, j] = column.is_valid().to_numpy(zero_copy_only=False)
            elif column.null_count:
                raise ValueError("a numeric feature is missing; set such rows aside before encoding")
            else:
                slots[:, j], values[:, j] = first, column.to_numpy(zero_copy_only=False)
        held = values != 0
        starts = pa.array(_starts(held.sum(axis=1)), pa.int32())
        lists = [pa.ListArray.from_arrays(starts, pa.array(part[held])) for part in (slots, values)]
        return pa.StructArray.from_arrays([pa.array(np.zeros(n, np.int8)), pa.array(np.full(n, width, np.int32)), *lists], ["type", "size", "indices", "values"])

    return sparse_vector(*[column for column, _, _ in blocks])
