"""Find which keys of a distributed collection occur more than once, and where.

Keys are 64-bit hashes that tasks compute from their rows. They are dealt to
fragments by range, packed as arrays, so that a shuffle carries a few large rows
instead of one per key. Keys that recur within one slice of rows are settled
before the shuffle, so a key that a third of all rows hold is one entry per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import mix

_DEALT = "fragment int, slice long, rows binary, places binary, keys binary"
_MET = "slice long, rows binary, places binary"
_FIELDS = [("fragment", pa.int32()), ("slice", pa.int64()), ("rows", pa.binary()), ("places", pa.binary()), ("keys", pa.binary())]
_UNOWNED = -1


def _batch(parts: list[tuple]) -> pa.RecordBatch:
    columns = zip(*parts) if parts else ([] for _ in _FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, _FIELDS)], [n for n, _ in _FIELDS])


def _deal(find: Callable, fragments: int):
    """`find(batch)` yields (row ids, places, keys) arrays, one entry per key occurrence."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, (rows, places, keys) in enumerate(found for batch in batches for found in find(batch)):
            order = np.argsort(keys)
            rows, places, keys = rows[order], places[order], keys[order]
            begin = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
            length = np.diff(np.r_[begin, len(keys)])
            again = np.repeat(length > 1, length)
            # Brings together what comes back for these rows; copies elsewhere have a name of their own.
            name = int(mix(np.array([task + number], np.uint64)).astype(np.int64)[0])
            parts = []
            if again.any():
                parts.append((name % fragments, name, rows[again].tobytes(), places[again].tobytes(), b""))
            rows, places, keys = rows[begin], np.where(length > 1, _UNOWNED, places[begin]).astype(np.int32), keys[begin]
            cuts = np.searchsorted(keys, np.arange(fragments, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // fragments))
            cuts = np.append(cuts, len(keys))
            for k in np.flatnonzero(np.diff(cuts)).tolist():
                part = slice(cuts[k], cuts[k + 1])
                parts.append((k, name, rows[part].tobytes(), places[part].tobytes(), keys[part].tobytes()))
            yield _batch(parts)

    return deal


def _meet(table: pa.Table) -> pa.Table:
    """The occurrences within a fragment whose key has another occurrence, one row per slice and part."""
    parts = [[np.frombuffer(x, kind) for x in table.column(c).to_pylist()] for c, kind in (("rows", np.int64), ("places", np.int32), ("keys", np.uint64))]
    lengths = [len(k) for k in parts[2]]
    keys = np.concatenate(parts[2])
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    recurs = np.zeros(len(keys), bool)
    recurs[order] = (np.r_[same, False] | np.r_[False, same])[: len(keys)]
    out = []
    for name, rows, places, size, found in zip(table.column("slice").to_pylist(), *parts[:2], lengths, np.split(recurs, np.cumsum(lengths)[:-1])):
        # A part without keys was settled before.
        pick = found & (places != _UNOWNED) if size else slice(None)
        if len(rows[pick]):
            out.append((name, rows[pick].tobytes(), places[pick].tobytes()))
    names, rows, places = zip(*out) if out else ((), (), ())
    return pa.table({"slice": pa.array(names, pa.int64()), "rows": pa.array(rows, pa.binary()), "places": pa.array(places, pa.binary())})


def _gather(table: pa.Table) -> pa.Table:
    """Each row's distinct places in order, from all fragments."""
    rows = np.concatenate([np.frombuffer(x, np.int64) for x in table.column("rows").to_pylist()])
    places = np.concatenate([np.frombuffer(x, np.int32) for x in table.column("places").to_pylist()])
    order = np.lexsort((places, rows))
    rows, places = rows[order], places[order]
    new = np.r_[True, (rows[1:] != rows[:-1]) | (places[1:] != places[:-1])]
    rows, places = rows[new], places[new]
    begin = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    lists = pa.ListArray.from_arrays(pa.array(np.r_[begin, len(rows)].astype(np.int32)), pa.array(places))
    return pa.table({"row": rows[begin], "places": lists})


def recurring_places(df: DataFrame, find: Callable, fragments: int) -> DataFrame:
    """(row, places): for each row, its places (array<array<int>>) whose key occurs elsewhere too.

    `find(batch)` turns a record batch of `df` into (row ids int64, places int32, keys
    uint64) arrays. Places are not negative. Rows without a recurring key don't appear.
    One task holds the keys of one of the `fragments`.
    """
    met = df.mapInArrow(_deal(find, fragments), _DEALT).groupBy("fragment").applyInArrow(_meet, _MET)
    gathered = met.groupBy("slice").applyInArrow(_gather, "row long, places array<int>")
    # Rows that share an id are copies with the same places, which are kept once.
    return gathered.groupBy("row").agg(F.collect_set("places").alias("places"))
