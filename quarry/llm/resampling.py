"""Importance resampling: draw the documents whose words look most like a target collection.

A feature is a run of consecutive words, hashed to one of a fixed number of
buckets. How much more frequent a bucket is in the target than in the documents is its gain;
a document's weight is its mean gain. Gumbel noise, drawn from the document's id, turns the
highest scores into a random draw without replacement that favours high weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.radix import rank_rows
from quarry.llm.store import materialize
from quarry.llm.words import NOT_ALPHANUMERIC, inside_one_text, slices, split

BUCKETS = 10_000
_LONG = 48


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _extend(sums: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 sums carried on over the bytes between starts and ends, one byte of all words at a time."""
    sizes, state = ends - starts, ~sums
    active = np.flatnonzero(sizes <= _LONG)
    for k in range(_LONG):
        active = active[sizes[active] > k]
        if not len(active):
            break
        state[active] = _CRC[(state[active] ^ data[starts[active] + k]) & 255] ^ (state[active] >> 8)
    state = ~state
    for i in np.flatnonzero(sizes > _LONG):
        state[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes(), int(sums[i]))
    return state


def _features(texts: pa.Array, runs: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of every run of 1, then 2, ... `runs` words."""
    words = split(texts, lower=True, separators=NOT_ALPHANUMERIC)
    owner, sums, space = words.owner, np.zeros(len(words), np.uint32), np.frombuffer(b" ", np.uint8)
    for n in range(1, runs + 1):
        if n > 1:
            sums = sums[: max(0, len(words) - n + 1)]
            sums = _extend(sums, space, np.zeros(len(sums), np.int64), np.ones(len(sums), np.int64))
        sums = _extend(sums, words.data, words.starts[n - 1 :], words.ends[n - 1 :])
        whole = inside_one_text(words, n)
        yield owner[: len(sums)][whole], sums[whole] % buckets


def count_features(docs: DataFrame, text: str = "text", runs: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, n): how many features of all texts fall into each bucket; empty buckets don't appear."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for _, found in _features(part.column("text"), runs, buckets):
                    total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    parts = docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"))


def feature_gains(docs: DataFrame, target: DataFrame, text: str = "text", runs: int = 1, buckets: int = BUCKETS) -> list[int]:
    """Each bucket's log ratio of frequencies in target and documents, in thousandths, counts smoothed by one."""
    held, wanted = ({r.bucket: r.n for r in count_features(table, text, runs, buckets).collect()} for table in (docs, target))
    all_held, all_wanted = float(sum(held.values()) + buckets), float(sum(wanted.values()) + buckets)
    ratio = lambda b: (wanted.get(b, 0) + 1.0) * all_held / ((held.get(b, 0) + 1.0) * all_wanted)
    return [math.floor(1000 * math.log(ratio(b))) for b in range(buckets)]


def weigh_documents(docs: DataFrame, gains: list[int], id: str = "doc_id", text: str = "text", runs: int = 1) -> DataFrame:
    """(id, n_words, n_features, weight): the floored mean gain of each document's features, 0 without any."""
    scores = np.array(gains, np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                size = part.num_rows
                features, total, words = np.zeros(size, np.int64), np.zeros(size, np.int64), None
                for owner, found in _features(part.column("text"), runs, len(scores)):
                    counts = np.bincount(owner, minlength=size)
                    words = counts if words is None else words
                    features += counts
                    total += np.bincount(owner, weights=scores[found], minlength=size).astype(np.int64)
                columns = [part.column("id"), words, features, total // np.maximum(features, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 10,
    least_words: int = 20, runs: int = 1, buckets: int = BUCKETS, seed: int = 2024,
) -> DataFrame:
    """(id, n_words, n_features, weight, score, rank) of every document.

    Of the documents with at least `least_words` words, `percent` in a hundred are
    drawn; their rank counts from 1 down from the highest score, ties going to the smaller
    id. Others have a null rank. Words are runs of letters and digits, A to Z in lower case. A null text
    has no words. Ids are integers; a null id draws noise of its own and ranks before others in a tie. Repeated rows are
    scored and drawn each for itself. Other columns are ignored; empty tables give an empty
    result or, as a target, weights that favour rare features.
    """
    weighed = weigh_documents(docs, feature_gains(docs, target, text, runs, buckets), id, text, runs)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = materialize(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))))
    eligible = scored.where(F.col("n_words") >= least_words)
    drawn = eligible.count() * percent // 100
    ranked = rank_rows(eligible.withColumn("falling", F.bitwise_not("score")), ["falling", "id"]).drop("falling")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.withColumn("rank", rank).unionByName(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))
