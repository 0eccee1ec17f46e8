"""Removal of passages that recur word for word, within a document or between documents.

1. Each window of words is represented by the least hash among its short phrases,
   its anchor. Equal windows have equal anchors, so only windows whose anchor
   recurs can recur; that settles most of a corpus with a twelfth of its phrases.
2. The remaining windows are counted whole, which confirms the recurring passages.
3. The passages of a block of documents are compiled into an Aho-Corasick automaton
   over words, and the block streams through it to mark every occurrence. Blocks are the
   automaton's shards: its size follows the block, not the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words
from quarry.llm.recurring import recurring_places
from quarry.llm.store import fragment_count, materialize

PHRASE = 12
PASSAGE_WORDS = 100_000
SLICE = 2 << 20


def _sliding(values: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """pick over every n neighbouring values."""
    width = 1
    while 2 * width <= n:
        values, width = pick(values[:-width], values[width:]), 2 * width
    return pick(values[: len(values) - (n - width)], values[n - width :]) if n > width else values


def anchors(text_words: words.Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(phrase hashes, which phrases are an anchor, the anchor's hash per window; 0 for windows over a border)."""
    phrase = min(PHRASE, window)
    phrases = words.run_hashes(hashes, phrase)
    if len(hashes) < window:
        return phrases, np.zeros(len(phrases), bool), np.zeros(0, np.uint64)
    least = _sliding(phrases, window - phrase + 1, np.minimum)
    least = np.where(words.inside_one_text(text_words, window), np.maximum(least, 1), 0).astype(np.uint64)
    edge = np.zeros(window - phrase, np.uint64)
    return phrases, _sliding(np.r_[edge, least, edge], window - phrase + 1, np.maximum) == phrases, least


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, words.Words]]:
    for rows in words.slices(batch, "text", SLICE):
        yield rows, words.split(rows.column("text"))


def _ids(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("row").to_numpy(zero_copy_only=False)


def _find_anchors(window: int):
    def find(batch: pa.RecordBatch):
        for rows, found in _slices(batch):
            phrases, chosen, _ = anchors(found, found.hashes(), window)
            at = np.flatnonzero(chosen)
            owner = found.owner[at]
            yield _ids(rows)[owner], (at - found.first[owner]).astype(np.int32), phrases[at]

    return find


def _flat(places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of every place in an array<array<int>> column."""
    outer = places.fill_null([]) if places.null_count else places
    inner = outer.flatten()
    sizes = outer.value_lengths().to_numpy(zero_copy_only=False)
    lengths = inner.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.repeat(np.arange(len(outer)), sizes), lengths), inner.flatten().to_numpy(zero_copy_only=False)


def _find_windows(window: int):
    def find(batch: pa.RecordBatch):
        for rows, found in _slices(batch):
            hashes = found.hashes()
            phrases, _, least = anchors(found, hashes, window)
            owner, place = _flat(rows.column("places"))
            known = np.unique(phrases[found.first[owner] + place])
            spots = np.searchsorted(known, least).clip(max=max(0, len(known) - 1))
            at = np.flatnonzero((least > 0) & (known[spots] == least)) if len(known) else np.zeros(0, np.int64)
            owner = found.owner[at]
            yield _ids(rows)[owner], (at - found.first[owner]).astype(np.int32), words.run_hashes(hashes, window)[at]

    return find


def _passages(starts: np.ndarray, window: int) -> Iterator[tuple[int, int]]:
    """Word ranges covered by windows at sorted starts; very long ones in overlapping pieces."""
    if not len(starts):
        return
    breaks = np.flatnonzero(np.diff(starts) > 1) + 1
    for run in np.split(starts, breaks):
        begin, end = int(run[0]), int(run[-1]) + window
        for at in range(begin, end - window + 1, PASSAGE_WORDS):
            yield at, min(end, at + PASSAGE_WORDS + window - 1)


def covered(hashes: np.ndarray, first: np.ndarray, passages: list[tuple[int, int]]) -> np.ndarray:
    """Mark every word of a block of documents that lies in an occurrence of one of the passages.

    Words become characters of a string, so that an automaton over strings works on whole words.
    """
    marks = np.zeros(len(hashes) + 1, np.int64)
    shards, size = [[]], 0
    for passage in passages:
        if size > 5 * PASSAGE_WORDS:
            shards.append([])
            size = 0
        shards[-1].append(passage)
        size += passage[1] - passage[0]
    for shard in filter(None, shards):
        known = np.unique(np.concatenate([hashes[a:b] for a, b in shard]))
        codes = np.searchsorted(known, hashes).clip(max=len(known) - 1)
        codes = np.where(known[codes] == hashes, codes + 1, 0).astype("<u4")
        spell = lambda a, b: codes[a:b].tobytes().decode("utf-32-le", "surrogatepass")
        automaton = ahocorasick.Automaton()
        for a, b in shard:
            automaton.add_word(spell(a, b), b - a)
        automaton.make_automaton()
        for a, b in zip(first[:-1], first[1:]):
            if codes[a:b].any():
                hits = np.array([(end, length) for end, length in automaton.iter(spell(a, b))], np.int64).reshape(-1, 2)
                np.add.at(marks, a + hits[:, 0] - hits[:, 1] + 1, 1)
                np.add.at(marks, a + hits[:, 0] + 1, -1)
    return np.cumsum(marks[:-1]) > 0


def _kept_text(found: words.Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    starts, lengths = found.starts[keep], (found.ends - found.starts)[keep] + 1
    ends = np.cumsum(lengths)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
    data = np.append(found.data, np.uint8(32))[source]
    data[ends - 1] = 32
    kept = np.concatenate([[0], np.cumsum(keep)])[found.first]
    offsets = np.concatenate([[0], ends])[kept]
    last = np.diff(kept) > 0
    # The space after a text's last word goes.
    data = np.delete(data, offsets[1:][last] - 1)
    offsets = offsets - np.concatenate([[0], np.cumsum(last)])
    return pa.Array.from_buffers(pa.large_string(), len(last), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in (part for batch in batches for part in _slices(batch)):
            owner, place = _flat(rows.column("places"))
            starts = np.unique(found.first[owner] + place)
            bounds = np.searchsorted(starts, found.first)
            passages = [p for a, b in zip(bounds[:-1], bounds[1:]) if a < b for p in _passages(starts[a:b], window)]
            gone = covered(found.hashes(), found.first, passages) if passages else np.zeros(len(found), bool)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[found.first])
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(found.counts), pa.array(removed), _kept_text(found, ~gone).cast(pa.string())],
                ["id", "n_words", "n_removed", "text"],
            )

    return remove


def remove_recurring_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, window: int = 35) -> DataFrame:
    """Remove every word covered by a window of `window` words that also starts somewhere else.

    Returns (id, n_words, n_removed, text) for every row; `text` holds the kept words joined by
    single spaces. Words are runs without ASCII white space and are compared as they are. All
    occurrences go, the first included, and windows are judged on the input, not on what is
    left. Null texts have no words. Rows that repeat a whole document lose it like any
    other copy, and null or repeated ids are no obstacle. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.select(F.xxhash64("id", "text").alias("row"), "id", "text")
    fragments = fragment_count(docs, text_column)
    phrases = materialize(recurring_places(rows.select("row", "text"), _find_anchors(window), fragments))
    suspects = rows.select("row", "text").join(phrases, "row")
    passages = materialize(recurring_places(suspects, _find_windows(window), fragments))
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, n_words long, n_removed long, text string"
    return rows.join(passages, "row", "left").mapInArrow(_remove(window), schema)
