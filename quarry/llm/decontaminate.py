"""Find passages of benchmark items in documents, exact or edited.

Every stretch of a document as long as an item could be a copy of it. Candidates are
stretches that share a short run of words with the item, which any copy within the
allowed edits must. They are compared by locality-sensitive hashing:

* The CGK embedding walks over a sequence of words and repeats a word or moves on, as
  random bits tell that depend on the word and the step. Two sequences a few edits apart soon walk
  in step again, so a small edit distance becomes a small Hamming distance.
* A signature samples a few steps of the walk. Walks drift apart over many edits, so a long item is
  signed in pieces. Where a piece agrees in one of many independent signatures, the whole item is
  compared exactly, by edit distance over words.

Case and ASCII punctuation don't count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words

SAMPLED_STEPS = 3
SLICE = 1 << 20
#: Benchmark text that is sent to the workers at once; a larger benchmark takes several passes.
PART_BYTES = 16 << 20
LONGEST_RUN = 3
#: Longest piece of an item that is signed as one.
PIECE_WORDS = 60
LEAST_SIGNATURES = 32


def signatures(sequences: np.ndarray, lengths: np.ndarray, repeats: int) -> np.ndarray:
    """CGK signatures (one column per repeat) of word-hash rows padded with zeros.

    Steps are sampled from the first two per word of the sequence's own length.
    """
    rows = np.arange(len(sequences))
    padded = np.concatenate([sequences, np.zeros((len(sequences), 1), np.uint64)], 1)
    steps = 2 * int(lengths.max(initial=0))
    out = np.zeros((len(sequences), repeats), np.uint64)
    rng = np.random.default_rng(20)
    for repeat in range(repeats):
        places = (rng.random(SAMPLED_STEPS)[None] * 2 * lengths[:, None]).astype(np.int64)
        keys = rng.integers(0, 1 << 63, max(steps, 1), np.uint64)
        at, seen = np.zeros(len(sequences), np.int64), np.zeros((len(sequences), SAMPLED_STEPS), np.uint64)
        for step in range(places.max(initial=-1) + 1):
            symbol = padded[rows, at]
            sampled = places == step
            seen[sampled] = np.broadcast_to(symbol[:, None], seen.shape)[sampled]
            at = np.minimum(at + ((symbol * (keys[step] | np.uint64(1))) >> np.uint64(63)).astype(np.int64), padded.shape[1] - 1)
        out[:, repeat] = words.run_hashes(np.append(seen.ravel(), np.uint64(0)), SAMPLED_STEPS)[:: SAMPLED_STEPS][: len(sequences)]
    return out


def edits_within(item: np.ndarray, text: np.ndarray) -> int:
    """Least number of word edits that turn `item` into some part of `text`."""
    if len(text) >= len(item) and any((text[k : k + len(item)] == item).all() for k in np.flatnonzero(text[: len(text) - len(item) + 1] == item[0])):
        return 0
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for k, word in enumerate(item, 1):
        step = np.concatenate([[k], np.minimum(row[:-1] + (text != word), row[1:] + 1)])
        # Insertions run along the row: the least of earlier cells plus their distance.
        row = np.minimum.accumulate(step - places) + places
    return int(row.min())


@dataclass
class Items:
    """Benchmark items prepared for search: words, runs that any near copy shares, and their signed pieces.

    A piece has its item, its first word there, its length and its signatures; runs name the piece they begin in.
    """

    ids: list
    sequences: list[np.ndarray]
    allowed: list[int]
    runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    item: np.ndarray
    begin: np.ndarray
    lengths: np.ndarray
    signatures: np.ndarray


def _pad(sequences: list[np.ndarray], lengths: np.ndarray) -> np.ndarray:
    out = np.zeros((len(sequences), int(lengths.max(initial=0))), np.uint64)
    for row, sequence in zip(out, sequences):
        row[: len(sequence)] = sequence
    return out


def signatures_for(percent: int) -> int:
    """Signatures per piece that find nearly every copy of which edits leave `percent` % of the words.

    A sampled step agrees with a chance of about the cube of that share, measured on pieces of full length.
    """
    agree = min(percent / 100, 0.99) ** (3 * SAMPLED_STEPS)
    return max(LEAST_SIGNATURES, math.ceil(math.log(0.01) / math.log1p(-agree)))


def _cuts(length: int) -> list[tuple[int, int]]:
    """(first word, length) of the even pieces of an item."""
    pieces = -(-length // PIECE_WORDS)
    bounds = [k * length // pieces for k in range(pieces + 1)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def prepare_items(rows: list[tuple[object, str]], percent: int, repeats: int) -> Items:
    """`percent` is the share of an item's words that edits may leave unchanged at least."""
    found = words.split(pa.array([text for _, text in rows], pa.string()), lower=True, separators=words.NOT_ALPHANUMERIC)
    sequences = np.split(found.hashes(), found.first[1:-1]) if rows else []
    kept = [(i, s) for (i, _), s in zip(rows, sequences) if len(s)]
    ids, sequences = [i for i, _ in kept], [s for _, s in kept]
    lengths = np.array([len(s) for s in sequences], np.int64)
    allowed = lengths * (100 - percent) // 100
    # With e edits, some e + 1 parts of the item are whole, so one run is at least this long.
    run_lengths = np.clip(-(-(lengths - allowed) // (allowed + 1)), 1, LONGEST_RUN) if len(lengths) else lengths
    pieces = [(k, *cut) for k, n in enumerate(lengths.tolist()) for cut in _cuts(n)]
    item, begin, sizes = np.array(pieces, np.int64).reshape(-1, 3).T
    first = np.cumsum(sizes) - sizes
    item_first = np.cumsum(lengths) - lengths
    runs = {}
    for n in np.unique(run_lengths).tolist():
        parts = [(words.run_hashes(sequences[k], n), k) for k in np.flatnonzero(run_lengths == n)]
        hashes = np.concatenate([h for h, _ in parts])
        owner = np.concatenate([np.full(len(h), k) for h, k in parts])
        place = item_first[owner] + np.concatenate([np.arange(len(h)) for h, _ in parts])
        piece = np.searchsorted(first, place, "right") - 1
        order = np.argsort(hashes, kind="stable")
        runs[n] = hashes[order], piece[order], (place - first[piece])[order]
    signed = signatures(_pad([sequences[k][a : a + n] for k, a, n in pieces], sizes), sizes, repeats)
    return Items(ids, sequences, allowed.tolist(), runs, item, begin, sizes, signed)


def _candidates(found: words.Words, hashes: np.ndarray, items: Items) -> np.ndarray:
    """Distinct (piece, first word) of stretches that share a run with a piece of an item at the same offset."""
    out = [np.zeros((0, 2), np.int64)]
    for n, (runs, owner, offset) in items.runs.items():
        seen = words.run_hashes(hashes, n)
        left = np.searchsorted(runs, seen)
        at = np.flatnonzero((runs[left.clip(max=len(runs) - 1)] == seen) & words.inside_one_text(found, n))
        left, right = left[at], np.searchsorted(runs, seen[at], "right")
        entry = np.repeat(left - np.concatenate([[0], np.cumsum(right - left)[:-1]]), right - left) + np.arange((right - left).sum()) if len(at) else at
        at = np.repeat(at, right - left)
        start = np.maximum(at - offset[entry], found.first[found.owner[at]])
        out.append(np.stack([owner[entry], start], 1))
    return np.unique(np.concatenate(out), axis=0)


def search(texts: pa.Array, items: Items) -> list[tuple[int, int, int, int]]:
    """(text, item, first word, edits): the best match of each item in each text that has one."""
    found = words.split(texts, lower=True, separators=words.NOT_ALPHANUMERIC)
    hashes = found.hashes()
    pairs = _candidates(found, hashes, items)
    best, compared = {}, set()
    for block in np.array_split(pairs, len(pairs) // 4096 + 1):
        if not len(block):
            continue
        piece, start = block.T
        text, item, lengths = found.owner[start], items.item[piece], items.lengths[piece]
        stretches = [hashes[a : min(a + n, found.first[t + 1])] for a, n, t in zip(start, lengths, text)]
        agree = (signatures(_pad(stretches, lengths), lengths, items.signatures.shape[1]) == items.signatures[piece]).any(1)
        # Where the whole item would begin.
        start = np.maximum(start - items.begin[piece], found.first[text])
        for k in np.flatnonzero(agree):
            t, i, at = int(text[k]), int(item[k]), int(start[k])
            if best.get((t, i), (0, 1))[1] == 0 or (i, at) in compared:
                continue
            compared.add((i, at))
            sequence, slack = items.sequences[i], items.allowed[i]
            near = hashes[max(found.first[t], at - slack) : min(found.first[t + 1], at + len(sequence) + slack)]
            # Each word that the text lacks is an edit.
            if (~np.isin(sequence, near)).sum() > slack:
                continue
            edits = edits_within(sequence, near)
            if edits <= slack and edits < best.get((t, i), (0, slack + 1))[1]:
                best[t, i] = at - int(found.first[t]), edits
    return [(t, i, start, edits) for (t, i), (start, edits) in sorted(best.items())]


def _search_all(items: Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in words.slices(batch, "text", SLICE)):
            hits = search(rows.column("text"), items)
            text, item, start, edits = zip(*hits) if hits else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id").take(pa.array(text, pa.int64())),
                    pa.array([items.ids[i] for i in item], pa.int64()),
                    pa.array(start, pa.int64()),
                    pa.array(edits, pa.int64()),
                    pa.array([len(items.sequences[i]) for i in item], pa.int64()),
                ],
                ["id", "item_id", "first_word", "edits", "item_words"],
            )

    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, percent: int = 80, repeats: int | None = None) -> DataFrame:
    """(id, item_id, first_word, edits, item_words) for each benchmark item found in each document.

    An item counts as found where at most (100 - percent) % of its words are edited. At least 95
    of 100 copies with that many scattered edits are found, whatever the item's length, and all exact
    ones. `repeats` is the number of signatures for each piece of an item; by default it follows from
    `percent`, and grows fast as that falls: 32 at 80, 112 at 70, 455 at 60. Items (item_id, text) without a word match nothing; repeated items and documents are all
    reported. Null texts contain nothing. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, item_id long, first_word long, edits long, item_words long"
    tests = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    repeats = repeats or signatures_for(percent)
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    found = None
    for part in range(parts):
        own = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        hits = rows.mapInArrow(_search_all(prepare_items([tuple(r) for r in own], percent, repeats)), schema)
        found = hits if found is None else found.unionByName(hits)
    return found
