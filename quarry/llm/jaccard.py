"""Exact Jaccard self-join of documents on word shingles, by vertical partitioning.

The shingles of all documents form one global order. That order is cut into
fragments, each fragment is counted on its own, and the partial counts are
summed per document and per pair:

1. Every document's shingles are dealt to fragments by hash range. A fragment
   finds which of its shingles occur in more than one document. Summed over the
   fragments, a document that shares fewer than `similarity` of its shingles
   cannot link with anything and leaves. Equal sets become one class.
2. What remains is ordered by document frequency. Two sets that reach the
   similarity share a shingle among the rarest few of each, so documents meet
   only there, in groups named by their least document.
3. Every document is paired with its group's least document. The shingles of both
   meet fragment by fragment, each fragment counts its part of the overlap, and the
   parts are summed per pair. Large groups are spread over tasks by fragment and by lot.
4. Documents that don't link with their group's least one are compared with the rest of
   the group in blocks. There overlaps are matrix products of 0/1 rows, one product per
   range of shingles, added up. A block hands on only the links that join its documents,
   never all its pairs.

No pair that reaches the similarity is lost, and copies cost one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words
from quarry.llm.components import connected_components
from quarry.llm.store import fragment_count, materialize

SLICE = 2 << 20
BLOCK_TOKENS = 1 << 18
COLUMNS = 2048
FRAGMENT_BITS = 3
PAIR_FRAGMENTS = 1 << FRAGMENT_BITS
PAIRS_PER_LOT = 1000


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as 64-bit hashes: (tokens, first token of each text).

    Tokens of a text are in ascending order; at most 65,536 texts go in one call. A text with fewer than `size` words has its
    whole word sequence as its only shingle, and a text without words has none.
    """
    found = words.split(texts, lower=True)
    hashes, counts = found.hashes(), found.counts
    runs = words.run_hashes(hashes, size)
    inside = words.inside_one_text(found, size)
    owners, tokens = [found.owner[: len(runs)][inside]], [runs[inside]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            owners.append(short)
            tokens.append(words.run_hashes(hashes, n)[found.first[short]])
    owner, token = np.concatenate(owners).astype(np.uint16), np.concatenate(tokens)
    order = np.argsort(token)
    order = order[np.argsort(owner[order], kind="stable")]
    owner, token = owner[order], token[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (token[1:] != token[:-1])][: len(token)]
    return token[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, 50_000):
        yield from words.slices(batch.slice(start, 50_000), "text", SLICE)


_PART = "fragment int, slice long, ids binary, sizes binary, marks binary, shared binary, owners binary, tokens binary"
_COUNTED = "slice long, ids binary, sizes binary, marks binary, shared binary, counts binary"


def _deal(fragments: int, size: int):
    """Map side of the first count: per slice of documents, one row for each fragment.

    Shingles that several documents of the slice hold are settled here and go on
    once, without an owner, so a very common shingle is one entry per slice.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in _rows(batch)):
            tokens, first = shingle_sets(rows.column("text"), size)
            ids = rows.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
            sizes = np.diff(first)
            owner = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
            sums = np.zeros(len(tokens) + 1, np.uint64)
            np.cumsum(words.mix(tokens), out=sums[1:])
            marks = sums[first[1:]] - sums[first[:-1]]
            order = np.argsort(tokens)
            tokens, owner = tokens[order], owner[order]
            new = np.r_[True, tokens[1:] != tokens[:-1]][: len(tokens)]
            copies = np.diff(np.r_[np.flatnonzero(new), len(tokens)])
            common = np.repeat(copies > 1, copies)
            shared = np.bincount(owner[common], minlength=len(ids))
            tokens, owner = tokens[new], np.where(copies > 1, -1, owner[new]).astype(np.int32)
            cuts = np.searchsorted(tokens, np.arange(fragments, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // fragments))
            cuts = np.append(cuts, len(tokens))
            # Names the slice when its counts come back.
            name = int((words.run_hashes(ids.view(np.uint64), len(ids))[0] ^ marks.sum()).astype(np.int64))
            home = name % fragments
            out = []
            for k in np.union1d(np.flatnonzero(np.diff(cuts)), home).tolist():
                own = owner[cuts[k] : cuts[k + 1]]
                named = np.unique(own[own >= 0])
                out.append(
                    (
                        k,
                        name,
                        (ids if k == home else ids[named]).tobytes(),
                        sizes.astype(np.int64).tobytes() if k == home else b"",
                        marks.tobytes() if k == home else b"",
                        shared.astype(np.int64).tobytes() if k == home else b"",
                        (own if k == home else np.where(own >= 0, np.searchsorted(named, own), -1)).astype(np.int32).tobytes(),
                        tokens[cuts[k] : cuts[k + 1]].astype(np.uint32).tobytes(),
                    )
                )
            names = ["fragment", "slice", "ids", "sizes", "marks", "shared", "owners", "tokens"]
            kinds = [pa.int32(), pa.int64()] + [pa.binary()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), kinds)], names)

    return deal


def _count_fragment(table: pa.Table) -> pa.Table:
    """How many shingles of the fragment each document shares, one row for each slice of documents."""
    parts = table.select(["ids", "owners", "tokens"]).to_pydict()
    starts = np.cumsum([0, *(len(x) // 8 for x in parts["ids"])])
    tokens = np.concatenate([np.frombuffer(x, np.uint32) for x in parts["tokens"]])
    owners = np.concatenate(
        [np.where((own := np.frombuffer(x, np.int32)) >= 0, own + at, -1) for x, at in zip(parts["owners"], starts)]
    )
    order = np.argsort(tokens)
    tokens, owners = tokens[order], owners[order]
    begin = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]][: len(tokens)])
    length = np.diff(np.r_[begin, len(tokens)])
    common = np.repeat(length > 1, length) & (owners >= 0)
    shared = np.bincount(owners[common], minlength=starts[-1]).astype(np.int64)
    counts = [shared[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
    return table.select(["slice", "ids", "sizes", "marks", "shared"]).append_column("counts", pa.array(counts, pa.binary()))


def _sum_slice(table: pa.Table) -> pa.Table:
    """(id, size, mark, shared) of a slice's documents, from the counts of all fragments."""
    parts = {name: table.column(name).to_pylist() for name in table.column_names}
    join = lambda name: np.concatenate([np.frombuffer(x, np.int64) for x in parts[name]])
    ids, at = np.unique(join("ids"), return_inverse=True)
    shared = np.bincount(at, weights=join("counts"), minlength=len(ids)).astype(np.int64)
    home = np.concatenate([np.frombuffer(x, np.int64) for x, known in zip(parts["ids"], parts["sizes"]) if known])
    return pa.table({"id": home, "size": join("sizes"), "mark": join("marks"), "shared": shared[np.searchsorted(ids, home)] + join("shared")})


def profile(docs: DataFrame, size: int = 5) -> DataFrame:
    """(id, size, mark, shared) of every row of docs (id, text).

    `size` is the number of distinct shingles, `mark` a hash of the whole set, and
    `shared` how many of its shingles some other document holds (never too few).
    """
    fragments = fragment_count(docs)
    dealt = docs.select("id", "text").mapInArrow(_deal(fragments, size), _PART)
    counted = dealt.groupBy("fragment").applyInArrow(_count_fragment, _COUNTED)
    summed = counted.groupBy("slice").applyInArrow(_sum_slice, "id long, size long, mark long, shared long")
    whole = summed.groupBy("id").agg(F.max(F.struct("size", "mark")).alias("set"), F.sum("shared").alias("shared"))
    return whole.select("id", "set.size", "set.mark", "shared")


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in _rows(batch)):
            tokens, first = shingle_sets(rows.column("text"), size)
            # Tokens ascend within a text, so each fragment is one range of them.
            owner = np.repeat(np.arange(rows.num_rows), np.diff(first))
            fragment = (tokens >> np.uint64(64 - FRAGMENT_BITS)).astype(np.int64)
            cuts = np.searchsorted(owner * PAIR_FRAGMENTS + fragment, np.arange(rows.num_rows * PAIR_FRAGMENTS + 1))
            # With the top bit turned, signed numbers keep the order of the hashes.
            signed = (tokens ^ np.uint64(1 << 63)).view(np.int64)
            parts = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(signed))
            texts = pa.array(np.arange(rows.num_rows + 1, dtype=np.int32) * np.int32(PAIR_FRAGMENTS))
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.ListArray.from_arrays(texts, parts)], ["id", "parts"])

    return sets


def _bit_rows(sets: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
    """One 0/1 row per set over a sorted range of shingles."""
    out = np.zeros((len(sets), len(columns)), np.float32)
    for row, tokens in zip(out, sets):
        part = tokens[np.searchsorted(tokens, columns[0]) : np.searchsorted(tokens, columns[-1], "right")]
        row[np.searchsorted(columns, part)] = 1
    return out


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of sorted sets, summed over fragments of their shingle order."""
    order = np.intersect1d(np.concatenate(left), np.concatenate(right))
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(order), COLUMNS):
        columns = order[start : start + COLUMNS]
        keep = [x[np.isin(x, columns, assume_unique=True)] for x in left], [x[np.isin(x, columns, assume_unique=True)] for x in right]
        total += _bit_rows(keep[0], columns) @ _bit_rows(keep[1], columns).T
    return total


def _link_block(percent: int):
    def link(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block.side == 0], block[block.side == 1]
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a, b = left.id.to_numpy(), right.id.to_numpy()
        common = overlaps(list(left.tokens), list(right.tokens))
        union = left.tokens.map(len).to_numpy()[:, None] + right.tokens.map(len).to_numpy()[None] - common
        linked = (100 * common >= percent * union) & (a[:, None] != b[None])
        # Each document of one side hangs on the first partner on the other, and partners that share one hang together.
        parent = {x: x for x in (*a, *b)}

        def root(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        out = []
        for i in np.flatnonzero(linked.any(1)):
            for j in np.flatnonzero(linked[i]):
                x, y = root(a[i]), root(b[j])
                if x != y:
                    parent[max(x, y)] = min(x, y)
                    out.append((a[i], b[j]))
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return link


def _meeting_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(leader, id): documents that share one of their rarest shingles, under the least of them."""
    held = sets.select("id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    frequency = held.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    ordered = (
        held.join(frequency, "token")
        .groupBy("id", "n")
        .agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("common"))
        # The n - size(common) shingles that nobody else holds come first in the order.
        .withColumn("reach", F.expr(f"cast(n * {100 - percent} div 100 + 1 - (n - size(common)) as int)"))
        .where("reach > 0")
        .select("id", F.explode(F.slice("common", F.lit(1), F.col("reach"))).alias("first"))
        .select("id", F.col("first.token").alias("token"))
    )
    ordered = materialize(ordered)
    leaders = ordered.groupBy("token").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    return ordered.join(leaders, "token").select("leader", "id").distinct()


def _leader_overlaps(groups: DataFrame, parts: DataFrame) -> DataFrame:
    """(leader, id, n, m, both): set sizes and overlap of every document and its leader, summed over fragments.

    A group's documents are dealt to lots, and each lot has its own copy of the leader's shingles,
    so no task has to hold a whole group.
    """
    lots = groups.groupBy("leader").agg(F.ceil(F.count("*") / PAIRS_PER_LOT).cast("int").alias("lots"))
    dealt = groups.where("id <> leader").join(lots, "leader").withColumn("lot", F.pmod(F.xxhash64("id"), F.col("lots")).cast("int"))
    members = dealt.join(parts, "id").select("leader", "lot", "id", F.posexplode("parts").alias("fragment", "tokens"))
    leaders = lots.join(parts.withColumnRenamed("id", "leader"), "leader")
    leaders = leaders.select("leader", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("lot"), "parts")
    leaders = leaders.select("leader", "lot", F.posexplode("parts").alias("fragment", "lead"))
    counted = members.join(leaders, ["leader", "lot", "fragment"]).select(
        "leader", "id", F.size("tokens").alias("n"), F.size("lead").alias("m"), F.size(F.array_intersect("tokens", "lead")).alias("both")
    )
    return counted.groupBy("leader", "id").agg(*[F.sum(c).alias(c) for c in ("n", "m", "both")])


def _links(parts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect every component of the documents in parts (id, parts: shingles by fragment)."""
    sets = parts.select("id", F.flatten("parts").alias("tokens"))
    groups = materialize(_meeting_groups(sets, percent))
    linked = (100 * F.col("both") >= percent * (F.col("n") + F.col("m") - F.col("both"))).alias("linked")
    tested = materialize(_leader_overlaps(groups, parts).select("leader", "id", "n", linked))
    # Members linked with the leader are connected already. The others still have to meet all members.
    blocks = lambda n: F.greatest(F.lit(1), F.ceil(n / BLOCK_TOKENS)).cast("int")
    open_groups = (
        tested.groupBy("leader")
        .agg(blocks(F.sum(F.when(~F.col("linked"), F.col("n")).otherwise(0))).alias("rows"), blocks(F.sum("n")).alias("cols"),
             F.count_if(~F.col("linked")).alias("loose"), F.count("*").alias("all"))
        .where("loose > 0 and all > 1")
    )
    placed = tested.join(open_groups, "leader")
    own = F.pmod(F.xxhash64("id"), F.col("rows")), F.pmod(F.xxhash64("id"), F.col("cols"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    loose = placed.where(~F.col("linked")).select("leader", "id", own[0].cast("int").alias("row"), each("cols").alias("col"), F.lit(0).alias("side"))
    everyone = placed.select("leader", "id", own[1].cast("int").alias("col"), each("rows").alias("row"), F.lit(1).alias("side"))
    tiles = loose.unionByName(everyone).join(sets, "id")
    found = tiles.groupBy("leader", "row", "col").applyInPandas(_link_block(percent), "a long, b long")
    return tested.where("linked").select(F.col("leader").alias("a"), F.col("id").alias("b")).union(found)


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of `percent` or more.

    Returns one row (id, size, component) per id: the number of distinct shingles and
    the least id reachable over links, itself included. Words are split at ASCII white
    space, and A-Z count as a-z. Texts without words, and null texts, have size 0
    and link with nothing. Rows that repeat an id are one document, with all their text's
    shingles counted for one of them; rows without an id are left out. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    profiles = materialize(profile(docs, shingle_words))
    near = profiles.where(f"size > 0 and 100 * shared >= {percent} * size")
    classes = materialize(near.groupBy("size", "mark").agg(F.min("id").alias("first")))
    sets = docs.join(classes.select(F.col("first").alias("id")), "id", "left_semi").mapInArrow(_sets(shingle_words), "id long, parts array<array<long>>")
    components = connected_components(_links(materialize(sets), percent))
    reached = classes.join(components.withColumnRenamed("node", "first"), "first", "left")
    reached = reached.select("size", "mark", F.coalesce("component", "first").alias("component"))
    return profiles.join(reached, ["size", "mark"], "left").select(
        "id", "size", F.when(F.col("size") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component")
    )
