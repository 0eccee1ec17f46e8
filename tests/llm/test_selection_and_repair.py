"""Importance resampling, global ranks, nearest neighbours and conversation repair against brute-force versions.

All texts, turns and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import neighbours, radix, repair, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_ranks_follow_all_keys(spark, monkeypatch):
    monkeypatch.setattr(radix, "BLOCK_ROWS", 16)
    rng = random.Random(5)
    rows = [(rng.choice([0, 0, 0, -4, 9_000, None]), rng.choice([-(1 << 63), (1 << 63) - 1, None, i, -i]), i) for i in range(300)]
    table = spark.createDataFrame(rows, "a long, b long, place long").repartition(7)
    found = radix.rank_rows(table, ["a", "b"]).collect()
    order = [tuple((-(1 << 63) if v is None else v) for v in r[:2]) for r in sorted(found, key=lambda r: r["rank"])]
    assert order == sorted(order)
    assert sorted(r["rank"] for r in found) == list(range(1, 301))
    assert sorted(r["place"] for r in found) == list(range(300))
    assert [r["rank"] for r in radix.rank_rows(table.limit(1), ["a"]).collect()] == [1]
    assert radix.rank_rows(table.limit(0), ["a"]).collect() == []


def _features(text: str | None, runs: int) -> list[int]:
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 500 for n in range(1, runs + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("runs", [1, 3])
def test_resampling_scores_and_ranks(spark, runs):
    rng = random.Random(runs)
    draw = lambda n: " ".join(rng.choice(["Apple", "ÄPFEL", "x" * 70, "w%d" % rng.randrange(90), "a-b", "日本"]) for _ in range(n))
    texts = [None, "", " -- ", "one", draw(5_000), *[draw(rng.randrange(60)) for _ in range(80)], "same words here", "same words here"]
    target = [draw(30), None, "Apple apple", ""]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, weight string, rank long").repartition(6)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    features = [_features(t, runs) for t in texts]
    held, wanted = (np.bincount(np.array(sum(f, []), int), minlength=500).tolist() for f in (features, [_features(t, runs) for t in target]))
    gains = [math.floor(1000 * math.log((t + 1) * (sum(held) + 500) / ((s + 1) * (sum(wanted) + 500)))) for s, t in zip(held, wanted)]
    expected = {}
    for i, found in enumerate(features):
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long_enough = [i for i, t in enumerate(texts) if len(_features(t, 1)) >= 20]
    ordered = sorted(long_enough, key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(ordered[: 30 * len(ordered) // 100], 1):
        expected[i][3] = rank
    result = resampling.resample(docs, goal, percent=30, runs=runs, buckets=500, seed=7).collect()
    assert {r["id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in result} == expected
    assert len(result) == len(texts)


def test_resampling_of_empty_and_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), (3, "a b " * 20), (3, "a b " * 20)], "doc_id long, text string")
    assert resampling.resample(docs.limit(0), docs).collect() == []
    result = resampling.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in result) == [1, 2, 3]
    assert len({r["score"] for r in result if r["id"] == 3}) == 1


def _exact(rows: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    cosine = lambda v: round(float(v @ rows[query] / np.linalg.norm(v) / np.linalg.norm(rows[query])), 12)
    return sorted((i for i in rows if i != query), key=lambda i: (-cosine(rows[i]), i))[:k]


def test_neighbours_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 24))
    rows = {i: centres[i % 40] + rng.normal(size=24) * 0.4 for i in range(1500)}
    rows |= {i: rows[7] for i in range(2000, 2400)}  # a group of equal vectors
    table = [(i, v.tolist(), "clash") for i, v in rows.items()]
    broken = [None, [], [0.0] * 24, [1.0, None] * 12, [float("nan")] * 24, [float("inf")] * 24]
    table += [(5000 + 50 * i, v, "clash") for i, v in enumerate(broken)] + [(None, [1.0] * 24, "clash"), table[0]]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>, id string").repartition(5)
    found = {}
    for r in neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).orderBy("query", "rank").collect():
        found.setdefault(r["query"], []).append(r["id"])
        pair = rows[r["query"]], rows[r["id"]]
        assert r["score"] == pytest.approx(pair[0] @ pair[1] / np.linalg.norm(pair[0]) / np.linalg.norm(pair[1]), abs=1e-12)
    queries = [i for i in rows if i % 50 == 0]
    assert sorted(found) == queries and all(len(ids) == 5 for ids in found.values())
    assert np.mean([len(set(found[q]) & set(_exact(rows, q, 5))) / 5 for q in queries]) >= 0.9
    assert found[2050] == [7, 2000, 2001, 2002, 2003]


def test_neighbours_with_few_rows(spark):
    table = [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 3.0]), (3, [5.0])]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<float>")
    result = neighbours.nearest_neighbours(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["id"], r["score"]) for r in result] == [(3, 1.0), (2, 0.0), (1, -1.0)]
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).collect() == []
    assert neighbours.nearest_neighbours(vectors, F.lit(False)).collect() == []
    assert neighbours.nearest_neighbours(vectors.limit(1), F.lit(True)).collect() == []


def test_probes_begin_with_the_own_bucket_and_reach_all():
    tables = neighbours.PolytopeTables(width=3, hashes=2, tables=2)
    vectors = np.random.default_rng(0).normal(size=(9, 3))
    everything = tables.probes(vectors, 1, tables.buckets)
    assert (np.sort(everything, axis=1) == np.arange(tables.buckets)).all()
    assert (everything[:, :5] == tables.probes(vectors, 1, 5)).all()


def _best_repair(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """Try every edit of every row and up to two inserted messages before each and at the end."""
    found = []
    choices = [["D"] if fault in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for _, fault in rows]
    gaps = [g for n in range(3) for g in itertools.product("ua", repeat=n)]
    for edits in itertools.product(*choices):
        for inserted in itertools.product(gaps, repeat=len(rows) + 1):
            roles, audit, cost = "", "", 0
            for i in range(len(rows) + 1):
                roles, audit, cost = roles + "".join(inserted[i]), audit + "I" * len(inserted[i]), cost + 2 * len(inserted[i])
                if i < len(rows):
                    roles += "" if edits[i] == "D" else rows[i][0] if edits[i] == "K" else edits[i][1]
                    cost += {"D": 3, "K": 0, "R": 2}[edits[i][0]] + (edits[i] != "D" and rows[i][1] == "truncated")
                    audit += edits[i][0]
            if re.fullmatch("(s?(ua)+)?", roles):
                found.append((cost, audit))
    return min(found)


def test_cheapest_edits_match_all_edits(monkeypatch):
    rng = random.Random(1)
    rows = lambda n: [(rng.choice("suatx"), rng.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(n)]
    short = [rows(n) for n in (0, 1, 1, 1, 2, 2, 2, 2, 2, 3, 3, 3)]
    assert [repair.cheapest_edits(r) for r in short] == [_best_repair(r) for r in short]
    many = [rows(n) for n in (7, 30, 48, 49, 96, 400)]
    whole = [repair.cheapest_edits(r) for r in many]
    for block in (1, 2, 5):  # cutting the integers elsewhere changes nothing
        monkeypatch.setattr(repair, "BLOCK", block)
        assert [repair.cheapest_edits(r) for r in many] == whole


def test_conversations_are_repaired(spark):
    turns = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes"), (1, 2, "assistant", "Yes"), (1, 5, "user", None), (1, None, "system", "Be kind!"),
        (2, 0, "assistant", "Hello. \n"), (3, 4, None, "\t"), (None, 0, "user", "Well?"), (None, 1, "assistant", "x" * 100_000 + "."),
    ]
    table = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, cost string").repartition(3)
    found = {r["conversation"]: r.asDict(recursive=True) for r in repair.repair_conversations(table).collect()}
    counts = lambda r: [r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits")]
    assert counts(found[1]) == [2, 1, 1, 1, 1, 7, "KKKDD"]
    assert [m["role"] for m in found[1]["messages"]] == ["system", "user", "assistant"]
    assert counts(found[2]) == [0, 0, 0, 0, 0, 2, "IK"]
    assert found[2]["messages"] == [{"role": "user", "text": ""}, {"role": "assistant", "text": "Hello. \n"}]
    assert counts(found[3]) == [0, 1, 0, 0, 0, 3, "D"] and found[3]["messages"] == []
    assert counts(found[None]) == [0, 0, 0, 0, 0, 0, "KK"]
    assert repair.repair_conversations(table.limit(0)).collect() == []
