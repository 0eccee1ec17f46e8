"""Class signatures, drift between captures and risk ranking against plain counts, on invented rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from quarry.operators.association import class_signatures
from quarry.operators.classify import risk_lift
from quarry.operators.drift import drift_report
from quarry.operators.tables import with_position


def test_signatures_match_plain_counts(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aaaab"), [f"{c}={rng.randrange(3)}" for c in "pqrs" if rng.random() < 0.9]) for _ in range(400)]
    rows += [("rare", ["p=9", "q=1", "q=1", None]), ("rare", ["p=9", "r=0"]), (None, ["p=9"]), ("none", []), ("a", None)]
    sizes, inside, anywhere = Counter(c for c, _ in rows), Counter(), Counter()
    for name, items in rows:
        held = sorted({i for i in items or [] if i is not None})
        for found in itertools.chain.from_iterable(itertools.combinations(held, k) for k in range(1, len(held) + 1)):
            inside[name, found] += 1
            anywhere[found] += 1
    want = {
        (c, x, sizes[c], n, anywhere[x], n / anywhere[x])
        for (c, x), n in inside.items()
        if c is not None and n >= math.ceil(0.25 * sizes[c]) and n / anywhere[x] >= 0.5
    }
    baskets = spark.createDataFrame(rows, "class string, features array<string>").repartition(3)
    got = [(r[0], tuple(r[1]), *r[2:]) for r in class_signatures(baskets, "class", 0.25, 0.5).collect()]
    assert len(got) == len(want) and set(got) == want
    assert ("rare", ("p=9",), 2, 2, 3, 2 / 3) in want
    assert class_signatures(baskets.limit(0), "class", 0.25, 0.5).collect() == []


def test_drift_matches_plain_shares(spark):
    rng = np.random.default_rng(1)
    column = lambda n, shift: [None if v < 0.1 else float("nan") if v < 0.2 else round(float(v * 9 + shift), 1) for v in rng.random(n)]
    old = list(zip(column(300, 0), rng.choice(["x", "X", "y"], 300).tolist(), [None] * 300, range(300)))
    new = list(zip(column(200, 2), rng.choice(["x", "z"], 200).tolist(), [1] * 200, range(200)))
    schema = "v double, s string, empty int, id bigint"
    report = drift_report(spark.createDataFrame(old, schema).repartition(4), spark.createDataFrame(new, schema).repartition(3), {"id"})
    found = {r["column"]: tuple(r)[1:] for r in report.collect()}
    a, b = (np.array([r[0] for r in rows if r[0] is not None and r[0] == r[0]]) for rows in (old, new))
    gap = max(abs((a <= v).mean() - (b <= v).mean()) for v in np.union1d(a, b))
    assert found["v"] == pytest.approx((1 - len(a) / 300, 1 - len(b) / 200, ((b < a.min()) | (b > a.max())).sum(), gap))
    x, z = Counter(r[1] for r in old), Counter(r[1] for r in new)
    assert found["s"] == pytest.approx((0, 0, z["z"], sum(abs(x[k] / 300 - z[k] / 200) for k in {*x, *z}) / 2))
    assert found["empty"] == (1.0, 0.0, 200, None)
    assert set(found) == {"v", "s", "empty"}


def test_positions_follow_the_order(spark):
    df = spark.createDataFrame([(i * 7 % 50, i) for i in range(500)], "a int, place int").repartition(5)
    rows = with_position(df, [F.desc("a"), "place"]).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(500))
    assert [(-r["a"], r["place"]) for r in rows] == sorted((-r["a"], r["place"]) for r in rows)
    assert with_position(df.limit(0), ["a"]).collect() == []


@pytest.mark.parametrize("n", [40, 1500])
def test_lift_ranks_leavers_first(spark, n):
    rng = random.Random(n)
    rows = [(i, "yes" if (x := rng.random()) + rng.gauss(0, 0.1) > 0.8 else "no", Vectors.dense(x, 1.0)) for i in range(n)]
    df = spark.createDataFrame([*rows, (n, "maybe", Vectors.dense(0.5, 1.0))], ["id", "label", "features"])
    table = risk_lift(df, "yes", "no", ["id"]).collect()
    sizes = [r["n"] for r in table]
    assert [r["decile"] for r in table] == list(range(1, 11)) and sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1
    held = [r for r in table if r["n"]]
    assert all(a["min_risk"] >= b["max_risk"] for a, b in zip(held, held[1:]))
    assert all(r["max_risk"] is None and r["rate"] is None for r in table if not r["n"])
    if n > 1000:
        assert sum(r["n_left"] for r in table[:3]) > 0.7 * sum(r["n_left"] for r in table)
        assert sum(r["lift"] * r["n"] for r in table) == pytest.approx(sum(sizes))
