"""Baskets, frequent itemsets and rules against brute-force enumeration."""

from __future__ import annotations

import math
from itertools import combinations

from quarry.operators import association as A
from quarry.operators.baskets import baskets_attribute_value, baskets_from_strings

# Invented receipts: nulls, repeats, case and space variants, brackets, an empty basket.
RECEIPTS = [
    (1, "milk", "bread", None, "milk"),
    (2, "Milk", " bread", "[promo] eggs", None),
    (3, "milk", "eggs", "bread", None),
    (4, None, None, None, None),
    (5, "eggs", "milk", None, None),
    (5, "eggs", "milk", None, None),
    (6, "bread", "a,b", "eggs", "milk"),
]


def _brute_force(baskets, min_support):
    n = len(baskets)
    need = math.ceil(min_support * n)
    items = sorted({i for b in baskets for i in b})
    freq = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in combinations(items, size):
            count = sum(1 for b in baskets if set(combo) <= set(b))
            if count >= need:
                freq[combo] = count
                found = True
        if not found:
            break
    return freq, n


def test_clean_baskets(spark):
    df = spark.createDataFrame(RECEIPTS, "id bigint, a string, b string, c string, d string")
    got = {r["id"]: r["items"] for r in baskets_from_strings(df, ["a", "b", "c", "d"], ["id"], output_col="items").collect()}
    assert got[1] == ["milk", "bread"]
    assert got[2] == ["Milk", "bread", "promoeggs"]
    assert got[4] == []
    assert got[6] == ["bread", "a,b", "eggs", "milk"]
    raw = {r["id"]: r["items"] for r in baskets_from_strings(df, ["a", "b", "c", "d"], ["id"], clean=False, output_col="items").collect()}
    assert raw[1] == ["milk", "bread", "null"]
    assert raw[2] == ["Milk", " bread", "[promo] eggs", "null"]


def test_attribute_value_items(spark):
    df = spark.createDataFrame([(1, "S0 [retry]", 0), (2, None, 1)], "id bigint, flag string, land int")
    got = {r["id"]: r["f"] for r in baskets_attribute_value(df, ["flag", "land"], ["id"], output_col="f").collect()}
    assert got == {1: ["flag=S0retry", "land=0"], 2: ["land=1"]}


def test_itemsets_and_rules_match_brute_force(spark):
    df = spark.createDataFrame(RECEIPTS, "id bigint, a string, b string, c string, d string")
    baskets = baskets_from_strings(df, ["a", "b", "c", "d"], ["id"], output_col="items")
    local = [r["items"] for r in baskets.collect()]
    model = A.fit_fpgrowth(baskets, 0.3, 0.5, "items")
    got = {tuple(r["items"]): r["freq"] for r in A.frequent_itemsets(model).collect()}
    want, n = _brute_force(local, 0.3)
    assert got == want
    rules = {(tuple(r["antecedent"]), r["consequent"]): r for r in A.association_rules(model).collect()}
    expected = set()
    for itemset, count in want.items():
        for y in itemset:
            x = tuple(i for i in itemset if i != y)
            if x and count / want[x] >= 0.5:
                expected.add((x, y))
                rule = rules[(x, y)]
                assert math.isclose(rule["confidence"], count / want[x])
                assert math.isclose(rule["support"], count / n)
                assert math.isclose(rule["lift"], count / want[x] * n / want[(y,)])
    assert set(rules) == expected


def test_predictions_match_every_rule_tried_on_every_basket(spark):
    df = spark.createDataFrame(RECEIPTS, "id bigint, a string, b string, c string, d string")
    baskets = baskets_from_strings(df, ["a", "b", "c", "d"], ["id"], output_col="items")
    rules = A.association_rules(A.fit_fpgrowth(baskets, 0.2, 0.1, "items"))
    known = rules.collect()
    got = {r["id"]: r["prediction"] for r in A.predict_consequents(baskets, rules).collect()}
    want = {}
    for r in baskets.collect():
        items = set(r["items"])
        want[r["id"]] = sorted({k["consequent"] for k in known if set(k["antecedent"]) <= items} - items)
    assert got == want and any(want.values())
    without_rules = A.predict_consequents(baskets, rules.limit(0)).collect()
    assert len(without_rules) == len(RECEIPTS) and all(r["prediction"] == [] for r in without_rules)


def test_predictions_are_not_gathered_in_one_process(spark, capsys):
    baskets = spark.createDataFrame([(1, ["a", "b"]), (2, ["a"])], "id bigint, items array<string>")
    rules = spark.createDataFrame([(["a"], "b", 1.0, 1.0, 1.0)], A.RULE_SCHEMA)
    predicted = A.predict_consequents(baskets, rules)
    predicted.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "LeftOuter" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert {r["id"]: r["prediction"] for r in predicted.collect()} == {1: [], 2: ["b"]}


def test_itemsets_are_mined_once(spark):
    baskets = spark.createDataFrame([(["a", "b"],), (["b", "a"],), (["c"],), (None,)], "features array<string>")
    model = A.fit_fpgrowth(baskets, 0.5, 0.5)
    assert {(*r["items"], r["freq"]) for r in A.frequent_itemsets(model).collect()} == {("a", 2), ("b", 2), ("a", "b", 2)}
    assert A.frequent_itemsets(model).inputFiles()
    assert A.frequent_itemsets(A.fit_fpgrowth(baskets.limit(0), 0.5)).isEmpty()


def test_rules_round_trip(spark, tmp_path):
    df = spark.createDataFrame(RECEIPTS, "id bigint, a string, b string, c string, d string")
    baskets = baskets_from_strings(df, ["a", "b", "c", "d"], ["id"], output_col="items")
    rules = A.association_rules(A.fit_fpgrowth(baskets, 0.2, 0.1, "items"))
    path = str(tmp_path / "rules")
    A.save_rules(rules, path)
    A.save_rules(rules, path)
    back = A.load_rules(spark, path)
    assert back.schema == A.RULE_SCHEMA
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rules.collect()))


def test_report_cuts_with_total_order(spark):
    from quarry.plans.mining import association_report

    df = spark.createDataFrame(RECEIPTS, "id bigint, a string, b string, c string, d string")
    baskets = baskets_from_strings(df, ["a", "b", "c", "d"], ["id"], output_col="items")
    model = A.fit_fpgrowth(baskets, 0.2, 0.1, "items")
    report = association_report(model, top=3).collect()
    itemsets = [r for r in report if r["kind"] == "itemset"]
    rules = [r for r in report if r["kind"] == "rule"]
    assert [r["rank"] for r in itemsets] == [1, 2, 3] and [r["rank"] for r in rules] == [1, 2, 3]
    everything = sorted(A.frequent_itemsets(model).collect(), key=lambda r: (-r["freq"], -len(r["items"]), r["items"]))
    assert [list(r["items"]) for r in itemsets] == [list(r["items"]) for r in everything[:3]]
    confidences = [r["confidence"] for r in rules]
    assert confidences == sorted(confidences, reverse=True)


def test_rules_are_checked_against_a_plain_count(spark):
    # Made-up baskets: repeats, an empty and a null one, and items that the rules don't name.
    new = [["a", "b", "c"], ["a", "b"], ["a", "b"], ["b", "a", "x"], ["c"], [], None, ["c", "b"]]
    mined = [(["a"], "b", 0.9), (["b"], "a", 0.8), (["a", "b"], "c", 0.7), (["b", "a"], "x", 0.6), (["gone"], "a", 0.5), (["c"], "b", 0.4)]
    rules = spark.createDataFrame(mined, "antecedent array<string>, consequent string, confidence double")
    got = A.check_rules(rules, spark.createDataFrame([(b,) for b in new], "features array<string>"), 0.25, 0.6)
    want = set()
    for antecedent, consequent, confidence in mined:
        n = sum(set(antecedent) <= set(b or []) for b in new)
        both = sum({*antecedent, consequent} <= set(b or []) for b in new)
        share = both / n if n else None
        want.add((tuple(sorted(antecedent)), consequent, confidence, n, both, share, both >= math.ceil(0.25 * len(new)) and bool(n) and share >= 0.6))
    assert sorted(map(str, want)) == sorted(str((tuple(r[0]), *r[1:])) for r in got.collect())


def test_itemset_counts_without_itemsets_or_baskets(spark):
    baskets = spark.createDataFrame([(["a"],), ([],)], "features array<string>")
    itemsets = spark.createDataFrame([([],), (["a"],), (["a", "b"],)], "items array<string>")
    assert A.count_itemsets(baskets, itemsets.limit(0)).isEmpty()
    assert {tuple(r["items"]): r["n"] for r in A.count_itemsets(baskets, itemsets).collect()} == {(): 2, ("a",): 1, ("a", "b"): 0}
    assert {r["n"] for r in A.count_itemsets(baskets.limit(0), itemsets).collect()} == {0}
