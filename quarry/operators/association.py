"""Frequent itemsets and association rules by pattern growth over DataFrames.

Like FP-growth, sets grow from frequent ones only, each within the baskets that hold it. Equal baskets are counted
once and weighted, and what was found is stored, so that rules and reports don't mine again.

An itemset is frequent when at least ``ceil(min_support * n)`` baskets hold all
its items, ``n`` counting every basket (repeats and empty baskets included).
Rules have one consequent and confidence ``freq(X + y) / freq(X)``. Output
itemsets and antecedents are sorted by code point so results are comparable.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.roles import unique_name
from quarry.session import fresh_path

RULE_SCHEMA = T.StructType(
    [
        T.StructField("antecedent", T.ArrayType(T.StringType())),
        T.StructField("consequent", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("lift", T.DoubleType()),
        T.StructField("support", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class FrequentItemsets:
    """Mined itemsets (items sorted by code point, freq), the number of baskets and the confidence that rules need."""

    itemsets: DataFrame
    n_baskets: int
    min_confidence: float


def fit_fpgrowth(
    baskets: DataFrame, min_support: float, min_confidence: float = 0.8, items_col: str = "features"
) -> FrequentItemsets:
    """Mine the frequent itemsets of a basket column; a null basket counts as empty.

    Each found set goes on with the later items of the baskets that hold it. Work follows the sum of the
    found sets' frequencies, and no task holds more than its rows.
    """
    spark, path = baskets.sparkSession, fresh_path(baskets.sparkSession, "itemsets")
    none = F.array().cast("array<string>")
    sorted_items = F.array_sort(F.array_distinct(F.coalesce(F.col(items_col), none))).alias("rest")
    baskets.select(sorted_items).groupBy("rest").agg(F.count("*").alias("n")).write.parquet(f"{path}/baskets")
    matches = spark.read.parquet(f"{path}/baskets")
    n_baskets = matches.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    needed = max(1, math.ceil(min_support * n_baskets))
    single = matches.select(F.explode("rest").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("freq"))
    # At most the mean basket size divided by the support.
    common = [r["item"] for r in single.where(F.col("freq") >= needed).select("item").collect()]
    rest = F.array_intersect("rest", F.lit(common) if common else none).alias("rest")
    matches, size = matches.select(none.alias("items"), rest, "n").groupBy("items", "rest").agg(F.sum("n").alias("n")), 0
    while True:
        size += 1
        grown = matches.select("items", "rest", "n", F.posexplode("rest").alias("place", "item"))
        later = F.expr("slice(rest, place + 2, size(rest))").alias("rest")
        grown = grown.select(F.array_append("items", F.col("item")).alias("items"), later, "n").groupBy("items", "rest").agg(F.sum("n").alias("n"))
        grown.write.parquet(f"{path}/grown/{size}")
        grown = spark.read.parquet(f"{path}/grown/{size}")
        counts = grown.groupBy("items").agg(F.sum("n").alias("freq"))
        counts.where(F.col("freq") >= needed).write.parquet(f"{path}/found/size={size}")
        found = spark.read.parquet(f"{path}/found/size={size}")
        if found.isEmpty():
            break
        matches = grown.where(F.size("rest") > 0).join(found.select("items"), "items", "left_semi")
    return FrequentItemsets(spark.read.parquet(f"{path}/found").select("items", "freq"), n_baskets, min_confidence)


def frequent_itemsets(model: FrequentItemsets) -> DataFrame:
    """(items sorted by code point, freq)."""
    return model.itemsets


def association_rules(model: FrequentItemsets) -> DataFrame:
    """(antecedent sorted, consequent, confidence, lift, support), every rule, not cut."""
    n = F.lit(float(model.n_baskets))
    whole = model.itemsets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent"))
    sides = whole.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "freq")
    antecedents = model.itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("n_antecedent"))
    singles = model.itemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("n_consequent"))
    confidence = F.col("freq") / F.col("n_antecedent")
    rules = sides.join(antecedents, "antecedent").join(singles, "consequent").where(confidence >= model.min_confidence)
    return rules.select(
        "antecedent", "consequent", confidence.alias("confidence"),
        (confidence / (F.col("n_consequent") / n)).alias("lift"), (F.col("freq") / n).alias("support"),
    )


def predict_consequents(
    baskets: DataFrame, rules: DataFrame, items_col: str = "items", output_col: str = "prediction"
) -> DataFrame:
    """Per basket, the distinct consequents of rules whose antecedent it holds,
    minus its own items, sorted by code point (empty when none, null for a null basket).

    Each rule waits at the rarest item of its antecedent, so very common items meet
    only the rules that consist of them. Equal baskets are worked out once, and meet their
    predictions in a merge join: packed predictions look small, but would fill the memory of one process.
    """
    basket_col = unique_name(baskets, "basket")
    suggested_col = unique_name(baskets, "suggested")
    basket = F.col(basket_col)
    kinds = baskets.select(F.col(items_col).alias(basket_col)).distinct()
    held = kinds.select(basket_col, F.explode(F.array_distinct(basket)).alias("item"))
    frequency = held.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    waiting = (
        rules.select("antecedent", "consequent", F.explode("antecedent").alias("item"))
        .join(frequency, "item")
        .groupBy("antecedent", "consequent")
        .agg(F.min(F.struct("n", "item")).alias("rarest"))
        .groupBy("rarest.item")
        .agg(F.collect_list(F.struct("antecedent", "consequent")).alias("rules"))
    )
    # Written, so that Spark knows the rules' size and broadcasts only few of them.
    path = fresh_path(baskets.sparkSession, "waiting-rules")
    waiting.write.parquet(path)
    waiting = baskets.sparkSession.read.parquet(path)
    met = F.filter("rules", lambda r: (F.size(r["antecedent"]) == 1) | (F.size(F.array_except(r["antecedent"], basket)) == 0))
    suggested = (
        held.join(waiting, "item")
        .select(basket_col, F.transform(met, lambda r: r["consequent"]).alias("found"))
        .groupBy(basket_col)
        .agg(F.flatten(F.collect_list("found")).alias(suggested_col))
    )
    none = F.array().cast("array<string>")
    new = F.array_except(F.coalesce(F.col(suggested_col), none), F.col(items_col))
    joined = baskets.join(suggested.hint("merge"), F.col(items_col) == basket, "left")
    return joined.withColumn(output_col, F.array_sort(new)).drop(basket_col, suggested_col)


def save_rules(rules: DataFrame, path: str) -> None:
    """Store a rule table as JSON lines, replacing what the folder held."""
    rules.select([f.name for f in RULE_SCHEMA.fields]).write.mode("overwrite").json(path)


def load_rules(spark, path: str) -> DataFrame:
    """Read a rule table saved by ``save_rules`` with its explicit schema."""
    return spark.read.schema(RULE_SCHEMA).json(path)


def class_signatures(
    baskets: DataFrame, class_col: str, min_share: float, min_confidence: float, items_col: str = "features"
) -> DataFrame:
    """Itemsets that are common within a class and point to it, however rare the class is.

    One row per class and itemset held by at least ``ceil(min_share * n)`` of the class's n baskets, if at least
    ``min_confidence`` of all baskets that hold it are of the class: (class, items sorted by code point, n_class, n_match, n_all,
    confidence). Baskets without a class count in n_all.

    Sets grow by one item a round, and only those common in some class go on. Equal baskets are
    counted once and weighted.
    """
    path = fresh_path(baskets.sparkSession, "signatures")
    items = F.array_sort(F.array_distinct(F.coalesce(F.array_compact(items_col), F.array().cast("array<string>"))))
    weighted = baskets.select(F.col(class_col).alias("class"), items.alias("rest")).groupBy("class", "rest").agg(F.count("*").alias("n"))
    weighted.write.parquet(f"{path}/baskets")
    weighted = baskets.sparkSession.read.parquet(f"{path}/baskets")
    sizes = weighted.where("class IS NOT NULL").groupBy("class").agg(F.sum("n").alias("n_class"))
    matches, size = weighted.withColumn("items", F.array().cast("array<string>")), 0
    while True:
        size += 1
        grown = matches.select("class", "n", "items", "rest", F.posexplode("rest").alias("place", "item"))
        later = F.expr("slice(rest, place + 2, size(rest))").alias("rest")
        matches = grown.select("class", "n", F.array_append("items", F.col("item")).alias("items"), later).persist(StorageLevel.MEMORY_AND_DISK)
        counts = matches.groupBy("items", "class").agg(F.sum("n").alias("n_match"))
        counts = counts.withColumn("n_all", F.sum("n_match").over(Window.partitionBy("items")))
        common = counts.join(sizes, "class").where(F.col("n_match") >= F.ceil(F.lit(min_share) * F.col("n_class")))
        common.write.parquet(f"{path}/found/size={size}")
        found = baskets.sparkSession.read.parquet(f"{path}/found/size={size}")
        if found.isEmpty():
            break
        # A basket of m items holds 2^m sets, so a class has at most 2^m / min_share common ones.
        matches = matches.join(F.broadcast(found.select("items").distinct()), "items", "left_semi")
    confidence = F.col("n_match") / F.col("n_all")
    every = baskets.sparkSession.read.parquet(f"{path}/found").withColumn("confidence", confidence)
    return every.where(F.col("confidence") >= min_confidence).select("class", "items", "n_class", "n_match", "n_all", "confidence")


def count_itemsets(baskets: DataFrame, itemsets: DataFrame, items_col: str = "features") -> DataFrame:
    """(items sorted by code point, n): how many baskets hold each of the given itemsets (column ``items``), 0 included.

    The itemsets form a prefix tree. Baskets walk down it one item a level, so a basket only meets sets whose
    first items it holds. Equal baskets walk once. Every basket holds the empty set; a null basket counts as empty.
    """
    spark, path = baskets.sparkSession, fresh_path(baskets.sparkSession, "itemset-counts")
    none = F.array().cast("array<string>")
    wanted = itemsets.select(F.array_sort(F.array_distinct("items")).alias("items")).distinct()
    wanted.write.parquet(f"{path}/wanted")
    wanted = spark.read.parquet(f"{path}/wanted")
    prefixes = F.transform(F.sequence(F.lit(0), F.size("items")), lambda length: F.slice("items", 1, length))
    # Written, so that Spark knows the tree's size and broadcasts only a small one.
    wanted.select(F.explode(prefixes).alias("items")).distinct().write.parquet(f"{path}/tree")
    tree = spark.read.parquet(f"{path}/tree")
    depth = tree.agg(F.coalesce(F.max(F.size("items")), F.lit(0))).first()[0]

    rest = F.array_sort(F.array_distinct(F.coalesce(F.array_compact(items_col), none))).alias("rest")
    baskets.select(rest).groupBy("rest").agg(F.count("*").alias("n")).write.parquet(f"{path}/baskets")
    reached = spark.read.parquet(f"{path}/baskets").select(none.alias("items"), "rest", "n")
    counts = reached.groupBy("items").agg(F.sum("n").alias("n"))
    for level in range(1, depth + 1):
        grown = reached.select("items", "rest", "n", F.posexplode("rest").alias("place", "item"))
        later = F.expr("slice(rest, place + 2, size(rest))").alias("rest")
        grown = grown.select(F.array_append("items", F.col("item")).alias("items"), later, "n")
        grown.join(tree.where(F.size("items") == level), "items", "left_semi").write.parquet(f"{path}/reached/{level}")
        reached = spark.read.parquet(f"{path}/reached/{level}")
        counts = counts.unionByName(reached.groupBy("items").agg(F.sum("n").alias("n")))
    return wanted.join(counts, "items", "left").select("items", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def check_rules(rules: DataFrame, baskets: DataFrame, min_support: float, min_confidence: float, items_col: str = "features") -> DataFrame:
    """Whether rules mined earlier still hold in new baskets, one row per rule.

    (antecedent, consequent, confidence as mined, n_antecedent, n_both, new_confidence, holds). A rule holds if at
    least ``ceil(min_support * n)`` of the n new baskets have all its items, and the new confidence is at least
    ``min_confidence``. It is null, and the rule doesn't hold, if no new basket has the antecedent.
    """
    sides = rules.select(
        F.array_sort("antecedent").alias("antecedent"), "consequent", "confidence",
        F.array_sort(F.array_distinct(F.array_append("antecedent", F.col("consequent")))).alias("both"),
    )
    counts = count_itemsets(baskets, sides.select(F.explode(F.array("antecedent", "both")).alias("items")), items_col)
    needed = math.ceil(min_support * baskets.count())
    found = sides.join(counts.select(F.col("items").alias("antecedent"), F.col("n").alias("n_antecedent")), "antecedent").join(
        counts.select(F.col("items").alias("both"), F.col("n").alias("n_both")), "both"
    )
    confidence = F.when(F.col("n_antecedent") > 0, F.col("n_both") / F.col("n_antecedent"))
    holds = (F.col("n_both") >= needed) & F.coalesce(confidence >= min_confidence, F.lit(False))
    return found.select(
        "antecedent", "consequent", "confidence", "n_antecedent", "n_both", confidence.alias("new_confidence"), holds.alias("holds")
    )
