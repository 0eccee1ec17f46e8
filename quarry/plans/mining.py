"""Association mining jobs over connection attributes and grocery receipts.

Thresholds: connections at support 0.25 and confidence 0.5 (the experiment
settings for attribute baskets); grocery receipts at support and confidence 0.01.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import association as A
from quarry.operators.baskets import baskets_attribute_value, baskets_from_strings
from quarry.plans.staging import CONNECTIONS, CONNECTION_BASKET_COLUMNS, connection_baskets, stage_connections_baskets
from quarry.session import fresh_path, memoized, read_table, table_version

GROCERY_ITEMS = [f"item_{i:02d}" for i in range(1, 13)]
CONNECTION_SUPPORT, CONNECTION_CONFIDENCE = 0.25, 0.5
GROCERY_SUPPORT, GROCERY_CONFIDENCE = 0.01, 0.01


def grocery_baskets(spark: SparkSession, data_dir: str, clean: bool = True) -> DataFrame:
    """(basket_id, items): the receipt's item cells in column order."""
    receipts = read_table(spark, data_dir, "grocery_baskets")
    return baskets_from_strings(receipts, GROCERY_ITEMS, key=["basket_id"], clean=clean, output_col="items")


def _connection_model(spark: SparkSession, data_dir: str) -> A.FrequentItemsets:
    def build() -> A.FrequentItemsets:
        baskets = stage_connections_baskets(spark, data_dir)
        return A.fit_fpgrowth(baskets, CONNECTION_SUPPORT, CONNECTION_CONFIDENCE, "features")

    return memoized(spark, ("fpgrowth", table_version(spark, data_dir, "connections")), build)


def _grocery_model(spark: SparkSession, data_dir: str) -> A.FrequentItemsets:
    def build() -> A.FrequentItemsets:
        baskets = grocery_baskets(spark, data_dir)
        return A.fit_fpgrowth(baskets, GROCERY_SUPPORT, GROCERY_CONFIDENCE, "items")

    return memoized(spark, ("fpgrowth", table_version(spark, data_dir, "grocery_baskets")), build)


def connection_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.frequent_itemsets(_connection_model(spark, data_dir))


def connection_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.association_rules(_connection_model(spark, data_dir))


def grocery_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.frequent_itemsets(_grocery_model(spark, data_dir))


def grocery_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.association_rules(_grocery_model(spark, data_dir))


def grocery_consequent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receipt, the consequents of matching rules that the receipt lacks."""
    rules = grocery_association_rules(spark, data_dir)
    return A.predict_consequents(grocery_baskets(spark, data_dir), rules, "items", "prediction")


def rules_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection rules stored as JSON lines (twice, overwriting) and read back with their schema."""
    rules = connection_association_rules(spark, data_dir)
    path = fresh_path(spark, "rules")
    A.save_rules(rules, path)
    A.save_rules(rules, path)
    return A.load_rules(spark, path)


def attack_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each connection class, attribute combinations that are common in it and point to it."""
    attributes = [c for c in CONNECTION_BASKET_COLUMNS if c != CONNECTIONS.label]
    baskets = baskets_attribute_value(read_table(spark, data_dir, "connections"), attributes, key=[CONNECTIONS.label])
    return A.class_signatures(baskets, CONNECTIONS.label, CONNECTION_SUPPORT, CONNECTION_CONFIDENCE)


def rules_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rules mined on the training capture still hold in the hold-out capture."""
    baskets = connection_baskets(read_table(spark, data_dir, "connections_holdout"))
    return A.check_rules(connection_association_rules(spark, data_dir), baskets, CONNECTION_SUPPORT, CONNECTION_CONFIDENCE)


def baskets_raw_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts as baskets without clean-up: nulls become the item 'null', text kept exactly."""
    return grocery_baskets(spark, data_dir, clean=False)


def association_report(model: A.FrequentItemsets, top: int = 20) -> DataFrame:
    """The ``top`` most frequent itemsets and the ``top`` most confident rules, as one table.

    Orders are total, so the cut is fixed: itemsets by frequency, then size
    (larger first), then items; rules by confidence, lift and support (all
    descending), then antecedent and consequent. Each part is a distributed top-k.
    """
    itemsets = (
        A.frequent_itemsets(model)
        .orderBy(F.col("freq").desc(), F.size("items").desc(), F.col("items").asc())
        .limit(top)
    )
    rules = (
        A.association_rules(model)
        .orderBy(
            F.col("confidence").desc(), F.col("lift").desc(), F.col("support").desc(),
            F.col("antecedent").asc(), F.col("consequent").asc(),
        )
        .limit(top)
    )
    by_freq = Window.orderBy(F.col("freq").desc(), F.size("items").desc(), F.col("items").asc())
    by_rule = Window.orderBy(
        F.col("confidence").desc(), F.col("lift").desc(), F.col("support").desc(),
        F.col("antecedent").asc(), F.col("consequent").asc(),
    )
    # Both windows run over at most ``top`` rows.
    itemset_rows = itemsets.select(
        F.lit("itemset").alias("kind"), F.row_number().over(by_freq).alias("rank"),
        F.col("items"), F.lit(None).cast("string").alias("consequent"), F.col("freq"),
        F.lit(None).cast("double").alias("confidence"), F.lit(None).cast("double").alias("lift"),
        F.lit(None).cast("double").alias("support"),
    )
    rule_rows = rules.select(
        F.lit("rule").alias("kind"), F.row_number().over(by_rule).alias("rank"),
        F.col("antecedent").alias("items"), "consequent", F.lit(None).cast("bigint").alias("freq"),
        "confidence", "lift", "support",
    )
    return itemset_rows.unionByName(rule_rows)


def connection_association_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw connections to the association report at support 0.25 and confidence 0.5."""
    return association_report(_connection_model(spark, data_dir)).select(
        F.lit(CONNECTION_SUPPORT).alias("min_support"), F.lit(CONNECTION_CONFIDENCE).alias("min_confidence"), "*"
    )


# DuckDB statement of the raw baskets: cells in column order, null as 'null', first copies kept.
BASKETS_RAW_ITEMS_SQL = (
    "SELECT basket_id, list_filter(cells, lambda x, i: list_position(cells, x) = i) AS items FROM ("
    "SELECT basket_id, ["
    + ", ".join(f"coalesce({c}, 'null')" for c in GROCERY_ITEMS)
    + "] AS cells FROM grocery_baskets)"
)
