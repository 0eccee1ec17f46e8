"""From raw documents to balanced training shards.

Poor and toxic documents go first, then near copies and documents that hold benchmark
items. What is left is mixed by source and dealt to shards. Every stage starts from
the written result of the one before.

Documents have the columns doc_id, text and source; all others pass through every stage
untouched, whatever their names. A null text has no words: it is never of the best grade, and takes no part in later
stages. Repeated rows are judged alike, and one of a group of copies stays by its doc_id. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, jaccard, mixing, ordinal, queries, sharding
from quarry.llm.store import materialize, shared_folder


def _packed(docs: DataFrame) -> DataFrame:
    """Documents with all columns but the text packed into one, so that no stage's own columns clash with them."""
    packed = F.struct(*[c for c in docs.columns if c != "text"]).alias("document")
    return docs.select("doc_id", "text", "source", packed)


def _unpacked(columns: list[str]) -> list[Column]:
    return [F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in columns]


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are probably of the best grade."""
    model = queries.quality_model(spark, docs, data_dir)
    return ordinal.grade_documents(_packed(docs), model).where("kept").select(_unpacked(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    extra = jaccard.similar_documents(docs).where("id <> component").select(F.col("id").alias("doc_id"))
    return docs.join(materialize(extra), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents without a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = decontaminate.find_contamination(docs, benchmark).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(materialize(leaks), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source has its share of the words."""
    mix = mixing.mix_sources(docs).where("copies > 0").groupBy("id").agg(F.max("copies").alias("copies"))
    taken = _packed(docs).join(mix.select(F.col("id").alias("mixed_id"), "copies"), F.col("doc_id").eqNullSafe(F.col("mixed_id")))
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(_unpacked(docs.columns))


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's shard and its place there; columns of these names are replaced."""
    placed = sharding.assign_shards(_packed(docs), shared_folder(spark), shards=queries.SHARDS)
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*_unpacked(kept), "shard", "slot")


STAGES = [
    ("quality classifier", select_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
