"""Ready-made jobs over a folder of text tables, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import cleaning, decontaminate, jaccard, language, mixing, neighbours, ordinal, passages, resampling, sharding, warc
from quarry.llm.store import shared_folder

SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> ordinal.OrdinalModel:
    """Learn from the labels: toxic is grade 0, poor 1, good 2."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return ordinal.fit_grades(docs, _table(spark, data_dir, "labels").select("doc_id", grade.alias("grade")))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to keep."""
    docs = _table(spark, data_dir, "documents")
    graded = ordinal.grade_documents(docs.select("doc_id", "text"), quality_model(spark, docs, data_dir))
    return graded.drop("text")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that recur somewhere."""
    kept = passages.remove_recurring_passages(_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix with sources weighted 1, 2, 3 in turn."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    groups = jaccard.similar_documents(_table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with place and number of edits."""
    found = decontaminate.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24 with near equal bytes, and its place there."""
    placed = sharding.assign_shards(_table(spark, data_dir, "documents"), shared_folder(spark), shards=SHARDS)
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    return placed.select("doc_id", "size", checksum.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether line cleaning leaves enough of it."""
    judged = cleaning.clean_lines(_table(spark, data_dir, "documents"))
    return judged.drop("text").withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    path = shared_folder(spark)
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).drop("payload", "url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.where(~held_out))
    named = language.identify_languages(docs, model)
    return named.select(F.col("id").alias("doc_id"), (F.crc32(F.col("id").cast("string")) % 3 == 1).alias("held_out"), F.col("language").alias("lang_pred"), "score", "cross_entropy", "accepted")


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents, favouring those whose words resemble the benchmark."""
    drawn = resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.withColumnRenamed("id", "doc_id")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    found = neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
