"""Staging: raw tables to prepared Parquet tables, written once per version of the raw table.

Three raw tables are staged the same way:

* for clustering: unlabelled vectors, numeric columns first, then one one-hot
  block per string column (a numeric or string label is just another feature);
* for classification: one-hot blocks first, then numeric columns, plus the label;
* for association mining (connections only): ``column=value`` baskets.

Rows with a missing feature (or label, when there is one) are written to a
quarantine folder beside the prepared table. The fitted encoder is
saved next to the table for encoding new rows later. A prepared table belongs to one version of its
input files and carries a marker once complete, so a rerun after a stop, in this session
or another, leaves exactly one complete copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.roles import numeric_columns, symbolic_columns
from quarry.operators.baskets import baskets_attribute_value
from quarry.operators.encode import missing_condition, prepare
from quarry.operators.vocabulary import fit_vocabulary_encoder
from quarry.session import published, read_table, spread, spread_once, table_version


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    label: str


CONNECTIONS = TableSpec("connections", "conn_id", "class")
HEART_EXAMS = TableSpec("heart_exams", "exam_id", "diagnoza")
SUBSCRIBERS = TableSpec("subscribers", "subscriber_id", "rezygn")

# The eight symbolic connection attributes mined for association rules, in order.
CONNECTION_BASKET_COLUMNS = [
    "protocol_type", "service", "flag", "land", "logged_in", "is_host_login", "is_guest_login", "class",
]


@dataclass(frozen=True)
class StagedTable:
    path: str
    quarantine_path: str
    encoder_path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def encoder(self) -> PipelineModel:
        return PipelineModel.load(self.encoder_path)


def feature_columns(df: DataFrame, spec: TableSpec, labelled: bool) -> tuple[list[str], list[str]]:
    """(numeric, symbolic) feature columns of a raw table, in table order."""
    skip = {spec.key, spec.label} if labelled else {spec.key}
    return numeric_columns(df, exclude=skip), symbolic_columns(df, exclude=skip)


def stage_table(
    df: DataFrame, spec: TableSpec, labelled: bool, out_path: str, quarantine_path: str, encoder_path: str
) -> StagedTable:
    """Prepare ``df`` and write the prepared rows, the quarantined rows and the encoder."""
    numeric, symbolic = feature_columns(df, spec, labelled)
    # Rows are only passed on from the scan to the prepared table, so long scans need no shuffle.
    with spread_once(df, held=False) as source:
        result = prepare(
            source, key=[spec.key], numeric=numeric, symbolic=symbolic,
            label=spec.label if labelled else None, symbolic_first=labelled,
        )
        result.encoder.write().overwrite().save(encoder_path)
        result.quarantined.write.mode("overwrite").parquet(quarantine_path)
        result.prepared.write.mode("overwrite").parquet(out_path)
    return StagedTable(out_path, quarantine_path, encoder_path)


def staged(spark: SparkSession, data_dir: str, spec: TableSpec, labelled: bool) -> StagedTable:
    """The prepared table of ``spec``, staged once per version of the raw table."""

    def build(folder: str) -> None:
        raw = read_table(spark, data_dir, spec.name)
        stage_table(raw, spec, labelled, *_parts(folder))

    kind = "classification" if labelled else "clustering"
    return StagedTable(*_parts(published(spark, f"{spec.name}_{kind}", table_version(spark, data_dir, spec.name), build)))


def _parts(folder: str) -> list[str]:
    return [f"{folder}/{part}" for part in ("table", "quarantine", "encoder")]


def _as_output(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns[:-1], vector_to_array(F.col("features"), "float64").alias("features"))


def stage_connections_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections as unlabelled vectors, numbers first: (conn_id, features)."""
    return _as_output(staged(spark, data_dir, CONNECTIONS, False).read(spark), ["conn_id", "features"])


def stage_connections_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections as labelled vectors, one-hot blocks first: (conn_id, label, features)."""
    return _as_output(staged(spark, data_dir, CONNECTIONS, True).read(spark), ["conn_id", "label", "features"])


def stage_heart_exams_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_output(staged(spark, data_dir, HEART_EXAMS, False).read(spark), ["exam_id", "features"])


def stage_heart_exams_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_output(staged(spark, data_dir, HEART_EXAMS, True).read(spark), ["exam_id", "label", "features"])


def stage_subscribers_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_output(staged(spark, data_dir, SUBSCRIBERS, False).read(spark), ["subscriber_id", "features"])


def stage_subscribers_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_output(
        staged(spark, data_dir, SUBSCRIBERS, True).read(spark), ["subscriber_id", "label", "features"]
    )


def connection_baskets(df: DataFrame) -> DataFrame:
    """(conn_id, features): cleaned ``column=value`` items of the eight attributes."""
    return baskets_attribute_value(df, CONNECTION_BASKET_COLUMNS, key=["conn_id"], clean=True)


def staged_connection_baskets(spark: SparkSession, data_dir: str) -> str:
    """Path of the prepared basket table."""

    def build(folder: str) -> None:
        connection_baskets(read_table(spark, data_dir, "connections")).write.mode("overwrite").parquet(f"{folder}/table")

    return published(spark, "connections_baskets", table_version(spark, data_dir, "connections"), build) + "/table"


def stage_connections_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections as ``column=value`` baskets, written as a prepared table."""
    return spark.read.parquet(staged_connection_baskets(spark, data_dir))


def stage_layouts(df: DataFrame, spec: TableSpec, basket_columns: list[str], folder: str) -> None:
    """Write ``df`` for clustering, classification and association mining from one encoding pass.

    Below ``folder``: a folder for each layout with its table, and its encoder where it has one; and the rows
    that the two vector layouts leave out.
    """
    numeric, symbolic = feature_columns(df, spec, labelled=False)
    bad = missing_condition(df, numeric + symbolic)
    encoder = fit_vocabulary_encoder(df.filter(~bad), numeric, symbolic, symbolic_first=False)
    # Both layouts keep the same rows, so the label's block is all that their vocabularies differ in.
    sizes = dict(zip(symbolic, encoder.getOrDefault(encoder.sizes)))
    others, numbers = [c for c in symbolic if c != spec.label], [c for c in numeric if c != spec.label]
    labelled = encoder.copy({
        encoder.symbolic: others, encoder.numeric: numbers, encoder.sizes: [sizes[c] for c in others], encoder.symbolicFirst: True,
    })
    encoders = {"clustering": encoder, "classification": labelled}
    whole = F.struct(*df.columns).alias("row")
    filled = [F.when(~bad, F.col(c)).otherwise(F.lit(0)).alias(c) for c in numeric]
    rows = spread(df, held=False).select(whole, bad.alias("bad"), *filled, *symbolic)
    for name, one in encoders.items():
        rows = one.copy({one.unseen: "zeros", one.outputCol: name}).transform(rows)
    rows = rows.select("row", "bad", *encoders).persist(StorageLevel.DISK_ONLY)
    try:
        kept, key = rows.filter(~F.col("bad")), F.col("row")[spec.key].alias(spec.key)
        kept.select(key, F.col("clustering").alias("features")).write.mode("overwrite").parquet(f"{folder}/clustering/table")
        label = F.col("row")[spec.label].alias("label")
        kept.select(key, label, F.col("classification").alias("features")).write.mode("overwrite").parquet(f"{folder}/classification/table")
        rows.filter("bad").select("row.*").write.mode("overwrite").parquet(f"{folder}/quarantine")
        baskets = baskets_attribute_value(rows.select("row.*"), basket_columns, key=[spec.key])
        baskets.write.mode("overwrite").parquet(f"{folder}/association/table")
    finally:
        rows.unpersist()
    for name, one in encoders.items():
        PipelineModel([one]).write().overwrite().save(f"{folder}/{name}/encoder")


def stage_connections_all_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections prepared for clustering, classification and association mining in one run: what each table holds."""
    raw = read_table(spark, data_dir, "connections")
    folder = published(
        spark, "connections_layouts", table_version(spark, data_dir, "connections"),
        lambda folder: stage_layouts(raw, CONNECTIONS, CONNECTION_BASKET_COLUMNS, folder),
    )
    read = lambda name: spark.read.parquet(f"{folder}/{name}")
    aside, summaries = read("quarantine").count(), []
    for layout in ("clustering", "classification"):
        parts = read(f"{layout}/table").select(F.unwrap_udt("features").alias("f"))
        held = F.sum(F.size(F.filter("f.values", lambda x: x != 0)))
        rows, width, values = parts.agg(F.count("*"), F.max("f.size"), held).first()
        summaries.append((layout, rows, aside, width or 0, values or 0))
    baskets = read("association/table")
    items = baskets.select(F.explode("features").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    width, values = items.agg(F.count("*"), F.sum("n")).first()
    summaries.append(("association", baskets.count(), 0, width, values or 0))
    return spark.createDataFrame(summaries, "layout string, n_rows bigint, n_quarantined bigint, width bigint, n_values bigint")


# DuckDB statement of the basket staging: items in column order, spaces and brackets deleted.
STAGE_CONNECTIONS_BASKETS_SQL = (
    "SELECT conn_id, list_filter(["
    + ", ".join(
        f"replace(replace(replace('{c}=' || {c}::VARCHAR, ' ', ''), '[', ''), ']', '')"
        for c in CONNECTION_BASKET_COLUMNS
    )
    + "], lambda x: x IS NOT NULL) AS features FROM connections"
)
