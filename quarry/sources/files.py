"""File sources and sinks: CSV, Parquet, ORC, JSON lines and plain text.

Readers are thin over ``spark.read`` so pruning and filter pushdown reach the
scan. Writers take a save mode; by default they refuse to write into an
existing folder. CSV writes no header unless asked, so a reader of such files
must not assume one. Timestamps are written with microseconds so a CSV round
trip keeps them whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _csv_options(header: bool, sep: str) -> dict[str, str]:
    return {
        "header": str(header).lower(),
        "sep": sep,
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "timestampFormat": TIMESTAMP_FORMAT + "XXX",
        # The writer trims values by default; keep leading and trailing spaces.
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    infer_schema: bool = True,
    sep: str = ",",
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read delimited text; with ``schema`` no inference pass is made.

    With header and inference both off every column is a string named _c0, _c1, ...
    Empty fields read as null.
    """
    reader = spark.read.options(**_csv_options(header, sep))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer_schema).lower())
    return reader.csv(path)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = False,
    sep: str = ",",
    mode: str = "errorifexists",
    single_file: bool = False,
) -> None:
    """Write delimited text; nulls become empty fields. Fails on an existing folder
    unless another ``mode`` is given. ``single_file`` writes one part (one task)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**_csv_options(header, sep)).csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Parquet keeps ML vector columns as they are, dense or sparse."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_orc(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.orc(path)


def write_orc(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).orc(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines; without a schema it is inferred (columns in name order).

    A schema is needed to restore ML vectors, which otherwise read as structs.
    """
    reader = spark.read.option("timestampNTZFormat", TIMESTAMP_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One object per row; null fields are left out."""
    df.write.mode(mode).option("timestampNTZFormat", TIMESTAMP_FORMAT).json(path)


def convert_files(
    spark: SparkSession,
    source: str,
    source_format: str,
    target: str,
    target_format: str,
    schema: T.StructType | str | None = None,
    header: bool = True,
    mode: str = "errorifexists",
) -> DataFrame:
    """Copy a table between formats (and file systems: the URI picks them).

    CSV is read and written with a header here. Returns the written copy, read back.
    """

    def read(path: str, fmt: str) -> DataFrame:
        if fmt == "csv":
            return read_csv(spark, path, header=header, infer_schema=schema is None, schema=schema)
        reader = spark.read.format(fmt)
        if schema is not None and fmt == "json":
            reader = reader.schema(schema)
        return reader.load(path)

    df = read(source, source_format)
    if target_format == "csv":
        write_csv(df, target, header=header, mode=mode)
    else:
        df.write.mode(mode).format(target_format).save(target)
    return read(target, target_format)


def vector_lines(df: DataFrame, features_col: str = "features", prediction_col: str = "prediction") -> DataFrame:
    """One text line per row: the dense components, then the cluster as a double,
    joined by commas (for example ``1.5,0.0,2.0``)."""
    values = F.concat(
        vector_to_array(F.col(features_col), "float64")
        if not isinstance(df.schema[features_col].dataType, T.ArrayType)
        else F.col(features_col).cast("array<double>"),
        F.array(F.col(prediction_col).cast("double")),
    )
    return df.select(F.array_join(F.transform(values, lambda x: x.cast("string")), ",").alias("line"))


def export_cluster_vectors(
    df: DataFrame, path: str, features_col: str = "features", prediction_col: str = "prediction"
) -> None:
    """Write ``vector_lines`` as one text file without header, replacing earlier output.

    One file means one writing task; use ``vector_lines`` with a plain writer when
    the output may be split.
    """
    vector_lines(df, features_col, prediction_col).coalesce(1).write.mode("overwrite").text(path)
