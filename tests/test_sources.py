"""File and database round trips on invented rows (strings with spaces, commas,
Unicode, nulls, NaN, microsecond timestamps)."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources import files as IO

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("at", T.TimestampNTZType()),
    ]
)
ROWS = [
    (1, "fixed defect", 1.5, dt.datetime(2026, 3, 2, 1, 2, 3, 456789)),
    (2, "a, b", float("nan"), None),
    (3, "crème fraîche ", None, dt.datetime(2026, 3, 30, 23, 59, 59, 1)),
    (3, "crème fraîche ", None, dt.datetime(2026, 3, 30, 23, 59, 59, 1)),
    (4, None, -0.25, dt.datetime(2026, 3, 5)),
]


def _same(a, b):
    def key(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)

    return sorted(map(key, a), key=str) == sorted(map(key, b), key=str)


def test_csv_round_trips(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "no-header")
    IO.write_csv(df, path)
    with pytest.raises(Exception):
        IO.write_csv(df, path)
    assert _same(IO.read_csv(spark, path, header=False, schema=SCHEMA).collect(), df.collect())
    semi = str(tmp_path / "semicolon")
    IO.write_csv(df, semi, header=True, sep=";")
    assert _same(IO.read_csv(spark, semi, header=True, sep=";", schema=SCHEMA).collect(), df.collect())
    raw = IO.read_csv(spark, path, header=False, infer_schema=False)
    assert raw.columns == ["_c0", "_c1", "_c2", "_c3"] and all(f.dataType == T.StringType() for f in raw.schema.fields)


def test_convert_files_keeps_values(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    src = str(tmp_path / "src")
    IO.write_csv(df, src, header=True)
    IO.convert_files(spark, src, "csv", str(tmp_path / "pq"), "parquet", schema=SCHEMA)
    back = IO.convert_files(spark, str(tmp_path / "pq"), "parquet", str(tmp_path / "csv2"), "csv", schema=SCHEMA)
    assert _same(back.collect(), df.collect())


def test_json_and_orc(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    IO.write_json(df, str(tmp_path / "j"))
    assert _same(IO.read_json(spark, str(tmp_path / "j"), SCHEMA).collect(), df.collect())
    inferred = IO.read_json(spark, str(tmp_path / "j"))
    assert inferred.columns == sorted(inferred.columns)
    IO.write_orc(df, str(tmp_path / "o"))
    assert _same(IO.read_orc(spark, str(tmp_path / "o")).collect(), df.collect())


def test_vectors_survive_parquet_and_json(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("features", VectorUDT())])
    df = spark.createDataFrame([(1, Vectors.dense([1.0, 0.0])), (2, SparseVector(2, {1: 3.5}))], schema)
    IO.write_parquet(df, str(tmp_path / "p"))
    IO.write_json(df, str(tmp_path / "j"))
    for back in (IO.read_parquet(spark, str(tmp_path / "p")), IO.read_json(spark, str(tmp_path / "j"), schema)):
        got = {r[0]: list(r[1]) for r in back.select("id", vector_to_array(F.col("features"))).collect()}
        assert got == {1: [1.0, 0.0], 2: [0.0, 3.5]}


def test_vector_lines_format(spark, tmp_path):
    df = spark.createDataFrame([([63.0, 1e7, 0.0005], 1)], "features array<double>, prediction int")
    IO.export_cluster_vectors(df, str(tmp_path / "lines"))
    IO.export_cluster_vectors(df, str(tmp_path / "lines"))
    lines = [r[0] for r in spark.read.text(str(tmp_path / "lines")).collect()]
    assert lines == ["63.0,1.0E7,5.0E-4,1.0"]
