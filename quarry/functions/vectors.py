"""Vector column helpers: ML vectors to arrays and back, densifying."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_array(df: DataFrame, column: str) -> Column:
    """The column as array<double>, whether it holds ML vectors or arrays."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, VectorUDT):
        return vector_to_array(F.col(column), "float64")
    if isinstance(data_type, T.ArrayType):
        return F.col(column).cast("array<double>")
    raise TypeError(f"column {column!r} is {data_type.simpleString()}, not a vector or array")


def as_vector(df: DataFrame, column: str) -> Column:
    """The column as an ML vector."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, VectorUDT):
        return F.col(column)
    return array_to_vector(F.col(column).cast("array<double>"))


def as_parts(df: DataFrame, column: str) -> Column:
    """The parts of the vectors in a column (type, size, indices, values), as the kernels take them."""
    return F.unwrap_udt(as_vector(df, column))


def densify_vectors(df: DataFrame, column: str = "features") -> DataFrame:
    """Make every vector in ``column`` dense; the column moves to the end."""
    dense = array_to_vector(vector_to_array(F.col(column), "float64"))
    others = [c for c in df.columns if c != column]
    return df.select(*others, dense.alias(column))
