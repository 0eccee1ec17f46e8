"""Column roles: a column's type alone decides how it is treated.

* numeric: smallint, int, bigint, float and double; averaged when filling and
  copied unscaled into feature vectors;
* symbolic: string; indexed and one-hot encoded, or used as basket items;
* other: everything else; neither imputed nor put into vectors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)
INTEGRAL_TYPES = (T.ShortType, T.IntegerType, T.LongType)


def role_of(data_type: T.DataType) -> str:
    if isinstance(data_type, NUMERIC_TYPES):
        return "numeric"
    if isinstance(data_type, T.StringType):
        return "symbolic"
    return "other"


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if role_of(f.dataType) == "numeric" and f.name not in skip]


def symbolic_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if role_of(f.dataType) == "symbolic" and f.name not in skip]


def floating_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, FLOATING_TYPES)}


def unique_name(df: DataFrame, base: str) -> str:
    """A column name that does not clash with any column of ``df``."""
    taken = set(df.columns)
    name = f"__{base}"
    i = 0
    while name in taken:
        i += 1
        name = f"__{base}{i}"
    return name
