"""Baskets: one transaction per row, built from table cells with array expressions.

Items are built directly as arrays (never through comma-joined text), so an
item may contain commas. With clean-up on, nulls are omitted, every U+0020
space and square bracket is deleted, items that become empty are dropped and
repeats are removed, keeping first positions. With clean-up off, a null cell
becomes the item ``null`` and the text is kept exactly (repeats are still
removed, because frequent-itemset mining rejects them).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.roles import symbolic_columns


def _item(value: Column, clean: bool) -> Column:
    if clean:
        return F.translate(value, " []", "")
    return F.coalesce(value, F.lit("null"))


def _basket(items: list[Column], clean: bool) -> Column:
    arr = F.array(*items) if items else F.array().cast("array<string>")
    if clean:
        arr = F.filter(arr, lambda x: x.isNotNull() & (x != F.lit("")))
    return F.array_distinct(arr)


def baskets_from_strings(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    key: Sequence[str] = (),
    clean: bool = True,
    output_col: str = "features",
) -> DataFrame:
    """Each row's string cells, in column order, become one basket; other columns are dropped."""
    cols = list(columns) if columns is not None else symbolic_columns(df, exclude=key)
    items = [_item(F.col(c).cast("string"), clean) for c in cols]
    return df.select(*key, _basket(items, clean).alias(output_col))


def baskets_attribute_value(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    key: Sequence[str] = (),
    clean: bool = True,
    output_col: str = "features",
) -> DataFrame:
    """Every cell becomes the item ``column=value`` (value as text, integers in plain decimal)."""
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in set(key)]
    items = []
    for c in cols:
        text = F.col(c).cast("string")
        if clean:
            items.append(F.translate(F.concat(F.lit(f"{c}="), text), " []", ""))
        else:
            items.append(F.concat(F.lit(f"{c}="), F.coalesce(text, F.lit("null"))))
    return df.select(*key, _basket(items, clean).alias(output_col))
