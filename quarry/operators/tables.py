"""Whole-table operations: profiling, dropping columns by role, positional access,
conditional updates, sampling, splitting, replication and de-duplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.roles import numeric_columns, role_of, symbolic_columns, unique_name
from quarry.session import fresh_path


def table_profile(df: DataFrame) -> DataFrame:
    """Row count plus each column's position, name, type and role (one row per column)."""
    described = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("name"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.lit(role_of(f.dataType)).alias("role"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.inline(F.array(*described)), "n_rows")


def drop_symbolic(df: DataFrame) -> DataFrame:
    """Drop the string columns; keep every other column in table order."""
    return df.drop(*symbolic_columns(df))


def drop_numeric(df: DataFrame) -> DataFrame:
    """Drop smallint, int, bigint, float and double columns; keep the rest."""
    return df.drop(*numeric_columns(df))


def select_attributes(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Exactly the named columns, in that order; a name that the table lacks is an error."""
    return df.select(*names)


def first_rows(df: DataFrame, order_by: Sequence[str | Column], n: int = 1) -> DataFrame:
    """The leading ``n`` rows in the given order (a distributed top-k)."""
    return df.orderBy(*order_by).limit(n)


def rows_at(
    df: DataFrame,
    positions: Iterable[int],
    order_by: Sequence[str],
    position_col: str = "position",
) -> DataFrame:
    """Rows at zero-based positions of ``df`` ordered by ``order_by``.

    The order must be total up to equal rows. Rows are counted per range of the whole
    sort key, and only the ranges that hold a wanted position are numbered, so no
    task sees the whole table. Keys may be of any type that Spark can order.
    """
    wanted = sorted({int(p) for p in positions if int(p) >= 0})
    nothing = df.limit(0).select(F.lit(0).cast("bigint").alias(position_col), *df.columns)
    if not wanted:
        return nothing
    range_col = unique_name(df, "range")
    keyed = df.withColumn(range_col, _range_number(F.struct(*order_by), _range_borders(df, order_by)))
    starts: dict[int, int] = {}
    start = 0
    for number, size in sorted(map(tuple, keyed.groupBy(range_col).count().collect())):
        if any(start <= p < start + size for p in wanted):
            starts[number] = start
        start += size
    if not starts:
        return nothing
    offset = F.element_at(F.create_map(*[F.lit(x) for pair in starts.items() for x in pair]), F.col(range_col))
    within = Window.partitionBy(range_col).orderBy(*order_by)
    numbered = keyed.filter(F.col(range_col).isin(list(starts))).withColumn(
        position_col, (F.row_number().over(within) - 1 + offset).cast("bigint")
    )
    return numbered.filter(F.col(position_col).isin(wanted)).select(position_col, *df.columns)


def _range_borders(df: DataFrame, order_by: Sequence[str]) -> list[Column]:
    """Sort keys of a few random rows, in order; any choice gives right positions."""
    n = df.sparkSession.sparkContext.defaultParallelism * 4
    keys = df.select(*order_by)
    drawn = keys.orderBy(F.rand(7)).limit(n).distinct().orderBy(*order_by).collect()
    return [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, keys.schema.fields)]) for row in drawn
    ]


def _range_number(key: Column, borders: list[Column], first: int = 0) -> Column:
    """How many of the sorted borders are not above the key, by binary search."""
    if not borders:
        return F.lit(first)
    middle = len(borders) // 2
    return F.when(key < borders[middle], _range_number(key, borders[:middle], first)).otherwise(
        _range_number(key, borders[middle + 1 :], first + middle + 1)
    )


def with_position(df: DataFrame, order_by: Sequence[str | Column], position_col: str = "position") -> DataFrame:
    """Number all rows from 0 in sort order, without one task seeing them all.

    Rows are sorted in ranges; only the number of rows of each range reaches the driver.
    """
    place, range_col = unique_name(df, "place"), unique_name(df, "range")
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # The id counts up within a partition, and partitions follow the order.
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(place, F.monotonically_increasing_id())
    ranged = ranged.withColumn(range_col, F.shiftright(place, 33)).persist(StorageLevel.MEMORY_AND_DISK)
    shifts, before = [], 0
    for number, first, n in sorted(map(tuple, ranged.groupBy(range_col).agg(F.min(place), F.count("*")).collect())):
        shifts.append((number, before - first))
        before += n
    shift = unique_name(df, "shift")
    offsets = df.sparkSession.createDataFrame(shifts, f"{range_col} bigint, {shift} bigint")
    return ranged.join(F.broadcast(offsets), range_col).withColumn(position_col, F.col(place) + F.col(shift)).drop(place, range_col, shift)


def update_attribute(df: DataFrame, column: str, condition: Column, value: Any) -> DataFrame:
    """Replace ``column`` with ``value`` where ``condition`` holds; the type is kept."""
    data_type = df.schema[column].dataType
    new_value = F.lit(value).cast(data_type)
    return df.withColumn(column, F.when(condition, new_value).otherwise(F.col(column)))


def with_draw(df: DataFrame, draw_col: str, seed: int) -> DataFrame:
    """Add a number in [0, 1) to every row that depends on the row and the seed only.

    Equal rows are numbered and drawn separately, so a table gives the same draws on
    any cluster and in any partitioning. Only hashes of rows are counted by a shuffle; rows
    stay where they are unless their hash repeats, and equal ones then meet in one task.
    """
    row_col, copy_col = unique_name(df, "row"), unique_name(df, "copy")
    hashed = df.withColumn(row_col, F.xxhash64(*df.columns))
    path = fresh_path(df.sparkSession, "repeated-rows")
    # Written, so that Spark knows the size and broadcasts only a short list.
    hashed.groupBy(row_col).count().where("count > 1").select(row_col).write.parquet(path)
    repeated = df.sparkSession.read.parquet(path)
    numbered = hashed.withColumn(copy_col, F.lit(1))
    if not repeated.isEmpty():
        copies = hashed.join(repeated, row_col, "left_semi")
        copies = copies.withColumn(copy_col, F.row_number().over(Window.partitionBy(row_col).orderBy(row_col)))
        numbered = numbered.join(repeated, row_col, "left_anti").unionByName(copies)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_col, copy_col), 11) / F.lit(float(1 << 53))
    return numbered.withColumn(draw_col, draw).select(*df.columns, draw_col)


def sample_rows(df: DataFrame, fraction: float, seed: int = 10) -> DataFrame:
    """Bernoulli sample without replacement; the same seed and input give the same rows on any cluster."""
    draw_col = unique_name(df, "draw")
    return with_draw(df, draw_col, seed).filter(F.col(draw_col) < fraction).drop(draw_col)


def train_test_split(
    df: DataFrame,
    weights: Sequence[float] = (0.9, 0.1),
    seed: int = 10,
    names: Sequence[str] = ("train", "test"),
    part_col: str = "part",
) -> DataFrame:
    """Label every row with one part, drawn with the given weights, in one pass.

    Each row's draw depends on the row and the seed only, not on how the table is partitioned.
    """
    if len(weights) != len(names) or not weights:
        raise ValueError("weights and names must have the same, non-zero length")
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative with a positive sum")
    draw_col = unique_name(df, "draw")
    drawn = with_draw(df, draw_col, seed)
    part = F.lit(names[-1])
    bound = 0.0
    bounds = []
    for w in weights[:-1]:
        bound += w / total
        bounds.append(bound)
    for name, upper in reversed(list(zip(names[:-1], bounds))):
        part = F.when(F.col(draw_col) < F.lit(upper), F.lit(name)).otherwise(part)
    return drawn.withColumn(part_col, part).drop(draw_col)


def replicate_rows(df: DataFrame, n: int) -> DataFrame:
    """Every row ``n`` times (a UNION ALL of n copies) from one scan; n below 2 returns df."""
    if n < 2:
        return df
    copy_col = unique_name(df, "copy")
    return df.withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.lit(int(n))))).drop(copy_col)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates; nulls equal nulls and NaN equals NaN."""
    return df.dropDuplicates()


def replicate_then_distinct(df: DataFrame, n: int = 5) -> DataFrame:
    """Counts before, after replicating ``n`` times, and after removing duplicates.

    One scan and one aggregation: copies of a row sit next to each other after
    the explode, so partial aggregation merges them before the shuffle.
    """
    copy_col = unique_name(df, "copy")
    mult_col = unique_name(df, "mult")
    first_col = unique_name(df, "first")
    copies = max(int(n), 1)
    replicated = df.withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.lit(copies))))
    grouped = replicated.groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias(mult_col),
        F.count(F.when(F.col(copy_col) == 1, True)).alias(first_col),
    )
    return grouped.agg(
        F.sum(first_col).cast("bigint").alias("n_input"),
        F.sum(mult_col).cast("bigint").alias("n_replicated"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    ).select(
        F.coalesce("n_input", F.lit(0).cast("bigint")).alias("n_input"),
        F.coalesce("n_replicated", F.lit(0).cast("bigint")).alias("n_replicated"),
        "n_distinct",
    )
