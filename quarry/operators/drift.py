"""How far a new capture of a table has moved from the one a model was trained on."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.roles import numeric_columns, symbolic_columns


def _value_counts(train: DataFrame, new: DataFrame, numeric: list[str], symbolic: list[str]) -> DataFrame:
    """(column, number, text, n_train, n_new) for every distinct value; both are null where it is missing."""
    cell = lambda name, number, text: F.struct(F.lit(name).alias("column"), number.alias("number"), text.alias("text"))
    numbers = [cell(c, F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(None).cast("string")) for c in numeric]
    texts = [cell(c, F.lit(None).cast("double"), F.col(c)) for c in symbolic]
    cells = F.explode(F.array(*numbers, *texts)).alias("cell")
    both = train.select(cells, F.lit(1).alias("old")).union(new.select(cells, F.lit(0).alias("old")))
    return both.groupBy("cell.column", "cell.number", "cell.text").agg(F.sum("old").alias("n_train"), F.sum(1 - F.col("old")).alias("n_new"))


def _largest_gap(numbers: DataFrame, totals: DataFrame) -> DataFrame:
    """(column, gap): the largest difference between the two shares of rows up to any value.

    Values are sorted in ranges. The sums of earlier ranges, one row per range and column, complete those within a range.
    """
    ranged = numbers.repartitionByRange("column", "number").withColumn("range", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK)
    counts = ["n_train", "n_new"]
    earlier = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("column", "range").agg(*[F.sum(c).alias(c) for c in counts])
    before = sums.select("column", "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in counts])
    inside = Window.partitionBy("column", "range").orderBy("number")
    running = ranged.select("column", "range", *[F.sum(c).over(inside).alias(c) for c in counts]).join(before, ["column", "range"])
    share = lambda c: (F.col(c) + F.col(f"{c}_before")) / F.col(f"{c}_held")
    held = totals.select("column", *[F.col(f"{c}_held") for c in counts]).where("n_train_held > 0 AND n_new_held > 0")
    return running.join(F.broadcast(held), "column").groupBy("column").agg(F.max(F.abs(share("n_train") - share("n_new"))).alias("gap"))


def drift_report(train: DataFrame, new: DataFrame, exclude: set[str] = frozenset()) -> DataFrame:
    """Per column: what is missing, what training never saw, and how far the values have shifted.

    Columns: column; train_missing and new_missing, shares of rows without a value (null or NaN; null for an empty table); n_unseen,
    new rows with a string absent from training or a number outside its range; shift, from 0 to 1 over rows with a value: for strings half
    the summed differences of the values' shares, for numbers the largest difference between the shares of rows up to any value.
    Shift is null where either table has no value. Columns that are neither strings nor numbers are left out.
    """
    numeric, symbolic = numeric_columns(train, exclude=exclude), symbolic_columns(train, exclude=exclude)
    values = _value_counts(train, new, numeric, symbolic).persist(StorageLevel.MEMORY_AND_DISK)
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    held = lambda c: F.coalesce(F.sum(F.when(present, F.col(c))), F.lit(0)).alias(f"{c}_held")
    seen = F.when(F.col("n_train") > 0, F.col("number"))
    totals = values.groupBy("column").agg(
        F.sum("n_train").alias("rows_train"), F.sum("n_new").alias("rows_new"), held("n_train"), held("n_new"), F.min(seen).alias("least"), F.max(seen).alias("most")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    # One row per column.
    known = values.where(present).join(F.broadcast(totals), "column")
    outside = F.coalesce((F.col("number") < F.col("least")) | (F.col("number") > F.col("most")), F.lit(True))
    unseen = F.when(F.when(F.col("text").isNotNull(), F.col("n_train") == 0).otherwise(outside), F.col("n_new")).otherwise(0)
    share = lambda c: F.try_divide(F.col(c), F.col(f"{c}_held"))
    moved = F.sum(F.when(F.col("text").isNotNull(), F.abs(share("n_train") - share("n_new")))) / 2
    compared = known.groupBy("column").agg(F.sum(unseen).alias("n_unseen"), moved.alias("moved"))
    missing = lambda c: F.try_divide(F.col(f"rows_{c}") - F.col(f"n_{c}_held"), F.col(f"rows_{c}")).alias(f"{c}_missing")
    report = totals.join(compared, "column", "left").join(_largest_gap(values.where("number IS NOT NULL"), totals), "column", "left")
    both = (F.col("n_train_held") > 0) & (F.col("n_new_held") > 0)
    shift = F.when(both, F.coalesce("moved", "gap")).alias("shift")
    return report.select("column", missing("train"), missing("new"), F.coalesce("n_unseen", F.lit(0)).alias("n_unseen"), shift)
