"""Global ranks by a distributed radix sort, least significant digit first.

Each pass is a stable counting sort over one digit. Rows are counted by digit and
block; running sums of these counts give every block the first free place of each
digit, and a row's place there is its order within its block. No pass sorts more
than one block's rows of one digit together, however common a key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.store import materialize

DIGIT_BITS = 11
BLOCK_ROWS = 1 << 14
_SMALLEST = -(1 << 63)


def _move(rows: DataFrame, key: str, shift: int) -> DataFrame:
    """One stable pass: `place` becomes each row's place by this digit, then by its earlier place."""
    digit = F.shiftrightunsigned(key, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
    rows = rows.withColumn("digit", digit)
    counts = rows.groupBy("digit", "block").agg(F.count("*").alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per digit value, 2,048 at most.
    smaller = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", F.coalesce(F.sum("n").over(earlier.orderBy("digit")), F.lit(0)).alias("smaller"))
    in_blocks = F.coalesce(F.sum("n").over(earlier.partitionBy("digit").orderBy("block")), F.lit(0))
    offsets = counts.withColumn("offset", in_blocks).join(F.broadcast(smaller), "digit").select("digit", "block", (F.col("offset") + F.col("smaller")).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place"))
    moved = rows.withColumn("inside", inside).join(offsets, ["digit", "block"])
    return moved.withColumn("place", F.col("offset") + F.col("inside") - 1).withColumn("block", F.floor(F.col("place") / BLOCK_ROWS)).drop("digit", "offset", "inside")


def rank_rows(rows: DataFrame, keys: list[str], name: str = "rank") -> DataFrame:
    """`rows` with their 1-based rank by the integer columns `keys`, most significant first, all ascending.

    Nulls rank first. Rows equal in all keys get different ranks, in no set
    order. Only digits in which keys differ cost a pass; each pass starts from a written table.
    """
    names = [f"key{i}" for i in range(len(keys))]
    # With the sign bit turned over, unsigned order is signed order.
    bits = [F.coalesce(F.col(key).cast("long"), F.lit(_SMALLEST)).bitwiseXOR(F.lit(_SMALLEST)).alias(name) for key, name in zip(keys, names)]
    numbered = rows.select(F.struct("*").alias("row"), *bits, F.monotonically_increasing_id().alias("place"))
    work = materialize(numbered.withColumn("block", F.shiftright("place", 33)))
    differing = work.agg(*[F.bit_or(n).bitwiseXOR(F.bit_and(n)) for n in names]).first()
    moved = False
    for key, differs in reversed(list(zip(names, differing))):
        for shift in range(0, 64, DIGIT_BITS):
            if (differs or 0) % (1 << 64) >> shift & ((1 << DIGIT_BITS) - 1):
                work, moved = materialize(_move(work, key, shift)), True
    if not moved:
        work = _move(work, names[0], 0)
    return work.select("row.*", (F.col("place") + 1).alias(name))
