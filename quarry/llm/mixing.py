"""Mixing of document sources to target weights, by weighted fair queueing.

Each source is a queue of shuffled documents. A document's virtual finish time is
the number of words its source has sent up to it, divided by the source's target.
Taking documents in order of finish time until the budget is spent gives every
source its share, and any prefix of that order is mixed in the same proportions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.store import materialize

#: Strips into which a queue is cut for its running sum; each strip is summed in a task of its own.
STRIPS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: tuple[float, ...], epochs: int) -> DataFrame:
    """(source, source_size, target) from rows (source, size).

    Sources in code point order, null last, take the weights in turn. The targets add up
    to the whole size. None exceeds `epochs` times its source: what is over goes to the others by weight.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    # Sources fill up in order of size per weight. The level that the rest can reach peaks at the answer.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum(epochs * F.col("source_size")).over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - spent) / F.sum("weight").over(rest)
    levelled = weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levelled.select("source", "source_size", F.least(F.col("weight") * F.col("level"), epochs * F.col("source_size").cast("double")).alias("target"))


def _queues(docs: DataFrame, weights: tuple[float, ...], epochs: int, seed: int) -> DataFrame:
    """Every document with the words its source has sent once it is through (`sent`)."""
    sized = materialize(
        docs.select(
            "id", "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            # The shuffle: a random but repeatable place in the queue.
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 1).alias("place"),
        ).withColumn("strip", F.shiftright("place", 63 - STRIPS.bit_length() + 1).cast("int"))
    )
    strips = sized.groupBy("source", "strip").agg(F.sum("size").alias("strip_size"))
    earlier = Window.partitionBy("source").orderBy("strip").rowsBetween(Window.unboundedPreceding, -1)
    strips = strips.withColumn("before", F.coalesce(F.sum("strip_size").over(earlier), F.lit(0)))
    targets = source_targets(sized, weights, epochs).withColumnRenamed("source", "of")
    strips = strips.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(F.col("strip").alias("at"), "of", "before", "source_size", "target")
    here = Window.partitionBy("source", "strip").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    running = sized.withColumn("running", F.sum("size").over(here))
    return running.join(strips, (F.col("strip") == F.col("at")) & F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "source", "size", "source_size", "target", (F.col("before") + F.col("running")).alias("sent")
    )


def _last_finish(queued: DataFrame, epochs: int) -> float:
    """The finish time at which the documents taken so far reach the budget, the sum of all sizes."""
    again = F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    sent = queued.where("size > 0 and target > 0").withColumn("epoch", again)
    timed = sent.select("size", ((F.col("epoch") * F.col("source_size") + F.col("sent")) / F.col("target")).alias("finish"))
    strips = timed.groupBy(F.floor(F.col("finish") * STRIPS).alias("strip")).agg(F.sum("size").alias("strip_size"))
    upto = Window.orderBy("strip").rowsBetween(Window.unboundedPreceding, 0)
    budget = queued.agg(F.sum("size")).first()[0] or 0
    strips = strips.withColumn("total", F.sum("strip_size").over(upto))
    cut = strips.where(F.col("total") > budget).orderBy("strip").select("strip", F.col("total") - F.col("strip_size")).first()
    if cut is None:
        return float("inf")
    inside = timed.where(F.floor(F.col("finish") * STRIPS) == cut[0])
    order = Window.orderBy("finish", "size").rowsBetween(Window.unboundedPreceding, 0)
    last = inside.withColumn("total", F.sum("size").over(order)).where(F.col("total") + cut[1] <= budget).agg(F.max("finish")).first()[0]
    return cut[0] / STRIPS if last is None else last


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    *, weights: tuple[float, ...] = (1, 2, 3), epochs: int = 3, seed: int = 0,
) -> DataFrame:
    """How often each document goes into a mix as large as the input, with sources at target shares.

    Returns (id, source, size, source_size, target, copies) for every row. Sizes are words,
    runs without ASCII white space; null texts have none and are never taken. A source whose
    target exceeds its size is repeated, up to `epochs` times. Rows with a null source form a
    source of their own. The same rows and seed give the same mix on any cluster.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.col(text_column).alias("text"))
    queued = materialize(_queues(docs, weights, epochs, seed))
    last = _last_finish(queued, epochs)
    taken = [((e * F.col("source_size") + F.col("sent")) / F.col("target") <= last).cast("int") for e in range(epochs)]
    copies = F.when((F.col("size") > 0) & (F.col("target") > 0), sum(taken[1:], taken[0])).otherwise(0)
    return queued.select("id", "source", "size", "source_size", "target", copies.alias("copies"))
