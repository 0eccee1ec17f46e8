"""Sharding by fixed virtual slots and an editable slot-to-shard map.

Records hash into thousands of slots that never change. A small versioned table
says which shard holds each slot. Growing or rebalancing edits that table, so only
the records of the slots that move have to be copied.
"""

from __future__ import annotations

import heapq

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def with_slots(docs: DataFrame, id_column: str, text_column: str, slots: int = SLOTS) -> DataFrame:
    """Add `virtual_slot` and `size`, the text's UTF-8 bytes plus 8; a null text has none."""
    return docs.withColumns(
        {
            "virtual_slot": F.pmod(F.xxhash64(F.col(id_column)), F.lit(slots)).cast("int"),
            "size": F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 8,
        }
    )


def rebalance(slot_bytes: dict[int, int], shards: int, current: dict[int, int] | None = None, slots: int = SLOTS) -> dict[int, int]:
    """A new slot-to-shard map with even bytes per shard that moves few bytes from the current one.

    Overfull shards give up slots as long as that brings them nearer to an even share; those, and slots without a
    shard, go to the emptiest shards, largest first. Works on the slots, never on the records.
    """
    placed, loads = {}, [0] * shards
    fair = sum(slot_bytes.values()) / shards
    largest_first = sorted(range(slots), key=lambda s: (-slot_bytes.get(s, 0), s))
    for slot in largest_first:
        shard = (current or {}).get(slot)
        if shard is not None and shard < shards:
            placed[slot] = shard
            loads[shard] += slot_bytes.get(slot, 0)
    for slot in largest_first:
        size = slot_bytes.get(slot, 0)
        if slot in placed and 0 < size < 2 * (loads[placed[slot]] - fair):
            loads[placed.pop(slot)] -= size
    emptiest = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(emptiest)
    for slot in largest_first:
        if slot not in placed:
            load, placed[slot] = heapq.heappop(emptiest)
            heapq.heappush(emptiest, (load + slot_bytes.get(slot, 0), placed[slot]))
    loads = [load for load, _ in sorted(emptiest, key=lambda x: x[1])]
    # Single moves from the fullest to the emptiest shard, until they differ by a thousandth or no move helps.
    while (gap := max(loads) - min(loads)) > fair / 1000:
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        movable = [s for s, shard in placed.items() if shard == full and 0 < slot_bytes.get(s, 0) < gap]
        if not movable:
            break
        slot = min(movable, key=lambda s: (abs(slot_bytes[s] - gap / 2), s))
        placed[slot] = empty
        loads[full] -= slot_bytes[slot]
        loads[empty] += slot_bytes[slot]
    return placed


def write_map(spark: SparkSession, placed: dict[int, int], path: str, version: int) -> None:
    """Store a version of the map; earlier versions stay."""
    rows = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """(virtual_slot, shard) of one version, the newest by default."""
    versions = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
    if version is None:
        version = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == version).select("virtual_slot", "shard")


def slot_totals(slotted: DataFrame) -> DataFrame:
    """(virtual_slot, bytes, rows): at most one row per slot, whatever the number of records."""
    return slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def assign_shards(
    docs: DataFrame, map_path: str, id_column: str = "doc_id", text_column: str = "text", *, shards: int = 24, slots: int = SLOTS
) -> DataFrame:
    """Add `size`, `virtual_slot`, `shard` and `slot` to every row of docs.

    The map is read from `map_path` if it has versions, rebalanced over the bytes now in each
    slot, and stored as the next version. `slot` numbers a shard's rows from 0 without gaps. Equal
    ids share a slot, null included; an existing column of these names is replaced.
    """
    spark = docs.sparkSession
    start, within = (name + "_" * sum(map(len, docs.columns)) for name in ("start", "within"))  # longer than any column's name
    slotted = with_slots(docs, id_column, text_column, slots)
    totals = {r["virtual_slot"]: r for r in slot_totals(slotted).collect()}
    try:
        newest = spark.read.schema("virtual_slot int, shard int, version int").parquet(map_path).agg(F.max("version")).first()[0]
        current = {r["virtual_slot"]: r["shard"] for r in read_map(spark, map_path, newest).collect()}
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        newest, current = 0, None
    placed = rebalance({s: r["bytes"] for s, r in totals.items()}, shards, current, slots)
    write_map(spark, placed, map_path, (newest or 0) + 1)
    rows = spark.createDataFrame([(s, r["rows"]) for s, r in totals.items()], "virtual_slot int, rows long")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = read_map(spark, map_path).join(F.broadcast(rows), "virtual_slot").withColumn(start, F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    order = Window.partitionBy("virtual_slot").orderBy(F.col(id_column), F.crc32(F.coalesce(F.col(text_column), F.lit(""))))
    numbered = slotted.withColumn(within, F.row_number().over(order) - 1)
    # The map has one row per slot, a number fixed in advance.
    joined = numbered.drop("shard", "slot").join(F.broadcast(starts.drop("rows")), "virtual_slot")
    return joined.withColumn("slot", F.col(start) + F.col(within)).drop(start, within)
