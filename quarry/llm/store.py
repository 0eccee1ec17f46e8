"""Intermediate tables that survive lost executors."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAGMENT_BYTES = 64 << 20


def shared_folder(spark: SparkSession) -> str:
    """A new folder name on the storage that driver and executors share.

    The place is the session's `spark.checkpoint.dir`. A local session without
    it uses a temporary folder; a cluster session without it is refused,
    because executors could not read each other's files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = "file://" + tempfile.mkdtemp(prefix="quarry-")
    return f"{base.rstrip('/')}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a table once to shared storage and return it as read from there.

    Later steps then start from files of known size, and a lost executor costs
    only the tasks that were running on it.
    """
    spark, path = df.sparkSession, shared_folder(df.sparkSession)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fragment_count(docs: DataFrame, text_column: str = "text") -> int:
    """How many fragments to deal the hashes of these texts to, so that each stays within a task's memory.

    A fragment takes the hashes of about 64 MB of text, however large the table; there is at least one per shuffle partition.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // FRAGMENT_BYTES))
