"""Session-level helpers: table paths, the shared work folder, prepared results and a per-session memo.

Jobs that write intermediate tables (prepared vectors, fitted encoders, stream
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a cluster. Only when
that setting is absent (a local session, a test) is a fresh local folder
created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_lock = threading.RLock()
_memo: dict[tuple, Any] = {}


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table; filters and projections are pushed to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. A local session without one gets a fresh local folder; a cluster is refused."""
    with _lock:
        sc = spark.sparkContext
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            return configured.rstrip("/")
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        local = tempfile.mkdtemp(prefix="quarry-ckpt-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A folder for this application's intermediate output, under the checkpoint folder."""
    app = spark.sparkContext.applicationId
    return "/".join([checkpoint_root(spark), "quarry-work", app, *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A folder no earlier call has used, for one run of a job."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def table_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A digest of the tables' files: paths, sizes and times. It changes when a table is rewritten."""
    files = spark.read.format("binaryFile").load([table_path(data_dir, name) for name in names])
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    return f"{int(files.agg(digest).first()[0] or 0) % (1 << 64):016x}"


def published(spark: SparkSession, name: str, version: str, build: Callable[[str], None]) -> str:
    """The folder of a prepared result, built once for each version of its input.

    `build` writes everything below the folder it is given, replacing what is there. A marker written after it
    tells that the result is complete. A run that stopped before is repeated in the same folder, also by
    another session, so one complete result is left. Only one session at a time should build a result.
    """
    folder = f"{checkpoint_root(spark)}/quarry-prepared/{name}-{version}"
    marker = f"{folder}/complete"

    def complete() -> bool:
        try:
            return not spark.read.schema("id bigint").parquet(marker).isEmpty()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def run() -> str:
        if not complete():
            build(folder)
            spark.range(1).write.mode("overwrite").parquet(marker)
        return folder

    return memoized(spark, ("published", folder), run)


def memoized(spark: SparkSession, key: tuple, build: Callable[[], Any]) -> Any:
    """Compute ``build()`` once per application and key; a key should hold the version of the tables read.

    Used for model-sized results (fitted encoders, centres) and for the paths of
    tables already written, so that several jobs in one session share them.
    """
    full_key = (spark.sparkContext.applicationId, *key)
    with _lock:
        if full_key not in _memo:
            _memo[full_key] = build()
        return _memo[full_key]


#: Rows that one task should hold at most. Compressed files tell little about the size of the rows made from them.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, held: bool = True, counted: DataFrame | None = None) -> DataFrame:
    """``df`` spread over the cluster's default parallelism at least, and over more tasks if it has many rows.

    A small input stored as one file reads as one partition, which would keep every later stage on a single task.
    A large one that compresses well reads as few partitions, whose vectors would overburden tasks that hold them; unless
    rows are ``held``, that is ignored, for steps that only pass them on. ``counted`` has the rows to count, if those of
    ``df`` stand for many each. Wider inputs are returned unchanged; otherwise it is one round-robin shuffle, made
    deterministic by Spark's local sort before repartitioning.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if held:
        target = max(target, -(-(counted or df).count() // ROWS_PER_TASK))
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


@contextmanager
def spread_once(df: DataFrame, held: bool = True) -> Iterator[DataFrame]:
    """``spread(df)`` for several passes: it is kept meanwhile if it had to be shuffled, so that this happens once."""
    source = spread(df, held)
    if source is df:
        yield df
        return
    source = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield source
    finally:
        source.unpersist()
