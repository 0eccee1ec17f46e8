"""Vocabularies as tables: numbering the values of string columns, and encoding rows by joining them.

A vocabulary may hold as many values as the table has rows, so it stays a table
throughout. Values are numbered inside ranges of their sort order; only one number per range and column
reaches the driver. Rows find their slots in joins, which Spark runs as broadcasts while a column's
values are few, and as shuffles beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark import StorageLevel, keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.batched import assemble_udf
from quarry.session import fresh_path

SCHEMA = "value string, index int, count bigint, column string"
SLOT_SUFFIX = "__slot"
_VALUE_SUFFIX = "__value"
#: Vocabularies of up to this many values are sent to every task, so that rows with a frequent value don't meet in one.
BROADCAST_VALUES = 100_000


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, count) for every distinct non-null value of each column.

    One scan and one aggregation for all columns; partial aggregation keeps
    the shuffle at the size of the vocabularies.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column string, value string, count bigint")
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    ).alias("cell")
    return (
        df.select(cells)
        .select("cell.column", "cell.value")
        .filter(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def write_vocabulary(df: DataFrame, columns: Sequence[str], path: str) -> dict[str, int]:
    """Number the values of ``columns``, write them to ``path`` and return how many each column has.

    Index 0 is a column's most frequent value; ties go by ascending code point. Values compare exactly.
    """
    counts = category_counts(df, columns).persist(StorageLevel.MEMORY_AND_DISK)
    order = [F.col("column"), F.col("count").desc(), F.col("value")]
    # monotonically_increasing_id counts up within a partition, and partitions follow the order.
    ranged = counts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ranged = ranged.withColumn("range", F.shiftright("place", 33)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranges = ranged.groupBy("column", "range").agg(F.min("place").alias("first"), F.count("*").alias("n")).orderBy("column", "range").collect()
        sizes, offsets = dict.fromkeys(columns, 0), []
        for r in ranges:
            offsets.append((r["column"], r["range"], sizes[r["column"]] - r["first"]))
            sizes[r["column"]] += r["n"]
        # One row per range and column.
        shifts = df.sparkSession.createDataFrame(offsets, "column string, range bigint, shift bigint")
        numbered = ranged.join(F.broadcast(shifts), ["column", "range"])
        index = (F.col("place") + F.col("shift")).cast("int").alias("index")
        numbered.select("value", index, "count", "column").write.partitionBy("column").parquet(path)
    finally:
        ranged.unpersist()
        counts.unpersist()
    return sizes


class _Writer(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.vocabulary(self.sparkSession).write.partitionBy("column").parquet(f"{path}/vocabulary")


class _Reader(DefaultParamsReader):
    def load(self, path: str) -> VocabularyEncoder:
        return super().load(path)._set(vocabularyPath=f"{path}/vocabulary")


class VocabularyEncoder(Transformer, MLReadable, MLWritable):
    """Appends a sparse vector: the numeric columns, and a one-hot block for each string column.

    A block has one slot per value of the vocabulary. A null string gives an all-zero
    block, as does a value that the vocabulary lacks when ``unseen`` is "zeros"; with "error" it raises.
    A saved encoder holds its vocabulary.
    """

    numeric = Param(Params._dummy(), "numeric", "numeric columns", typeConverter=TypeConverters.toListString)
    symbolic = Param(Params._dummy(), "symbolic", "string columns", typeConverter=TypeConverters.toListString)
    sizes = Param(Params._dummy(), "sizes", "known values per string column", typeConverter=TypeConverters.toListInt)
    symbolicFirst = Param(Params._dummy(), "symbolicFirst", "one-hot blocks before numbers", typeConverter=TypeConverters.toBoolean)
    unseen = Param(Params._dummy(), "unseen", "error or zeros", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "vector column", typeConverter=TypeConverters.toString)
    vocabularyPath = Param(Params._dummy(), "vocabularyPath", "folder of the vocabulary", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(
        self, *, numeric: list[str] | None = None, symbolic: list[str] | None = None, sizes: list[int] | None = None,
        symbolicFirst: bool = True, unseen: str = "error", outputCol: str = "features", vocabularyPath: str | None = None,
    ) -> None:
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def write(self) -> _Writer:
        return _Writer(self)

    @classmethod
    def read(cls) -> _Reader:
        return _Reader(cls)

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """(value, index, count, column) of all string columns."""
        return read_vocabulary(spark, self.getOrDefault(self.vocabularyPath))

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Append each string column's place in its block; null for a value that the vocabulary lacks."""
        for column, size in zip(self.getOrDefault(self.symbolic), self.getOrDefault(self.sizes)):
            value, slot = column + _VALUE_SUFFIX, column + SLOT_SUFFIX
            known = self.vocabulary(df.sparkSession).where(F.col("column") == column).select(F.col("value").alias(value), F.col("index").alias(slot))
            known = F.broadcast(known) if size <= BROADCAST_VALUES else known
            df = df.join(known, F.col(column) == F.col(value), "left").drop(value)
            if self.getOrDefault(self.unseen) == "error":
                unseen = F.raise_error(F.lit(f"value absent from training in {column}")).cast("int")
                df = df.withColumn(slot, F.when(F.col(column).isNotNull() & F.col(slot).isNull(), unseen).otherwise(F.col(slot)))
        return df

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric, symbolic, sizes = (self.getOrDefault(p) for p in (self.numeric, self.symbolic, self.sizes))
        first = self.getOrDefault(self.symbolicFirst)
        starts = list(accumulate(sizes, initial=0 if first else len(numeric)))
        blocks = [(F.col(c + SLOT_SUFFIX), start, True) for c, start in zip(symbolic, starts)]
        numbers = [(F.col(c).cast("double"), i + (starts[-1] if first else 0), False) for i, c in enumerate(numeric)]
        vector = assemble_udf(blocks + numbers if first else numbers + blocks, len(numeric) + sum(sizes))
        slots = [c + SLOT_SUFFIX for c in symbolic]
        return self.with_slots(dataset).withColumn(self.getOrDefault(self.outputCol), vector).drop(*slots)


def fit_vocabulary_encoder(
    df: DataFrame, numeric: Sequence[str], symbolic: Sequence[str], symbolic_first: bool, unseen: str = "error", output_col: str = "features"
) -> VocabularyEncoder:
    """Number the string columns' values in ``df`` and return the encoder for such rows."""
    path = fresh_path(df.sparkSession, "vocabulary")
    sizes = write_vocabulary(df, symbolic, path)
    return VocabularyEncoder(
        numeric=list(numeric), symbolic=list(symbolic), sizes=[sizes[c] for c in symbolic],
        symbolicFirst=symbolic_first, unseen=unseen, outputCol=output_col, vocabularyPath=path,
    )
