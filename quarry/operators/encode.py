"""Encoding mixed tables as feature vectors.

A prepared table holds a key, an optional label and a ``features`` ML vector:
unscaled numeric columns plus one one-hot block per string column. Two slot
orders exist: one-hot blocks first (for classifiers) or numbers first (for
clustering). Rows with a missing feature (null, or NaN in a floating column)
or a missing label are quarantined: they take no part in fitting and are
returned separately so that a job can write them aside.

The values of string columns are numbered in a vocabulary table, which rows are joined with
(see ``quarry.operators.vocabulary``). Slots follow descending row count, ties by ascending
code-point order, and none is dropped. The fitted encoder is a ``PipelineModel``,
so it can be saved, loaded and applied to batches or streams.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.roles import FLOATING_TYPES, symbolic_columns
from quarry.operators.vocabulary import VocabularyEncoder, category_counts, fit_vocabulary_encoder, read_vocabulary, write_vocabulary
from quarry.session import fresh_path


def index_categories(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column, value, index, count): index 0 is the most frequent value of its column,
    ties by ascending code-point order; values compare exactly."""
    path = fresh_path(df.sparkSession, "categories")
    write_vocabulary(df, list(columns) if columns is not None else symbolic_columns(df), path)
    return read_vocabulary(df.sparkSession, path).select("column", "value", "index", "count")


def category_labels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Ordered values per label column, collected: meant for classes, of which a model knows each."""
    labels: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for row in category_counts(df, columns).collect():
        labels[row["column"]].append((-row["count"], row["value"]))
    # Python compares str by code point, as the index order requires.
    return {c: [v for _, v in sorted(pairs)] for c, pairs in labels.items()}


def missing_condition(df: DataFrame, columns: Sequence[str]) -> Column:
    """True where any of ``columns`` is null, or NaN in a floating column."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, FLOATING_TYPES)}
    conds = []
    for c in columns:
        cond = F.col(c).isNull()
        if c in floating:
            cond = cond | F.isnan(F.col(c))
        conds.append(cond)
    if not conds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conds)


def split_quarantine(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(kept rows, quarantined rows) by the missing-value rule over ``columns``."""
    bad = missing_condition(df, columns)
    return df.filter(~bad), df.filter(bad)


def fit_vector_encoder(
    df: DataFrame,
    numeric: Sequence[str],
    symbolic: Sequence[str],
    symbolic_first: bool,
    unseen: str = "error",
    output_col: str = "features",
) -> PipelineModel:
    """Fit one-hot vocabularies on ``df`` and return the encoding pipeline.

    ``unseen="zeros"`` encodes a value absent in training as an all-zero block of
    the same width; ``unseen="error"`` raises instead. Every distinct value gets a slot.
    """
    if unseen not in ("error", "zeros"):
        raise ValueError("unseen must be 'error' or 'zeros'")
    numeric, symbolic = list(numeric), list(symbolic)
    if not numeric and not symbolic:
        raise ValueError("no feature column is left to encode")
    if not symbolic:
        return PipelineModel([VectorAssembler(inputCols=numeric, outputCol=output_col, handleInvalid="error")])
    return PipelineModel([fit_vocabulary_encoder(df, numeric, symbolic, symbolic_first, unseen, output_col)])


def encode(encoder: PipelineModel, df: DataFrame, keep: Sequence[str], output_col: str = "features") -> DataFrame:
    """Apply a fitted encoder and keep only ``keep`` columns plus the vector."""
    return encoder.transform(df).select(*keep, output_col)


def with_unseen(encoder: PipelineModel, unseen: str) -> PipelineModel:
    """The same encoder with the other policy for values absent in training."""
    if unseen not in ("error", "zeros"):
        raise ValueError("unseen must be 'error' or 'zeros'")
    return PipelineModel([s.copy({s.unseen: unseen}) if isinstance(s, VocabularyEncoder) else s for s in encoder.stages])


def features_as_array(df: DataFrame, column: str = "features") -> DataFrame:
    """Replace an ML vector column with array<double>, keeping its position."""
    return df.withColumn(column, vector_to_array(F.col(column), "float64"))


def one_hot(df: DataFrame, column: str, key: Sequence[str], output_col: str | None = None) -> DataFrame:
    """One slot per category of ``column`` (none dropped); a null gives all zeros."""
    out = output_col or f"{column}_onehot"
    encoder = fit_vocabulary_encoder(df.select(column), [], [column], True, "zeros", out)
    return encoder.transform(df).select(*key, vector_to_array(F.col(out), "float64").alias(out))


class PreparedData:
    """Result of preparing a table: fitted encoder, kept encoded rows, quarantined raw rows."""

    def __init__(self, encoder: PipelineModel, prepared: DataFrame, quarantined: DataFrame) -> None:
        self.encoder = encoder
        self.prepared = prepared
        self.quarantined = quarantined


def prepare(
    df: DataFrame,
    key: Sequence[str],
    numeric: Sequence[str],
    symbolic: Sequence[str],
    label: str | None = None,
    symbolic_first: bool = True,
    unseen: str = "error",
) -> PreparedData:
    """Quarantine incomplete rows, fit the encoder on the rest and encode them."""
    checked = list(numeric) + list(symbolic) + ([label] if label else [])
    kept, quarantined = split_quarantine(df, checked)
    encoder = fit_vector_encoder(kept, numeric, symbolic, symbolic_first, unseen=unseen)
    keep_cols = list(key) + ([label] if label else [])
    prepared = encode(encoder, kept, keep_cols)
    if label:
        prepared = prepared.withColumnRenamed(label, "label") if label != "label" else prepared
    return PreparedData(encoder, prepared, quarantined)
