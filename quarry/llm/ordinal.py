"""Document quality by ordinal regression on graded ratings.

A cumulative-link model: a document's text gives one score, and ordered thresholds on
that score separate the grades, so that P(grade >= k) = logistic(score - threshold k).
All grades share the text's weights. Features are hashed: every word without its
punctuation and case, its beginning, how it is written (case, digits, kinds of
symbols), and whether it repeats the word before it. Each counts by the square root of its
share of the text's words: length alone changes nothing, and rare words can still speak.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm import words

BUCKETS = 1 << 18
_SHAPES = 256
FEATURES = BUCKETS + _SHAPES + 1
SLICE = 1 << 20
STEM_BYTES = 6
#: A feature that every word has counts this much.
SCALE = 10.0


def _kinds() -> np.ndarray:
    """One bit per kind of byte: lower case, upper case, digit, sentence mark, and four kinds of other symbols."""
    kinds = np.zeros(256, np.uint8)
    for c in range(33, 128):
        char = chr(c)
        kinds[c] = 1 if char.islower() else 2 if char.isupper() else 4 if char.isdigit() else 8 if char in ".,;:?'\"()-" else 16 << c % 4
    kinds[128:] = 1
    return kinds


_KIND = _kinds()


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first entry of each text, feature, value): each text's distinct features with their values."""
    plain = words.split(texts, lower=True, separators=words.NOT_ALPHANUMERIC)
    hashed = plain.hashes()
    stems = replace(plain, ends=np.minimum(plain.ends, plain.starts + STEM_BYTES)).hashes()
    written = words.split(texts)
    shapes = np.bitwise_or.reduceat(_KIND[written.data], written.starts) if len(written) else np.zeros(0, np.uint8)
    again = np.flatnonzero((hashed[1:] == hashed[:-1]) & (plain.owner[1:] == plain.owner[:-1])) + 1
    bucket = lambda hashes: (hashes % np.uint64(BUCKETS)).astype(np.int64) + _SHAPES + 1
    owner = np.concatenate([plain.owner, plain.owner, written.owner, plain.owner[again]])
    feature = np.concatenate([bucket(hashed), bucket(words.mix(stems)), shapes.astype(np.int64), np.full(len(again), _SHAPES)])
    key, times = np.unique(owner * FEATURES + feature, return_counts=True)
    owner, feature = np.divmod(key, FEATURES)
    value = SCALE * np.sqrt(times / np.maximum(written.counts, 1)[owner])
    return np.searchsorted(owner, np.arange(len(texts) + 1)), feature, value


@dataclass
class OrdinalModel:
    """Weights of the features, and ascending thresholds between neighbouring grades."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade >= k) for every grade k but the lowest, one row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None] - score[:, None], -50, 50)))


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (part for batch in batches for part in words.slices(batch, "text", SLICE)):
        first, feature, value = features(rows.column("text"))
        lists = [pa.ListArray.from_arrays(first.astype(np.int32), x) for x in (feature.astype(np.int32), value.astype(np.float32))]
        yield pa.RecordBatch.from_arrays([rows.column("grade"), *lists], ["grade", "feature", "value"])


def fit_weights(grade: np.ndarray, row: np.ndarray, feature: np.ndarray, value: np.ndarray, *, steps: int = 200, ridge: float = 3e-4, rate: float = 0.05) -> OrdinalModel:
    """Maximum likelihood with a ridge penalty, by Adam on all examples at once."""
    grades = np.unique(grade)
    level, n = np.searchsorted(grades, grade), len(grade)
    known, column = np.unique(feature, return_inverse=True)
    above = level[:, None] > np.arange(len(grades) - 1)[None]
    share = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    # Thresholds are a first one and positive gaps, which keeps them in order.
    start = np.log((1 - share) / share)
    point = np.concatenate([np.zeros(len(known)), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, square = np.zeros_like(point), np.zeros_like(point)
    k = len(known)
    for step in range(1, steps + 1):
        gaps = np.exp(point[k + 1 :])
        thresholds = point[k] + np.concatenate([[0], np.cumsum(gaps)])[: len(grades) - 1]
        score = np.bincount(row, weights=value * point[column], minlength=n)
        tail = 1 / (1 + np.exp(np.clip(thresholds[None] - score[:, None], -50, 50)))
        # P(grade) is the difference of neighbouring tails.
        edges = np.concatenate([np.ones((n, 1)), tail, np.zeros((n, 1))], 1)
        chance = np.maximum(edges[np.arange(n), level] - edges[np.arange(n), level + 1], 1e-9)
        slope = edges * (1 - edges)
        lower, upper = slope[np.arange(n), level] / chance, slope[np.arange(n), level + 1] / chance
        by_score = -(lower - upper) / n
        by_threshold = np.zeros(len(grades) + 1)
        np.add.at(by_threshold, level, lower / n)
        np.add.at(by_threshold, level + 1, -upper / n)
        by_threshold = by_threshold[1:-1]
        gradient = np.concatenate(
            [
                np.bincount(column, weights=value * by_score[row], minlength=k) + ridge * point[:k],
                [by_threshold.sum()],
                np.cumsum(by_threshold[::-1])[::-1][1:] * gaps,
            ]
        )
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        point = point - rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(FEATURES, np.float32)
    weights[known] = point[:k]
    return OrdinalModel(grades.tolist(), weights, point[k] + np.concatenate([[0], np.cumsum(np.exp(point[k + 1 :]))])[: len(grades) - 1])


def fit_grades(docs: DataFrame, ratings: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, max_examples: int = 5_000, seed: int = 0) -> OrdinalModel:
    """Learn from ratings (id, grade) of documents; a higher grade is better.

    At most `max_examples` rated documents are used, drawn by a hash of the id; that bounds what the
    driver holds. Ratings without an id or grade, and documents without a text, teach nothing.
    Without examples of two grades documents can't be told apart: every text with words then gets the one grade
    there is (0 if none) as the highest.
    """
    rated = ratings.select(F.col(id_column).alias("id"), F.col("grade").cast("int").alias("grade")).dropna().dropDuplicates(["id"])
    chosen = rated.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(max_examples)
    # The choice has at most max_examples rows.
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null").join(F.broadcast(chosen), "id")
    found = texts.select("grade", "text").mapInArrow(_sample_features, "grade int, feature array<int>, value array<float>").toArrow()
    grade, lengths = found["grade"].to_numpy(), found["feature"].combine_chunks().value_lengths().to_numpy()
    if len(np.unique(grade)) < 2:
        only = int(grade[0]) if len(grade) else 0
        return OrdinalModel([only, only], np.zeros(FEATURES, np.float32), np.array([-1e9]))
    feature, value = (pa.compute.list_flatten(found[name]).to_numpy() for name in ("feature", "value"))
    del found
    # A feature of a single example only tells that example apart.
    common = np.bincount(feature, minlength=FEATURES)[feature] > 1
    return fit_weights(grade, np.repeat(np.arange(len(grade)), lengths)[common], feature[common], value[common])


def _score(model: OrdinalModel, text_column: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in words.slices(batch, text_column, SLICE)):
            first, feature, value = features(rows.column(text_column))
            sums = np.concatenate([[0], np.cumsum(value * model.weights[feature])])[first]
            # A text without words has nothing to show for itself.
            tails = model.tails(np.where(np.diff(first) > 0, np.diff(sums), -np.inf))
            grade = pa.array(model.grades[0] + tails @ np.diff(model.grades))
            names = [*rows.schema.names, "expected_grade", "top_probability"]
            yield pa.RecordBatch.from_arrays([*rows.columns, grade, pa.array(tails[:, -1])], names)

    return score


def grade_documents(docs: DataFrame, model: OrdinalModel, text_column: str = "text", *, min_probability: float = 0.5) -> DataFrame:
    """Add expected_grade, top_probability and kept to every row, from its whole text.

    `kept` tells whether the document reaches the highest grade with at least min_probability.
    Texts without words, and null texts, are not kept. Rows are judged alone; existing
    columns of these names are replaced.
    """
    rows = docs.drop("expected_grade", "top_probability", "kept")
    schema = T.StructType([*rows.schema, T.StructField("expected_grade", T.DoubleType()), T.StructField("top_probability", T.DoubleType())])
    return rows.mapInArrow(_score(model, text_column), schema).withColumn("kept", F.col("top_probability") >= min_probability)
