"""Language identification with interpolated Kneser-Ney character models.

Spark counts the character trigrams of all labelled texts; the model is computed
from those counts. Characters are folded to 128 symbols, which bounds the model to
two million trigrams whatever the size of the corpus. Each language's probabilities stand
beside one sorted array of trigram codes. A text gets the language with the
lowest cross-entropy per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words

SYMBOLS = 128
SLICE = 2 << 20
UNKNOWN = "und"


def symbol_table() -> np.ndarray:
    """The symbol of every code point: 0 for what is no letter, a to z alone, other letters shared."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            low = ord(char.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % (1 << 32) % (SYMBOLS - 27)
    return table


def trigrams(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codes, first code of each text): one trigram per letter, and one for the end of each word."""
    data, offsets = words.text_bytes(texts)
    symbols = table[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    # A gap closes each text, and gaps in a row are one: texts become words with single gaps.
    symbols, starts = np.insert(symbols, starts[1:], 0), starts + np.arange(len(starts))
    keep = (symbols > 0) | (np.concatenate([[0], symbols[:-1]]) > 0)
    starts = np.concatenate([[0], np.cumsum(keep)])[starts]
    last = symbols[keep].astype(np.int32)
    middle = np.concatenate([[0], last])[: len(last)]
    # What stands before a gap says nothing about the next word, nor does another text.
    first = np.where(middle > 0, np.concatenate([[0, 0], last])[: len(last)], 0)
    return (first << 14 | middle << 7 | last).astype(np.int32), starts


def _count(table: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}

        def emit():
            for lang, total in totals.items():
                codes = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes), pa.string()), "code": codes.astype(np.int32), "n": total[codes]})
            totals.clear()

        for rows in (part for batch in batches for part in words.slices(batch, "text", SLICE)):
            codes, first = trigrams(rows.column("text"), table)
            langs = rows.column("lang").dictionary_encode()
            owner = np.repeat(langs.indices.to_numpy(zero_copy_only=False), np.diff(first))
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                found = np.bincount(codes[owner == k], minlength=SYMBOLS**3)
                totals[lang] = totals[lang] + found if lang in totals else found
            if len(totals) > 8:
                yield from emit()
        yield from emit()

    return count


@dataclass
class LanguageModel:
    """Log-probabilities of trigrams per language, in the order of `codes`; and what unseen ones get."""

    languages: list[str]
    codes: np.ndarray
    logs: np.ndarray
    backoff: np.ndarray
    bigrams: np.ndarray
    expected: np.ndarray
    spread: np.ndarray

    def entropies(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Cross-entropy per trigram of each text (rows) under each language (columns)."""
        at = np.searchsorted(self.codes, codes).clip(max=len(self.codes) - 1)
        new = np.flatnonzero(self.codes[at] != codes)
        context, bigram = codes[new] >> 7, codes[new] & (SYMBOLS**2 - 1)
        out = np.zeros((len(first) - 1, len(self.languages)))
        for k in range(len(self.languages)):
            logs = self.logs[k][at]
            logs[new] = self.backoff[k][context] + self.bigrams[k][bigram]
            sums = np.concatenate([[0], np.cumsum(logs, dtype=np.float64)])
            out[:, k] = (sums[first[:-1]] - sums[first[1:]]) / np.maximum(np.diff(first), 1)
        return out


def _kneser_ney(counts: np.ndarray, discount: float = 0.75) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(trigram, back-off weight, bigram) log-probabilities from a cube of trigram counts."""
    kinds = (counts > 0).sum(0, dtype=np.float64)  # how many symbols precede each bigram
    single = (kinds > 0).sum(0) + 0.5
    single = single / single.sum()
    total = kinds.sum(1, keepdims=True)
    bigram = np.where(total > 0, (np.maximum(kinds - discount, 0) + discount * (kinds > 0).sum(1, keepdims=True) * single) / np.maximum(total, 1), single)
    total = counts.sum(2, keepdims=True, dtype=np.float64)
    weight = np.where(total > 0, discount * (counts > 0).sum(2, keepdims=True) / np.maximum(total, 1), 1)
    trigram = np.maximum(counts - discount, 0) / np.maximum(total, 1) + weight * bigram
    return np.log(trigram).ravel(), np.log(weight).ravel(), np.log(bigram).ravel()


def fit_language_model(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Count all rows that have a language and a text, and compute the model from the counts.

    Without such rows the model knows no language.
    """
    rows = labelled.select(F.col(language_column).cast("string").alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    counted = rows.mapInArrow(_count(symbol_table()), "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    # At most SYMBOLS ** 3 rows per language reach the driver.
    counts = counted.toPandas()
    languages = sorted(counts.lang.unique())
    if not languages:
        return LanguageModel([], *[np.zeros(0)] * 6)
    codes = np.unique(counts.code.to_numpy()).astype(np.int32)
    logs, backoff, bigrams, expected, spread = [], [], [], [], []
    for lang in languages:
        own, cube = counts[counts.lang == lang], np.zeros(SYMBOLS**3)
        cube[own.code] = own.n
        log, weight, bigram = _kneser_ney(cube.reshape((SYMBOLS,) * 3))
        logs.append(log[codes])
        backoff.append(weight)
        bigrams.append(bigram)
        expected.append(-np.average(log, weights=cube))
        spread.append(np.sqrt(np.average((log + expected[-1]) ** 2, weights=cube)))
    stack = lambda parts: np.stack(parts).astype(np.float32)
    return LanguageModel(languages, codes, stack(logs), stack(backoff), stack(bigrams), np.array(expected), np.array(spread))


def _identify(own: LanguageModel, table: np.ndarray, tolerance: float):
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in words.slices(batch, "text", SLICE)):
            codes, first = trigrams(rows.column("text"), table)
            n = np.diff(first)
            entropy = own.entropies(codes, first)
            best = entropy.argmin(1)
            # Neighbouring trigrams tell nearly the same, so each counts as a third of an observation.
            odds = np.exp(-(entropy - entropy.min(1, keepdims=True)) * np.maximum(n, 1)[:, None] / 3)
            limit = own.expected[best] + tolerance * own.spread[best] * np.sqrt(3 / np.maximum(n, 1))
            named = n > 0
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id"),
                    pa.array(np.where(named, np.array(own.languages, object)[best], UNKNOWN), pa.string()),
                    pa.array(np.where(named, 1 / odds.sum(1), 0.0)),
                    pa.array(entropy.min(1)),
                    pa.array(named & (entropy.min(1) <= limit)),
                ],
                ["id", "language", "score", "cross_entropy", "accepted"],
            )

    return identify


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text", *, tolerance: float = 4.0) -> DataFrame:
    """(id, language, score, cross_entropy, accepted) for every row, from the whole text.

    `score` is the posterior probability of the language among those learned. `accepted` is false
    for texts that look unlike any learned language: their cross-entropy lies more than `tolerance`
    standard errors, for their length, above what the language's own texts have. Null texts and texts without a
    letter get the language `und`, score 0, and aren't accepted, as does every text if the model knows no language. On equal cross-entropy the first language by name wins.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, language string, score double, cross_entropy double, accepted boolean"
    if not model.languages:
        return rows.select("id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(0.0).alias("cross_entropy"), F.lit(False).alias("accepted"))
    return rows.mapInArrow(_identify(model, symbol_table(), tolerance), schema)
