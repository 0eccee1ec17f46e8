"""Line-first cleaning: judge each line, drop bad lines, then judge what is left of the document.

A line without words is layout and stays. Any other line fails as

* navigation: more than one word in five is a menu separator or has several symbols;
* boilerplate: it repeats an earlier line of the document, or tells of scripts, cookies or browsers;
* unpunctuated: three words or more, none of which ends with a sentence mark of its script. Thai and Lao words
  pass, as these scripts have no such marks.

A document is rejected when its failed lines hold too much of its words, or when it is
too short or too repetitive as a whole.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import words

SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?:;\"')"])
_MARK_NAMES = re.compile("FULL STOP|QUESTION|EXCLAMATION|COLON|ELLIPSIS|QUOTATION|PARENTHESIS|BRACKET|DANDA|SIGN KHAN|SIGN SECTION|MARK SHAD")
#: Code points from U+0080 that end sentences or close quotes and brackets.
_WIDE_ENDS = np.array([c for c in range(0x80, 0x20000) if unicodedata.category(chr(c))[0] == "P" and _MARK_NAMES.search(unicodedata.name(chr(c)))])
#: Thai and Lao are written without sentence marks.
_UNMARKED_SCRIPTS = (0x0E00, 0x0EFF)
_CONTINUES = (np.arange(256) & 0xC0) == 0x80
#: Phrases of page furniture, in lower case.
BOILERPLATE = re.compile(rb"enable javascript|javascript is disabled|accept (all )?cookies|uses cookies|cookie policy|your browser|skip to (main )?content")
SLICE = 2 << 20

_FIELDS = [("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"), ("n_dup_lines", "long"), ("n_repeat_words", "long"), ("n_lost_words", "long"), ("text", "string")]


def _sums(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sum of flags between neighbouring cuts."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[cuts])


def _repeats(owner: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(has a twin in the same text, is a later twin) for each key; owners must ascend."""
    # The stable sort leaves equal keys in order of their texts, so twins are neighbours.
    order = np.argsort(keys, kind="stable")
    same = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twin, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twin[order[1:][same]] = True
    twin[order[:-1][same]] = True
    return twin, later


def _lines(found: words.Words, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each line and of each text's first line; lines end at line feeds and texts."""
    breaks = np.flatnonzero(found.data == 10) + 1
    starts = np.sort(np.concatenate([offsets[:-1], breaks]))
    # A line feed that ends a text opens an empty line there, which sorts before the next text's first line.
    first = np.searchsorted(starts, offsets[:-1], "right") - 1 if len(offsets) > 1 else np.zeros(0, np.int64)
    return starts, first


def _sentence_ends(found: words.Words) -> np.ndarray:
    """Whether each word ends with a sentence mark, in any script."""
    last = found.ends - 1
    ended = _ENDS[found.data[last]]
    wide = np.flatnonzero(found.data[last] >= 0x80)
    code, inside = np.zeros(len(wide), np.int64), np.ones(len(wide), bool)
    # UTF-8 backwards: six bits from each following byte, then the rest from the first byte.
    for step in range(4):
        byte = found.data[np.maximum(last[wide] - step, 0)].astype(np.int64)
        follows = (byte & 0xC0) == 0x80
        code += np.where(inside, (byte & np.where(follows, 0x3F, 0x3F >> step)) << (6 * step), 0)
        inside &= follows
    first, end = _UNMARKED_SCRIPTS
    ended[wide] = np.isin(code, _WIDE_ENDS) | ((code >= first) & (code <= end))
    return ended


def judge(texts: pa.Array) -> dict[str, object]:
    """The measures of every text and its text without the failed lines."""
    found, offsets = words.split(texts), words.text_bytes(texts)[1]
    data, counts, owner = found.data, found.counts, found.owner
    hashes = found.hashes()
    windows = words.run_hashes(hashes, 3)[inside] if (inside := words.inside_one_text(found, 3)).any() else np.zeros(0, np.uint64)
    at = np.flatnonzero(inside)
    twin, _ = _repeats(owner[at], windows)
    repeated = np.zeros(len(found), bool)
    for k in range(3):
        repeated[at[twin] + k] = True

    line_starts, _ = _lines(found, offsets)
    line_starts = np.unique(line_starts[line_starts < len(data)])
    line_ends = np.append(line_starts[1:], len(data))[: len(line_starts)]
    # Without the line feed; a text's last line has none.
    bare_ends = line_ends - (data[line_ends - 1] == 10) if len(data) else line_ends
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    word_cuts = np.searchsorted(found.starts, np.append(line_starts, len(data)))
    line_words = np.diff(word_cuts)
    whole = words.Words(data, line_starts, bare_ends, np.zeros(1, np.int64)).hashes()
    full = np.flatnonzero(line_words > 0)
    _, later = _repeats(line_owner[full], whole[full])
    duplicate = np.zeros(len(line_starts), bool)
    duplicate[full[later]] = True

    symbols = _IS_SYMBOL[data]
    symbol_count = np.concatenate([[0], np.cumsum(symbols)])
    in_word = symbol_count[found.ends] - symbol_count[found.starts]
    marked = (in_word > 1) | ((in_word == 1) & (found.ends - found.starts == 1))
    navigation = 5 * _sums(marked, word_cuts) > line_words
    ended = _sums(_sentence_ends(found), word_cuts) > 0 if len(found) else np.zeros(len(line_starts), bool)
    failed = (line_words > 0) & (duplicate | navigation | ((line_words > 2) & ~ended))
    raw = data.tobytes()
    for hit in BOILERPLATE.finditer(raw.lower()):
        failed[np.searchsorted(line_starts, hit.start(), "right") - 1] = True
    lost = np.bincount(line_owner, weights=line_words * failed, minlength=len(counts)).astype(np.int64)

    keep = np.repeat(~failed, line_ends - line_starts)
    kept_offsets = np.concatenate([[0], np.cumsum(keep)])[offsets] if len(data) else offsets
    clean = pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(kept_offsets.astype(np.int64)), pa.py_buffer(data[keep])])
    return {
        "n_words": counts,
        "word_chars": _sums(~words.SPACES[data] & ~_CONTINUES[data], offsets),
        "n_symbols": _sums(symbols, offsets),
        "n_dup_lines": np.bincount(line_owner, weights=duplicate, minlength=len(counts)).astype(np.int64),
        "n_repeat_words": np.bincount(owner, weights=repeated, minlength=len(counts)).astype(np.int64),
        "n_lost_words": lost,
        "text": clean.cast(pa.string()),
    }


def _judge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (part for batch in batches for part in words.slices(batch, "text", SLICE)):
        found = judge(rows.column("text"))
        yield pa.RecordBatch.from_arrays([rows.column("id"), *map(pa.array, found.values())], ["id", *found])


def clean_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *, min_words: int = 50, max_lost_percent: int = 30) -> DataFrame:
    """Clean every text line by line and say which documents are worth keeping.

    Returns for each row its id, n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in runs of three that occur
    twice or more), n_lost_words (words in failed lines), the cleaned text, base_failed (fewer
    than min_words words, or more than half of them repeated) and kept (not base_failed, and at most
    max_lost_percent of the words lost). Words are runs without ASCII white space. Null texts count as
    empty and are not kept. Rows are judged alone, so repeated rows and ids change nothing.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    schema = f"id {docs.schema[id_column].dataType.simpleString()}, " + ", ".join(f"{n} {t}" for n, t in _FIELDS)
    judged = rows.mapInArrow(_judge_all, schema)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lost = 100 * F.col("n_lost_words") > max_lost_percent * F.col("n_words")
    return judged.withColumns({"base_failed": failed, "kept": ~failed & ~lost})
