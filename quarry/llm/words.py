"""NumPy kernels that cut Arrow text columns into words and hash runs of words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All functions work on whole batches of texts at once,
so their cost is a few array passes and no Python object is made per word.
Hashes depend only on the words, never on the batch or the machine.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Everything in ASCII but letters and digits; with it, case and punctuation don't separate equal words.
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_PLAIN = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_PLAIN >= 65) & (_PLAIN <= 90), _PLAIN + 32, _PLAIN).astype(np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a bijection)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64; kept for the next call."""
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        steps = np.full(max(size, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        table = _powers[int(base)] = np.multiply.accumulate(steps)
    return table[:size]


@dataclass
class Words:
    """The words of a batch of texts: byte positions, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        size = len(self.data)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _power_table(_BASE, size), out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * _power_table(_INVERSE, size + 1)[self.starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offset in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(texts: pa.Array, lower: bool = False, separators: np.ndarray = SPACES) -> Words:
    """Find the words of every text; lower=True folds A-Z to a-z first. `separators` tells which bytes end a word."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] |= inside[1:-1][borders]
    ends[borders - 1] |= inside[1:-1][borders - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n values from each position on; len(hashes) - n + 1 of them."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    done, have, part, width = None, 0, hashes, 1
    while True:
        if n & width:
            done = part if done is None else done[: len(hashes) - have - width + 1] * np.uint64(
                pow(int(_BASE), width, 1 << 64)
            ) + part[have:]
            have += width
        if have == n:
            return mix(done[:size])
        part = part[:-width] * np.uint64(pow(int(_BASE), width, 1 << 64)) + part[width:]
        width *= 2


def inside_one_text(words: Words, n: int) -> np.ndarray:
    """True at each word from which n words of the same text follow, itself included; one per run hash."""
    size = max(0, len(words) - n + 1)
    last = np.repeat(words.first[1:], words.counts)[:size]
    return np.arange(size) + n <= last


def release_memory() -> None:
    """Give freed memory back to the system.

    A worker serves many tasks. Reference cycles and free heap that each leaves would add up.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about `size` bytes of text; a longer text stands alone."""
    release_memory()
    lengths = text_bytes(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(lengths, lengths[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end
    release_memory()
