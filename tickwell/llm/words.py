"""Hashed words of whole Arrow string columns, computed with numpy over the raw UTF-8 bytes.

A task gets its texts as Arrow batches. ``text_slices`` cuts a batch into runs of
whole texts of about a megabyte, so the working arrays stay small whatever the
batch size, and ``Words`` holds the words of one run: a 64-bit hash, the byte
span and the text each word belongs to. Words never cross from one text into the
next; a NULL text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry truth table that is True on the given inclusive byte ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# Words between ASCII white space: [^\x20\x09-\x0D]+
SPACED = ~byte_class((0x20, 0x20), (0x09, 0x0D))
# Runs of ASCII letters, digits and non-ASCII characters: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ after folding.
ALPHANUMERIC = ~byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
FOLD_ASCII = np.arange(256, dtype=np.uint8)
FOLD_ASCII[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, length: int) -> np.ndarray:
    """base ** 0 .. base ** (length - 1), modulo 2 ** 64; the table for ordinary slices is kept."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < length:
        known = np.full(max(length, 2 * SLICE_BYTES), base)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if length <= 2 * SLICE_BYTES:
            _POWERS[int(base)] = known
    return known[:length]


@dataclass
class Words:
    """The words of a run of texts, in order."""

    data: np.ndarray  # the texts' bytes, end to end
    text_ends: np.ndarray  # where each text ends in data
    start: np.ndarray  # byte span of each word
    end: np.ndarray
    key: np.ndarray  # 64-bit hash of each word
    first: np.ndarray  # text i has words first[i] to first[i + 1]

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The index of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; one longer text is a range of its own."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = int(total[at - 1]) if at else 0
        stop = max(at + 1, int(np.searchsorted(total, before + size, side="right")))
        yield at, stop
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 text boundaries in them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array, in_word: np.ndarray = SPACED, fold: np.ndarray | None = None) -> Words:
    """Split texts into maximal runs of ``in_word`` bytes, after mapping bytes through ``fold``."""
    data, bounds = text_bytes(texts)
    if fold is not None:
        data = fold[data]
    inside = in_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    # A word's hash is its bytes' polynomial: a difference of running sums, shifted back to power 0.
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), out=total[1:])
    key = mix((total[end] - total[start]) * _powers(_BASE_INVERSE, len(data))[start] + (end - start).astype(np.uint64))
    return Words(data, bounds[1:], start, end, key, np.searchsorted(start, bounds))


def window_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive keys (also those across texts)."""
    n = max(0, len(keys) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out *= _STEP
        out += keys[i : i + n]
    return mix(out)


def whole_windows(words: Words, length: int) -> np.ndarray:
    """Which of window_keys' windows lie in a single text."""
    n = max(0, len(words.key) - length + 1)
    inside = np.ones(n, bool)
    for cut in np.unique(words.first[1:-1]):
        inside[max(0, cut - length + 1) : cut] = False
    return inside
