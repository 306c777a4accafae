"""Word and shingle hashes of whole text columns, computed on Arrow buffers without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_CODES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
AS_IS = _CODES

# Bytes that belong to a word, by the definition of a word (bytes of UTF-8 text, A-Z already lower-cased).
NOT_SPACE = ~np.isin(_CODES, [0x20, *range(0x09, 0x0E)])
ALPHANUMERIC = ((_CODES >= 0x30) & (_CODES <= 0x39)) | ((_CODES >= 0x61) & (_CODES <= 0x7A)) | (_CODES >= 0x80)
LETTERS = ((_CODES >= 0x61) & (_CODES <= 0x7A)) | (_CODES >= 0x80)

_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES)
        factors = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        factors[:, 0] = 1
        _powers, _inverses = np.cumprod(factors, axis=1, dtype=np.uint64)
    return _powers[:n], _inverses[:n]


class Words(NamedTuple):
    """The words of some rows in order: their bytes' span in ``text``, their row and a 64-bit hash.

    ``raw`` holds the rows' bytes as they are, ``text`` as they are compared (A-Z lower-cased, unless told
    otherwise); ``offsets`` where rows begin.
    """

    raw: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def bounds(self) -> np.ndarray:
        """Where each row's words begin; one entry more than rows."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))


def split(raw: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, fold: np.ndarray = LOWER) -> Words:
    """Words of the rows whose bytes lie between successive ``offsets`` of ``raw``."""
    n = len(raw)
    text = fold[raw]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = word_bytes[text]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    powers, inverses = _power_tables(n)
    value = _BYTE_VALUES[text] * powers
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(value, out=total[1:])
    hashed = mix((total[end] - total[start]) * inverses[start])
    return Words(raw, text, start, end, np.searchsorted(offsets, start, "right") - 1, hashed, offsets)


def word_slices(column: pa.Array, word_bytes: np.ndarray, fold: np.ndarray = LOWER) -> Iterator[tuple[int, Words]]:
    """The words of a text column in slices of about half a megabyte: (first row, words); NULL has none."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first: last + 1]
        yield first, split(raw[part[0]: part[-1]], part - part[0], word_bytes, fold)
        first = last


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every run of ``size`` words of a row, rows ascending; a shorter row, unless empty, is one run."""
    factor = np.uint64(0xD6E8FEB86659FD93)
    count = max(0, len(words.hash) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * factor + words.hash[k: k + count]
    whole = words.row[:count] == words.row[size - 1: size - 1 + count]
    hashed, row = mix(total[whole]), words.row[:count][whole]
    counts, bounds = words.counts(), words.bounds()
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            there = counts[short] > k
            extra[there] = extra[there] * factor + words.hash[bounds[short[there]] + k]
        hashed = np.concatenate([hashed, mix(extra + counts[short].astype(np.uint64))])
        row = np.concatenate([row, short])
        order = np.argsort(row, kind="stable")
        hashed, row = hashed[order], row[order]
    return hashed, row


def distinct_shingles(words: Words, size: int) -> list[np.ndarray]:
    """Each row's set of shingle hashes, sorted."""
    hashed, row = shingles(words, size)
    bounds = np.searchsorted(row, np.arange(words.rows + 1))
    return [np.unique(hashed[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
