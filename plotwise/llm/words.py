"""Words, lines and n-grams of many texts at once, as flat numpy arrays.

Texts of an Arrow array are laid end to end, each closed by a newline, so one
vector operation covers all of them.  Words are runs of bytes other than space,
tab, newline, vertical tab, form feed and carriage return; a null text is empty.
Words and n-grams are compared by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # texts handled together; a longer text is a slice of its own
_CYCLE = 1 << 16

_rng = np.random.default_rng(20_240_601)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = _rng.integers(1, 1 << 63, _CYCLE, dtype=np.uint64) | np.uint64(1)
_GRAM = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Flat:
    """Texts laid end to end: ``data`` bytes, and where each text starts and ends."""

    data: np.ndarray
    bounds: np.ndarray  # n + 1 offsets; each text includes its closing newline

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        if not len(self):
            return np.zeros(0, np.int64)
        return np.add.reduceat(marked, self.bounds[:-1], dtype=np.int64)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, stop
        start = stop


def flatten(texts: pa.Array) -> Flat:
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    closed = pc.binary_join_element_wise(filled, pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
    closed = closed.combine_chunks() if isinstance(closed, pa.ChunkedArray) else closed
    _, offsets, data = closed.buffers()
    bounds = np.frombuffer(offsets, np.int64)[closed.offset : closed.offset + len(closed) + 1]
    if not len(closed):
        return Flat(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    return Flat(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])


def fingerprints(data: np.ndarray, starts: np.ndarray, ignored: np.ndarray | None = None) -> np.ndarray:
    """A fingerprint of each stretch of bytes from one start to the next."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    table = _BYTE.copy()
    if ignored is not None:
        table[ignored] = 0
    factor = _STEP[place & (_CYCLE - 1)]
    if len(data) > _CYCLE and place.max() >= _CYCLE:  # places beyond the table get factors of their own
        factor *= mix((place // _CYCLE).astype(np.uint64)) << np.uint64(1) | np.uint64(1)
    return mix(np.add.reduceat(table[data] * factor, starts))


@dataclass
class Words:
    """Words of many texts: fingerprint, text number and byte range of each."""

    key: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def words(flat: Flat, lower: bool = False, breaks: np.ndarray = SPACE) -> Words:
    """All words; ``breaks`` marks the bytes that separate them."""
    data = LOWER[flat.data] if lower else flat.data
    inside = ~breaks[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none)
    key = fingerprints(data[start[0] :], start - start[0], breaks)
    return Words(key, np.searchsorted(flat.bounds, start, "right") - 1, start, end)


def grams(key: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all n-word windows within one text, and the first word's index."""
    m = len(key) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = key[:m] * _GRAM[0]
    for i in range(1, n):
        total += key[i : i + m] * _GRAM[i]
    first = np.flatnonzero(text[:m] == text[n - 1 :])
    return mix(total[first]), first


def shingle_sets(flat: Flat, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of each lower-cased text, as (text, fingerprint) in order.

    A text with fewer than n words has its whole word sequence as one shingle; a
    text without words has none.
    """
    w = words(flat, lower=True)
    key, first = grams(w.key, w.text, n)
    text = w.text[first]
    sizes = np.bincount(w.text, minlength=len(flat))
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    if len(short):
        begins = np.concatenate(([0], np.cumsum(sizes)))
        whole = np.zeros(len(short), np.uint64)
        for i in range(n - 1):
            has = sizes[short] > i
            whole[has] += w.key[begins[short[has]] + i] * _GRAM[i + n]
        key, text = np.concatenate((key, mix(whole))), np.concatenate((text, short))
    order = np.lexsort((key, text))
    key, text = key[order], text[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    return text[new], key[new]
