"""Words of whole texts as numpy arrays, read straight from Arrow's UTF-8 buffers.

A batch of texts is cut into slices of a few megabytes (a longer text is a
slice of its own), and each slice is split and hashed with array operations.
Hashes are 64-bit polynomials over a fixed random table, so they are equal on
every machine and run. Two different words share a hash about once in 2^64
comparisons.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\r\x0b\x0c"
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.array(
    [int.from_bytes(hashlib.blake2b(bytes([i]), digest_size=8).digest(), "little") for i in range(256)], dtype=np.uint64
)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2^64."""
    if len(_powers[base]) < n:
        steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running(values: np.ndarray) -> np.ndarray:
    """Sums of all prefixes, the empty one first."""
    out = np.zeros(len(values) + 1, dtype=np.uint64 if values.dtype == np.uint64 else np.int64)
    np.cumsum(values, out=out[1:], dtype=out.dtype)
    return out


class Texts:
    """Some whole texts, one after another: ``data`` has their bytes, ``offsets`` where each begins and the last ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first
        self.count = len(offsets) - 1

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """Sum over each text of a value that every byte has."""
        sums = running(marks)
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def texts_of(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Slices of whole texts; null reads as the empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if n and column.buffers()[2] else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
        own = offsets[at : end + 1]
        yield Texts(data[own[0] : own[-1]], own - own[0], at)
        at = end


class Splitter:
    """Splits texts at single-byte separators; ``fold_case`` makes A-Z equal to a-z in the hashes."""

    def __init__(self, separators: bytes, fold_case: bool = False):
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.codes = _BYTE_CODES.copy()
        if fold_case:
            self.codes[65:91] = self.codes[97:123]

    def split(self, texts: Texts) -> Words:
        """The words of each text in order, with byte positions, text number and hash."""
        data, n = texts.data, len(texts.data)
        inside = np.zeros(n + 1, bool)
        np.take(self.inside, data, out=inside[:n], mode="clip")
        begins = inside[:n].copy()
        begins[1:] &= ~inside[: n - 1]
        heads = texts.offsets[:-1][texts.offsets[:-1] < n]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        last = inside[:n] & ~inside[1:]
        tails = texts.offsets[1:] - 1
        tails = tails[tails >= 0]
        last[tails] = inside[tails]
        ends = np.flatnonzero(last) + 1
        sums = running(np.take(self.codes, data, mode="clip") * _power(_BASE, n))
        hashes = mix((sums[ends] - sums[starts]) * _power(_INVERSE, n)[starts])
        first = np.searchsorted(starts, texts.offsets)
        return Words(starts, ends, np.repeat(np.arange(texts.count), np.diff(first)), hashes, first)


class Words:
    """Words of a slice. ``first[i]`` is the number of the first word of text i, ``first[i + 1]`` that after its last."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, hashes: np.ndarray, first: np.ndarray):
        self.starts, self.ends, self.owner, self.hashes, self.first = starts, ends, owner, hashes, first

    def __len__(self) -> int:
        return len(self.hashes)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` consecutive words of one text."""
        n = len(self) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.owner[:n] == self.owner[size - 1 :])
        return at, window_hashes(self.hashes, size)[at]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = running(hashes * _power(_BASE, len(hashes)))
    return mix((sums[size:] - sums[:-size]) * _power(_INVERSE, n))


def covered(starts: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a window of ``size`` words that begins at one of ``starts``."""
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + size, count), -1)
    return np.cumsum(edges[:-1]) > 0


def signed(hashes: np.ndarray) -> pa.Array:
    """Hashes as a BIGINT column."""
    return pa.array(hashes.view(np.int64))
