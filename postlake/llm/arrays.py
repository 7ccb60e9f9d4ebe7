"""Words, lines, n-grams and hashes of many texts at once.

Spark hands a task its rows as Arrow batches. The functions here look at the
UTF-8 bytes of a slice of those rows as one numpy array, so that the work per
word is a few array operations and memory stays near twenty times the slice.
A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

SLICE_BYTES = 1 << 20
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes about half the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
FOLDED_CODES = BYTE_CODES.copy()  # A-Z hash like a-z
FOLDED_CODES[65:91] = BYTE_CODES[97:123]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's first n powers and their inverses modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class Slice(NamedTuple):
    """Rows first to last (exclusive) of a batch; row i's bytes lie between offsets i and i + 1."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return self.last - self.first


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into runs of rows of at most ``most`` bytes; a longer row stands alone."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, places, chars = column.buffers()
    offsets = np.frombuffer(places, np.int64, n + 1, 8 * column.offset)
    data = np.frombuffer(chars, np.uint8) if chars is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, n)
        yield Slice(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def runs(wanted: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each unbroken run of wanted bytes; runs end where a row ends."""
    if not len(wanted):
        none = np.zeros(0, np.int64)
        return none, none, none
    fresh = np.zeros(len(wanted) + 1, bool)
    fresh[offsets] = True
    before = np.concatenate(([False], wanted[:-1]))
    after = np.concatenate((wanted[1:], [False]))
    starts = np.flatnonzero(wanted & (~before | fresh[:-1]))
    ends = np.flatnonzero(wanted & (~after | fresh[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def words(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word, a run of bytes other than space, tab and line ends."""
    return runs(~WHITE[part.data], part.offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of each span of bytes, from running sums of one polynomial over the slice."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def windows(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``size`` neighbouring words of one row, and its first word's position."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(MULTIPLIER) + hashes[i : i + n]
    at = np.flatnonzero(rows[:n] == rows[size - 1 :])
    return mix(total[at]), at


def pack(values: np.ndarray) -> bytes:
    """Integers as byte planes, compressed with zstandard; rising values shrink to their steps first."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.compress(planes, 1)


def unpack(blob: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(blob: bytes, kind: type) -> np.ndarray:
    return np.cumsum(unpack(blob, kind), dtype=kind)
