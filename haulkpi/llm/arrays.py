"""Words of text columns as NumPy arrays, for work inside Arrow batches.

Texts stay one run of UTF-8 bytes with offsets, as Arrow holds them. Every
delimiter used here is an ASCII byte, and no ASCII byte occurs inside a longer
UTF-8 sequence, so words can be cut on bytes without decoding. A word becomes a
64-bit hash; runs of words are hashed from the word hashes in constant time per
position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64)

SPACE_DELIMITED = np.ones(256, bool)
SPACE_DELIMITED[[0x20, *range(0x09, 0x0E)]] = False

LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[0x41:0x5B] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(length: int) -> list[np.ndarray]:
    """BASE and its inverse modulo 2**64, each raised to 0, 1, ... ``length``."""
    if len(_powers[0]) <= length:
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            table = np.full(length + 1 + length // 2, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table)
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _power_tables(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_slices(column: pa.Array, most_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``most_bytes``; a longer text gets a run of its own.

    Yields the first row's number, the bytes and the row offsets into them. Null reads as empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of each row's first word (one more entry than rows)."""
    inside = word_bytes[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return _range_hashes(BYTE_VALUES[data], starts, ends)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by its first word."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _range_hashes(words, starts, starts + length)


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` positions lie in at least one of the ranges."""
    steps = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(steps[:length]) > 0


def sums_by_row(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of set flags in each row's words."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
