"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}

#: Bytes as they are, but A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Letters, digits and every byte of a non-ASCII character belong to words.
ALPHANUMERIC = np.zeros(256, dtype=bool)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    ALPHANUMERIC[_low:_high] = True

#: Everything but space and the control characters from tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, *range(9, 14)]] = False


class Words(NamedTuple):
    """Begin and end byte of each word, and a 64-bit key that equal words share."""

    begin: np.ndarray
    end: np.ndarray
    key: np.ndarray


def as_bytes(text: str) -> Column:
    """Column ``text`` as UTF-8 bytes, null as no bytes: what the functions here take."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def text_slices(column: pa.Array, most: int = 4 * BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a binary column into runs of whole texts of about ``most`` bytes.

    Yields first row, end row, the run's bytes, and where each text begins (one more entry than texts).
    """
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if pa.types.is_large_binary(column.type) else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(21, (size - 1).bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        inverse = pow(_BASE, -1, 1 << 64)
        both = []
        for base in (_BASE, inverse):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _POWERS[size] = (both[0], both[1])
    return _POWERS[size]


def words_of(data: np.ndarray, begins: np.ndarray, in_word: np.ndarray, fold: np.ndarray = LOWER) -> Words:
    """All words in ``data``, the bytes of texts that begin at ``begins``.

    ``in_word`` says which bytes belong to words, ``fold`` which bytes count as
    equal. A key is a polynomial over the folded bytes modulo 2**64. The bytes
    are taken in blocks cut between words, which bounds memory for long texts.
    """
    parts, low = [], 0
    while low < len(data):
        high = min(low + BLOCK_BYTES, len(data))
        while high < len(data) and in_word[data[high]]:
            gap = np.flatnonzero(~in_word[data[high : high + 4096]])
            high = min(high + (int(gap[0]) if len(gap) else 4096), len(data))
        block = data[low:high]
        inside = in_word[block]
        edge = begins[np.searchsorted(begins, low) : np.searchsorted(begins, high)] - low
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[edge] = False
        after[edge[edge > 0] - 1] = False
        begin, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        power, inverse = _powers(len(block) + 1)
        total = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[fold][block] * power[: len(block)], out=total[1:])
        key = (total[end] - total[begin]) * inverse[begin]
        parts.append((begin + low, end + low, key ^ (key >> np.uint64(31))))
        low = high
    if not parts:
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return Words(*(np.concatenate(x) for x in zip(*parts)))


def shingle_keys(key: np.ndarray, size: int) -> np.ndarray:
    """A key for each run of ``size`` consecutive words."""
    out = np.zeros(max(0, len(key) - size + 1), dtype=np.uint64)
    for i in range(size):
        out = (out ^ key[i : i + len(out)]) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def run_keys(key: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A key for each run of words from ``begin`` to ``end``, exclusive; equal runs of words share it."""
    power, inverse = _powers(len(key) + 1)
    total = np.zeros(len(key) + 1, dtype=np.uint64)
    np.cumsum((key | np.uint64(1)) * power[: len(key)], out=total[1:])
    out = (total[end] - total[begin]) * inverse[begin]
    return out ^ (out >> np.uint64(31))
