"""Hashes of words and word sequences, and filters of bounded size made from them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTOR = np.uint64(0x9E3779B97F4A7C15)
FOLD = np.uint64(31)
FILTER_BITS = 25
PIECE = 1 << 17

_LETTERS = bytes(range(0x41, 0x5B))
# Lower-cases A-Z only, and makes a space of all white space between words.
PLAIN = bytes.maketrans(_LETTERS + b"\t\n\v\f\r", _LETTERS.lower() + b" " * 5)
_VALUES = np.random.default_rng(42).integers(0, 2 ** 64, 256, dtype=np.uint64)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    inverse = np.uint64(pow(int(FACTOR), -1, 2 ** 64))
    return tuple(np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, base))) for base in (FACTOR, inverse))


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and 64-bit hashes of the words of a text that has only spaces between
    them. Long texts are read piece by piece."""
    found, start = [], 0
    while start < len(text):
        end = len(text)
        if start + PIECE < end:
            end = (text.rfind(b" ", start, start + PIECE) + 1) or (text.find(b" ", start + PIECE) + 1) or end
        codes = np.frombuffer(text, np.uint8, end - start, start)
        inside = np.zeros(len(codes) + 2, dtype=np.int8)
        inside[1:-1] = codes != 32
        edges = np.flatnonzero(np.diff(inside))
        power, inverse = _powers(max(PIECE, len(codes)))
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[codes] * power[:len(codes)], out=sums[1:])
        first, last = edges[::2], edges[1::2]
        found.append((first + start, last + start, (sums[last] - sums[first]) * inverse[first]))
        start = end
    if len(found) == 1:
        return found[0]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(parts) for parts in zip(*found))


def hashed_texts(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Hashes of the lower-cased words of each text, some texts at a time."""
    first, size = 0, 0
    for last, text in enumerate(texts, 1):
        size += len(text) + 1
        if size >= PIECE or last == len(texts):
            starts, _, hashes = hashed_words(b" ".join(texts[first:last]).translate(PLAIN))
            ends = np.cumsum([len(text) + 1 for text in texts[first:last]])
            yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))
            first, size = last, 0


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def sequence_hashes(words: np.ndarray, length: int, start: int = 0) -> np.ndarray:
    """Hash of every run of ``length`` words, given the hashes of the words. Equal
    words in another order, or runs of another length, get another hash."""
    count = max(0, len(words) - length + 1)
    value = np.full(count, (length ^ start) & (2 ** 64 - 1), dtype=np.uint64)
    for i in range(length):
        value = (value ^ words[i:i + count]) * FACTOR
        value ^= value >> FOLD
    return value


class HashFilter:
    """A set of 64-bit hashes as a bitmap of fixed size: it never misses a member, and
    takes few others for one while members are fewer than its bits."""

    def __init__(self, hashes: DataFrame, column: str, bits: int = FILTER_BITS):
        """At most ``2 ** (bits - 6)`` rows reach the driver, however many hashes there are."""
        self.shift = np.uint64(64 - bits)
        cell = F.shiftrightunsigned(column, 64 - bits)
        one = F.lit(1).cast("bigint")
        rows = (hashes.select(cell.alias("cell"))
                .groupBy(F.shiftright("cell", 6).alias("row"))
                .agg(F.bit_or(F.call_function("shiftleft", one, F.col("cell").bitwiseAND(F.lit(63)).cast("int")))
                     .alias("members")).toArrow())
        self.rows = np.zeros(1 << (bits - 6), dtype=np.uint64)
        self.rows[rows["row"].to_numpy()] = rows["members"].to_numpy().astype(np.int64).view(np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        cell = hashes >> self.shift
        return (self.rows[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1) == 1
