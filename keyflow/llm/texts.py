"""Whole texts as byte arrays: word positions and hashes for many documents at once.

The functions take a column of texts as Spark hands it to a task (an Arrow
array) and work on its bytes directly, so that a task holds no Python object
per word.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_LOW_64 = (1 << 64) - 1

#: Bytes that separate words: the ASCII white space.
SPACES = b" \t\n\x0b\x0c\r"


def byte_set(members: bytes) -> np.ndarray:
    """A look-up table over bytes that is true for ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


WORD_BYTES = ~byte_set(SPACES)
#: Lower-case letters, digits and all non-ASCII characters, after lower-casing.
TERM_BYTES = byte_set(bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256)))
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values so that each bit depends on all bits."""
    x = values + np.uint64(salt * _BYTE_BASE & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def mix_one(value: int, salt: int = 0) -> int:
    """``mix`` for a single value."""
    x = value + salt * _BYTE_BASE & _LOW_64
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & _LOW_64
    x = (x ^ x >> 27) * 0x94D049BB133111EB & _LOW_64
    return x ^ x >> 31


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of an odd base modulo 2**64, and their inverses."""
    def run(b: int) -> np.ndarray:
        steps = np.full(1 << bits, b, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return run(base), run(pow(base, -1, 1 << 64))


def _sums_between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial (Rabin-Karp) hash of values[start:end] for each start and end."""
    power, inverse = _powers(base, max(10, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverse[starts]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column end to end, and the offset at which each begins (and the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def portions(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes; a longer text is a range of its own."""
    first, last = 0, len(offsets) - 1
    while first < last:
        until = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(until, last)
        first = until


def word_spans(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end: maximal runs of ``members`` within one text."""
    inside = members[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    first[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    return mix(_sums_between(data.astype(np.uint64) + np.uint64(1), starts, ends, _BYTE_BASE), 1)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every ``width`` consecutive word hashes."""
    starts = np.arange(max(0, len(words) - width + 1))
    return mix(_sums_between(words, starts, starts + width, _WORD_BASE), 2)


def total_bytes(docs: DataFrame, text: str = "text") -> int:
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def block_of(blocks: int, *columns: str) -> Column:
    """The block of a row, by a hash of the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(blocks)).cast("int")
