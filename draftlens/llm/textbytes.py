"""Vectorised words and substring hashes over the UTF-8 bytes of Arrow string columns.

``text_chunks`` walks a column in pieces of a few megabytes without copying it; ``word_spans`` finds
the words of a piece and ``RollingHash`` gives 64-bit hashes of any of its substrings. Equal bytes
always get equal hashes, on every machine and in every batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 3 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


@dataclass
class TextChunk:
    """Consecutive texts of a column: ``data[offsets[i]:offsets[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """The column's texts in order, in pieces of about ``max_bytes``; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        start, stop = int(offsets[first]), int(offsets[last])
        yield TextChunk(first, data[start:stop], offsets[first : last + 1] - start)
        first = last


def release_memory() -> None:
    """Give freed memory back to the machine. Spark reuses its Python workers, so what one task has needed
    would otherwise count against the executor while others run."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


class RollingHash:
    """Hashes of substrings of one piece of text in constant time each."""

    #: Powers for pieces of the usual size. Longer ones bring their own and let go of them.
    _usual: tuple[np.ndarray, np.ndarray] | None = None

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        n = len(data)
        if RollingHash._usual is None:
            RollingHash._usual = _powers(_MULTIPLIER, CHUNK_BYTES), _powers(_INVERSE, CHUNK_BYTES)
        fits = n <= CHUNK_BYTES
        powers, self._inverses = RollingHash._usual if fits else (_powers(_MULTIPLIER, n), _powers(_INVERSE, n))
        table = _BYTE_VALUES[ASCII_LOWER] if fold_case else _BYTE_VALUES
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(table[data] * powers[:n], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per ``data[start:end]``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def word_spans(chunk: TextChunk, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a chunk, and each text's first word as an index into them.

    ``is_word`` tells for each byte value whether it belongs to words. Words never cross texts. The
    third result has one more entry than the chunk has texts.
    """
    inside = np.zeros(len(chunk.data) + 2, bool)
    inside[1:-1] = is_word[chunk.data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    edges = chunk.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(chunk.data))]
    begins[edges] = inside[1:-1][edges]
    finishes[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(starts, chunk.offsets)


def byte_class(members: str) -> np.ndarray:
    """A table over byte values that is true for the given ASCII characters."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members.encode("ascii"), np.uint8)] = True
    return table


#: Words that end only at ASCII white space.
NOT_SPACE = ~byte_class(" \t\n\x0b\x0c\r")
#: Words of ASCII letters, digits and every character beyond ASCII.
WORD_CHARACTERS = byte_class("0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
WORD_CHARACTERS[128:] = True
