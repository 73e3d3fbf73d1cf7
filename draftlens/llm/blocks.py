"""Blocks of documents, and exchanges of packed hash sets between them.

Corpus-wide questions about tiny items (does this substring also occur elsewhere, how often does this
word occur) would need one shuffled row per item. Instead, documents are dealt into blocks of a few
megabytes, each block sends every bucket of the hash space one packed message, and the bucket answers
every block with one packed message. Blocks are consecutive ranges of document ids, so the order of
blocks is the order of documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
_KNOTS = 256


def _range_index(value: Column, bounds: list, first: int = 0) -> Column:
    """How many of the sorted ``bounds`` are at or below ``value``, as a balanced tree of tests."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(value < F.lit(bounds[middle]), _range_index(value, bounds[:middle], first)).otherwise(
        _range_index(value, bounds[middle + 1 :], first + middle + 1)
    )


def in_blocks(
    docs: DataFrame, id_column: str, text_column: str, carry: Sequence[str] = (), block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, int, int]:
    """Columns ``block``, ``doc_id``, ``text`` and ``carried`` of every document, the number of blocks, and
    the text bytes. ``carried`` is a struct of the columns named in ``carry``.

    Block numbers rise with the document id. The bounds come from approximate quantiles of the ids
    (a fixed number of them) with even steps in between. Null ids are in block 0.
    """
    doc_id = F.col(id_column).cast("bigint")
    share = [i / _KNOTS for i in range(_KNOTS + 1)]
    size, knots = docs.agg(
        F.sum(F.octet_length(text_column)), F.percentile_approx(doc_id, share, 5000)
    ).first()
    size, knots = int(size or 0), sorted(set(knots or [0]))
    blocks = max(1, math.ceil(size / block_bytes))
    steps = max(1, math.ceil(blocks / _KNOTS))
    if blocks < len(knots):
        knots = [knots[i * len(knots) // blocks] for i in range(blocks)]
    inner = knots[1:]
    index = _range_index(doc_id, inner)
    if steps > 1:
        low = F.element_at(F.lit(knots).cast("array<bigint>"), index + 1)
        high = F.element_at(F.lit(inner + [knots[-1] + 1]).cast("array<bigint>"), index + 1)
        within = F.floor((doc_id - low) / (high - low) * steps)
        index = index * steps + F.greatest(F.lit(0), F.least(F.lit(steps - 1), within))
    block = F.coalesce(index, F.lit(0)).cast("int")
    carried = F.struct(F.lit(0).cast("byte").alias("_"), *[F.col(c) for c in carry]).alias("carried")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    dealt = docs.select(block.alias("block"), doc_id.alias("doc_id"), text, carried)
    return dealt, len(knots) * steps, size


def pack_sorted(values: np.ndarray, bits: int) -> bytes:
    """Rising values below ``2 ** bits`` as differences in as few bytes each as the largest needs."""
    gaps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    width = max(1, (int(gaps.max(initial=0)).bit_length() + 7) // 8)
    raw = gaps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + raw.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    """The values given to ``pack_sorted``."""
    width = packed[0]
    raw = np.frombuffer(packed, np.uint8, offset=1).reshape(-1, width)
    gaps = np.zeros((len(raw), 8), np.uint8)
    gaps[:, :width] = raw
    return np.cumsum(gaps.view("<u8").ravel(), dtype=np.uint64)


def split_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """For rising 64-bit hashes, where each of ``buckets`` (a power of two) equal ranges begins."""
    step = (1 << 64) // buckets
    bounds = np.array([i * step for i in range(buckets)], np.uint64)
    return np.r_[np.searchsorted(hashes, bounds), len(hashes)]
