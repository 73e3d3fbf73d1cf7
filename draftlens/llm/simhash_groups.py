"""Near-duplicate groups by SimHash, with a grid join over counts of set bits.

A fingerprint's 64 bits are cut into short segments, and each segment is replaced by its number of
set bits. The Manhattan distance of two such vectors is never more than the number of differing bits,
so it can rule pairs out. If two fingerprints differ in at most ``r`` bits, then either the first half
of the segments is within ``r // 2`` of the other's or the last half within ``r - r // 2 - 1``. Each half is a
grid: every fingerprint sits in one cell and probes the cells within that range, and the real bit
distance is checked for those that meet. Segments of 4 bits make few probes, but no more than 5 ** 8
cells. Corpora with very many fingerprints use segments of 2 bits, which give 3 ** 16 cells and the same
links.

Only distinct fingerprints are joined, and every task reduces its links to a spanning forest, so
neither copies nor dense groups ever turn into all their pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.llm.components import lowest_reachable, spanning_forest
from draftlens.storage import ensure_checkpoint_dir

SEED = 42
_PAIRS_AT_ONCE = 1 << 21
_SHINGLES_AT_ONCE = 1 << 16
_BIAS = 0x44444444
#: From this many distinct fingerprints on, comparing within large cells costs more than probing more cells.
FINE_GRID_FROM = 1 << 24


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text: a bit is set if more than half of its shingles' hashes have it set.

    Words end at ASCII white space, and A-Z are lower-cased. Shingles are joined by single spaces and
    count as often as they occur. A text with fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    last = ends[shingle_words - 1 :] or ends[-1:]
    digest, total = xxhash.xxh64_digest, np.zeros(64, np.int64)
    spans = zip(starts, last)
    while part := b"".join([digest(joined[a : b - 1], SEED) for a, b in itertools.islice(spans, _SHINGLES_AT_ONCE)]):
        total += np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(total * 2 > len(last)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (64 bits as a signed integer) and ``text_hash`` of every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values, pa.int64()), batch.column("text_hash")],
                names=["doc_id", "fingerprint", "text_hash"],
            )

    text = F.col(text_column).cast("string")
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    return rows.mapInArrow(read, "doc_id bigint, fingerprint bigint, text_hash bigint")


def _segment_counts(half: Column, segment_bits: int) -> Column:
    """Every segment of 2 or 4 bits of a 32-bit half replaced by its number of set bits."""
    pairs = half - F.shiftright(half, 1).bitwiseAND(0x55555555)
    if segment_bits == 2:
        return pairs
    return pairs.bitwiseAND(0x33333333) + F.shiftright(pairs, 2).bitwiseAND(0x33333333)


def _offsets(radius: int, segment_bits: int) -> list[int]:
    """One of each two opposite steps of at most ``radius`` over a half's segments, as differences of cell numbers."""
    zero = (0,) * (32 // segment_bits)
    steps = {zero}
    for _ in range(radius):
        steps |= {s[:i] + (s[i] + d,) + s[i + 1 :] for s in steps for i in range(len(zero)) for d in (-1, 1)}
    return sorted({sum(v << segment_bits * i for i, v in enumerate(s)) for s in steps if s >= zero})


def _compare_cells(max_bits: int):
    """Over rows sorted by cell, with a cell's members before its probes, link what is close enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, members = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            key, value = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(key):
                continue
            member = (key & 1) == 0
            cells, members = np.r_[cells, key[member] >> 1], np.r_[members, value[member]]
            probe, probe_cell = value[~member], key[~member] >> 1
            low, high = np.searchsorted(cells, probe_cell), np.searchsorted(cells, probe_cell, "right")
            ends = np.cumsum(high - low)
            first = 0
            while first < len(probe):
                done = int(ends[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + _PAIRS_AT_ONCE, "right")))
                count = (high - low)[first:last]
                within = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
                a, b = np.repeat(probe[first:last], count), members[np.repeat(low[first:last], count) + within]
                near = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits) & (a != b)
                if near.any():
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in spanning_forest(a[near], b[near])], names=["a", "b"])
                first = last
            current = cells == key[-1] >> 1
            cells, members = cells[current], members[current]

    return compare


def _cell_keys(cell: Column, radius: int, segment_bits: int) -> Column:
    """The even key of a fingerprint's own cell and the odd keys of the cells that it probes."""
    steps = F.lit([0, *[2 * step + 1 for step in _offsets(radius, segment_bits)]]).cast("array<bigint>")
    return F.transform(steps, lambda step: cell * 2 + step)


def links(distinct: DataFrame, max_bits: int, segment_bits: int = 4) -> DataFrame:
    """Links ``a``-``b`` that connect all of the distinct ``fingerprint`` values within ``max_bits`` of each other.

    ``segment_bits`` is 4 for a coarse grid or 2 for a fine one; both lead to the same components.
    """
    upper = _segment_counts(F.shiftrightunsigned("fingerprint", 32), segment_bits) + _BIAS
    lower = _segment_counts(F.col("fingerprint").bitwiseAND(0xFFFFFFFF), segment_bits) + _BIAS + (1 << 40)
    halves = ((upper, max_bits // 2), (lower, max_bits - max_bits // 2 - 1))
    rows = [_cell_keys(cell, radius, segment_bits) for cell, radius in halves if radius >= 0]
    placed = distinct.select(F.explode(F.concat(*rows)).alias("key"), "fingerprint")
    if segment_bits == 2:
        # No segment of 2 bits has 3 bits set, so cells that would need it are empty.
        counts = F.shiftright("key", 1) - _BIAS
        placed = placed.where(counts.bitwiseAND(F.shiftright(counts, 1)).bitwiseAND(0x55555555) == 0)
    by_cell = placed.repartition(F.shiftright("key", 1)).sortWithinPartitions("key")
    return by_cell.mapInArrow(_compare_cells(max_bits), "a bigint, b bigint")


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """The group of every document: all that are linked, directly or through others.

    Two documents are linked if their fingerprints differ in at most ``max_bits`` bits (at most 8).
    Returns one row per input row: ``doc_id``, ``fingerprint``, ``text_hash``, ``component_id``, the
    smallest id in the group, and ``root``, the group's smallest fingerprint. Null and empty texts have fingerprint 0 and are linked like any other;
    rows without an id take part, but give no ``component_id``.
    """
    if not 0 <= max_bits <= 8:
        raise ValueError("max_bits must be between 0 and 8")
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    lowest_id = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    segment_bits = 4 if lowest_id.count() < FINE_GRID_FROM else 2
    joined = lowest_reachable(links(lowest_id.select("fingerprint"), max_bits, segment_bits))
    rooted = lowest_id.join(joined.withColumnRenamed("a", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("b", "fingerprint")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    group_of = rooted.select("fingerprint", "root").join(groups, "root")
    return marked.join(group_of, "fingerprint").select("doc_id", "fingerprint", "text_hash", "component_id", "root")


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **limits: int) -> DataFrame:
    """The columns of ``docs`` for one row of each near-duplicate group: the one with the smallest id.

    Among rows with that id the text with the smallest hash stays, and of equal rows one.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, **limits)
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    chosen = groups.groupBy("root").agg(F.min(rank).alias("kept"))
    keys = chosen.select(F.col("kept.doc_id").alias("__id"), F.col("kept.text_hash").alias("__hash"))
    hashed = docs.withColumn("__text_hash", F.xxhash64(F.col(text_column).cast("string")))
    same = F.col(id_column).cast("bigint").eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash"))
    kept = hashed.join(keys, same, "left_semi")
    return kept.dropDuplicates([id_column, "__text_hash"]).drop("__text_hash")
