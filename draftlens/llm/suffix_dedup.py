"""Exact removal of long byte strings that also start earlier in the corpus.

The method is suffix sorting by a difference cover, cut off at the length that matters. A cover of 57
residues has 8 members, and for any two text positions some common shift of less than 57 bytes puts
both on covered positions. So two equal strings of 100 bytes always contain two equal 44-byte strings
that start at covered positions:

1. The 44-byte prefixes at covered positions are sorted and named by 64-bit hashes; names that occur
   once in the corpus are dropped. Their order beyond 44 bytes never matters, so there is no recursion.
2. The remaining suffixes are those that start at most 56 bytes before a repeated name. They are
   merged into one order by their own 100-byte prefixes.
3. Adjacent equal prefixes are repeats; all but the first in document order are removed.

Blocks of documents exchange packed sorted sets of names with buckets of the hash space, so no row is
shuffled per position and a string that occurs in every document costs one entry per block. Copies of
whole documents are found first, by one grouped pass over their hashes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.blocks import in_blocks, pack_sorted, split_buckets, unpack_sorted
from draftlens.llm.textbytes import RollingHash, release_memory

COVER_PERIOD = 57
#: Every residue modulo 57 is a difference of two of these.
COVER = (0, 1, 3, 13, 32, 36, 43, 52)
BUCKET_ENTRIES = 1 << 21
_COPY, _NAMES, _WINDOWS = -1, 0, 1
_MESSAGE = "block int, kind int, bucket bigint, payload binary"


def _releasing(work):
    """``work`` on one block, whose memory is given back before the next one."""

    def run(table: pa.Table, notes: pa.Table) -> pa.Table:
        try:
            return work(table, notes)
        finally:
            release_memory()

    return run


class _Block:
    """The texts of one block in document order, without those that copy an earlier document."""

    def __init__(self, table: pa.Table, notes: pa.Table, length: int):
        order = table.append_column("order", table["doc_id"].fill_null(-(1 << 63)))
        self.table = order.sort_by([("order", "ascending"), ("text", "ascending")]).drop_columns("order")
        kinds = notes["kind"].to_numpy()
        noted = notes.filter(pa.array(kinds == _COPY))
        copied = set(zip(noted["bucket"].to_pylist(), noted["payload"].to_pylist()))
        copied_ids = {doc_id for doc_id, _ in copied}
        self.texts = [t.encode() for t in self.table["text"].to_pylist()]
        seen: set[bytes] = set()
        self.is_copy = []
        for doc_id, text in zip(self.table["doc_id"].to_pylist(), self.texts):
            is_noted = doc_id in copied_ids and (doc_id, hashlib.md5(text, usedforsecurity=False).digest()) in copied
            self.is_copy.append(len(text) >= length and (is_noted or text in seen))
            seen.add(text)
        kept = [b"" if copy else text for text, copy in zip(self.texts, self.is_copy)]
        self.offsets = np.r_[0, np.cumsum([len(t) for t in kept], dtype=np.int64)]
        self.hashes = RollingHash(np.frombuffer(b"".join(kept), np.uint8))
        self.length = length
        self.size = int(self.offsets[-1])

    def names(self) -> tuple[np.ndarray, np.ndarray]:
        """Covered positions and the hashes of the strings that start there."""
        width = self.length - COVER_PERIOD + 1
        starts = []
        for begin, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            if end - begin >= self.length:
                grid = np.arange(begin, end, COVER_PERIOD)[:, None] + np.array(COVER)
                grid = grid.ravel()
                starts.append(grid[grid <= end - width])
        positions = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        return positions, self.hashes.spans(positions, positions + width)

    def windows(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the full-length strings that hold a repeated name at a covered position."""
        change = np.zeros(self.size + 2, np.int32)
        np.add.at(change, np.maximum(repeated - COVER_PERIOD + 1, 0), 1)
        np.add.at(change, repeated + 1, -1)
        near = np.cumsum(change[: self.size]) > 0
        for begin, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            near[max(begin, end - self.length + 1) : end] = False
        starts = np.flatnonzero(near)
        return starts, self.hashes.spans(starts, starts + self.length)


def _sent(hashes: np.ndarray, buckets: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rising distinct hashes cut to ``bits`` beyond the bucket's, their bucket bounds, and each input's place."""
    shift = np.uint64(max(0, 64 - bits - int(math.log2(buckets))))
    distinct, place = np.unique(hashes >> shift, return_inverse=True)
    return distinct, split_buckets(distinct << shift, buckets), place


def _messages(block: int, kind: int, distinct: np.ndarray, bounds: np.ndarray, bits: int) -> pa.Table:
    mask = np.uint64((1 << bits) - 1)
    rows = [
        (block, kind, b, pack_sorted(distinct[lo:hi] & mask, bits))
        for b, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:]))
        if hi > lo
    ]
    return _table(rows)


def _table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) if rows else [[], [], [], []]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["block", "kind", "bucket", "payload"])


def _answers(notes: pa.Table, kind: int, bounds: np.ndarray) -> np.ndarray:
    """The answers of all buckets to one block, in the order of what it sent."""
    found = np.zeros(int(bounds[-1]), bool)
    mine = notes.filter(pa.array(notes["kind"].to_numpy() == kind))
    for bucket, payload in zip(mine["bucket"].to_pylist(), mine["payload"].to_pylist()):
        lo, hi = int(bounds[bucket]), int(bounds[bucket + 1])
        found[lo:hi] = np.unpackbits(np.frombuffer(payload, np.uint8), count=hi - lo)
    return found


def _compare(any_order: bool):
    """Answer each block's message with one bit per entry: does another block (or only an earlier one) have it?"""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        sets = [unpack_sorted(p) for p in table["payload"].to_pylist()]
        merged = np.concatenate(sets)
        order = np.argsort(merged, kind="stable")
        merged = merged[order]
        same = merged[1:] == merged[:-1]
        found = np.zeros(len(merged), bool)
        found[order[1:]] = same
        if any_order:
            found[order[:-1]] |= same
        ends = np.cumsum([len(s) for s in sets])
        rows = [
            (block, kind, bucket, np.packbits(found[end - len(s) : end]).tobytes())
            for block, kind, bucket, s, end in zip(
                table["block"].to_pylist(), table["kind"].to_pylist(), table["bucket"].to_pylist(), sets, ends
            )
        ]
        return _table([r for r in rows if any(r[3])])

    return compare


def _repeated_names(block: _Block, notes: pa.Table, buckets: int, bits: int) -> np.ndarray:
    positions, hashes = block.names()
    distinct, bounds, place = _sent(hashes, buckets, bits)
    found = _answers(notes, _NAMES, bounds) | (np.bincount(place, minlength=len(distinct)) > 1)
    return positions[found[place]]


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 100,
    carry: Sequence[str] = (),
    as_text: bool = False,
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further left in the same document. Strings are
    judged on the input, so overlapping repeats are removed together. Rows that share an id are
    ordered by their text, and rows without an id come first. Null texts are empty and texts shorter
    than ``length`` keep every byte.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the maximal removed runs as
    byte offsets ``start`` and ``end``), ``kept`` (the other bytes) and the columns named in ``carry``
    inside the struct ``carried``. A cut can split a character; with ``as_text``, ``kept`` is a string
    without the pieces of such characters.
    """
    if length < COVER_PERIOD + 8:
        raise ValueError(f"length must be at least {COVER_PERIOD + 8}")
    dealt, blocks, size = in_blocks(docs, id_column, text_column, carry)
    names = size * len(COVER) / COVER_PERIOD
    buckets = 1 << max(0, math.ceil(math.log2(max(1.0, names / BUCKET_ENTRIES))))
    per_message = max(1.0, names / blocks / buckets)
    name_bits = min(48, math.ceil(math.log2(per_message) + math.log2(blocks)) + 8)
    window_bits = 64 - int(math.log2(buckets)) if buckets < 1 << 8 else 56

    whole = dealt.where(F.octet_length("text") >= length).select(
        "block", "doc_id", F.unhex(F.md5(F.col("text").cast("binary"))).alias("hash")
    )
    first = whole.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = (
        whole.join(first, "hash")
        .where("doc_id > first_id")
        .select(
            F.col("block").cast("long").cast("int").alias("block"),
            F.lit(_COPY).alias("kind"),
            F.col("doc_id").alias("bucket"),
            F.col("hash").alias("payload"),
        )
    )
    texts = dealt.groupBy("block")

    def send_names(table: pa.Table, notes: pa.Table) -> pa.Table:
        if not len(table):
            return _table([])
        distinct, bounds, _ = _sent(_Block(table, notes, length).names()[1], buckets, name_bits)
        return _messages(table["block"][0].as_py(), _NAMES, distinct, bounds, name_bits)

    def send_windows(table: pa.Table, notes: pa.Table) -> pa.Table:
        if not len(table):
            return _table([])
        block = _Block(table, notes, length)
        _, hashes = block.windows(_repeated_names(block, notes, buckets, name_bits))
        distinct, bounds, _ = _sent(hashes, buckets, window_bits)
        return _messages(table["block"][0].as_py(), _WINDOWS, distinct, bounds, window_bits)

    def cut(table: pa.Table, notes: pa.Table) -> pa.Table:
        if not len(table):
            return result_schema.append(pa.field("carried", table.schema.field("carried").type)).empty_table()
        block = _Block(table, notes, length)
        starts, hashes = block.windows(_repeated_names(block, notes, buckets, name_bits))
        distinct, bounds, place = _sent(hashes, buckets, window_bits)
        later = _answers(notes, _WINDOWS, bounds)[place]
        first_here = np.zeros(len(starts), bool)
        first_here[np.unique(place, return_index=True)[1]] = True
        later |= ~first_here
        return _cut_texts(block, starts[later], result_schema)

    result_schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("n_bytes", pa.int64()),
            ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            ("kept", pa.string() if as_text else pa.binary()),
        ]
    )
    carried = dealt.schema["carried"].dataType.simpleString()
    named = texts.cogroup(copies.groupBy("block")).applyInArrow(_releasing(send_names), _MESSAGE)
    notes = copies.unionByName(named.groupBy("bucket").applyInArrow(_compare(True), _MESSAGE))
    windows = texts.cogroup(notes.groupBy("block")).applyInArrow(_releasing(send_windows), _MESSAGE)
    notes = notes.unionByName(windows.groupBy("bucket").applyInArrow(_compare(False), _MESSAGE))
    return texts.cogroup(notes.groupBy("block")).applyInArrow(
        _releasing(cut),
        "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, "
        f"kept {'string' if as_text else 'binary'}, carried {carried}",
    )


def _cut_texts(block: _Block, later: np.ndarray, schema: pa.Schema) -> pa.Table:
    """Each text of the block without the strings that start at ``later``."""
    change = np.zeros(block.size + 1, np.int32)
    change[later] += 1
    change[later + block.length] -= 1
    covered = np.cumsum(change[: block.size]) > 0
    spans, kept = [], []
    for text, copy, begin, end in zip(block.texts, block.is_copy, block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
        if copy:
            spans.append([{"start": 0, "end": len(text)}])
            kept.append(b"")
            continue
        gone = covered[begin:end]
        edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
        runs = list(zip(edges[::2], edges[1::2]))
        spans.append([{"start": a, "end": b} for a, b in runs])
        cuts = [0, *edges, len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])) if runs else text)
    if schema.field("kept").type == pa.string():
        kept = [k.decode("utf-8", "ignore") for k in kept]
    sizes = pa.array([len(t) for t in block.texts], pa.int64())
    columns = [sizes, pa.array(spans, schema.field("removed").type), pa.array(kept, schema.field("kept").type)]
    table = pa.table([block.table["doc_id"], *columns], schema=schema)
    carried = block.table["carried"]
    return table.append_column("carried", carried.cast(pa.struct([f.with_nullable(True) for f in carried.type])))
