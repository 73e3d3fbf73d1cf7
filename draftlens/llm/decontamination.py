"""Finding passages of benchmark items in a corpus by a prefix-filtered set join.

Every item is cut into windows of consecutive words. A window occurs in a document only if all of its
words do, so its rarest word in the corpus is the prefix that any match must contain. Documents are
probed with those rare words alone; the word's place in the window then fixes where the window would
start, windows that would not fit into the document are dropped, and the rest is compared word by word.

Items are handled in parts of a bounded size, each of which is sent to all tasks. More items mean more
parts, and each part marks the same documents in turn, without a shuffle of the corpus. The marked
documents are written between parts, so that no process ever holds more than one part's index.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftlens.llm.textbytes import CHUNK_BYTES, WORD_CHARACTERS, RollingHash, TextChunk, mix, text_chunks, word_spans
from draftlens.storage import ensure_checkpoint_dir

WINDOW_WORDS = 10
PART_BYTES = 8 << 20
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SLOTS = 1 << 20
_MARKS = "n_words bigint, hits array<struct<start: bigint, end: bigint>>, item_ids array<string>"


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word ``data[start:end]``, worked out over a bounded piece of the data at a time."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + CHUNK_BYTES, "right")))
        piece = RollingHash(data[base : ends[last - 1]])
        hashes[first:last] = piece.spans(starts[first:last] - base, ends[first:last] - base)
        first = last
    return hashes


def _slots(hashes: np.ndarray) -> np.ndarray:
    table = np.zeros(_SLOTS, bool)
    table[(hashes >> np.uint64(44)).astype(np.int64)] = True
    return table


def _chunk_words(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, firsts = word_spans(chunk, WORD_CHARACTERS)
    return starts, ends, firsts, RollingHash(chunk.data, fold_case=True).spans(starts, ends)


@dataclass
class WindowIndex:
    """The distinct windows of some items, and for each rare word the windows that it stands for.

    Windows are places in one stream of all the items' words, so the index takes a fixed number of
    bytes for each word, however long the windows are.
    """

    data: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    first: np.ndarray
    lengths: np.ndarray
    item_ids: list[str | None]
    owners: np.ndarray
    owner_bounds: np.ndarray
    slots: np.ndarray | None = None
    rare: np.ndarray | None = None
    bounds: np.ndarray | None = None
    window: np.ndarray | None = None
    place: np.ndarray | None = None

    @classmethod
    def of_items(cls, item_ids: list[str | None], texts: Iterable[str | None], window_words: int) -> WindowIndex | None:
        """The windows of all items, not yet sorted by rare words; nothing if no item has a word."""
        joined = [b"".join(word + b" " for word in _WORD.findall((text or "").encode().lower())) for text in texts]
        counts = np.array([words.count(b" ") for words in joined], np.int64)
        if not counts.sum():
            return None
        data = np.frombuffer(b"".join(joined), np.uint8)
        starts = np.r_[0, np.flatnonzero(data == ord(" ")) + 1]
        words = _word_hashes(data, starts[:-1], starts[1:] - 1)
        windows = np.where(counts > 0, np.maximum(1, counts - window_words + 1), 0)
        owner = np.repeat(np.arange(len(counts)), windows)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        first = np.repeat(np.cumsum(counts) - counts, windows) + within
        lengths = np.minimum(counts, window_words)[owner]
        index = cls(data, starts, words, first, lengths, item_ids, owner, np.zeros(0, np.int64))
        index._merge_equal_windows()
        return index

    def _merge_equal_windows(self) -> None:
        """Keep each distinct window once, with all its owners."""
        hashes = self.lengths.astype(np.uint64)
        for k in range(int(self.lengths.max())):
            longer = k < self.lengths
            hashes[longer] = mix(hashes[longer] + self.words[self.first[longer] + k])
        _, chosen, group = np.unique(hashes, return_index=True, return_inverse=True)
        # Windows whose hashes are equal by chance stay apart.
        merged = np.flatnonzero(chosen[group] != np.arange(len(group)))
        apart = np.array([i for i in merged if self.text(i) != self.text(chosen[group[i]])], np.int64)
        group[apart] = len(chosen) + np.arange(len(apart))
        chosen = np.r_[chosen, apart]
        order = np.argsort(group, kind="stable")
        self.owners = self.owners[order]
        self.owner_bounds = np.searchsorted(group[order], np.arange(len(chosen) + 1))
        self.first, self.lengths = self.first[chosen], self.lengths[chosen]

    def text(self, window: int) -> bytes:
        """The words of a window, joined by single spaces."""
        first = self.first[window]
        return self.data[self.starts[first] : self.starts[first + self.lengths[window]] - 1].tobytes()

    def items(self, window: int) -> set[str]:
        """The items that a window occurs in."""
        owners = self.owners[self.owner_bounds[window] : self.owner_bounds[window + 1]]
        return {self.item_ids[i] for i in owners.tolist()} - {None}

    def sort_by_rarity(self, vocabulary: np.ndarray, frequency: np.ndarray) -> None:
        """File every window under its rarest word; ``vocabulary`` are the index's words, rising."""
        count = frequency[np.searchsorted(vocabulary, self.words)]
        lowest = count[self.first]
        self.place = np.zeros(len(self.first), np.int64)
        for k in range(1, int(self.lengths.max())):
            here = count[np.minimum(self.first + k, len(count) - 1)]
            rarer = (k < self.lengths) & (here < lowest)
            self.place[rarer], lowest[rarer] = k, here[rarer]
        key = self.words[self.first + self.place]
        self.window = np.argsort(key, kind="stable")
        self.rare, begins = np.unique(key[self.window], return_index=True)
        self.bounds = np.r_[begins, len(key)]
        self.slots = _slots(self.rare)

    def matches(self, chunk: TextChunk, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words and numbers of the windows that occur in a chunk's texts."""
        at = np.flatnonzero(self.slots[(hashes >> np.uint64(44)).astype(np.int64)])
        key = np.minimum(np.searchsorted(self.rare, hashes[at]), len(self.rare) - 1)
        hit = self.rare[key] == hashes[at]
        at, key = at[hit], key[hit]
        count = self.bounds[key + 1] - self.bounds[key]
        within = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        window = self.window[np.repeat(self.bounds[key], count) + within]
        at = np.repeat(at, count)
        text = np.searchsorted(firsts, at, "right") - 1
        begin = at - self.place[window]
        fits = (begin >= firsts[text]) & (begin + self.lengths[window] <= firsts[text + 1])
        begin, window = begin[fits], window[fits]
        for k in range(int(self.lengths.max())):
            longer = k < self.lengths[window]
            expected = self.words[np.minimum(self.first[window] + k, len(self.words) - 1)]
            same = ~longer | (expected == hashes[np.minimum(begin + k, len(hashes) - 1)])
            begin, window = begin[same], window[same]
        return self._exact(chunk, starts, ends, begin, window)

    def _exact(self, chunk, starts, ends, begin, window):
        """Compare the matched words themselves; a passage seen before is compared once."""
        known: dict[tuple[bytes, int], bool] = {}
        keep = np.ones(len(begin), bool)
        last = ends[begin + self.lengths[window] - 1]
        for i, (a, b, w) in enumerate(zip(starts[begin].tolist(), last.tolist(), window.tolist())):
            key = (chunk.data[a:b].tobytes(), w)
            if key not in known:
                known[key] = b" ".join(_WORD.findall(key[0].lower())) == self.text(w)
            keep[i] = known[key]
        return begin[keep], window[keep]


def _word_frequency(docs: DataFrame, text_column: str, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of ``vocabulary`` (rising hashes) occurs in all documents."""
    slots = _slots(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                hashes = _chunk_words(chunk)[3]
                hashes = hashes[slots[(hashes >> np.uint64(44)).astype(np.int64)]]
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                total += np.bincount(at[vocabulary[at] == hashes], minlength=len(vocabulary))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(total[found])], names=["word", "n"])

    counted = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(count, "word bigint, n bigint")
    totals = counted.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[totals["word"].to_numpy()] = totals["n"].to_numpy()
    return frequency


def _mark(index: WindowIndex | None, text_at: int, schema_names: list[str], first_part: bool):
    """Add one part's matches to the marks of every document."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, hits, items = [], [], []
            for chunk in text_chunks(batch.column(text_at)):
                starts, ends, firsts, hashes = _chunk_words(chunk)
                n_words.extend(np.diff(firsts).tolist())
                found: dict[int, set[str]] = {}
                change = np.zeros(len(starts) + 1, np.int64)
                if index is not None and len(starts):
                    begin, window = index.matches(chunk, starts, ends, firsts, hashes)
                    np.add.at(change, begin, 1)
                    np.add.at(change, begin + index.lengths[window], -1)
                    text = np.searchsorted(firsts, begin, "right") - 1
                    for t, w in set(zip(text.tolist(), window.tolist())):
                        found.setdefault(t, set()).update(index.items(w))
                hit = np.cumsum(change[:-1]) > 0
                for i in range(len(chunk)):
                    row = chunk.first + i
                    inside = hit[firsts[i] : firsts[i + 1]]
                    seen: set[str] = found.get(i, set())
                    if not first_part:
                        inside = inside.copy()
                        for span in batch.column("hits")[row].as_py():
                            inside[span["start"] : span["end"]] = True
                        seen = seen | set(batch.column("item_ids")[row].as_py())
                    edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0, append=0)).tolist() if inside.any() else []
                    hits.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                    items.append(sorted(seen))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            marks = [pa.array(n_words, pa.int64()), pa.array(hits, pa.list_(span)), pa.array(items, pa.list_(pa.string()))]
            columns = [batch.column(c) for c in schema_names]
            yield pa.RecordBatch.from_arrays([*columns, *marks], names=[*schema_names, "n_words", "hits", "item_ids"])

    return mark


def mark_benchmark_passages(
    docs: DataFrame, items: DataFrame, text_column: str = "text", window_words: int = WINDOW_WORDS, part_bytes: int = PART_BYTES
) -> DataFrame:
    """All columns of ``docs`` plus ``n_words``, ``hits`` and ``item_ids``, replacing columns of those names.

    ``items`` has the columns ``item_id`` and ``text``. Words are runs of digits, letters and
    characters beyond ASCII, with A-Z lower-cased. A window is ``window_words`` consecutive words of
    an item; a shorter item is one window, and an item without words has none. ``hits`` lists the runs
    of document words inside any occurrence of a window (word offsets ``start`` and ``end``), and
    ``item_ids`` the items with an occurring window, sorted as strings. Null texts have no words.
    Items with the same id count as one; windows of items without an id mark hits but name no item.

    ``part_bytes`` bounds the ids and texts of the items handled at once. Their index takes about ten
    times as much memory. A single longer item is a part of its own size.
    """
    names = [c for c in docs.columns if c not in ("n_words", "hits", "item_ids")]
    rows = docs.select(*names)
    marked = StructType([*rows.schema.fields, *StructType.fromDDL(_MARKS).fields])
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)))).first()[0] or 0
    parts = max(1, math.ceil(size / part_bytes))
    part_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    if parts > 1:
        ensure_checkpoint_dir(docs.sparkSession)
    for part in range(parts):
        table = items.where(part_of == part).toArrow()
        index = WindowIndex.of_items(table["item_id"].to_pylist(), table["text"].to_pylist(), window_words)
        if index is not None:
            vocabulary = np.unique(index.words)
            index.sort_by_rarity(vocabulary, _word_frequency(docs, text_column, vocabulary))
        rows = rows.mapInArrow(_mark(index, names.index(text_column), names, part == 0), marked)
        if part < parts - 1:
            rows = rows.checkpoint()
    return rows
