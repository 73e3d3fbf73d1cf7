"""Near-duplicate vectors by cosine, found with cross-polytope hashing.

A vector is turned by fast random rotations (sign flips and Hadamard transforms), and its hash is the
axis it then lies closest to. Close vectors often share that axis. Each of several tables combines a few
such hashes into a bucket. A vector is stored in its own bucket and also looks into the buckets it fell
just short of. Vectors that meet are compared exactly, so no link below the wanted cosine is reported.

The number of hashes follows from the number of vectors, so buckets stay small as the input grows. The
number of tables follows from the wanted recall, by trying the hashes on random pairs that are just close
enough. Buckets with many vectors are split into parts that different tasks compare. A pair that meets
several times counts only where it meets first, so links are counted without listing pairs. Each task
passes on counts and a spanning forest of its links.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.components import lowest_reachable, spanning_forest
from draftlens.storage import ensure_checkpoint_dir, job_output_path, write_table

PROBES = 3
_BUCKET_VECTORS = 1024
_PART_VECTORS = 4096
_CELLS_AT_ONCE = 1 << 21
_PAIRS_AT_ONCE = 1 << 17
_TRIED_PAIRS = 4000
_MOST_HASHES = 7


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; the width is a power of two."""
    rows, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        half *= 2
    return x / math.sqrt(width)


@functools.lru_cache(8)
def _signs(width: int, hashes: int, tables: int) -> np.ndarray:
    """Three sign flips for each hash of each table."""
    return np.random.default_rng([width, 5]).choice([-1.0, 1.0], (tables, hashes, 3, width))


def buckets_of(vectors: np.ndarray, hashes: int, tables: int) -> np.ndarray:
    """Per vector and table, the number of its own bucket and of the ``PROBES - 1`` next best ones."""
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = np.zeros((len(vectors), tables, PROBES), np.int64)
    for table, flips in enumerate(_signs(width, hashes, tables)):
        best, loss = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
        for hash_flips in flips:
            turned = padded
            for signs in hash_flips:
                turned = _hadamard(turned * signs)
            size = np.abs(turned)
            axes = np.argsort(-size, axis=1, kind="stable")[:, :PROBES]
            reached = np.take_along_axis(size, axes, 1)
            sides = axes * 2 + (np.take_along_axis(turned, axes, 1) < 0)
            best = (best[:, :, None] * (2 * width) + sides[:, None]).reshape(len(vectors), -1)
            loss = (loss[:, :, None] + ((reached[:, :1] - reached) ** 2)[:, None]).reshape(len(vectors), -1)
            order = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
            best, loss = np.take_along_axis(best, order, 1), np.take_along_axis(loss, order, 1)
        found[:, table, : best.shape[1]] = best
        found[:, table, best.shape[1] :] = best[:, :1]
    return found


def _meets(own: np.ndarray, looked_into: np.ndarray) -> np.ndarray:
    """Per pair and table, whether the second vector looks into the first one's own bucket."""
    return (own[:, :, :1] == looked_into).any(axis=2)


def tables_needed(width: int, hashes: int, cosine: float, recall: float) -> int:
    """How many tables find ``recall`` of the pairs whose cosine is exactly ``cosine``."""
    rng = np.random.default_rng(17)
    first, other = rng.normal(size=(2, _TRIED_PAIRS, width))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-300)
    a, b = (buckets_of(x, hashes, 1) for x in (first, cosine * first + math.sqrt(1 - cosine**2) * other))
    missed = 1 - float((_meets(a, b) | _meets(b, a)).mean())
    return max(1, math.ceil(math.log(1 - recall) / math.log(min(max(missed, 1e-9), 1 - 1e-9))))


class _Rows(NamedTuple):
    """Vectors of one bucket: node, number of copies, unit vector, buckets, and whether they are stored here."""

    node: np.ndarray
    copies: np.ndarray
    unit: np.ndarray
    buckets: np.ndarray
    stored: np.ndarray

    def take(self, rows: np.ndarray) -> _Rows:
        return _Rows(*(column[rows] for column in self))

    def plus(self, others: _Rows) -> _Rows:
        return _Rows(*(np.concatenate(pair) for pair in zip(self, others)))


def _read_rows(batch: pa.RecordBatch, start: int, end: int, tables: int) -> _Rows:
    part = batch.slice(start, end - start)
    vectors = part.column("vector").flatten().to_numpy().astype(np.float64).reshape(part.num_rows, -1)
    return _Rows(
        part.column("node").to_numpy(),
        part.column("copies").to_numpy(),
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
        part.column("buckets").flatten().to_numpy().reshape(part.num_rows, tables, PROBES),
        part.column("stored").to_numpy(zero_copy_only=False),
    )


def _link(stored: _Rows, looking: _Rows, table: int, cosine: float) -> Iterator[pa.RecordBatch]:
    """Links between stored and looking vectors that meet here first: counts per node, and a forest."""
    step = max(1, _CELLS_AT_ONCE // len(stored.node))
    for at in range(0, len(looking.node), step):
        near_looking, near_stored = np.nonzero(looking.unit[at : at + step] @ stored.unit.T >= cosine)
        near_looking += at
        for pair in range(0, len(near_looking), _PAIRS_AT_ONCE):
            i, j = near_stored[pair : pair + _PAIRS_AT_ONCE], near_looking[pair : pair + _PAIRS_AT_ONCE]
            here, back = _meets(stored.buckets[i], looking.buckets[j]), _meets(looking.buckets[j], stored.buckets[i])
            first = (here | back).argmax(axis=1) == table
            once = ~(here[:, table] & back[:, table]) | (stored.node[i] < looking.node[j])
            i, j = i[first & once], j[first & once]
            if not len(i):
                continue
            a, b = stored.node[i], looking.node[j]
            nodes, place = np.unique(np.r_[a, b], return_inverse=True)
            count = np.bincount(place, np.r_[looking.copies[j], stored.copies[i]]).astype(np.int64)
            a, b = spanning_forest(a, b)
            columns = [np.r_[nodes, a], np.r_[nodes, b], np.r_[count, np.zeros(len(a), np.int64)]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "n"])


def _linked(nodes: DataFrame, cosine: float, recall: float) -> DataFrame:
    """Links of distinct vectors: rows ``a``, ``a`` with a number ``n`` of linked vectors, and forest edges ``a``-``b``."""
    size, width = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    axes = 2 * max(2, 1 << ((width or 1) - 1).bit_length())
    hashes = min(_MOST_HASHES, max(1, math.ceil(math.log(max(size, 2) / _BUCKET_VECTORS, axes))))
    tables = tables_needed(width or 1, hashes, cosine, recall)

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.diff(batch.column("vector").offsets.to_numpy())
            for each in np.unique(widths):
                part = batch.filter(pa.array(widths == each))
                vectors = part.column("vector").flatten().to_numpy().astype(np.float64).reshape(part.num_rows, -1)
                buckets = pa.array(list(buckets_of(vectors, hashes, tables).reshape(part.num_rows, -1)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, buckets], names=[*part.schema.names, "buckets"])

    vector_type = nodes.schema["vector"].dataType.simpleString()
    hashed = nodes.mapInArrow(hash_vectors, f"node bigint, copies bigint, vector {vector_type}, buckets array<bigint>")
    table = F.floor(F.col("place") / PROBES)
    looks = hashed.select("*", F.posexplode("buckets").alias("place", "number")).select(
        "node", "copies", "vector", "buckets", F.size("vector").alias("width"),
        (F.col("number") * tables + table).alias("bucket"), (F.col("place") % PROBES == 0).alias("own"),
    )
    crowded = looks.where("own").groupBy("width", "bucket").agg(F.count("*").alias("n")).where(F.col("n") > _PART_VECTORS)
    crowded = write_table(crowded, job_output_path(nodes.sparkSession, "crowded_buckets"))
    parts = F.coalesce(F.ceil(F.col("n") / _PART_VECTORS), F.lit(1))
    dealt = looks.join(crowded, ["width", "bucket"], "left").select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    dealt = dealt.withColumn("stored", F.col("own") & (F.pmod(F.xxhash64("node"), parts) == F.col("part"))).drop("own", "n")
    key = ["width", "bucket", "part"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, stored = None, None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in key], axis=1)
            starts = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1][: batch.num_rows].tolist()
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                rows = _read_rows(batch, start, end, tables)
                here = rows.take(np.flatnonzero(rows.stored))
                stored = stored.plus(here) if current == tuple(keys[start]) else here
                current = tuple(keys[start])
                if len(stored.node):
                    yield from _link(stored, rows, int(current[1]) % tables, cosine)

    # What is stored comes first, so a task keeps one part of a bucket and streams everything else past it.
    ordered = dealt.repartition(*key).sortWithinPartitions(*key, F.desc("stored"), "node")
    return ordered.mapInArrow(compare, "a bigint, b bigint, n bigint")


def duplicate_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.9, recall: float = 0.999
) -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their vectors' cosine is at least ``cosine``; of the pairs that are only just so
    close, a share of about ``recall`` is found, of closer ones more. ``n_links`` counts the other rows
    that a row is linked with. ``component_id`` is the smallest id that links lead to, the row's own
    included, and ``kept`` tells whether that is the row's own id. Vectors that are null, empty, zero or
    hold a null or non-finite number are linked with nothing, nor are vectors of different lengths. Rows
    without an id take part, but are not kept.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    given = rows.select(F.col(id_column).cast("bigint").alias("vec_id"), F.when(usable, vector).alias("vector"))
    nodes = given.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    nodes = nodes.withColumn("node", F.monotonically_increasing_id()).checkpoint()

    found = _linked(nodes.select("node", "copies", "vector"), cosine, recall).checkpoint()
    counts = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    roots = lowest_reachable(found.where("a <> b").select("a", "b")).select(F.col("a").alias("node"), F.col("b").alias("root"))
    rooted = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    outcome = rooted.join(components, "root").join(counts, "node", "left").select(
        "vector", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    component = F.when(F.col("vector").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return given.join(outcome, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
