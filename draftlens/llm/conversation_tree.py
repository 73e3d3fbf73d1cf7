"""The tree of shared beginnings of conversations, and what storing each beginning once saves.

A node stands for a distinct sequence of first turns. Equal conversations are collapsed first: each
distinct sequence keeps its number of copies and the list of conversations that end there. Sequences that
are no proper prefix of another one are the leaves, found by an anti-join. Then every sequence adds its
weight to the nodes of its prefixes, in one aggregation.

Prefixes are known by two running 64-bit hashes, so no turn's text is shuffled and no conversation is held
as a whole: turns are sorted over all partitions, and what a conversation has summed up at the end of one
partition is carried into the next.

Savings need no walk over the tree. Each node belongs to its smallest conversation. What another one has
in common with smaller ones is a run of first turns, so the saving below a node is the sum, over its
conversations, of what is left of that run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.storage import ensure_checkpoint_dir

_BASES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_NODE = ["depth", "a", "b"]
_IDS_AT_ONCE = 1 << 16


class _Running(NamedTuple):
    """What a conversation has summed up so far: its turns, their two hashes and their bytes."""

    conv_id: int | None = None
    turns: int = 0
    a: int = 0
    b: int = 0
    n_bytes: int = 0

    def after(self, earlier: _Running) -> _Running:
        """The sums of ``earlier`` turns and these."""
        a, b = (int(x) for x in _BASES ** np.uint64(earlier.turns))
        wrap = (1 << 64) - 1
        return _Running(
            self.conv_id, earlier.turns + self.turns, (earlier.a + a * self.a) & wrap, (earlier.b + b * self.b) & wrap, earlier.n_bytes + self.n_bytes
        )


def _walk(batch: pa.RecordBatch, running: _Running) -> tuple[dict[str, np.ndarray], _Running]:
    """Depth, hashes, parent's hashes and earlier bytes of each sorted turn, and the sums at the batch's end."""
    ids, sizes = batch.column("conv_id").to_numpy(), batch.column("n_bytes").to_numpy()
    first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    of = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(ids)]))
    start = running if running.conv_id == ids[0] else _Running()
    depth = np.arange(len(ids)) - first[of] + np.where(of == 0, start.turns, 0)

    def summed(values: np.ndarray, begin: int) -> np.ndarray:
        """Sums of each conversation's values before each turn and, last, at the end."""
        total = np.cumsum(values) - values
        carried = np.zeros(len(first), values.dtype)
        carried[0] = begin
        return total - total[first][of] + carried[of]

    found = {"depth": depth + 1, "before": summed(sizes, start.n_bytes)}
    for name, base in zip("ab", _BASES):
        terms = batch.column(name).to_numpy().view(np.uint64) * base ** depth.astype(np.uint64)
        found[f"parent_{name}"] = summed(terms, getattr(start, name))
        found[name] = found[f"parent_{name}"] + terms
    last = _Running(int(ids[-1]), int(depth[-1]) + 1, int(found["a"][-1]), int(found["b"][-1]), int(found["before"][-1] + sizes[-1]))
    return found, last


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn for the prefix that ends with it: its node, its parent's hashes, the bytes ``before``
    it and its own ``n_bytes``."""
    order = ["conv_id", "turn", "a", "b"]
    dealt = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = dealt.select(F.spark_partition_id().cast("bigint").alias("part"), "conv_id", "a", "b", "n_bytes").checkpoint()

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running, first, part = _Running(), None, None
        for batch in batches:
            if batch.num_rows:
                first, part = (batch.column(c)[0].as_py() if v is None else v for c, v in (("conv_id", first), ("part", part)))
                running = _walk(batch, running)[1]
        if part is not None:
            row = {"part": part, "first": first, **running._asdict(), "a": str(running.a), "b": str(running.b)}
            yield pa.RecordBatch.from_pylist([row])

    schema = "part bigint, first bigint, conv_id bigint, turns bigint, a string, b string, n_bytes bigint"
    carried: dict[int, _Running] = {}
    running = _Running()
    # One row per partition, whatever the number of conversations.
    for row in sorted(dealt.mapInArrow(sum_up, schema).collect()):
        ends = _Running(row.conv_id, row.turns, int(row.a), int(row.b), row.n_bytes)
        if running.conv_id == row["first"]:
            carried[row.part] = running
            ends = ends.after(running) if row.conv_id == row["first"] else ends
        running = ends

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = None
        for batch in batches:
            if batch.num_rows:
                running = running or carried.get(batch.column("part")[0].as_py(), _Running())
                found, running = _walk(batch, running)
                columns = {"conv_id": batch.column("conv_id"), "n_bytes": batch.column("n_bytes")}
                columns |= {name: pa.array(values.astype(np.int64, copy=False)) for name, values in found.items()}
                yield pa.RecordBatch.from_pydict(columns).select(_PREFIX)

    return dealt.mapInArrow(place, ", ".join(f"{c} bigint" for c in _PREFIX))


_PREFIX = ["conv_id", *_NODE, "parent_a", "parent_b", "before", "n_bytes"]


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, ...], int, int]]:
    """Node, start and end of each run of rows with the same node in a sorted batch."""
    columns = [batch.column(k).to_numpy() for k in _NODE]
    starts = np.r_[0, np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1].tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield tuple(int(c[start]) for c in columns), start, end


def _end_digests(sequences: DataFrame) -> DataFrame:
    """Per node at which conversations end, ``ends_sha256`` of their rising ids, joined by commas.

    Ids are joined piece by piece all over the cluster; one task then only feeds the pieces of a node to
    the digest, one after another.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids = batch.column("conv_id").to_numpy()
                rows = [
                    (*key, int(ids[at]), ",".join(map(str, ids[at : min(at + _IDS_AT_ONCE, end)].tolist())))
                    for key, start, end in _runs(batch)
                    for at in range(start, end, _IDS_AT_ONCE)
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[*_NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for i, key in enumerate(zip(*(batch.column(c).to_pylist() for c in _NODE))):
                if key != current:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(batch.column("ids")[i].as_py().encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*_NODE, "ends_sha256"])
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*current, state.hexdigest())], names=[*_NODE, "ends_sha256"])

    order = [*_NODE, "conv_id"]
    node = "depth bigint, a bigint, b bigint"
    pieces = sequences.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    pieces = pieces.mapInArrow(join_ids, f"{node}, first bigint, ids string")
    return pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInArrow(digest, f"{node}, ends_sha256 string")


def shared_beginnings(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per node of the tree of first turns, the root (no turns) included.

    Turns are ordered by ``turn_column``, missing numbers first; turns of one number are ordered by a hash
    of their content. Missing roles and texts are empty. ``conversations`` lists the ids of all
    conversations, so that those without turns count as well; by default there are none. Rows without an id
    are left out. No conversations give no nodes.

    Columns, all but the last bigint: ``conv_id``, the smallest conversation through the node; ``depth``;
    ``parent_conv_id``, the parent's ``conv_id``; ``n_convs`` through the node; ``n_children``; ``n_leaves``
    at or below it; ``saved_tokens``, the bytes of text that need not be stored again at and below it when
    every node is stored once; ``ends_sha256``, the digest of the rising ids, joined by commas, of the
    conversations that end there.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    prefixes = _prefixes(
        turns.where(F.col(id_column).isNotNull()).select(
            F.col(id_column).cast("bigint").alias("conv_id"),
            F.col(turn_column).alias("turn"),
            F.xxhash64(role, text).alias("a"),
            F.xxhash64(F.lit(7), text, role).alias("b"),
            F.octet_length(text).cast("bigint").alias("n_bytes"),
        )
    )
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("end"), F.sum("n_bytes").alias("total"))
    whole = whole.select("conv_id", "end.*", "total")
    if conversations is not None:
        everyone = conversations.select(F.col(id_column).cast("bigint").alias("conv_id")).where("conv_id is not null").distinct()
        none = everyone.join(whole, "conv_id", "left_anti").select("conv_id", *[F.lit(0).cast("bigint").alias(c) for c in (*_NODE, "total")])
        whole = whole.unionByName(none)
    whole = whole.checkpoint()

    sequences = whole.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.first("total").alias("total"))
    distinct = prefixes.join(sequences.select("conv_id"), "conv_id", "left_semi")
    parents = distinct.select((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).distinct()
    leaves = sequences.join(parents, _NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    # What a sequence shares with smaller conversations ends where its own first node begins.
    owned = distinct.groupBy(*_NODE).agg(F.min(F.struct("conv_id", "before")).alias("owner"))
    shared = owned.groupBy(F.col("owner.conv_id").alias("conv_id")).agg(F.min("owner.before").alias("shared"))
    weighted = (
        sequences.drop(*_NODE).join(leaves, "conv_id", "left").join(shared, "conv_id", "left")
        .select("conv_id", "copies", "total", F.coalesce("leaf", F.lit(0)).alias("leaf"), F.coalesce("shared", "total").alias("shared"))
    )

    saved = F.greatest(F.col("shared") - F.col("before"), F.lit(0)) + (F.col("copies") - 1) * (F.col("total") - F.col("before"))
    totals = [
        F.min("conv_id").alias("conv_id"),
        F.sum("copies").alias("n_convs"),
        F.sum("leaf").cast("bigint").alias("n_leaves"),
        F.sum(saved).cast("bigint").alias("saved_tokens"),
    ]
    below = distinct.join(weighted, "conv_id").groupBy(*_NODE, "parent_a", "parent_b").agg(*totals)
    zero = [F.lit(0).cast("bigint").alias(c) for c in _NODE]
    nothing = F.lit(None).cast("bigint")
    root = weighted.withColumn("before", F.lit(0)).agg(*totals).where("conv_id is not null")
    nodes = below.unionByName(root.select("*", *zero, nothing.alias("parent_a"), nothing.alias("parent_b"))).checkpoint()

    up = {"depth": F.col("depth") - 1, "a": F.col("parent_a"), "b": F.col("parent_b")}
    children = nodes.where("depth > 0").groupBy(*[c.alias(n) for n, c in up.items()]).agg(F.count("*").alias("n_children"))
    above = nodes.select(*[F.col(n).alias(f"up_{n}") for n in _NODE], F.col("conv_id").alias("parent_conv_id"))
    is_parent = [up[n] == F.col(f"up_{n}") for n in _NODE]
    return (
        nodes.join(above, is_parent, "left").join(children, _NODE, "left").join(_end_digests(whole), _NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
            "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
