"""Repair of role sequences in conversations at least cost, and rendering of the result.

A legal conversation may open with a system turn and then alternates between user and assistant,
starting with the user. Every turn is kept, merged into the turn before, given another role, or preceded
by an empty turn that was missing. Each of these has a price, and dynamic programming over the last
role finds the cheapest repair of the whole conversation.

The turns are range-partitioned in conversation order, so a conversation of any length may span many
partitions. For each part of it a small matrix holds the cheapest way from every role before to every
role after. Chaining these fixes the roles at the borders, and then every part is repaired on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from draftlens.storage import ensure_checkpoint_dir

ROLES = ("", "system", "user", "assistant")
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ALIASES = {"human": _USER, "prompter": _USER, "gpt": _ASSISTANT, "bot": _ASSISTANT, "model": _ASSISTANT, "ai": _ASSISTANT}
#: Roles that may follow each role.
_NEXT = {_START: (_SYSTEM, _USER), _SYSTEM: (_USER,), _USER: (_ASSISTANT,), _ASSISTANT: (_USER,)}
MERGE_COST, INSERT_COST, RELABEL_COST, UNKNOWN_COST = 1, 2, 3, 1


def role_number(role: str | None) -> int:
    """The number of a role, ignoring case and common other names; 0 if it is unknown."""
    name = (role or "").strip().lower()
    return ROLES.index(name) if name in ROLES else _ALIASES.get(name, 0)


def _step(before: int, after: int) -> tuple[float, str, int]:
    """Cost of going on with role ``after``, how, and the role of the empty turn put in between."""
    if after in _NEXT[before]:
        return 0, "new", 0
    if before == after:
        return MERGE_COST, "merge", 0
    for between in _NEXT[before]:
        if after in _NEXT[between]:
            return INSERT_COST, "insert", between
    return math.inf, "", 0


_STEPS = {(a, b): _step(a, b) for a in range(4) for b in (_SYSTEM, _USER, _ASSISTANT)}


def _cost(role: int, before: int, after: int) -> float:
    label = 0 if role == after else RELABEL_COST if role else UNKNOWN_COST + (after == _SYSTEM)
    return _STEPS[before, after][0] + label


def cheapest(roles: list[int], start: int) -> tuple[list[float], list[list[int]]]:
    """Least cost to end in each role after all turns, and for each turn the best role before each role."""
    costs = [0 if s == start else math.inf for s in range(4)]
    back = []
    for role in roles:
        options = [[(costs[b] + _cost(role, b, a), b) for b in range(4)] if a else [(math.inf, 0)] for a in range(4)]
        best = [min(o) for o in options]
        costs, previous = [c for c, _ in best], [b for _, b in best]
        back.append(previous)
    return costs, back


def assign(roles: list[int], start: int, end: int | None = None) -> list[int]:
    """The roles of the cheapest repair, from role ``start`` before the first turn to ``end`` at the last."""
    costs, back = cheapest(roles, start)
    state = costs.index(min(costs)) if end is None else end
    assigned = []
    for previous in reversed(back):
        assigned.append(state)
        state = previous[state]
    return assigned[::-1]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair and render conversations given as ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per input turn: ``conv_id``, ``turn``, ``role`` (as given), ``repaired_role``,
    ``action`` (keep, merge, relabel, insert: an empty turn of ``inserted_role`` comes before it) and
    ``rendered``. The ``rendered`` texts of a conversation, joined in the order of ``turn``, are the chat
    markup. Rows without a conversation id form one conversation; turns without a number come first,
    and turns with equal numbers are ordered by role and text. Null texts are empty, and null or unknown
    roles get whichever role is cheapest.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    chosen = turns.select("conv_id", "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    placed = chosen.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    parts = placed.groupBy("part").agg(F.min(F.struct("conv_id")).alias("first"), F.max(F.struct("conv_id")).alias("last")).orderBy("part").collect()
    shared = {p.last[0] for p, q in zip(parts, parts[1:]) if p.last == q.first}
    borders: dict[tuple[int, object], tuple[int, int | None, bool]] = {}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        part_rows = (r for batch in batches for r in zip(*[batch.column(c).to_pylist() for c in ("part", "conv_id", "role")]))
        for (part, conv), run in groupby(part_rows, key=lambda r: r[:2]):
            if conv in shared:
                matrix = _chain(role_number(r[2]) for r in run)
                rows.append((part, None if conv is None else str(conv), [c for row in matrix for c in row]))
        columns = list(zip(*rows)) if rows else [[], [], []]
        types = (pa.int32(), pa.string(), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["part", "conv", "costs"])

    if shared:
        pieces = placed.select("part", "conv_id", "role").mapInArrow(measure, "part int, conv string, costs array<double>").collect()
        pieces.sort(key=lambda r: (r.conv is not None, r.conv or "", r.part))
        for conv, run in groupby(pieces, key=lambda r: r.conv):
            run = list(run)
            ends = _border_roles([[r.costs[4 * s : 4 * s + 4] for s in range(4)] for r in run])
            for i, r in enumerate(run):
                borders[r.part, conv] = (ends[i - 1] if i else _START, ends[i], i == len(run) - 1)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        rows = (r for batch in batches for r in zip(*[batch.column(c).to_pylist() for c in ("part", "conv_id", "role", "text", "turn")]))
        for (part, conv), run in groupby(rows, key=lambda r: r[:2]):
            start, end, complete = borders.get((part, None if conv is None else str(conv)), (_START, None, True))
            run = list(run)
            numbers = [role_number(r[2]) for r in run]
            before = start
            for i, (row, number, after) in enumerate(zip(run, numbers, assign(numbers, start, end))):
                out.append((conv, row[4], row[2], *_rendered(row[3] or "", number, before, after, complete and i == len(run) - 1)))
                before = after
            if len(out) >= 5000:
                yield _batch(out, schema)
                out = []
        yield _batch(out, schema)

    types = {f.name: f.dataType.simpleString() for f in placed.schema}
    schema_text = f"conv_id {types['conv_id']}, turn {types['turn']}, role string, repaired_role string, action string, inserted_role string, rendered string"
    schema = to_arrow_schema(StructType.fromDDL(schema_text))
    return placed.mapInArrow(render, schema_text)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], names=schema.names)


def _chain(roles: Iterator[int]) -> list[list[float]]:
    """Least costs from every role before a part of a conversation to every role at its end."""
    matrix = [[0 if a == b else math.inf for b in range(4)] for a in range(4)]
    for role in roles:
        matrix = [[min(row[b] + _cost(role, b, a) for b in range(4)) if a else math.inf for a in range(4)] for row in matrix]
    return matrix


def _border_roles(matrices: list[list[list[float]]]) -> list[int]:
    """The role at the end of each part in the cheapest repair of the whole conversation."""
    costs, back = [0, math.inf, math.inf, math.inf], []
    for matrix in matrices:
        best = [min((costs[b] + matrix[b][a], b) for b in range(4)) for a in range(4)]
        costs = [c for c, _ in best]
        back.append([b for _, b in best])
    state, ends = costs.index(min(costs)), []
    for previous in reversed(back):
        ends.append(state)
        state = previous[state]
    return ends[::-1]


def _rendered(text: str, number: int, before: int, after: int, last: bool) -> tuple[str, str, str | None, str]:
    """Repaired role, action, inserted role and markup of one turn. A turn is closed by the one after it."""
    _, how, between = _STEPS[before, after]
    close = "<|end|>\n" if before else ""
    action = "relabel" if number != after else "keep" if how == "new" else how
    if how == "merge":
        markup = f"\n{text}"
    elif how == "insert":
        markup = f"{close}<|{ROLES[between]}|>\n<|end|>\n<|{ROLES[after]}|>\n{text}"
    else:
        markup = f"{close}<|{ROLES[after]}|>\n{text}"
    return ROLES[after], action, ROLES[between] or None, markup + ("<|end|>\n" if last else "")
