"""The tree of shared beginnings against a plain walk over made-up conversations."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from draftlens.llm.conversation_tree import shared_beginnings

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def _by_walking(turns: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, sequence in turns.items():
        for d in range(len(sequence) + 1):
            members[tuple(sequence[:d])].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = sorted(c for c in ids if len(turns[c]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def _made_up(seed: int, n: int) -> dict[int, list[tuple[str, str]]]:
    rng = np.random.default_rng(seed)
    words = ["", "yes", "no", "été", "tell me more"]
    return {int(i): [(("user", "bot")[t % 2], words[rng.integers(0, 5)]) for t in range(rng.integers(0, 6))] for i in rng.permutation(n)}


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_equal_a_plain_walk(spark, seed):
    turns = _made_up(seed, 60)
    turns |= {100 + i: turns[7] + [("user", "again")] for i in range(30)} | {200: [("user", "x")] * 500, 201: [("user", "x")] * 499}
    rows = [(c, t, r or None, x or None) for c, s in turns.items() for t, (r, x) in enumerate(s)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    everyone = spark.createDataFrame([(c,) for c in turns], "conv_id bigint")
    got = shared_beginnings(frame, everyone)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted((tuple(r) for r in got.collect()), key=str) == _by_walking(turns)


def test_missing_values_and_clashing_columns(spark):
    rows = [(1, None, "user", "first"), (1, 2, None, None), (None, 1, "user", "lost"), (2, 5, "user", "first"), (2, 6, "", "")]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as depth", "'x' as a", "2 as part")
    expected = _by_walking({1: [("user", "first"), ("", "")], 2: [("user", "first"), ("", "")]})
    assert sorted((tuple(r) for r in shared_beginnings(frame).collect()), key=str) == expected


def test_no_conversations_have_no_nodes(spark):
    assert shared_beginnings(spark.createDataFrame([], SCHEMA)).count() == 0
