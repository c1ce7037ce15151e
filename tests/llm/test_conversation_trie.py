from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from driftlens.llm import conversation_trie as trie
from driftlens.llm.conversation_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def expected(rows, ids):
    """All nodes from whole sequences as dictionary keys."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {c: tuple(t[2:] for t in sorted(turns[c])) for c in {*ids} | {*turns} if c is not None}
    members = defaultdict(list)
    for conv in sorted(sequences):
        for depth in range(len(sequences[conv]) + 1):
            members[sequences[conv][:depth]].append(conv)
    children, leaves, spared = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, found in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            spared[node[:depth]] += (len(found) - 1) * len(node[-1][1]) if node else 0
    return {(found[0], len(node)): (members[node[:-1]][0] if node else None, len(found), children.get(node, 0), leaves[node], spared[node], hashlib.sha256(
        ",".join(str(c) for c in found if sequences[c] == node).encode()).hexdigest()) for node, found in members.items()}


def nodes(df):
    rows = df.collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


# Chat turns made up for this test.
ODD = [(1, 0, "user", "hi"), (1, 1, "assistant", None), (2, None, "user", "hi"), (2, 0, "assistant", ""), (2, 1, None, "x"), (3, 0, "userh", "i"),
       (4, 5, "user", "hi"), (5, 0, "user", "long " * 50_000), (6, 0, "user", "long " * 50_000), (6, 0, "user", "long " * 50_000),
       (7, 0, "user", "\U0001f600é"), (8, 0, "user", "\U0001f600é")]


def test_odd_turns(spark):
    turns = spark.createDataFrame([(*r, "x") for r in ODD], TURNS)
    ids = [1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 0]
    got = nodes(conversation_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long")))
    assert got == expected(ODD, ids)
    assert got[0, 0][1] == 11


@pytest.mark.parametrize("least", [16, 1, 2])
def test_deep_tries_are_cut_in_halves(spark, monkeypatch, least):
    monkeypatch.setattr(trie, "LEAST", least)
    rng = random.Random(least)
    stems = [[rng.choice("ab") for _ in range(40)] for _ in range(3)]
    rows = []
    for conv in range(60):
        stem = stems[rng.randrange(3)][:rng.choice([0, 1, 15, 16, 17, 31, 32, 33, 40])] + [rng.choice("ab") for _ in range(rng.randrange(4))]
        rows += [(conv, i, "user", word) for i, word in enumerate(stem)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    assert nodes(conversation_trie(turns, spark.range(60).withColumnRenamed("id", "conv_id"))) == expected(rows, range(60))


def test_tables(spark, data_dir):
    turns = spark.read.parquet(f"{data_dir}/odd/conversations.parquet")
    rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()]
    assert nodes(conversation_trie(turns, turns)) == expected(rows, [])


def test_empty_table(spark):
    turns = spark.createDataFrame([], TURNS)
    assert conversation_trie(turns, turns).count() == 0
