"""The prefix trie against openings counted one by one."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fleetline.llm import prefix_trie
from fleetline.session import share_package


def openings(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = sum(len(p) == len(path) + 1 for p in below)
        leaves = sum(not any(q[: len(p)] == p and len(q) > len(p) for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        rows.add((min(convs), len(path), parent, len(convs), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_bytes", [1 << 20, 300, 1])
def test_equals_counting(spark, monkeypatch, shard_bytes):
    share_package(spark)
    monkeypatch.setattr(prefix_trie, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(prefix_trie, "IDS_A_PIECE", 3)
    rng = random.Random(4)
    said = ["", "a", "ab", "é🙂", "long " * 20]
    made = {c: [(rng.choice(["user", ""]), rng.choice(said)) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for c in range(150)}
    made |= {c: [("user", "same"), ("assistant", "copy")] for c in range(200, 270)}  # a third of all are copies
    made[300] = [("user", "on and on")] * 40
    rows = [(c, k if k else None, r or None, t or None) for c, turns in made.items() for k, (r, t) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "nobody's")], "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    found = prefix_trie.prefix_trie(table.withColumn("depth", F.lit(9)), ids).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == openings(made)


def test_without_turns_or_conversations(spark):
    table = spark.createDataFrame([(1, 1, "user", "x")], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0
    lone = prefix_trie.prefix_trie(table.limit(0), table).collect()
    assert [tuple(r) for r in lone] == [(1, 0, None, 1, 0, 1, 0, hashlib.sha256(b"1").hexdigest())]
