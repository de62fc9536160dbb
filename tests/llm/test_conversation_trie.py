"""The prefix trie against one built in memory, on small invented conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from chainlens.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, owner string, n double"


def chats(number: int) -> list[tuple]:
    """Made-up chats of up to 14 turns that branch at any turn, with copies, gaps and missing values."""
    rnd = random.Random(5)
    rows = []
    for conv in range(number):
        line = random.Random(rnd.randrange(number // 6))
        turns = [(line.choice(["user", "assistant", None]), line.choice(["yes", "no, never", "é😀", "", None])) for _ in range(line.randrange(1, 14))]
        if rnd.random() < 0.4:
            turns = turns[: rnd.randrange(1, len(turns) + 1)] + [("user", rnd.choice(["why", "how"]))] * rnd.randrange(3)
        rows += [(conv * 3, None if i == 0 else i * 2, *t, "x", 0.5) for i, t in enumerate(turns)]
    rnd.shuffle(rows)
    return rows


def in_memory(rows: list[tuple], ids: list[int]) -> dict[tuple[int, int], tuple]:
    turns = defaultdict(list, {i: [] for i in ids})
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        turns[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, line in turns.items():
        for depth in range(len(line) + 1):
            members[tuple(line[:depth])].append(conv)
    made = {}
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        ends = sorted(c for c in convs if len(turns[c]) == len(node))
        made[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(m) == len(node) + 1 for m in below),
            sum(not any(len(k) == len(m) + 1 and k[: len(m)] == m for k in below) for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return made


@pytest.mark.parametrize(("together", "common"), [(50_000, 1000), (3, 20), (50_000, 0)])
def test_nodes_equal_a_trie_in_memory(spark, monkeypatch, together, common):
    monkeypatch.setattr(conversation_trie, "TOGETHER", together)
    monkeypatch.setattr(conversation_trie, "COMMON", common)
    rows, ids = chats(120), [*range(0, 360, 3), 500, 501]
    listed = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    got = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), listed).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in got} == in_memory(rows, ids)


def test_empty_tables_and_missing_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.prefix_trie(none).count() == 0
    one = spark.createDataFrame([(None, 1, "user", "made up", "x", 0.5)], SCHEMA)
    assert conversation_trie.prefix_trie(one).count() == 0
    root = conversation_trie.prefix_trie(one, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(7, 0, None, 1, 0, 1, 0)]
