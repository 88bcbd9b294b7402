"""The tree of conversation beginnings against a plain dictionary, on made-up chats."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from basketry.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path string"


@pytest.fixture(scope="module")
def turns():
    """Chats that open alike, 400 equal chats, one long chat, null values, and one without turns (see the tests)."""
    rng, rows = random.Random(4), []
    for conv in range(600):
        for turn in range(rng.randint(1, 6)):
            rows.append((conv, turn, ("user", "assistant")[turn % 2], f"said {rng.randint(0, 2) if turn < 3 else rng.random()} é"))
    rows += [(conv, turn, "user", words) for conv in range(1000, 1400) for turn, words in enumerate(("hello", "again"))]
    rows += [(2000, turn, "user", "hello" if turn == 0 else f"{turn}" * 9) for turn in range(700)]
    rows += [(2001, None, None, None), (2001, 1, "user", None), (2002, 1, "user", "hello"), (2002, 1, "user", "hello")]
    rows += [(None, 0, "user", "nobody"), (2003, 0, "user", "x" * 100_000)]
    rng.shuffle(rows)
    return [(*r, "x", "y") for r in rows]


def expected(turns, more=()):
    chats, members, ends = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turn, role, words, *_ in turns:
        if conv is not None:
            chats[conv].append((turn is not None, turn or 0, role or "", words or ""))
    for conv in more:
        chats[conv]
    for conv in sorted(chats):
        said = tuple(t[2:] for t in sorted(chats[conv]))
        ends[said].append(conv)
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv)
    children, leaves, saved = (defaultdict(int) for _ in range(3))
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1])
            for total in (leaves, saved):
                total[node[:-1]] += total[node]
            children[node[:-1]] += 1
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    rows = [
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n], digest(ends.get(n, [])))
        for n, m in members.items()
    ]
    return sorted(rows, key=str)


def test_every_node_of_many_shards(spark, turns, monkeypatch):
    monkeypatch.setattr(prefixes, "LARGEST_SHARD", 300)
    monkeypatch.setattr(prefixes, "LEAST_SHARD", 300)
    table, more = spark.createDataFrame(turns, SCHEMA), spark.createDataFrame([(5,), (3000,)], "conv_id long")
    got = prefixes.prefix_tree(table, more)
    assert sorted(map(tuple, got.collect()), key=str) == expected(turns, more=(5, 3000))


def test_one_shard_and_empty_tables(spark, turns):
    some = [t for t in turns if t[0] is not None and t[0] < 50]
    table = spark.createDataFrame(some, SCHEMA)
    assert sorted(map(tuple, prefixes.prefix_tree(table).collect()), key=str) == expected(some)
    assert prefixes.prefix_tree(table.where("false")).count() == 0
    alone = prefixes.prefix_tree(table.where("false"), spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in alone] == [(7, 0, None, 1, 0, 1, 0)]


def test_double_array_holds_exactly_the_sequences():
    rng = np.random.default_rng(5)
    known = sorted({tuple(rng.integers(0, 40, rng.integers(1, 7)).tolist()) for _ in range(3000)})
    codes, size = np.array([c for s in known for c in s]), np.array([len(s) for s in known])
    first = np.cumsum(size) - size
    trie = prefixes.pack(codes, first, size, prefixes.shared_turns(codes, first, size))
    nodes = {s[:d] for s in known for d in range(len(s) + 1)}
    assert np.count_nonzero(trie.check[: trie.end] >= 0) == len(nodes)
    assert trie.end < 2 * len(nodes)
    for sequence in known[::50]:
        node = np.array([0])
        for depth, code in enumerate(sequence):
            every = trie.step(np.repeat(node, 40), np.arange(40))
            assert {c for c in range(40) if every[c] >= 0} == {c for c in range(40) if (*sequence[:depth], c) in nodes}
            node = every[code : code + 1]
