"""The trie of conversation starts against one built by hand.  All turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from paddock.llm import prefix_trie as module
from paddock.llm.prefix_trie import PerfectHash, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, shard string"


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every distinct start with its figures, from plain loops."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = set()
    for start, convs in members.items():
        below = [n for n in members if n[:len(start)] == start]
        leaf = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = sorted(c for c in convs if len(conversations[c]) == len(start))
        out.add((min(convs), min(members[start[:-1]]) if start else None, len(start), len(convs),
                 sum(len(n) == len(start) + 1 for n in below), len(leaf),
                 sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                 sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard", [1 << 18, 7])
def test_equals_plain_trie(spark, monkeypatch, shard):
    monkeypatch.setattr(module, "SHARD_TURNS", shard)   # a small shard makes most prefixes occur in many
    draw = random.Random(4)
    conversations = {}
    for i in range(120):
        like = conversations[draw.choice(list(conversations))] if conversations and draw.random() < 0.7 else []
        more = [(draw.choice(["user", "assistant", ""]), draw.choice(["", "né", "yes", "a longer turn"])) for _ in range(draw.randint(0, 4))]
        conversations[i * 37 - 900] = like[:draw.randint(0, 5)] + more
    rows = [(c, t, r or None, x or None, "x", "y") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), ids)
    assert got.columns == ["conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == trie(conversations)


def test_null_turn_first_and_null_id_left_out(spark):
    rows = [(1, 5, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a"), (2, 0, "user", "a"), (None, 0, "user", "z")]
    got = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {tuple(r) for r in got} == trie({1: [("user", "a"), ("user", "b")], 2: [("user", "a"), ("user", "a")]})


def test_no_conversation_gives_no_row(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_perfect_hash_uses_each_slot_once():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    keys[1000:2000, 1] = keys[0, 1]
    slots = PerfectHash(keys)(keys)
    assert sorted(slots) == list(range(len(keys)))
