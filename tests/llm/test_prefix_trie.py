"""The trie of openings against one built turn by turn, for any cut into ranges."""

import hashlib
import random
from collections import defaultdict

import pytest

from gaugeflow.llm import prefix_trie as pt

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_prefix(conversations):
    """Rows for {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, gain, rows = {}, {}, []
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in children[p]) or 1
        gain[p] = sum(gain[q] for q in children[p]) + ((len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0)
        ends = ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
        rows.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]), leaves[p], gain[p],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: (r[1], r[0]))


def rows_of(trie):
    return sorted((tuple(r[c] for c in COLUMNS) for r in trie.collect()), key=lambda r: (r[1], r[0]))


def turns_of(spark, conversations):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return pt.coded_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, size string").repartition(3))


@pytest.mark.parametrize("per_range", [3, 40, 100_000])
def test_random_conversations(spark, monkeypatch, per_range):
    monkeypatch.setattr(pt, "PATHS_PER_RANGE", per_range)
    draw = random.Random(per_range)
    # Made-up turns; a third of the conversations are alike, and one is much longer than the others.
    made = {c: [(draw.choice(["user", "assistant"]), draw.choice(["a", "bé", "ccc"])) for _ in range(draw.randrange(6))] for c in range(-40, 300)}
    made |= {c: [("user", "hello"), ("assistant", "what?")] for c in range(9000, 9170)}
    made[5] = [("user", str(i % 3)) for i in range(400)]
    members = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert rows_of(pt.prefix_trie(turns_of(spark, made), members)) == by_prefix(made)


def test_order_of_turns_and_nulls(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "a"), (1, 2, "user", "a"), (1, 2, "bot", None), (1, 2, "bot", None)]  # made-up turns
    turns = pt.coded_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert rows_of(pt.prefix_trie(turns)) == by_prefix({1: [("", "a"), ("bot", ""), ("bot", ""), ("user", "a"), ("user", "b")]})


def test_empty_table(spark):
    turns = pt.coded_turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert rows_of(pt.prefix_trie(turns)) == []
