"""The conversation trie against one built by plain loops."""

import hashlib
import random
from collections import defaultdict

import pytest

from estatemill.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, name string, depth string"


def plain_trie(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return sorted(
        (ids[0], len(node), members[node[:-1]][0] if node else -1, len(ids), len(children[node]), *totals[node],
         hashlib.sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, ids in members.items()
    )


def found(df):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, *r[3:]) for r in df.collect())


def made_up_conversations(n, longest, seed):
    """Random turns from few words, so that many conversations begin alike."""
    rnd = random.Random(seed)
    return {c: [(rnd.choice("ua"), rnd.choice(["hi", "é", ""])) for _ in range(rnd.randint(0, longest))] for c in rnd.sample(range(-50, 10_000), n)}


def as_rows(conversations, rnd):
    rows = [(c, i * 3 or None, role or None, text or None, "n", "d") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("n, longest", [(150, 9), (40, 40), (3, 1), (2, 0)])
def test_trie_equals_one_built_by_loops(spark, n, longest):
    conversations = made_up_conversations(n, longest, seed=n)
    turns = spark.createDataFrame(as_rows(conversations, random.Random(0)), SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(prefix_trie(turns, ids)) == plain_trie(conversations)


def test_a_very_long_conversation_and_repeated_rows(spark):
    long = [("u", f"turn {i % 7}") for i in range(2600)]
    conversations = {1: long[:1500], 2: long, 3: long[:1030] + [("a", "other")] * 1200, 4: [("u", "twice"), ("u", "twice")]}
    rows = [(c, 7 if c == 4 else i, role, text, None, None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 1, "u", "belongs to none", None, None)]
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == plain_trie(conversations)


def test_no_conversation_gives_no_row(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
