"""The prefix trie against a plain walk over every conversation's prefixes."""

import hashlib
import random
import re

import pytest

from syncweave.llm import prefix_trie

DDL = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, node STRING, depth INT"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations):
    """Nodes of {conv_id: [(role, text), ...]} by definition."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, convs in members.items():
        subtree = [m for m in members if m[: len(node)] == node]
        children = lambda n: [m for m in members if len(m) == len(n) + 1 and m[: len(n)] == n]
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in subtree if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children(node)),
            sum(not children(m) for m in subtree), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


def found(turns, everyone=None):
    rows = [tuple(r[c] for c in COLUMNS) for r in prefix_trie.prefix_trie(turns, everyone).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def table(spark, conversations):
    rows = [(c, t or None, *turn, "other", 7) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, DDL)


@pytest.mark.parametrize("span_bits", [1, 12])
def test_trie_equals_a_plain_walk(spark, monkeypatch, span_bits):
    """Made-up conversations of few words, so that openings and whole conversations recur."""
    monkeypatch.setattr(prefix_trie, "SPAN_BITS", span_bits)
    monkeypatch.setattr(prefix_trie, "END_BITS", span_bits)
    rng = random.Random(4)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "no no", " a\tb\x0bc  d "]))
    conversations = {c: [turn() for _ in range(rng.choice([1, 1, 2, 3, 9]))] for c in range(-3, 80)}
    conversations |= {c: conversations[1] for c in range(100, 140)}
    everyone = spark.createDataFrame([(500,), (501,), (1,)], "conv_id BIGINT")
    assert found(table(spark, conversations), everyone) == plain_trie(conversations | {500: [], 501: []})


def test_nulls_repeats_and_missing_ids(spark):
    rows = [(1, None, None, None), (1, 3, "user", "x y"), (1, 3, "user", "x y"), (2, 0, "", ""), (None, 1, "user", "z")]
    turns = spark.createDataFrame([(*r, None, None) for r in rows], DDL)
    assert found(turns) == plain_trie({1: [("", ""), ("user", "x y"), ("user", "x y")], 2: [("", "")]})
    assert found(turns.limit(0)) == set()
