"""The prefix trie, compared with one built turn by turn in memory.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from loadsmith.llm.conversation_trie import digest_ends, gather_turns, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, key string"


def _plain(conversations):
    """{(smallest member, depth): (parent, members, children, leaves, saved, ends)}."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = {}
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        out[min(convs), len(path)] = (parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


def _found(nodes, ends):
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in digest_ends(ends).collect()}
    none = hashlib.sha256(b"").hexdigest()
    rows = nodes.collect()
    out = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, digests.get((r.conv_id, r.depth), none)) for r in rows}
    assert len(out) == len(rows)
    return out


def test_equals_a_trie_built_in_memory(spark):
    rng = random.Random(3)
    conversations = {}
    for conv in rng.sample(range(-20, 9000), 120):
        base = list(conversations[rng.choice(list(conversations))]) if conversations and rng.random() < 0.8 else []
        new = [(rng.choice(["user", "assistant"]), rng.choice(["yes", "nö", "", "𝄞", "go on"])) for _ in range(rng.randrange(12))]
        conversations[conv] = base[: rng.randrange(12)] + new
    df = spark.createDataFrame([(c, t, "x", "y") for c, t in conversations.items()], SCHEMA)
    for block in (1, 4):
        assert _found(*prefix_trie(df, block)) == _plain(conversations)


def test_odd_rows(spark):
    rows = [(1, None), (2, []), (3, [(None, None)]), (4, [("", "")]), (5, [("user", "x" * 100_000)] * 2), (5, [("user", "x" * 100_000)] * 2), (None, [("user", "lost")])]
    df = spark.createDataFrame([(c, t, "x", "y") for c, t in rows], SCHEMA)
    plain = {1: [], 2: [], 3: [("", "")], 4: [("", "")], 5: [("user", "x" * 100_000)] * 2}
    assert _found(*prefix_trie(df)) == _plain(plain)
    assert _found(*prefix_trie(df.limit(0))) == {}
    assert _found(*prefix_trie(df.where("conv_id < 3"))) == _plain({1: [], 2: []})


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 1, "assistant", "b"), (2, 0, "user", "z")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: [("", "a"), ("assistant", "b"), ("user", ""), ("user", "c")], 2: [("user", "z")]}
