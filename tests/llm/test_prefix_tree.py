"""The prefix tree of conversations compared with a plain count; all turns are made up."""

import hashlib
import random

import pytest

from tidemark.llm import prefix_tree

TURN = "conv_id long, turn long, role string, text string, node string"


def brute(talks):
    """Node rows from ``{conv: [(role, text), ...]}``."""
    members = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    leaves, saved, children = ({p: 0 for p in members} for _ in range(3))
    for p in members:
        if p:
            children[p[:-1]] += 1
    for p, convs in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(convs) - 1) * len(p[-1][1].encode()) if p else 0
    digest = lambda p: hashlib.sha256(",".join(str(c) for c in sorted(members[p]) if len(talks[c]) == len(p)).encode())
    return sorted((min(c), len(p), min(members[p[:-1]]) if p else -1, len(c), children[p], leaves[p], saved[p], digest(p).hexdigest())
                  for p, c in members.items())


@pytest.mark.parametrize("chunk", [200_000, 40, 1])
def test_tree_equals_plain_count(spark, monkeypatch, chunk):
    monkeypatch.setattr(prefix_tree, "CHUNK_TURNS", chunk)
    rng = random.Random(chunk)
    talks = {c: [(rng.choice("ab"), rng.choice(["", "ü", "long text"])) for _ in range(rng.randrange(7))] for c in range(150)}
    talks |= {200 + c: [("a", "hello")] * 3 for c in range(60)}
    talks[300] = [("a", f"turn {k}") for k in range(400)]
    talks[-5] = [("", "")]
    rows = [(c, k or None, r or None, t or None, "clash") for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "a", "b", "c")], TURN)
    ids = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long")
    got = prefix_tree.prefix_tree(table, ids).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == brute(talks)


def test_tree_of_nothing(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], TURN)).count() == 0


def test_median_insertion_keeps_the_tree_flat():
    tree = prefix_tree.TurnTree()
    for k in prefix_tree._medians(1000):
        tree.insert([k], k)
    depth = {0: 0}
    for node in range(1, 1001):
        for link in (tree.less[node], tree.more[node]):
            depth[link] = depth.get(node, 0) + 1
    assert max(depth.values()) <= 10
