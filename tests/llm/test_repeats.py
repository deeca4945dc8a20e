"""Removal of repeated strings compared with a look at every string; all texts are made up."""

import random

import numpy as np
import pytest

from tidemark.llm import repeats


def brute(rows, length):
    """Kept bytes and removed ranges of ``(id, text)`` rows in order."""
    seen, out = set(), []
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - length + 1):
            window = data[k:k + length]
            if window in seen:
                gone[k:k + length] = True
            seen.add(window)
        edges = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
        out.append((i, len(data), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(data, gone) if not g)))
    return out


def corpus(rng, letters, passage):
    make = lambda n: "".join(rng.choice(letters) for _ in range(n))
    shared = [make(passage) for _ in range(4)]
    texts = []
    for _ in range(150):
        cut = rng.randrange(passage // 2)
        texts.append(make(rng.randrange(40)) + rng.choice(shared)[cut:] + make(rng.randrange(200)) + rng.choice(shared))
    return texts + [texts[3]] * 5 + [None, "", "a" * 700, "a" * 300, "ab" * 200, make(passage * 500), "naïve 世界" * 30, make(3)]


@pytest.mark.parametrize("length, crowd, index", [(100, 4096, 1 << 20), (100, 3, 500), (12, 20, 2000)])
def test_removal_equals_looking_at_every_string(spark, monkeypatch, length, crowd, index):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "INDEX_BYTES", index)
    texts = corpus(random.Random(length + crowd), "abcé ", 150)
    rows = [(7 * i % 1009, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, doc string").repartition(5)
    got = repeats.remove_repeats(table, length)
    assert got.columns == ["doc_id", "n_bytes", "removed", "kept"]
    found = sorted((r.doc_id, r.n_bytes, [tuple(x) for x in r.removed], bytes(r.kept)) for r in got.collect())
    assert found == brute(sorted(rows), length)


def test_repeated_and_null_ids(spark):
    text = "".join(random.Random(5).choices("abcdef", k=300))
    rows = [(1, text), (1, text), (None, text[:200]), (1, text[100:]), (0, None)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted(len(r.kept) for r in got)
    assert len(got) == 5 and sum(kept) <= 400 and [len(r.kept) for r in got if r.doc_id is None] == [200]
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_index_holds_runs_only():
    text = np.frombuffer((b"the same line again and again\n" * 200), np.uint8)
    index = repeats.RunIndex(text)
    assert len(index.place) < 80
    other, match = index.matches()
    for p in range(0, len(text), 97):
        a, b = text[p:], text[other[p]:]
        n = min(len(a), len(b))
        same = np.append(a[:n] == b[:n], False)
        assert match[p] == same.argmin() or match[p] == 0
