"""Ranked search compared with a plain reading of its formula; all texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from tidemark.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, most):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total = sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items.items():
        found = []
        for i, c in counts:
            norm = 50 + 50 * sum(c.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[w] + 1)))
                        * (1_000_000_000 * c[w] // (1000 * c[w] + 20 * norm)) for w in set(terms(text)) if c[w])
            if score > 0 and i is not None:
                found.append((-score, i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(found)[:most])]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    make = lambda n: " ".join(f"{rng.choice('aéW世')}{int(rng.paretovariate(0.6)) % 300}" for _ in range(n))
    rows = [(i, make(rng.randrange(1, 80))) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(20)] + [(3, "twice a1"), (None, "a1 a1"), (500, None), (501, ""),
                                                          (502, " -- \n"), (503, make(20_000)), (504, "A1,a1;É1 naïve_Ünder")]
    return rows


@pytest.mark.parametrize("cells, block", [(1 << 22, 200_000), (20_000, 50)])
def test_search_equals_brute_force(spark, docs, monkeypatch, cells, block):
    monkeypatch.setattr(lexical, "CELLS", cells)
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block)
    items = {1: docs[7][1], 2: "a1 A1 é2", 3: None, 4: "nowhere", 5: " ".join(t for _, t in docs[20:30]), 6: "naïve"}
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int")
    asked = spark.createDataFrame([*items.items(), (None, "a1"), (2, "é2")], "item_id long, text string")
    got = lexical.search(table.repartition(3), asked, most=12)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == brute(docs, items, 12)


def test_search_of_empty_tables(spark, docs):
    table = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(1, "a1")], "item_id long, text string")
    assert lexical.search(table.limit(0), items).count() == 0
    assert lexical.search(table, items.limit(0)).count() == 0
