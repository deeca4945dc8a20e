"""Corpus operators on small tables that the tests build; all texts and pages are made up."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (fingerprints, idsets, language, licences, mixing, near_copies, neighbours, pages, pieces,
                          toxicity, urls)

DOC = "doc_id long, text string, lang string, score string"


def words(rng, n, pool=400):
    return " ".join(f"w{rng.randrange(pool)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts, near and exact copies, then a null, empty, blank, one-word and very long text."""
    rng = random.Random(1)
    texts = [words(rng, 60) for _ in range(40)]
    for k in range(10):
        copy = texts[k].split()
        copy[rng.randrange(60)] = "changed"
        texts += [" ".join(copy), texts[k]]
    texts += [None, "", " \n\t", "word", "WORD", words(rng, 30_000), "naïve 世界 🎉"]
    return spark.createDataFrame([(i, t, "en", "clash") for i, t in enumerate(texts)], DOC)


def shingles(text, n):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} if len(found) >= n else {tuple(found)} - {()}


def brute_groups(texts, n):
    sets = {i: shingles(t, n) for i, t in texts.items()}
    group = {i: i for i in texts}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("n", [2, 5])
def test_near_copies_equal_all_pairs(docs, n):
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, n).collect()}
    assert got == brute_groups(texts, n)


def test_copies_are_found_in_a_template_crowd(spark):
    """Documents on one template are just too different to link; each has one copy among them."""
    template, texts = [f"t{k}" for k in range(180)], {}
    for i in range(600):
        own = [f"p{i // 2}x{k}" for k in range(10)] + [f"d{i}x{k}" for k in range(15)]
        texts[i] = " ".join(template + own)
    table = spark.createDataFrame([(i * 7919 % 600, t) for i, t in texts.items()], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in table.collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(table).collect()}
    want = brute_groups(texts, 5)
    assert len({g for _, g in want.values()}) == 300
    assert got == want


def test_keep_one_leaves_one_row_of_each_group(docs):
    kept = near_copies.keep_one(docs.union(docs.limit(5)), 2)
    want = {i for i, (_, g) in brute_groups({r.doc_id: r.text for r in docs.collect()}, 2).items() if i == g}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(want)
    assert kept.columns == docs.columns
    assert near_copies.keep_one(docs.limit(0)).count() == 0


def test_id_sets_match_plain_joins(spark):
    rows, ids = spark.range(1000).union(spark.sql("select null")), spark.range(0, 1000, 7)
    assert idsets.rows_with(rows, ids, "id").count() == 143
    assert idsets.rows_without(rows, ids, "id").count() == 858


def test_fingerprints_of_edited_texts(docs):
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = {r.doc_id: r.text for r in rows.collect()}
    nexts = {r.doc_id: r.next_text for r in fingerprints.with_next(rows, "doc_id", ["text"]).collect()}
    order = sorted(texts, reverse=True)
    assert nexts == {i: texts[j] for i, j in zip(order, order[1:] + order[:1])}
    prints = {r.doc_id: r.f for r in rows.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")).collect()}
    same = lambda a, b: sum(a[k:k + 4] == b[k:k + 4] for k in range(0, 256, 4)) / 64
    assert all(len(p) == 256 for p in prints.values())
    assert prints[0] == prints[41] and prints[45] != prints[0]
    assert same(prints[0], prints[40]) > 0.5 > 0.1 > same(prints[0], prints[1])


def test_fingerprint_follows_order_and_repeats(spark):
    halves = words(random.Random(2), 50), words(random.Random(3), 50)
    texts = [" ".join(halves), " ".join(halves[::-1]), " ".join([halves[0]] * 2), halves[0]]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(fingerprints.fingerprint(F.col("t"))).collect()
    assert len({r[0] for r in rows}) == 4


@pytest.mark.parametrize("first, gap", [(0x4E00, ""), (0x0E01, ""), (0x61, ""), (0x61, "\n")])
def test_fingerprints_of_texts_without_spaces(spark, first, gap):
    rng = random.Random(9)
    one, other = (gap.join(chr(first + rng.randrange(26)) for _ in range(600)) for _ in range(2))
    texts = [one, one[:len(one) * 2 // 3] + other[:len(one) // 3], other]
    table = spark.createDataFrame([tuple(texts)], "a string, b string, c string")
    a, b, c = (fingerprints.fingerprint(F.col(x)) for x in "abc")
    edited, unlike = table.select(fingerprints.likeness(a, b), fingerprints.likeness(a, c)).first()
    # Half of all k-mers are common, so about a quarter of the entries, which take two each, should be.
    assert edited > 0.12 > 0.04 > unlike


def test_neighbours_are_exact_and_find_most(spark):
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.normal(size=(600, 8)), np.tile(rng.normal(size=8), (30, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (1000, [0.0] * 8), (1100, [float("nan")] * 8), (1200, [None] * 8), (1300, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0 or vec_id = 615")).collect()
    hits = total = 0
    for q in [*range(0, 601, 100), 615]:
        score = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        score[q] = np.inf
        best = np.lexsort((np.arange(len(score)), score))[:10]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], score[[r.vec_id for r in mine]], rtol=1e-12, atol=0)
        hits, total = hits + len(set(best) & {r.vec_id for r in mine}), total + 10
        if q == 615:
            assert [r.vec_id for r in mine] == list(range(600, 610))
    assert hits / total >= 0.9
    assert {r.query_id for r in got} == {*range(0, 601, 100), 615}
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_pieces_equal_the_reference_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    data = open(path, "rb").read()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = pieces.decode(pieces.encode(docs, data).withColumnRenamed("text", "was"), data).collect()
    assert all(r.pieces == (None if r.was is None else library.encode(r.was)) for r in rows)
    assert all(r.text == r.was for r in rows)


def test_unigram_pieces_follow_scores():
    made = pieces.PieceModel([("<unk>", 0.0, pieces.UNKNOWN), ("▁", -3.0, 1), ("a", -2.0, 1), ("b", -2.0, 1),
                              ("▁ab", -1.0, 1), ("ab", -9.0, 1)], squeeze_spaces=True)
    import pyarrow as pa
    assert pieces.PieceEncoder(made).encode(pa.array(["ab  ba", "", None])).to_pylist() == [[4, 1, 3, 2], [], []]


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    stems = {"aa": "ka lo mi ter san", "bb": "zür ße kno apf ei", "cc": "xyl qua ión ñe rro"}
    make = lambda x: " ".join("".join(rng.choices(stems[x].split(), k=3)) for _ in range(12))
    rows = [(i, make(x), x, None) for i, x in enumerate(list(stems) * 60)]
    table = spark.createDataFrame(rows, DOC)
    trees = language.fit(table.where("doc_id < 120"))
    odd = spark.createDataFrame([(900, None, None, "s"), (901, "", None, "s"), (902, "12 - 34", None, "s")], DOC)
    got = {r.doc_id: r for r in language.with_language(table.where("doc_id >= 120").union(odd), trees).collect()}
    assert all(got[i].lang_pred == rows[i][2] and 0.5 < got[i].score <= 1 for i in range(120, 180))
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert language.relabel(odd, trees).count() == 0


def test_models_without_anything_to_learn_from(spark, docs):
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        model = toxicity.fit(docs, known)
        assert toxicity.score_toxicity(docs, model).where("predicted = 0 and score < 0.01").count() == docs.count()
    trees = language.fit(docs.limit(0))
    assert {(r.lang_pred, r.score) for r in language.with_language(docs.drop("score"), trees).collect()} == {("und", 0.0)}
    assert language.with_language(docs.limit(0), trees).count() == 0


def test_a_long_text_leaves_room_for_others(spark, monkeypatch):
    monkeypatch.setattr(language, "BYTES_PER_LANGUAGE", 4000)
    rows = [(0, "zzz " * 900, "aa", ""), (1, "yy " * 2000, "aa", ""), *((i, "kalo mito " * 9, "aa", "") for i in range(2, 20)),
            *((i, "zurs apfe " * 9, "bb", "") for i in range(20, 40))]
    trees = language.fit(spark.createDataFrame(rows, DOC))
    asked = spark.createDataFrame([(1, "kalo mito kalo", None, ""), (2, "zurs apfe", None, "")], DOC)
    assert [r.lang_pred for r in language.with_language(asked, trees).orderBy("doc_id").collect()] == ["aa", "bb"]


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(6)
    make = lambda bad: " ".join([words(rng, 40), *(["grobnik", "vilecur"] if bad else []), words(rng, 40)])
    rows = [(i, make(i % 5 == 0), "en", None) for i in range(600)]
    table = spark.createDataFrame(rows, DOC)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit(table.where("doc_id < 400"), labels)
    odd = spark.createDataFrame([(900, None, None, None), (901, "", None, None)], DOC)
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(table.union(odd), model).collect()}
    wrong = sum(got[i] != (i % 5 == 0) for i in range(400, 600))
    assert wrong <= 4 and got[900] == got[901] == 0
    assert toxicity.keep_clean(table, model).columns == table.columns


def test_mix_meets_targets():
    totals = np.array([[900.0, 50], [300, 250]])
    weights = mixing.rake(totals, [np.array([0.5, 0.5]), np.array([0.7, 0.3])], keep=0.4)
    assert np.allclose(weights.sum(axis=1), 0.5, atol=1e-6) and np.allclose(weights.sum(axis=0), [0.7, 0.3], atol=1e-6)
    assert (weights * 0.4 * totals.sum() <= totals + 1e-6).all()


def test_mix_of_odd_rows(docs):
    assert mixing.sample(docs.withColumn("source", F.lit(None).cast("string"))).columns[-1] == "source"
    assert mixing.sample(docs.limit(0).withColumn("source", F.lit("a"))).count() == 0


def test_mix_samples_unlisted_languages_and_leaves_columns_alone(spark):
    rows = [(i, f"word{i} b c", "it" if i % 9 else None, "src0" if i % 5 else "x", f"t{i}", -i) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string, tokens int")
    got = mixing.sample(table).collect()
    assert 150 < len(got) < 500 and {r.lang for r in got} == {"it", None}
    assert all(tuple(r) == rows[r.doc_id] for r in got)


def test_scarce_sources_meet_their_target(spark):
    rows = [(i, "en", "src0" if i % 8 == 0 else "x", "prose", 10) for i in range(8000)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, source string, topic string, tokens long")
    assert abs(mixing.fit_mix(table).shares["source"]["src0"] - 0.2) < 1e-6


def test_url_rules_and_model(spark):
    table = [(1, "https://M.Example.NET/en/1?x=/de/", "m.example.net", "/en/1", "example.net/en/", "allow"),
             (2, "http://a.net/x#y", "a.net", "/x", "net/", "block"), (3, "http://a.net", "a.net", "", None, "allow"),
             (4, "http://b.example.com/de/", "b.example.com", "/de/", "example.com/de/", "block"),
             (5, "http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
             (6, None, "", "", None, "allow"), (7, "no address", "", "", None, "allow"),
             (8, "http://casino-bonus.test/slots", "casino-bonus.test", "/slots", None, "block")]
    rows = spark.createDataFrame([t[:2] for t in table], "page_id long, url string")
    got = urls.judge_urls(rows, urls.train(spark)).orderBy("page_id").collect()
    assert [(r.page_id, r.url, r.host, r.path, r.rule, r.verdict) for r in got] == table


@pytest.mark.parametrize("html, text", [
    ("<body><nav>menu</nav><article><header><h1>A &amp; B</h1></header><p>one <b>two</b>\n three<br>four<p>five"
     "<div class='comments'><p>nice</div><script>if (a<b) '</p>'</script></article><footer>f</footer>",
     "A & B\n\none two three four\n\nfive"),
    ("<main><p>x</p><form><input>send</form><div class=\"cookie-notice\">ok</div><ul><li>1<li>2</ul></main>", "x\n\n1\n\n2"),
    ("<div class='site has-sidebar'><article class='post comment-open'><p>x</p><div class='sidebar-left'>y</div></article>"
     "</div>", "x"),
    ("<div class=sidebar-right><article class=related><p>the long story</p></article></div><div class=comments><article>"
     "nice</article></div>", "the long story"),
    ("<div class='content no-sidebar'><p>x</p></div>", "x"),
    ("<article><p title=it's>hello</p><p>I don't know</p><a href='x>y' title = \"a'b>\">link</a><p it's>end</p></article>",
     "hello\n\nI don't know\n\nlink\n\nend"),
    ("plain", "plain"), ("", ""), ("<p>a<!-- b --></p>c", "a\n\nc"), ("<div class=ad>x</div>y &lt;p&gt;", "y <p>")])
def test_page_blocks(html, text):
    assert "\n\n".join(pages.page_blocks(html)[0]) == text


def test_site_template_goes_and_copies_stay(spark):
    made = [(i, "http://h.test/", f"<div><p>story {i}</p></div><div><p>our shop</p></div>") for i in range(6)]
    made += [(10 + i, "http://c.test/", "<div><p>the same story</p></div>") for i in range(8)] + [(30, None, None)]
    made += [(40 + i, "http://a.test/", f"<main><article><p>news {i}</p><div><p>about us</p></div></article></main>") for i in range(6)]
    made += [(50 + i, "http://b.test/", f"<p>{i}</p><article><div><p>the same news</p></div></article>") for i in range(8)]
    got = {r.page_id: r.text for r in pages.extract_text(
        spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"story {i}" for i in range(6)}, **{10 + i: "the same story" for i in range(8)}, 30: "",
                   **{40 + i: f"news {i}" for i in range(6)}, **{50 + i: "the same news" for i in range(8)}}


def test_licence_notices(spark):
    plain = words(random.Random(8), 12)
    rows = [(1, f"{plain}\nLicensed under the Apache License, Version 2.0.\n{plain}"), (2, plain), (3, None), (4, ""),
            (5, "Released under the MIT License.")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = licences.find_notices(table, licences.train([words(random.Random(k), 12) for k in range(300)])).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in got} == {(1, 1, "apache"), (5, 0, "mit")}


def test_wrapped_licence_notices(spark):
    notices = {"mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell""", "gpl": """
This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""", "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""}
    plain = [words(random.Random(k), 12) for k in range(300)]
    table = spark.createDataFrame([(f, "\n".join([*plain[:3], "", t.strip(), "", *plain[3:6]])) for f, t in notices.items()],
                                  "doc_id string, text string")
    got = licences.find_notices(table, licences.train(plain)).collect()
    assert sorted((r.doc_id, r.family, r.paragraph) for r in got) == [("bsd", "bsd", 4), ("gpl", "gpl", 4), ("mit", "mit", 4)]
    assert all(r.template_share == 1 and "\n" in r.notice for r in got)
