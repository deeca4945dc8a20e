"""Licence notices in documents: a paragraph classifier, confirmed against notice templates."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bytes import WordHasher, mix, slices
from tidemark.llm.folds import sample_ids

BUCKETS = 1 << 16
UNKNOWN = "unknown"
# Ordinary paragraphs that training uses at most, and the share of them that may pass for a notice.
MOST_ORDINARY = 4000
FALSE_ALARMS = 0.0005
# Share of a template's words that a predicted notice must have.
LEAST_COMMON = 0.6

# Usual wordings of licence notices, by family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License.", "SPDX-License-Identifier: Apache-2.0"],
    "mit": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction.", "SPDX-License-Identifier: MIT"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation.", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-2.1-only"],
    "bsd": ["Released under the 3-clause BSD License.", "Redistribution and use in source and binary forms, with or "
            "without modification, are permitted provided that the following conditions are met.",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "SPDX-License-Identifier: MPL-2.0"],
    "creative commons": ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY 4.0.",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "public domain": ["This work has been released into the public domain.", "Released under CC0 1.0 Universal."],
    "proprietary": ["Copyright 2020. All rights reserved.", "No part of this work may be reproduced without written permission."],
}


@dataclass
class NoticeModel:
    families: list[str]
    weights: np.ndarray  # a row per bucket, a column per family; ``unknown`` is the zero point
    bias: np.ndarray


def _paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the lines of all documents begin, and the document of each."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.unique(np.concatenate([offsets, breaks]))
    return starts, np.searchsorted(offsets, starts[:-1], "right") - 1


def _grams(hasher: WordHasher, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of single words and word pairs, and the paragraph of each. Pairs don't cross paragraphs."""
    words, bounds = hasher.words(data, starts)
    of = np.repeat(np.arange(len(starts) - 1), np.diff(bounds))
    pair = of[1:] == of[:-1]
    both = mix(words[:-1] + (words[1:] ^ np.uint64(0x5DEECE66D)))[pair]
    return ((np.concatenate([words, both]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([of, of[1:][pair]]))


def _scores(model: NoticeModel, buckets: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """Log odds of each family against ``unknown`` for each paragraph."""
    known = np.flatnonzero(model.weights[:, 0][buckets] != 0)
    size = np.sqrt(np.maximum(np.bincount(of, minlength=n), 1))
    sums = [np.bincount(of[known], model.weights[buckets[known], f], n) for f in range(len(model.families))]
    return np.stack(sums, axis=1) / size[:, None] + model.bias


def _runs(model: NoticeModel, hasher: WordHasher, data: np.ndarray, starts: np.ndarray,
          doc: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Runs of two and more adjacent lines: where they begin, their number of lines and their log odds.

    They end before an empty line, or once they have room for the longest template after their first line.
    """
    n = len(doc)
    words, bounds = hasher.words(data, starts)
    both = mix(words[:-1] + (words[1:] ^ np.uint64(0x5DEECE66D)))
    # Sums over all words, and over all pairs that end with a word, up to each place.
    single, pair = np.zeros((2, len(words) + 1, len(model.families)))
    for sums, grams, skip in ((single, words, 1), (pair, both, 2)):
        buckets = (grams % np.uint64(BUCKETS)).astype(np.int64)
        known = np.flatnonzero(model.weights[:, 0][buckets] != 0)
        sums[known + skip] = model.weights[buckets[known]]
        np.cumsum(sums, axis=0, out=sums)
    empty = np.diff(bounds) == 0
    stops = np.append(np.flatnonzero(empty | (np.diff(doc, prepend=-1) > 0)), n)
    ends = np.minimum(np.searchsorted(bounds, bounds[1:] + LONGEST_TEMPLATE), stops[np.searchsorted(stops, np.arange(n), "right")])
    first, lines = np.flatnonzero(~empty), 2
    while len(first := first[first + lines <= ends[first]]):
        a, b = bounds[first], bounds[first + lines]
        sums = single[b] - single[a] + pair[b] - pair[a + 1]
        yield first, lines, sums / np.sqrt(2 * (b - a) - 1)[:, None] + model.bias
        lines += 1


def train(ordinary: list[str], templates: dict[str, list[str]] = TEMPLATES,
          rounds: int = 300, rate: float = 3.0, shrink: float = 1e-4) -> NoticeModel:
    """Multinomial logistic regression of the templates against ordinary paragraphs.

    Afterwards the bias is lowered until at most ``FALSE_ALARMS`` of the ordinary ones score as a notice.
    """
    families = sorted(templates)
    texts = [(t, k) for k, f in enumerate(families) for t in templates[f]] + [(t, len(families)) for t in ordinary]
    label = np.asarray([k for _, k in texts])
    raw = [t.encode() for t, _ in texts]
    starts = np.cumsum([0, *map(len, raw)])
    buckets, of = _grams(WordHasher(), np.frombuffer(b"".join(raw), np.uint8), starts)
    columns = np.unique(buckets[label[of] < len(families)])
    at = np.searchsorted(columns, buckets)
    there = (at < len(columns)) & (columns[np.minimum(at, len(columns) - 1)] == buckets)
    x = np.zeros((len(texts), len(columns)), np.float32)
    np.add.at(x, (of[there], at[there]), 1)
    x /= np.sqrt(np.maximum(np.bincount(of, minlength=len(texts)), 1))[:, None]
    target = np.eye(len(families) + 1)[label]
    share = np.where(label < len(families), 0.5 / max((label < len(families)).sum(), 1), 0.5 / max(len(ordinary), 1))
    w, b = np.zeros((len(columns), len(families) + 1)), np.zeros(len(families) + 1)
    for _ in range(rounds):
        z = x @ w + b
        p = np.exp(z - z.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - target) * share[:, None]
        w -= rate * (x.T @ error + shrink * w)
        b -= rate * error.sum(axis=0)
    weights = np.zeros((BUCKETS, len(families)))
    weights[columns] = (w - w[:, -1:])[:, :-1]
    model = NoticeModel(families, weights, (b - b[-1])[:-1])
    if ordinary:
        odds = _scores(model, buckets, of, len(texts))[label == len(families)].max(axis=1)
        model.bias = model.bias - max(0.0, float(np.quantile(odds, 1 - FALSE_ALARMS)))
    return model


_WORDS = re.compile(r"[a-z0-9]+")
LONGEST_TEMPLATE = max(len(_WORDS.findall(t.lower())) for some in TEMPLATES.values() for t in some)


def closest_template(text: str, family: str) -> float:
    """The largest share of a template's words, of this family, that the text has."""
    words = set(_WORDS.findall(text.lower()))
    return max(len(words & t) / len(t) for t in (set(_WORDS.findall(t.lower())) for t in TEMPLATES[family]))


def _finder(shared, text_col: str) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, hasher = shared.value, WordHasher()
        for batch in batches:
            found = []
            for row, data, offsets in slices(batch.column(text_col)):
                starts, doc = _paragraphs(data, offsets)
                if not len(doc):
                    continue
                taken = np.zeros(len(doc), bool)

                def judge(k: int, lines: int, odds: np.ndarray) -> tuple | None:
                    family = model.families[int(odds.argmax())]
                    text = data[starts[k]:starts[k + lines]].tobytes().decode(errors="replace").strip()
                    common = closest_template(text, family)
                    if common < LEAST_COMMON:
                        return None
                    chance = np.exp(odds - np.logaddexp.reduce(np.append(odds, 0))).max()
                    first = int(np.searchsorted(doc, doc[k]))
                    return row + int(doc[k]), int(k) - first, family, float(chance), common, text

                odds = _scores(model, *_grams(hasher, data, starts), len(doc))
                for k in np.flatnonzero(odds.max(axis=1) > 0):
                    if notice := judge(k, 1, odds[k]):
                        found.append(notice)
                        taken[k] = True
                wrapped = []
                for first, lines, odds in _runs(model, hasher, data, starts, doc):
                    for i in np.flatnonzero(odds.max(axis=1) > 0):
                        k = int(first[i])
                        if not taken[k:k + lines].any() and (notice := judge(k, lines, odds[i])):
                            wrapped.append((-notice[4], lines, k, notice))
                for _, lines, k, notice in sorted(wrapped):  # the whole notice with the fewest lines around it
                    if not taken[k:k + lines].any():
                        found.append(notice)
                        taken[k:k + lines] = True
            rows, *rest = zip(*found) if found else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, rest, [
                    pa.int32(), pa.string(), pa.float64(), pa.float64(), pa.string()])],
                ["id", "paragraph", "family", "probability", "template_share", "notice"])
    return find


def ordinary_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[str]:
    """A bounded sample of lines without licence words, to teach what isn't a notice."""
    ids = sample_ids(docs.select(F.col(id_col).alias("id"), F.lit(1).alias("one")), "one", MOST_ORDINARY // 4)
    some = docs.select(F.col(id_col).alias("id"), text_col).join(F.broadcast(ids), "id")
    lines = some.select(F.explode(F.split(text_col, "\n")).alias("line")).where(
        (F.length("line") > 0) & ~F.col("line").rlike("(?i)licen[cs]e|copyright|permission|public domain|CC0"))
    return [r["line"] for r in lines.orderBy(F.xxhash64("line"), "line").limit(MOST_ORDINARY).collect()]


def find_notices(docs: DataFrame, model: NoticeModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every licence notice: the id, ``paragraph`` (number of its first line, from 0), ``family``,
    ``probability``, ``template_share`` and the ``notice`` itself. All lines of whole texts are judged, and
    runs of adjacent lines, as notices may be wrapped; null texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _finder(shared, "text"), f"id {dict(docs.dtypes)[id_col]}, paragraph int, family string, probability double, "
                                 "template_share double, notice string").withColumnRenamed("id", id_col)


def document_notices(spark, base: str) -> DataFrame:
    """The licence notices of all documents."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return find_notices(docs, train(ordinary_paragraphs(docs)))
