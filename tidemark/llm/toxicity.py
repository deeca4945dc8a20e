"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic documents teach the positive side. All other text counts as unlabelled: a
mixture that holds toxic text too, in the known share (the class prior). The risk of the negative
class is what unlabelled text costs less what the prior says toxic text contributes, and training
steps back whenever that estimate falls below zero, where it would only fit noise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.bytes import LOWER, mix, slices
from tidemark.llm.folds import held_out, sample_ids

# Documents that training uses at most: confirmed toxic ones, and unlabelled ones.
MOST_TOXIC = 4000
MOST_UNLABELLED = 12000
THRESHOLD = 0.3

# Features are byte sequences of these lengths; all that isn't a letter or beyond ASCII is a space.
LENGTHS = (5, 6)
BUCKETS = 1 << 20
FEATURES = 1024
# A feature must be in at least so many toxic documents, and in so many standard deviations more of
# them than the unlabelled ones suggest; among a million buckets, smaller differences arise by chance.
LEAST_SHARED = 5
LEAST_DEVIATIONS = 5
# A feature counts by its rate over so many bytes, since a long clean text may use a rude word once.
# Shorter texts count as so long.
PER_BYTES = 1000

_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass
class ToxicityModel:
    """``place`` maps a bucket to its feature, from 1; 0 is none."""

    place: np.ndarray
    weights: np.ndarray
    bias: float


def _buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: where a byte sequence begins and its bucket. None crosses documents."""
    text = np.full(len(data) + 2 * (len(offsets) - 1), 32, np.uint64)
    at = np.arange(len(data)) + 2 * np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) + 1
    text[at] = _LETTERS[data]  # a space before and after every document
    bounds = offsets + 2 * np.arange(len(offsets))
    for length in LENGTHS:
        n = len(text) - length + 1
        if n <= 0:
            continue
        packed = np.zeros(n, np.uint64)
        for k in range(length):
            packed = (packed << np.uint64(8)) | text[k:k + n]
        inside = np.ones(len(text), bool)
        for k in range(1, length):
            last = bounds[1:] - k
            inside[last[last >= bounds[:-1]]] = False
        start = np.flatnonzero(inside[:n])
        yield start, (mix(packed[start]) % np.uint64(BUCKETS)).astype(np.int64)


def _rates(data: np.ndarray, offsets: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (document, feature) pairs of a slice and how often each occurs; features count from 0."""
    bounds = offsets + 2 * np.arange(len(offsets))
    found = [np.zeros(0, np.int64)]
    for start, bucket in _buckets(data, offsets):
        feature = place[bucket]
        hit = np.flatnonzero(feature)
        doc = np.searchsorted(bounds, start[hit], "right") - 1
        found.append(doc * FEATURES + feature[hit] - 1)
    pairs, count = np.unique(np.concatenate(found), return_counts=True)
    doc, feature = np.divmod(pairs, FEATURES)
    return doc, feature, (count / np.maximum(np.diff(offsets)[doc] / PER_BYTES, 1)).astype(np.float32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and unlabelled documents of a partition have each bucket."""
    seen = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(int)
        for row, data, offsets in slices(batch.column("text")):
            every = np.concatenate([np.zeros(0, np.int64), *(
                (np.searchsorted(offsets + 2 * np.arange(len(offsets)), start, "right") - 1) * BUCKETS + bucket
                for start, bucket in _buckets(data, offsets))])
            doc, bucket = np.divmod(np.unique(every), BUCKETS)
            for side in (0, 1):
                seen[side] += np.bincount(bucket[toxic[row + doc] == side], minlength=BUCKETS)
    kept = np.flatnonzero(seen[1])
    yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(seen[1][kept]), pa.array(seen[0][kept])],
                                     ["bucket", "toxic", "other"])


def learn(toxic: np.ndarray, unlabelled: np.ndarray, prior: float,
          steps: int = 200, rate: float = 0.05, shrink: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model that minimise the non-negative risk (Adam steps); few examples shrink weights more."""
    w = np.zeros(toxic.shape[1] + 1)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x @ w[:-1].astype(np.float32) + w[-1], -30, 30)))
    pull = lambda x, g: np.append(g.astype(np.float32) @ x, g.sum()) / max(len(x), 1)
    for step in range(1, steps + 1):
        p, u = chance(toxic), chance(unlabelled)
        negative = -np.log1p(-u).mean() + prior * np.log1p(-p).mean()
        against = pull(unlabelled, u) - prior * pull(toxic, p)
        slope = prior * pull(toxic, p - 1) + against if negative >= 0 else -against
        slope[:-1] += shrink / max(len(toxic), 1) * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> ToxicityModel:
    """Learn from ``docs`` and the labels of some of them (1 toxic, 0 not).

    Uses about ``MOST_TOXIC`` toxic and ``MOST_UNLABELLED`` other documents at most, drawn by hash. The
    labels' share of toxic documents is the class prior; without a toxic one, all scores are near 0.
    """
    ignorant = ToxicityModel(np.zeros(BUCKETS, np.int32), np.zeros(0), -50.0)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")).where("toxic is not null")
    prior = known.agg(F.avg("toxic")).first()[0]
    if not prior:
        return ignorant
    prior = min(prior, 0.99)
    positives = sample_ids(known.where("toxic = 1"), "toxic", MOST_TOXIC)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    others = sample_ids(texts.select("id", F.lit(0).alias("toxic")), "toxic", MOST_UNLABELLED)
    chosen = positives.select("id", F.lit(1).alias("toxic")).union(others)
    sample = texts.join(F.broadcast(chosen), "id").select("text", "toxic")

    counts = sample.mapInArrow(_count, "bucket long, toxic long, other long").groupBy("bucket").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") >= LEAST_SHARED)
    n = {0: 0, 1: 0} | {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not n[1]:
        return ignorant
    share, usual = F.col("toxic") / n[1], (F.col("other") + 1) / (n[0] + 1)
    best = counts.where(share - usual > LEAST_DEVIATIONS * F.sqrt(usual / n[1])).orderBy(
        (share * F.log(share / usual)).desc(), "bucket").limit(FEATURES).collect()
    place = np.zeros(BUCKETS, np.int32)
    place[[r["bucket"] for r in best]] = np.arange(1, len(best) + 1)

    shared = docs.sparkSession.sparkContext.broadcast(place)
    rows = {1: np.zeros((n[1], len(best)), np.float32), 0: np.zeros((n[0], len(best)), np.float32)}
    at = {1: 0, 0: 0}
    for r in sample.mapInArrow(_features(shared), "toxic int, features binary, rates binary").toLocalIterator():
        rows[r["toxic"]][at[r["toxic"]], np.frombuffer(r["features"], np.int16)] = np.frombuffer(r["rates"], np.float32)
        at[r["toxic"]] += 1
    weights, bias = learn(rows[1][:at[1]], rows[0][:at[0]], prior)
    return ToxicityModel(place, weights, bias)


def _features(shared) -> Callable:
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, rates = [], []
            for _, data, offsets in slices(batch.column("text")):
                doc, feature, rate = _rates(data, offsets, shared.value)
                ends = np.searchsorted(doc, np.arange(1, len(offsets) - 1))
                features += [p.tobytes() for p in np.split(feature.astype(np.int16), ends)]
                rates += [p.tobytes() for p in np.split(rate, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").cast(pa.int32()), pa.array(features, pa.binary()), pa.array(rates, pa.binary())],
                ["toxic", "features", "rates"])
    return features


def _scorer(shared, text_col: str) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: ToxicityModel = shared.value
        for batch in batches:
            sums = [np.zeros(0)]
            for _, data, offsets in slices(batch.column(text_col)):
                doc, feature, rate = _rates(data, offsets, model.place)
                sums.append(np.bincount(doc, model.weights[feature] * rate, len(offsets) - 1))
            chance = 1 / (1 + np.exp(-np.clip(np.concatenate(sums) + model.bias, -50, 50)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, "score"])
    return score


def with_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic), replacing a column of that name.

    Whole texts are read. Null and empty texts get the score of a text without any feature.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_scorer(shared, text_col), StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return each row's id, ``score`` and ``predicted`` (1 from ``THRESHOLD``, else 0)."""
    return with_score(docs.select(id_col, text_col), model, text_col).select(
        id_col, "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_clean(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text isn't predicted to be toxic."""
    marked = docs.withColumnsRenamed({c: f"_{c}" for c in docs.columns})
    clean = with_score(marked, model, f"_{text_col}").where(F.col("score") < THRESHOLD)
    return clean.select([F.col(f"_{c}").alias(c) for c in docs.columns])


def fit_on_tables(spark, base: str) -> ToxicityModel:
    """The model learnt from the documents and labels that aren't held out."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic")
    return fit(docs.where(~held_out()), labels.where(~held_out()))


def document_toxicity(spark, base: str) -> DataFrame:
    """The toxicity of every document; a quarter of the ids is held out from learning."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return score_toxicity(docs, fit_on_tables(spark, base)).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
