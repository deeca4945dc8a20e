"""From raw documents to piece ids for training: clean, de-duplicate, mix and encode a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language, mixing, near_copies, pieces, toxicity
from tidemark.llm.folds import held_out
from tidemark.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Remove documents that the toxicity model predicts to be toxic."""
    return toxicity.keep_clean(docs, toxicity.fit_on_tables(spark, base))


def label_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Set ``lang`` to the predicted language and remove documents without any."""
    known = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    return language.relabel(docs, language.fit(known.where(~held_out())))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_copies.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares."""
    return mixing.sample(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add the piece ids of every text."""
    return pieces.encode(docs, pieces.default_model(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", label_language),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``; each reads what the last one wrote."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
