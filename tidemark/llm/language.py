"""Language identification by prediction by partial matching over bytes.

Every language has the same tree of byte contexts, of up to ``DEPTH`` bytes, with its own
counts. A context codes a next byte it has seen by its share, or else escapes to the next
shorter context. The statistics are frozen after training, so each (context, byte) has one
code length per language, and a text belongs to the language that codes it shortest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidemark.llm.bytes import slices
from tidemark.llm.folds import held_out, sample_ids

DEPTH = 3
# Documents a language learns from, and how much of that text it uses in all.
DOCS_PER_LANGUAGE = 500
BYTES_PER_LANGUAGE = 4 << 20
# Contexts rarer than this in all training text aren't worth a node.
LEAST_SEEN = 50
UNDETERMINED = "und"


@dataclass
class ContextTrees:
    """``bits`` holds a row for each node and next symbol, with a column per language."""

    languages: list[str]
    symbols: np.ndarray
    children: np.ndarray
    bits: np.ndarray
    width: int

    def contexts(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each byte's symbol and the node of its longest known context within its document."""
        return _walk(self.symbols[text], offsets, self.children, self.width)

    def code_lengths(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each document of a slice."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        rows = np.flatnonzero(np.diff(offsets))
        if len(rows):
            symbol, node = self.contexts(text, offsets)
            total[rows] = np.add.reduceat(self.bits[node * self.width + symbol], offsets[rows], dtype=np.float64)
        return total


def _before(symbol: np.ndarray, offsets: np.ndarray, distance: int) -> np.ndarray:
    """The symbol ``distance`` places earlier, 0 if that lies before the document."""
    earlier = np.zeros_like(symbol)
    earlier[distance:] = symbol[:-distance]
    for k in range(distance):
        at = offsets[:-1] + k
        earlier[at[at < offsets[1:]]] = 0
    return earlier


def _walk(symbol: np.ndarray, offsets: np.ndarray, children: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    node = np.zeros(len(symbol), np.int32)
    going = np.ones(len(symbol), bool)
    for distance in range(1, DEPTH + 1):
        deeper = children[node * width + _before(symbol, offsets, distance)]
        going &= deeper > 0
        node = np.where(going, deeper, node)
    return symbol, node


def train(texts: dict[str, list[bytes]]) -> ContextTrees:
    """Build the trees from documents per language."""
    languages = sorted(texts)
    seen = np.unique(np.frombuffer(b"".join(b"".join(texts[x]) for x in languages), np.uint8))
    symbols = np.zeros(256, np.int32)  # 0 is any byte not seen, and the place before a text
    symbols[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 1
    corpora = []
    for language in languages:
        offsets = np.cumsum([0, *map(len, texts[language])])
        corpora.append((symbols[np.frombuffer(b"".join(texts[language]), np.uint8)], offsets))

    children, parents, level = np.zeros(width, np.int32), [0], 1
    for distance in range(1, DEPTH + 1):
        count = np.zeros(len(children), np.int64)
        for symbol, offsets in corpora:
            node = _walk(symbol, offsets, children, width)[1]
            if distance > 1:
                deep = node >= level
                count += np.bincount((node * width + _before(symbol, offsets, distance))[deep], minlength=len(children))
            else:
                count += np.bincount(_before(symbol, offsets, 1), minlength=len(children))
        new = np.flatnonzero(count >= LEAST_SEEN)
        level = len(parents)
        children[new] = np.arange(level, level + len(new))
        parents += (new // width).tolist()
        children = np.concatenate([children, np.zeros(len(new) * width, np.int32)])

    parents = np.asarray(parents)
    bits = np.empty((len(children), len(languages)), np.float32)
    for column, (symbol, offsets) in enumerate(corpora):
        node = _walk(symbol, offsets, children, width)[1]
        counts = np.bincount(node * width + symbol, minlength=len(children)).reshape(-1, width).astype(float)
        for child in range(len(parents) - 1, 0, -1):  # a context has seen what its longer ones have
            counts[parents[child]] += counts[child]
        chance = np.empty_like(counts)
        for at, seen_here in enumerate(counts):
            shorter = chance[parents[at]] if at else np.full(width, 1 / width)
            kinds, new = np.count_nonzero(seen_here), seen_here == 0
            if not kinds:
                chance[at] = shorter
            elif new.any():
                escape = kinds / (seen_here.sum() + kinds)
                chance[at] = np.where(new, escape * shorter / shorter[new].sum(), seen_here / (seen_here.sum() + kinds))
            else:
                chance[at] = seen_here / seen_here.sum()
        bits[:, column] = -np.log2(chance).ravel()
    return ContextTrees(languages, symbols, children, bits, width)


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ContextTrees:
    """Learn from about ``DOCS_PER_LANGUAGE`` documents of each language at most; null languages teach nothing.

    Whole texts are used, the shortest first, as long as they fit into ``BYTES_PER_LANGUAGE``; longer ones
    teach nothing. Without any text to learn from, all texts will be ``und``.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(F.coalesce(F.octet_length(text_col), F.lit(0)) <= BYTES_PER_LANGUAGE)
    chosen = sample_ids(known.where("lang is not null").select("id", "lang"), "lang", DOCS_PER_LANGUAGE)
    rows = known.select("id", "text").join(F.broadcast(chosen), "id").orderBy("lang", F.octet_length("text"), "id").toLocalIterator()
    texts: dict[str, list[bytes]] = {}
    room: dict[str, int] = {}
    for row in rows:
        text = (row["text"] or "").encode()
        if len(text) <= room.setdefault(row["lang"], BYTES_PER_LANGUAGE):
            room[row["lang"]] -= len(text)
            texts.setdefault(row["lang"], []).append(text)
    return train(texts or {UNDETERMINED: [b""]})


def _predictor(shared, text_col: str) -> Callable:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: ContextTrees = shared.value
        names = np.asarray(trees.languages, object)
        for batch in batches:
            lengths = np.concatenate([np.zeros((0, len(names))), *(
                trees.code_lengths(data, offsets) for _, data, offsets in slices(batch.column(text_col)))])
            best = lengths.argmin(axis=1) if len(lengths) else np.zeros(0, int)
            score = 1 / np.exp2(np.maximum(lengths.min(axis=1, keepdims=True) - lengths, -1000)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best], pa.string()), pa.array(score)],
                                             [*batch.schema.names, "lang_pred", "score"])
    return predict


def with_language(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the best language's likelihood.

    Columns of these names are replaced. Whole texts are coded. A null text, or one without any
    letter, is ``und`` with score 0. Ties go to the language that sorts first.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    kind = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) & (F.col("lang_pred") != UNDETERMINED)
    return docs.mapInArrow(_predictor(shared, text_col), kind).withColumns({
        "lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(letters, F.col("score")).otherwise(0.0)})


def relabel(docs: DataFrame, trees: ContextTrees, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows whose language can be told, with all their columns and the prediction in ``lang_col``."""
    marked = docs.withColumnsRenamed({c: f"_{c}" for c in docs.columns})
    told = with_language(marked, trees, f"_{text_col}").where(F.col("lang_pred") != UNDETERMINED)
    return told.select([F.col("lang_pred" if c == lang_col else f"_{c}").alias(c) for c in docs.columns])


def document_languages(spark, base: str) -> DataFrame:
    """The predicted language of every document; a quarter of the ids is held out from learning."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    trees = fit(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text"), trees).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
