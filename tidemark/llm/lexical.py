"""Ranked lexical search: the documents that share the rarest words with each item, exactly.

Documents are grouped by the mask of an item's terms that they hold. A mask has a highest possible
score, so masks are evaluated from the highest down, and the search ends once no mask left can reach
the item's list.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.bytes import WordHasher, slices
from tidemark.session import materialize

# Distinct terms of the items that are searched together, about; more items take several passes.
BLOCK_TERMS = 200_000
# Cells (documents times terms) that a task looks at together.
CELLS = 1 << 22
# Scores are whole numbers: a term counts up to so much in a document, times its weight.
SCALE = 1_000_000_000

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; other bytes separate them.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def _terms(column: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, term hashes, where each row's terms begin and end)``."""
    for row, data, offsets in slices(column):
        yield row, *hasher.words(_PLAIN[data], offsets)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for row, hashes, bounds in _terms(batch.column("text"), hasher):
            of = np.repeat(np.arange(row, row + len(bounds) - 1), np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(of)), pa.array(hashes.view(np.int64))], ["item", "term"])


def _counter(vocabulary) -> Callable:
    """Each document's length in terms, and how often it holds the terms of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, known = WordHasher(), vocabulary.value
        for batch in batches:
            for row, hashes, bounds in _terms(batch.column("text"), hasher):
                docs = len(bounds) - 1
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                doc = np.repeat(np.arange(docs), np.diff(bounds))
                cells, times = np.unique(doc[hit] * len(known) + at[hit], return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(docs + 1) * len(known)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32)))
                         for x in (cells % len(known), times)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, docs), pa.array(np.diff(bounds).astype(np.int64)), *lists],
                    ["id", "length", "terms", "times"])
    return count


def _same_mask(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group the columns of a boolean table: one column of each group, and every column's group."""
    bits = np.packbits(held, axis=0)
    words = np.zeros((held.shape[1], -(-len(bits) // 8) * 8), np.uint8)
    words[:, :len(bits)] = bits.T
    words = words.view(np.uint64)
    first, group = np.unique(words[:, 0], return_index=True, return_inverse=True)[1:]
    for word in words.T[1:]:
        part = np.unique(word, return_inverse=True)[1]
        first, group = np.unique(group * (part.max() + 1) + part, return_index=True, return_inverse=True)[1:]
    return first, group


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:most]
    return scores[order], ids[order]


def _ranker(shared, most: int) -> Callable:
    """Keeps each item's best documents of a task."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights, n_docs, n_terms = shared.value
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in items}
        at_once = max(1, CELLS // len(weights))
        for whole in batches:
            for first in range(0, len(whole), at_once):
                batch = whole.slice(first, at_once)
                ids, length = (batch.column(c).to_numpy() for c in ("id", "length"))
                term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                doc = np.repeat(np.arange(len(ids)), batch.column("terms").value_lengths().to_numpy())
                norm = 50 + 50 * length * n_docs // n_terms
                part = weights[term] * (SCALE * times // (1000 * times + 20 * norm[doc]))
                parts = np.zeros((len(weights), len(ids)), np.int64)
                parts[term, doc] = part
                held = np.zeros(parts.shape, bool)
                held[term, doc] = True
                top = parts.max(axis=1)
                for item, own in items.items():
                    masks, group = _same_mask(held[own])
                    limit = (held[np.ix_(own, masks)] * top[own][:, None]).sum(axis=0)[group]
                    order = np.argsort(-limit, kind="stable")
                    done, step = 0, most
                    while done < len(order):
                        scores = best[item][0]
                        least = scores[-1] if len(scores) == most else 1
                        if limit[order[done]] < least:
                            break
                        some = order[done:done + step]
                        found = parts[np.ix_(own, some)].sum(axis=0)
                        real = found > 0
                        best[item] = _best(np.append(scores, found[real]), np.append(best[item][1], ids[some][real]), most)
                        done, step = done + step, 2 * step
        for item, (scores, ids) in best.items():
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), item)), pa.array(ids), pa.array(scores)], ["item", "id", "score"])
    return rank


def search(docs: DataFrame, items: DataFrame, most: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``most`` documents with the highest scores for each item.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, under the names of the id columns.
    Only documents that share a term with the item are listed; equal scores are ranked by id. A score
    adds up, over the item's distinct terms, the term's rarity times a share that grows with its count
    in the document and shrinks with the document's length.

    A null text has no terms. A document without terms counts in no statistic. Rows that share a
    document id are documents of their own; those with a null id count in the statistics, but aren't
    listed. Items that share an id are searched as one text, and those with a null id are left out.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    wanted = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    wanted = materialize(wanted.where("item is not null").mapInArrow(_item_terms, "item long, term long").distinct(),
                         "item-terms")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = -(-wanted.count() // BLOCK_TERMS)
    found = spark.createDataFrame([], "item long, id long, score long")
    for block in range(blocks):
        some = wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toPandas()
        if len(some):
            found = found.union(_search_block(docs, some["item"].to_numpy(), some["term"].to_numpy(), most))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _search_block(docs: DataFrame, item: np.ndarray, term: np.ndarray, most: int) -> DataFrame:
    spark = docs.sparkSession
    known, place = np.unique(term.view(np.uint64), return_inverse=True)
    vocabulary = spark.sparkContext.broadcast(known)
    counts = materialize(docs.mapInArrow(
        _counter(vocabulary), "id long, length long, terms array<int>, times array<int>").where("length > 0"), "term-counts")
    n_docs, n_terms = counts.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(1))).first()
    held = np.zeros(len(known), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    weights = np.asarray([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()])
    shared = spark.sparkContext.broadcast(({int(i): place[item == i] for i in np.unique(item)}, weights, n_docs, n_terms))
    return counts.where("id is not null").mapInArrow(_ranker(shared, most), "item long, id long, score long")


def benchmark_matches(spark, base: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
