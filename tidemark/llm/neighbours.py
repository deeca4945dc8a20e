"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample, then every vector is filed under one leaf. A query walks
the tree best bin first: a priority queue holds the branches not taken, nearest centre first, and
leaves are opened until a calibrated number of them has been searched. Distances are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

# Vectors that the tree is fitted on at most; and those of them that calibrate the search.
SAMPLE = 20_000
PROBES = 200
BRANCHES = 8
LEAF_SIZE = 100
# Share of true neighbours that the calibrated search finds in the sample.
RECALL = 0.97
# Candidates that a task holds before it narrows them to the nearest of each query.
HELD = 1 << 20


@dataclass
class Tree:
    """``children`` of inner node i are the rows of ``centres[i]``: a node's number, or -1 - leaf."""

    centres: list[np.ndarray]
    children: list[np.ndarray]
    leaves: int
    visits: int = 1

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the nearest centre at every node."""
        at = np.zeros(len(vectors), np.int64)
        while (inner := np.unique(at[at >= 0])).size:
            for node in inner:
                rows = np.flatnonzero(at == node)
                at[rows] = self.children[node][_distances(vectors[rows], self.centres[node]).argmin(axis=1)]
        return -1 - at

    def walk(self, vector: np.ndarray, visits: int) -> list[int]:
        """The first leaves of a best-bin-first search."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < visits:
            _, node = heapq.heappop(queue)
            while node >= 0:
                near = _distances(vector[None], self.centres[node])[0]
                best = int(near.argmin())
                for k, child in enumerate(self.children[node]):
                    if k != best:
                        heapq.heappush(queue, (float(near[k]), int(child)))
                node = int(self.children[node][best])
            found.append(-1 - node)
        return found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all pairs, for choosing branches."""
    return np.maximum((a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1), 0)


def _split(vectors: np.ndarray, rng: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Lloyd's k-means; returns centres that have members, and each vector's centre."""
    centres = vectors[rng.choice(len(vectors), min(BRANCHES, len(vectors)), replace=False)]
    for _ in range(rounds):
        of = _distances(vectors, centres).argmin(axis=1)
        used = np.unique(of)
        centres = np.stack([vectors[of == c].mean(axis=0) for c in used])
    return centres, _distances(vectors, centres).argmin(axis=1)


def fit_tree(vectors: np.ndarray, k: int = 10, seed: int = 7) -> Tree:
    """Build the tree from sample vectors and calibrate how many leaves a search has to open."""
    rng = np.random.default_rng(seed)
    tree = Tree([], [], 0)
    waiting = [(np.arange(len(vectors)), None)]
    while waiting:
        rows, place = waiting.pop()
        centres, of = _split(vectors[rows], rng) if len(rows) > LEAF_SIZE or place is None else (None, None)
        if place is not None and (centres is None or len(np.unique(of)) < 2):
            tree.children[place[0]][place[1]] = -1 - tree.leaves
            tree.leaves += 1
            continue
        node = len(tree.centres)
        if place is not None:
            tree.children[place[0]][place[1]] = node
        tree.centres.append(centres)
        tree.children.append(np.zeros(len(centres), np.int64))
        waiting += [(rows[of == c], (node, c)) for c in range(len(centres))]

    leaf = tree.file(vectors)
    probes = vectors[rng.choice(len(vectors), min(PROBES, len(vectors)), replace=False)]
    order = np.asarray([tree.walk(p, tree.leaves) for p in probes])
    opened = np.argsort(order, axis=1)  # when each probe's search opens each leaf
    truth = np.argsort(_distances(probes, vectors), axis=1)[:, 1:k + 1]
    needed = np.take_along_axis(opened, leaf[truth], axis=1) + 1 if truth.size else np.ones((1, 1))
    tree.visits = int(np.quantile(needed, RECALL, method="higher"))
    return tree


def _filer(shared) -> Callable:
    """Packs a batch's vectors into one block for each leaf."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column("vector"))
            leaf = shared.value.file(vectors)
            ids = batch.column("id").to_numpy()
            rows = [np.flatnonzero(leaf == x) for x in np.unique(leaf)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([leaf[r[0]] for r in rows]), pa.array([ids[r].tobytes() for r in rows], pa.binary()),
                 pa.array([vectors[r].tobytes() for r in rows], pa.binary())], ["leaf", "ids", "vectors"])
    return file


def _walker(shared) -> Callable:
    """Packs a batch's queries into one block for each leaf that they visit."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            tree, vectors, ids = shared.value, _matrix(batch.column("vector")), batch.column("id").to_numpy()
            visits = [tree.walk(v, tree.visits) for v in vectors]
            row = np.repeat(np.arange(len(ids)), [len(v) for v in visits])
            leaf = np.concatenate(visits)
            rows = {x: row[leaf == x] for x in np.unique(leaf)}
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(rows)), pa.array([ids[r].tobytes() for r in rows.values()], pa.binary()),
                 pa.array([vectors[r].tobytes() for r in rows.values()], pa.binary())],
                ["leaf", "query_ids", "queries"])
    return walk


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _best(k: int, query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> list[np.ndarray]:
    """The ``k`` nearest candidates of each query, each once; ties go to the smaller id."""
    order = np.lexsort((ids, scores, query_ids))
    found = [x[order] for x in (query_ids, ids, scores)]
    new = np.ones(len(order), bool)
    new[1:] = np.any([x[1:] != x[:-1] for x in found], axis=0)
    found = [x[new] for x in found]
    near = np.arange(len(found[0])) - np.searchsorted(found[0], found[0]) < k
    return [x[near] for x in found]


def _nearest(k: int, size: int) -> Callable:
    """Compares queries with the vectors of their leaves and keeps each query's nearest in this task."""
    def compare(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
        vectors, queries = (np.frombuffer(row[c]).reshape(-1, size) for c in ("vectors", "queries"))
        order = np.argsort(ids)  # so that a stable sort leaves ties in order of id
        ids, vectors = ids[order], vectors[order]
        at_once = max(1, (1 << 20) // vectors.size)
        for first in range(0, len(queries), at_once):
            some = query_ids[first:first + at_once]
            score = np.sqrt(((queries[first:first + at_once, None] - vectors) ** 2).sum(axis=2))
            score[some[:, None] == ids] = np.inf
            top = np.argsort(score, axis=1, kind="stable")[:, :k]
            score = np.take_along_axis(score, top, axis=1)
            real = np.isfinite(score)
            yield np.broadcast_to(some[:, None], top.shape)[real], ids[top][real], score[real]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["query_id", "vec_id", "score"]
        held: list[tuple] = []
        n = 0
        for batch in batches:
            for row in batch.to_pylist():
                for found in compare(row):
                    held.append(found)
                    n += len(found[0])
                    if n > HELD:
                        held = [_best(k, *map(np.concatenate, zip(*held)))]
                        n = len(held[0][0])
                        if 2 * n > HELD:  # so many queries that their nearest fill the room
                            yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], names)
                            held, n = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _best(k, *map(np.concatenate, zip(*held)))], names)
    return nearest


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each query by Euclidean distance, but for the query's own id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance in double precision.
    Ties go to the smaller id. Vectors that are null, zero or of another length than most of the sample,
    and those with null or non-finite components, take no part; nor do null ids. Of equal vectors, the
    ``k + 1`` smallest ids are searched, as no other can be among the nearest.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        value = F.col(vector_col).cast("array<double>")
        sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
        return df.select(F.col(id_col).cast("long").alias("id"), value.alias("vector")).where(
            F.col("id").isNotNull() & F.forall("vector", sound) & F.exists("vector", lambda x: x != 0))

    every = usable(vectors)
    sample = every.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not sample:
        return empty
    lengths = [len(r["vector"]) for r in sample]
    size = max(set(lengths), key=lambda n: (lengths.count(n), n))
    tree = fit_tree(np.asarray([r["vector"] for r in sample if len(r["vector"]) == size]), k)
    shared = spark.sparkContext.broadcast(tree)

    same = Window.partitionBy("vector").orderBy("id")
    distinct = every.where(F.size("vector") == size).withColumn("copy", F.dense_rank().over(same)).where(
        F.col("copy") <= k + 1).select("id", "vector").distinct()
    blocks = materialize(distinct.mapInArrow(
        _filer(shared), "leaf long, ids binary, vectors binary"), "vector-blocks")
    asked = usable(queries).where(F.size("vector") == size).mapInArrow(
        _walker(shared), "leaf long, query_ids binary, queries binary")
    found = blocks.join(asked, "leaf").mapInArrow(_nearest(k, size), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
