"""Near-duplicate documents: a forest of sorted MinHash signatures, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.bytes import WordHasher, mix, shingle_sets
from tidemark.llm.components import connected_components
from tidemark.llm.idsets import rows_with, rows_without
from tidemark.session import materialize

HASHES = 128
# Signature values that two documents must share, in one order, to count as neighbours.
DEPTH = 4
TREES = HASHES // DEPTH
# Each document is paired with so many successors in every sorted order.
SUCCESSORS = 2

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature of a non-empty set of 64-bit hashes, 16 bits a value."""
    low = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 2048):
        low = np.minimum(low, (shingles[i:i + 2048, None] * _FACTORS + _SHIFTS).min(axis=0))
    return mix(low).astype(np.uint16)


def _sketcher(words: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sizes, contents, signatures = [], [], []
            for _, found in shingle_sets(batch.column(1), words, hasher):
                sizes.append(len(found))
                contents.append(np.asarray([found.sum(), mix(found).sum()], np.uint64).tobytes())
                signatures.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                 pa.array(signatures, pa.binary())], ["id", "n_shingles", "content", "signature"])
    return sketch


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's place in every sorted order: a hash of its first values, then the next ones."""
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(n, TREES, DEPTH)
        packed = np.ascontiguousarray(values[..., ::-1]).view(np.uint64)[..., 0]
        region = mix(mix(packed) + np.arange(TREES, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column(0).to_numpy(), TREES)), pa.array(region.ravel().view(np.int64)),
             pa.array(np.roll(packed, -1, axis=1).ravel().view(np.int64))], ["node", "region", "rest"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted places: documents with company in their region, its size and their successors."""
    kept = [np.zeros(0, np.int64)] * 2
    done = 0  # rows at the front of ``kept`` that an earlier batch has reported

    def report(node: np.ndarray, region: np.ndarray, upto: int, start: int) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(region, prepend=region[:1] - 1 if len(region) else region))
        size = np.repeat(np.diff(np.append(edges, len(region))), np.diff(np.append(edges, len(region))))
        after = []
        for k in range(1, SUCCESSORS + 1):
            follows = np.zeros(len(node), np.int64)
            follows[:-k] = node[k:]
            same = np.zeros(len(node), bool)
            same[:-k] = region[k:] == region[:-k]
            after.append((follows, same))
        take = np.flatnonzero((size > 1) & (np.arange(len(node)) >= start) & (np.arange(len(node)) < upto))
        return pa.RecordBatch.from_arrays(
            [pa.array(node[take]), pa.array(region[take]), pa.array(size[take].astype(np.int64)),
             *(pa.array(f[take], mask=~s[take]) for f, s in after)],
            ["node", "region", "size", *(f"next{k}" for k in range(1, SUCCESSORS + 1))])

    for batch in batches:
        node, region = (np.concatenate([k, batch.column(c).to_numpy()]) for k, c in zip(kept, ("node", "region")))
        upto = max(done, len(node) - SUCCESSORS)
        yield report(node, region, upto, done)
        cut = max(0, upto - SUCCESSORS)
        kept, done = [node[cut:], region[cut:]], upto - cut
    yield report(*kept, len(kept[0]), done)


def _confirmer(words: int, percent: int) -> Callable:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = WordHasher(), WordHasher()
        for batch in batches:
            linked = np.zeros(len(batch), bool)
            pairs = zip(shingle_sets(batch.column("text_a"), words, left),
                        shingle_sets(batch.column("text_b"), words, right))
            for (i, x), (_, y) in pairs:
                common = len(x) + len(y) - len(np.union1d(x, y))
                linked[i] = 100 * common >= percent * (len(x) + len(y) - common)
            yield batch.select(["a", "b"]).filter(pa.array(linked))
    return confirm


def _links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.

    Pairs whose signatures agree far less than that (by 4.5 standard deviations) are dropped first.
    """
    p = percent / 100
    least = int(HASHES * (p - 4.5 * (p * (1 - p) / HASHES) ** 0.5))

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, HASHES)
                    for c in ("sig_a", "sig_b"))
            yield batch.select(["a", "b"]).filter(pa.array((x == y).sum(axis=1) >= least))

    likely = (pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
              .join(nodes.select(F.col("node").alias("a"), F.col("signature").alias("sig_a")), "a")
              .join(nodes.select(F.col("node").alias("b"), F.col("signature").alias("sig_b")), "b")
              .select("a", "b", "sig_a", "sig_b").mapInArrow(agree, "a long, b long"))
    likely = materialize(likely, "likely-pairs")
    involved = materialize(likely.select("a").union(likely.select("b")).distinct().toDF("id"), "likely-ids")
    texts = materialize(rows_with(texts, involved, "id"), "likely-texts")
    return (likely.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(_confirmer(words, percent), "a long, b long"))


def _shingler(words: int) -> Callable:
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for row, found in shingle_sets(batch.column("text"), words, hasher):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), batch.column("doc")[row].as_py())),
                     pa.array(np.full(len(found), len(found))), pa.array(found.view(np.int64))], ["doc", "size", "shingle"])
    return spread


def _crowded(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, with their labels, of regions that successors don't cover and that several groups share."""
    placed = members.select("node", "region").join(labels.select("node", "label"), "node")
    mixed = placed.groupBy("region").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high")) \
        .where((F.col("n") > SUCCESSORS + 1) & (F.col("low") < F.col("high"))).select("region")
    return placed.join(mixed, "region").select("node", "label").distinct()


def _sharing_rare(crowd: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """All pairs of ``crowd`` from different groups that can be similar enough, by an exact prefix filter.

    Shingles are put in one order, rarest first. Two similar sets must then meet in their first few
    shingles, where a common template has no part, and their sizes and the shingles left after the
    first common one must allow the overlap.
    """
    texts = rows_with(docs, crowd.select(F.col("node").alias("id")), "id").withColumn("doc", F.xxhash64("id", "text"))
    texts = materialize(texts.dropDuplicates(["doc"]), "crowd-texts")
    shingles = texts.select("doc", "text").mapInArrow(_shingler(words), "doc long, size long, shingle long")
    held = shingles.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    own = Window.partitionBy("doc")
    # Shingles that no other document holds come first of all, so they only move the places of the rest.
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("held", "shingle"))
    first = shingles.join(held, "shingle").withColumn("place", place).where(
        f"place <= size - ceil({percent} * size / 100) + 1")
    first = materialize(first.join(texts.select("doc", F.col("id").alias("node")), "doc").join(crowd, "node").select(
        "shingle", "node", "label", "size", "place"), "rare-shingles")
    several = first.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    first = first.join(several.select("shingle"), "shingle", "left_semi")
    a, b = first.alias("a"), first.where(f"place <= size - ceil({2 * percent} * size / {100 + percent}) + 1").alias("b")
    return a.join(b, F.expr(f"""a.shingle = b.shingle and a.label <> b.label
        and (a.size > b.size or a.size = b.size and a.node > b.node) and {percent} * a.size <= 100 * b.size
        and {100 + percent} * (1 + least(a.size - a.place, b.size - b.place)) >= {percent} * (a.size + b.size)""")).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id
    reachable over links) and ``kept`` (true for that document).

    Documents with equal sets count once from the start. The others are sorted by their
    signature in ``TREES`` orders. In each order a document's neighbours are those that share
    its first ``DEPTH`` values; where a region is crowded, the sort puts the ones with the
    longest common prefix next to it, which is the forest's adaptive depth. Three kinds of
    candidates are confirmed on the full sets: first each document with the most central
    document of its regions, which links large groups without comparing all their pairs, then
    successors in every order that are not connected yet. In crowded regions, such as those of
    many documents on one template, others can stand between two copies; there, all pairs
    that share rare shingles follow.

    A null or wordless text has an empty set and links with nothing. Rows that share an id
    count as one document. A row with a null id takes no part: its component is null and it is
    kept. Columns beyond id and text are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(docs.mapInArrow(
        _sketcher(words), "id long, n_shingles long, content binary, signature binary"), "sketches")
    nodes = materialize(sketches.where("n_shingles > 0 and id is not null").groupBy("content").agg(
        F.min("id").alias("node"), F.min("signature").alias("signature")), "shingle-sets")
    places = nodes.select("node", "signature").mapInArrow(_plant, "node long, region long, rest long")
    successors = [f"next{k}" for k in range(1, SUCCESSORS + 1)]
    members = materialize(
        places.repartitionByRange("region", "rest", "node").sortWithinPartitions("region", "rest", "node")
        .mapInArrow(_neighbours, "node long, region long, size long, " + ", ".join(f"{s} long" for s in successors)),
        "forest")

    central = members.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = members.select("node", "region").join(central, "node").groupBy("region").agg(
        F.max(F.struct("weight", (-F.col("node")).alias("hub"))).alias("top")).select("region", (-F.col("top.hub")).alias("b"))
    spokes = members.select("region", F.col("node").alias("a")).join(hubs, "region").select("a", "b")
    groups = materialize(connected_components(_links(spokes, nodes, docs, words, percent)), "hub-groups")

    def group_of(pairs: DataFrame, end: str) -> DataFrame:
        return pairs.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}")), end, "left") \
            .withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))

    beside = members.select(F.col("node").alias("a"), F.explode(F.array(*successors)).alias("b")).where("b is not null")
    apart = group_of(group_of(beside.distinct(), "a"), "b").where("group_a <> group_b").select("a", "b")
    bridges = group_of(group_of(_links(apart, nodes, docs, words, percent), "a"), "b")
    joined = connected_components(bridges.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))

    labels = nodes.join(groups, "node", "left").select("content", "node", F.coalesce("component", "node").alias("first"))
    labels = materialize(labels.join(joined.withColumnRenamed("node", "first"), "first", "left").select(
        "content", "node", F.coalesce("component", "first").alias("label")), "labels")
    crowd = materialize(_crowded(members, labels), "crowd")
    if not crowd.isEmpty():
        late = _links(_sharing_rare(crowd, docs, words, percent), nodes, docs, words, percent)
        for end in ("a", "b"):
            late = late.join(crowd.select(F.col("node").alias(end), F.col("label").alias(f"label_{end}")), end)
        merged = connected_components(late.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
        labels = materialize(labels.join(merged.withColumnRenamed("node", "label"), "label", "left").select(
            "content", F.coalesce("component", "label").alias("label")), "labels")
    component = F.when(F.col("n_shingles") > 0, F.col("label")).otherwise(F.col("id"))
    labelled = sketches.select("id", "n_shingles", "content").join(labels.select("content", "label"), "content", "left")
    return labelled.select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near copies, with all its columns; rows with a null id all stay."""
    groups = materialize(near_copies(docs, words, percent, id_col, text_col), "copy-groups")
    copies = groups.where(~F.col("kept")).select(F.col(id_col).alias("id")).distinct()
    rest = rows_without(docs, materialize(copies, "copies"), id_col)
    again = materialize(groups.where("kept").groupBy(F.col(id_col).alias("id")).count().where(
        "count > 1 and id is not null").select("id"), "repeated-ids")
    if again.isEmpty():
        return rest
    return rows_without(rest, again, id_col).unionByName(rows_with(rest, again, id_col).dropDuplicates([id_col]))


def near_copy_groups(spark, base: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_copies(spark.read.parquet(f"{base}/documents.parquet"), words=2)
