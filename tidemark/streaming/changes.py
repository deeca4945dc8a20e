"""Streaming change capture, routing and dimension snapshots."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators import changes as C
from tidemark.streaming.store import BucketStore, SeenPositions
from tidemark.streaming.topics import for_each_batch, is_complete, list_dirs, publish_batch, read_batches, write_batch


# The columns of the fact and dimension topics.
ROUTED_TOPIC = ["seq", "sink_type", "sink_table", "table_name", "type", "data", "source_ts", "captured_at"]


def capture_changes_stream(raw: DataFrame, out: str, checkpoint: str):
    """Start continuous capture: each change goes to the change topic once.

    Of the records of one ``seq`` in a batch, the one is taken that the batch job takes; in later batches
    they are replays, which are recognised by ``seq`` whenever they come.
    """
    seen = SeenPositions(raw.sparkSession, f"{checkpoint}/seen", "seq")

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes = C.normalize_changes(batch).persist()
        write_batch(seen.unseen(changes, batch_id), out, batch_id)
        seen.remember(changes, batch_id)
        changes.unpersist()
    return for_each_batch(raw, sink, checkpoint, "capture_changes")


def rules_stream(rule_changes: DataFrame, out: str, checkpoint: str):
    """Keep the rule change log as a table that routing batches re-read."""
    return for_each_batch(rule_changes, lambda b, i: write_batch(b, out, i), checkpoint, "rule_log")


def wait_for_rules(spark: SparkSession, rule_log: str, wait_s: float, poll_s: float = 5.0) -> None:
    """Block until the rule log holds a committed batch; raise after ``wait_s`` seconds.

    Raising fails the micro-batch before anything is written, so after a restart the
    same changes are routed again once the rules are there.
    """
    deadline = time.monotonic() + wait_s
    while not any(d.startswith("batch=") and is_complete(spark, f"{rule_log}/{d}") for d in list_dirs(spark, rule_log)):
        if time.monotonic() >= deadline:
            raise RuntimeError(f"no rule snapshot under {rule_log}; changes are not routed without rules")
        time.sleep(poll_s)


def route_database_stream(spark: SparkSession, changes: DataFrame, rule_log: str, rule_schema: StructType,
                          out: str, checkpoint: str, rules_wait_s: float = 300.0,
                          json_topics: str | None = None):
    """Start routing over an envelope stream.

    No change is routed before the rule snapshot is loaded: each micro-batch waits for a
    committed rule batch. Every micro-batch re-reads the rule log, so rule changes apply
    to changes whose source time is at or after theirs, without a restart. Facts go to
    ``out/facts``, dimension rows to ``out/dims``, the rest to ``out/unrouted``. Under ``json_topics``,
    each fact is also published as JSON to the topic that its rule names.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        wait_for_rules(spark, rule_log, rules_wait_s)
        rules = read_batches(spark, rule_log, rule_schema)
        # Only what is written is kept in memory, not the images and parsed values.
        routed = C.route_changes(batch, rules).select(*ROUTED_TOPIC, "routed", "reason").persist()
        ok = routed.filter("routed")
        facts = ok.filter(F.col("sink_type") == C.FACT_SINK)
        publish_batch(facts, json_topics, batch_id, routed=True)
        write_batch(facts.select(*ROUTED_TOPIC), f"{out}/facts", batch_id)
        write_batch(ok.filter(F.col("sink_type") == C.DIMENSION_SINK).select(*ROUTED_TOPIC), f"{out}/dims", batch_id)
        write_batch(routed.filter(~F.col("routed")).select("seq", "table_name", "type", "reason"),
                    f"{out}/unrouted", batch_id)
        routed.unpersist()
    return for_each_batch(changes, sink, checkpoint, "route_database")


def publish_missed(missed: DataFrame, out: str, name: str, json_topics: str | None = None) -> None:
    """Hand the changes that a later rule would have routed to the running jobs, once per ``name``.

    They join the fact and dimension topics under ``out`` (see :func:`route_database_stream`). The dimension
    job keeps the value of the greatest seq, so they fill gaps without overwriting later changes. With missing
    columns, only dimension rows are handed over: the fact itself is in its topic already.
    """
    missed = missed.persist()
    facts = missed.where((F.col("sink_type") == C.FACT_SINK) & (F.col("reason") != "missing_columns"))
    dims = missed.where(F.col("sink_type") == C.DIMENSION_SINK)
    publish_batch(facts, json_topics, name, routed=True)
    write_batch(facts.select(*ROUTED_TOPIC), f"{out}/facts", name)
    write_batch(dims.select(*ROUTED_TOPIC), f"{out}/dims", name)
    missed.unpersist()


SNAPSHOT_SCHEMA = "sink_table string, id string, column_name string, value string, seq long"


def _newest_cells(cells: DataFrame) -> DataFrame:
    return (cells.groupBy("sink_table", "id", "column_name").agg(F.max_by(F.struct("value", "seq"), "seq").alias("_c"))
            .select("sink_table", "id", "column_name", "_c.value", "_c.seq"))


def dimension_store(spark: SparkSession, root: str) -> BucketStore:
    """The cells of all dimension tables, in buckets by table and row."""
    return BucketStore(spark, f"{root}/cells", SNAPSHOT_SCHEMA, ["sink_table", "id"], _newest_cells)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The dimension cells as of the last complete batch."""
    return dimension_store(spark, root).read()


def ensure_dimensions(spark: SparkSession, schemas: DataFrame, root: str) -> None:
    """Create missing dimension tables from their rules; existing ones are never altered."""
    path = f"{root}/tables"
    cols = ["sink_table", "column_name", "position", "is_key", "sink_extend"]
    if list_dirs(spark, path):
        existing = spark.read.parquet(path).select("sink_table").distinct()
        schemas = schemas.join(existing, "sink_table", "left_anti")
    if not schemas.isEmpty():
        schemas.select(*cols).write.mode("append").partitionBy("sink_table").parquet(path)


def dimension_upsert_stream(spark: SparkSession, dims: DataFrame, schemas: Callable[[], DataFrame], root: str, checkpoint: str):
    """Start upserting routed dimension rows into the tables under ``root``.

    The greatest seq of each cell wins. A batch writes only to the buckets of the rows that it changes.
    ``schemas`` is called for every batch, so tables of rules that appear later are created without a restart.
    """
    store = dimension_store(spark, root)

    def sink(batch: DataFrame, batch_id: int) -> None:
        routed = batch.withColumn("data_map", F.try_parse_json("data").try_cast("map<string,variant>"))
        current = schemas()
        ensure_dimensions(spark, current, root)
        store.add(C.dimension_cells(routed, current), batch_id)
    return for_each_batch(dims, sink, checkpoint, "dimension_upsert")
