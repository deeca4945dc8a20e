"""Directory-backed topics and idempotent per-batch sinks."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.sources import sinks

# Session setting: how often running streams look for new rows, such as "10 seconds". Without it, a
# stream processes what is there and stops.
INTERVAL = "tidemark.stream.interval"


def read_topic(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet topic directory as a stream; files are taken in arrival order."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (any Hadoop file system); empty when absent."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_batch(df: DataFrame, root: str, batch_id: int | str, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to ``<root>/batch=<id>`` exactly once.

    A batch whose folder already committed is skipped, so replaying a batch after a
    restart writes nothing twice; an uncommitted folder left by a failed attempt of the
    same batch is replaced.
    """
    target = f"{root}/batch={batch_id}"
    if is_complete(df.sparkSession, target):
        return
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)


def publish_batch(df: DataFrame, topic: str | None, batch_id: int | str, routed: bool = False) -> None:
    """Publish one micro-batch as JSON lines under ``<topic>/batch=<id>``, exactly once; without a topic, do nothing.

    ``routed`` rows carry their JSON text in ``data`` and go to the topic that their ``sink_table`` names, a
    ``topic=<name>`` folder of the batch.
    """
    if topic is None or is_complete(df.sparkSession, f"{topic}/batch={batch_id}"):
        return
    write = sinks.write_routed if routed else sinks.write_topic
    write(df, f"{topic}/batch={batch_id}", mode="overwrite")


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batches written by :func:`write_batch` under ``root`` (empty when none)."""
    return (spark.read.schema(schema).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(root))


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start ``stream`` with ``fn(batch_df, batch_id)`` as its sink.

    It runs until stopped if the session sets ``INTERVAL``, and else until all available rows are processed.
    """
    interval = stream.sparkSession.conf.get(INTERVAL, None)
    w = (stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
         .foreachBatch(fn).trigger(**({"processingTime": interval} if interval else {"availableNow": True})))
    if name:
        w = w.queryName(name)
    return w.start()


def run_available(query: StreamingQuery) -> None:
    """Wait until the query has processed everything available, then stop it."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def topic_table(spark: SparkSession, path: str, schema: StructType | str, name: str, time_expr: str,
                delay: str = "1 second", time_col: str = "rt") -> DataFrame:
    """Declare a JSON-lines topic as a SQL table with a computed event time and watermark.

    Each line is parsed with ``schema``; ``time_expr`` (SQL over its columns) becomes
    ``time_col``, watermarked ``delay`` behind the newest value. The stream is registered
    as temporary view ``name`` for ``spark.sql``.
    """
    from pyspark.sql import functions as F
    rows = (spark.readStream.text(path).select(F.from_json("value", schema).alias("_r")).select("_r.*")
            .withColumn(time_col, F.expr(time_expr)).withWatermark(time_col, delay))
    rows.createOrReplaceTempView(name)
    return rows


@contextmanager
def state_partitions(spark: SparkSession, partitions: int, file_bytes: int | None = None):
    """Start streaming queries inside this block with ``partitions`` shuffle/state partitions.

    A query copies the session configuration when it starts and keeps its state
    partition count for life (it is recorded in the checkpoint), so the setting only
    needs to hold while ``start()`` runs; the session's own value is restored after.
    With ``file_bytes``, no task reads more than that from files, however many a batch
    takes: well compressed topics are many times as large in memory.
    """
    settings = {"spark.sql.shuffle.partitions": partitions}
    if file_bytes:
        settings |= {"spark.sql.files.maxPartitionBytes": file_bytes, "spark.sql.files.openCostInBytes": file_bytes // 16}
    old = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
