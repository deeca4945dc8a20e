"""Streaming log cleaning, unique visits and bounces.

Read offsets, devices that claimed to be new, visits and entries that wait for their next page are
remembered as tables beside the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark import BUSINESS_TZ
from tidemark.functions.time import local_date
from tidemark.operators import logs as L
from tidemark.sources.sinks import archive_logs
from tidemark.streaming.store import BucketStore, SeenPositions
from tidemark.streaming.topics import for_each_batch, is_complete, publish_batch, read_batches, write_batch


def clean_logs_stream(raw: DataFrame, out: str, checkpoint: str, json_topics: str | None = None):
    """Start continuous log cleaning over a raw log stream ``(log_offset, received_at, line)``.

    Copies of an offset are dropped whenever they come, and no first-time row is, however late. The new
    flag is repaired by arrival: per device, the first claim to arrive keeps "1", for good. Each micro-batch
    fans out to ``dirty``, ``start``, ``page`` and ``display`` topics under ``out``, and as JSON under ``json_topics``. Returns the running query.
    """
    spark = raw.sparkSession
    seen = SeenPositions(spark, f"{checkpoint}/seen", "log_offset")
    claimed = BucketStore(spark, f"{checkpoint}/claimed", "mid string", ["mid"], lambda rows: rows.distinct())

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = L.parse_logs(seen.unseen(batch.dropDuplicates(["log_offset"]), batch_id)).persist()
        claims = parsed.filter(F.col("is_clean") & (F.col("is_new_raw") == "1")).groupBy("mid").agg(
            F.min("log_offset").alias("log_offset"))
        first = claims.join(claimed.read(batch_id, claims), "mid", "left_anti").persist()
        kept = first.select("log_offset", F.lit(True).alias("_first"))
        flag = F.when((F.col("is_new_raw") == "1") & F.col("_first").isNull(), "0").otherwise(F.col("is_new_raw"))
        clean = (parsed.filter("is_clean").drop("line", "is_clean").join(kept, "log_offset", "left")
                 .withColumn("is_new", flag).drop("_first").persist())
        pages = L.page_logs(clean, with_page_only=False)
        outputs = {"dirty": L.dirty_messages(parsed), "start": L.start_logs(clean).drop("displays"),
                   "page": pages.drop("displays"), "display": L.explode_displays(pages)}
        for name, rows in outputs.items():
            publish_batch(rows, json_topics and f"{json_topics}/{name}", batch_id)
            write_batch(rows, f"{out}/{name}", batch_id)
        claimed.add(first, batch_id)
        seen.remember(batch, batch_id)
        for table in (clean, first, parsed):
            table.unpersist()

    return for_each_batch(raw, sink, checkpoint, "clean_logs")


def clean_logs_result(spark: SparkSession, out: str, schemas: dict[str, StructType]) -> DataFrame:
    """The clean-logs table assembled from the four topics a stream wrote."""
    dirty = read_batches(spark, f"{out}/dirty", schemas["dirty"])
    start = read_batches(spark, f"{out}/start", schemas["start"])
    page = read_batches(spark, f"{out}/page", schemas["page"])
    shown = read_batches(spark, f"{out}/display", schemas["display"])
    none = {t: F.lit(None).cast(t) for t in ["int", "string", "timestamp"]}
    cols = ["kind", "log_offset", "position", "mid", "ts", "is_new", "page_id", "line"]
    return (dirty.select(F.lit("dirty").alias("kind"), "log_offset", none["int"].alias("position"),
                         none["string"].alias("mid"), none["timestamp"].alias("ts"), none["string"].alias("is_new"),
                         none["string"].alias("page_id"), "line")
            .unionByName(start.select(F.lit("start").alias("kind"), "log_offset", none["int"].alias("position"),
                                      "mid", "ts", "is_new", none["string"].alias("page_id"),
                                      none["string"].alias("line")))
            .unionByName(page.select(F.lit("page").alias("kind"), "log_offset", none["int"].alias("position"),
                                     "mid", "ts", "is_new", "page_id", none["string"].alias("line")))
            .unionByName(shown.select(F.lit("display").alias("kind"), "log_offset", "position",
                                      none["string"].alias("mid"), none["timestamp"].alias("ts"),
                                      none["string"].alias("is_new"), "page_id", none["string"].alias("line")))
            .select(*cols))


def archive_stream(raw: DataFrame, archive: str, topic: str, checkpoint: str, tz: str = BUSINESS_TZ):
    """Start keeping raw lines as text files by arrival day, and forward each line, as it came, to the raw topic."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        if not is_complete(batch.sparkSession, f"{archive}/batch={batch_id}"):
            days = batch.select(local_date(F.col("received_at"), tz).alias("dt"), "line")
            archive_logs(days, f"{archive}/batch={batch_id}", mode="overwrite")
        write_batch(batch, topic, batch_id)
    return for_each_batch(raw, sink, checkpoint, "archive_logs")


VISIT_COLUMNS = ["mid", "visit_date", "log_offset", "ts", "uid", "ar", "ch", "vc", "is_new"]


def daily_unique_visits_stream(pages: DataFrame, out: str, checkpoint: str, tz: str = BUSINESS_TZ):
    """Start the unique-visit stream over a page topic stream.

    Emits, per (device, business day), the first entry page to arrive, however late it is.
    """
    seen = BucketStore(pages.sparkSession, f"{checkpoint}/visited", "mid string, visit_date date", ["mid"],
                       lambda rows: rows.distinct())

    def sink(batch: DataFrame, batch_id: int) -> None:
        entries = batch.filter(F.col("has_page") & F.col("is_entry")).withColumn("visit_date", local_date(F.col("ts"), tz))
        rest = VISIT_COLUMNS[2:]
        first = entries.groupBy("mid", "visit_date").agg(F.min(F.struct(*rest)).alias("_v")).select("mid", "visit_date", "_v.*")
        new = first.join(seen.read(batch_id, first), ["mid", "visit_date"], "left_anti").persist()
        write_batch(new.select(*VISIT_COLUMNS), out, batch_id)
        seen.add(new, batch_id)
        new.unpersist()
    return for_each_batch(pages, sink, checkpoint, "daily_unique_visits")


BOUNCE_PAGE = "log_offset long, mid string, ts timestamp, is_entry boolean, ch string, vc string, ar string, is_new string"
BOUNCE_COLUMNS = ["log_offset", "mid", "ts", "ch", "vc", "ar", "is_new", "reason"]


def bounce_detail_stream(pages: DataFrame, out: str, checkpoint: str, within_ms: int = 10_000,
                         delay: str = "1 second"):
    """Start bounce detection over a page topic stream.

    A device's last page waits if it is an entry. The next page decides it (a gap of
    ``within_ms`` or more, or another entry, is a bounce); when none comes, it is a timeout
    bounce once the watermark (``delay`` behind the newest page) passes entry + ``within_ms``.
    A late page takes its place by time among the pages it comes with and the waiting one.
    """
    spark = pages.sparkSession
    waiting, clock = f"{checkpoint}/waiting", f"{checkpoint}/clock"
    columns = [c.split()[0] for c in BOUNCE_PAGE.split(", ")]
    # Dropping copies under a watermark makes Spark run one more batch, an empty one, when pages stop coming.
    fresh = (pages.filter("has_page").select(*columns).withWatermark("ts", delay)
             .dropDuplicatesWithinWatermark(["log_offset"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        known, newest = spark.createDataFrame([], BOUNCE_PAGE), 0
        if batch_id:
            known = spark.read.schema(BOUNCE_PAGE).parquet(f"{waiting}/batch={batch_id - 1}")
            newest = spark.read.parquet(f"{clock}/batch={batch_id - 1}").first()["newest"]
        watermark = F.timestamp_millis(F.lit(newest)) - F.expr(f"interval {delay}")
        deadline = F.col("ts") + F.expr(f"interval {within_ms} milliseconds")
        last = F.col("next_ts").isNull()
        timeout = F.when(last, F.coalesce(deadline < watermark, F.lit(True))).otherwise(F.col("next_ts") >= deadline)
        reason = F.when(timeout, "timeout").when(F.col("next_is_entry"), "entry")
        entries = L.next_page(known.unionByName(batch)).filter("is_entry").withColumn("reason", reason).persist()
        write_batch(entries.filter("reason is not null").select(*BOUNCE_COLUMNS), out, batch_id)
        write_batch(entries.filter(last & F.col("reason").isNull()).select(*columns), waiting, batch_id)
        write_batch(batch.agg(F.greatest(F.lit(newest), F.unix_millis(F.max("ts"))).alias("newest")), clock, batch_id)
        entries.unpersist()
        batch.unpersist()
    return for_each_batch(fresh, sink, checkpoint, "bounce_detail")
