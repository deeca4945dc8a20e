"""Log-cleaning jobs over the raw app log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import BUSINESS_TZ
from tidemark.functions.time import local_date
from tidemark.operators import logs as L
from tidemark.session import materialize
from tidemark.sources.tables import read_table


def parsed_logs(spark: SparkSession, base: str) -> DataFrame:
    return L.parse_logs(L.unique_messages(read_table(spark, base, "app_log")))


def stored_logs(spark: SparkSession, base: str) -> DataFrame:
    """Parsed messages, written once for jobs that read them several times; only dirty ones keep their line."""
    parsed = parsed_logs(spark, base)
    return materialize(parsed.withColumn("line", F.when(~F.col("is_clean"), F.col("line"))), "parsed_logs")


def repaired_logs(spark: SparkSession, base: str, mode: str = "first_event") -> DataFrame:
    """Clean messages with the repaired ``is_new``."""
    return L.repair_is_new(L.clean_messages(parsed_logs(spark, base)), mode=mode)


def dirty_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw messages that are not usable log records, verbatim."""
    return L.dirty_messages(parsed_logs(spark, base))


def _repair_view(spark: SparkSession, base: str, mode: str) -> DataFrame:
    return (repaired_logs(spark, base, mode)
            .select("log_offset", "mid", "ts", "is_new_raw", "is_new"))


def repair_is_new(spark: SparkSession, base: str) -> DataFrame:
    """Each device claims 'new' once: its first claim in (ts, offset) order."""
    return _repair_view(spark, base, "first_event")


def repair_is_new_first_day(spark: SparkSession, base: str) -> DataFrame:
    """A device is new all through its first day, if its first message said so."""
    return _repair_view(spark, base, "first_day")


def start_logs(spark: SparkSession, base: str) -> DataFrame:
    return (L.start_logs(repaired_logs(spark, base))
            .select("log_offset", "mid", "uid", "ts", "is_new", *L.START_FIELDS))


PAGE_COLUMNS = ["log_offset", "mid", "uid", "ar", "ch", "vc", "is_new", "ts", "page_id",
                "last_page_id", "item", "item_type", "during_time", "is_entry"]


def pages(spark: SparkSession, base: str) -> DataFrame:
    """Page logs with a page object, all columns kept for later operators."""
    return L.page_logs(L.repair_is_new(L.clean_messages(stored_logs(spark, base))))


def page_logs(spark: SparkSession, base: str) -> DataFrame:
    return L.page_logs(repaired_logs(spark, base)).select(*PAGE_COLUMNS)


def displays(spark: SparkSession, base: str) -> DataFrame:
    """Display elements of every page log, with the message's ts."""
    return L.explode_displays(L.page_logs(repaired_logs(spark, base), with_page_only=False))


def display_logs(spark: SparkSession, base: str) -> DataFrame:
    return displays(spark, base).drop("ts")


def clean_logs_from(parsed: DataFrame, repaired: DataFrame | None = None) -> DataFrame:
    """All outputs of log cleaning as one tagged table (kind: dirty, start, page, display).

    One pass over the messages: each message yields its own row (dirty, start or page)
    followed by one row per display when it is a page log. ``repaired`` may pass clean
    messages whose ``is_new`` is already repaired; by default the repair runs here.
    """
    cols = ["kind", "log_offset", "position", "mid", "ts", "is_new", "page_id", "line"]
    if repaired is None:
        msgs = L.repair_is_new(parsed.filter("is_clean")).unionByName(
            parsed.filter(~F.col("is_clean")).withColumn("is_new", F.lit(None).cast("string")))
    else:
        msgs = repaired.withColumn("is_clean", F.lit(True)).withColumn("line", F.lit(None).cast("string")).unionByName(
            parsed.filter(~F.col("is_clean")).withColumn("is_new", F.lit(None).cast("string")),
            allowMissingColumns=True)
    clean, start = F.col("is_clean"), F.col("is_start")
    kind = F.when(~clean, "dirty").when(start, "start").otherwise("page")
    own = F.struct(kind.alias("kind"), F.lit(None).cast("int").alias("position"),
                   F.when(clean, F.col("mid")).alias("mid"), F.when(clean, F.col("ts")).alias("ts"),
                   F.when(clean, F.col("is_new")).alias("is_new"),
                   F.when(clean & ~start, F.col("page_id")).alias("page_id"),
                   F.when(~clean, F.col("line")).alias("line"))
    listed = clean & ~start & F.col("displays").isNotNull()
    shown = F.transform(F.when(listed, F.col("displays")).otherwise(F.array()), lambda d, i: F.struct(
        F.lit("display").alias("kind"), (i + 1).cast("int").alias("position"), F.lit(None).cast("string").alias("mid"),
        F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("string").alias("is_new"),
        F.col("page_id").alias("page_id"), F.lit(None).cast("string").alias("line")))
    rows = msgs.select("log_offset", F.explode(F.concat(F.array(own), shown)).alias("_o"))
    return rows.select("_o.kind", "log_offset", "_o.position", "_o.mid", "_o.ts", "_o.is_new", "_o.page_id",
                       "_o.line").select(*cols)


def clean_logs(spark: SparkSession, base: str) -> DataFrame:
    """Whole cleaning job: dirty, start, page and display outputs in one table."""
    return clean_logs_from(stored_logs(spark, base))


def entry_pages(spark: SparkSession, base: str) -> DataFrame:
    return L.entry_pages(pages(spark, base)).select("log_offset", "mid", "ts", "page_id", "ch", "is_new")


def daily_unique_visits(spark: SparkSession, base: str) -> DataFrame:
    """First entry per device and business day."""
    return L.unique_visits(L.entry_pages(pages(spark, base)))


def bounce_facts(spark: SparkSession, base: str, within: str = "10 seconds") -> DataFrame:
    return L.bounces(pages(spark, base), within)


def bounce_detail(spark: SparkSession, base: str, within: str = "10 seconds") -> DataFrame:
    return bounce_facts(spark, base, within).select("log_offset", "mid", "ts", "ch", "is_new", "reason")


# Reference SQL (DuckDB dialect) for the archive: one row per message with its arrival day
# at UTC+08:00.
ARCHIVE_SQL = """
SELECT DISTINCT CAST((received_at AT TIME ZONE 'UTC') + INTERVAL 8 HOUR AS DATE) AS dt, log_offset, line
FROM app_log
"""


def archive_rows(raw: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Raw messages with their arrival day ``dt`` in ``tz``; nothing parsed or dropped."""
    return (L.unique_messages(raw)
            .select(local_date(F.col("received_at"), tz).alias("dt"), "log_offset", "line"))


def archive_raw_logs(spark: SparkSession, base: str) -> DataFrame:
    return archive_rows(read_table(spark, base, "app_log"))


def late_log_rows(spark: SparkSession, base: str, delay: str = "11 seconds") -> DataFrame:
    return L.late_messages(L.clean_messages(parsed_logs(spark, base)), delay)
