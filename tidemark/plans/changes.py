"""Change-capture and routing jobs over the change feed and the rule feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes as C
from tidemark.sources.tables import read_table

ENVELOPE = ["seq", "database", "table_name", "type", "before", "after"]

# Reference SQL (DuckDB dialect, tables as views under their names) for the envelope:
# per seq the earliest-captured record, ties broken the same way as the Spark job.
CAPTURE_CHANGES_SQL = """
WITH env AS (
  SELECT seq, split_part(topic, '.', 2) AS database, split_part(topic, '.', 3) AS table_name,
         CASE op WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' WHEN 'r' THEN 'read' END AS type,
         coalesce(before, '{}') AS before, coalesce(after, '{}') AS after, op
  FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY captured_at, topic, op NULLS FIRST, before NULLS FIRST,
                                                              after NULLS FIRST, source_ts) AS rn FROM binlog_events)
  WHERE rn = 1)
SELECT seq, database, table_name, type, before, after FROM env {where}
"""
CAPTURE_ALL_SQL = CAPTURE_CHANGES_SQL.replace("{where}", "")
CAPTURE_FROM_LATEST_SQL = CAPTURE_CHANGES_SQL.replace("{where}", "WHERE op <> 'r'")

# Reference SQL for the rules in force at the end of the rule feed.
CURRENT_RULES_SQL = """
SELECT source_table, operate_type, sink_type, sink_table, sink_columns, sink_pk, sink_extend FROM (
  SELECT *, row_number() OVER (PARTITION BY source_table, operate_type ORDER BY seq DESC) AS rn FROM rule_changes)
WHERE rn = 1 AND op <> 'd'
"""
ROUTED = ["seq", "sink_type", "sink_table", "table_name", "type", "data"]


def changes(spark: SparkSession, base: str, snapshot: bool = True) -> DataFrame:
    """Change envelopes with source and capture times."""
    return C.normalize_changes(read_table(spark, base, "binlog_events"), snapshot)


def capture_changes(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot-then-log capture: one envelope per change."""
    return changes(spark, base).select(*ENVELOPE)


def capture_changes_from_latest(spark: SparkSession, base: str) -> DataFrame:
    """Log-only capture: snapshot reads left out."""
    return changes(spark, base, snapshot=False).select(*ENVELOPE)


# Reference SQL for the dimension schemas: the first hbase rule change (least seq) of each
# sink table fixes its column list; the key is sink_pk, or id.
DIMENSION_TABLES_SQL = """
WITH first_rule AS (
  SELECT sink_table, string_split(sink_columns, ',') AS cols, coalesce(sink_pk, 'id') AS pk FROM (
    SELECT *, row_number() OVER (PARTITION BY sink_table ORDER BY seq) AS rn FROM rule_changes
    WHERE sink_type = 'hbase' AND op IN ('c', 'u', 'r'))
  WHERE rn = 1)
SELECT sink_table, cols[i] AS column_name, CAST(i AS INTEGER) AS position, cols[i] = pk AS is_key
FROM first_rule, LATERAL (SELECT unnest(generate_series(1, len(cols))) AS i)
"""


def rule_changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "rule_changes")


def current_routing_rules(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    return C.current_rules(rule_changes(spark, base), as_of)


def routed_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every non-delete change with its routing outcome (routed or reason)."""
    return C.route_changes(changes(spark, base), rule_changes(spark, base))


def routed(spark: SparkSession, base: str) -> DataFrame:
    return routed_changes(spark, base).filter("routed")


def route_database(spark: SparkSession, base: str) -> DataFrame:
    """Routed changes: fact topic or dimension table, with pruned data."""
    return routed(spark, base).select(*ROUTED)


def unrouted_changes(spark: SparkSession, base: str) -> DataFrame:
    return routed_changes(spark, base).filter(~F.col("routed")).select("seq", "table_name", "type", "reason")


def routing_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Changes that a new or widened rule missed, because it applies only from its own time on."""
    return C.missed_changes(changes(spark, base), rule_changes(spark, base)).select(*ROUTED, "reason")


def dimension_schemas(spark: SparkSession, base: str) -> DataFrame:
    return C.dimension_schemas(rule_changes(spark, base))


def dimension_tables(spark: SparkSession, base: str) -> DataFrame:
    return dimension_schemas(spark, base).select("sink_table", "column_name", "position", "is_key")


def dimension_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Current dimension values in long form (sink_table, id, column_name, value)."""
    dims = routed(spark, base).filter(F.col("sink_type") == C.DIMENSION_SINK)
    return C.upsert_dimensions(dims, dimension_schemas(spark, base))


def changelog_retractions(spark: SparkSession, base: str, table: str = "order_info") -> DataFrame:
    return C.to_retractions(changes(spark, base), table)


def changelog_current_rows(spark: SparkSession, base: str) -> DataFrame:
    return C.current_rows(changes(spark, base))


# Reference SQL for orders per creation day and current status: the envelope above, the
# latest change per order id, deletes dropped.
ORDER_STATUS_DAILY_SQL = "WITH envelope AS (" + CAPTURE_ALL_SQL + """),
keyed AS (
  SELECT seq, type, after,
         TRY_CAST(json_extract_string(CASE WHEN type = 'delete' THEN before ELSE after END, '$.id') AS BIGINT) AS id
  FROM envelope WHERE table_name = 'order_info'),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM keyed)
  WHERE rn = 1 AND type <> 'delete')
SELECT CASE WHEN try_strptime(json_extract_string(after, '$.create_time'), '%Y-%m-%d %H:%M:%S') IS NOT NULL
            THEN substr(json_extract_string(after, '$.create_time'), 1, 10) END AS create_date,
       json_extract_string(after, '$.order_status') AS order_status,
       count(*) AS orders,
       CAST(sum(TRY_CAST(json_extract_string(after, '$.total_amount') AS DECIMAL(16,2))) AS DECIMAL(26,2)) AS amount
FROM latest GROUP BY ALL
"""


def order_status_daily(spark: SparkSession, base: str) -> DataFrame:
    """Live orders per creation day and current status, with their amount."""
    rows = changelog_current_rows(spark, base).filter(F.col("table_name") == "order_info")
    obj = F.try_parse_json("row")
    create_time = F.try_variant_get(obj, "$.create_time", "string")
    parses = F.try_to_timestamp(create_time, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return (rows.select(F.when(parses, F.substring(create_time, 1, 10)).alias("create_date"),
                        F.try_variant_get(obj, "$.order_status", "string").alias("order_status"),
                        F.try_variant_get(obj, "$.total_amount", "decimal(16,2)").alias("total_amount"))
            .groupBy("create_date", "order_status")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(26,2)").alias("amount")))


# Reference SQL for net sales per product and order day, from the contents of the source tables.
NET_SALES_SQL = "WITH envelope AS (" + CAPTURE_ALL_SQL + """),
keyed AS (
  SELECT seq, table_name, type, after,
         TRY_CAST(json_extract_string(CASE WHEN type = 'delete' THEN before ELSE after END, '$.id') AS BIGINT) AS id
  FROM envelope),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY seq DESC) AS rn FROM keyed)
  WHERE rn = 1 AND type <> 'delete'),
orders AS (
  SELECT id, CASE WHEN try_strptime(json_extract_string(after, '$.create_time'), '%Y-%m-%d %H:%M:%S') IS NOT NULL
                  THEN CAST(substr(json_extract_string(after, '$.create_time'), 1, 10) AS DATE) END AS day
  FROM latest WHERE table_name = 'order_info' AND json_extract_string(after, '$.order_status') IS DISTINCT FROM '1003'),
items AS (
  SELECT TRY_CAST(json_extract_string(after, '$.order_id') AS BIGINT) AS order_id,
         TRY_CAST(json_extract_string(after, '$.sku_id') AS BIGINT) AS sku_id,
         CASE table_name WHEN 'order_detail' THEN TRY_CAST(json_extract_string(after, '$.sku_num') AS BIGINT) END AS num,
         CASE table_name WHEN 'order_detail' THEN TRY_CAST(json_extract_string(after, '$.split_total_amount') AS DECIMAL(16,2)) END AS sold,
         CASE table_name WHEN 'order_refund_info' THEN TRY_CAST(json_extract_string(after, '$.refund_amount') AS DECIMAL(16,2)) END AS refunded
  FROM latest WHERE table_name IN ('order_detail', 'order_refund_info'))
SELECT day, sku_id, CAST(coalesce(sum(num), 0) AS BIGINT) AS sku_num,
       CAST(coalesce(sum(sold), 0) AS DECIMAL(26,2)) AS sold_amount,
       CAST(coalesce(sum(refunded), 0) AS DECIMAL(26,2)) AS refund_amount,
       CAST(coalesce(sum(sold), 0) - coalesce(sum(refunded), 0) AS DECIMAL(27,2)) AS net_amount
FROM items JOIN orders ON orders.id = items.order_id GROUP BY day, sku_id
"""
