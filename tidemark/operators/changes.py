"""Database change operators: envelope, routing rules, routing, changelog views.

A raw change is ``(seq, topic, op, before, after, source_ts, captured_at)`` with
``topic = server.database.table`` and Debezium ops ``c u d r``. Records repeating a
``seq`` are replays of one change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.json import map_get, object_keys_kept, parse_object_map
from tidemark.functions.time import TIME_FORMAT
from tidemark.operators.common import join_small

RULE_KEY = ["source_table", "operate_type"]
RULE_VALUES = ["sink_type", "sink_table", "sink_columns", "sink_pk", "sink_extend"]
FACT_SINK = "kafka"
DIMENSION_SINK = "hbase"


def change_type(op: Column) -> Column:
    """Debezium op to the envelope's operation name."""
    return (F.when(op == "c", "insert").when(op == "u", "update")
            .when(op == "d", "delete").when(op == "r", "read"))


def envelope(raw: DataFrame) -> DataFrame:
    """Row-level envelope of raw change records (repeats not removed)."""
    parts = F.split(F.col("topic"), "\\.", -1)
    return raw.select(
        "seq", F.try_element_at(parts, F.lit(2)).alias("database"),
        F.try_element_at(parts, F.lit(3)).alias("table_name"),
        change_type(F.col("op")).alias("type"),
        F.coalesce("before", F.lit("{}")).alias("before"),
        F.coalesce("after", F.lit("{}")).alias("after"),
        "source_ts", "captured_at")


def normalize_changes(raw: DataFrame, snapshot: bool = True, databases: list[str] | None = None,
                      tables: list[str] | None = None) -> DataFrame:
    """One envelope per change: database, table_name, type, before and after as JSON text.

    A missing image becomes ``{}``. Records sharing a seq collapse to the earliest
    captured one. ``snapshot=False`` leaves out snapshot reads (log-only start);
    ``databases`` and ``tables`` restrict the capture (the filter reaches the scan).
    """
    src = raw
    parts = F.split(F.col("topic"), "\\.", -1)
    if databases:
        src = src.filter(F.try_element_at(parts, F.lit(2)).isin(*databases))
    if tables:
        src = src.filter(F.try_element_at(parts, F.lit(3)).isin(*tables))
    # Replays are captured later than the original, so the earliest capture wins. Records that conflict
    # are compared as they came.
    fields = ["captured_at", "topic", "op", "before", "after", "source_ts"]
    chosen = envelope(src.groupBy("seq").agg(F.min(F.struct(*fields)).alias("_c")).select("seq", "_c.*"))
    # Only now, so that a seq keeps the same record with and without the snapshot.
    return chosen if snapshot else chosen.filter(F.col("type") != "read")


def creation_day(create_time: Column) -> Column:
    """The date written in a business time; null unless the whole text reads as ``yyyy-MM-dd HH:mm:ss``."""
    reads = F.try_to_timestamp(create_time, F.lit(TIME_FORMAT)).isNotNull()
    return F.when(reads, F.try_to_date(F.substring(create_time, 1, 10), "yyyy-MM-dd"))


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Drop ``type = 'delete'``; a NULL type is kept."""
    return changes.filter(~F.col("type").eqNullSafe("delete"))


def current_rules(rule_changes: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Rules in force after applying, in seq order, the changes with ``source_ts <= as_of``."""
    rc = rule_changes
    if as_of is not None:
        rc = rc.filter(F.col("source_ts") <= (F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of))
    return (rc.groupBy(*RULE_KEY).agg(F.max(F.struct("seq", "op", *RULE_VALUES)).alias("_r"))
            .filter(F.col("_r.op") != "d")
            .select(*RULE_KEY, *[F.col(f"_r.{c}").alias(c) for c in RULE_VALUES]))


def rule_intervals(rule_changes: DataFrame) -> DataFrame:
    """Each rule version with the span of source time ``[valid_from, valid_to)`` it governs.

    At a time ``t`` the rule of a key is its change with the greatest seq among those
    with ``source_ts <= t``; a delete there means no rule. The rule table is small.
    """
    upto = Window.partitionBy(*RULE_KEY).orderBy("source_ts").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    active = (rule_changes
              .withColumn("_r", F.max(F.struct("seq", "op", *RULE_VALUES)).over(upto))
              .groupBy(*RULE_KEY, "source_ts").agg(F.any_value("_r").alias("_r")))
    nxt = Window.partitionBy(*RULE_KEY).orderBy("source_ts")
    return (active.withColumn("valid_to", F.lead("source_ts").over(nxt))
            .filter(F.col("_r.op") != "d")
            .select(*RULE_KEY, F.col("source_ts").alias("valid_from"), "valid_to",
                    *[F.col(f"_r.{c}").alias(c) for c in RULE_VALUES]))


def match_rules(changes: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Attach to each change the rule in force at its ``source_ts`` (left join).

    Adds ``sink_type, sink_table, sink_columns, sink_pk, sink_extend`` and
    ``has_rule``. Adaptive execution broadcasts the rule table if it is small.
    """
    iv = rule_intervals(rule_changes).withColumnRenamed("source_table", "_rt").withColumnRenamed(
        "operate_type", "_ro").withColumn("_has_rule", F.lit(True))
    t = changes["source_ts"]
    extra = (t >= iv["valid_from"]) & (iv["valid_to"].isNull() | (t < iv["valid_to"]))
    j = join_small(changes, iv, [("table_name", "_rt"), ("type", "_ro")], "left", extra)
    return (j.withColumn("has_rule", F.coalesce("_has_rule", F.lit(False)))
            .drop("_rt", "_ro", "_has_rule", "valid_from", "valid_to"))


def route_changes(changes: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Route non-delete changes by the live rules.

    Adds ``routed`` (a rule of sink type kafka or hbase applies), ``reason`` for the
    rest (``no_rule`` or ``sink_type``), and ``data_map``/``data``: the after image
    pruned to the rule's ``sink_columns`` (split on commas, exact, untrimmed).
    """
    m = match_rules(drop_deletes(changes), rule_changes)
    routed = F.col("has_rule") & F.col("sink_type").isin(FACT_SINK, DIMENSION_SINK)
    data_map = F.when(routed, object_keys_kept(parse_object_map(F.col("after")), F.col("sink_columns")))
    return (m.withColumn("routed", F.coalesce(routed, F.lit(False)))
            .withColumn("reason", F.when(~F.col("has_rule"), "no_rule")
                        .when(~F.col("routed"), "sink_type"))
            .withColumn("data_map", data_map)
            .withColumn("data", F.to_json("data_map")))


def missed_changes(changes: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Changes that the final rules route and the rules of their own time didn't, or not with all columns.

    Rows are as the final rules give them, with a ``reason``: ``not_routed``, ``other_target`` or
    ``missing_columns``. Columns that the final rules no longer keep give no row.
    """
    then = route_changes(changes, rule_changes).select(
        "seq", "table_name", "type", "after", "source_ts", "captured_at", "routed", "data_map",
        F.struct("sink_type", "sink_table").alias("_then"))
    rules = current_rules(rule_changes).where(F.col("sink_type").isin(FACT_SINK, DIMENSION_SINK)).drop("sink_pk", "sink_extend")
    now = join_small(then, rules.withColumnsRenamed({"source_table": "_rt", "operate_type": "_ro"}),
                     [("table_name", "_rt"), ("type", "_ro")], "inner")
    now = now.withColumn("_full", object_keys_kept(parse_object_map(F.col("after")), F.col("sink_columns")))
    lacking = F.array_except(F.map_keys("_full"), F.coalesce(F.map_keys("data_map"), F.array().cast("array<string>")))
    reason = (F.when(~F.col("routed"), "not_routed")
              .when(~F.col("_then").eqNullSafe(F.struct("sink_type", "sink_table")), "other_target")
              .when(F.size(lacking) > 0, "missing_columns"))
    return now.withColumn("reason", reason).where("reason is not null").select(
        "seq", "sink_type", "sink_table", "table_name", "type", F.to_json("_full").alias("data"), "reason", "source_ts", "captured_at")


def dimension_schemas(rule_changes: DataFrame) -> DataFrame:
    """Columns of each dimension table, fixed by the first rule (least seq) naming it.

    Rows: ``sink_table, column_name, position (1-based), is_key`` plus ``sink_extend``.
    The key is ``sink_pk``, or ``id`` when it is NULL.
    """
    first = (rule_changes.filter((F.col("sink_type") == DIMENSION_SINK) & F.col("op").isin("c", "u", "r"))
             .groupBy("sink_table").agg(F.min(F.struct("seq", "sink_columns", "sink_pk", "sink_extend")).alias("_f")))
    return (first.select("sink_table", F.posexplode(F.split("_f.sink_columns", ",", -1)).alias("_p", "column_name"),
                         F.coalesce("_f.sink_pk", F.lit("id")).alias("_pk"), F.col("_f.sink_extend").alias("sink_extend"))
            .select("sink_table", "column_name", (F.col("_p") + 1).cast("int").alias("position"),
                    (F.col("column_name") == F.col("_pk")).alias("is_key"), "sink_extend"))


def dimension_cells(routed_dims: DataFrame, schemas: DataFrame) -> DataFrame:
    """Non-null cells of routed dimension rows: ``sink_table, id, column_name, value, seq``.

    ``id`` is the value of the table's key column as text; columns outside the table's
    schema are ignored.
    """
    keys = schemas.filter("is_key").select(F.col("sink_table").alias("_kt"), F.col("column_name").alias("_kc"))
    with_id = join_small(routed_dims, keys, [("sink_table", "_kt")], "inner")
    with_id = with_id.withColumn("id", map_get(F.col("data_map"), F.col("_kc"), "string")).filter(F.col("id").isNotNull())
    cells = (with_id.select("sink_table", "id", "seq", F.explode("data_map").alias("column_name", "_v"))
             .withColumn("value", F.col("_v").cast("string")).filter(F.col("value").isNotNull()).drop("_v"))
    cols = schemas.select(F.col("sink_table").alias("_st"), F.col("column_name").alias("_cn"))
    return join_small(cells, cols, [("sink_table", "_st"), ("column_name", "_cn")], "inner").drop("_st", "_cn")


def upsert_dimensions(routed_dims: DataFrame, schemas: DataFrame) -> DataFrame:
    """Current dimension values, column by column, in long form.

    For each (sink_table, id, column) of the table's schema, the value of the routed row
    with the greatest seq that holds the column with a non-null value. Nulls and missing
    keys never overwrite; deletes never reach here. Rows: ``sink_table, id,
    column_name, value`` (the JSON value as text). The aggregate combines map-side, so a
    hot key costs no single large task.
    """
    return (dimension_cells(routed_dims, schemas).groupBy("sink_table", "id", "column_name")
            .agg(F.max_by("value", "seq").alias("value")))


def dimension_frame(upserts: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
    """One dimension as a wide frame keyed by ``id`` (bigint), typed per ``columns``."""
    cells = upserts.filter(F.col("sink_table") == table)
    wide = cells.groupBy("id").agg(*[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c)
                                     for c in columns])
    return wide.select(F.col("id").try_cast("bigint").alias("id"),
                       *[(F.col(c) if t == "string" else F.col(c).try_cast(t)).alias(c) for c, t in columns.items()])


def to_retractions(changes: DataFrame, table: str) -> DataFrame:
    """A table's changes as added and removed rows.

    insert and read add the after image; delete removes the before image; update
    removes the before image (step 1), then adds the after image (step 2).
    """
    t = F.col("type")
    def ev(step, add, img):
        return F.struct(F.lit(step).alias("step"), F.lit(add).alias("is_add"), F.col(img).alias("row"))
    events = (F.when(t.isin("insert", "read"), F.array(ev(1, True, "after")))
              .when(t == "delete", F.array(ev(1, False, "before")))
              .when(t == "update", F.array(ev(1, False, "before"), ev(2, True, "after"))))
    return (changes.filter(F.col("table_name") == table)
            .select("seq", F.explode(events).alias("_e"))
            .select("seq", F.col("_e.step").cast("int").alias("step"), F.col("_e.is_add").alias("is_add"),
                    F.try_variant_get(F.try_parse_json("_e.row"), "$.id", "bigint").alias("id"),
                    F.col("_e.row").alias("row")))


def current_rows(changes: DataFrame) -> DataFrame:
    """Latest row per (table_name, id), deletes applied; ``row`` is the after image."""
    img = F.when(F.col("type") == "delete", F.col("before")).otherwise(F.col("after"))
    return (changes.withColumn("id", F.try_variant_get(F.try_parse_json(img), "$.id", "bigint"))
            .groupBy("table_name", "id").agg(F.max(F.struct("seq", "type", "after")).alias("_l"))
            .filter(~F.col("_l.type").eqNullSafe("delete"))
            .select("table_name", "id", F.col("_l.after").alias("row")))
