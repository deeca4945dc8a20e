"""Behaviour-log operators: parse, quarantine, repair the new flag, split, visits, bounces.

A raw log row is ``(log_offset, received_at, line)``. Rows repeating an offset are one
message. A message is clean when its line is one strict JSON object whose ``common`` is
an object with a non-empty string ``mid`` and whose ``ts`` is an integer or a string of
decimal digits (epoch milliseconds). Everything else is dirty and kept verbatim.

Per-device ordering never uses a window partitioned by device alone: one device may send
a large share of all lines. Orders are resolved with per-device aggregates (which combine
map-side) joined back, or with windows over (device, time bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import BUSINESS_TZ
from tidemark.functions.json import (
    is_strict_object, json_is_integral, json_long, json_present, json_string, let, with_digest,
)
from tidemark.functions.time import local_date, time_bucket

COMMON_FIELDS = ["ar", "ba", "ch", "md", "mid", "os", "uid", "vc"]
# The end of the year 9999. A time beyond it is null; one that doesn't fit 64 bits makes the line dirty.
LATEST_MS = 253_402_300_799_999
START_FIELDS = ["entry", "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms"]
PAGE_FIELDS = ["page_id", "last_page_id", "item", "item_type", "during_time"]
# What a message holds, read in one pass over each object. Numbers stay variants, since only those tell 2 from true.
_DISPLAY = "struct<display_type:string,item:string,item_type:string,pos_id:variant,order:variant>"
_MESSAGE = f"struct<common:variant,ts:variant,start:variant,page:variant,displays:array<{_DISPLAY}>>"
_COMMON = f"struct<{','.join(f'{c}:string' for c in [*COMMON_FIELDS, 'is_new'])}>"
_START = f"struct<entry:string,{','.join(f'{c}:variant' for c in START_FIELDS[1:])}>"
_PAGE = f"struct<{','.join(f'{c}:string' for c in PAGE_FIELDS[:-1])},during_time:variant>"
# The same as plain columns. Spark reads them faster, and tells in _unfit whether an object, array or number has another
# type. A text takes any value as it is written; _DOUBTFUL finds those that the VARIANT may write in another way.
_DOUBTFUL = r"(?m)^(?:[\[{]|-0|-?[0-9]+[.eE])"
_PLAIN = (f"struct<common:{_COMMON},ts:bigint,start:{_START},page:{_PAGE},displays:array<{_DISPLAY}>,_unfit:string>"
          .replace(":variant", ":bigint"))


def _is_plain(m: Column) -> Column:
    """Whether :func:`_plain_fields` gives what :func:`_fields` gives."""
    common, page, shown = m["common"], m["page"], m["displays"]
    texts = F.concat_ws("\n", *[common[c] for c in [*COMMON_FIELDS, "is_new"]], *[page[c] for c in PAGE_FIELDS[:-1]],
                        m["start"]["entry"], shown["display_type"], shown["item"], shown["item_type"])
    # A device id must be a text, and these could be a number, true, false, an object or an array.
    other_id = F.substring(common["mid"], 1, 1).isin(*"-0123456789tf{[")
    return m["_unfit"].isNull() & ~F.coalesce(other_id, F.lit(False)) & ~texts.rlike(_DOUBTFUL)


def _plain_fields(m: Column) -> Column:
    """All parsed fields of one message, from its plain columns ``m``."""
    common, start, page = m["common"], m["start"], m["page"]
    displays = _DISPLAY.replace("order:", "display_order:").replace("variant", "bigint")
    return F.struct(
        F.coalesce((common["mid"] != "") & m["ts"].isNotNull(), F.lit(False)).alias("is_clean"),
        *[common[c].alias(c) for c in COMMON_FIELDS],
        common["is_new"].alias("is_new_raw"),
        F.when(F.abs(m["ts"]) <= LATEST_MS, F.timestamp_millis(m["ts"])).alias("ts"),
        start.isNotNull().alias("is_start"),
        *[start[c].alias(c) for c in START_FIELDS],
        page.isNotNull().alias("has_page"),
        *[page[c].alias(c) for c in PAGE_FIELDS],
        m["displays"].cast(f"array<{displays}>").alias("displays"))


def _display(e: Column) -> Column:
    return F.struct(*[e[c].alias(c) for c in ["display_type", "item", "item_type"]],
                    json_long(e["pos_id"], "$").alias("pos_id"), json_long(e["order"], "$").alias("display_order"))


def _fields(v: Column) -> Column:
    """All parsed fields of one message, as a struct, from its VARIANT ``v``."""
    return let(v.try_cast(_MESSAGE), lambda m: let(
        F.struct(m["common"].try_cast(_COMMON).alias("common"), m["start"].try_cast(_START).alias("start"),
                 m["page"].try_cast(_PAGE).alias("page"), json_long(m["ts"], "$").alias("ts")),
        lambda parts: _typed(m, parts)))


def _typed(message: Column, parts: Column) -> Column:
    # A part is null unless it is an object.
    common, start, page, ts = (parts[c] for c in ["common", "start", "page", "ts"])
    ts_ok = ts.isNotNull() & (json_is_integral(message["ts"], "$") | (
        (F.schema_of_variant(message["ts"]) == "STRING") & json_string(message["ts"], "$").rlike("^[0-9]+$")))
    mid_type = F.schema_of_variant(F.try_variant_get(message["common"], "$.mid", "variant"))
    is_clean = F.coalesce(common.isNotNull() & (mid_type == "STRING") & (common["mid"] != "") & ts_ok, F.lit(False))
    return F.struct(
        is_clean.alias("is_clean"),
        *[common[c].alias(c) for c in COMMON_FIELDS],
        common["is_new"].alias("is_new_raw"),
        F.when(F.abs(ts) <= LATEST_MS, F.timestamp_millis(ts)).alias("ts"),
        json_present(message["start"], "$").alias("is_start"),
        start["entry"].alias("entry"),
        *[json_long(start[c], "$").alias(c) for c in START_FIELDS[1:]],
        page.isNotNull().alias("has_page"),
        *[page[c].alias(c) for c in PAGE_FIELDS[:-1]],
        json_long(page["during_time"], "$").alias("during_time"),
        F.transform(message["displays"], _display).alias("displays"))


def unique_messages(raw: DataFrame) -> DataFrame:
    """One row per raw message: rows repeating an offset are identical copies (hash distinct)."""
    return raw.select("log_offset", "received_at", "line").distinct()


def parse_logs(raw: DataFrame) -> DataFrame:
    """Parse every row; adds ``is_clean`` and typed fields (NULL for dirty rows).

    Rows are taken as given; apply :func:`unique_messages` first to drop offset copies
    (its shuffle also spreads the parse over all tasks). The VARIANT is parsed once per row.
    """
    line, kept = F.col("line"), ["log_offset", "received_at", "line"]
    strict = is_strict_object(line, F.md5(line), F.col("_v"))
    fields = F.when(_is_plain(F.col("_m")) & strict, _plain_fields(F.col("_m"))).otherwise(
        let(F.when(strict, F.try_variant_get("_v", "$[0]", "variant")), _fields))
    read = raw.select(*kept, F.from_json(line, _PLAIN, {"columnNameOfCorruptRecord": "_unfit"}).alias("_m"),
                      with_digest(line, F.md5(line)).alias("_v"))
    # Exploding a one-element array stops later filters from being pushed below the parse and re-evaluating it. The plain
    # explode would itself add a filter on the array, with the same effect.
    packed = read.select(*kept, F.array(fields).alias("_p"))
    return packed.select(*kept, F.explode_outer("_p").alias("_p")).select(*kept, "_p.*")


def clean_messages(parsed: DataFrame) -> DataFrame:
    """Clean messages, without the raw line."""
    return parsed.filter("is_clean").drop("line", "is_clean")


def dirty_messages(parsed: DataFrame) -> DataFrame:
    """Dirty messages: ``log_offset`` and the line exactly as received."""
    return parsed.filter(~F.col("is_clean")).select("log_offset", "line")


def repair_is_new(clean: DataFrame, mode: str = "first_event", order: str = "time",
                  tz: str = BUSINESS_TZ) -> DataFrame:
    """Add ``is_new``: the front end's flag corrected so each device claims 'new' once.

    ``mode="first_event"``: per ``mid``, the first message claiming ``"1"`` keeps it and
    every later claim becomes ``"0"``. ``mode="first_day"``: the device's first message
    fixes a first day (in ``tz``) and flag; a claim is kept only on that day and only if
    the first message claimed it. Other raw values never change.

    ``order="time"`` orders a device's messages by ``(ts, log_offset)``; ``"arrival"``
    by ``log_offset`` alone (what a stream sees).

    First claims are joined back by their offset, which no two messages share, so a device
    with very many messages is spread over all tasks.
    """
    key = F.struct("ts", "log_offset") if order == "time" else F.struct("log_offset")
    raw = F.col("is_new_raw")
    if mode == "first_event":
        claims = (clean.filter(raw == "1").groupBy("mid")
                  .agg(F.min(key).getField("log_offset").alias("log_offset"))
                  .select("log_offset", F.lit(True).alias("_first")))
        out = clean.join(claims, "log_offset", "left")
        is_new = F.when((raw == "1") & F.col("_first").isNull(), "0").otherwise(raw)
        return out.withColumn("is_new", is_new).drop("_first")
    if mode == "first_day":
        first_key = (F.struct("ts", "log_offset", "is_new_raw") if order == "time"
                     else F.struct("log_offset", "ts", "is_new_raw"))
        firsts = clean.groupBy("mid").agg(F.min(first_key).alias("_first"))
        out = clean.join(firsts, "mid", "left")
        keep = (F.col("_first.is_new_raw") == "1") & (
            local_date(F.col("ts"), tz) == local_date(F.col("_first.ts"), tz))
        is_new = F.when(raw == "1", F.when(keep, "1").otherwise("0")).otherwise(raw)
        return out.withColumn("is_new", is_new).drop("_first")
    raise ValueError(f"unknown mode {mode!r}")


def is_entry(last_page_id: Column) -> Column:
    """A page opens a visit when its ``last_page_id`` is absent, null or empty."""
    return F.coalesce(last_page_id, F.lit("")) == ""


def start_logs(repaired: DataFrame) -> DataFrame:
    """Clean messages whose ``start`` is present and not null (``{}`` counts)."""
    return repaired.filter("is_start")


def page_logs(repaired: DataFrame, with_page_only: bool = True) -> DataFrame:
    """Clean messages that are not start logs, with ``is_entry``.

    ``with_page_only`` keeps only those whose ``page`` is an object.
    """
    pages = repaired.filter(~F.col("is_start"))
    if with_page_only:
        pages = pages.filter("has_page")
    return pages.withColumn("is_entry", is_entry(F.col("last_page_id")))


def explode_displays(pages: DataFrame) -> DataFrame:
    """One row per ``displays`` element of a page log, with its 1-based ``position``.

    Rows keep the message's ``log_offset``, ``ts`` and ``page_id`` (NULL without a page).
    """
    return (pages.select("log_offset", "ts", "page_id", F.posexplode("displays").alias("_pos", "_d"))
            .select("log_offset", (F.col("_pos") + 1).cast("int").alias("position"), "ts", "page_id",
                    "_d.display_type", "_d.item", "_d.item_type", "_d.pos_id", "_d.display_order"))


def entry_pages(pages: DataFrame) -> DataFrame:
    return pages.filter("is_entry")


def unique_visits(entries: DataFrame, tz: str = BUSINESS_TZ, order: str = "time") -> DataFrame:
    """First entry of each device on each calendar day in ``tz``.

    ``order="time"`` picks the least ``(ts, log_offset)``, ``"arrival"`` the least offset.
    Resolved as a grouped ``min`` over a struct, which combines map-side, so a device
    with many pages costs no single large task.
    """
    payload = ["uid", "ar", "ch", "vc", "is_new"]
    head = ["ts", "log_offset"] if order == "time" else ["log_offset", "ts"]
    return (entries.withColumn("visit_date", local_date(F.col("ts"), tz))
            .groupBy("mid", "visit_date")
            .agg(F.min(F.struct(*head, *payload)).alias("_v"))
            .select("mid", "visit_date", "_v.log_offset", "_v.ts", *[f"_v.{c}" for c in payload]))


def next_page(pages: DataFrame, bucket: str = "10 minutes", carry: tuple[str, ...] = ()) -> DataFrame:
    """Add ``next_ts`` and ``next_is_entry``: the device's next page in (ts, offset) order.

    With ``carry``, a struct ``next`` holds those columns of the next page, too.

    Pages are windowed per (device, time bucket); a page with no successor in its bucket
    takes the first page of the device's next non-empty bucket from a small per-bucket
    table. The window leaves pages partitioned by (device, bucket), so the per-bucket
    table is built and joined back without moving the pages again. The answer does not
    depend on ``bucket``; only the task sizes do.
    """
    p = pages.withColumn("_b", time_bucket(F.col("ts"), bucket))
    order = Window.partitionBy("mid", "_b").orderBy("ts", "log_offset")
    p = (p.withColumn("_lts", F.lead("ts").over(order))
         .withColumn("_le", F.lead("is_entry").over(order)))
    carried = [F.struct(*carry).alias("carried")] if carry else []
    if carry:
        p = p.withColumn("_ln", F.lead(carried[0]).over(order))
    firsts = (p.groupBy("mid", "_b").agg(F.min(F.struct("ts", "log_offset", "is_entry", *carried)).alias("_f"))
              .withColumn("_nf", F.lead("_f").over(Window.partitionBy("mid").orderBy("_b")))
              .select("mid", "_b", F.col("_nf.ts").alias("_nts"), F.col("_nf.is_entry").alias("_ne"),
                      *[F.col("_nf.carried").alias("_nn") for _ in carried]))
    inner = F.col("_lts").isNotNull()
    p = p.join(firsts, ["mid", "_b"], "left")
    if carry:
        p = p.withColumn("next", F.coalesce("_ln", "_nn")).drop("_ln", "_nn")
    return (p.withColumn("next_ts", F.when(inner, F.col("_lts")).otherwise(F.col("_nts")))
            .withColumn("next_is_entry", F.when(inner, F.col("_le")).otherwise(F.col("_ne")))
            .drop("_b", "_lts", "_le", "_nts", "_ne"))


def bounces(pages: DataFrame, within: str = "10 seconds", bucket: str = "10 minutes") -> DataFrame:
    """Entry pages after which the visitor left, with ``reason``.

    An entry bounces when it has no next page, the next page comes ``within`` or more
    after it (``reason='timeout'``), or the next page is itself an entry (``'entry'``).
    """
    n = next_page(pages, bucket)
    deadline = F.col("ts") + F.expr(f"interval {within}")
    timeout = F.col("next_ts").isNull() | (F.col("next_ts") >= deadline)
    return (n.filter("is_entry")
            .withColumn("reason", F.when(timeout, "timeout").when(F.col("next_is_entry"), "entry"))
            .filter(F.col("reason").isNotNull())
            .drop("next_ts", "next_is_entry"))


def late_messages(clean: DataFrame, delay: str = "11 seconds", chunk: int = 1 << 20) -> DataFrame:
    """Messages a watermark of ``delay`` would drop when read in offset order.

    ``max_prior_ts`` is the greatest ts of messages with a smaller offset, computed as a
    prefix maximum over offset chunks (a small table) plus a running maximum inside
    each chunk. Adds ``lateness_ms``.
    """
    c = clean.select("log_offset", "mid", "ts").withColumn("_chunk", F.floor(F.col("log_offset") / chunk))
    chunks = (c.groupBy("_chunk").agg(F.max("ts").alias("_cmax"))
              .withColumn("_before", F.max("_cmax").over(
                  Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)))
              .select("_chunk", "_before"))
    inside = Window.partitionBy("_chunk").orderBy("log_offset").rowsBetween(Window.unboundedPreceding, -1)
    # The rows are already partitioned by chunk for the window, so this join moves
    # only the chunk table.
    c = c.withColumn("_inside", F.max("ts").over(inside)).join(chunks, "_chunk")
    prior = F.greatest("_before", "_inside")
    lateness = F.unix_millis(prior) - F.unix_millis("ts")
    limit_ms = F.expr(f"unix_millis(timestamp'1970-01-01 00:00:00Z' + interval {delay})")
    return (c.withColumn("lateness_ms", lateness)
            .filter(F.col("lateness_ms") > limit_ms)
            .select("log_offset", "mid", "ts", "lateness_ms"))
