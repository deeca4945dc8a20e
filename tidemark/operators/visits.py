"""Visits rebuilt from page views, the purchase funnel over them, and device retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import BUSINESS_TZ
from tidemark.functions.time import local_date, time_bucket
from tidemark.operators.logs import next_page

FUNNEL = ("good_detail", "cart", "trade", "payment")


def with_visit(pages: DataFrame, bucket: str = "10 minutes") -> DataFrame:
    """Add ``visit``: the offset of the page that began the visit a page belongs to.

    A visit begins at a device's first page and at each entry page, in (ts, log_offset)
    order. Pages are windowed per (device, time bucket); what an earlier bucket began is
    carried over by a small table of buckets, so a busy device is spread over many tasks.
    """
    place = F.struct("ts", "log_offset")
    rows = Window.partitionBy("mid", "_b").orderBy("ts", "log_offset").rowsBetween(Window.unboundedPreceding, 0)
    p = (pages.withColumn("_b", time_bucket(F.col("ts"), bucket))
         .withColumn("_begun", F.max(F.when(F.col("is_entry"), place)).over(rows)))
    buckets = Window.partitionBy("mid").orderBy("_b")
    carried = F.coalesce(F.max("_last").over(buckets.rowsBetween(Window.unboundedPreceding, -1)),
                         F.min("_first").over(buckets.rowsBetween(Window.unboundedPreceding, 0)))
    before = (p.groupBy("mid", "_b").agg(F.min(place).alias("_first"), F.max("_begun").alias("_last"))
              .select("mid", "_b", carried.alias("_carried")))
    return (p.join(before, ["mid", "_b"], "left")
            .withColumn("visit", F.coalesce("_begun", "_carried")["log_offset"])
            .drop("_b", "_begun", "_carried"))


def sessions(pages: DataFrame) -> DataFrame:
    """One row per visit of :func:`with_visit`: its first and last page, length and time spent."""
    first = F.min(F.struct("ts", "log_offset", "mid", "ch", "is_new", "page_id"))
    user = F.min(F.when(F.col("uid").isNotNull(), F.struct("ts", "log_offset", "uid")))
    return (pages.groupBy("visit").agg(
                first.alias("_f"), user.alias("_u"), F.max(F.struct("ts", "log_offset", "page_id")).alias("_l"),
                F.count(F.lit(1)).alias("pages"), F.sum(F.coalesce("during_time", F.lit(0))).alias("dur_sum"))
            .select(F.col("visit").alias("log_offset"), "_f.mid", "_u.uid", "_f.ch", "_f.is_new",
                    F.col("_f.ts").alias("start_ts"), F.col("_l.ts").alias("last_ts"),
                    F.col("_f.page_id").alias("entry_page"), F.col("_l.page_id").alias("exit_page"), "pages", "dur_sum"))


def funnel(pages: DataFrame, steps: tuple[str, ...] = FUNNEL, tz: str = BUSINESS_TZ) -> DataFrame:
    """Visits per business day, channel and step that saw the pages ``steps`` in that order.

    Step 0 counts all visits. Each step looks for its first page after the one that
    reached the step before, so no visit's pages are gathered in one place.
    """
    reached, levels = None, []
    for number, page in enumerate(steps, 1):
        seen = pages.where(F.col("page_id") == page).select("visit", F.struct("ts", "log_offset").alias("_at"))
        if reached is not None:
            seen = seen.join(reached, "visit").where(F.col("_at") > F.col("_after"))
        reached = seen.groupBy("visit").agg(F.min("_at").alias("_after"))
        levels.append(reached.select("visit", F.lit(number).alias("_step")))
    farthest = levels[0]
    for level in levels[1:]:
        farthest = farthest.union(level)
    farthest = farthest.groupBy("visit").agg(F.max("_step").alias("_step"))
    visits = sessions(pages).select(F.col("log_offset").alias("visit"), local_date(F.col("start_ts"), tz).alias("day"), "ch")
    counts = (visits.join(farthest, "visit", "left").groupBy("day", "ch")
              .agg(*[F.count_if(F.coalesce("_step", F.lit(0)) >= k).alias(f"_{k}") for k in range(len(steps) + 1)]))
    names = F.array(F.lit(None).cast("string"), *map(F.lit, steps))
    return (counts.select("day", "ch", "_0", F.posexplode(F.array(*[f"_{k}" for k in range(len(steps) + 1)]))
                          .alias("step", "visits"))
            .select("day", "ch", "step", F.get(names, F.col("step")).alias("page_id"), "visits",
                    (F.col("visits") / F.col("_0")).alias("share")))


def retention(repaired: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """How many devices new on a day are active so many days later.

    Messages are first reduced to one row per device and day, so the window over a
    device holds its days only.
    """
    days = (repaired.groupBy("mid", local_date(F.col("ts"), tz).alias("day"))
            .agg(F.max(F.when(F.col("is_new") == "1", F.lit(1))).alias("_new")))
    new_day = F.min(F.when(F.col("_new") == 1, F.col("day"))).over(Window.partitionBy("mid"))
    active = (days.withColumn("new_day", new_day).where(F.col("day") >= F.col("new_day"))
              .groupBy("new_day", F.datediff("day", "new_day").alias("days_after"))
              .agg(F.count(F.lit(1)).alias("active_devices")))
    size = F.max(F.when(F.col("days_after") == 0, F.col("active_devices"))).over(Window.partitionBy("new_day"))
    return (active.withColumn("new_devices", size)
            .select("new_day", "days_after", "new_devices", "active_devices",
                    (F.col("active_devices") / F.col("new_devices")).alias("retention")))


def display_clicks(messages: DataFrame, pages: DataFrame) -> DataFrame:
    """How often displayed products are opened next, per kind of display and place in the list.

    ``messages`` are all page messages with their ``displays``, ``pages`` those with a page. The next page of a
    visit is the device's next one, unless that begins a visit. If it shows a product that the page displayed, the
    first display of that product gets the click, so a page gives one click at most.
    """
    trimmed = lambda item: F.regexp_replace(item, r"(?U)^\s+|\s+$", "")
    page = ("is_entry", "page_id", "item_type", "item")
    opened = (next_page(pages.select("mid", "ts", "log_offset", *page), carry=page)
              .where("not next.is_entry and next.page_id = 'good_detail' and next.item_type = 'sku_id' and next.item is not null")
              .select("log_offset", trimmed(F.col("next.item")).alias("_opened")))
    shown = messages.select("log_offset", "displays").join(opened, "log_offset", "left")
    items = F.transform("displays", lambda d: F.when(d["item_type"] == "sku_id", F.coalesce(trimmed(d["item"]) == F.col("_opened"), F.lit(False))))
    rows = shown.select(F.array_position(items, F.lit(True)).alias("_hit"), F.posexplode("displays").alias("_at", "_d"))
    return (rows.where(F.col("_d.item_type") == "sku_id").groupBy("_d.display_type", "_d.display_order")
            .agg(F.count(F.lit(1)).alias("displays"), F.count_if(F.col("_hit") == F.col("_at") + 1).alias("clicks"))
            .withColumn("click_rate", F.col("clicks") / F.col("displays")))


def attribute_orders(orders: DataFrame, visits: DataFrame, bucket: str = "1 day") -> DataFrame:
    """Each order with its buyer's last visit at or before it; ``visits`` are :func:`sessions`.

    Orders and visits are stacked and read in time order per (user, time bucket). The last visit of earlier
    buckets comes from a small table, so a busy user is spread over many tasks. Orders without a visit stay.
    """
    came = F.struct(F.col("start_ts").alias("ts"), "log_offset", "ch", F.col("entry_page").alias("page"))
    order = F.struct("id", "user_id", "create_ts", "total_amount")
    rows = (orders.select(F.col("user_id").cast("string").alias("uid"), F.col("create_ts").alias("ts"), order.alias("_order"))
            .unionByName(visits.where("uid is not null and start_ts is not null").select(
                "uid", F.col("start_ts").alias("ts"), came.alias("_visit")), allowMissingColumns=True)
            .withColumn("_b", time_bucket(F.col("ts"), bucket)))
    upto = Window.partitionBy("uid", "_b").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_last", F.max("_visit").over(upto))
    earlier = Window.partitionBy("uid").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("uid", "_b").agg(F.max("_visit").alias("_v")).select(
        F.col("uid").alias("_uid"), F.col("_b").alias("_ub"), F.max("_v").over(earlier).alias("_before")).where("_before is not null")
    found = rows.where("_order is not null").join(before, (F.col("uid") == F.col("_uid")) & (F.col("_b") == F.col("_ub")), "left")
    return found.withColumn("_v", F.coalesce("_last", "_before")).select(
        F.col("_order.id").alias("order_id"), "_order.user_id", "_order.create_ts", "_order.total_amount",
        F.col("_v.log_offset").alias("visit_offset"), F.col("_v.ts").alias("visit_ts"), "_v.ch", F.col("_v.page").alias("entry_page"))
