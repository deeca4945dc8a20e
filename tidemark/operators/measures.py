"""Sparse measure feeds: each fact becomes one row carrying the measures it sets.

Feeds are stacked with ``unionByName``, then aggregated once per window and key,
instead of joining the feeds with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import BUSINESS_TZ
from tidemark.functions.json import map_get
from tidemark.functions.time import parse_local_time

VISITOR_KEYS = ["vc", "ch", "ar", "is_new"]
VISITOR_MEASURES = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]

PRODUCT_COUNTS = ["display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num"]
PRODUCT_MONEY = ["order_amount", "payment_amount", "refund_amount"]
PRODUCT_IDS = ["order_id", "paid_order_id", "refund_order_id"]
PRODUCT_COLUMNS = ["source", "sku_id", "ts", "display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num",
                   "order_amount", "order_id", "payment_amount", "paid_order_id", "refund_amount",
                   "refund_order_id", "comment_ct", "good_comment_ct"]
GOOD_APPRAISE = "1201"


def _measures(source: str, frame: DataFrame, keys: list[Column], set_: dict[str, Column],
              counts: list[str], money: list[str] = (), ids: list[str] = ()) -> DataFrame:
    cols = [F.lit(source).alias("source"), *keys]
    for m in counts:
        cols.append((set_[m] if m in set_ else F.lit(0)).cast("bigint").alias(m))
    for m in money:
        cols.append((set_[m] if m in set_ else F.lit(0)).cast("decimal(16,2)").alias(m))
    for m in ids:
        cols.append((set_[m] if m in set_ else F.lit(None)).cast("bigint").alias(m))
    return frame.select(*cols)


def union_measures(*frames: DataFrame) -> DataFrame:
    """Stack measure feeds into one sparse table (UNION ALL)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def visitor_measures(pages: DataFrame, visits: DataFrame, bounces: DataFrame) -> DataFrame:
    """Page views, visits and bounces as one table of visitor measures."""
    keys = [F.col("log_offset"), F.col("ts"), *[F.col(k) for k in VISITOR_KEYS]]
    page = _measures("page", pages, keys, {
        "pv_ct": F.lit(1), "dur_sum": F.coalesce("during_time", F.lit(0)),
        "sv_ct": F.when(F.col("is_entry"), 1).otherwise(0)}, VISITOR_MEASURES)
    visit = _measures("visit", visits, keys, {"uv_ct": F.lit(1)}, VISITOR_MEASURES)
    bounce = _measures("bounce", bounces, keys, {"uj_ct": F.lit(1)}, VISITOR_MEASURES)
    return union_measures(page, visit, bounce)


def sku_from_item(item: Column) -> Column:
    """The SKU id named by a page or display item: digits, white space around allowed."""
    digits = F.regexp_extract(item, r"^\s*([0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def _product(source, frame, sku, ts, set_):
    return _measures(source, frame, [sku.alias("sku_id"), ts.alias("ts")], set_,
                     PRODUCT_COUNTS + ["comment_ct", "good_comment_ct"], PRODUCT_MONEY, PRODUCT_IDS)


def routed_measures(routed: DataFrame, tz: str = BUSINESS_TZ) -> dict[str, DataFrame]:
    """The product measures that come straight from fact topics: favourites, carts, refunds and comments."""
    at_create = parse_local_time(map_get(F.col("data_map"), "create_time"), tz)
    sku = map_get(F.col("data_map"), "sku_id", "bigint")
    feeds = {
        "favor": ("dwd_favor_info", {"favor_ct": F.lit(1)}),
        "cart": ("dwd_cart_info", {"cart_ct": F.lit(1)}),
        "refund": ("dwd_order_refund_info", {
            "refund_amount": map_get(F.col("data_map"), "refund_amount", "decimal(16,2)"),
            "refund_order_id": map_get(F.col("data_map"), "order_id", "bigint")}),
        "comment": ("dwd_comment_info", {
            "comment_ct": F.lit(1),
            "good_comment_ct": F.when(map_get(F.col("data_map"), "appraise") == GOOD_APPRAISE, 1).otherwise(0)}),
    }
    return {source: _product(source, routed.filter(F.col("sink_table") == topic), sku, at_create, set_).filter("ts is not null")
            for source, (topic, set_) in feeds.items()}


def product_measures(pages: DataFrame, displays: DataFrame, routed: DataFrame, order_wide: DataFrame,
                     payment_wide: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Clicks, displays, favourites, carts, orders, payments, refunds and comments per SKU."""
    # Clicks and displays name their SKU in free text; items that are not an id are skipped.
    item_sku = sku_from_item(F.col("item"))
    clicks = pages.filter((F.col("page_id") == "good_detail") & (F.col("item_type") == "sku_id") & item_sku.isNotNull())
    clicks = _product("click", clicks, item_sku, F.col("ts"), {"click_ct": F.lit(1)})
    shown = displays.filter((F.col("item_type") == "sku_id") & item_sku.isNotNull())
    shown = _product("display", shown, item_sku, F.col("ts"), {"display_ct": F.lit(1)})

    feeds = [clicks, shown, *routed_measures(routed, tz).values()]
    feeds.append(_product("order", order_wide, F.col("sku_id"), F.col("order_create_ts"), {
        "order_sku_num": F.col("sku_num"), "order_amount": F.col("split_total_amount"),
        "order_id": F.col("order_id")}))
    feeds.append(_product("payment", payment_wide, F.col("sku_id"), F.col("payment_event_ts"), {
        "payment_amount": F.col("split_total_amount"), "paid_order_id": F.col("order_id")}))
    return union_measures(*feeds).filter(F.col("ts").isNotNull()).select(*PRODUCT_COLUMNS)
