"""Visitor, product and province statistics and the daily reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import BUSINESS_TZ
from tidemark.functions.time import DAY, format_local, local_date
from tidemark.operators import logs as L
from tidemark.operators import measures as M
from tidemark.operators import summaries as S
from tidemark.operators.wide import lookup
from tidemark.plans.logs import stored_logs
from tidemark.plans.wide import Warehouse
from tidemark.session import materialize

# Distinct counts are estimated with sketches of 2^14 registers: about 1 % error, and near none in small groups.
SKETCH_BITS = 14


class Logs:
    """Cleaned log frames of one input folder, built once and shared by a query."""

    def __init__(self, spark: SparkSession, base: str):
        self.parsed = stored_logs(spark, base)
        # Pages, entries, visits, bounces and displays all branch from the repaired
        # messages, so they are written once.
        self.repaired = materialize(L.repair_is_new(L.clean_messages(self.parsed)), "repaired_logs")
        self.pages = L.page_logs(self.repaired)
        self.entries = L.entry_pages(self.pages)
        self.visits = L.unique_visits(self.entries)
        self.bounces = L.bounces(self.pages)
        self.displays = L.explode_displays(L.page_logs(self.repaired, with_page_only=False))


def visitor_measures(spark: SparkSession, base: str) -> DataFrame:
    lg = Logs(spark, base)
    # Bounce rows need the page's vc and ar, which the bounce facts keep.
    return M.visitor_measures(lg.pages, lg.visits, lg.bounces)


def visitor_summary(spark: SparkSession, base: str, size: str = "10 seconds") -> DataFrame:
    return S.visitor_stats(visitor_measures(spark, base), size)


def daily_visitor_summary(spark: SparkSession, base: str) -> DataFrame:
    return visitor_summary(spark, base, DAY)


def _product_measures(spark: SparkSession, base: str, w: Warehouse | None = None) -> DataFrame:
    lg = Logs(spark, base)
    w = w or Warehouse(spark, base)
    return M.product_measures(lg.pages, lg.displays, w.routed, w.order_wide, w.payment_wide)


def product_measures(spark: SparkSession, base: str) -> DataFrame:
    return _product_measures(spark, base)


def product_summary(spark: SparkSession, base: str, size: str = "10 seconds") -> DataFrame:
    w = Warehouse(spark, base)
    return S.product_stats(_product_measures(spark, base, w), w.dims, size)


def daily_product_summary(spark: SparkSession, base: str) -> DataFrame:
    return product_summary(spark, base, DAY)


def province_summary(spark: SparkSession, base: str, size: str = "10 seconds") -> DataFrame:
    return S.province_stats(spark, Warehouse(spark, base).order_wide, size)


def daily_province_summary(spark: SparkSession, base: str) -> DataFrame:
    return province_summary(spark, base, DAY)


def channel_bounce_rate_daily(spark: SparkSession, base: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Entries, bounces and their ratio per business day and channel."""
    lg = Logs(spark, base)
    flags = (lg.entries.select(local_date(F.col("ts"), tz).alias("day"), "ch", F.lit(1).alias("e"), F.lit(0).alias("b"))
             .unionByName(lg.bounces.select(local_date(F.col("ts"), tz).alias("day"), "ch",
                                            F.lit(0).alias("e"), F.lit(1).alias("b"))))
    return (flags.groupBy("day", "ch").agg(F.sum("e").cast("bigint").alias("entries"),
                                           F.sum("b").cast("bigint").alias("bounces"))
            .withColumn("bounce_rate", F.col("bounces") / F.col("entries")))


def new_devices_daily(spark: SparkSession, base: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Distinct active devices and devices claiming 'new' (repaired) per day and channel."""
    lg = Logs(spark, base)
    return (lg.repaired.withColumn("day", local_date(F.col("ts"), tz)).groupBy("day", "ch")
            .agg(F.countDistinct("mid").alias("active_devices"),
                 F.countDistinct(F.when(F.col("is_new") == "1", F.col("mid"))).alias("new_devices")))


def approx_daily_active_devices(spark: SparkSession, base: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Estimated distinct devices per day and channel, in bounded memory per group."""
    lg = Logs(spark, base)
    return (lg.repaired.withColumn("day", local_date(F.col("ts"), tz)).groupBy("day", "ch")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("mid", SKETCH_BITS)).cast("double").alias("devices_est")))


def approx_hourly_unique_visitors(spark: SparkSession, base: str, tz: str = BUSINESS_TZ) -> DataFrame:
    lg = Logs(spark, base)
    return (lg.entries.withColumn("hour", format_local(F.col("ts"), tz, "yyyy-MM-dd HH:00:00"))
            .groupBy("hour", "ch").agg(F.hll_sketch_estimate(F.hll_sketch_agg("mid", SKETCH_BITS)).cast("double").alias("visitors_est")))


def approx_daily_province_orders(spark: SparkSession, base: str) -> DataFrame:
    return (Warehouse(spark, base).order_wide.groupBy("create_date", "province_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", SKETCH_BITS)).cast("double").alias("orders_est"),
                 F.sum("split_total_amount").cast("decimal(26,2)").alias("amount")))


def approx_daily_sku_buyers(spark: SparkSession, base: str) -> DataFrame:
    return (Warehouse(spark, base).order_wide.groupBy("create_date", "sku_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).cast("double").alias("buyers_est"),
                 F.count(F.lit(1)).alias("lines")))


def sku_conversion_daily(spark: SparkSession, base: str) -> DataFrame:
    """Click-to-cart and click-to-order ratios per SKU and day."""
    d = daily_product_summary(spark, base).filter(F.col("click_ct") > 0)
    return d.select(F.to_date(F.substring("stt", 1, 10)).alias("day"), "sku_id", "click_ct", "cart_ct", "order_ct",
                    "paid_order_ct", (F.col("cart_ct") / F.col("click_ct")).alias("cart_per_click"),
                    (F.col("order_ct") / F.col("click_ct")).alias("order_per_click"))


def category_refund_rate(spark: SparkSession, base: str) -> DataFrame:
    """Refunded share of the ordered amount per third-level category."""
    w = Warehouse(spark, base)
    ordered = w.order_wide.select("category3_id", F.col("split_total_amount").alias("o"), F.lit(None).cast("decimal(16,2)").alias("r"))
    refunds = lookup(M.routed_measures(w.routed)["refund"], w.dims["sku"], "sku_id", "k_")
    refunded = refunds.select(F.col("k_category3_id").alias("category3_id"), F.lit(None).cast("decimal(16,2)").alias("o"),
                              F.col("refund_amount").alias("r"))
    agg = (ordered.unionByName(refunded).groupBy("category3_id")
           .agg(F.coalesce(F.sum("o"), F.lit(0)).cast("decimal(26,2)").alias("ordered_amount"),
                F.coalesce(F.sum("r"), F.lit(0)).cast("decimal(26,2)").alias("refunded_amount")))
    named = lookup(agg, w.dims["category3"], "category3_id", "c_")
    rate = F.when(F.col("ordered_amount") != 0, F.col("refunded_amount").cast("double") / F.col("ordered_amount").cast("double"))
    return named.select("category3_id", F.col("c_name").alias("category3_name"), "ordered_amount", "refunded_amount",
                        rate.alias("refund_rate"))


def spu_comment_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Good-review share per SPU, SPU taken from the SKU dimension."""
    w = Warehouse(spark, base)
    comments = lookup(M.routed_measures(w.routed)["comment"], w.dims["sku"], "sku_id", "k_")
    agg = (comments.groupBy(F.col("k_spu_id").alias("spu_id"))
           .agg(F.sum("comment_ct").cast("bigint").alias("comments"), F.sum("good_comment_ct").cast("bigint").alias("good_comments")))
    named = lookup(agg, w.dims["spu"], "spu_id", "s_")
    return named.select("spu_id", F.col("s_spu_name").alias("spu_name"), "comments", "good_comments",
                        (F.col("good_comments") / F.col("comments")).alias("good_ratio"))


def hourly_product_summary(spark: SparkSession, base: str) -> DataFrame:
    """Product statistics per business hour (the offset zone keeps hours epoch-aligned)."""
    return product_summary(spark, base, "1 hour")


def province_payment_daily(spark: SparkSession, base: str) -> DataFrame:
    """Paid amount, paid orders and paying buyers per province and payment day."""
    pw = Warehouse(spark, base).payment_wide
    return (pw.withColumn("pay_date", local_date(F.col("payment_event_ts")))
            .groupBy("pay_date", "province_id")
            .agg(F.max("province_name").alias("province_name"),
                 F.sum("split_total_amount").cast("decimal(26,2)").alias("paid_amount"),
                 F.countDistinct("order_id").alias("paid_orders"),
                 F.countDistinct("user_id").alias("buyers")))


def keyword_summary(spark: SparkSession, base: str, size: str = "10 seconds") -> DataFrame:
    """Counts of the words people search for, and of those in the products they click, put in the cart and order."""
    w, lg = Warehouse(spark, base), Logs(spark, base)
    measures = M.product_measures(lg.pages, lg.displays, w.routed, w.order_wide, w.payment_wide)
    counted = S.product_window_agg(measures.where(F.col("source").isin("click", "cart", "order")), size)
    return S.keyword_stats(lg.pages, lookup(counted, w.dims["sku"], "sku_id", "k_").withColumnRenamed("k_sku_name", "name"), size)
