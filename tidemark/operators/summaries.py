"""Windowed summaries: visitor, product and province statistics.

Windows are tumbling and half-open. Sums combine map-side; exact distinct counts use
``count(DISTINCT)`` in batch, and ``size(collect_set)`` in streams, where Spark does
not allow distinct aggregates (a ten-second window bounds those sets).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import BUSINESS_TZ
from tidemark.functions.time import DAY, stat_time, window_key, window_text
from tidemark.operators.measures import PRODUCT_COUNTS, PRODUCT_IDS, PRODUCT_MONEY, VISITOR_KEYS, VISITOR_MEASURES
from tidemark.operators.wide import lookup

VISITOR_STATS = ["stt", "edt", *VISITOR_KEYS, *VISITOR_MEASURES, "ts"]
PRODUCT_STATS = ["stt", "edt", "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id", "tm_name",
                 "category3_id", "category3_name", "display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num",
                 "order_amount", "order_ct", "payment_amount", "paid_order_ct", "refund_order_ct", "refund_amount",
                 "comment_ct", "good_comment_ct", "ts"]
PROVINCE_KEYS = ["province_id", "province_name", "province_area_code", "province_iso_code", "province_3166_2_code"]
PROVINCE_STATS = ["stt", "edt", *PROVINCE_KEYS, "order_amount", "order_count", "ts"]


def exact_distinct(col: str, streaming: bool):
    """Exact distinct count of non-null values that also works in streaming aggregates."""
    return F.size(F.collect_set(col)) if streaming else F.countDistinct(col)


def visitor_stats(measures: DataFrame, size: str = "10 seconds", tz: str = BUSINESS_TZ) -> DataFrame:
    """Per window and (vc, ch, ar, is_new): summed measures; ts is the least measure time."""
    agg = (measures.groupBy(window_key(F.col("ts"), size, tz).alias("_w"), *VISITOR_KEYS)
           .agg(*[F.sum(m).alias(m) for m in VISITOR_MEASURES], F.min("ts").alias("_ts")))
    stt, edt = window_text(F.col("_w"), size, tz)
    return agg.select(stt.alias("stt"), edt.alias("edt"), *VISITOR_KEYS, *VISITOR_MEASURES,
                      F.unix_millis("_ts").alias("ts"))


def product_stats(measures: DataFrame, dims: dict[str, DataFrame], size: str = "10 seconds",
                  tz: str = BUSINESS_TZ) -> DataFrame:
    """Per window and SKU: summed counts and exact money, distinct order counts, then
    SKU, SPU, trademark and category names (looked up after aggregating)."""
    return enrich_products(product_window_agg(measures, size, tz), dims, size, tz)


def product_window_agg(measures: DataFrame, size: str = "10 seconds", tz: str = BUSINESS_TZ) -> DataFrame:
    """Per window (``_w``) and SKU: the summed and distinct-counted product measures.

    In batch, only the rows that carry an order id are made distinct, and then count like any other
    measure; several distinct counts in one aggregate would multiply all rows.
    """
    window = window_key(F.col("ts"), size, tz).alias("_w")
    total = lambda m, kind: F.coalesce(F.sum(m), F.lit(0)).cast(kind).alias(m)
    sums = [*[total(m, "bigint") for m in PRODUCT_COUNTS + ["comment_ct", "good_comment_ct"]],
            *[total(m, "decimal(26,2)") for m in PRODUCT_MONEY]]
    orders = dict(zip(["order_ct", "paid_order_ct", "refund_order_ct"], PRODUCT_IDS))
    if measures.isStreaming:
        distinct = [exact_distinct(c, True).cast("bigint").alias(n) for n, c in orders.items()]
        return measures.groupBy(window, "sku_id").agg(*sums, *distinct, F.min("ts").alias("_ts"))
    keyed = measures.select("*", window)
    ids = keyed.filter(F.col("source").isin("order", "payment", "refund"))
    for name, column in orders.items():
        once = ids.filter(F.col(column).isNotNull()).select("_w", "sku_id", column).distinct()
        keyed = keyed.unionByName(once.select("_w", "sku_id", F.lit(1).alias(name)), allowMissingColumns=True)
    return keyed.groupBy("_w", "sku_id").agg(*sums, *[total(n, "bigint") for n in orders], F.min("ts").alias("_ts"))


def enrich_products(agg: DataFrame, dims: dict[str, DataFrame], size: str, tz: str) -> DataFrame:
    j = lookup(agg, dims["sku"], "sku_id", "k_")
    j = lookup(j, dims["spu"], "k_spu_id", "s_")
    j = lookup(j, dims["trademark"], "k_tm_id", "t_")
    j = lookup(j, dims["category3"], "k_category3_id", "c_")
    stt, edt = window_text(F.col("_w"), size, tz)
    named = {"stt": stt, "edt": edt, "sku_name": F.col("k_sku_name"), "sku_price": F.col("k_price"),
             "spu_id": F.col("k_spu_id"), "spu_name": F.col("s_spu_name"), "tm_id": F.col("k_tm_id"),
             "tm_name": F.col("t_tm_name"), "category3_id": F.col("k_category3_id"),
             "category3_name": F.col("c_name"), "ts": F.unix_millis("_ts")}
    return j.select(*[(named[c] if c in named else F.col(c)).alias(c) for c in PRODUCT_STATS])


PROVINCE_SQL = """
SELECT
  w AS _w,
  province_id, province_name, province_area_code, province_iso_code, province_3166_2_code,
  CAST(sum(split_total_amount) AS DECIMAL(26,2)) AS order_amount,
  CAST({distinct_orders} AS BIGINT) AS order_count,
  unix_timestamp() * 1000 AS ts
FROM (SELECT {window_expr} AS w, * FROM {view})
GROUP BY w, province_id, province_name, province_area_code, province_iso_code, province_3166_2_code
"""


def province_stats(spark: SparkSession, order_wide: DataFrame, size: str = "10 seconds",
                   tz: str = BUSINESS_TZ, event_time: str = "order_create_ts") -> DataFrame:
    """Per window and province: exact order amount and distinct orders, as SQL over a view.

    ``ts`` is the time the row was computed. The view may be a stream.
    """
    view = f"order_wide_{abs(hash((id(order_wide), size))) % 10**9}"
    order_wide.createOrReplaceTempView(view)
    if size == DAY:
        window_expr = (f"to_date(convert_timezone(current_timezone(), '{tz}', "
                       f"cast({event_time} AS TIMESTAMP_NTZ)))")
    else:
        window_expr = f"window({event_time}, '{size}')"
    distinct = "size(collect_set(order_id))" if order_wide.isStreaming else "count(DISTINCT order_id)"
    agg = spark.sql(PROVINCE_SQL.format(distinct_orders=distinct, window_expr=window_expr, view=view))
    stt, edt = window_text(F.col("_w"), size, tz)
    return agg.select(stt.alias("stt"), edt.alias("edt"), *PROVINCE_KEYS, "order_amount", "order_count", "ts")


def words(text: Column) -> Column:
    """The distinct words of a text in lower case: runs of letters, marks and digits of any script."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))


def keyword_stats(pages: DataFrame, products: DataFrame, size: str = "10 seconds", tz: str = BUSINESS_TZ) -> DataFrame:
    """Per window and word: searches for it, and clicks, cart entries and orders of products named with it.

    ``products`` are windowed product counts (``_w``) with the product's ``name``. A text counts once per word.
    """
    searches = pages.where((F.col("item_type") == "keyword") & F.col("ts").isNotNull()).select(
        window_key(F.col("ts"), size, tz).alias("_w"), F.explode(words(F.col("item"))).alias("keyword"),
        F.lit("SEARCH").alias("source"), F.lit(1).cast("bigint").alias("ct"))
    counts = F.array(*[F.struct(F.lit(source).alias("source"), F.col(column).alias("ct"))
                       for source, column in (("CLICK", "click_ct"), ("CART", "cart_ct"), ("ORDER", "order_ct"))])
    named = (products.select("_w", "name", F.explode(counts).alias("_c")).where("_c.ct > 0")
             .select("_w", F.explode(words(F.col("name"))).alias("keyword"), "_c.source", "_c.ct"))
    total = searches.unionByName(named).groupBy("_w", "keyword", "source").agg(F.sum("ct").alias("ct"))
    stt, edt = window_text(F.col("_w"), size, tz)
    return total.select("keyword", "ct", "source", stt.alias("stt"), edt.alias("edt"), stat_time().alias("ts"))
