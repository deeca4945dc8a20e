"""Orders reconciled with their lines and payments, products bought together, and carts left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import json_decimal, json_long, json_string
from tidemark.functions.time import parse_local_time


def _marked(rows: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    """Add ``_lost``: 1 where no row of ``kept`` has the id, else 0."""
    found = kept.select(F.col(key).alias("id")).distinct().withColumn("_kept", F.lit(1))
    return rows.join(found, "id", "left").withColumn("_lost", 1 - F.coalesce("_kept", F.lit(0)))


def reconcile(orders: DataFrame, details: DataFrame, payments: DataFrame, order_wide: DataFrame,
              payment_wide: DataFrame) -> DataFrame:
    """One row per order id of any input: its amounts, lines and payments, and those the wide tables lack.

    Lines and payments without an order id share one row.
    """
    parts = [
        orders.select(F.col("id").alias("order_id"), F.lit(True).alias("has"), "total_amount", "feight_fee"),
        _marked(details, order_wide, "detail_id").select(
            "order_id", F.lit(1).alias("line"), F.col("split_total_amount").alias("line_paid"), F.col("_lost").alias("lost_line")),
        _marked(payments, payment_wide, "payment_id").select(
            "order_id", F.lit(1).alias("payment"), F.col("total_amount").alias("paid"), F.col("_lost").alias("lost_payment")),
    ]
    every = parts[0].unionByName(parts[1], True).unionByName(parts[2], True)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(26,2)")
    gap = lambda c: c.cast("decimal(27,2)")
    return (every.groupBy("order_id").agg(
                F.coalesce(F.max("has"), F.lit(False)).alias("has_order"), F.max("total_amount").alias("total_amount"),
                F.max("feight_fee").alias("feight_fee"), count("line").alias("lines"), money("line_paid").alias("line_amount"),
                count("lost_line").alias("lost_lines"), count("payment").alias("payments"), money("paid").alias("paid_amount"),
                count("lost_payment").alias("lost_payments"))
            .withColumn("line_gap", gap(F.col("total_amount") - F.col("feight_fee") - F.col("line_amount")))
            .withColumn("payment_gap", gap(F.col("total_amount") - F.col("paid_amount"))))


def baskets(details: DataFrame) -> DataFrame:
    """The distinct products of each order."""
    return details.select("order_id", "sku_id").dropna().distinct()


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their lift over chance; ``lines`` are :func:`baskets`."""
    holding = lines.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    total = lines.agg(F.countDistinct("order_id").cast("double")).scalar()
    side = lambda frame, s: frame.withColumnsRenamed({"sku_id": f"sku_{s}", "orders": f"orders_{s}"})
    pairs = (side(lines, "a").join(side(lines, "b"), "order_id").where("sku_a < sku_b")
             .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_both")))
    lift = F.col("orders_both") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(side(holding, "a"), "sku_a").join(side(holding, "b"), "sku_b")
            .select("sku_a", "sku_b", "orders_both", "orders_a", "orders_b", lift.alias("lift")))


def abandoned_carts(contents: DataFrame) -> DataFrame:
    """Products put in a cart and not ordered since; ``contents`` are the current rows of the source tables.

    A cart row stays open unless its buyer's last order of the product was made at its time or later. Only that
    last order matters, so orders are reduced to one row per buyer and product before the join.
    """
    table = lambda name: contents.where(F.col("table_name") == name).select("id", F.try_parse_json("row").alias("_v"))
    read = lambda getter, *names: [getter(F.col("_v"), f"$.{n}").alias(n) for n in names]
    made = parse_local_time(json_string(F.col("_v"), "$.create_time"))
    orders = table("order_info").select(F.col("id").alias("order_id"), *read(json_long, "user_id"), made.alias("_ordered"))
    last = (table("order_detail").select(*read(json_long, "order_id", "sku_id")).distinct()
            .join(orders.where("_ordered is not null"), "order_id").groupBy("user_id", "sku_id").agg(F.max("_ordered").alias("_last")))
    carts = table("cart_info").select(*read(json_long, "user_id", "sku_id", "sku_num"), *read(json_decimal, "cart_price"),
                                      made.alias("added")).dropna(subset=["user_id", "sku_id", "added"])
    still_open = carts.join(last, ["user_id", "sku_id"], "left").where("_last is null or _last < added")
    total = lambda value, kind: F.coalesce(F.sum(value), F.lit(0)).cast(kind)
    return still_open.groupBy("user_id", "sku_id").agg(
        F.count(F.lit(1)).alias("cart_rows"), total(F.col("sku_num"), "bigint").alias("sku_num"),
        total((F.col("cart_price") * F.col("sku_num")).cast("decimal(26,2)"), "decimal(26,2)").alias("amount"),
        F.min("added").alias("first_added"), F.max("added").alias("last_added"))
