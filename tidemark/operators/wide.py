"""Typed facts, interval joins and dimension lookups that build the wide tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import BUSINESS_TZ
from tidemark.functions.json import map_get
from tidemark.functions.time import age_years, date_and_hour, parse_local_time

MONEY = "decimal(16,2)"

ORDER_FIELDS = {
    "id": "bigint", "province_id": "bigint", "user_id": "bigint", "order_status": "string",
    "total_amount": MONEY, "activity_reduce_amount": MONEY, "coupon_reduce_amount": MONEY,
    "original_total_amount": MONEY, "feight_fee": MONEY,
    "expire_time": "string", "create_time": "string", "operate_time": "string",
}
DETAIL_FIELDS = {
    "id": "bigint", "order_id": "bigint", "sku_id": "bigint", "sku_name": "string", "sku_num": "bigint",
    "order_price": MONEY, "split_total_amount": MONEY, "split_activity_amount": MONEY,
    "split_coupon_amount": MONEY, "create_time": "string",
}
PAYMENT_FIELDS = {
    "id": "bigint", "order_id": "bigint", "user_id": "bigint", "payment_type": "string",
    "subject": "string", "total_amount": MONEY, "create_time": "string", "callback_time": "string",
}

# Dimension tables and the columns the lookups read, with their types.
DIM_USER = ("dim_user_info", {"gender": "string", "birthday": "string"})
DIM_PROVINCE = ("dim_base_province", {"name": "string", "area_code": "string", "iso_code": "string",
                                      "iso_3166_2": "string"})
DIM_SKU = ("dim_sku_info", {"sku_name": "string", "price": MONEY, "spu_id": "bigint", "tm_id": "bigint",
                            "category3_id": "bigint"})
DIM_SPU = ("dim_spu_info", {"spu_name": "string"})
DIM_TRADEMARK = ("dim_base_trademark", {"tm_name": "string"})
DIM_CATEGORY3 = ("dim_base_category3", {"name": "string"})

ORDER_WIDE_COLUMNS = [
    "detail_id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "province_id", "order_status",
    "user_id", "total_amount", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount",
    "feight_fee", "split_feight_fee", "split_activity_amount", "split_coupon_amount", "split_total_amount",
    "expire_time", "create_time", "operate_time", "create_date", "create_hour", "province_name",
    "province_area_code", "province_iso_code", "province_3166_2_code", "user_age", "user_gender",
    "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "category3_name",
]
_ENRICHED = ORDER_WIDE_COLUMNS[ORDER_WIDE_COLUMNS.index("province_name"):]
PAYMENT_WIDE_COLUMNS = (
    ["payment_id", "subject", "payment_type", "payment_create_time", "callback_time"]
    + ORDER_WIDE_COLUMNS[:ORDER_WIDE_COLUMNS.index("split_total_amount") + 1]
    + ["order_create_time"] + _ENRICHED)


def typed_rows(routed: DataFrame, sink_table: str, fields: dict[str, str], change: str = "insert") -> DataFrame:
    """Typed rows of one fact topic, one per routed change; quoted numbers are accepted."""
    return (routed.filter((F.col("sink_table") == sink_table) & (F.col("type") == change))
            .select("seq", "captured_at", *[map_get(F.col("data_map"), k, t).alias(k) for k, t in fields.items()])
            .filter(F.col("id").isNotNull()))


def typed_facts(routed: DataFrame, sink_table: str, fields: dict[str, str], change: str = "insert") -> DataFrame:
    """Typed rows of one fact topic, one row per ``id``: when an id repeats, the least
    seq wins. Keeps ``seq`` and ``captured_at`` of the winning change.
    """
    rows = typed_rows(routed, sink_table, fields, change)
    rest = ["captured_at", *[k for k in fields if k != "id"]]
    return (rows.groupBy("id").agg(F.min(F.struct("seq", *rest)).alias("_f"))
            .select("id", "_f.seq", *[f"_f.{c}" for c in rest]))


def parse_orders(orders: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Adds ``create_ts`` and the ``create_date``/``create_hour`` texts (NULL when unparseable)."""
    ts = parse_local_time(F.col("create_time"), tz)
    date, hour = date_and_hour(F.col("create_time"))
    return (orders.withColumn("create_ts", ts)
            .withColumn("create_date", F.when(ts.isNotNull(), date))
            .withColumn("create_hour", F.when(ts.isNotNull(), hour)))


def parse_order_details(details: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    return details.withColumn("create_ts", parse_local_time(F.col("create_time"), tz))


def parse_payments(payments: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Event time is ``create_time``, or the capture time when that is unparseable."""
    return payments.withColumn("event_ts", F.coalesce(parse_local_time(F.col("create_time"), tz), F.col("captured_at")))


def _interval(text: str):
    return F.expr(f"interval {text}")


def join_order_details(orders: DataFrame, details: DataFrame,
                       lower: str = "-5 seconds", upper: str = "5 seconds") -> DataFrame:
    """Inner interval join: a line joins its order when its time lies within
    ``[order + lower, order + upper]``, bounds included. One row per (order, line).

    Line columns come out prefixed ``d_``; order columns keep their names.
    """
    d = details.select(*[F.col(c).alias("d_" + c) for c in details.columns])
    cond = ((d["d_order_id"] == orders["id"])
            & (d["d_create_ts"] >= orders["create_ts"] + _interval(lower))
            & (d["d_create_ts"] <= orders["create_ts"] + _interval(upper)))
    return orders.join(d, cond, "inner")


def lookup(facts: DataFrame, dim: DataFrame, key: str, prefix: str) -> DataFrame:
    """Left join a dimension on ``facts[key] = dim.id``; dimension columns get ``prefix``.

    Adds ``<prefix>found``. A missing key keeps the row with NULLs. The join is left to
    adaptive execution: a small dimension becomes a broadcast at run time, and a hot
    key on the fact side is split by the skew-join handling.
    """
    d = dim.select(F.col("id").alias(prefix + "id"), F.lit(True).alias(prefix + "found"),
                   *[F.col(c).alias(prefix + c) for c in dim.columns if c != "id"])
    out = facts.join(d, facts[key] == d[prefix + "id"], "left").drop(prefix + "id")
    return out.withColumn(prefix + "found", F.coalesce(F.col(prefix + "found"), F.lit(False)))


def order_wide(orders: DataFrame, details: DataFrame, dims: dict[str, DataFrame],
               lower: str = "-5 seconds", upper: str = "5 seconds") -> DataFrame:
    """Orders joined with their lines in time, enriched with six dimensions.

    ``dims`` maps ``user, province, sku, spu, trademark, category3`` to wide dimension
    frames keyed by ``id``. The result has the declared order-wide columns plus
    ``order_create_ts`` and per-lookup ``*_found`` flags for audits.
    """
    return enrich_order_lines(join_order_details(orders, details, lower, upper), dims)


def enrich_order_lines(j: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Dimension lookups and final columns of joined (order, line) pairs."""
    j = lookup(j, dims["user"], "user_id", "u_")
    j = lookup(j, dims["province"], "province_id", "p_")
    j = lookup(j, dims["sku"], "d_sku_id", "k_")
    j = lookup(j, dims["spu"], "k_spu_id", "s_")
    j = lookup(j, dims["trademark"], "k_tm_id", "t_")
    j = lookup(j, dims["category3"], "k_category3_id", "c_")
    null_money = F.lit(None).cast(MONEY)
    cols = {
        "detail_id": F.col("d_id"), "order_id": F.col("id"), "sku_id": F.col("d_sku_id"),
        "order_price": F.col("d_order_price"), "sku_num": F.col("d_sku_num"),
        "sku_name": F.coalesce("k_sku_name", "d_sku_name"),
        "province_id": F.col("province_id"), "order_status": F.col("order_status"), "user_id": F.col("user_id"),
        "total_amount": F.col("total_amount"), "activity_reduce_amount": F.col("activity_reduce_amount"),
        "coupon_reduce_amount": F.col("coupon_reduce_amount"),
        "original_total_amount": F.col("original_total_amount"), "feight_fee": F.col("feight_fee"),
        "split_feight_fee": null_money, "split_activity_amount": F.col("d_split_activity_amount"),
        "split_coupon_amount": F.col("d_split_coupon_amount"), "split_total_amount": F.col("d_split_total_amount"),
        "expire_time": F.lit(None).cast("string"), "create_time": F.col("create_time"),
        "operate_time": F.lit(None).cast("string"), "create_date": F.col("create_date"),
        "create_hour": F.col("create_hour"), "province_name": F.col("p_name"),
        "province_area_code": F.col("p_area_code"), "province_iso_code": F.col("p_iso_code"),
        "province_3166_2_code": F.col("p_iso_3166_2"),
        "user_age": age_years(F.col("u_birthday"), F.col("create_ts")), "user_gender": F.col("u_gender"),
        "spu_id": F.col("k_spu_id"), "tm_id": F.col("k_tm_id"), "category3_id": F.col("k_category3_id"),
        "spu_name": F.col("s_spu_name"), "tm_name": F.col("t_tm_name"), "category3_name": F.col("c_name"),
    }
    extra = {"order_create_ts": F.col("create_ts"),
             **{f"{n}_found": F.col(f"{p}found") for n, p in
                [("user", "u_"), ("province", "p_"), ("sku", "k_"), ("spu", "s_"), ("trademark", "t_"),
                 ("category3", "c_")]}}
    return j.select(*[c.alias(n) for n, c in {**cols, **extra}.items()])


def payment_wide(payments: DataFrame, wide: DataFrame,
                 lower: str = "-15 minutes", upper: str = "5 seconds") -> DataFrame:
    """Payments joined with order-wide lines whose order time lies within
    ``[payment + lower, payment + upper]``; the payment's user and total win.

    Keeps ``payment_event_ts`` and ``order_create_ts`` for later measures.
    """
    p = payments.select(F.col("id").alias("payment_id"), F.col("order_id").alias("p_order_id"),
                        F.col("user_id").alias("p_user_id"), F.col("total_amount").alias("p_total_amount"),
                        "subject", "payment_type", F.col("create_time").alias("payment_create_time"),
                        "callback_time", F.col("event_ts").alias("payment_event_ts"))
    cond = ((wide["order_id"] == p["p_order_id"])
            & (wide["order_create_ts"] >= p["payment_event_ts"] + _interval(lower))
            & (wide["order_create_ts"] <= p["payment_event_ts"] + _interval(upper)))
    j = p.join(wide, cond, "inner")
    named = {c: F.col(c) for c in PAYMENT_WIDE_COLUMNS}
    named.update({"user_id": F.col("p_user_id"), "total_amount": F.col("p_total_amount"),
                  "order_create_time": F.col("create_time")})
    return j.select(*[c.alias(n) for n, c in named.items()], "payment_event_ts", "order_create_ts")


def missing_dimensions(wide: DataFrame) -> DataFrame:
    """One row per failed lookup of an order-wide line: detail_id, dimension, key_value.

    SPU, trademark and category are only looked up when the SKU was found.
    """
    checks = [("user", "user_id", None), ("province", "province_id", None), ("sku", "sku_id", None),
              ("spu", "spu_id", "sku_found"), ("trademark", "tm_id", "sku_found"),
              ("category3", "category3_id", "sku_found")]
    misses = []
    for name, key, needs in checks:
        miss = F.col(key).isNotNull() & ~F.col(f"{name}_found")
        if needs:
            miss = miss & F.col(needs)
        misses.append(F.when(miss, F.struct(F.lit(name).alias("dimension"), F.col(key).alias("key_value"))))
    return (wide.select("detail_id", F.explode(F.filter(F.array(*misses), lambda x: x.isNotNull())).alias("_m"))
            .select("detail_id", "_m.dimension", "_m.key_value"))
