from datetime import timedelta

from pyspark.sql import functions as F

from tests.conftest import T0
from tidemark.operators import wide as W


def _ts(s):
    return T0 + timedelta(seconds=s)


def test_order_line_interval_is_inclusive(spark):
    orders = spark.createDataFrame([(1, _ts(100))], "id long, create_ts timestamp")
    lines = spark.createDataFrame([(i, 1, _ts(s)) for i, s in [(10, 94), (11, 95), (12, 105), (13, 106)]] + [(14, 2, _ts(100))],
                                  "id long, order_id long, create_ts timestamp")
    got = sorted(r.d_id for r in W.join_order_details(orders, lines).collect())
    assert got == [11, 12]


def test_payment_interval_looks_back_fifteen_minutes(spark):
    pays = spark.createDataFrame([(1, 7, 3, "1.00", "s", "1101", "t", "c", _ts(1000))],
                                 "id long, order_id long, user_id long, total_amount string, subject string, "
                                 "payment_type string, create_time string, callback_time string, event_ts timestamp")
    pays = pays.withColumn("total_amount", F.col("total_amount").cast("decimal(16,2)"))
    wide = spark.createDataFrame([(d, 7, _ts(s)) for d, s in [(1, 99), (2, 100), (3, 1005), (4, 1006)]],
                                 "detail_id long, order_id long, order_create_ts timestamp")
    for c in W.ORDER_WIDE_COLUMNS:
        if c not in wide.columns:
            wide = wide.withColumn(c, F.lit(None).cast("string"))
    got = sorted(r.detail_id for r in W.payment_wide(pays, wide).collect())
    assert got == [2, 3]


def test_lookup_keeps_rows_with_missing_keys(spark):
    facts = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "k long, dim_key long")
    dim = spark.createDataFrame([(10, "ten")], "id long, name string")
    got = {r.k: (r.d_name, r.d_found) for r in W.lookup(facts, dim, "dim_key", "d_").collect()}
    assert got == {1: ("ten", True), 2: (None, False), 3: (None, False)}


def test_missing_dimension_audit_skips_children_of_unknown_skus(spark):
    flags = ["user_found", "province_found", "sku_found", "spu_found", "trademark_found", "category3_found"]
    rows = [(1, 5, 6, 7, 8, 9, 10, True, False, True, False, True, True),
            (2, 5, 6, 70, 8, 9, 10, True, True, False, False, False, False)]
    wide = spark.createDataFrame(rows, "detail_id long, user_id long, province_id long, sku_id long, spu_id long, "
                                       "tm_id long, category3_id long, " + ", ".join(f"{f} boolean" for f in flags))
    got = sorted((r.detail_id, r.dimension, r.key_value) for r in W.missing_dimensions(wide).collect())
    assert got == [(1, "province", 6), (1, "spu", 8), (2, "sku", 70)]
