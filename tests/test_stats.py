from datetime import timedelta

from pyspark.sql import functions as F

from tests.conftest import T0
from tidemark.functions.time import DAY
from tidemark.operators import measures as M
from tidemark.operators import summaries as S


def _product_rows(spark, rows):
    """rows: (source, sku, second, order_amount, order_id)."""
    df = spark.createDataFrame([(s, k, T0 + timedelta(seconds=t), a, o) for s, k, t, a, o in rows],
                               "source string, sku_id long, ts timestamp, order_amount string, order_id long")
    out = df.withColumn("order_amount", F.col("order_amount").cast("decimal(16,2)"))
    for c in M.PRODUCT_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("decimal(16,2)" if c.endswith("amount") else "bigint"))
    return out.select(*M.PRODUCT_COLUMNS)


def test_two_lines_of_one_order_count_once(spark):
    ms = _product_rows(spark, [("order", 7, 1, "1.10", 5), ("order", 7, 2, "2.20", 5)])
    empty = spark.createDataFrame([], "id long")
    dims = {k: empty for k in ["sku", "spu", "trademark", "category3"]}
    dims["sku"] = spark.createDataFrame([], "id long, sku_name string, price decimal(16,2), spu_id long, tm_id long, category3_id long")
    dims["spu"] = spark.createDataFrame([], "id long, spu_name string")
    dims["trademark"] = spark.createDataFrame([], "id long, tm_name string")
    dims["category3"] = spark.createDataFrame([], "id long, name string")
    r = S.product_stats(ms, dims).first()
    assert (r.order_ct, str(r.order_amount), r.click_ct, str(r.refund_amount), r.paid_order_ct) == (1, "3.30", 0, "0.00", 0)


def test_window_bounds_are_half_open_and_local(spark):
    df = spark.createDataFrame([(T0 + timedelta(milliseconds=9999),), (T0 + timedelta(seconds=10),)], "ts timestamp")
    measures = df.select(F.lit(1).alias("x"), "ts", *[F.lit("k").alias(k) for k in M.VISITOR_KEYS],
                         *[F.lit(1).cast("bigint").alias(m) for m in M.VISITOR_MEASURES])
    rows = sorted((r.stt, r.edt, r.ts) for r in S.visitor_stats(measures).collect())
    assert rows == [("2024-05-01 08:00:00", "2024-05-01 08:00:10", 1714521609999),
                    ("2024-05-01 08:00:10", "2024-05-01 08:00:20", 1714521610000)]
    day = S.visitor_stats(measures, DAY).collect()
    assert [(r.stt, r.edt, r.pv_ct) for r in day] == [("2024-05-01 00:00:00", "2024-05-02 00:00:00", 2)]
