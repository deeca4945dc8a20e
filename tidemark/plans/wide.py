"""Order-wide and payment-wide jobs and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json import parse_object_map
from tidemark.operators import changes as C
from tidemark.operators import wide as W
from tidemark.plans import changes as PC
from tidemark.session import materialize

ORDER_COLUMNS = list(W.ORDER_FIELDS) + ["create_ts", "create_date", "create_hour"]
DETAIL_COLUMNS = list(W.DETAIL_FIELDS) + ["create_ts"]
PAYMENT_COLUMNS = list(W.PAYMENT_FIELDS) + ["event_ts"]


class Warehouse:
    """The routed change feed of one input folder and the frames derived from it.

    Frames are built lazily; the ones several branches read are materialised once
    in the checkpoint folder (see :func:`tidemark.session.materialize`).
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def routed(self) -> DataFrame:
        """Routed changes, written once and shared by every fact and dimension branch."""
        def build():
            cols = ["seq", "sink_type", "sink_table", "table_name", "type", "data", "source_ts", "captured_at"]
            table = materialize(PC.routed(self.spark, self.base).select(*cols), "routed")
            return table.withColumn("data_map", parse_object_map(F.col("data")))
        return self._get("routed", build)

    @property
    def upserts(self) -> DataFrame:
        """Current dimension cells, written once and read by every lookup."""
        return self._get("upserts", lambda: materialize(C.upsert_dimensions(
            self.routed.filter(F.col("sink_type") == C.DIMENSION_SINK),
            PC.dimension_schemas(self.spark, self.base)), "dimension_cells"))

    def dim(self, spec) -> DataFrame:
        table, columns = spec
        return self._get("dim:" + table, lambda: C.dimension_frame(self.upserts, table, columns))

    @property
    def dims(self) -> dict[str, DataFrame]:
        return {"user": self.dim(W.DIM_USER), "province": self.dim(W.DIM_PROVINCE), "sku": self.dim(W.DIM_SKU),
                "spu": self.dim(W.DIM_SPU), "trademark": self.dim(W.DIM_TRADEMARK),
                "category3": self.dim(W.DIM_CATEGORY3)}

    @property
    def orders(self) -> DataFrame:
        return self._get("orders", lambda: W.parse_orders(W.typed_facts(self.routed, "dwd_order_info", W.ORDER_FIELDS)))

    @property
    def details(self) -> DataFrame:
        return self._get("details", lambda: W.parse_order_details(
            W.typed_facts(self.routed, "dwd_order_detail", W.DETAIL_FIELDS)))

    @property
    def payments(self) -> DataFrame:
        return self._get("payments", lambda: W.parse_payments(
            W.typed_facts(self.routed, "dwd_payment_info", W.PAYMENT_FIELDS)))

    @property
    def order_wide(self) -> DataFrame:
        return self._get("order_wide", lambda: materialize(
            W.order_wide(self.orders, self.details, self.dims), "order_wide"))

    @property
    def payment_wide(self) -> DataFrame:
        return self._get("payment_wide", lambda: W.payment_wide(self.payments, self.order_wide))


def typed_orders(spark: SparkSession, base: str) -> DataFrame:
    return Warehouse(spark, base).orders.select(*ORDER_COLUMNS)


def typed_order_details(spark: SparkSession, base: str) -> DataFrame:
    return Warehouse(spark, base).details.select(*DETAIL_COLUMNS)


def typed_payments(spark: SparkSession, base: str) -> DataFrame:
    return Warehouse(spark, base).payments.select(*PAYMENT_COLUMNS)


def order_detail_join(spark: SparkSession, base: str) -> DataFrame:
    w = Warehouse(spark, base)
    return (W.join_order_details(w.orders, w.details)
            .select(F.col("d_id").alias("detail_id"), F.col("id").alias("order_id"), F.col("d_sku_id").alias("sku_id"),
                    F.col("create_ts").alias("order_create_ts"), F.col("d_create_ts").alias("detail_create_ts")))


def order_wide(spark: SparkSession, base: str) -> DataFrame:
    return Warehouse(spark, base).order_wide.select(*W.ORDER_WIDE_COLUMNS)


def payment_wide(spark: SparkSession, base: str) -> DataFrame:
    return Warehouse(spark, base).payment_wide.select(*W.PAYMENT_WIDE_COLUMNS)


def order_lines_missing_dimensions(spark: SparkSession, base: str) -> DataFrame:
    return W.missing_dimensions(Warehouse(spark, base).order_wide)


def trademark_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders, quantity and exact amount per order day and trademark."""
    return (Warehouse(spark, base).order_wide.groupBy("create_date", "tm_id")
            .agg(F.max("tm_name").alias("tm_name"), F.countDistinct("order_id").alias("order_count"),
                 F.sum("sku_num").alias("sku_num"), F.sum("split_total_amount").cast("decimal(26,2)").alias("amount")))


def gender_age_sales(spark: SparkSession, base: str) -> DataFrame:
    """Orders, buyers and amount by buyer gender and ten-year age band."""
    band = (F.floor(F.col("user_age") / 10) * 10).cast("int")
    return (Warehouse(spark, base).order_wide.withColumn("age_band", band).groupBy("user_gender", "age_band")
            .agg(F.countDistinct("order_id").alias("order_count"), F.countDistinct("user_id").alias("buyers"),
                 F.sum("split_total_amount").cast("decimal(26,2)").alias("amount")))


def payment_delay_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Seconds from order to payment per payment type, each payment counted once."""
    per_payment = (Warehouse(spark, base).payment_wide
                   .groupBy("payment_id")
                   .agg(F.any_value("payment_type").alias("payment_type"),
                        F.any_value("total_amount").alias("total_amount"),
                        F.any_value((F.unix_millis("payment_event_ts") - F.unix_millis("order_create_ts")) / 1000.0)
                        .alias("delay_s")))
    return (per_payment.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("payments"), F.avg("delay_s").alias("avg_delay_s"),
                 F.max("delay_s").alias("max_delay_s"), F.sum("total_amount").cast("decimal(26,2)").alias("amount")))
