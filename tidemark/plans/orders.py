"""Jobs that audit orders against payments, lines and the catalogue's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes as C
from tidemark.operators import history as H
from tidemark.operators import orders as O
from tidemark.operators.wide import DIM_SKU
from tidemark.plans import changes as PC
from tidemark.plans.wide import Warehouse
from tidemark.session import materialize


def dimension_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each dimension row, for joins as of a fact's own time."""
    dims = PC.routed(spark, base).where(F.col("sink_type") == C.DIMENSION_SINK)
    return H.dimension_versions(dims, PC.dimension_schemas(spark, base))


def order_price_audit(spark: SparkSession, base: str) -> DataFrame:
    """Order lines sold at another price than the catalogue's at that moment."""
    w = Warehouse(spark, base)
    skus = w.routed.where((F.col("sink_type") == C.DIMENSION_SINK) & (F.col("sink_table") == DIM_SKU[0]))
    return H.price_gaps(w.details, H.dimension_versions(skus, PC.dimension_schemas(spark, base)))


def order_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Every order with its lines and payments, and those the timed joins lose."""
    w = Warehouse(spark, base)
    return O.reconcile(w.orders, w.details, w.payments, w.order_wide, w.payment_wide)


def sku_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Products bought in the same order more often than chance."""
    return O.bought_together(materialize(O.baskets(Warehouse(spark, base).details), "baskets"))


def abandoned_carts(spark: SparkSession, base: str) -> DataFrame:
    """Products that buyers put in the cart and haven't ordered since, for reminders."""
    tables = F.col("table_name").isin("cart_info", "order_info", "order_detail")
    return O.abandoned_carts(materialize(PC.changelog_current_rows(spark, base).where(tables), "contents"))
