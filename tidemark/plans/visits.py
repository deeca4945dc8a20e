"""Jobs over visits: sessions, the purchase funnel and device retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import logs as L
from tidemark.operators import visits as V
from tidemark.plans import logs
from tidemark.plans.wide import Warehouse
from tidemark.session import materialize


def visit_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each visit: where it began and ended, how many pages, how long."""
    return V.sessions(V.with_visit(logs.pages(spark, base)))


def purchase_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    """How far visits get from product page to payment, per channel and business day."""
    pages = V.with_visit(logs.pages(spark, base)).select(
        "visit", "log_offset", "ts", "mid", "uid", "ch", "is_new", "page_id", "during_time")
    return V.funnel(materialize(pages, "visit_pages"))


def device_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many new devices come back on later days."""
    return V.retention(logs.repaired_logs(spark, base))


def display_click_rate(spark: SparkSession, base: str) -> DataFrame:
    """How often a displayed product is opened next, by kind of display and place in the list."""
    # The new flag plays no part, so it isn't repaired.
    messages = materialize(L.page_logs(L.clean_messages(logs.parsed_logs(spark, base)), with_page_only=False).select(
        "log_offset", "mid", "ts", "has_page", "is_entry", "page_id", "item_type", "item", "displays"), "page_messages")
    return V.display_clicks(messages, messages.where("has_page"))


def order_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Which visit and channel brought each order: the buyer's last visit before it."""
    visits = materialize(visit_sessions(spark, base), "visits")
    return V.attribute_orders(Warehouse(spark, base).orders, visits)
