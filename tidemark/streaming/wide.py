"""Streaming order-wide and payment-wide jobs: stream-stream interval joins, then
lookups against the newest dimension snapshot in every micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import wide as W
from tidemark.streaming.topics import for_each_batch, publish_batch, write_batch

ORDER_WIDE_TOPIC = W.ORDER_WIDE_COLUMNS + ["order_create_ts"]
PAYMENT_WIDE_TOPIC = W.PAYMENT_WIDE_COLUMNS + ["payment_event_ts", "order_create_ts"]


def with_data_map(facts: DataFrame) -> DataFrame:
    return facts.withColumn("data_map", F.try_parse_json("data").try_cast("map<string,variant>"))


def order_wide_stream(facts: DataFrame, dims: Callable[[], dict[str, DataFrame]], out: str, checkpoint: str,
                      delay: str = "5 seconds", lower: str = "-5 seconds", upper: str = "5 seconds",
                      json_topic: str | None = None):
    """Start the order-wide stream over the routed fact topic.

    Orders and lines are watermarked ``delay`` behind their newest create time and joined
    within ``[lower, upper]``; Spark drops join state once the watermark passes the
    range. A line or order re-inserted under the same id within the watermark counts
    once. ``dims()`` returns the current dimension frames and is called per batch.
    ``json_topic`` also receives the rows as JSON.
    """
    routed = with_data_map(facts)
    orders = W.parse_orders(W.typed_rows(routed, "dwd_order_info", W.ORDER_FIELDS)).filter(
        F.col("create_ts").isNotNull()).withWatermark("create_ts", delay).dropDuplicatesWithinWatermark(["id"])
    details = W.parse_order_details(W.typed_rows(routed, "dwd_order_detail", W.DETAIL_FIELDS)).filter(
        F.col("create_ts").isNotNull())
    details = (details.select(*[F.col(c).alias("d_" + c) for c in details.columns])
               .withWatermark("d_create_ts", delay).dropDuplicatesWithinWatermark(["d_id"]))
    cond = ((details["d_order_id"] == orders["id"])
            & (details["d_create_ts"] >= orders["create_ts"] + F.expr(f"interval {lower}"))
            & (details["d_create_ts"] <= orders["create_ts"] + F.expr(f"interval {upper}")))
    pairs = orders.join(details, cond, "inner")

    def sink(batch: DataFrame, batch_id: int) -> None:
        wide = W.enrich_order_lines(batch, dims()).select(*ORDER_WIDE_TOPIC).persist()
        publish_batch(wide.select(*W.ORDER_WIDE_COLUMNS), json_topic, batch_id)
        write_batch(wide, out, batch_id)
        wide.unpersist()
    return for_each_batch(pairs, sink, checkpoint, "order_wide")


def payment_wide_stream(facts: DataFrame, order_wide: DataFrame, out: str, checkpoint: str,
                        delay: str = "5 seconds", lower: str = "-15 minutes", upper: str = "5 seconds",
                        json_topic: str | None = None):
    """Start the payment-wide stream: payments joined with order-wide rows up to
    ``-lower`` before them; both inputs watermarked ``delay`` behind.
    ``json_topic`` also receives the rows as JSON."""
    payments = W.parse_payments(W.typed_rows(with_data_map(facts), "dwd_payment_info", W.PAYMENT_FIELDS))
    payments = payments.withWatermark("event_ts", delay)
    wide = order_wide.withWatermark("order_create_ts", delay)
    joined = W.payment_wide(payments, wide, lower, upper)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        publish_batch(batch.select(*W.PAYMENT_WIDE_COLUMNS), json_topic, batch_id)
        write_batch(batch, out, batch_id)
        batch.unpersist()
    return for_each_batch(joined.select(*PAYMENT_WIDE_TOPIC), sink, checkpoint, "payment_wide")
