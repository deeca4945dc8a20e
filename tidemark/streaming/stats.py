"""Streaming ten-second summaries, emitted once per window in append mode."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import BUSINESS_TZ
from tidemark.operators import measures as M
from tidemark.operators import summaries as S
from tidemark.sources.sinks import stats_rows
from tidemark.streaming.topics import for_each_batch, write_batch
from tidemark.streaming.wide import with_data_map


def visitor_summary_stream(pages: DataFrame, visits: DataFrame, bounces: DataFrame, out: str, checkpoint: str,
                           delay: str = "11 seconds", size: str = "10 seconds"):
    """Start visitor statistics over the page, visit and bounce topics.

    The watermark trails the newest measure by ``delay``; a window is written once
    the watermark passes its end, and rows later than that are dropped.
    """
    measures = M.visitor_measures(pages.filter("has_page"), visits, bounces).withWatermark("ts", delay)
    return for_each_batch(S.visitor_stats(measures, size), lambda b, i: write_batch(stats_rows(b, S.VISITOR_STATS), out, i),
                          checkpoint, "visitor_summary")


def product_summary_stream(pages: DataFrame, displays: DataFrame, facts: DataFrame, order_wide: DataFrame,
                           payment_wide: DataFrame, dims: Callable[[], dict[str, DataFrame]], out: str,
                           checkpoint: str, delay: str = "2 seconds", size: str = "10 seconds",
                           tz: str = BUSINESS_TZ):
    """Start product statistics over seven measure feeds; names are looked up per batch
    from the newest dimension snapshot, after windowing."""
    measures = M.product_measures(pages.filter("has_page"), displays, with_data_map(facts), order_wide,
                                  payment_wide).withWatermark("ts", delay)
    agg = S.product_window_agg(measures, size, tz)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(stats_rows(S.enrich_products(batch, dims(), size, tz), S.PRODUCT_STATS), out, batch_id)
    return for_each_batch(agg, sink, checkpoint, "product_summary")


def province_summary_stream(spark: SparkSession, order_wide: DataFrame, out: str, checkpoint: str,
                            delay: str = "1 second", size: str = "10 seconds"):
    """Start province statistics: the province SQL over a watermarked order-wide stream."""
    ow = order_wide.withWatermark("order_create_ts", delay)
    return for_each_batch(S.province_stats(spark, ow, size), lambda b, i: write_batch(stats_rows(b, S.PROVINCE_STATS), out, i),
                          checkpoint, "province_summary")


def tap(df: DataFrame, label: str, rows: int = 20) -> None:
    """Print a labelled sample of a batch (the console view of a stream)."""
    print(f"== {label}")
    df.show(rows, truncate=False)

