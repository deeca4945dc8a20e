"""Watched-user events: parse the feed and keep events of allow-listed users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import json_int, json_string, let, strict_object
from tidemark.operators.common import join_small

EVENT_COLUMNS = ["event_offset", "user_id", "event_time", "event_type", "product_id"]


def parse_events(raw: DataFrame) -> DataFrame:
    """One row per message that is a strict JSON object; others are dropped.

    ``product_id`` is ``productID`` as an integer (quoted digits accepted); absent, null
    or non-numeric gives 0. ``event_time`` stays text.
    """
    def fields(v):
        return F.struct(v.isNotNull().alias("ok"), json_string(v, "$.userID").alias("user_id"),
                        json_string(v, "$.eventTime").alias("event_time"),
                        json_string(v, "$.eventType").alias("event_type"),
                        F.coalesce(json_int(v, "$.productID"), F.lit(0)).alias("product_id"))
    return (raw.select("event_offset", let(strict_object(F.col("line")), fields).alias("_e"))
            .filter("_e.ok").select("event_offset", "_e.user_id", "_e.event_time", "_e.event_type", "_e.product_id"))


def allowlist_enrich(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events whose ``user_id`` equals an allow-listed ``user_ref`` exactly, with name and age.

    The allow-list is usually small enough for Spark to broadcast.
    """
    u = users.select(F.col("user_ref").alias("_ref"), "user_name", "user_age")
    return join_small(events, u, [("user_id", "_ref")], "inner").drop("_ref")
