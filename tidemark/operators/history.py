"""Versions of dimension rows over time, and prices checked against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.json import json_decimal, map_get
from tidemark.operators.common import join_small


def _comparable(text: Column) -> Column:
    """JSON text in which equal numbers are equal, however written."""
    return F.coalesce(text.try_cast("decimal(38,10)").cast("string"), text)


def dimension_versions(routed_dims: DataFrame, schemas: DataFrame) -> DataFrame:
    """Each state of each dimension row, with the source time ``[valid_from, valid_to)`` it held.

    The state at a time holds, per column, the non-null value with the greatest seq among the
    changes up to then, as the upsert does. Changes that alter no stored value start no
    version. ``row`` is a JSON object of the columns that have a value.
    """
    tables = schemas.groupBy(F.col("sink_table").alias("_kt")).agg(
        F.collect_set("column_name").alias("_columns"), F.max(F.when(F.col("is_key"), F.col("column_name"))).alias("_kc"))
    rows = (join_small(routed_dims, tables, [("sink_table", "_kt")])
            .withColumn("id", map_get(F.col("data_map"), F.col("_kc"))).where("id is not null"))
    value = F.try_element_at("data_map", F.col("column_name"))
    cells = (rows.select("sink_table", "id", "source_ts", "seq", "data_map", F.explode("_columns").alias("column_name"))
             .withColumn("_v", F.when(value.cast("string").isNotNull(), F.struct("seq", F.to_json(value).alias("text"))))
             .groupBy("sink_table", "id", "column_name", "source_ts").agg(F.max("_v").alias("_v")))
    so_far = Window.partitionBy("sink_table", "id", "column_name").orderBy("source_ts").rowsBetween(
        Window.unboundedPreceding, 0)
    states = (cells.withColumn("_v", F.max("_v").over(so_far))
              .groupBy("sink_table", "id", "source_ts")
              .agg(F.array_sort(F.collect_list(F.when(F.col("_v").isNotNull(), F.struct(
                  "column_name", F.col("_v.text").alias("text"))))).alias("_cells")))
    history = Window.partitionBy("sink_table", "id").orderBy("source_ts")
    same = F.transform("_cells", lambda c: F.struct(c["column_name"], _comparable(c["text"])))
    entries = F.transform("_cells", lambda c: F.struct(c["column_name"], F.parse_json(c["text"])))
    return (states.withColumn("_same", same).withColumn("_last", F.lag("_same").over(history))
            .where(~F.col("_same").eqNullSafe(F.col("_last")))
            .select("sink_table", "id", F.col("source_ts").alias("valid_from"),
                    F.lead("source_ts").over(history).alias("valid_to"),
                    F.to_json(F.map_from_entries(entries)).alias("row")))


def price_gaps(details: DataFrame, sku_versions: DataFrame) -> DataFrame:
    """Order lines whose price isn't the catalogue's at the moment of the order."""
    catalogue = sku_versions.select(
        F.col("id").try_cast("bigint").alias("_sku"), "valid_from", "valid_to",
        json_decimal(F.try_parse_json("row"), "$.price").alias("catalogue_price")).where("catalogue_price is not null")
    at = F.col("create_ts")
    holds = (F.col("sku_id") == F.col("_sku")) & (at >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return (details.join(catalogue, holds).where("order_price <> catalogue_price")
            .select(F.col("id").alias("detail_id"), "order_id", "sku_id", "create_ts", "order_price", "catalogue_price",
                    (F.col("order_price") - F.col("catalogue_price")).cast("decimal(17,2)").alias("price_gap")))
