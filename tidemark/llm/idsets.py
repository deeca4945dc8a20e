"""Joins of a large table with a set of ids that leave most of its rows where they are.

The ids are hashed into a bitmap of bounded size. Only rows that hit it are shuffled for the exact
join. With more ids than the bitmap is made for, more rows are shuffled; the result is the same.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ID = 16
MOST_BITS = 1 << 23  # a megabyte


def _may_hold(ids: DataFrame, id_col: str) -> Column:
    """Whether a row's id may be among ``ids`` (column ``id``); never false for one that is."""
    bits = 1 << 10
    while bits < min(MOST_BITS, BITS_PER_ID * ids.count()):
        bits *= 2
    bit = lambda c: F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(bits))
    words = ids.select(bit("id").alias("b")).groupBy((F.col("b") / 64).cast("int").alias("w")).agg(
        F.expr("bit_or(shiftleft(1L, int(b % 64)))").alias("bits")).collect()
    table = [0] * (bits // 64)
    for row in words:
        table[row["w"]] = row["bits"]
    word = F.get(F.from_json(F.lit(json.dumps(table)), "array<bigint>"), (bit(id_col) / 64).cast("int"))
    return F.col(id_col).isNotNull() & (F.getbit(word, (bit(id_col) % 64).cast("int")) == 1)


def rows_with(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose id is among ``ids`` (column ``id``)."""
    ids = ids.select(F.col("id").alias("_among"))
    return rows.where(_may_hold(ids.toDF("id"), id_col)).join(ids, F.col(id_col) == F.col("_among"), "left_semi")


def rows_without(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows whose id isn't among ``ids``, those with a null id too."""
    ids = ids.select(F.col("id").alias("_among"))
    maybe = _may_hold(ids.toDF("id"), id_col)
    return rows.where(~maybe).unionByName(rows.where(maybe).join(ids, F.col(id_col) == F.col("_among"), "left_anti"))
