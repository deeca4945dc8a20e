"""Splits and bounded samples by hash, the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sample aims at this share of its limit, since ids are counted and drawn with a small error.
AIM = 0.9


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def sample_ids(ids: DataFrame, by: str, most: int) -> DataFrame:
    """Distinct ids, about ``most`` or fewer for each value of ``by``: those with the lowest hashes.

    ``ids`` has the columns ``id`` and ``by`` only; rows with a null in either are left out. Only the
    estimated number of ids per value reaches the driver, and each row is then judged by itself, so
    a value that most rows share isn't gathered or sorted in one task.
    """
    ids = ids.dropna()
    sizes = ids.groupBy(by).agg(F.approx_count_distinct("id", 0.02).alias("n")).collect()
    shares = [F.lit(x) for r in sizes if r["n"] > AIM * most for x in (r[by], AIM * most / r["n"])]
    if shares:
        place = F.xxhash64("id") / F.lit(2.0 ** 64) + 0.5
        ids = ids.where(place <= F.coalesce(F.create_map(*shares)[F.col(by)], F.lit(1.0)))
    return ids.distinct()
