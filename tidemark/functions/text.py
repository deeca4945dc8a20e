"""Name and text helpers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def camel_case_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, then turn ``snake_case`` into ``camelCase``."""
    def camel(name: str) -> str:
        return re.sub(r"_([a-z0-9])", lambda m: m.group(1).upper(), name.lower())
    return df.toDF(*[camel(c) for c in df.columns])


def fill_missing(df: DataFrame, other_prefix: str, columns: list[str]) -> DataFrame:
    """First non-null value per column of two side-by-side wide rows.

    ``df`` holds both rows: ``c`` and ``<other_prefix>c`` for each listed column.
    """
    out = df
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(other_prefix + c)))
    return out.drop(*[other_prefix + c for c in columns])
