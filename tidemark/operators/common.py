"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def join_small(big: DataFrame, small: DataFrame, keys: list[tuple[str, str]],
               how: str = "inner", extra: Column | None = None) -> DataFrame:
    """Join a large frame to a usually small one on ``(big_col, small_col)`` key pairs.

    Spark broadcasts the small side if its measured size allows it; otherwise both sides are
    shuffled and adaptive execution splits hot keys. ``extra`` is an additional condition over
    the two frames' columns; ``how`` is ``inner`` or ``left``. Column names must not clash.
    """
    cond = extra
    for b, s in keys:
        c = big[b] == small[s]
        cond = c if cond is None else cond & c
    return big.join(small, cond, how)
