"""Watched-user events against an allow-list that is re-read while the stream runs."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidemark.operators import watch as Wt
from tidemark.streaming.topics import for_each_batch, write_batch


class RefreshingTable:
    """A small table re-read every ``interval_s`` seconds; each snapshot replaces the last."""

    def __init__(self, loader: Callable[[], DataFrame], interval_s: float = 60.0):
        self.loader, self.interval_s = loader, interval_s
        self._df: DataFrame | None = None
        self._loaded = 0.0

    def current(self) -> DataFrame:
        if self._df is None or time.monotonic() - self._loaded >= self.interval_s:
            fresh = self.loader().persist()
            fresh.count()
            old, self._df, self._loaded = self._df, fresh, time.monotonic()
            if old is not None:
                old.unpersist()
        return self._df


def watched_user_events_stream(events: DataFrame, allowlist: RefreshingTable, out: str, checkpoint: str,
                               show: bool = False):
    """Start the watched-user stream: parse events, keep allow-listed users, add name
    and age. ``show`` prints each batch with a label."""
    parsed = Wt.parse_events(events)

    def sink(batch: DataFrame, batch_id: int) -> None:
        kept = Wt.allowlist_enrich(batch, allowlist.current())
        write_batch(kept, out, batch_id)
        if show:
            print(f"== watched_user_events batch {batch_id}")
            kept.show(20, truncate=False)
    return for_each_batch(parsed, sink, checkpoint, "watched_user_events")
