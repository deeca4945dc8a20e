import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest

from tidemark.session import build_session

T0 = datetime(2024, 5, 1, 0, 0, 0, tzinfo=timezone.utc)


@pytest.fixture(scope="session")
def spark():
    s = build_session("tidemark-tests", "local[2]", {"spark.sql.shuffle.partitions": "4",
                                                     "spark.default.parallelism": "4"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def tables():
    """Folder of the smallest table set."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def raw_logs(spark, lines):
    """Raw log rows ``(log_offset, received_at, line)`` from (offset, line) pairs.

    All devices, users and events in these helpers are made up for the tests.
    """
    rows = [(o, T0 + timedelta(seconds=o), ln) for o, ln in lines]
    return spark.createDataFrame(rows, "log_offset long, received_at timestamp, line string")


def log_line(mid, ts_ms, is_new="0", page=None, start=None, displays=None, ch="web", **common):
    obj = {"common": {"mid": mid, "is_new": is_new, "ch": ch, "ar": "1", "vc": "v1", **common}, "ts": ts_ms}
    if page is not None:
        obj["page"] = page
    if start is not None:
        obj["start"] = start
    if displays is not None:
        obj["displays"] = displays
    return json.dumps(obj)


def binlog(spark, rows):
    """Raw change rows from (seq, table, op, before, after, source_second)."""
    out = [(seq, f"srv.shop.{t}", op, None if b is None else json.dumps(b), None if a is None else json.dumps(a),
            T0 + timedelta(seconds=s), T0 + timedelta(seconds=s, milliseconds=5)) for seq, t, op, b, a, s in rows]
    return spark.createDataFrame(out, "seq long, topic string, op string, before string, after string, "
                                      "source_ts timestamp, captured_at timestamp")


def rule_feed(spark, rows):
    """Rule changes from (seq, op, source_table, operate_type, sink_type, sink_table, sink_columns, second)."""
    out = [(seq, op, st, ot, sk, tb, cols, "id", None, T0 + timedelta(seconds=s))
           for seq, op, st, ot, sk, tb, cols, s in rows]
    return spark.createDataFrame(out, "seq long, op string, source_table string, operate_type string, "
                                      "sink_type string, sink_table string, sink_columns string, sink_pk string, "
                                      "sink_extend string, source_ts timestamp")
