from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import T0
from tidemark.operators import logs as L
from tidemark.operators import visits as V
from tidemark.plans import visits as PV

SCHEMA = ("log_offset long, mid string, ts timestamp, is_entry boolean, page_id string, uid string, ch string, "
          "is_new string, during_time long")


def _pages(spark, mid, pages, first=0, gap=400):
    """Made-up pages of one device, ``gap`` seconds apart; a capital letter first marks an entry."""
    return spark.createDataFrame([
        (first + i, mid, T0 + timedelta(seconds=i * gap), p[0].isupper(), p.lower(), "u" if i == 2 else None, "web", "0", 5)
        for i, p in enumerate(pages)], SCHEMA)


@pytest.mark.parametrize("bucket", ["1 second", "10 minutes", "1 day"])
def test_visits_begin_at_entries_and_at_the_first_page(spark, bucket):
    pages = _pages(spark, "a", ["a", "E", "b", "c", "E"]).union(_pages(spark, "b", ["x", "y"], 100, gap=0))
    got = {r.log_offset: r for r in V.sessions(V.with_visit(pages, bucket)).collect()}
    assert {k: (r.pages, r.entry_page, r.exit_page, r.uid, r.dur_sum) for k, r in got.items()} == {
        0: (1, "a", "a", None, 5), 1: (3, "e", "c", "u", 15), 4: (1, "e", "e", None, 5), 100: (2, "x", "y", None, 10)}


def test_funnel_needs_the_steps_in_order(spark):
    pages = _pages(spark, "a", ["Cart", "good_detail", "home", "cart", "payment", "Home"], gap=1)
    rows = V.funnel(V.with_visit(pages)).orderBy("step").collect()
    assert [(r.step, r.page_id, r.visits, r.share) for r in rows] == [
        (0, None, 2, 1.0), (1, "good_detail", 1, 0.5), (2, "cart", 1, 0.5), (3, "trade", 0, 0.0), (4, "payment", 0, 0.0)]
    assert rows[0].day == date(2024, 5, 1)


def test_retention_counts_devices_once_a_day(spark):
    days = [("a", 0, "1"), ("a", 0, "0"), ("a", 2, "0"), ("b", 0, "1"), ("c", 0, "0"), ("d", 0, "0"), ("d", 1, "1")]
    logs = spark.createDataFrame([(m, T0 + timedelta(days=d), n) for m, d, n in days], "mid string, ts timestamp, is_new string")
    got = {(r.new_day.day, r.days_after): (r.new_devices, r.active_devices, r.retention) for r in V.retention(logs).collect()}
    assert got == {(1, 0): (2, 2, 1.0), (1, 2): (2, 1, 0.5), (2, 0): (1, 1, 1.0)}


def test_visits_hold_every_page_once(spark, tables):
    lengths, last = {}, None
    pages = [{"off": off, **page} for off, page in brute.logs(tables)[3].items()]
    rows = PV.visit_sessions(spark, tables).collect()
    for p in sorted(pages, key=lambda p: (p["mid"], p["ts"], p["off"])):
        if p["entry"] or last is None or last[0] != p["mid"]:
            last = (p["mid"], p["off"])
        lengths[last[1]] = lengths.get(last[1], 0) + 1
    assert {r.log_offset: r.pages for r in rows} == lengths


def test_a_busy_device_is_spread_over_tasks(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(20000).selectExpr("id AS log_offset", "timestamp_millis(id) AS ts", "'1' AS is_new_raw",
                                             "if(id % 4 = 0, cast(id AS string), 'busy') AS mid")
        repaired = L.repair_is_new(rows)
        assert "Join [mid" not in repaired._jdf.queryExecution().executedPlan().toString()
        tasks = (repaired.where("mid = 'busy'").groupBy(F.spark_partition_id().alias("task"))
                 .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_new") == "1").alias("new")).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(t.rows for t in tasks) == 15000 and sum(t.new for t in tasks) == 1
