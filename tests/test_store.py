"""Tables that streams remember things in, and streams that rely on them. All rows are made up."""

import json
import random
import uuid
from datetime import timedelta

import pytest
from tests.conftest import T0, binlog, log_line, raw_logs, rule_feed
from pyspark.sql import functions as F

from tidemark.operators import changes as C
from tidemark.session import work_dir
from tidemark.streaming import changes as SC
from tidemark.streaming import logs as SL
from tidemark.streaming.topics import run_available, write_batch


@pytest.fixture
def root(spark):
    return f"{work_dir(spark)}/store-{uuid.uuid4().hex[:8]}"


def feed(spark, root, parts):
    """A stream whose micro-batches are ``parts``."""
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{root}/feed/part={k}")
    return lambda: (spark.readStream.schema(parts[0].schema).option("maxFilesPerTrigger", 1)
                    .option("recursiveFileLookup", "true").parquet(f"{root}/feed"))


def test_change_capture_takes_conflicting_and_late_records_like_the_batch_job(spark, root):
    rows = [(1, "a", "d", {"id": 1}, None, 0), (1, "a", "c", None, {"id": 2}, 0), (1, "b", "c", None, {"id": 1}, 0),
            (2, "a", None, None, None, 0), (2, "a", "c", None, {"id": 1}, 0)]
    late = [(3, "a", "c", None, {"id": 3}, -90_000), (1, "a", "c", None, {"id": 2}, 5), (2, "a", "c", None, {"id": 9}, 7)]
    middle = [(9, "a", "c", None, {"id": 9}, 90_000)]
    stream = feed(spark, root, [binlog(spark, part) for part in (rows, middle, late)])
    for _ in range(2):
        run_available(SC.capture_changes_stream(stream(), f"{root}/out", f"{root}/checkpoint"))
    got = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/out")
    want = C.normalize_changes(binlog(spark, rows + middle + late))
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))
    first = next(r for r in want.collect() if r.seq == 1)
    assert (first.table_name, first.type, json.loads(first.after)) == ("a", "insert", {"id": 2})


def test_dimension_tables_of_later_rules_are_created(spark, root):
    rules = [(1, "c", "user", "insert", "hbase", "dim_user", "id,name", 0)]
    row = lambda table, seq, data: spark.createDataFrame(
        [(seq, "hbase", table, "insert", json.dumps(data))], "seq long, sink_type string, sink_table string, type string, data string")
    stream = feed(spark, root, [row("dim_user", 5, {"id": 1, "name": "a"})])
    start = lambda: SC.dimension_upsert_stream(
        spark, stream(), lambda: C.dimension_schemas(rule_feed(spark, rules)), f"{root}/dims", f"{root}/checkpoint")
    run_available(start())
    rules.append((2, "c", "shop", "insert", "hbase", "dim_shop", "id,city", 9))
    row("dim_shop", 6, {"id": 4, "city": "b"}).write.parquet(f"{root}/feed/part=9")
    run_available(start())
    cells = SC.latest_snapshot(spark, f"{root}/dims").where("column_name <> 'id'").collect()
    assert sorted((r.sink_table, r.id, r.column_name, r.value) for r in cells) == [("dim_shop", "4", "city", "b"), ("dim_user", "1", "name", "a")]
    made = spark.read.parquet(f"{root}/dims/tables").select("sink_table", "column_name").collect()
    assert sorted(map(tuple, made)) == [("dim_shop", "city"), ("dim_shop", "id"), ("dim_user", "id"), ("dim_user", "name")]


def test_log_lines_a_day_late_are_kept_and_copies_are_not(spark, root):
    page = {"page_id": "home", "last_page_id": None}
    lines = lambda *offsets: raw_logs(spark, [(o, log_line(f"m{o % 3}", 1_714_500_000_000 + o, "1", page)) for o in offsets])
    late = lines(1, 4, 5).withColumn("received_at", F.col("received_at") - F.expr("interval 1 day"))
    stream = feed(spark, root, [lines(0, 2, 3), lines(90_000, 3), late])
    run_available(SL.clean_logs_stream(stream(), f"{root}/out", f"{root}/checkpoint"))
    pages = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/out/page")
    assert {r.log_offset: r.is_new for r in pages.collect()} == {0: "1", 2: "1", 3: "0", 90_000: "0", 1: "1", 4: "0", 5: "0"}
    assert pages.count() == 7
    topic = lambda: spark.readStream.schema(pages.schema).option("recursiveFileLookup", "true").parquet(f"{root}/out/page")
    run_available(SL.daily_unique_visits_stream(topic(), f"{root}/visits", f"{root}/visits-checkpoint"))
    visits = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/visits")
    assert sorted((r.mid, r.log_offset) for r in visits.collect()) == [("m0", 0), ("m1", 1), ("m2", 2)]


def test_bounces_of_late_pages_are_decided_at_once(spark, root):
    page = lambda offset, mid, second, entry: (offset, mid, T0 + timedelta(seconds=second), entry, True, "web", "v1", "1", "0")
    columns = ("log_offset long, mid string, ts timestamp, is_entry boolean, has_page boolean, ch string, vc string, "
               "ar string, is_new string")
    parts = [[page(1, "clock", 86_400, False), page(2, "b", 86_400, True)],
             [page(3, "a", 0, True), page(4, "b", 86_395, True), page(5, "clock", 86_401, False)],
             [page(6, "clock", 90_000, False)]]
    stream = feed(spark, root, [spark.createDataFrame(p, columns) for p in parts])
    run_available(SL.bounce_detail_stream(stream(), f"{root}/out", f"{root}/ckpt"))
    got = spark.read.parquet(f"{root}/out").select("log_offset", "reason").collect()
    assert sorted(map(tuple, got)) == [(2, "timeout"), (3, "timeout"), (4, "entry")]


def test_a_page_delivered_twice_is_no_bounce(spark, root):
    page = lambda offset, mid, second, entry: (offset, mid, T0 + timedelta(seconds=second), entry, True, "web", "v1", "1", "0")
    columns = ("log_offset long, mid string, ts timestamp, is_entry boolean, has_page boolean, ch string, vc string, "
               "ar string, is_new string")
    parts = [[page(1, "a", 0, True), page(1, "a", 0, True), page(2, "b", 1, True)], [page(3, "a", 4, False), page(4, "c", 60, False)]]
    stream = feed(spark, root, [spark.createDataFrame(p, columns) for p in parts])
    for _ in range(2):
        run_available(SL.bounce_detail_stream(stream(), f"{root}/out", f"{root}/ckpt"))
    got = spark.read.parquet(f"{root}/out").select("log_offset", "reason").collect()
    assert sorted(map(tuple, got)) == [(2, "timeout")]


@pytest.fixture
def cached(spark, monkeypatch):
    """The columns of each table that is kept in memory."""
    frame, found = type(spark.range(0)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: found.append(df.columns) or persist(df, *level))
    return found


def test_routing_keeps_only_what_it_writes_in_memory(spark, root, cached):
    changes = C.normalize_changes(binlog(spark, [(1, "sku_info", "c", None, {"id": 1, "name": "made up", "price": 2}, 5)]))
    rules = rule_feed(spark, [(1, "c", "sku_info", "insert", "hbase", "dim_sku_info", "id,name", 0)])
    write_batch(rules, f"{root}/rules", 0)
    run_available(SC.route_database_stream(spark, feed(spark, root, [changes])(), f"{root}/rules", rules.schema,
                                           f"{root}/out", f"{root}/checkpoint"))
    assert [r.data for r in spark.read.parquet(f"{root}/out/dims").collect()] == ['{"id":1,"name":"made up"}']
    assert cached and not any({"before", "after", "data_map"} & set(columns) for columns in cached)
