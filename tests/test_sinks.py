"""Writers read back, and a stream that keeps running. All rows are made up."""

import json
import time
import uuid

import pytest

from tests.conftest import binlog, log_line, raw_logs, rule_feed
from tidemark.operators import changes as C
from tidemark.session import work_dir
from tidemark.sources import sinks
from tidemark.streaming import changes as SC
from tidemark.streaming import logs as SL
from tidemark.streaming.topics import INTERVAL, for_each_batch, run_available, write_batch


@pytest.fixture
def root(spark):
    return f"{work_dir(spark)}/sinks-{uuid.uuid4().hex[:8]}"


def test_topics_hold_json_rows(spark, root):
    rows = spark.createDataFrame([(1, "ä", None), (2, None, 0.5)], "id long, name string, share double")
    sinks.write_topic(rows, f"{root}/topic")
    found = {json.loads(r.value)["id"]: json.loads(r.value) for r in spark.read.text(f"{root}/topic").collect()}
    assert found == {1: {"id": 1, "name": "ä"}, 2: {"id": 2, "share": 0.5}}


def test_each_fact_goes_to_its_own_topic(spark, root):
    rows = spark.createDataFrame([("orders", '{"id":1}'), ("carts", '{"id":2}'), ("orders", '{"id":3}')], "sink_table string, data string")
    sinks.write_routed(rows, root)
    assert sorted(r.value for r in spark.read.text(f"{root}/topic=orders").collect()) == ['{"id":1}', '{"id":3}']
    assert [r.value for r in spark.read.text(f"{root}/topic=carts").collect()] == ['{"id":2}']


def test_statistics_are_appended_in_declared_order(spark, root):
    rows = spark.createDataFrame([(1, "x", 2)], "ct long, stt string, working int")
    for _ in range(2):
        sinks.write_stats(rows, ["stt", "working", "ct"], root, transient=("working",))
    got = spark.read.parquet(root)
    assert got.columns == ["stt", "ct"] and [tuple(r) for r in got.collect()] == [("x", 1)] * 2


def test_raw_lines_are_kept_by_day(spark, root):
    rows = spark.createDataFrame([("2024-05-01", "a b"), ("2024-05-02", "{broken")], "dt string, line string")
    sinks.archive_logs(rows, root)
    assert [r.value for r in spark.read.text(f"{root}/dt=2024-05-02").collect()] == ["{broken"]


def test_jobs_publish_json_archives_and_missed_changes(spark, root):
    lines = raw_logs(spark, [(0, log_line("a", 1000, "1", {"page_id": "home"})), (1, "{broken")])
    changes = binlog(spark, [(5, "user", "c", None, {"id": 1, "name": "a", "city": "x"}, 5), (6, "cart", "c", None, {"id": 2}, 5),
                             (7, "user", "u", {}, {"id": 1, "name": "b", "city": "y"}, 20), (8, "fav", "c", None, {"id": 3}, 5)])
    rules = rule_feed(spark, [(1, "c", "user", "insert", "hbase", "dim_user", "id,name", 0), (2, "c", "fav", "insert", "kafka", "favs", "id", 0),
                              (3, "c", "user", "update", "hbase", "dim_user", "id,name,city", 10), (4, "c", "cart", "insert", "kafka", "carts", "id", 10),
                              (5, "u", "user", "insert", "hbase", "dim_user", "id,name,city", 10)])
    envelopes = C.normalize_changes(changes)
    write_batch(lines, f"{root}/lines", 0), write_batch(envelopes, f"{root}/changes", 0), write_batch(rules, f"{root}/rules", 0)
    stream = lambda name, like: spark.readStream.schema(like.schema).option("recursiveFileLookup", "true").parquet(f"{root}/{name}")
    run_available(SL.archive_stream(stream("lines", lines), f"{root}/archive", f"{root}/raw", f"{root}/c1"))
    run_available(SL.clean_logs_stream(stream("raw", lines), f"{root}/logs", f"{root}/c2", json_topics=f"{root}/json"))
    run_available(SC.route_database_stream(spark, stream("changes", envelopes), f"{root}/rules", rules.schema, f"{root}/routed",
                                           f"{root}/c3", json_topics=f"{root}/facts"))
    text = lambda path: sorted(r.value for r in spark.read.option("recursiveFileLookup", "true").text(f"{root}/{path}").collect())
    assert text("archive") == sorted(r.line for r in lines.collect())
    assert [json.loads(v)["page_id"] for v in text("json/page")] == ["home"] and json.loads(text("json/dirty")[0])["line"] == "{broken"
    assert text("facts") == text("facts/batch=0/topic=favs") == ['{"id":3}']

    missed = C.missed_changes(envelopes, rules)
    for _ in range(2):
        SC.publish_missed(missed, f"{root}/routed", "backfill", f"{root}/facts")
    assert text("facts/batch=backfill/topic=carts") == ['{"id":2}']
    # The wide schema is given here; in a live table the first rule fixes the columns.
    schemas = lambda: C.dimension_schemas(rules.where("seq = 3"))
    dims = stream("routed/dims", spark.read.parquet(f"{root}/routed/dims/batch=0"))
    run_available(SC.dimension_upsert_stream(spark, dims, schemas, f"{root}/dims", f"{root}/c4"))
    cells = {r.column_name: (r.value, r.seq) for r in SC.latest_snapshot(spark, f"{root}/dims").collect()}
    assert cells == {"id": ("1", 7), "name": ("b", 7), "city": ("y", 7)}


def test_a_stream_with_an_interval_keeps_running(spark, root):
    rows = spark.range(3)
    rows.write.parquet(f"{root}/in/part=0")
    stream = spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true").parquet(f"{root}/in")
    spark.conf.set(INTERVAL, "1 second")
    try:
        query = for_each_batch(stream, lambda batch, i: write_batch(batch, f"{root}/out", i), f"{root}/checkpoint")
    finally:
        spark.conf.unset(INTERVAL)
    try:
        query.processAllAvailable()
        rows.write.parquet(f"{root}/in/part=1")
        deadline = time.time() + 60
        count = lambda: spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/out").count()
        while count() < 6 and time.time() < deadline:
            time.sleep(1)
        assert query.isActive and count() == 6
    finally:
        query.stop()
