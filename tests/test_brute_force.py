"""Jobs without reference SQL against plain-Python readings of their rules."""

import json

import pytest

from tests import brute
from tidemark.plans import changes as PC
from tidemark.plans import logs as PL


@pytest.fixture(scope="module")
def log_truth(tables):
    return brute.logs(tables)


def test_dirty_and_repaired_flag(spark, tables, log_truth):
    clean, dirty, is_new, _ = log_truth
    assert {r.log_offset: r.line for r in PL.dirty_log_lines(spark, tables).collect()} == dirty
    assert {r.log_offset: r.is_new for r in PL.repair_is_new(spark, tables).collect()} == is_new


def test_entries_bounces_and_visits(spark, tables, log_truth):
    pages = log_truth[3]
    assert {r.log_offset: r.is_entry for r in PL.page_logs(spark, tables).collect()} == {
        k: v["entry"] for k, v in pages.items()}
    assert {r.log_offset: r.reason for r in PL.bounce_detail(spark, tables).collect()} == brute.bounces(pages)
    got = {(r.mid, r.visit_date): r.log_offset for r in PL.daily_unique_visits(spark, tables).collect()}
    assert got == brute.visits(pages)


def test_capture_and_routing(spark, tables):
    env = brute.changes(tables)
    got = {r.seq: (r.table_name, r.type, r.after) for r in PC.capture_changes(spark, tables).collect()}
    assert got == {s: (e["table_name"], e["type"], e["after"]) for s, e in env.items()}
    routed, unrouted = brute.route(tables)
    got = {r.seq: (r.sink_table, json.loads(r.data)) for r in PC.route_database(spark, tables).collect()}
    assert got == routed
    assert {r.seq: r.reason for r in PC.unrouted_changes(spark, tables).collect()} == unrouted
