"""Order attribution, abandoned carts, display clicks, keywords and missed changes, against plain readings."""

import json
import re
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import T0, binlog, log_line, raw_logs, rule_feed
from tidemark.operators import changes as C
from tidemark.operators import logs as L
from tidemark.operators import summaries as S
from tidemark.operators import visits as V
from tidemark.plans import changes as PC
from tidemark.plans import orders as PO
from tidemark.plans import visits as PV
from tidemark.plans import wide as PW


def test_orders_go_to_the_last_visit_before_them(spark, tables):
    visits = defaultdict(list)
    for v in PV.visit_sessions(spark, tables).collect():
        if v.uid is not None and v.start_ts is not None:
            visits[v.uid].append((v.start_ts, v.log_offset, v.ch, v.entry_page))
    got = {r.order_id: tuple(r)[4:] for r in PV.order_attribution(spark, tables).collect()}
    want = {}
    for o in PW.typed_orders(spark, tables).collect():
        before = [v for v in visits[str(o.user_id)] if o.create_ts and v[0] <= o.create_ts]
        at, offset, ch, page = max(before, default=(None,) * 4)
        want[o.id] = (offset, at, ch, page)
    assert got == want and any(v[0] for v in want.values()) and not all(v[0] for v in want.values())


def test_visits_at_the_time_of_the_order_count_and_buckets_do_not_matter(spark):
    second = lambda s: T0 + timedelta(seconds=s)
    orders = spark.createDataFrame([(i, 5, None if s is None else second(s), None) for i, s in enumerate((0, 10, 11, 99_999, None))],
                                   "id long, user_id long, create_ts timestamp, total_amount decimal(16,2)")
    visits = spark.createDataFrame([("5", second(10), 3, "b", "x"), ("5", second(10), 7, "a", None), ("05", second(0), 1, "c", "x")],
                                   "uid string, start_ts timestamp, log_offset long, ch string, entry_page string")
    for bucket in ("1 second", "1 day"):
        got = {r.order_id: r.visit_offset for r in V.attribute_orders(orders, visits, bucket).collect()}
        assert got == {0: None, 1: 7, 2: 7, 3: 7, 4: None}


def test_carts_close_with_a_later_order(spark, tables):
    live = defaultdict(list)
    for r in PC.changelog_current_rows(spark, tables).collect():
        live[r.table_name].append({**json.loads(r.row, parse_float=Decimal), "id": r.id})
    readable = lambda row: bool(re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", row.get("create_time") or ""))
    orders = {o["id"]: o for o in live["order_info"] if readable(o)}
    bought = defaultdict(list)
    for line in live["order_detail"]:
        order = orders.get(line["order_id"])
        if order:
            bought[order["user_id"], line["sku_id"]].append(order["create_time"])
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for cart in live["cart_info"]:
        key = cart["user_id"], cart["sku_id"]
        if None not in key and readable(cart) and not any(t >= cart["create_time"] for t in bought[key]):
            number = int(cart["sku_num"] or 0)
            want[key] = [a + b for a, b in zip(want[key], (1, number, Decimal(cart["cart_price"] or 0) * number))]
    got = {(r.user_id, r.sku_id): [r.cart_rows, r.sku_num, r.amount] for r in PO.abandoned_carts(spark, tables).collect()}
    assert got == dict(want) and got


def test_the_first_display_of_the_opened_product_gets_the_click(spark):
    show = lambda kind, *items: [{"display_type": kind, "item": i, "item_type": "sku_id", "order": n + 1} for n, i in enumerate(items)]
    home = {"page_id": "home"}
    detail = lambda item, last="home": {"page_id": "good_detail", "item_type": "sku_id", "item": item, "last_page_id": last}
    lines = [log_line("a", 1000, page=home, displays=show("list", "5", "7 ", "7")), log_line("a", 2000, page=detail(" 7")),
             log_line("b", 1000, page=home, displays=show("list", "5")), log_line("b", 2000, page=detail("5", None)),  # a new visit
             log_line("c", 1000, displays=show("list", "5")),  # no page
             log_line("d", 1000, page=home, displays=show("ad", "9") + [{"display_type": "ad", "item": "9", "item_type": "x"}]),
             log_line("d", 9_000_000, page=detail("9"))]
    clean = L.clean_messages(L.parse_logs(raw_logs(spark, enumerate(lines))))
    messages = L.page_logs(clean, with_page_only=False)
    got = {(r.display_type, r.display_order): (r.displays, r.clicks) for r in V.display_clicks(messages, messages.where("has_page")).collect()}
    assert got == {("list", 1): (3, 0), ("list", 2): (1, 1), ("list", 3): (1, 0), ("ad", 1): (1, 1)}


def test_words_count_once_per_text(spark):
    at = lambda s: T0 + timedelta(seconds=s)
    pages = spark.createDataFrame([("keyword", "Red Tea", at(1)), ("keyword", " tea, TEA!", at(9)), ("keyword", "tea", at(10)),
                                   ("sku_id", "tea", at(1)), ("keyword", None, at(1)), ("keyword", "手机 2", at(1))],
                                  "item_type string, item string, ts timestamp")
    products = spark.createDataFrame([(at(3), "Red-red tea", 2, 0, 1), (at(3), "Tea", 1, 0, 0), (at(3), None, 9, 9, 9)],
                                     "ts timestamp, name string, click_ct long, cart_ct long, order_ct long")
    got = S.keyword_stats(pages, products.withColumn("_w", F.window("ts", "10 seconds"))).collect()
    assert {(r.stt[-2:], r.keyword, r.source): r.ct for r in got} == {
        ("00", "red", "SEARCH"): 1, ("00", "tea", "SEARCH"): 2, ("10", "tea", "SEARCH"): 1, ("00", "手机", "SEARCH"): 1,
        ("00", "2", "SEARCH"): 1, ("00", "red", "CLICK"): 2, ("00", "tea", "CLICK"): 3, ("00", "red", "ORDER"): 1, ("00", "tea", "ORDER"): 1}


def test_later_rules_show_what_was_missed(spark):
    rules = rule_feed(spark, [
        (1, "c", "user", "insert", "hbase", "dim_user", "id,name", 0), (2, "c", "cart", "insert", "kafka", "old", "id", 0),
        (3, "u", "user", "insert", "hbase", "dim_user", "id,email", 10), (4, "u", "cart", "insert", "kafka", "new", "id", 10),
        (5, "c", "note", "insert", "kafka", "notes", "id", 10), (6, "c", "gone", "insert", "kafka", "gone", "id", 0),
        (7, "d", "gone", "insert", "kafka", "gone", "id", 10)])
    row = {"id": 1, "name": "a", "email": None}
    rows = [(10, "user", "c", None, row, 5), (11, "user", "c", None, {"id": 2, "name": "b"}, 5), (12, "cart", "c", None, row, 5),
            (13, "note", "c", None, row, 5), (14, "gone", "c", None, row, 5), (15, "note", "c", None, row, 15), (16, "user", "d", row, None, 5)]
    got = {r.seq: (r.reason, r.sink_table, json.loads(r.data)) for r in C.missed_changes(C.normalize_changes(binlog(spark, rows)), rules).collect()}
    assert {k: v[:2] for k, v in got.items()} == {10: ("missing_columns", "dim_user"), 12: ("other_target", "new"), 13: ("not_routed", "notes")}
    assert got[10][2] == {"id": 1, "email": None}
