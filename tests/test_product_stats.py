"""Product statistics against a plain count, and what their reports read. All measures are made up."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

from tests.conftest import T0

from tidemark.operators import measures as M
from tidemark.operators import summaries as S
from tidemark.plans import stats

SCHEMA = ("source string, sku_id long, ts timestamp, click_ct int, order_sku_num long, order_id long, paid_order_id long, "
          "refund_order_id long, order_amount decimal(16,2)")


def test_window_totals_equal_a_plain_count(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        source, order = rng.choice(["click", "order", "payment", "refund"]), rng.choice([None, 1, 2, 3])
        ids = [order if source == s else None for s in ("order", "payment", "refund")]
        rows.append((source, rng.choice([None, 7, 8]), T0 + timedelta(seconds=rng.randrange(40)), 1 if source == "click" else None,
                     2 if source == "order" else None, *ids, Decimal("1.10") if source == "order" else None))
    table = spark.createDataFrame(rows, SCHEMA)
    every = [*S.PRODUCT_COUNTS, "comment_ct", "good_comment_ct", *S.PRODUCT_MONEY]
    table = table.selectExpr("*", *[f"cast(null as decimal(16,2)) as {c}" for c in every if c not in table.columns])
    groups = defaultdict(list)
    for r in rows:
        groups[int((r[2] - T0).total_seconds()) // 10, r[1]].append(r)
    want = sorted((str(k[1]), min(r[2] for r in g).timestamp(), sum(r[3] or 0 for r in g), sum(r[4] or 0 for r in g),
                   *(len({r[c] for r in g} - {None}) for c in (5, 6, 7)), sum(r[8] or 0 for r in g)) for k, g in groups.items())
    got = S.product_window_agg(table).selectExpr("sku_id", "unix_micros(_ts) / 1e6", "click_ct", "order_sku_num", "order_ct",
                                                 "paid_order_ct", "refund_order_ct", "order_amount").collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == want


def test_refund_and_comment_reports_read_no_log(spark, tables, monkeypatch):
    def no_log(*_):
        raise AssertionError("the app log is read")
    monkeypatch.setattr(stats, "Logs", no_log)
    assert stats.category_refund_rate(spark, tables).where("refunded_amount > 0").count() > 0
    assert stats.spu_comment_ratio(spark, tables).where("good_ratio > 0").count() > 0


def test_measures_of_fact_topics(spark):
    row = lambda table, data: (table, data)
    facts = spark.createDataFrame([
        row("dwd_favor_info", '{"sku_id": 5, "create_time": "2024-05-01 10:00:00"}'),
        row("dwd_cart_info", '{"sku_id": 5, "sku_num": 9, "create_time": "2024-05-01 10:00:00"}'),
        row("dwd_order_refund_info", '{"sku_id": 5, "order_id": 3, "refund_amount": 1.25, "create_time": "2024-05-01 10:00:00"}'),
        row("dwd_comment_info", '{"sku_id": 5, "appraise": "1201", "create_time": "2024-05-01 10:00:00"}'),
        row("dwd_comment_info", '{"sku_id": 5, "appraise": "1203", "create_time": "2024-05-01 10:00:00"}'),
        row("dwd_comment_info", '{"sku_id": 5, "appraise": "1201", "create_time": "never"}')],
        "sink_table string, data string").selectExpr("sink_table", "try_cast(try_parse_json(data) as map<string,variant>) as data_map")
    found = {k: v.collect() for k, v in M.routed_measures(facts).items()}
    assert [r.favor_ct for r in found["favor"]] == [r.cart_ct for r in found["cart"]] == [1]
    assert [(r.refund_amount, r.refund_order_id, r.sku_id) for r in found["refund"]] == [(Decimal("1.25"), 3, 5)]
    assert sorted((r.comment_ct, r.good_comment_ct) for r in found["comment"]) == [(1, 0), (1, 1)]
    assert found["refund"][0].ts.isoformat().startswith("2024-05-01T02:00")
