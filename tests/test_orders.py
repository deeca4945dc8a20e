import json
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import T0
from tidemark.functions.json import parse_object_map
from tidemark.operators import history as H
from tidemark.operators import orders as O
from tidemark.plans import changes as PC
from tidemark.plans import orders as PO


def _versions(spark, changes):
    """Versions of made-up SKU rows from (seq, second, row)."""
    dims = spark.createDataFrame([(q, "dim_sku_info", T0 + timedelta(seconds=s), json.dumps(r)) for q, s, r in changes],
                                 "seq long, sink_table string, source_ts timestamp, data string")
    schema = spark.createDataFrame([("dim_sku_info", c, c == "id") for c in ("id", "price", "name")],
                                   "sink_table string, column_name string, is_key boolean")
    return H.dimension_versions(dims.withColumn("data_map", parse_object_map(F.col("data"))), schema)


def _second(ts):
    return None if ts is None else int((ts - T0.replace(tzinfo=None)).total_seconds())


def test_versions_follow_stored_values(spark):
    rows = _versions(spark, [
        (1, 0, {"id": 7, "price": 10.5, "name": "tea", "other": 1}),
        (2, 5, {"id": 7, "price": 10.50, "name": None}),  # nothing stored changes
        (4, 9, {"id": 7, "price": 12}),
        (3, 20, {"id": 7, "price": 11, "name": "red tea"}),  # an older change of the price, seen later
        (5, 30, {"id": None, "price": 1}),
    ]).orderBy("valid_from").collect()
    assert [(r.id, _second(r.valid_from), _second(r.valid_to), json.loads(r.row)) for r in rows] == [
        ("7", 0, 9, {"id": 7, "price": 10.5, "name": "tea"}),
        ("7", 9, 20, {"id": 7, "price": 12, "name": "tea"}),
        ("7", 20, None, {"id": 7, "price": 12, "name": "red tea"})]


def test_prices_are_compared_as_of_the_order(spark):
    versions = _versions(spark, [(1, 0, {"id": 7, "price": "10.00"}), (2, 100, {"id": 7, "price": 12})])
    lines = spark.createDataFrame([(i, 1, 7, T0 + timedelta(seconds=s), Decimal(10)) for i, s in enumerate((-1, 0, 99, 100))],
                                  "id long, order_id long, sku_id long, create_ts timestamp, order_price decimal(16,2)")
    assert [(r.detail_id, r.price_gap) for r in H.price_gaps(lines, versions).collect()] == [(3, Decimal("-2.00"))]


def test_last_versions_are_the_current_rows(spark, tables):
    last = PO.dimension_history(spark, tables).where("valid_to is null").collect()
    current = {}
    for r in PC.dimension_upsert(spark, tables).collect():
        current.setdefault((r.sink_table, r.id), {})[r.column_name] = r.value
    assert {(r.sink_table, r.id): set(json.loads(r.row)) for r in last} == {k: set(v) for k, v in current.items()}
    for r in last:
        for column, value in json.loads(r.row).items():
            if isinstance(value, str):
                assert value == current[r.sink_table, r.id][column]


def test_pairs_and_their_lift(spark):
    lines = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (2, 2), (3, 3), (None, 1), (4, None)],
                                  "order_id long, sku_id long")
    assert [tuple(r) for r in O.bought_together(O.baskets(lines)).collect()] == [(1, 2, 2, 2, 2, 1.5)]


def test_reconciliation_counts_every_line_and_payment(spark, tables):
    w = PO.Warehouse(spark, tables)
    rows = O.reconcile(w.orders, w.details, w.payments, w.order_wide, w.payment_wide).collect()
    assert len({r.order_id for r in rows}) == len(rows)
    assert sum(r.lines for r in rows) == w.details.count()
    assert sum(r.payments for r in rows) == w.payments.count()
    assert sum(r.lines - r.lost_lines for r in rows) == w.order_wide.count()
    for r in rows:
        assert r.has_order or r.total_amount is None
        if r.payment_gap is not None:
            assert r.payment_gap == r.total_amount - r.paid_amount
