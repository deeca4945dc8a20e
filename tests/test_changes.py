import json

from tests.conftest import binlog, rule_feed
from tidemark.operators import changes as C

RULES = [
    (1, "r", "base_trademark", "insert", "hbase", "dim_base_trademark", "id,tm_name", 0),
    (2, "r", "base_trademark", "update", "hbase", "dim_base_trademark", "id,tm_name", 0),
    (3, "r", "order_info", "insert", "kafka", "dwd_order_info", "id, total_amount,user_id", 0),
    (4, "r", "activity_info", "insert", "clickhouse", "activity_stats", "id", 0),
    (5, "d", "order_info", "insert", "kafka", "dwd_order_info", "id", 100),
    (6, "c", "order_info", "insert", "kafka", "dwd_order_info", "id,user_id", 200),
]


def test_envelope_dedupes_replays_and_maps_ops(spark):
    raw = binlog(spark, [(1, "order_info", "c", None, {"id": 1}, 1), (1, "order_info", "c", None, {"id": 1}, 1),
                         (2, "order_info", "d", {"id": 1}, None, 2), (3, "spu", "r", None, {"id": 9}, 0)])
    env = {r.seq: r for r in C.normalize_changes(raw).collect()}
    assert {k: (v.database, v.table_name, v.type, v.before) for k, v in env.items()} == {
        1: ("shop", "order_info", "insert", "{}"), 2: ("shop", "order_info", "delete", '{"id": 1}'),
        3: ("shop", "spu", "read", "{}")}
    assert sorted(r.seq for r in C.normalize_changes(raw, snapshot=False).collect()) == [1, 2]


def test_drop_deletes_keeps_null_type(spark):
    df = spark.createDataFrame([("insert",), ("delete",), (None,)], "type string")
    assert sorted(r.type or "" for r in C.drop_deletes(df).collect()) == ["", "insert"]


def test_rules_in_force_follow_deletes_and_recreation(spark):
    rules = rule_feed(spark, RULES)
    now = {(r.source_table, r.operate_type): r.sink_columns for r in C.current_rules(rules).collect()}
    assert now[("order_info", "insert")] == "id,user_id" and len(now) == 4
    before = {(r.source_table, r.operate_type) for r in C.current_rules(rules, "2024-05-01 00:02:00+00:00").collect()}
    assert ("order_info", "insert") not in before


def test_routing_by_rule_in_force_prunes_columns_exactly(spark):
    raw = binlog(spark, [
        (10, "order_info", "c", None, {"id": 1, "total_amount": 5.5, "user_id": 7}, 50),
        (11, "order_info", "c", None, {"id": 2, "user_id": 8}, 150),
        (12, "order_info", "c", None, {"id": 3, "user_id": 9}, 250),
        (13, "order_info", "u", {"id": 3}, {"id": 3, "user_id": 1}, 260),
        (14, "activity_info", "c", None, {"id": 4}, 10),
        (15, "base_trademark", "c", None, {"id": 5, "tm_name": "A", "logo": "x"}, 10),
        (16, "order_info", "d", {"id": 1}, None, 300)])
    routed = {r.seq: r for r in C.route_changes(C.normalize_changes(raw), rule_feed(spark, RULES)).collect()}
    assert json.loads(routed[10].data) == {"id": 1, "user_id": 7}  # ' total_amount' is not 'total_amount'
    assert routed[11].reason == "no_rule" and json.loads(routed[12].data) == {"id": 3, "user_id": 9}
    assert routed[13].reason == "no_rule"  # an update with only an insert rule
    assert routed[14].reason == "sink_type"
    assert routed[15].sink_type == "hbase" and json.loads(routed[15].data) == {"id": 5, "tm_name": "A"}
    assert 16 not in routed


def test_upsert_writes_only_present_non_null_columns(spark):
    rules = rule_feed(spark, [(1, "r", "t", "insert", "hbase", "dim_t", "id,a,b", 0),
                              (2, "r", "t", "update", "hbase", "dim_t", "id,a,b,c", 0)])
    raw = binlog(spark, [(1, "t", "c", None, {"id": 1, "a": "x", "b": "y"}, 1),
                         (2, "t", "u", {"id": 1}, {"id": 1, "a": "z", "b": None, "c": "w"}, 2)])
    routed = C.route_changes(C.normalize_changes(raw), rules).filter("routed")
    schemas = C.dimension_schemas(rules)
    got = {(r.id, r.column_name): r.value for r in C.upsert_dimensions(routed, schemas).collect()}
    assert got == {("1", "id"): "1", ("1", "a"): "z", ("1", "b"): "y"}  # c is not in the table's first schema
    replayed = routed.unionByName(routed)
    assert {(r.id, r.column_name): r.value for r in C.upsert_dimensions(replayed, schemas).collect()} == got
    keys = {r.column_name: (r.position, r.is_key) for r in schemas.collect()}
    assert keys == {"id": (1, True), "a": (2, False), "b": (3, False)}


def test_retractions_and_current_rows(spark):
    raw = binlog(spark, [(1, "order_info", "c", None, {"id": 1, "s": "a"}, 1),
                         (2, "order_info", "u", {"id": 1, "s": "a"}, {"id": 1, "s": "b"}, 2),
                         (3, "order_info", "d", {"id": 1, "s": "b"}, None, 3),
                         (4, "order_info", "c", None, {"id": 2, "s": "c"}, 4)])
    env = C.normalize_changes(raw)
    r = [(x.seq, x.step, x.is_add, x.id) for x in C.to_retractions(env, "order_info").orderBy("seq", "step").collect()]
    assert r == [(1, 1, True, 1), (2, 1, False, 1), (2, 2, True, 1), (3, 1, False, 1), (4, 1, True, 2)]
    live = [(x.id, json.loads(x.row)) for x in C.current_rows(env).collect()]
    assert live == [(2, {"id": 2, "s": "c"})]
