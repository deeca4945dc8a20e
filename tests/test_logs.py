import json

from tests.conftest import log_line, raw_logs
from tidemark.functions.json import strict_object
from tidemark.operators import logs as L
from tidemark.plans.logs import clean_logs_from

DAY_MS = 1714492800000  # 2024-05-01 00:00:00 +08:00


def _repaired(spark, lines, mode="first_event"):
    return L.repair_is_new(L.clean_messages(L.parse_logs(L.unique_messages(raw_logs(spark, lines)))), mode=mode)


def test_dirty_lines_are_kept_verbatim_and_copies_count_once(spark):
    # Malformed lines made up for the test: truncated, non-object, empty, missing fields.
    good = log_line("m1", DAY_MS, page={"page_id": "home"})
    lines = [(1, "{bad"), (2, "[1]"), (3, ""), (4, '{"ts":1}'), (5, good + " trailing"), (6, good),
             (6, good), (7, json.dumps({"common": {"mid": ""}, "ts": 1})), (8, '{"common":{"mid":"m"},"ts":"12"}'),
             (9, '{"common":{"mid":"m"},"ts":1.5}'), (10, "null")]
    parsed = L.parse_logs(L.unique_messages(raw_logs(spark, lines)))
    dirty = {r.log_offset: r.line for r in L.dirty_messages(parsed).collect()}
    assert dirty == {1: "{bad", 2: "[1]", 3: "", 4: '{"ts":1}', 5: good + " trailing",
                     7: json.dumps({"common": {"mid": ""}, "ts": 1}), 9: '{"common":{"mid":"m"},"ts":1.5}', 10: "null"}
    assert sorted(r.log_offset for r in L.clean_messages(parsed).collect()) == [6, 8]


def test_repair_first_event_and_first_day(spark):
    # Flags 0,1,1,0 on one day: only the first claim stays new; first_day: none, first message said 0.
    lines = [(i, log_line("m1", DAY_MS + i * 1000, f, page={"page_id": "p"})) for i, f in enumerate("0110")]
    got = [r.is_new for r in _repaired(spark, lines).orderBy("log_offset").collect()]
    assert got == ["0", "1", "0", "0"]
    got = [r.is_new for r in _repaired(spark, lines, "first_day").orderBy("log_offset").collect()]
    assert got == ["0", "0", "0", "0"]
    # Flags 1,1 on day one and 1 on day two.
    lines = [(1, log_line("m2", DAY_MS, "1", page={"page_id": "p"})), (2, log_line("m2", DAY_MS + 5000, "1", page={"page_id": "p"})),
             (3, log_line("m2", DAY_MS + 86_400_000, "1", page={"page_id": "p"}))]
    assert [r.is_new for r in _repaired(spark, lines).orderBy("log_offset").collect()] == ["1", "0", "0"]
    assert [r.is_new for r in _repaired(spark, lines, "first_day").orderBy("log_offset").collect()] == ["1", "1", "0"]


def test_repair_orders_by_event_time_not_offset(spark):
    lines = [(1, log_line("m1", DAY_MS + 5000, "1", page={"page_id": "p"})), (2, log_line("m1", DAY_MS, "1", page={"page_id": "p"}))]
    assert {r.log_offset: r.is_new for r in _repaired(spark, lines).collect()} == {1: "0", 2: "1"}


def test_split_start_page_display(spark):
    disp = [{"item": "7", "item_type": "sku_id", "order": 1, "pos_id": 2}, {"item": " 8", "item_type": "sku_id"}]
    lines = [(1, log_line("m1", DAY_MS, start={}, displays=disp)),
             (2, log_line("m1", DAY_MS + 1, page={"page_id": "home", "last_page_id": ""}, displays=disp)),
             (3, log_line("m1", DAY_MS + 2, displays=disp)),
             (4, log_line("m1", DAY_MS + 3, page={"page_id": "x", "last_page_id": " "}))]
    rep = _repaired(spark, lines)
    assert [r.log_offset for r in L.start_logs(rep).collect()] == [1]
    pages = {r.log_offset: r.is_entry for r in L.page_logs(rep).collect()}
    assert pages == {2: True, 4: False}
    shown = {(r.log_offset, r.position): (r.page_id, r.item) for r in
             L.explode_displays(L.page_logs(rep, with_page_only=False)).collect()}
    assert shown == {(2, 1): ("home", "7"), (2, 2): ("home", " 8"), (3, 1): (None, "7"), (3, 2): (None, " 8")}
    kinds = clean_logs_from(L.parse_logs(L.unique_messages(raw_logs(spark, lines))), rep).groupBy("kind").count().collect()
    assert {r.kind: r["count"] for r in kinds} == {"start": 1, "page": 3, "display": 4}


def _bounces(spark, pages, bucket="10 minutes"):
    """pages: (offset, seconds, is_entry) of one device."""
    lines = [(o, log_line("m1", DAY_MS + int(s * 1000), page={"page_id": "p", **({} if e else {"last_page_id": "home"})}))
             for o, s, e in pages]
    p = L.page_logs(_repaired(spark, lines))
    return {r.log_offset: r.reason for r in L.bounces(p, "10 seconds", bucket).collect()}


def test_bounce_boundaries(spark):
    assert _bounces(spark, [(1, 0, True), (2, 9.999, False)]) == {}
    assert _bounces(spark, [(1, 0, True), (2, 10, False)]) == {1: "timeout"}
    assert _bounces(spark, [(1, 0, True), (2, 3, True), (3, 5, False)]) == {1: "entry"}
    assert _bounces(spark, [(1, 0, True), (2, 3, True), (3, 6, True)]) == {1: "entry", 2: "entry", 3: "timeout"}


def test_bounce_next_page_crosses_time_buckets(spark):
    pages = [(1, 0, True), (2, 5, False), (3, 58, True), (4, 62, True), (5, 70, False), (6, 200, True)]
    expected = {3: "entry", 6: "timeout"}
    assert _bounces(spark, pages, "1 minute") == expected
    assert _bounces(spark, pages, "1 day") == expected


def test_unique_visit_per_business_day(spark):
    # Entries at 23:59:58, 23:59:59 and 00:00:00 local time: the first and the third count.
    base = DAY_MS + 86_400_000 - 2000
    lines = [(o, log_line("m1", base + i * 1000, page={"page_id": "p"})) for i, o in enumerate([11, 12, 13])]
    lines.append((14, log_line("m1", base + 500, page={"page_id": "p", "last_page_id": "home"})))
    v = L.unique_visits(L.entry_pages(L.page_logs(_repaired(spark, lines))))
    assert sorted(r.log_offset for r in v.collect()) == [11, 13]


def test_late_messages_match_a_running_maximum(spark):
    ts = [0, 30, 10, 25, 40, 5, 41, 80, 60]
    lines = [(o, log_line("m1", DAY_MS + t * 1000, page={"page_id": "p"})) for o, t in enumerate(ts)]
    clean = L.clean_messages(L.parse_logs(L.unique_messages(raw_logs(spark, lines))))
    expected, top = {}, None
    for o, t in enumerate(ts):
        if top is not None and (top - t) * 1000 > 11000:
            expected[o] = (top - t) * 1000
        top = t if top is None else max(top, t)
    for chunk in (2, 3, 1 << 20):
        got = {r.log_offset: r.lateness_ms for r in L.late_messages(clean, "11 seconds", chunk).collect()}
        assert got == expected


def test_times_out_of_range_stop_nothing(spark):
    from tidemark.operators.logs import parse_logs
    # Made-up lines: a 19-digit time fits a number but no calendar, a 20-digit one fits neither.
    lines = [(i, log_line("m", t, page={"page_id": "p"})) for i, t in enumerate([1, 10 ** 18, 10 ** 19, str(10 ** 19)])]
    got = {r.log_offset: (r.is_clean, r.ts is None) for r in parse_logs(raw_logs(spark, lines)).collect()}
    assert got == {0: (True, False), 1: (True, True), 2: (False, True), 3: (False, True)}


def test_next_page_of_a_tie_is_the_same_for_every_bucket(spark):
    from tidemark.operators.logs import next_page
    pages = spark.sql("""select 'm' mid, timestamp_millis(t) ts, o log_offset, e is_entry
                         from values (599000, 1, true), (600000, 2, true), (600000, 3, false) as v(t, o, e)""")
    for bucket in ("10 minutes", "1 second", "1 hour"):
        assert next_page(pages, bucket).where("log_offset = 1").first().next_is_entry is True


def test_usual_lines_are_read_as_plain_columns_and_unusual_ones_give_the_same(spark):
    # Lines made up for the test: values of other types than usual, which the VARIANT alone reads rightly.
    page = '{"common":{"mid":"m"},"ts":1,"page":{"page_id":"p","item":%s,"during_time":%s},"displays":%s}'
    usual = page % ('"7"', "3", '[{"item":"x","order":1}]')
    unusual = [page % ("2.50", '"3"', "[]"), page % ('{"b":1, "a":2}', "2.7", "[5]"), page % ("7", "true", '[{"item":"x","order":"2"}]'),
               '{"common":{"mid":5},"ts":1}', '{"common":{"mid":"5"},"ts":1}', '{"common":{"mid":"m","mid":"n"},"ts":1}', usual + usual]
    raw = raw_logs(spark, list(enumerate([usual, *unusual])))
    got = {r.log_offset: r for r in L.parse_logs(raw).collect()}
    variant = L.let(strict_object("line"), L._fields)
    for row in raw.select("log_offset", variant.alias("v")).collect():
        expected = row.v.asDict() if row.v else {"is_clean": False}
        assert {c: got[row.log_offset][c] for c in expected} == expected
    assert [got[i].is_clean for i in range(8)] == [True, True, True, True, False, True, False, False]
    assert (got[1].item, got[2].item, got[2].during_time, got[3].during_time) == ("2.5", '{"a":2,"b":1}', 2, None)
    plain = raw.select("log_offset", L.F.from_json("line", L._PLAIN, {"columnNameOfCorruptRecord": "_unfit"}).alias("m"))
    assert 0 in [r.log_offset for r in plain.where(L._is_plain(L.F.col("m"))).collect()]
