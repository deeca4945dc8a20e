"""Plain-Python readings of the log and change rules, row by row, for cross-checks."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq

TZ = dt.timezone(dt.timedelta(hours=8))
OPS = {"c": "insert", "u": "update", "d": "delete", "r": "read"}


def text(x):
    return x if x is None or isinstance(x, str) else json.dumps(x)


def _clean(line):
    try:
        o = json.loads(line)
    except ValueError:
        return None
    if not isinstance(o, dict) or not isinstance(o.get("common"), dict):
        return None
    mid, ts = o["common"].get("mid"), o.get("ts")
    if not isinstance(mid, str) or mid == "" or isinstance(ts, bool):
        return None
    if isinstance(ts, str) and re.fullmatch("[0-9]+", ts):
        ts = int(ts)
    return (o, ts) if isinstance(ts, int) else None


def logs(base):
    """(clean, dirty, is_new, pages): messages by offset, with the repaired flag."""
    msgs = {}
    for r in pq.read_table(f"{base}/app_log.parquet").to_pylist():
        msgs.setdefault(r["log_offset"], r["line"])
    clean, dirty = {}, {}
    for off, line in msgs.items():
        c = _clean(line)
        if c is None:
            dirty[off] = line
        else:
            clean[off] = c
    by_mid, is_new = {}, {}
    for off, (o, ts) in clean.items():
        by_mid.setdefault(o["common"]["mid"], []).append((ts, off))
    for lst in by_mid.values():
        claimed = False
        for _, off in sorted(lst):
            raw = text(clean[off][0]["common"].get("is_new"))
            is_new[off] = ("0" if claimed else "1") if raw == "1" else raw
            claimed = claimed or raw == "1"
    pages = {}
    for off, (o, ts) in clean.items():
        if o.get("start") is None and isinstance(o.get("page"), dict):
            last = o["page"].get("last_page_id")
            pages[off] = {"mid": o["common"]["mid"], "ts": ts, "entry": last is None or last == ""}
    return clean, dirty, is_new, pages


def bounces(pages, within_ms=10_000):
    by_mid, out = {}, {}
    for off, p in pages.items():
        by_mid.setdefault(p["mid"], []).append((p["ts"], off))
    for lst in by_mid.values():
        lst.sort()
        for i, (ts, off) in enumerate(lst):
            if not pages[off]["entry"]:
                continue
            if i + 1 == len(lst) or lst[i + 1][0] >= ts + within_ms:
                out[off] = "timeout"
            elif pages[lst[i + 1][1]]["entry"]:
                out[off] = "entry"
    return out


def visits(pages):
    first = {}
    for off, p in pages.items():
        if p["entry"]:
            k = (p["mid"], dt.datetime.fromtimestamp(p["ts"] / 1000, TZ).date())
            first[k] = min(first.get(k, (p["ts"], off)), (p["ts"], off))
    return {k: v[1] for k, v in first.items()}


def changes(base):
    best = {}
    for r in pq.read_table(f"{base}/binlog_events.parquet").to_pylist():
        parts = r["topic"].split(".")
        key = (r["captured_at"], parts[1], parts[2], OPS.get(r["op"]), r["before"] or "{}", r["after"] or "{}",
               r["source_ts"])
        best[r["seq"]] = min(best.get(r["seq"], key), key)
    return {s: dict(zip(["captured_at", "database", "table_name", "type", "before", "after", "source_ts"], v))
            for s, v in best.items()}


def route(base):
    env = changes(base)
    rules = sorted(pq.read_table(f"{base}/rule_changes.parquet").to_pylist(), key=lambda r: r["seq"])
    routed, unrouted = {}, {}
    for seq, e in env.items():
        if e["type"] == "delete":
            continue
        rule = None
        for r in rules:
            if r["source_ts"] <= e["source_ts"] and (r["source_table"], r["operate_type"]) == (e["table_name"], e["type"]):
                rule = r
        if rule is None or rule["op"] == "d":
            unrouted[seq] = "no_rule"
        elif rule["sink_type"] not in ("kafka", "hbase"):
            unrouted[seq] = "sink_type"
        else:
            keep = rule["sink_columns"].split(",")
            after = json.loads(e["after"])
            routed[seq] = (rule["sink_table"], {k: v for k, v in after.items() if k in keep})
    return routed, unrouted
