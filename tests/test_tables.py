"""Laws that hold on the real input tables."""

from pyspark.sql import functions as F
from tidemark.plans import logs as PL
from tidemark.plans import stats as PS
from tidemark.sources.tables import read_table


def test_clean_plus_dirty_is_every_message(spark, tables):
    offsets = read_table(spark, tables, "app_log").select("log_offset").distinct().count()
    clean = PL.repair_is_new(spark, tables)
    dirty = PL.dirty_log_lines(spark, tables)
    assert clean.count() + dirty.count() == offsets
    starts = PL.start_logs(spark, tables).count()
    all_pages = PL.clean_logs(spark, tables).filter(F.col("kind") == "page").count()
    assert starts + all_pages == clean.count()
    claims = clean.filter(F.col("is_new") == "1").groupBy("mid").count()
    assert claims.filter("count > 1").count() == 0


def test_visitor_summary_laws(spark, tables):
    bad = PS.visitor_summary(spark, tables).filter("uv_ct > sv_ct or sv_ct > pv_ct or uj_ct > sv_ct")
    assert bad.count() == 0
    rates = PS.channel_bounce_rate_daily(spark, tables)
    assert rates.filter("bounces > entries").count() == 0


def test_approximate_devices_within_five_percent(spark, tables):
    est = PS.approx_daily_active_devices(spark, tables)
    exact = PS.new_devices_daily(spark, tables)
    j = est.join(exact, ["day", "ch"], "full")
    assert j.filter("abs(devices_est - active_devices) > 0.05 * active_devices or devices_est is null").count() == 0
