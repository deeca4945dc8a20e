from datetime import datetime, timezone

from pyspark.sql import functions as F

from tidemark.functions.time import age_years, format_local, local_date, parse_local_time


def test_parse_and_format_business_time(spark):
    df = spark.createDataFrame([("2024-05-01 00:30:00",), ("2024/05/05",), ("",), ("2024-02-30 10:00:00",)], "t string")
    r = df.select(parse_local_time(F.col("t")).alias("ts")).collect()
    assert r[0].ts.astimezone(timezone.utc) == datetime(2024, 4, 30, 16, 30, tzinfo=timezone.utc)
    assert [x.ts for x in r[1:]] == [None, None, None]
    back = df.limit(1).select(format_local(parse_local_time(F.col("t"))).alias("s"),
                              local_date(parse_local_time(F.col("t"))).alias("d")).first()
    assert back.s == "2024-05-01 00:30:00" and str(back.d) == "2024-05-01"


def test_age_is_elapsed_365_day_years_not_calendar_age(spark):
    df = spark.createDataFrame([("2000-01-01", "2019-12-28 00:00:00"), ("2000-01-01 00:00:00", "2019-12-28 00:00:00"),
                                (None, "2019-12-28 00:00:00"), ("bad", "2019-12-28 00:00:00")], "b string, t string")
    got = [r.a for r in df.select(age_years(F.col("b"), parse_local_time(F.col("t"))).alias("a")).collect()]
    assert got == [20, 20, None, None]
