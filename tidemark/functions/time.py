"""Business-time helpers.

Instants are Spark TIMESTAMPs (UTC inside). Business text is ``yyyy-MM-dd HH:mm:ss``
in a fixed offset zone such as ``+08:00``. The helpers do not depend on the session
time zone: parsing appends the offset, and formatting goes through a TIMESTAMP_NTZ
wall clock in the business zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark import BUSINESS_TZ

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
MS_PER_YEAR = 365 * 24 * 3600 * 1000


def parse_local_time(text: Column, tz: str = BUSINESS_TZ) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall time in ``tz`` to an instant; NULL when unparseable."""
    return F.try_to_timestamp(F.concat(text, F.lit(" " + tz)), F.lit(TIME_FORMAT + " XXX"))


def local_wall(ts: Column, tz: str = BUSINESS_TZ) -> Column:
    """The wall clock of instant ``ts`` in ``tz``, as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.current_timezone(), F.lit(tz), ts.cast("timestamp_ntz"))


def local_date(ts: Column, tz: str = BUSINESS_TZ) -> Column:
    """Calendar day of ``ts`` in ``tz``."""
    return F.to_date(local_wall(ts, tz))


def format_local(ts: Column, tz: str = BUSINESS_TZ, fmt: str = TIME_FORMAT) -> Column:
    return F.date_format(local_wall(ts, tz), fmt)


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def age_years(birthday: Column, as_of: Column, tz: str = BUSINESS_TZ) -> Column:
    """Whole 365-day years from the birthday's date (midnight in ``tz``) to ``as_of``.

    This is elapsed milliseconds over 365 days, floored, not calendar age. A birthday
    may carry a time after the date; only the date counts.
    """
    day = F.try_to_date(F.substring_index(F.trim(birthday), " ", 1), "yyyy-MM-dd")
    born = parse_local_time(F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" 00:00:00")), tz)
    return F.floor((F.unix_millis(as_of) - F.unix_millis(born)) / F.lit(MS_PER_YEAR)).cast("int")


def stat_time() -> Column:
    """Wall clock in whole seconds, as epoch milliseconds."""
    return F.unix_seconds(F.current_timestamp()) * 1000


def date_and_hour(text: Column) -> tuple[Column, Column]:
    """``yyyy-MM-dd`` and ``HH`` parts of a business time text."""
    date = F.substring_index(text, " ", 1)
    hour = F.substring_index(F.substring_index(text, " ", -1), ":", 1)
    return date, hour


DAY = "1 day"


def window_key(ts: Column, size: str, tz: str = BUSINESS_TZ) -> Column:
    """Group key of the tumbling window holding ``ts``.

    ``size`` is a duration such as ``"10 seconds"`` (epoch-aligned ``[start, end)``), or
    ``"1 day"`` for business days in ``tz`` (the key is then the local date).
    """
    return local_date(ts, tz) if size == DAY else F.window(ts, size)


def window_text(key: Column, size: str, tz: str = BUSINESS_TZ) -> tuple[Column, Column]:
    """``stt`` and ``edt`` texts of a window key made by :func:`window_key`."""
    if size == DAY:
        return (F.concat(F.date_format(key, "yyyy-MM-dd"), F.lit(" 00:00:00")),
                F.concat(F.date_format(F.date_add(key, 1), "yyyy-MM-dd"), F.lit(" 00:00:00")))
    return format_local(key.getField("start"), tz), format_local(key.getField("end"), tz)


def time_bucket(ts: Column, size: str) -> Column:
    """Number of the ``size``-long span of time that holds ``ts``; null comes before all others."""
    length = F.expr(f"unix_millis(timestamp'1970-01-01 00:00:00Z' + interval {size})")
    return F.coalesce(F.floor(F.unix_millis(ts) / length), F.lit(-(1 << 62)))
