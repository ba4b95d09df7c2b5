"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_utc_date(epoch_s: Column | str) -> Column:
    """UTC calendar date of epoch seconds, by integer arithmetic."""
    days = F.floor(_col(epoch_s) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def epoch_utc_year(epoch_s: Column | str) -> Column:
    """UTC calendar year of epoch seconds: 1577836799 is 2019 and 1577836800 is 2020."""
    return F.year(epoch_utc_date(epoch_s))


def epoch_to_ntz(epoch_s: Column | str) -> Column:
    """Epoch seconds as a zoneless timestamp showing UTC wall-clock time."""
    e = _col(epoch_s)
    days = F.floor(e / SECONDS_PER_DAY)
    secs = e - days * SECONDS_PER_DAY
    midnight = F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def calendar_days_between(end: Column | str, start: Column | str) -> Column:
    """Calendar date of ``end`` minus calendar date of ``start``; time of day is ignored."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


# 'yyyy-MM-dd HH:mm' with optional ':ss'; groups: year, month, day, hour, minute, seconds.
MINUTE_TIMESTAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?\z"


def parse_minute_timestamp(text: Column | str) -> Column:
    """Read 'yyyy-MM-dd HH:mm' or 'yyyy-MM-dd HH:mm:ss' as a zoneless timestamp, else NULL.

    The parts are taken with one pattern and assembled with ``try_make_timestamp_ntz``, so
    the result does not depend on the session time zone and an impossible date or time
    (such as February 30) gives NULL instead of an error.
    """
    t = _col(text)
    part = [F.regexp_extract(t, MINUTE_TIMESTAMP, i) for i in range(1, 7)]
    seconds = F.when(part[5] == "", F.lit(0)).otherwise(part[5].cast("int")).cast("decimal(8,6)")
    made = F.try_make_timestamp_ntz(part[0].cast("int"), part[1].cast("int"), part[2].cast("int"),
                                    part[3].cast("int"), part[4].cast("int"), seconds)
    return F.when(t.rlike(MINUTE_TIMESTAMP), made)
