"""Calendar expressions.

A holiday season crosses New Year: it is keyed by the year it starts in, so
January belongs to the previous year's season. Instants are turned into UTC
dates and hours with integer arithmetic on epoch microseconds, so results do
not depend on the session time zone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Sunday first, matching weekday numbers 1..7.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_year(date, last_month: int = 1) -> Column:
    """Season key: months up to ``last_month`` count toward the previous year."""
    d = col(date)
    return F.when(F.month(d) <= last_month, F.year(d) - 1).otherwise(F.year(d)).cast("int")


def season_label_of(year) -> Column:
    """'2020-2021' from a season year."""
    y = col(year)
    return F.concat(y.cast("string"), F.lit("-"), (y + 1).cast("string"))


def season_label(date, last_month: int = 1) -> Column:
    return season_label_of(season_year(date, last_month))


def calendar_year(date) -> Column:
    return F.year(col(date)).cast("int")


def month_end(date) -> Column:
    return F.last_day(col(date))


def weekday_number(date) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(col(date)).cast("int")


def weekday_name_of(number) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, col(number))


def weekday_name(date) -> Column:
    """Full English day name, independent of any locale setting."""
    return weekday_name_of(weekday_number(date))


_CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def hour_of_day(time) -> Column:
    """Hour 0-23 of an 'HH:mm:ss' clock text; NULL when absent or malformed."""
    t = col(time)
    return F.when(t.rlike(_CLOCK), F.substring(t, 1, 2).cast("int"))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts) -> Column:
    return F.year(utc_date(ts)).cast("int")


def utc_hour_start(ts) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def month_range(first, last) -> Column:
    """Array of month starts from ``first`` to ``last`` inclusive."""
    return F.sequence(col(first), col(last), F.expr("INTERVAL 1 MONTH"))


def exclude_month_ranges(date, months) -> Column:
    """Predicate keeping non-NULL dates outside the given (year, month) pairs.

    Written as date ranges so the scan receives it as pushed filters.
    """
    d = col(date)
    keep = d.isNotNull()
    for year, month in months:
        start = datetime.date(year, month, 1)
        end = datetime.date(year + month // 12, month % 12 + 1, 1)
        keep = keep & ((d < F.lit(start)) | (d >= F.lit(end)))
    return keep
