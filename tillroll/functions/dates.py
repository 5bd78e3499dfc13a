"""Calendar buckets and elapsed time on wall-clock timestamps.

Purchase times are ``timestamp_ntz``: wall-clock values with no zone. These
helpers never go through the session time zone, so results do not move with
``spark.sql.session.timeZone`` or across daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts) -> Column:
    """First day of the calendar month of a wall-clock timestamp."""
    return F.trunc(_col(ts).cast("date"), "month")


def week_start(ts) -> Column:
    """Monday on or before the date of a wall-clock timestamp."""
    return F.trunc(_col(ts).cast("date"), "week")


def hour_start(ts) -> Column:
    """Start of the wall-clock hour, whatever the session's time zone."""
    day = _col(ts).cast("date").cast("timestamp_ntz")
    return day + F.make_dt_interval(F.lit(0), F.hour(_col(ts)))


def elapsed_seconds(start, end) -> Column:
    """Exact seconds from ``start`` to ``end`` as ``decimal(20,6)``."""
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(20,6)")


def elapsed_days(start, end) -> Column:
    """Fractional days from ``start`` to ``end`` (seconds / 86400) as a double."""
    return elapsed_seconds(start, end).cast("double") / 86400.0


def months_between_starts(later_month, earlier_month) -> Column:
    """12·(year difference) + (month difference) between two month starts."""
    a, b = _col(later_month), _col(earlier_month)
    return ((F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))).cast("int")


def date_diff_days(later, earlier) -> Column:
    """Whole calendar days between two dates (or the dates of timestamps)."""
    return F.datediff(_col(later).cast("date"), _col(earlier).cast("date"))
