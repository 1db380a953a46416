"""Date and time expressions with the reference day as a parameter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_date(as_of: dt.date | str | None = None) -> Column:
    """The reference day as a date column; None means the day of the run."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, dt.date):
        as_of = as_of.isoformat()
    return F.lit(as_of).cast("date")


def days_ago_date(as_of: Column, days: Column | str) -> Column:
    """The reference day minus a gap in days rounded half up; a null gap counts as 0."""
    d = F.col(days) if isinstance(days, str) else days
    gap = F.coalesce(F.floor(d + F.lit(0.5)).cast("int"), F.lit(0))
    return F.date_sub(as_of, gap)


def recency_days(as_of: Column, last: Column | str) -> Column:
    """Whole days from ``last`` to the reference day; negative when later."""
    c = F.col(last) if isinstance(last, str) else last
    return F.datediff(as_of, c).cast("long")


def local_datetime(col: Column | str, is_zoned: bool, zone: str, session_zone: str) -> Column:
    """Wall-clock time without a zone.

    A column stored without a zone is returned unchanged. A zoned instant is
    shown as wall-clock time in ``zone``.
    """
    c = F.col(col) if isinstance(col, str) else col
    if not is_zoned:
        return c
    wall_in_session = c.cast("timestamp_ntz")
    return F.convert_timezone(F.lit(session_zone), F.lit(zone), wall_in_session)
