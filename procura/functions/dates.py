"""Calendar helpers: grain buckets, calendar bounds and whole-month distances."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from procura.constants import AS_OF, HISTORY_START

GRAINS = ("day", "month", "quarter", "year")
_STEP = {"day": "1 day", "month": "1 month", "quarter": "3 months", "year": "1 year"}


def check_grain(grain: str, allowed=GRAINS) -> str:
    if grain not in allowed:
        raise ValueError(f"grain must be one of {', '.join(allowed)}, got {grain!r}")
    return grain


def bucket(c: Column, grain: str) -> Column:
    """First day of the ``grain`` period holding date ``c`` (the day itself for ``day``)."""
    check_grain(grain)
    if grain == "day":
        return c
    return F.trunc(c, grain)


def truncate_date(d: _dt.date, grain: str) -> _dt.date:
    if grain == "day":
        return d
    if grain == "month":
        return d.replace(day=1)
    if grain == "quarter":
        return _dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
    return _dt.date(d.year, 1, 1)


def calendar_bounds(grain: str, start: _dt.date = HISTORY_START, end: _dt.date = AS_OF) -> tuple[_dt.date, _dt.date]:
    """First and last bucket of the calendar from ``start`` to ``end`` at ``grain``."""
    return truncate_date(start, grain), truncate_date(end, grain)


def step_interval(grain: str) -> Column:
    return F.expr(f"INTERVAL {_STEP[check_grain(grain)]}")


def month_distance(start: Column, end: Column) -> Column:
    """Whole calendar months from ``start`` to ``end``.

    12 * years + months, minus one when ``end``'s day of month is below
    ``start``'s (2023-01-31 to 2023-02-28 is 0 months). Unlike
    ``months_between`` it never rounds up at month ends.
    """
    raw = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    return (raw - F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)).cast("int")


def add_months_lit(months: Column, base: _dt.date = AS_OF) -> Column:
    return F.add_months(F.lit(base), months.cast("int"))
