"""Reporting periods and date predicates.

Periods are inclusive ``(start, end)`` pairs of dates worked out from parameters
(never from the clock), so they fold into literals and reach the scan as pushed
filters. A DATE column counts whole days. A TIMESTAMP column is compared with
the end date at 00:00:00, so later times on the end day are left out, as the
books have always been reported; ``whole_end_day=True`` counts the whole day.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Period = tuple[dt.date, dt.date]


def to_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def period(start: str | dt.date, end: str | dt.date) -> Period:
    return to_date(start), to_date(end)


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def add_months(d: dt.date, n: int) -> dt.date:
    """First day of the month ``n`` months after ``d``'s month."""
    index = d.year * 12 + d.month - 1 + n
    return dt.date(index // 12, index % 12 + 1, 1)


def month_end(d: dt.date) -> dt.date:
    return add_months(d, 1) - dt.timedelta(days=1)


# Months in each named calendar unit.
_UNIT_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def unit_start(day: dt.date, months: int) -> dt.date:
    """First day of the calendar unit of ``months`` months that holds ``day``."""
    return add_months(day, -((day.month - 1) % months))


def resolve_period(spec: str, as_of: str | dt.date) -> Period:
    """The inclusive period that a report range names, seen from ``as_of``.

    ``month``, ``quarter`` and ``year`` run from the start of that calendar unit to ``as_of``,
    ``week`` from Monday, ``today`` is one day and ``last_month`` the whole month before.
    Two ISO dates joined by ``_`` stand for themselves. Other text means ``month``.
    """
    today = to_date(as_of)
    starts = {name: unit_start(today, months) for name, months in _UNIT_MONTHS.items()}
    starts |= {"today": today, "week": today - dt.timedelta(days=today.weekday())}
    periods = {name: (start, today) for name, start in starts.items()}
    periods["last_month"] = (add_months(today, -1), month_start(today) - dt.timedelta(days=1))
    try:
        first, last = map(dt.date.fromisoformat, (spec or "").split("_"))
        return first, last
    except ValueError:
        return periods.get(spec, periods["month"])


def month_period(spec: str, as_of: str | dt.date | None = None) -> Period:
    """``YYYY-MM`` gives that whole month; invalid input the whole month of ``as_of``."""
    match = re.fullmatch(r"(\d{4})-(\d{1,2})", spec or "")
    if match and 1 <= int(match.group(2)) <= 12:
        first = dt.date(int(match.group(1)), int(match.group(2)), 1)
    elif as_of is not None:
        first = month_start(to_date(as_of))
    else:
        raise ValueError(f"not a YYYY-MM month: {spec!r}")
    return first, month_end(first)


def fiscal_year(day: str | dt.date, fy_start_month: int = 4) -> Period:
    """Bounds of the financial year (1 April to 31 March by default) containing ``day``."""
    d = to_date(day)
    year = d.year if d.month >= fy_start_month else d.year - 1
    start = dt.date(year, fy_start_month, 1)
    return start, add_months(start, 12) - dt.timedelta(days=1)


def fiscal_year_from(fy_start: str | dt.date) -> Period:
    """The twelve months starting at ``fy_start``."""
    start = to_date(fy_start)
    return start, add_months(start, 12) - dt.timedelta(days=1)


def filing_period(period_type: str, as_of: str | dt.date, fy_start_month: int = 4) -> Period:
    """The last closed period before ``as_of``: previous month (Monthly), previous
    calendar quarter (Quarterly), else the last completed financial year."""
    today = to_date(as_of)
    months = {"Monthly": 1, "Quarterly": 3}.get(period_type)
    current = unit_start(today, months) if months else fiscal_year(today, fy_start_month)[0]
    return add_months(current, -(months or 12)), current - dt.timedelta(days=1)


# Written book tables are partitioned by the month (yyyy-MM) of their business date.
PARTITION_COLUMN = "business_month"


def _month_prune(df: DataFrame, column: str, start: dt.date | None, end: dt.date) -> Column | None:
    """A predicate on the month partition column matching a range on the business date,
    so the scan skips whole month folders; None when the frame is not partitioned so."""
    if column != "date" or PARTITION_COLUMN not in df.columns:
        return None
    cond = F.col(PARTITION_COLUMN) <= F.lit(end.strftime("%Y-%m"))
    if start is not None:
        cond = cond & (F.col(PARTITION_COLUMN) >= F.lit(start.strftime("%Y-%m")))
    return cond


def _with_prune(cond: Column, prune: Column | None) -> Column:
    return cond if prune is None else cond & prune


def _is_timestamp(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.TimestampType, T.TimestampNTZType))


def _ts(d: dt.date) -> Column:
    return F.lit(d).cast(T.TimestampNTZType())


def in_period(df: DataFrame, column: str, start: str | dt.date, end: str | dt.date,
              whole_end_day: bool = False) -> Column:
    """Inclusive period predicate on the bare column, so it is pushed to the scan."""
    start, end = to_date(start), to_date(end)
    c = F.col(column)
    prune = _month_prune(df, column, start, end)
    if not _is_timestamp(df, column):
        return _with_prune((c >= F.lit(start)) & (c <= F.lit(end)), prune)
    if whole_end_day:
        return _with_prune((c >= _ts(start)) & (c < _ts(end + dt.timedelta(days=1))), prune)
    return _with_prune((c >= _ts(start)) & (c <= _ts(end)), prune)


def up_to(df: DataFrame, column: str, as_of: str | dt.date, whole_end_day: bool = False) -> Column:
    """Rows dated on or before ``as_of`` (timestamps up to ``as_of`` 00:00:00)."""
    as_of = to_date(as_of)
    c = F.col(column)
    prune = _month_prune(df, column, None, as_of)
    if not _is_timestamp(df, column):
        return _with_prune(c <= F.lit(as_of), prune)
    if whole_end_day:
        return _with_prune(c < _ts(as_of + dt.timedelta(days=1)), prune)
    return _with_prune(c <= _ts(as_of), prune)


def on_days(df: DataFrame, column: str, start: str | dt.date, end: str | dt.date) -> Column:
    """Whole-day inclusive range for DATE or TIMESTAMP columns (calendar day of a timestamp)."""
    return in_period(df, column, start, end, whole_end_day=True)


def day_of(df: DataFrame, column: str) -> Column:
    """Calendar day of a DATE or TIMESTAMP column."""
    c = F.col(column)
    return F.to_date(c) if _is_timestamp(df, column) else c


def month_key(c: Column) -> Column:
    """``yyyy-MM`` of a date or timestamp."""
    return F.date_format(c, "yyyy-MM")
