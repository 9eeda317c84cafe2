"""Calendar arithmetic on run dates (plain Python values that become literals)."""

from __future__ import annotations

import calendar
import datetime as dt


def add_months(ts: dt.datetime, months: int) -> dt.datetime:
    """``ts`` moved by whole months, the day clamped to the month's length."""
    index = ts.year * 12 + ts.month - 1 + months
    year, month = divmod(index, 12)
    day = min(ts.day, calendar.monthrange(year, month + 1)[1])
    return ts.replace(year=year, month=month + 1, day=day)


def month_start(ts: dt.datetime) -> dt.datetime:
    return dt.datetime(ts.year, ts.month, 1)


def quarter_start(ts: dt.datetime) -> dt.datetime:
    return dt.datetime(ts.year, 3 * ((ts.month - 1) // 3) + 1, 1)


def ts_literal(ts: dt.datetime) -> str:
    return ts.strftime("%Y-%m-%d %H:%M:%S")
