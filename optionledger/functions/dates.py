"""Run dates and elapsed time, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def as_date(run_date: str | dt.date) -> dt.date:
    """Accept ``YYYY-MM-DD``, ``YYYYMMDD`` or a date."""
    if isinstance(run_date, dt.datetime):
        return run_date.date()
    if isinstance(run_date, dt.date):
        return run_date
    text = str(run_date).strip()
    fmt = "%Y%m%d" if len(text) == 8 and text.isdigit() else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt).date()


def folder_value(run_date: str | dt.date) -> str:
    """The partition folder value of a run date: ``yyyyMMdd``."""
    return as_date(run_date).strftime("%Y%m%d")


def run_date_literal(run_date: str | dt.date) -> Column:
    return F.lit(as_date(run_date)).cast("date")


def parse_folder_date(column: str | Column) -> Column:
    """Turn a ``yyyyMMdd`` partition value into a date."""
    col = F.col(column) if isinstance(column, str) else column
    return F.to_date(col, "yyyyMMdd")


def utc_midnight_micros(date_col: str | Column) -> Column:
    """Microseconds since the epoch of a date's 00:00 UTC."""
    col = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.unix_date(col).cast("long") * F.lit(MICROS_PER_DAY)


def hours_after_midnight(ts_col: str | Column, date_col: str | Column) -> Column:
    """Hours from the date's 00:00 UTC to the timestamp, as double."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return (F.unix_micros(ts) - utc_midnight_micros(date_col)).cast("double") / F.lit(float(MICROS_PER_HOUR))


def micros_after_midnight(ts_col: str | Column, date_col: str | Column) -> Column:
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.unix_micros(ts) - utc_midnight_micros(date_col)
