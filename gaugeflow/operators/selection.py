"""Row selection: validity, date ranges, calendar months and trailing periods.

All predicates compare the raw ``timestamp_ms`` column with literals so that
they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import DAY_MS, FLOOR_MS
from gaugeflow.functions.levels import is_finite, is_valid_reading
from gaugeflow.functions.timecols import date_ms, date_to_ms, ms_to_date, parse_date_literal

END_BOUNDS = ("next_midnight", "exclusive", "last_second")


def valid_readings(df: DataFrame, t: str = "timestamp_ms", level: str = "level") -> DataFrame:
    """Keep readings any series may use: finite level and time after 2000-01-01 (strict)."""
    return df.where(is_valid_reading(level, t))


def finite_levels(df: DataFrame, level: str = "level") -> DataFrame:
    """Keep rows whose level is finite (NaN and infinities dropped)."""
    return df.where(is_finite(level))


def after_floor(df: DataFrame, floor_ms: int = FLOOR_MS, t: str = "timestamp_ms") -> DataFrame:
    return df.where(F.col(t) > F.lit(floor_ms))


def range_bounds(start: str, end: str, end_bound: str = "next_midnight") -> tuple[int, int]:
    """Inclusive millisecond bounds for a request's inclusive start and end dates.

    ``next_midnight`` ends at the midnight after ``end`` (itself included),
    ``exclusive`` one millisecond before it, and ``last_second`` at
    ``end 23:59:59.000``.
    """
    lo = date_ms(parse_date_literal(start))
    e = date_ms(parse_date_literal(end))
    if end_bound == "next_midnight":
        hi = e + DAY_MS
    elif end_bound == "exclusive":
        hi = e + DAY_MS - 1
    elif end_bound == "last_second":
        hi = e + DAY_MS - 1000
    else:
        raise ValueError(f"end_bound must be one of {END_BOUNDS}")
    return lo, hi


def between_dates(df: DataFrame, start: str, end: str, end_bound: str = "next_midnight",
                  t: str = "timestamp_ms") -> DataFrame:
    """Keep rows from ``start`` 00:00 UTC to the end bound of ``end`` (see :func:`range_bounds`)."""
    lo, hi = range_bounds(start, end, end_bound)
    return df.where(F.col(t).between(F.lit(lo), F.lit(hi)))


def month_bounds(year: int, month: int) -> tuple[int, int]:
    """Half-open ``[first of month, first of next month)`` in epoch ms."""
    if not 1 <= int(month) <= 12:
        raise ValueError(f"month must be 1..12, got {month}")
    first = _dt.date(int(year), int(month), 1)
    nxt = _dt.date(int(year) + (month == 12), 1 if month == 12 else int(month) + 1, 1)
    return date_ms(first), date_ms(nxt)


def in_month(df: DataFrame, year: int, month: int, t: str = "timestamp_ms") -> DataFrame:
    """Keep rows of one calendar month (December rolls into January)."""
    lo, hi = month_bounds(year, month)
    return df.where((F.col(t) >= F.lit(lo)) & (F.col(t) < F.lit(hi)))


def last_days(df: DataFrame, keys: Sequence[str] = ("station",), days: int = 30,
              t: str = "timestamp_ms") -> DataFrame:
    """Trailing period anchored on each series' last date of data, not on today.

    ``end`` is the UTC date of the series' greatest ``t`` and ``start = end -
    days``; rows from ``start`` 00:00 to the midnight after ``end`` (included)
    are kept, with ``start_date`` and ``end_date`` added.  ``days = 0`` keeps
    everything.  The anchor table has one row per series.
    """
    keys = list(keys)
    anchor = df.groupBy(*keys).agg(F.max(t).alias("_last"))
    anchor = anchor.select(*keys, ms_to_date(F.col("_last")).alias("end_date")).withColumn(
        "start_date", F.date_sub("end_date", days))
    if not keys:
        df, anchor, keys = df.withColumn("_all", F.lit(0)), anchor.withColumn("_all", F.lit(0)), ["_all"]
    x = df.join(anchor, keys, "inner")
    x = x.drop("_all")
    if days == 0:
        return x
    lo = date_to_ms(F.col("start_date"))
    hi = date_to_ms(F.col("end_date")) + F.lit(DAY_MS)
    return x.where(F.col(t).between(lo, hi))


def drop_invalid(df: DataFrame, t: str = "timestamp_ms", level: str = "level") -> DataFrame:
    """Drop rows with a missing time or level (what a failed parse leaves behind)."""
    return df.dropna(subset=[t, level])


def in_time_order(df: DataFrame, keys: Sequence[str] = ("station",), t: str = "timestamp_ms") -> DataFrame:
    """Sort by series and time (a range-partitioned global sort)."""
    return df.orderBy(*keys, t)
