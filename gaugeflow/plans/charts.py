"""Chart series: the flagship request path.

A chart request names a date range and a frequency.  The job selects the
valid readings in the range (pushed into the scan), computes bucket
statistics, inserts gap markers, labels points and, for the two finest
frequencies, thins the series to the point cap.  Every step is
distributed: the aggregation is partial then final, gap markers come from a
block-wise previous-row window, and thinning is a per-row decision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import CHART_POINT_CAP, DAY_MS, FLOOR_MS, materialize
from gaugeflow.functions.buckets import (
    THINNED, WIDTHS, bucket_start, gap_rule, gap_rule_cols, label, normalize_frequency)
from gaugeflow.functions.levels import is_finite, std_or_zero
from gaugeflow.functions.timecols import date_to_ms, iso_label, parse_date_param
from gaugeflow.operators.gaps import break_markers, chart_buckets, mark_and_thin, mark_gaps, mark_gaps_for, series_block
from gaugeflow.operators.ordering import with_row_index
from gaugeflow.operators.resample import bucket_stats, resample, rollup_minutes
from gaugeflow.operators.selection import between_dates, last_days, valid_readings

SERIES_COLUMNS = ("datetime", "timestamp", "mean", "std", "min", "max", "count")


def marked_series(readings: DataFrame, freq: str, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Bucket statistics with gap markers and labels, unthinned, for selected readings."""
    freq = normalize_frequency(freq)
    stats = materialize(resample(readings, freq, keys))
    return mark_gaps_for(stats, keys, freq).withColumn("datetime", label("timestamp", freq))


def chart_points(readings: DataFrame, freq: str, keys: Sequence[str], target: int = CHART_POINT_CAP,
                 method: str = "stride", thin: bool | None = None) -> DataFrame:
    """Bucket statistics with gap markers, numbered per key and (for the finest
    frequencies) thinned to ``target`` points, labelled."""
    freq = normalize_frequency(freq)
    r = gap_rule(freq)
    apply = (freq in THINNED) if thin is None else thin
    stats = chart_buckets(readings, freq, keys)
    stats = stats if freq == "second" else materialize(stats)
    out = mark_and_thin(stats, keys, r.width, r.threshold, r.max_fill, target, method, apply)
    return out.withColumn("datetime", label("timestamp", freq))


def chart_series(readings: DataFrame, start: str, end: str, freq: str = "10min",
                 keys: Sequence[str] = ("station",), target: int = CHART_POINT_CAP,
                 method: str = "stride") -> DataFrame:
    """The chart command: one numbered, labelled, gap-marked, thinned series per key.

    Readings from ``start`` 00:00 UTC to the midnight after ``end``
    (included), with finite level and time after 2000-01-01.
    """
    sel = valid_readings(between_dates(readings, start, end))
    return chart_points(sel, freq, keys, target, method).select(*keys, "position", *SERIES_COLUMNS)


def chart_summary(readings: DataFrame, start: str, end: str, freq: str = "10min",
                  keys: Sequence[str] = ("station",), target: int = CHART_POINT_CAP) -> DataFrame:
    """Response summary of :func:`chart_series` per key.

    ``raw_aggregated`` non-empty buckets, ``with_gaps`` rows after marking,
    ``gap_markers`` their difference, ``points`` rows returned and
    ``total_records`` readings, with the frequency used.
    """
    freq = normalize_frequency(freq)
    sel = valid_readings(between_dates(readings, start, end))
    marked = mark_gaps_for(resample(sel, freq, keys), keys, freq)
    s = marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("with_gaps"),
        F.count("mean").alias("raw_aggregated"),
        F.sum("count").cast("long").alias("total_records"))
    points = (F.least(F.col("with_gaps"), F.lit(target)) if freq in THINNED else F.col("with_gaps"))
    return s.select(*keys, points.cast("long").alias("points"), "raw_aggregated", "with_gaps",
                    (F.col("with_gaps") - F.col("raw_aggregated")).alias("gap_markers"),
                    "total_records", F.lit(freq).alias("freq_used"))


def export_series(readings: DataFrame, start: str, end: str, freq: str = "hour",
                  keys: Sequence[str] = ("station",)) -> DataFrame:
    """Full-resolution export: like :func:`chart_series` but nothing is thinned."""
    freq = normalize_frequency(freq)
    sel = valid_readings(between_dates(readings, start, end))
    return marked_series(sel, freq, keys).select(*keys, *SERIES_COLUMNS)


def recent_chart(readings: DataFrame, days: int = 30, freq: str = "10min",
                 keys: Sequence[str] = ("station",), target: int = CHART_POINT_CAP) -> DataFrame:
    """Default recent chart: each key's last ``days`` days before its last date, then the chart."""
    sel = last_days(valid_readings(readings), keys, days).drop("start_date", "end_date")
    return chart_points(sel, freq, keys, target).select(*keys, "position", *SERIES_COLUMNS)


def dev_series(readings: DataFrame, start: str, end: str, keys: Sequence[str] = ("station",),
               break_after_ms: int = 900_000) -> DataFrame:
    """Development-server ten-minute series.

    Values are statistics of minute statistics (:func:`rollup_minutes`), a
    single-reading std becomes 0.0, labels are ISO times, and a break row
    (empty label, null time and statistics, count 0) precedes every bucket
    more than ``break_after_ms`` after the previous one.  ``position``
    numbers rows per key.
    """
    keys = list(keys)
    sel = valid_readings(between_dates(readings, start, end))
    ten = rollup_minutes(sel, keys).withColumn("std", std_or_zero("std"))
    ten = ten.withColumn("datetime", iso_label("timestamp"))
    ten = ten.select(*keys, "datetime", "timestamp", "mean", "std", "min", "max", "count")
    x = break_markers(ten, keys, break_after_ms, 600_000)
    x = with_row_index(x, keys, ["_order", "_kind"], series_block("_order", 600_000), out="position")
    return x.select(*keys, F.col("position").cast("int"), *SERIES_COLUMNS)


def dev_summary(series: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Rows returned and total readings per key of :func:`dev_series`."""
    return series.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                     F.sum("count").cast("long").alias("total_records"))


def daily_breaks(readings: DataFrame, keys: Sequence[str] = ("station",),
                 threshold_ms: int = 129_600_000) -> DataFrame:
    """Daily counts with development-style break rows before gaps over 1.5 days."""
    keys = list(keys)
    days = valid_readings(readings).groupBy(*keys, bucket_start("timestamp_ms", "day").alias("timestamp")).agg(
        F.count(F.lit(1)).alias("count"))
    x = break_markers(days, keys, threshold_ms, DAY_MS)
    x = with_row_index(x, keys, ["_order", "_kind"], series_block("_order", DAY_MS), out="position")
    return x.select(*keys, F.col("position").cast("int"), "timestamp", "count")


# --- stored requests -------------------------------------------------------

def accepted_requests(requests: DataFrame) -> DataFrame:
    """Requests with parsed bounds and the frequency actually used.

    Adds ``lo``/``hi`` (inclusive ms bounds, the end at the midnight after the
    end date), ``freq`` (unknown frequencies mean ``day``) and ``error``
    (null for an accepted request).
    """
    s = parse_date_param(F.col("start_date"))
    e = parse_date_param(F.col("end_date"))
    known = F.col("frequency").isin(*WIDTHS)
    return requests.select(
        "*",
        date_to_ms(s).alias("lo"),
        (date_to_ms(e) + F.lit(DAY_MS)).alias("hi"),
        F.when(known, F.col("frequency")).otherwise(F.lit("day")).alias("freq"),
        F.when(s.isNull(), F.concat(F.lit("unrecognised start date: "), F.col("start_date")))
        .when(e.isNull(), F.concat(F.lit("unrecognised end date: "), F.col("end_date")))
        .alias("error"),
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that give no series, with the reason."""
    return accepted_requests(requests).where(F.col("error").isNotNull()).select(
        "request_id", "station", "start_date", "end_date", "frequency", "error")


def request_readings(readings: DataFrame, requests: DataFrame, broadcast_rows: int = 100_000) -> DataFrame:
    """Valid readings of each accepted request's station and range, tagged with
    ``request_id`` and ``freq``.

    The request table is a small control table; it is broadcast after its row
    count is checked, otherwise the join is a shuffle join on station.
    """
    req = accepted_requests(requests).where(F.col("error").isNull() & (F.col("lo") < F.col("hi")))
    req = req.select("request_id", F.col("station").alias("_station"), "lo", "hi", "freq")
    small = req.count() <= broadcast_rows
    r = F.broadcast(req) if small else req
    v = valid_readings(readings)
    cond = (v["station"] == r["_station"]) & v["timestamp_ms"].between(r["lo"], r["hi"])
    return v.join(r, cond, "inner").select("request_id", "freq", "timestamp_ms", "level")


def request_series(readings: DataFrame, requests: DataFrame, thin: bool = True,
                   target: int = CHART_POINT_CAP) -> DataFrame:
    """Serve every stored chart request: per request the bucket series with gap
    markers and labels; thinned like the chart command when ``thin``."""
    w, thr, fill = gap_rule_cols(F.col("freq"))
    x = request_readings(readings, requests).withColumns({"_w": w, "_thr": thr, "_fill": fill})
    # The gap parameters depend on the request only, so they ride along as keys.
    keys = ["request_id", "freq", "_w", "_thr", "_fill"]
    stats = bucket_stats(x, keys, bucket_start("timestamp_ms", F.col("freq")))
    stats = materialize(stats)
    if not thin:
        marked = mark_gaps(stats, keys, F.col("_w"), F.col("_thr"), F.col("_fill"))
        marked = marked.withColumn("datetime", label("timestamp", F.col("freq")))
        return marked.select("request_id", "timestamp", "datetime", "mean", "std", "min", "max", "count")
    out = mark_and_thin(stats, keys, F.col("_w"), F.col("_thr"), F.col("_fill"), target, "stride",
                        apply=F.col("freq").isin(*THINNED))
    out = out.withColumn("datetime", label("timestamp", F.col("freq")))
    return out.select("request_id", "position", *SERIES_COLUMNS)


def legacy_range(readings: DataFrame, start: str, end: str, keys: Sequence[str] = ("station",),
                 min_count: int = 2) -> DataFrame:
    """Legacy range query: daily statistics of buckets with at least ``min_count``
    readings, from ``start`` 00:00:00.000 to ``end`` 23:59:59.000, no year-2000 floor."""
    from gaugeflow.operators.resample import legacy_series

    sel = between_dates(readings.where(is_finite("level")), start, end, end_bound="last_second")
    stats = resample(sel, "day", keys)
    return legacy_series(stats, min_count).select(
        *keys, "time", "mean_level", "std_level", "min", "max", "count")


def selection_summary(readings: DataFrame, start: str, end: str, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Count, minimum and maximum level of a legacy range selection (zeros when empty)."""
    sel = between_dates(readings.where(is_finite("level")), start, end, end_bound="last_second")
    return sel.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.coalesce(F.min("level"), F.lit(0.0)).alias("min_level"),
        F.coalesce(F.max("level"), F.lit(0.0)).alias("max_level"))


__all__ = [
    "chart_series", "chart_summary", "export_series", "recent_chart", "dev_series", "dev_summary",
    "daily_breaks", "accepted_requests", "rejected_requests", "request_series", "legacy_range",
    "selection_summary", "marked_series", "chart_points", "FLOOR_MS",
]
