"""Ready-to-run jobs over a folder of stored tables.

Each job takes ``(spark, root)`` where ``root`` holds the tables as
``<name>.parquet`` (``gauge_readings``, ``log_lines``, ``import_log``,
``import_requests``, ``chart_requests``) and returns a DataFrame.  Jobs
with fixed parameters use the ones a user of the chart application sends
by default (for example the chart range 2021-01-01 to 2025-12-31); the
operators they call take any parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.functions.buckets import gap_rule, label
from gaugeflow.config import materialize, shared_dir
from gaugeflow.operators import outliers, summaries, tides
from gaugeflow.operators.gaps import chart_buckets, find_gaps, mark_gaps_for
from gaugeflow.operators.resample import (
    legacy_series, resample, resample_from_origin, resample_period_end, rollup_minutes, with_sigma_band)
from gaugeflow.operators.selection import (
    after_floor, between_dates, finite_levels, in_month, last_days, valid_readings)
from gaugeflow.operators.smoothing import kalman_levels
from gaugeflow.plans import charts, exports, history, imports, reviews
from gaugeflow.sources import importlog, logs
from gaugeflow.sources.tables import (
    LOG_LINES_SCHEMA, chart_requests, import_log, import_requests, log_lines, readings, table_path)
from gaugeflow.streaming.ingest import ingested_rows, start_ingest, stream_table
from gaugeflow.streaming.live import current_statistics, start_live_statistics

CHART_START, CHART_END = "2021-01-01", "2025-12-31"
STATS = ("mean", "std", "min", "max", "count")
READING_COLUMNS = ("timestamp_ms", "level", "source_file", "station")


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return valid_readings(readings(spark, root))


def _stats(spark: SparkSession, root: str, freq: str) -> DataFrame:
    return resample(_valid(spark, root), freq, ["station"]).select("station", "timestamp", *STATS)


# --- bucket statistics -------------------------------------------------------

def per_second_statistics(spark, root):
    return _stats(spark, root, "second")


def per_minute_statistics(spark, root):
    return _stats(spark, root, "minute")


def ten_minute_statistics(spark, root):
    return _stats(spark, root, "10min")


def hourly_statistics(spark, root):
    return _stats(spark, root, "hour")


def daily_statistics(spark, root):
    return _stats(spark, root, "day")


def weekly_statistics(spark, root):
    return _stats(spark, root, "week")


def month_third_statistics(spark, root):
    return _stats(spark, root, "decade")


def month_third_mod10_statistics(spark, root):
    return _stats(spark, root, "decade_mod10")


def monthly_statistics(spark, root):
    return _stats(spark, root, "month")


def quarterly_statistics(spark, root):
    return _stats(spark, root, "quarter")


def yearly_statistics(spark, root):
    return _stats(spark, root, "year")


def period_end_statistics(spark, root):
    return resample_period_end(_valid(spark, root), ["station"]).select("station", "freq", "timestamp", *STATS)


def ten_day_bin_statistics(spark, root):
    return resample_from_origin(_valid(spark, root), ["station"]).select("station", "timestamp", *STATS)


def minute_rollup_statistics(spark, root):
    return rollup_minutes(_valid(spark, root), ["station"]).select("station", "timestamp", *STATS)


def legacy_weekly_series(spark, root):
    from gaugeflow.functions.buckets import period_end_label
    from gaugeflow.operators.resample import bucket_stats

    fin = finite_levels(readings(spark, root))
    stats = bucket_stats(fin, ["station"], period_end_label("timestamp_ms", "week"))
    return legacy_series(stats).select("station", "time", "mean_level", "std_level", "min", "max", "count")


def sigma_band(spark, root):
    h = resample(_valid(spark, root), "hour", ["station"])
    return with_sigma_band(h).select("station", "timestamp", "time_s", "mean", "std", "upper", "lower")


# --- gaps and charts ---------------------------------------------------------

def _marked(spark, root, freq, keys=("station",)):
    stats = chart_buckets(_valid(spark, root), freq, list(keys))
    return mark_gaps_for(stats, list(keys), freq).withColumn("datetime", label("timestamp", freq))


def hourly_gaps_per_file(spark, root):
    m = _marked(spark, root, "hour", ("station", "source_file"))
    return m.select("station", "source_file", "timestamp", "datetime", *STATS)


def ten_minute_gap_markers(spark, root):
    return _marked(spark, root, "10min").select("station", "timestamp", "datetime", *STATS)


def per_second_gap_markers(spark, root):
    return _marked(spark, root, "second").select("station", "timestamp", "datetime", *STATS)


def monthly_gap_markers(spark, root):
    return _marked(spark, root, "month").select("station", "timestamp", "datetime", *STATS)


def hourly_gaps(spark, root):
    r = gap_rule("hour")
    stats = resample(_valid(spark, root), "hour", ["station"])
    return find_gaps(stats, ["station"], r.width, r.threshold, r.max_fill)


def daily_break_markers(spark, root):
    return charts.daily_breaks(readings(spark, root))


def _thinned_seconds(spark, root, method):
    out = charts.chart_points(_valid(spark, root), "second", ["station"], method=method, thin=True)
    return out.select("station", "position", "timestamp", "datetime", *STATS)


def stride_thinned_seconds(spark, root):
    return _thinned_seconds(spark, root, "stride")


def evenly_thinned_seconds(spark, root):
    return _thinned_seconds(spark, root, "even")


def chart_series(spark, root):
    return charts.chart_series(readings(spark, root), CHART_START, CHART_END, "10min")


def chart_summary(spark, root):
    return charts.chart_summary(readings(spark, root), CHART_START, CHART_END, "10min")


def recent_ten_minute_chart(spark, root):
    return charts.recent_chart(readings(spark, root), 30, "10min")


def hourly_export_series(spark, root):
    return charts.export_series(readings(spark, root), CHART_START, CHART_END, "hour")


def development_chart_series(spark, root):
    return charts.dev_series(readings(spark, root), CHART_START, CHART_END)


def stored_chart_requests(spark, root):
    return charts.request_series(readings(spark, root), chart_requests(spark, root), thin=True)


def stored_export_requests(spark, root):
    return charts.request_series(readings(spark, root), chart_requests(spark, root), thin=False)


def legacy_daily_range(spark, root):
    return charts.legacy_range(readings(spark, root), "2023-01-01", "2023-12-31")


# --- selections --------------------------------------------------------------

def usable_readings(spark, root):
    return _valid(spark, root).select(*READING_COLUMNS)


def january_2023_readings(spark, root):
    return between_dates(readings(spark, root), "2023-01-01", "2023-01-31").select(*READING_COLUMNS)


def december_2024_readings(spark, root):
    return in_month(readings(spark, root), 2024, 12).select("station", "timestamp_ms", "level")


def trailing_30_day_readings(spark, root):
    x = last_days(_valid(spark, root), ["station"], 30)
    return x.select("station", "timestamp_ms", "level", "start_date", "end_date")


# --- cleaning ----------------------------------------------------------------

def iqr_cleaned_readings(spark, root):
    return outliers.iqr_filter(readings(spark, root)).select(*READING_COLUMNS)


def hampel_cleaned_readings(spark, root):
    fin = finite_levels(readings(spark, root))
    return outliers.hampel_filter(fin).select(*READING_COLUMNS)


def two_stage_cleaned_readings(spark, root):
    return outliers.clean_two_stage(finite_levels(readings(spark, root))).select(*READING_COLUMNS)


def kalman_filtered_levels(spark, root):
    """The cleaned readings of each station without waves and sensor noise, at the full sampling rate."""
    return kalman_levels(after_floor(two_stage_cleaned_readings(spark, root)))


def cleaned_ten_minute_statistics(spark, root):
    c = outliers.clean_two_stage(finite_levels(readings(spark, root)))
    return resample(valid_readings(c), "10min", ["station"]).select("station", "timestamp", *STATS)


def file_level_profile(spark, root):
    p = outliers.level_profile(readings(spark, root))
    return p.select("station", "source_file", "row_count", "q1", "q3", "iqr", "lower", "upper",
                    "min_level", "max_level", "mean_level")


def station_hampel_readings(spark, root):
    x = outliers.hampel_filter(_valid(spark, root), ["station"], 50, 3.0,
                               order=("timestamp_ms", "level", "source_file"))
    return x.select(*READING_COLUMNS)


def file_rolling_median(spark, root):
    x = outliers.rolling_median_mad(finite_levels(readings(spark, root)), with_mad=False)
    return x.select("station", "source_file", "row_index", "timestamp_ms", "level", "median")


def file_rolling_mad(spark, root):
    x = outliers.rolling_median_mad(finite_levels(readings(spark, root)), with_mad=True)
    return x.select("station", "source_file", "row_index", "timestamp_ms", "level", "median", "mad")


# --- tides -------------------------------------------------------------------

def _observed(spark, root):
    """Cleaned ten-minute means, saved once: far smaller than the readings, and read by several steps."""
    return materialize(cleaned_ten_minute_statistics(spark, root).select("station", "timestamp", F.col("mean").alias("observed")))


def tide_and_surge(spark, root):
    """Each station's cleaned ten-minute levels, split into the regular tide and the surge that remains."""
    return tides.tide_and_surge(_observed(spark, root))


def tide_amplitudes(spark, root):
    """The amplitude of each of the four tides per station."""
    return tides.tide_amplitudes(tides.fit_tides(_observed(spark, root)))


def high_low_waters(spark, root):
    """Time and level of every high and low water."""
    return tides.high_low_waters(_observed(spark, root))


def filled_levels(spark, root):
    """A continuous ten-minute series: gaps of up to three days follow the tide."""
    series = _observed(spark, root)
    return tides.fill_gaps(series, tides.fit_tides(series))


def storm_surges(spark, root):
    """When each station's water stood unusually far above the tide."""
    return tides.storm_surges(materialize(tide_and_surge(spark, root)))


def sea_level_trend(spark, root):
    """How fast the mean water level of each station rises, in millimetres per year."""
    return tides.level_trend(materialize(tide_and_surge(spark, root)))


# --- summaries ---------------------------------------------------------------

def store_date_range(spark, root):
    return summaries.date_range(readings(spark, root))


def years_with_data(spark, root):
    return summaries.available_years(readings(spark, root))


def station_ranges(spark, root):
    s = summaries.series_ranges(readings(spark, root), ["station"], requested_end=CHART_END)
    return s.select("station", "first_ts", "last_ts", "first_date", "last_date", "end_gap_ms")


def store_totals(spark, root):
    return summaries.store_summary(readings(spark, root))


def recent_bucket_counts(spark, root):
    return summaries.recent_bucket_counts(readings(spark, root))


def newest_bucket_vs_last_reading(spark, root):
    return summaries.latest_bucket_vs_last(readings(spark, root))


def reading_preview(spark, root):
    return summaries.preview(readings(spark, root).select(*READING_COLUMNS), 3)


def ten_minute_buckets_2023(spark, root):
    sel = between_dates(_valid(spark, root), "2023-01-01", "2023-12-31")
    return summaries.count_buckets(sel, "10min")


def newest_ten_minute_buckets(spark, root):
    return summaries.latest_buckets(readings(spark, root), 10, "10min")


# --- log scans and the import log -------------------------------------------

def strict_scan(spark, root):
    return logs.parse_strict(log_lines(spark, root))


def lenient_scan(spark, root):
    return logs.parse_lenient(log_lines(spark, root))


def legacy_scan(spark, root):
    return logs.parse_lenient(log_lines(spark, root), legacy=True)


def requested_file_status(spark, root):
    paths = importlog.requested_paths(import_requests(spark, root))
    return logs.file_status(log_lines(spark, root), paths)


def incoming_file_extents(spark, root):
    p = logs.parse_strict(log_lines(spark, root))
    return p.groupBy("path").agg(
        F.first("station").alias("station"), F.first("source_file").alias("source_file"),
        F.min("timestamp_ms").alias("min_ts"), F.max("timestamp_ms").alias("max_ts"),
        F.count(F.lit(1)).alias("row_count"))


def current_import_status(spark, root):
    return importlog.latest_status(import_log(spark, root))


def import_history(spark, root):
    return importlog.import_history(import_log(spark, root))


def files_to_load(spark, root):
    return importlog.files_to_load(import_requests(spark, root), import_log(spark, root))


def requested_file_summary(spark, root):
    return imports.import_file_summary(log_lines(spark, root), import_requests(spark, root))


# --- imports -----------------------------------------------------------------

def replaced_store(spark, root):
    final, _ = imports.replace_import(readings(spark, root), log_lines(spark, root), import_requests(spark, root))
    return final


def replaced_store_with_hampel(spark, root):
    final, _ = imports.replace_import(readings(spark, root), log_lines(spark, root), import_requests(spark, root),
                                      hampel=True)
    return final


def import_request_totals(spark, root):
    _, per_entry = imports.replace_import(readings(spark, root), log_lines(spark, root), import_requests(spark, root))
    return imports.request_totals(per_entry)


def path_ordered_replacement(spark, root):
    return imports.replace_files_in_order(readings(spark, root), log_lines(spark, root))


def appended_once_rows(spark, root):
    rows, _ = imports.append_once(log_lines(spark, root), import_requests(spark, root), import_log(spark, root))
    return rows


def legacy_uploaded_rows(spark, root):
    return imports.legacy_upload(log_lines(spark, root), import_requests(spark, root))


def streamed_ingest_rows(spark, root):
    """Run the ingest stream over the stored lines to completion and return the rows of all sound files."""
    work = shared_dir(spark, "ingest")
    stream = stream_table(spark, table_path(root, "log_lines"), LOG_LINES_SCHEMA)
    q = start_ingest(spark, stream, import_log(spark, root), f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return ingested_rows(spark, f"{work}/out")


def live_ten_minute_statistics(spark, root):
    """Run the live statistics over the stored lines to completion and return what readers then see."""
    work = shared_dir(spark, "live")
    stream = stream_table(spark, table_path(root, "log_lines"), LOG_LINES_SCHEMA)
    start_live_statistics(spark, stream, work, f"{work}/progress").awaitTermination()
    return current_statistics(spark, work).drop("batch_id")


def import_run_log(spark, root):
    """What every file entry of the import requests read, cleaned away, replaced and added."""
    return history.import_run_log(readings(spark, root), log_lines(spark, root), import_requests(spark, root))


def series_around_imports(spark, root):
    """The daily series of every station that an import request touched, before and after it."""
    return history.request_history(readings(spark, root), log_lines(spark, root), import_requests(spark, root))


# --- reviews -----------------------------------------------------------------

def incoming_file_comparison(spark, root):
    """What each incoming file would change in the store."""
    return reviews.compare_incoming_files(readings(spark, root), log_lines(spark, root))


def repaired_store(spark, root):
    """The store with every file reduced to a single load."""
    return reviews.repair_double_loads(readings(spark, root))


def repaired_files(spark, root):
    """Files that were loaded more than once."""
    return reviews.repaired_files(readings(spark, root))


def monthly_coverage(spark, root):
    """How much of each month every station measured."""
    return reviews.monthly_coverage(readings(spark, root))


def import_log_reconciliation(spark, root):
    """Whether the store holds the rows that the import log reports."""
    return reviews.reconcile_import_log(readings(spark, root), import_log(spark, root))


def rejected_log_lines(spark, root):
    """Lines that the strict scan doesn't load, with the reason."""
    return reviews.rejected_lines(log_lines(spark, root))


def changed_chart_buckets(spark, root):
    """Every chart bucket that the import requests change."""
    return reviews.changed_buckets(readings(spark, root), replaced_store(spark, root))


# --- exports -----------------------------------------------------------------

def all_month_log_lines(spark, root):
    return exports.all_month_lines(readings(spark, root)).select("station", "year", "month", "timestamp_ms", "line")


def march_2024_log_lines(spark, root):
    return exports.month_lines(readings(spark, root), 2024, 3).select("station", "timestamp_ms", "line")


def delivered_export_requests(spark, root):
    """Write every stored export request as its own CSV file and list the files with what they hold."""
    return exports.deliver_requests(spark, readings(spark, root), chart_requests(spark, root), shared_dir(spark, "deliveries"))


# --- reports that accompany the jobs above ----------------------------------

def cleaning_removals_per_file(spark, root):
    """Rows in, removed by the IQR stage and by the Hampel stage, per file."""
    r = outliers.removed_per_stage(readings(spark, root))
    return r.select("station", "source_file", "rows_in", "removed_iqr", "removed_hampel")


def iqr_removed_per_file(spark, root):
    """Finite rows and rows outside the IQR fences (multiplier 3), per file."""
    x = outliers.iqr_filter(readings(spark, root), flag="kept")
    return x.groupBy("station", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("kept")).alias("removed"))


def import_file_totals(spark, root):
    """Files processed, records kept and outliers removed over the per-file import summary."""
    return imports.summary_totals(imports.import_file_summary(log_lines(spark, root), import_requests(spark, root)))


def legacy_selection_summary(spark, root):
    """Count, minimum and maximum level of the legacy 2023 selection, per station."""
    return charts.selection_summary(readings(spark, root), "2023-01-01", "2023-12-31")


def development_chart_summary(spark, root):
    """Rows returned and readings behind the development chart series, per station."""
    return charts.dev_summary(development_chart_series(spark, root))


def replaced_store_file_summary(spark, root):
    """Per file entry of every request: failure, raw, kept and removed rows of the replacing import."""
    _, per_entry = imports.replace_import(readings(spark, root), log_lines(spark, root), import_requests(spark, root))
    return per_entry.select("request_id", "pos", "path", "failed", "raw_rows", "kept_rows", "removed_rows")
