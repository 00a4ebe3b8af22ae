"""Every job with reference SQL returns the same rows as DuckDB, on clean and odd tables."""

import pytest

from gaugeflow.plans import jobs
from gaugeflow.plans import sql as S
from tests.compare import assert_same, duck

CASES = {
    "per_second_statistics": S.PER_SECOND_STATISTICS,
    "per_minute_statistics": S.PER_MINUTE_STATISTICS,
    "ten_minute_statistics": S.TEN_MINUTE_STATISTICS,
    "hourly_statistics": S.HOURLY_STATISTICS,
    "daily_statistics": S.DAILY_STATISTICS,
    "weekly_statistics": S.WEEKLY_STATISTICS,
    "month_third_statistics": S.MONTH_THIRD_STATISTICS,
    "month_third_mod10_statistics": S.MONTH_THIRD_MOD10_STATISTICS,
    "monthly_statistics": S.MONTHLY_STATISTICS,
    "quarterly_statistics": S.QUARTERLY_STATISTICS,
    "yearly_statistics": S.YEARLY_STATISTICS,
    "period_end_statistics": S.PERIOD_END_STATISTICS,
    "ten_day_bin_statistics": S.TEN_DAY_BIN_STATISTICS,
    "minute_rollup_statistics": S.MINUTE_ROLLUP_STATISTICS,
    "legacy_weekly_series": S.LEGACY_WEEKLY_SERIES,
    "sigma_band": S.SIGMA_BAND,
    "hourly_gaps_per_file": S.HOURLY_GAPS_PER_FILE,
    "ten_minute_gap_markers": S.TEN_MINUTE_GAP_MARKERS,
    "per_second_gap_markers": S.PER_SECOND_GAP_MARKERS,
    "monthly_gap_markers": S.MONTHLY_GAP_MARKERS,
    "hourly_gaps": S.HOURLY_GAPS,
    "daily_break_markers": S.DAILY_BREAK_MARKERS,
    "chart_series": S.CHART_SERIES,
    "chart_summary": S.CHART_SUMMARY,
    "legacy_daily_range": S.LEGACY_DAILY_RANGE,
    "usable_readings": S.USABLE_READINGS,
    "january_2023_readings": S.JANUARY_2023_READINGS,
    "december_2024_readings": S.DECEMBER_2024_READINGS,
    "trailing_30_day_readings": S.TRAILING_30_DAY_READINGS,
    "iqr_cleaned_readings": S.IQR_CLEANED_READINGS,
    "hampel_cleaned_readings": S.HAMPEL_CLEANED_READINGS,
    "file_level_profile": S.FILE_LEVEL_PROFILE,
    "file_rolling_median": S.FILE_ROLLING_MEDIAN,
    "file_rolling_mad": S.FILE_ROLLING_MAD,
    "store_date_range": S.STORE_DATE_RANGE,
    "years_with_data": S.YEARS_WITH_DATA,
    "station_ranges": S.STATION_RANGES,
    "store_totals": S.STORE_TOTALS,
    "recent_bucket_counts": S.RECENT_BUCKET_COUNTS,
    "newest_bucket_vs_last_reading": S.NEWEST_BUCKET_VS_LAST_READING,
    "ten_minute_buckets_2023": S.TEN_MINUTE_BUCKETS_2023,
    "newest_ten_minute_buckets": S.NEWEST_TEN_MINUTE_BUCKETS,
    "current_import_status": S.CURRENT_IMPORT_STATUS,
    "import_history": S.IMPORT_HISTORY,
    "files_to_load": S.FILES_TO_LOAD,
    "all_month_log_lines": S.ALL_MONTH_LOG_LINES,
    "march_2024_log_lines": S.MARCH_2024_LOG_LINES,
    "hourly_export_series": S.HOURLY_EXPORT_SERIES,
    "two_stage_cleaned_readings": S.TWO_STAGE_CLEANED_READINGS,
    "cleaned_ten_minute_statistics": S.CLEANED_TEN_MINUTE_STATISTICS,
    "station_hampel_readings": S.STATION_HAMPEL_READINGS,
    "recent_ten_minute_chart": S.RECENT_TEN_MINUTE_CHART,
    "development_chart_series": S.DEVELOPMENT_CHART_SERIES,
    "strict_scan": S.STRICT_SCAN,
    "incoming_file_extents": S.INCOMING_FILE_EXTENTS,
    "requested_file_status": S.REQUESTED_FILE_STATUS,
    "requested_file_summary": S.REQUESTED_FILE_SUMMARY,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, job):
    root = f"{data_dir}/{folder}"
    got = getattr(jobs, job)(spark, root)
    assert_same(got, duck(root, CASES[job]))
