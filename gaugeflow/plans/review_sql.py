"""Reference SQL (DuckDB dialect) stating what the jobs on tides and reviews return; see :mod:`gaugeflow.plans.sql`."""

from gaugeflow.plans.sql import (
    CLEANED_TEN_MINUTE_STATISTICS, DEVELOPMENT_CHART_SERIES, IQR_CLEANED_READINGS, REQUESTED_FILE_SUMMARY, STRICT_SCAN, TWO_STAGE_CLEANED_READINGS)

_VALID = "isfinite(level) AND timestamp_ms > 946684800000"
_EARLIER = "OVER (PARTITION BY station ORDER BY timestamp RANGE BETWEEN 10800000 PRECEDING AND 1 PRECEDING)"
_LATER = "OVER (PARTITION BY station ORDER BY timestamp RANGE BETWEEN 1 FOLLOWING AND 10800000 FOLLOWING)"

HIGH_LOW_WATERS = f"""
WITH b AS ({CLEANED_TEN_MINUTE_STATISTICS}),
s AS (SELECT station, timestamp, mean AS level, timestamp - lag(timestamp) OVER o AS back, lead(timestamp) OVER o - timestamp AS ahead
      FROM b WINDOW o AS (PARTITION BY station ORDER BY timestamp)),
w AS (SELECT *, max(level) {_EARLIER} AS max1, min(level) {_EARLIER} AS min1, max(level) {_LATER} AS max2, min(level) {_LATER} AS min2,
             min(timestamp) {_EARLIER} AS first, max(timestamp) {_LATER} AS last, max(ahead) {_EARLIER} AS step1, max(back) {_LATER} AS step2 FROM s)
SELECT station, timestamp, CASE WHEN level > max1 THEN 'high' ELSE 'low' END AS kind, level FROM w
WHERE first - (timestamp - 10800000) <= 1200000 AND timestamp + 10800000 - last <= 1200000 AND step1 <= 1200000 AND step2 <= 1200000
  AND ((level - max1 >= 0.000001 AND max2 - level < 0.000001) OR (min1 - level >= 0.000001 AND level - min2 < 0.000001))
"""

INCOMING_FILE_COMPARISON = f"""
WITH p AS ({STRICT_SCAN}),
e AS (SELECT path, station, min(timestamp_ms) AS lo, max(timestamp_ms) AS hi FROM p GROUP BY ALL),
f AS (SELECT path, timestamp_ms, max(level) AS new FROM p GROUP BY ALL),
s AS (SELECT path, timestamp_ms, max(level) AS old FROM e JOIN gauge_readings USING (station)
      WHERE isfinite(level) AND timestamp_ms BETWEEN lo AND hi GROUP BY ALL),
b AS (SELECT path, new, old FROM f FULL JOIN s USING (path, timestamp_ms))
SELECT path, station, count(*) FILTER (new = old) AS same_times, count(*) FILTER (new <> old) AS changed_times,
       count(*) FILTER (old IS NULL) AS new_times, count(*) FILTER (new IS NULL) AS lost_times, median(new - old) FILTER (new <> old) AS median_change
FROM b JOIN e USING (path) GROUP BY ALL
"""

_COPIES = "SELECT station, source_file, timestamp_ms, level + 0.0 AS level, count(*) AS copies FROM gauge_readings GROUP BY ALL"
_LOADS = "SELECT station, source_file, list_reduce(list(copies), lambda a, b: gcd(a, b)) AS loads FROM c GROUP BY ALL"

REPAIRED_STORE = f"""
WITH c AS ({_COPIES}), l AS ({_LOADS})
SELECT timestamp_ms, level, source_file, station
FROM (SELECT *, unnest(range(CAST(copies / loads AS BIGINT))) FROM c JOIN l USING (station, source_file))
"""

REPAIRED_FILES = f"""
WITH c AS ({_COPIES}), l AS ({_LOADS})
SELECT station, source_file, loads, CAST(sum(copies - copies / loads) AS BIGINT) AS removed_rows
FROM c JOIN l USING (station, source_file) WHERE loads > 1 GROUP BY ALL
"""

MONTHLY_COVERAGE = f"""
WITH b AS (SELECT DISTINCT station, timestamp_ms // 600000 AS b FROM gauge_readings WHERE {_VALID}),
m AS (SELECT station, b, date_trunc('month', make_timestamp(b * 600000000)) AS month FROM b),
c AS (SELECT station, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM m GROUP BY station),
r AS (SELECT *, epoch_ms(month) // 600000 AS lo, epoch_ms(month + INTERVAL 1 MONTH) // 600000 AS hi FROM c),
p AS (SELECT station, month, b FROM m UNION ALL SELECT station, month, lo - 1 FROM r UNION ALL SELECT station, month, hi FROM r),
g AS (SELECT station, month, b - lag(b) OVER (PARTITION BY station, month ORDER BY b) - 1 AS gap FROM p)
SELECT station, year(month) AS year, month(month) AS month, hi - lo AS expected, count(gap) - 1 AS filled,
       (count(gap) - 1) / (hi - lo) AS coverage, max(gap) AS longest_gap
FROM g JOIN r USING (station, month) GROUP BY station, g.month, r.month, lo, hi
"""

IMPORT_LOG_RECONCILIATION = """
WITH l AS (SELECT filename, status, records_count FROM import_log QUALIFY row_number() OVER (PARTITION BY filename ORDER BY imported_at DESC,
             CASE status WHEN 'ready' THEN 0 WHEN 'error' THEN 1 ELSE 2 END, records_count DESC NULLS LAST) = 1),
s AS (SELECT source_file AS filename, count(*) AS n, count(DISTINCT station) AS stations FROM gauge_readings GROUP BY ALL),
x AS (SELECT filename, status, records_count, CASE WHEN status = 'ready' THEN coalesce(records_count, 0) ELSE 0 END AS expected_rows,
             coalesce(n, 0) AS stored_rows, coalesce(stations, 0) AS stations FROM l FULL JOIN s USING (filename))
SELECT *, stored_rows = expected_rows AS agrees FROM x
"""

_PER_FILE = "SELECT station, source_file, count(*) AS n FROM {rows} GROUP BY ALL"

CLEANING_REMOVALS_PER_FILE = f"""
WITH f AS ({_PER_FILE.format(rows="(SELECT * FROM gauge_readings WHERE isfinite(level))")}),
i AS ({_PER_FILE.format(rows=f"({IQR_CLEANED_READINGS})")}), h AS ({_PER_FILE.format(rows=f"({TWO_STAGE_CLEANED_READINGS})")})
SELECT station, source_file, f.n AS rows_in, f.n - coalesce(i.n, 0) AS removed_iqr, coalesce(i.n, 0) - coalesce(h.n, 0) AS removed_hampel
FROM f LEFT JOIN i USING (station, source_file) LEFT JOIN h USING (station, source_file)
"""

IQR_REMOVED_PER_FILE = f"SELECT station, source_file, rows_in AS rows, removed_iqr AS removed FROM ({CLEANING_REMOVALS_PER_FILE})"

IMPORT_FILE_TOTALS = f"""
SELECT count(*) FILTER (status = 'ready') AS files_processed, CAST(sum(kept_rows) AS BIGINT) AS records_count,
       CAST(sum(removed_rows) AS BIGINT) AS outliers_removed FROM ({REQUESTED_FILE_SUMMARY})
"""

LEGACY_SELECTION_SUMMARY = """
SELECT station, count(*) AS count, min(level) AS min_level, max(level) AS max_level FROM gauge_readings
WHERE isfinite(level) AND timestamp_ms BETWEEN 1672531200000 AND 1704067199000 GROUP BY ALL
"""

DEVELOPMENT_CHART_SUMMARY = f"""
SELECT station, count(*) AS rows, CAST(sum(count) AS BIGINT) AS total_records FROM ({DEVELOPMENT_CHART_SERIES}) GROUP BY ALL
"""
