"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over views named after the stored tables
(``gauge_readings``, ``log_lines``, ``import_log``, ``import_requests``,
``chart_requests``).  The test suite runs them with DuckDB and compares the
results with the Spark jobs of :mod:`gaugeflow.plans.jobs`.  They are
written for clarity (plain windows over whole series, no blocks or
chunks), not for scale.
"""

_VALID = "isfinite(level) AND timestamp_ms > 946684800000"
_TS = "make_timestamp(timestamp_ms * 1000)"

_STATS_TEMPLATE = """
SELECT station, {bucket} AS timestamp, avg(level) AS mean, stddev_samp(level) AS std,
       min(level) AS min, max(level) AS max, count(*) AS count
FROM gauge_readings WHERE {where}
GROUP BY ALL
"""


def _stats(bucket: str, where: str = _VALID) -> str:
    return _STATS_TEMPLATE.format(bucket=bucket, where=where)


# Bucket starts in epoch milliseconds, per frequency.
_BUCKETS = {
    "second": "timestamp_ms // 1000 * 1000",
    "minute": "timestamp_ms // 60000 * 60000",
    "10min": "timestamp_ms // 600000 * 600000",
    "hour": "timestamp_ms // 3600000 * 3600000",
    "day": "timestamp_ms // 86400000 * 86400000",
    "week": f"epoch_ms(date_trunc('week', {_TS}))",
    "decade": (f"epoch_ms(date_trunc('month', {_TS}) "
               f"+ to_days(CAST(least((day({_TS}) - 1) // 10, 2) * 10 AS INTEGER)))"),
    "decade_mod10": f"epoch_ms(CAST(CAST({_TS} AS DATE) - CAST((day({_TS}) - 1) % 10 AS INTEGER) AS TIMESTAMP))",
    "month": f"epoch_ms(date_trunc('month', {_TS}))",
    "quarter": f"epoch_ms(date_trunc('quarter', {_TS}))",
    "year": f"epoch_ms(date_trunc('year', {_TS}))",
}

PER_SECOND_STATISTICS = _stats(_BUCKETS["second"])
PER_MINUTE_STATISTICS = _stats(_BUCKETS["minute"])
TEN_MINUTE_STATISTICS = _stats(_BUCKETS["10min"])
HOURLY_STATISTICS = _stats(_BUCKETS["hour"])
DAILY_STATISTICS = _stats(_BUCKETS["day"])
WEEKLY_STATISTICS = _stats(_BUCKETS["week"])
MONTH_THIRD_STATISTICS = _stats(_BUCKETS["decade"])
MONTH_THIRD_MOD10_STATISTICS = _stats(_BUCKETS["decade_mod10"])
MONTHLY_STATISTICS = _stats(_BUCKETS["month"])
QUARTERLY_STATISTICS = _stats(_BUCKETS["quarter"])
YEARLY_STATISTICS = _stats(_BUCKETS["year"])

PERIOD_END_STATISTICS = f"""
WITH v AS (SELECT station, level, CAST({_TS} AS DATE) AS d FROM gauge_readings WHERE {_VALID}),
l AS (
  SELECT station, level, 'week' AS freq, CAST(date_trunc('week', d) AS DATE) + 6 AS lbl FROM v
  UNION ALL SELECT station, level, 'month', last_day(d) FROM v
  UNION ALL SELECT station, level, 'quarter', last_day(CAST(date_trunc('quarter', d) AS DATE) + INTERVAL 2 MONTH) FROM v
  UNION ALL SELECT station, level, 'year', make_date(year(d), 12, 31) FROM v)
SELECT station, freq, epoch_ms(CAST(lbl AS TIMESTAMP)) AS timestamp, avg(level) AS mean,
       stddev_samp(level) AS std, min(level) AS min, max(level) AS max, count(*) AS count
FROM l GROUP BY ALL
"""

TEN_DAY_BIN_STATISTICS = f"""
WITH v AS (SELECT * FROM gauge_readings WHERE {_VALID}),
o AS (SELECT station, min(timestamp_ms) // 86400000 * 86400000 AS origin FROM v GROUP BY station)
SELECT station, origin + (timestamp_ms - origin) // 864000000 * 864000000 AS timestamp,
       avg(level) AS mean, stddev_samp(level) AS std, min(level) AS min, max(level) AS max, count(*) AS count
FROM v JOIN o USING (station) GROUP BY ALL
"""

MINUTE_ROLLUP_STATISTICS = f"""
WITH m AS ({PER_MINUTE_STATISTICS})
SELECT station, timestamp // 600000 * 600000 AS timestamp, avg(mean) AS mean, stddev_samp(std) AS std,
       min(min) AS min, max(max) AS max, CAST(sum(count) AS BIGINT) AS count
FROM m GROUP BY 1, 2
"""

LEGACY_WEEKLY_SERIES = f"""
WITH v AS (SELECT station, level, CAST(date_trunc('week', {_TS}) AS DATE) + 6 AS sunday
           FROM gauge_readings WHERE isfinite(level))
SELECT station, strftime(sunday, '%Y-%m-%dT00:00:00') AS time, avg(level) AS mean_level,
       stddev_samp(level) AS std_level, min(level) AS min, max(level) AS max, count(*) AS count
FROM v GROUP BY station, sunday HAVING count(*) >= 2
"""

SIGMA_BAND = f"""
WITH h AS ({HOURLY_STATISTICS})
SELECT station, timestamp, timestamp / 1000.0 AS time_s, mean, std, mean + std AS upper, mean - std AS lower FROM h
"""


def _marked(bucket: str, width: int, threshold: int, max_fill: int, label: str, keys: str = "station",
            where: str = "TRUE") -> str:
    return f"""
WITH s AS (
  SELECT {keys}, {bucket} AS timestamp, avg(level) AS mean, stddev_samp(level) AS std,
         min(level) AS min, max(level) AS max, count(*) AS count
  FROM gauge_readings WHERE {_VALID} AND {where} GROUP BY ALL),
g AS (SELECT {keys}, timestamp AS c, lag(timestamp) OVER (PARTITION BY {keys} ORDER BY timestamp) AS p FROM s),
sh AS (SELECT {keys}, p, unnest(range(1, CAST(ceil((c - p) / {width}) AS BIGINT))) AS i
       FROM g WHERE c - p > {threshold} AND c - p <= {max_fill}),
m AS (SELECT {keys}, p + i * {width} AS timestamp FROM sh
      UNION ALL SELECT {keys}, p + (c - p) // 2 FROM g WHERE c - p > {max_fill}),
a AS (SELECT {keys}, timestamp, mean, std, min, max, count FROM s
      UNION ALL SELECT {keys}, timestamp, NULL, NULL, NULL, NULL, 0 FROM m)
SELECT {keys}, timestamp, strftime(make_timestamp(timestamp * 1000), '{label}') AS datetime,
       mean, std, min, max, count FROM a
"""


HOURLY_GAPS_PER_FILE = _marked(_BUCKETS["hour"], 3600000, 5400000, 7200000, "%d.%m.%y %H:%M",
                               "station, source_file")
TEN_MINUTE_GAP_MARKERS = _marked(_BUCKETS["10min"], 600000, 1200000, 259200000, "%d.%m.%y %H:%M")
PER_SECOND_GAP_MARKERS = _marked(_BUCKETS["second"], 1000, 10000, 60000, "%d.%m.%y %H:%M:%S")
MONTHLY_GAP_MARKERS = _marked(_BUCKETS["month"], 2629746000, 3944619000, 5259492000, "%d.%m.%y")

HOURLY_GAPS = f"""
WITH s AS (SELECT DISTINCT station, {_BUCKETS["hour"]} AS t FROM gauge_readings WHERE {_VALID}),
g AS (SELECT station, lag(t) OVER (PARTITION BY station ORDER BY t) AS prev_ts, t AS next_ts FROM s)
SELECT station, prev_ts, next_ts, next_ts - prev_ts AS diff,
       CASE WHEN next_ts - prev_ts <= 7200000 THEN 'short' ELSE 'long' END AS kind
FROM g WHERE next_ts - prev_ts > 5400000
"""

DAILY_BREAK_MARKERS = f"""
WITH s AS (SELECT station, {_BUCKETS["day"]} AS t, count(*) AS c FROM gauge_readings WHERE {_VALID} GROUP BY ALL),
g AS (SELECT *, t - lag(t) OVER (PARTITION BY station ORDER BY t) AS d FROM s),
r AS (SELECT station, t AS o, 1 AS kind, t AS timestamp, c AS count FROM g
      UNION ALL SELECT station, t, 0, NULL, 0 FROM g WHERE d > 129600000)
SELECT station, CAST(row_number() OVER (PARTITION BY station ORDER BY o, kind) - 1 AS INTEGER) AS position,
       timestamp, count FROM r
"""

_CHART_RANGE = "timestamp_ms BETWEEN 1609459200000 AND 1767225600000"

CHART_SERIES = f"""
WITH s AS (
  SELECT station, timestamp_ms // 600000 * 600000 AS timestamp, avg(level) AS mean, stddev_samp(level) AS std,
         min(level) AS min, max(level) AS max, count(*) AS count
  FROM gauge_readings WHERE {_VALID} AND {_CHART_RANGE} GROUP BY ALL),
g AS (SELECT station, timestamp AS c, lag(timestamp) OVER (PARTITION BY station ORDER BY timestamp) AS p FROM s),
sh AS (SELECT station, p, unnest(range(1, CAST(ceil((c - p) / 600000) AS BIGINT))) AS i
       FROM g WHERE c - p > 1200000 AND c - p <= 259200000),
m AS (SELECT station, p + i * 600000 AS timestamp FROM sh
      UNION ALL SELECT station, p + (c - p) // 2 FROM g WHERE c - p > 259200000),
a AS (SELECT station, timestamp, mean, std, min, max, count FROM s
      UNION ALL SELECT station, timestamp, NULL, NULL, NULL, NULL, 0 FROM m),
n AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY timestamp) - 1 AS idx,
             count(*) OVER (PARTITION BY station) AS n FROM a),
st AS (SELECT DISTINCT station, n, (2 * n + 10000) // 20000 AS step FROM n),
pos AS (SELECT station, n, step, unnest(range(0, 10000)) AS i FROM st WHERE n > 10000),
pick AS (SELECT station, i AS position, least(i * step, n - 1) AS idx FROM pos
         UNION ALL SELECT station, idx, idx FROM n WHERE n <= 10000)
SELECT n.station, CAST(pick.position AS INTEGER) AS position,
       strftime(make_timestamp(timestamp * 1000), '%d.%m.%y %H:%M') AS datetime,
       timestamp, mean, std, min, max, count
FROM pick JOIN n ON pick.station = n.station AND pick.idx = n.idx
"""

CHART_SUMMARY = f"""
WITH s AS (
  SELECT station, timestamp_ms // 600000 * 600000 AS timestamp, count(*) AS count
  FROM gauge_readings WHERE {_VALID} AND {_CHART_RANGE} GROUP BY ALL),
g AS (SELECT station, timestamp - lag(timestamp) OVER (PARTITION BY station ORDER BY timestamp) AS d, count FROM s),
k AS (SELECT station, count(*) AS raw_aggregated, sum(count) AS total_records,
             sum(CASE WHEN d > 1200000 AND d <= 259200000 THEN CAST(ceil(d / 600000) AS BIGINT) - 1
                      WHEN d > 259200000 THEN 1 ELSE 0 END) AS markers
      FROM g GROUP BY station)
SELECT station, CAST(least(raw_aggregated + markers, 10000) AS BIGINT) AS points, raw_aggregated,
       CAST(raw_aggregated + markers AS BIGINT) AS with_gaps, CAST(markers AS BIGINT) AS gap_markers,
       CAST(total_records AS BIGINT) AS total_records, '10min' AS freq_used
FROM k
"""

USABLE_READINGS = f"SELECT timestamp_ms, level, source_file, station FROM gauge_readings WHERE {_VALID}"

JANUARY_2023_READINGS = """
SELECT timestamp_ms, level, source_file, station FROM gauge_readings
WHERE timestamp_ms BETWEEN 1672531200000 AND 1675209600000
"""

DECEMBER_2024_READINGS = """
SELECT station, timestamp_ms, level FROM gauge_readings
WHERE timestamp_ms >= 1733011200000 AND timestamp_ms < 1735689600000
"""

TRAILING_30_DAY_READINGS = f"""
WITH v AS (SELECT * FROM gauge_readings WHERE {_VALID}),
e AS (SELECT station, CAST(make_timestamp(max(timestamp_ms) * 1000) AS DATE) AS end_date FROM v GROUP BY station)
SELECT v.station, timestamp_ms, level, CAST(end_date - 30 AS DATE) AS start_date, end_date
FROM v JOIN e USING (station)
WHERE timestamp_ms BETWEEN epoch_ms(CAST(end_date - 30 AS TIMESTAMP))
                       AND epoch_ms(CAST(end_date AS TIMESTAMP)) + 86400000
"""

FILE_LEVEL_PROFILE = """
SELECT station, source_file, count(*) AS row_count,
       quantile_cont(level, 0.25) AS q1, quantile_cont(level, 0.75) AS q3,
       quantile_cont(level, 0.75) - quantile_cont(level, 0.25) AS iqr,
       quantile_cont(level, 0.25) - 3 * (quantile_cont(level, 0.75) - quantile_cont(level, 0.25)) AS lower,
       quantile_cont(level, 0.75) + 3 * (quantile_cont(level, 0.75) - quantile_cont(level, 0.25)) AS upper,
       min(level) AS min_level, max(level) AS max_level, avg(level) AS mean_level
FROM gauge_readings WHERE isfinite(level) GROUP BY station, source_file
"""

IQR_CLEANED_READINGS = f"""
WITH p AS ({FILE_LEVEL_PROFILE})
SELECT g.timestamp_ms, g.level, g.source_file, g.station
FROM gauge_readings g JOIN p USING (station, source_file)
WHERE isfinite(g.level) AND g.level BETWEEN p.lower AND p.upper
"""

_FILE_FRAME = ("OVER (PARTITION BY station, source_file ORDER BY timestamp_ms, level "
               "ROWS BETWEEN 50 PRECEDING AND 50 FOLLOWING)")

FILE_ROLLING_MEDIAN = f"""
SELECT station, source_file,
       row_number() OVER (PARTITION BY station, source_file ORDER BY timestamp_ms, level) - 1 AS row_index,
       timestamp_ms, level, median(level) {_FILE_FRAME} AS median
FROM gauge_readings WHERE isfinite(level)
"""

FILE_ROLLING_MAD = f"""
SELECT station, source_file,
       row_number() OVER (PARTITION BY station, source_file ORDER BY timestamp_ms, level) - 1 AS row_index,
       timestamp_ms, level, median(level) {_FILE_FRAME} AS median, mad(level) {_FILE_FRAME} AS mad
FROM gauge_readings WHERE isfinite(level)
"""

HAMPEL_CLEANED_READINGS = f"""
WITH r AS ({FILE_ROLLING_MAD})
SELECT timestamp_ms, level, source_file, station FROM r WHERE mad = 0 OR abs(level - median) <= 3 * mad
"""

STORE_DATE_RANGE = f"""
SELECT strftime(make_timestamp(min(timestamp_ms) * 1000), '%d.%m.%Y') AS first_date,
       strftime(make_timestamp(max(timestamp_ms) * 1000), '%d.%m.%Y') AS last_date,
       min(timestamp_ms) AS first_ts, max(timestamp_ms) AS last_ts
FROM gauge_readings WHERE {_VALID}
"""

YEARS_WITH_DATA = f"""
SELECT DISTINCT CAST(year({_TS}) AS INTEGER) AS year FROM gauge_readings WHERE {_VALID} ORDER BY year
"""

STATION_RANGES = f"""
SELECT station, min(timestamp_ms) AS first_ts, max(timestamp_ms) AS last_ts,
       strftime(make_timestamp(min(timestamp_ms) * 1000), '%d.%m.%Y') AS first_date,
       strftime(make_timestamp(max(timestamp_ms) * 1000), '%d.%m.%Y') AS last_date,
       1767225600000 - max(timestamp_ms) AS end_gap_ms
FROM gauge_readings WHERE {_VALID} GROUP BY station
"""

STORE_TOTALS = """
SELECT station, count(*) AS rows, count(*) FILTER (WHERE isfinite(level)) AS finite_rows,
       coalesce(min(level) FILTER (WHERE isfinite(level)), 0.0) AS min_level,
       coalesce(max(level) FILTER (WHERE isfinite(level)), 0.0) AS max_level
FROM gauge_readings GROUP BY station
UNION ALL
SELECT NULL, count(*), count(*) FILTER (WHERE isfinite(level)),
       coalesce(min(level) FILTER (WHERE isfinite(level)), 0.0),
       coalesce(max(level) FILTER (WHERE isfinite(level)), 0.0)
FROM gauge_readings
"""

RECENT_BUCKET_COUNTS = f"""
WITH v AS (SELECT * FROM gauge_readings WHERE {_VALID}),
l AS (SELECT station, max(timestamp_ms) AS last_ts FROM v GROUP BY station)
SELECT station, last_ts, count(DISTINCT timestamp_ms // 600000) AS buckets_all,
       count(DISTINCT timestamp_ms // 600000) FILTER (WHERE timestamp_ms >= last_ts - 2592000000) AS buckets_30d,
       count(*) FILTER (WHERE timestamp_ms >= last_ts - 2592000000) AS readings_30d
FROM v JOIN l USING (station) GROUP BY station, last_ts
"""

NEWEST_BUCKET_VS_LAST_READING = f"""
WITH v AS (SELECT * FROM gauge_readings WHERE {_VALID}),
l AS (SELECT station, max(timestamp_ms) AS last_ts, max(timestamp_ms) // 600000 * 600000 AS last_bucket
      FROM v GROUP BY station)
SELECT station, last_ts, last_bucket, last_ts - last_bucket AS lag_ms, count(*) AS last_count,
       avg(level) AS last_mean
FROM v JOIN l USING (station) WHERE timestamp_ms >= last_bucket GROUP BY station, last_ts, last_bucket
"""

TEN_MINUTE_BUCKETS_2023 = f"""
SELECT station, count(DISTINCT timestamp_ms // 600000) AS buckets FROM gauge_readings
WHERE {_VALID} AND timestamp_ms BETWEEN 1672531200000 AND 1704067200000 GROUP BY station
"""

NEWEST_TEN_MINUTE_BUCKETS = f"""
WITH b AS (SELECT station, timestamp_ms // 600000 * 600000 AS timestamp, count(*) AS count, avg(level) AS mean
           FROM gauge_readings WHERE {_VALID} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY timestamp DESC) AS rank FROM b)
SELECT station, CAST(rank AS INTEGER) AS rank, timestamp, count, mean FROM r WHERE rank <= 10
"""

LEGACY_DAILY_RANGE = """
SELECT station, strftime(make_timestamp(timestamp_ms // 86400000 * 86400000 * 1000), '%Y-%m-%dT00:00:00') AS time,
       avg(level) AS mean_level, stddev_samp(level) AS std_level, min(level) AS min, max(level) AS max,
       count(*) AS count
FROM gauge_readings
WHERE isfinite(level) AND timestamp_ms BETWEEN 1672531200000 AND 1704067199000
GROUP BY station, timestamp_ms // 86400000 HAVING count(*) >= 2
"""

_LATEST_LOG = """
SELECT *, row_number() OVER (PARTITION BY filename ORDER BY imported_at DESC,
       CASE status WHEN 'ready' THEN 2 WHEN 'error' THEN 1 WHEN 'indexing' THEN 0 ELSE -1 END DESC) AS rn,
       count(*) OVER (PARTITION BY filename) AS history_rows
FROM import_log
"""

CURRENT_IMPORT_STATUS = f"""
SELECT filename, status, records_count, error_msg, imported_at, history_rows FROM ({_LATEST_LOG}) WHERE rn = 1
"""

IMPORT_HISTORY = f"""
WITH c AS (SELECT filename, status, coalesce(records_count, 0) AS records_count, imported_at
           FROM ({_LATEST_LOG}) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY imported_at DESC, filename) - 1 AS INTEGER) AS position,
       filename, status, records_count, imported_at FROM c
"""

FILES_TO_LOAD = f"""
WITH p AS (SELECT DISTINCT unnest(files) AS path FROM import_requests),
c AS (SELECT filename, status FROM ({_LATEST_LOG}) WHERE rn = 1)
SELECT path, regexp_extract(path, '[^/]*$') AS base_name, c.status, coalesce(c.status <> 'ready', true) AS load
FROM p LEFT JOIN c ON c.filename = regexp_extract(path, '[^/]*$')
"""

MARCH_2024_LOG_LINES = """
SELECT station, timestamp_ms,
       strftime(make_timestamp(timestamp_ms * 1000), '%d.%m.%Y %H:%M:%S.%g') || ' ' || printf('%.6f', level) AS line
FROM gauge_readings
WHERE isfinite(level) AND timestamp_ms >= 1709251200000 AND timestamp_ms < 1711929600000
"""

ALL_MONTH_LOG_LINES = f"""
SELECT station, CAST(year({_TS}) AS INTEGER) AS year, CAST(month({_TS}) AS INTEGER) AS month, timestamp_ms,
       strftime({_TS}, '%d.%m.%Y %H:%M:%S.%g') || ' ' || printf('%.6f', level) AS line
FROM gauge_readings WHERE {_VALID}
"""


HOURLY_EXPORT_SERIES = _marked(_BUCKETS["hour"], 3600000, 5400000, 7200000, "%d.%m.%y %H:%M",
                               where="timestamp_ms BETWEEN 1609459200000 AND 1767225600000")

_SURVIVORS = f"""
WITH p AS ({FILE_LEVEL_PROFILE}),
s AS (SELECT g.* FROM gauge_readings g JOIN p USING (station, source_file)
      WHERE isfinite(g.level) AND g.level BETWEEN p.lower AND p.upper),
r AS (SELECT *, median(level) {_FILE_FRAME} AS m, mad(level) {_FILE_FRAME} AS d FROM s)
SELECT timestamp_ms, level, source_file, station FROM r WHERE d = 0 OR abs(level - m) <= 3 * d
"""

TWO_STAGE_CLEANED_READINGS = _SURVIVORS

CLEANED_TEN_MINUTE_STATISTICS = f"""
WITH c AS ({_SURVIVORS})
SELECT station, timestamp_ms // 600000 * 600000 AS timestamp, avg(level) AS mean, stddev_samp(level) AS std,
       min(level) AS min, max(level) AS max, count(*) AS count
FROM c WHERE timestamp_ms > 946684800000 GROUP BY ALL
"""

_STATION_FRAME = ("OVER (PARTITION BY station ORDER BY timestamp_ms, level, source_file "
                  "ROWS BETWEEN 50 PRECEDING AND 50 FOLLOWING)")

STATION_HAMPEL_READINGS = f"""
WITH r AS (SELECT *, median(level) {_STATION_FRAME} AS m, mad(level) {_STATION_FRAME} AS d
           FROM gauge_readings WHERE {_VALID})
SELECT timestamp_ms, level, source_file, station FROM r WHERE d = 0 OR abs(level - m) <= 3 * d
"""

RECENT_TEN_MINUTE_CHART = CHART_SERIES.replace(
    f"FROM gauge_readings WHERE {_VALID} AND {_CHART_RANGE} GROUP BY ALL",
    f"""FROM (SELECT g.* FROM gauge_readings g JOIN (
              SELECT station, epoch_ms(CAST(CAST(make_timestamp(max(timestamp_ms) * 1000) AS DATE) AS TIMESTAMP)) AS e
              FROM gauge_readings WHERE {_VALID} GROUP BY station) x USING (station)
            WHERE {_VALID} AND g.timestamp_ms BETWEEN x.e - 2592000000 AND x.e + 86400000) GROUP BY ALL""")


DEVELOPMENT_CHART_SERIES = f"""
WITH m AS (
  SELECT station, timestamp_ms // 60000 * 60000 AS t, avg(level) AS mean, stddev_samp(level) AS std,
         min(level) AS min, max(level) AS max, count(*) AS count
  FROM gauge_readings WHERE {_VALID} AND {_CHART_RANGE} GROUP BY ALL),
b AS (SELECT station, t // 600000 * 600000 AS timestamp, avg(mean) AS mean, coalesce(stddev_samp(std), 0.0) AS std,
             min(min) AS min, max(max) AS max, CAST(sum(count) AS BIGINT) AS count FROM m GROUP BY 1, 2),
g AS (SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY station ORDER BY timestamp) AS d FROM b),
r AS (SELECT station, timestamp AS o, 1 AS kind, strftime(make_timestamp(timestamp * 1000), '%Y-%m-%dT%H:%M:%S')
             AS datetime, timestamp, mean, std, min, max, count FROM g
      UNION ALL SELECT station, timestamp, 0, '', NULL, NULL, NULL, NULL, NULL, 0 FROM g WHERE d > 900000)
SELECT station, CAST(row_number() OVER (PARTITION BY station ORDER BY o, kind) - 1 AS INTEGER) AS position,
       datetime, timestamp, mean, std, min, max, count FROM r
"""


_STRICT_VERDICTS = r"""
WITH l AS (SELECT path, line_no,
                  CASE WHEN line_no = 1 THEN regexp_replace(line, '^' || chr(65279), '') ELSE line END AS text
           FROM log_lines),
f AS (SELECT path, line_no, string_split(text, ' ') AS p FROM l),
c AS (SELECT path, line_no, p[1] AS d, p[2] AS t, CAST(p[3] AS DOUBLE) AS level FROM f
      WHERE len(p) = 3 AND p[1] <> ''
        AND regexp_full_match(p[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(p[3] AS DOUBLE))),
x AS (SELECT *, CASE WHEN regexp_full_match(d, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                      AND regexp_full_match(t, '[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
                     THEN try_strptime(d || ' ' || t, '%d.%m.%Y %H:%M:%S.%g') END AS ts FROM c),
bad AS (SELECT path, min(line_no) AS first_bad FROM x WHERE ts IS NULL GROUP BY path)
"""

STRICT_SCAN = _STRICT_VERDICTS + """
SELECT path, line_no, regexp_extract(path, '/data/gauges/([^/]+)/', 1) AS station,
       regexp_extract(path, '[^/]*$') AS source_file, epoch_ms(ts) AS timestamp_ms, level
FROM x WHERE ts IS NOT NULL AND epoch_ms(ts) > 946684800000 AND path NOT IN (SELECT path FROM bad)
"""

INCOMING_FILE_EXTENTS = f"""
WITH s AS ({STRICT_SCAN})
SELECT path, any_value(station) AS station, any_value(source_file) AS source_file,
       min(timestamp_ms) AS min_ts, max(timestamp_ms) AS max_ts, count(*) AS row_count
FROM s GROUP BY path
"""

REQUESTED_FILE_STATUS = _STRICT_VERDICTS + """,
p AS (SELECT DISTINCT unnest(files) AS path FROM import_requests),
n AS (SELECT path, count(*) AS line_count FROM log_lines GROUP BY path),
ok AS (SELECT path, count(*) AS parsed FROM x WHERE ts IS NOT NULL AND epoch_ms(ts) > 946684800000 GROUP BY path)
SELECT p.path, coalesce(n.line_count, 0) AS line_count, n.line_count IS NULL AS empty,
       bad.path IS NOT NULL AS failed,
       CASE WHEN bad.path IS NOT NULL THEN 0 ELSE coalesce(ok.parsed, 0) END AS parsed_rows,
       bad.first_bad AS first_bad_line
FROM p LEFT JOIN n USING (path) LEFT JOIN bad USING (path) LEFT JOIN ok USING (path)
"""


REQUESTED_FILE_SUMMARY = f"""
WITH s AS ({STRICT_SCAN}),
q AS (SELECT path, count(*) AS raw_rows, quantile_cont(level, 0.25) AS q1, quantile_cont(level, 0.75) AS q3
      FROM s GROUP BY path),
k AS (SELECT s.path, count(*) AS kept_rows FROM s JOIN q USING (path)
      WHERE s.level BETWEEN q.q1 - 3 * (q.q3 - q.q1) AND q.q3 + 3 * (q.q3 - q.q1) GROUP BY s.path),
f AS (SELECT path, failed FROM ({REQUESTED_FILE_STATUS}))
SELECT f.path, CASE WHEN f.failed THEN 'error' ELSE 'ready' END AS status,
       coalesce(q.raw_rows, 0) AS raw_rows, coalesce(k.kept_rows, 0) AS kept_rows,
       coalesce(q.raw_rows, 0) - coalesce(k.kept_rows, 0) AS removed_rows
FROM f LEFT JOIN q USING (path) LEFT JOIN k USING (path)
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name (see :mod:`gaugeflow.plans.jobs`)."""
    return {name.lower(): value for name, value in globals().items()
            if name.isupper() and not name.startswith("_") and isinstance(value, str)}
