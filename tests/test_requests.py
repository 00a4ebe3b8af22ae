"""Stored chart and export requests against per-request SQL built from each request's own parameters."""

import datetime as dt
import re

import pytest

from gaugeflow.functions.buckets import THINNED, WIDTHS, gap_rule
from gaugeflow.plans import charts
from gaugeflow.sources.tables import chart_requests, readings
from tests.compare import assert_same, duck

TS = "make_timestamp(timestamp_ms * 1000)"
BUCKET = {
    "second": "timestamp_ms // 1000 * 1000", "10min": "timestamp_ms // 600000 * 600000",
    "hour": "timestamp_ms // 3600000 * 3600000", "day": "timestamp_ms // 86400000 * 86400000",
    "week": f"epoch_ms(date_trunc('week', {TS}))",
    "decade": f"epoch_ms(date_trunc('month', {TS}) + to_days(CAST(least((day({TS}) - 1) // 10, 2) * 10 AS INTEGER)))",
    "month": f"epoch_ms(date_trunc('month', {TS}))", "quarter": f"epoch_ms(date_trunc('quarter', {TS}))",
    "year": f"epoch_ms(date_trunc('year', {TS}))",
}
LABEL = {"second": "%d.%m.%y %H:%M:%S", "10min": "%d.%m.%y %H:%M", "hour": "%d.%m.%y %H:%M"}


def parse(text):
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}\.\d{2}\.\d{4}", "%d.%m.%Y")):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def request_sql(rid, station, start, end, freq, thin):
    lo = int((start - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    hi = int((end - dt.datetime(1970, 1, 1)).total_seconds() * 1000) + 86400000
    r = gap_rule(freq)
    w, thr, fill = r.width, r.threshold, r.max_fill
    pick = ("SELECT idx AS position, idx FROM n" if not thin else
            "SELECT i AS position, least(i * ((2 * n + 10000) // 20000), n - 1) AS idx "
            "FROM (SELECT DISTINCT n FROM n), range(0, 10000) t(i) WHERE n > 10000 "
            "UNION ALL SELECT idx, idx FROM n WHERE n <= 10000")
    return f"""
WITH s AS (SELECT {BUCKET[freq]} AS timestamp, avg(level) AS mean, stddev_samp(level) AS std,
                  min(level) AS min, max(level) AS max, count(*) AS count
           FROM gauge_readings WHERE station = '{station}' AND isfinite(level) AND timestamp_ms > 946684800000
             AND timestamp_ms BETWEEN {lo} AND {hi} GROUP BY ALL),
g AS (SELECT timestamp AS c, lag(timestamp) OVER (ORDER BY timestamp) AS p FROM s),
sh AS (SELECT p, unnest(range(1, CAST(ceil((c - p) / {w}) AS BIGINT))) AS i FROM g
       WHERE c - p > {thr} AND c - p <= {fill}),
m AS (SELECT p + i * {w} AS timestamp FROM sh UNION ALL SELECT p + (c - p) // 2 FROM g WHERE c - p > {fill}),
a AS (SELECT timestamp, mean, std, min, max, count FROM s UNION ALL SELECT timestamp, NULL, NULL, NULL, NULL, 0 FROM m),
n AS (SELECT *, row_number() OVER (ORDER BY timestamp) - 1 AS idx, count(*) OVER () AS n FROM a),
k AS ({pick})
SELECT CAST({rid} AS BIGINT) AS request_id, CAST(k.position AS INTEGER) AS position,
       strftime(make_timestamp(timestamp * 1000), '{LABEL.get(freq, "%d.%m.%y")}') AS datetime,
       timestamp, mean, std, min, max, count
FROM k JOIN n USING (idx)
"""


@pytest.mark.parametrize("thin", [True, False])
def test_request_batch_matches_per_request_sql(spark, sf001, thin):
    parts = []
    for r in chart_requests(spark, sf001).collect():
        start, end = parse(r["start_date"]), parse(r["end_date"])
        if start is None or end is None or start > end:
            continue
        freq = r["frequency"] if r["frequency"] in WIDTHS else "day"
        parts.append(request_sql(r["request_id"], r["station"], start, end, freq, thin and freq in THINNED))
    sql = "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in parts)
    got = charts.request_series(readings(spark, sf001), chart_requests(spark, sf001), thin=thin)
    if not thin:
        got = got.select("request_id", "datetime", "timestamp", "mean", "std", "min", "max", "count")
        sql = f"SELECT request_id, datetime, timestamp, mean, std, min, max, count FROM ({sql})"
    assert_same(got, duck(sf001, sql))


def test_rejected_requests_have_reasons(spark, sf001):
    rej = {r["request_id"]: r["error"] for r in charts.rejected_requests(chart_requests(spark, sf001)).collect()}
    for r in chart_requests(spark, sf001).collect():
        bad = parse(r["start_date"]) is None or parse(r["end_date"]) is None
        assert (r["request_id"] in rej) == bad


def test_start_after_end_gives_no_rows(spark):
    # A made-up reading at the midnight that a one-day slip would let in.
    at = int(dt.datetime(2024, 1, 6, tzinfo=dt.timezone.utc).timestamp() * 1000)
    stored = spark.createDataFrame([("S", at, 1.0)], "station string, timestamp_ms long, level double")
    asked = spark.createDataFrame([(1, "S", "2024-01-06", "2024-01-05", "day"), (2, "S", "2024-01-06", "2024-01-06", "day")],
                                  "request_id long, station string, start_date string, end_date string, frequency string")
    assert [r["request_id"] for r in charts.request_readings(stored, asked).collect()] == [2]
