"""Plan properties: filters reach the scan, no row-at-a-time Python, results independent of partitioning."""

import datetime as dt
import random

from gaugeflow.functions.buckets import bucket_start, period_end_label
from gaugeflow.plans import charts, jobs
from gaugeflow.sources.tables import readings
from tests.compare import rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_chart_filters_reach_the_scan(spark, sf001):
    sel = charts.valid_readings(charts.between_dates(readings(spark, sf001), "2021-01-01", "2025-12-31"))
    plan = _plan(sel)
    assert "PushedFilters: [IsNotNull(timestamp_ms), GreaterThanOrEqual(timestamp_ms,1609459200000)" in plan
    assert "ReadSchema: struct<timestamp_ms:bigint,level:double,source_file:string,station:string>" in plan


def test_statistics_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.hourly_statistics(spark, sf001))
    assert "ReadSchema: struct<timestamp_ms:bigint,level:double,station:string>" in plan


def test_no_row_at_a_time_python(spark, sf001):
    for job in (jobs.chart_series, jobs.strict_scan, jobs.replaced_store, jobs.hourly_gaps_per_file):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outs = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = jobs.stride_thinned_seconds(spark, sf001)
            outs.append(rows(df.toPandas(), df.columns))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outs[0] == outs[1]


def test_calendar_buckets_match_python(spark):
    rnd = random.Random(7)
    times = [rnd.randrange(946684800001, 1893456000000) for _ in range(500)]
    df = spark.createDataFrame([(t,) for t in times], "t long")
    cols = {f: bucket_start("t", f) for f in ("week", "decade", "decade_mod10", "month", "quarter", "year")}
    cols.update({f"end_{f}": period_end_label("t", f) for f in ("week", "month", "quarter", "year")})
    got = df.select("t", *[c.alias(k) for k, c in cols.items()]).collect()
    epoch = dt.datetime(1970, 1, 1)

    def ms(d):
        return int((dt.datetime(d.year, d.month, d.day) - epoch).total_seconds() * 1000)

    for r in got:
        d = (epoch + dt.timedelta(milliseconds=r["t"])).date()
        monday = d - dt.timedelta(days=d.weekday())
        first = d.replace(day=1)
        nxt = (first + dt.timedelta(days=32)).replace(day=1)
        q_first = dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
        q_next = (q_first + dt.timedelta(days=95)).replace(day=1)
        assert r["week"] == ms(monday)
        assert r["decade"] == ms(d.replace(day=min((d.day - 1) // 10, 2) * 10 + 1))
        assert r["decade_mod10"] == ms(d.replace(day=d.day - (d.day - 1) % 10))
        assert r["month"] == ms(first) and r["quarter"] == ms(q_first) and r["year"] == ms(dt.date(d.year, 1, 1))
        assert r["end_week"] == ms(monday + dt.timedelta(days=6))
        assert r["end_month"] == ms(nxt - dt.timedelta(days=1))
        assert r["end_quarter"] == ms(q_next - dt.timedelta(days=1))
        assert r["end_year"] == ms(dt.date(d.year, 12, 31))


def test_newest_buckets_are_cut_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.newest_ten_minute_buckets(spark, sf001))
    assert plan.count("WindowGroupLimit") == 2
