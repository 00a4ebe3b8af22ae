"""Boundary cases on small made-up rows: buckets, gaps, ranges, quartiles, Hampel, rollup."""

import datetime as dt

import pytest

from gaugeflow.functions.buckets import bucket_start, gap_rule, period_end_label
from gaugeflow.operators import outliers
from gaugeflow.operators.gaps import find_gaps, mark_gaps_for
from gaugeflow.operators.resample import resample, rollup_minutes
from gaugeflow.operators.selection import between_dates, in_month, range_bounds

SCHEMA = "timestamp_ms long, level double, source_file string, station string"


def ms(*args):
    return int((dt.datetime(*args) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


@pytest.fixture(scope="module")
def sample(spark):
    # Seven readings 200 ms apart, the shape of a logger's sample file (made up for the test).
    t0 = 1518433626000
    levels = [-1383, -1383, -1383, -1383, -1383, -1384, -1382]
    return spark.createDataFrame([(t0 + 200 * i, float(v), "test.dat", "S") for i, v in enumerate(levels)], SCHEMA)


@pytest.mark.parametrize("freq,start", [
    ("10min", 1518433200000), ("hour", 1518433200000), ("day", 1518393600000), ("week", 1518393600000),
    ("decade", 1518307200000), ("month", 1517443200000), ("quarter", 1514764800000), ("year", 1514764800000)])
def test_sample_buckets(sample, freq, start):
    r = resample(sample, freq).collect()
    assert len(r) == 1
    assert r[0]["timestamp"] == start and r[0]["count"] == 7 and r[0]["mean"] == -1383
    assert r[0]["std"] == pytest.approx(0.5773502692)


def test_sample_seconds(sample):
    r = sorted(resample(sample, "second").collect(), key=lambda x: x["timestamp"])
    assert [x["count"] for x in r] == [5, 2]
    assert r[0]["std"] == 0 and r[1]["std"] == pytest.approx(1.4142135624)


@pytest.mark.parametrize("when,freq,want", [
    ((2024, 1, 31, 12), "decade", (2024, 1, 21)), ((2024, 1, 31, 12), "decade_mod10", (2024, 1, 31)),
    ((2024, 1, 7, 23, 59, 59), "week", (2024, 1, 1))])
def test_calendar_edges(spark, when, freq, want):
    df = spark.createDataFrame([(ms(*when),)], "t long")
    assert df.select(bucket_start("t", freq).alias("b")).first()["b"] == ms(*want)


def test_sunday_is_its_own_week_end(spark):
    df = spark.createDataFrame([(ms(2024, 1, 7, 23, 59, 59),)], "t long")
    assert df.select(period_end_label("t", "week").alias("b")).first()["b"] == ms(2024, 1, 7)


def test_range_end_includes_next_midnight_only(spark):
    lo, hi = range_bounds("2024-01-01", "10.01.2024")
    assert (lo, hi) == (ms(2024, 1, 1), ms(2024, 1, 11))
    df = spark.createDataFrame([(ms(2024, 1, 11), 1.0, "a", "S"), (ms(2024, 1, 11) + 1, 1.0, "a", "S")], SCHEMA)
    assert [r["timestamp_ms"] for r in between_dates(df, "2024-01-01", "2024-01-10").collect()] == [ms(2024, 1, 11)]
    with pytest.raises(ValueError):
        range_bounds("2024/01/05", "2024-01-10")


def test_december_rolls_into_january(spark):
    df = spark.createDataFrame([(ms(2024, 12, 31, 23, 59), 1.0, "a", "S"), (ms(2025, 1, 1), 1.0, "a", "S")], SCHEMA)
    assert in_month(df, 2024, 12).count() == 1
    with pytest.raises(ValueError):
        in_month(df, 2024, 13)


def _series(spark, times):
    rows = [("S", t, 1.0, None, 1.0, 1.0, 1) for t in times]
    return spark.createDataFrame(rows, "station string, timestamp long, mean double, std double, min double, "
                                       "max double, count long")


@pytest.mark.parametrize("freq,gap_ms,markers", [
    ("second", 10_000, []), ("second", 11_000, list(range(1000, 11_000, 1000))),
    ("second", 61_000, [30_500]), ("10min", 1_200_000, []), ("10min", 1_800_000, [600_000, 1_200_000]),
    ("10min", 259_800_000, [129_900_000]), ("hour", 7_200_000, [3_600_000]), ("hour", 10_800_000, [5_400_000])])
def test_gap_markers(spark, freq, gap_ms, markers):
    t0 = 1_700_000_000_000 - 1_700_000_000_000 % 3_600_000
    got = mark_gaps_for(_series(spark, [t0, t0 + gap_ms]), ["station"], freq).where("count = 0")
    assert sorted(r["timestamp"] - t0 for r in got.collect()) == markers


def test_month_markers_fall_off_calendar(spark):
    got = mark_gaps_for(_series(spark, [ms(2024, 1, 1), ms(2024, 3, 1)]), ["station"], "month").where("count = 0")
    assert [r["timestamp"] for r in got.collect()] == [ms(2024, 1, 31, 10, 29, 6)]
    got = mark_gaps_for(_series(spark, [ms(2024, 3, 1), ms(2024, 5, 1)]), ["station"], "month").where("count = 0")
    assert [r["timestamp"] for r in got.collect()] == [ms(2024, 3, 31, 12)]


def test_find_gaps_classifies(spark):
    t0 = 1_700_000_000_000 - 1_700_000_000_000 % 3_600_000
    r = gap_rule("hour")
    got = find_gaps(_series(spark, [t0, t0 + 3_600_000, t0 + 3 * 3_600_000, t0 + 6 * 3_600_000]), ["station"],
                    r.width, r.threshold, r.max_fill).orderBy("next_ts").collect()
    assert [(g["diff"], g["kind"]) for g in got] == [(7_200_000, "short"), (10_800_000, "long")]


def test_rollup_differs_from_direct(spark):
    df = spark.createDataFrame([(1_700_000_040_000, 0.0, "a", "S"), (1_700_000_040_500, 2.0, "a", "S"),
                                (1_700_000_100_000, 10.0, "a", "S")], SCHEMA)
    r = rollup_minutes(df).first()
    assert (r["mean"], r["std"], r["count"]) == (5.5, None, 3)
    d = resample(df, "10min").first()
    assert d["mean"] == 4 and d["std"] == pytest.approx(5.2915026221)


def test_quartiles_and_fences(spark):
    df = spark.createDataFrame([(i, float(v), "f", "S") for i, v in enumerate(range(-1200, -899, 50))], SCHEMA)
    p = outliers.level_profile(df).first()
    assert (p["q1"], p["q3"]) == (-1125.0, -975.0)


def test_stuck_sensor_keeps_only_q1(spark):
    df = spark.createDataFrame([(i, -1383.0 if i != 3 else -1384.0, "f", "S") for i in range(7)], SCHEMA)
    assert outliers.iqr_filter(df).count() == 6


@pytest.mark.parametrize("engine", ["arrow", "sql"])
def test_hampel_example(spark, engine):
    levels = [5, 3, 7, 2, 8, 500, 4, 6, 9]
    df = spark.createDataFrame([(1000 * i, float(v), "f", "S") for i, v in enumerate(levels)], SCHEMA)
    r = outliers.rolling_median_mad(df, half_window=2, engine=engine).orderBy("row_index").collect()
    assert [x["median"] for x in r] == [5, 4, 5, 7, 7, 6, 8, 7.5, 6]
    assert [x["mad"] for x in r] == [2, 1.5, 2, 4, 3, 2, 2, 2.5, 2]
    kept = outliers.hampel_filter(df, half_window=2, engine=engine)
    assert sorted(x["level"] for x in kept.collect()) == sorted(float(v) for v in levels if v != 500)


@pytest.mark.parametrize("chunk", [3, 4, 7, 100])
def test_hampel_chunks_do_not_change_results(spark, chunk):
    levels = [float((i * 37) % 11) for i in range(40)] + [400.0] + [float(i % 5) for i in range(30)]
    df = spark.createDataFrame([(1000 * i, v, "f", "S") for i, v in enumerate(levels)], SCHEMA)
    base = outliers.rolling_median_mad(df, half_window=3, chunk_rows=1000).orderBy("row_index").collect()
    got = outliers.rolling_median_mad(df, half_window=3, chunk_rows=chunk).orderBy("row_index").collect()
    assert [(r["median"], r["mad"]) for r in got] == [(r["median"], r["mad"]) for r in base]


def test_trailing_empty_buckets_are_trimmed(spark):
    from gaugeflow.operators.gaps import trim_trailing_empty

    rows = [("S", 1, 1.0), ("S", 2, None), ("S", 3, 2.0), ("S", 4, None), ("S", 5, None), ("T", 1, None)]
    df = spark.createDataFrame(rows, "station string, timestamp long, mean double")
    got = sorted((r["station"], r["timestamp"]) for r in trim_trailing_empty(df, ["station"]).collect())
    assert got == [("S", 1), ("S", 2), ("S", 3)]


def test_nan_to_null_and_std_or_zero(spark):
    from gaugeflow.functions.levels import nan_to_null, std_or_zero

    df = spark.createDataFrame([(float("nan"),), (None,), (1.5,)], "x double")
    got = [(r[0], r[1]) for r in df.select(nan_to_null("x"), std_or_zero("x")).collect()]
    assert got == [(None, 0.0), (None, 0.0), (1.5, 1.5)]
