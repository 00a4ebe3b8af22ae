"""Rolling medians over very wide windows."""

import numpy as np

from gaugeflow.operators.outliers import rolling_median_mad


def test_a_half_window_of_5000_rows(spark):
    n, h = 12_000, 5000
    levels = np.random.default_rng(2).integers(-3000, 3000, n).astype(float)
    rows = spark.createDataFrame([(1_600_000_000_000 + 1000 * i, float(x), "f.dat", "TG1") for i, x in enumerate(levels)],
                                 "timestamp_ms long, level double, source_file string, station string")
    got = {r.row_index: (r.median, r.mad) for r in rolling_median_mad(rows, half_window=h).collect()}
    assert len(got) == n
    for i in (0, 4999, 5000, 5199, 5200, 6000, 6999, 7000, n - 1):
        frame = levels[max(i - h, 0):i + h + 1]
        assert got[i] == (np.median(frame), np.median(np.abs(frame - np.median(frame))))


def test_long_series_are_cut_without_changing_a_row(spark):
    """Parts of different density, with bursts and gaps, equal times and rows without a time."""
    random = np.random.default_rng(5)
    times = np.sort(np.concatenate([random.integers(0, 50_000, 700), random.integers(400_000, 401_000, 300), random.integers(900_000, 5_000_000, 200)]))
    rows = [(int(t) if i > 2 else None, float(random.integers(0, 90)), f, "TG1") for f in ("a.dat", "b.dat") for i, t in enumerate(times)]
    rows += [(i, float(i % 7), "short.dat", "TG1") for i in range(30)]
    df = spark.createDataFrame(rows, "timestamp_ms long, level double, source_file string, station string").repartition(5)
    whole = sorted(map(str, rolling_median_mad(df, half_window=4).collect()))
    assert len(whole) == len(rows)
    for part in (9, 40, 500):
        assert sorted(map(str, rolling_median_mad(df, half_window=4, chunk_rows=part, block_ms=1000).collect())) == whole


def test_long_series_are_shuffled_once(spark):
    df = spark.range(1000).selectExpr("id * 1000 timestamp_ms", "double(id % 9) level", "'a.dat' source_file", "'TG1' station")
    plan = rolling_median_mad(df, half_window=4, chunk_rows=100, block_ms=10_000)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Window" not in plan
