"""The blockwise Kalman filter against a plain loop over each station's readings."""

import math
import random
from collections import defaultdict

from gaugeflow.operators.smoothing import kalman_levels
from gaugeflow.plans import jobs

START = 1_614_556_800_000


def direct(rows):
    by, out = defaultdict(list), {}
    for station, t, level in rows:
        by[station].append((t, level))
    for station, series in by.items():
        x = v = before = None
        for t, level in sorted(series):
            if x is None:
                x, v = level, 1.0
            else:
                v += 0.01 * (t - before) / 1000
                g = v / (v + 1.0)
                x, v = x + g * (level - x), v * (1 - g)
            before, out[station, t] = t, (x, v)
    return out


def made_rows(lift=0.0):
    """Made-up readings: dense and sparse times, long gaps, several levels at one time, repeated rows, a constant and a lone reading."""
    draw, t = random.Random(3), START
    rows = [("flat", START + i * 7_000, 0.1) for i in range(500)] + [("lone", START, 4.0 + lift)]
    for i in range(3000):
        t += draw.choice([0, 1, 250, 1000, 60_000, 5_000_000 if i % 50 == 0 else 40])
        rows.append(("busy", t, draw.gauss(500, 30) + lift))
    return rows + rows[-40:]


def result(df):
    rows = df.collect()
    assert len({(r.station, r.timestamp_ms) for r in rows}) == len(rows)
    return {(r.station, r.timestamp_ms): (r.filtered, r.variance) for r in rows}


def near(a, b):
    return a.keys() == b.keys() and all(math.isclose(x, y, rel_tol=1e-9) for k in a for x, y in zip(a[k], b[k]))


def test_blocks_of_any_length_equal_one_pass(spark):
    rows = made_rows()
    df = spark.createDataFrame(rows, "station string, timestamp_ms long, level double").repartition(4)
    for block_ms in (600_000, 86_400_000):
        got = result(kalman_levels(df, block_ms=block_ms))
        assert near(got, direct(rows))
        assert all(x == 0.1 for (s, _), (x, _) in got.items() if s == "flat")


def test_no_readings(spark):
    assert kalman_levels(spark.createDataFrame([], "station string, timestamp_ms long, level double")).count() == 0


def test_stored_readings(spark, odd):
    rows = [(r.station, r.timestamp_ms, r.level) for r in jobs.two_stage_cleaned_readings(spark, odd).collect() if r.timestamp_ms > 946_684_800_000]
    assert rows and near(result(jobs.kalman_filtered_levels(spark, odd)), direct(rows))
