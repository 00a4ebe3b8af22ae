"""Thinning: the fused marker-and-thinning pass against a plain sequential model."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gaugeflow.functions.buckets import gap_rule
from gaugeflow.operators.gaps import mark_and_thin, mark_gaps
from gaugeflow.operators.resample import resample, resample_in_blocks
from gaugeflow.operators.selection import valid_readings
from gaugeflow.sources.tables import readings

COLS = ["timestamp", "mean", "std", "min", "max", "count"]


def stride_rows(n, target):
    if n <= target:
        return list(range(n))
    step = int((2 * n + target) // (2 * target))
    return [min(i * step, n - 1) for i in range(target)]


def even_rows(n, target):
    if n <= target:
        return list(range(n))
    return [i * (n - 1) // (target - 1) for i in range(target)]


@pytest.mark.parametrize("method,target", [("stride", 10000), ("stride", 700), ("even", 700), ("even", 10000)])
def test_fused_thinning_matches_model(spark, sf001, method, target):
    r = gap_rule("second")
    stats = resample(valid_readings(readings(spark, sf001)), "second", ["station"]).cache()
    full = mark_gaps(stats, ["station"], r.width, r.threshold, r.max_fill).toPandas()
    got = mark_and_thin(stats, ["station"], r.width, r.threshold, r.max_fill, target, method).toPandas()
    pick = stride_rows if method == "stride" else even_rows
    expected = []
    for st, g in full.groupby("station"):
        g = g.sort_values("timestamp").reset_index(drop=True)
        for pos, row in enumerate(pick(len(g), target)):
            expected.append((st, pos, *[g.at[row, c] for c in COLS]))
    exp = pd.DataFrame(expected, columns=["station", "position", *COLS])
    a = got.sort_values(["station", "position"]).reset_index(drop=True)[exp.columns]
    b = exp.sort_values(["station", "position"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)
    stats.unpersist()


@pytest.mark.parametrize("n,step,last_copies,distinct", [
    (10000, 1, 1, 10000), (14999, 1, 0, 10000), (15000, 2, 2500, 7501), (126720, 13, 252, 9749)])
def test_stride_boundaries(spark, n, step, last_copies, distinct):
    # A gap-free per-second series of n buckets, made up for the test.
    df = spark.range(n).select(F.lit("S").alias("station"), (F.col("id") * 1000).alias("timestamp"),
                               F.lit(1.0).alias("mean"), F.lit(None).cast("double").alias("std"),
                               F.lit(1.0).alias("min"), F.lit(1.0).alias("max"), F.lit(1).cast("long").alias("count"))
    got = mark_and_thin(df, ["station"], 1000, 10000, 60000, 10000, "stride").toPandas()
    assert len(got) == min(n, 10000)
    assert sorted(got["position"]) == list(range(min(n, 10000)))
    assert got["timestamp"].nunique() == distinct
    assert (got["timestamp"] == (n - 1) * 1000).sum() == last_copies


@pytest.mark.parametrize("method", ["stride", "even"])
def test_downsample_any_series_matches_model(spark, method):
    from gaugeflow.operators.downsample import downsample
    from gaugeflow.operators.ordering import block_of

    # Two made-up series of different lengths, one above and one below the target.
    df = spark.range(2500).select(F.when(F.col("id") < 2300, "A").otherwise("B").alias("k"),
                                  (F.col("id") * 7).alias("t"))
    got = downsample(df, ["k"], ["t"], block_of("t", 700), target=1000, method=method).toPandas()
    pick = stride_rows if method == "stride" else even_rows
    for k, n, base in (("A", 2300, 0), ("B", 200, 2300)):
        g = got[got["k"] == k].sort_values("position")
        assert list(g["position"]) == list(range(min(n, 1000)))
        assert list(g["t"]) == [(base + r) * 7 for r in pick(n, 1000)]


def test_seconds_are_dealt_out_by_the_number_of_readings(spark, monkeypatch):
    monkeypatch.setattr("gaugeflow.operators.resample.SORTED_ROWS", 100)
    readings = spark.range(5000).selectExpr("id * 1000 timestamp_ms", "double(id % 9) level", "concat('TG', id % 2) station")
    assert resample_in_blocks(readings, "second", ["station"], 10_000).rdd.getNumPartitions() == 51


@pytest.mark.parametrize("method", ["stride", "even"])
def test_seconds_dealt_out_in_blocks_thin_alike(spark, capsys, method):
    # Made-up readings with short and long gaps, inside blocks of 20 seconds, at their edges and across several.
    times = [t for t in range(900) if t % 50 < 23 and not 300 < t < 480 and t % 20 != 19]
    rows = [(t * 1000 + ms, float(t % 7), s) for s, n in (("A", 900), ("B", 45)) for t in times if t < n for ms in (0, 400)]
    r, readings = gap_rule("second"), spark.createDataFrame(rows, "timestamp_ms long, level double, station string")
    rules = (["station"], r.width, r.threshold, r.max_fill, 100, method)
    dealt = mark_and_thin(resample_in_blocks(readings, "second", ["station"], 20_000), *rules)
    plain = mark_and_thin(resample(readings, "second", ["station"]), *rules)
    got, expected = (sorted(map(repr, x.select("station", "position", *COLS).collect())) for x in (dealt, plain))
    assert got == expected and len(got) > 120
    capsys.readouterr()
    dealt.explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_NUM") == 2  # once for the blocks, once for the rows
