"""Live statistics equal those of the whole table, for any order, batch size and restart."""

import math
import os

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators.resample import resample
from gaugeflow.sources import logs
from gaugeflow.sources.tables import LOG_LINES_SCHEMA, log_lines
from gaugeflow.streaming.ingest import stream_table
from gaugeflow.streaming.live import current_statistics, start_live_statistics


def _rows(df):
    return {(r["station"], r["timestamp"]): [r[c] for c in ("mean", "std", "min", "max", "count")] for r in df.collect()}


def _same(got, want):
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert all(a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)) for a, b in zip(got[key], values)), key


@pytest.mark.parametrize("files_per_trigger", [1, 4, None])
def test_any_batches_and_restarts(spark, sf001, tmp_path, files_per_trigger):
    lines = log_lines(spark, sf001)
    # Lines arrive shuffled, so every batch holds late lines of every file.
    parts = lines.withColumn("part", F.pmod(F.xxhash64("line", "line_no"), F.lit(6))).persist()

    def deliver(*some):
        for i in some:
            parts.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{tmp_path}/in/part={i}")

    def run():
        stream = stream_table(spark, f"{tmp_path}/in", LOG_LINES_SCHEMA, files_per_trigger)
        start_live_statistics(spark, stream, f"{tmp_path}/out", f"{tmp_path}/progress", snapshot_every=2).awaitTermination()
        return _rows(current_statistics(spark, f"{tmp_path}/out"))

    def want(*some):
        return _rows(resample(logs.parse_lenient(parts.where(F.col("part").isin(*some)).drop("part")), "10min"))

    assert _rows(current_statistics(spark, f"{tmp_path}/out")) == {}
    deliver(3, 1)
    _same(run(), want(1, 3))
    _same(run(), want(1, 3))
    deliver(0, 2, 4, 5)
    _same(run(), want(*range(6)))
    assert os.path.exists(f"{tmp_path}/out/snapshots") or files_per_trigger is None


def test_a_batch_written_twice_counts_once(spark, tmp_path):
    # Made-up lines.
    rows = [("/data/gauges/A/L/a.dat", i, f"05.03.2021 08:00:0{i}.000 {i}") for i in range(3)]
    spark.createDataFrame(rows, LOG_LINES_SCHEMA).write.parquet(f"{tmp_path}/in")
    start_live_statistics(spark, stream_table(spark, f"{tmp_path}/in", LOG_LINES_SCHEMA), f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
    once = _rows(current_statistics(spark, f"{tmp_path}/out"))
    again = spark.read.parquet(f"{tmp_path}/out/updates").persist()
    again.count()
    again.write.mode("append").partitionBy("batch_id").parquet(f"{tmp_path}/out/updates")
    assert _rows(current_statistics(spark, f"{tmp_path}/out")) == once == {("A", 1614931200000): [1.0, 1.0, 0.0, 2.0, 3]}
