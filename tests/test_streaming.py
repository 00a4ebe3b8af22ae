"""Streaming ingest: same rows as the batch rules, and a restart loads nothing twice."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugeflow.sources import logs
from gaugeflow.sources.importlog import latest_status
from gaugeflow.sources.tables import LOG_LINES_SCHEMA, import_log, log_lines
from gaugeflow.streaming.ingest import ingest_log, ingested_rows, start_ingest, stream_table


def _rows(df):
    return Counter(tuple(r) for r in df.select("station", "timestamp_ms", "level", "source_file").collect())


def test_stream_matches_batch_and_survives_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="ingest-")
    src = os.path.join(work, "incoming")
    lines = log_lines(spark, sf001)
    paths = sorted(r["path"] for r in lines.select("path").distinct().collect())
    first, second = paths[: len(paths) // 2], paths[len(paths) // 2:]
    # Two arrivals of whole files, written as separate Parquet files.
    lines.where(F.col("path").isin(first)).coalesce(1).write.parquet(os.path.join(src, "a"))
    stream = lambda: spark.readStream.schema(LOG_LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    log = import_log(spark, sf001)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    start_ingest(spark, stream(), log, out, ckpt).awaitTermination()
    n1 = ingested_rows(spark, out).count()
    start_ingest(spark, stream(), log, out, ckpt).awaitTermination()
    assert ingested_rows(spark, out).count() == n1
    lines.where(F.col("path").isin(second)).coalesce(1).write.parquet(os.path.join(src, "b"))
    start_ingest(spark, stream(), log, out, ckpt).awaitTermination()

    ready = latest_status(log).where(F.col("status") == "ready").select(F.col("filename").alias("source_file"))
    want = logs.parse_strict(lines).join(ready, "source_file", "left_anti")
    assert _rows(ingested_rows(spark, out)) == _rows(want)
    status = ingest_log(spark, out).groupBy("path").count()
    assert status.where("count > 1").count() == 0


@pytest.mark.parametrize("files_per_trigger", [1, 3, None])
def test_lines_of_a_file_may_arrive_in_several_parts(spark, tmp_path, files_per_trigger):
    # Made-up lines: a sound file, one whose last line has an impossible date, and one that was loaded before.
    def part(number, *rows):
        df = spark.createDataFrame([(f"/data/gauges/{p}", n, line) for p, n, line in rows], LOG_LINES_SCHEMA)
        df.coalesce(1).write.parquet(f"{tmp_path}/in/part={number}")

    def run():
        stream = stream_table(spark, f"{tmp_path}/in", LOG_LINES_SCHEMA, files_per_trigger)
        start_ingest(spark, stream, log, f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
        return sorted((r["source_file"], r["level"]) for r in ingested_rows(spark, f"{tmp_path}/out").collect())

    log = spark.createDataFrame([("old.dat", "ready", 1, None, dt.datetime(2024, 1, 1))],
                                "filename string, status string, records_count long, error_msg string, imported_at timestamp")
    good = "05.03.2021 08:00:00.250 "
    part(1, ("A/a.dat", 1, good + "1"), ("B/b.dat", 1, good + "1"), ("A/old.dat", 1, good + "1"))
    part(2, ("A/a.dat", 2, good + "2"), ("B/b.dat", 2, good + "2"), ("A/none.dat", 1, "# no readings"))
    part(3, ("A/a.dat", 3, good + "2"))
    assert run() == [("a.dat", 1.0), ("a.dat", 2.0), ("a.dat", 2.0), ("b.dat", 1.0), ("b.dat", 2.0)]
    part(4, ("B/b.dat", 3, "31.02.2021 08:00:00.250 3"), ("A/a.dat", 4, good + "4"))
    want = [("a.dat", 1.0), ("a.dat", 2.0), ("a.dat", 2.0), ("a.dat", 4.0)]
    assert run() == want
    assert run() == want
    status = {r["filename"]: (r["status"], r["records_count"], r["error_msg"])
              for r in ingest_log(spark, f"{tmp_path}/out").collect()}
    assert status == {"a.dat": ("ready", 4, None), "none.dat": ("ready", 0, None),
                      "b.dat": ("error", None, "bad timestamp at line 3")}
