"""The restartable import run writes touched months that equal the replayed store."""

import datetime as dt
import tempfile
from collections import Counter
from gaugeflow.sources.importlog import latest_status
from gaugeflow.sources.logs import read_log_files
from gaugeflow.sources.store import ImportRun, read_store
from gaugeflow.sources.tables import READINGS_SCHEMA, readings


def _rows(df):
    return Counter((r["station"], r["timestamp_ms"], str(r["level"]), r["source_file"])
                   for r in df.select("station", "timestamp_ms", "level", "source_file").collect())


def test_append_store_keeps_every_row(spark, sf001):
    from gaugeflow.sources.store import append_store

    work = tempfile.mkdtemp(prefix="append-")
    part = readings(spark, sf001).where("station = 'TG00021'")
    append_store(part, f"{work}/s")
    append_store(part, f"{work}/s")
    got = read_store(spark, f"{work}/s")
    assert got.count() == 2 * part.count()
    assert _rows(got) == Counter({k: 2 * v for k, v in _rows(part).items()})


def test_drop_invalid_and_order(spark):
    from gaugeflow.operators.selection import drop_invalid, in_time_order

    df = spark.createDataFrame([("S", 3, 1.0), ("S", None, 1.0), ("S", 1, None), ("R", 2, 2.0), ("S", 2, 3.0)],
                               "station string, timestamp_ms long, level double")
    got = [(r["station"], r["timestamp_ms"]) for r in in_time_order(drop_invalid(df)).collect()]
    assert got == [("R", 2), ("S", 2), ("S", 3)]


def test_import_of_files_by_path(spark, tmp_path):
    """Real files are found by the path that a request names; their status follows all older log rows."""
    folder = tmp_path / "TG9"
    folder.mkdir()
    name = "a b+\u00e9.dat"
    # A made-up log: steady levels, one far outside the fences and one that only its neighbours give away.
    levels = [i // 10 for i in range(200)]
    levels[50], levels[100] = 9999, 19
    (folder / name).write_text("".join(f"05.03.2021 08:{i // 60:02}:{i % 60:02}.000 {v}\n" for i, v in enumerate(levels)),
                               encoding="utf-8")
    path, later = str(folder / name), dt.datetime(2999, 1, 1)
    requests = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), True, 5, 3.0, [path, path])],
        "request_id long, requested_at timestamp, filter_outliers boolean, half_window int, k double, files array<string>")
    log = spark.createDataFrame([(name, "error", None, None, later)],
                                "filename string, status string, records_count long, error_msg string, imported_at timestamp")
    stored = spark.createDataFrame([], READINGS_SCHEMA)
    out = ImportRun(spark, f"{tmp_path}/run").run(stored, read_log_files(spark, str(folder)), requests, hampel=True,
                                                root=f"{tmp_path}/", log=log)
    entry = out["files"].first()
    assert entry["removed_iqr"] == 1 and entry["removed_hampel"] >= 1
    assert entry["removed_iqr"] + entry["removed_hampel"] == entry["removed_rows"] == 200 - entry["kept_rows"]
    rows = out["months"].collect()
    assert len(rows) == entry["kept_rows"] and {(r["station"], r["source_file"]) for r in rows} == {("TG9", name)}
    assert not {9999.0} & {r["level"] for r in rows}
    assert out["import_log"].count() == 2
    now = latest_status(log.unionByName(out["import_log"])).first()
    assert (now["status"], now["records_count"]) == ("ready", entry["kept_rows"])
