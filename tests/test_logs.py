"""Log scans against the row-by-row models, on the stored lines and on made-up dirty lines."""

from collections import Counter, defaultdict

import pytest

from gaugeflow.sources import logs
from gaugeflow.sources.tables import log_lines
from tests import models


def _by_path(pdf):
    files = defaultdict(list)
    for p, no, text in pdf[["path", "line_no", "line"]].itertuples(index=False, name=None):
        files[p].append((no, text))
    return files


@pytest.fixture(scope="module")
def lines_odd(spark, odd):
    return log_lines(spark, odd)


@pytest.fixture(scope="module")
def files_odd(lines_odd):
    return _by_path(lines_odd.toPandas())


def test_strict_scan_matches_model(lines_odd, files_odd):
    got = Counter(tuple(r) for r in logs.parse_strict(lines_odd).select(
        "path", "line_no", "station", "source_file", "timestamp_ms", "level").collect())
    want = Counter()
    for p, ls in files_odd.items():
        failed, rows, _ = models.strict_file(ls)
        for no, ts, lvl in rows:
            want[(p, no, models.station_of(p), models.base_of(p), ts, lvl)] += 1
    assert got == want


@pytest.mark.parametrize("legacy", [False, True])
def test_lenient_and_legacy_scans_match_model(lines_odd, files_odd, legacy):
    got = Counter(tuple(r) for r in logs.parse_lenient(lines_odd, legacy=legacy).select(
        "path", "line_no", "timestamp_ms", "level").collect())
    want = Counter()
    for p, ls in files_odd.items():
        for no, text in ls:
            r = models.lenient_line(no, text, legacy)
            if r:
                want[(p, no, *r)] += 1
    assert got == want


def test_file_status_matches_model(lines_odd, files_odd, spark):
    paths = spark.createDataFrame([(p,) for p in files_odd] + [("/data/gauges/X/L0/none.dat",)], "path string")
    got = {r["path"]: r for r in logs.file_status(lines_odd, paths).collect()}
    assert got["/data/gauges/X/L0/none.dat"]["empty"] and got["/data/gauges/X/L0/none.dat"]["line_count"] == 0
    for p, ls in files_odd.items():
        failed, rows, bad = models.strict_file(ls)
        r = got[p]
        assert (r["failed"], r["first_bad_line"], r["line_count"]) == (failed, bad, len(ls))
        assert r["parsed_rows"] == len(rows)


# Each line is made up for the test; together they cover the dialects' edge cases.
DIRTY = [
    ("05.03.2021 08:00:00.250 -900", True, True, True),
    ("", False, False, False),
    ("# note", False, False, False),
    ("05.03.2021 08:00:00.250", False, False, False),
    ("05.03.2021 08:00:00.250 abc", False, False, False),
    ("05.03.2021 08:00:00.250 -900 extra", False, True, True),
    ("05.03.2021\t08:00:00.250\t-900", False, True, True),
    ("01.01.2000 00:00:00.000 -900", False, False, True),
    ("01.01.2000 00:00:00.001 -900", True, True, True),
    ("05.03.2021 08:00:00.250 1,5", False, False, False),
    ("05.03.2021 08:00:00.250 nan", False, False, False),
    ("05.03.2021 08:00:00.250 −1383", False, False, False),
    ("05.03.2021 08:00:00.250 -2115.", True, True, True),
    ("05.03.2021 08:00:00.250 -5\r", False, True, True),
]


@pytest.mark.parametrize("text,strict,lenient,legacy", DIRTY)
def test_dirty_line(spark, text, strict, lenient, legacy):
    df = spark.createDataFrame([("/data/gauges/TG1/L0/a.dat", 2, text)], "path string, line_no long, line string")
    assert (logs.parse_strict(df).count() == 1) == strict
    assert (logs.parse_lenient(df).count() == 1) == lenient
    assert (logs.parse_lenient(df, legacy=True).count() == 1) == legacy


@pytest.mark.parametrize("bad", ["05.03.2021 08:00:00 -900", "31.02.2021 08:00:00.000 -900"])
def test_bad_timestamp_fails_whole_file_only_in_strict(spark, bad):
    rows = [("/data/gauges/TG1/L0/a.dat", 1, "05.03.2021 08:00:00.250 -900"),
            ("/data/gauges/TG1/L0/a.dat", 2, bad),
            ("/data/gauges/TG1/L0/b.dat", 1, "05.03.2021 08:00:00.250 -900")]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    assert [r["path"] for r in logs.parse_strict(df).collect()] == ["/data/gauges/TG1/L0/b.dat"]
    st = {r["path"]: r for r in logs.file_status(df).collect()}
    assert st["/data/gauges/TG1/L0/a.dat"]["failed"] and st["/data/gauges/TG1/L0/a.dat"]["first_bad_line"] == 2
    assert not st["/data/gauges/TG1/L0/b.dat"]["failed"]


def test_byte_order_mark_only_on_first_line(spark):
    rows = [("/data/gauges/TG1/L0/a.dat", 1, "\ufeff05.03.2021 08:00:00.250 -900")]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    assert logs.parse_strict(df).count() == 1
    assert logs.parse_lenient(df).count() == 1
    assert logs.parse_lenient(df, legacy=True).count() == 0


def test_read_log_files_numbers_lines(spark, tmp_path):
    folder = tmp_path / "TG9" / "L0"
    folder.mkdir(parents=True)
    # A made-up log file with a comment and two readings.
    (folder / "a b.dat").write_text("# logger\n05.03.2021 08:00:00.250 -900\n05.03.2021 08:00:00.450 -901\n",
                                    encoding="utf-8")
    df = logs.read_log_files(spark, str(folder))
    rows = sorted((r["line_no"], r["line"]) for r in df.collect())
    assert rows == [(1, "# logger"), (2, "05.03.2021 08:00:00.250 -900"), (3, "05.03.2021 08:00:00.450 -901")]
    assert df.first()["path"] == str(folder / "a b.dat")


@pytest.mark.parametrize("mode", logs.MODES)
def test_each_line_is_split_once(spark, sf001, mode, capsys):
    logs.parse_logs(log_lines(spark, sf001), mode).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    scans = plan.count("Relation [") or plan.count("Relation ")
    assert plan.count("split(") == scans


def test_lenient_lines_are_parsed_once_and_trimmed_of_any_white_space(spark):
    from gaugeflow.sources.logs import parse_lenient

    blanks = [chr(c) for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]
    lines = [("/data/gauges/TG1/a/x.dat", i, f"{b}{b}12.02.2018 11:07:06.000 -5{b}") for i, b in enumerate(blanks, 2)]
    got = parse_lenient(spark.createDataFrame(lines, "path string, line_no long, line string"))
    assert {(r["source_file"], r["timestamp_ms"], r["level"]) for r in got.collect()} == {("x.dat", 1518433626000, -5.0)}
    assert got.count() == len(blanks)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("dd.MM.yyyy") <= 2
