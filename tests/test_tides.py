"""Tides, turning points, filled gaps, storms and trends against direct computations per station."""

import math
import re
from collections import defaultdict

import numpy as np
import pytest

from gaugeflow.operators import tides
from gaugeflow.plans import jobs

STEP, HOUR, DAY = 600_000, 3_600_000, 86_400_000
START = 1_614_556_800_000


def made_series():
    """Made-up stations: tides with storms, gaps and plateaus; one too short; one constant; one with a lone early reading."""
    draw, rows = np.random.default_rng(5), []

    def level(t, noise=20.0):
        h = t / HOUR
        return 300 + 900 * math.cos(math.radians(28.9841042 * h + 40)) + 250 * math.sin(math.radians(30 * h)) + 80 * math.cos(math.radians(15.0410686 * h)) + draw.normal(0, noise)

    for i in range(int(3.2 * 365 * 24)):  # hourly
        t = START + i * HOUR
        if i % 997 > 20:
            rows.append(("A", t, level(t) + (1500 if 5000 < i < 5010 else 0)))
    for i in range(6 * 24 * 40):
        t = START + i * STEP
        if not (2000 <= i < 2003 or 3000 <= i < 3400 or 4000 <= i < 4500):
            rows.append(("B", t, round(level(t, 3.0), -1)))
    rows += [("short", START + i * STEP, level(i * STEP)) for i in range(500)]
    rows += [("flat", START + i * STEP, 7.5) for i in range(6 * 24 * 20)]
    rows += [("reset", 946_684_800_000 + STEP, 5.0)] + [("reset", START + i * STEP, level(START + i * STEP, 1.0)) for i in range(700)]
    return rows


def direct_fit(points):
    t, y = (np.array(x, float) for x in zip(*points))
    h = (t - START) / HOUR
    terms = [np.ones_like(h)] + [f(np.radians(w * h)) for w in tides.TIDES.values() for f in (np.cos, np.sin)]
    x = np.stack(terms, axis=1)
    return lambda at: np.stack([np.ones_like(at)] + [f(np.radians(w * at)) for w in tides.TIDES.values() for f in (np.cos, np.sin)], axis=1) @ np.linalg.lstsq(x, y, rcond=None)[0]


@pytest.fixture(scope="module")
def stations():
    by = defaultdict(list)
    for s, t, y in made_series():
        by[s].append((t, y))
    return {s: sorted(x) for s, x in by.items()}


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame(made_series(), "station string, timestamp long, observed double").repartition(5).persist()


@pytest.fixture(scope="module")
def split(series):
    return tides.tide_and_surge(series).persist()


def test_split_equals_a_direct_fit(split, stations):
    got = defaultdict(dict)
    for r in split.collect():
        assert r["observed"] == pytest.approx(r["tide"] + r["surge"])
        got[r["station"]][r["timestamp"]] = r["tide"]
    assert set(got) == {"A", "B", "flat", "reset"}
    for s, tide in got.items():
        t = np.array([p[0] for p in stations[s]])
        want = direct_fit(stations[s])((t - START) / HOUR)
        assert np.allclose([tide[x] for x in t], want, atol=1e-5)
        assert abs(sum(y - tide[x] for x, y in stations[s])) < 1e-3


def test_amplitudes(series):
    found = {(r["station"], r["tide"]): r["amplitude"] for r in tides.tide_amplitudes(tides.fit_tides(series)).collect()}
    assert abs(found["A", "M2"] - 900) < 15 and abs(found["A", "S2"] - 250) < 15 and found["flat", "O1"] < 1e-6


def turning_points(points):
    out, at = [], dict(points)
    for t, y in points:
        window = [x for x in range(t - 3 * HOUR, t + 3 * HOUR + 1, STEP) if x in at]
        steps = [b - a for a, b in zip([t - 3 * HOUR, *window], [*window, t + 3 * HOUR])]
        if max(steps) > 2 * STEP:
            continue
        before, after = [at[x] for x in window if x < t], [at[x] for x in window if x > t]
        for kind, sign in (("high", 1), ("low", -1)):
            if all(sign * (y - e) >= 1e-6 for e in before) and all(sign * (e - y) < 1e-6 for e in after):
                out.append((t, kind, y))
    return out


def test_turning_points(series, stations):
    got = defaultdict(list)
    for r in tides.high_low_waters(series).orderBy("timestamp").collect():
        got[r["station"]].append((r["timestamp"], r["kind"], r["level"]))
    want = {s: turning_points(x) for s, x in stations.items()}
    assert got == {s: x for s, x in want.items() if x} and len(got["B"]) > 60


def test_gaps_are_filled(series, stations):
    got = defaultdict(dict)
    for r in tides.fill_gaps(series, tides.fit_tides(series)).collect():
        assert r["timestamp"] not in got[r["station"]]
        got[r["station"]][r["timestamp"]] = r["level"], r["filled"]
    for s, points in stations.items():
        want = {t: (y, False) for t, y in points}
        if s != "short":
            tide = direct_fit(points)
            at = lambda t: float(tide(np.array([(t - START) / HOUR]))[0])
            for (p, a), (c, b) in zip(points, points[1:]):
                if STEP < c - p <= 3 * DAY and (s != "A" or p < START + 30 * DAY):
                    for t in range(p + STEP, c, STEP):
                        want[t] = at(t) + (a - at(p)) + ((b - at(c)) - (a - at(p))) * (t - p) / (c - p), True
        for t, (level, filled) in want.items():
            assert got[s][t][1] == filled and abs(got[s][t][0] - level) < 1e-4
        assert s == "A" or len(got[s]) == len(want)


def test_storms_and_trend(split):
    by = defaultdict(list)
    for r in split.orderBy("timestamp").collect():
        by[r["station"]].append((r["timestamp"], r["surge"], r["observed"]))
    storms, trend = [], {}
    for s, rows in by.items():
        limit = np.quantile([r[1] for r in rows], 0.99)
        groups = []
        for t in (r[0] for r in rows if r[1] - limit > 0.001):
            groups.append([t]) if not groups or t - groups[-1][-1] > 3 * DAY else groups[-1].append(t)
        for g in groups:
            inside = [r for r in rows if g[0] <= r[0] <= g[-1]]
            peak = max(r[1] for r in inside)
            storms.append((s, g[0], g[-1], next(r[0] for r in inside if peak - r[1] < 0.001), round(peak, 6), max(r[2] for r in inside)))
        months = defaultdict(list)
        for t, surge, _ in rows:
            date = np.datetime64(t, "ms")
            months[date.astype("datetime64[M]").astype(int)].append((surge, date.astype("datetime64[D]")))
        value = {m: np.mean([x[0] for x in v]) for m, v in months.items() if len({x[1] for x in v}) >= 15}
        slopes = [(value[b] - value[a]) / ((b - a) / 12) for a in value for b in value if b > a and (b - a) % 12 == 0]
        trend[s] = (len(value), len(slopes), round(float(np.median(slopes)), 6) if slopes else None)
    got = [(r["station"], r["start_ts"], r["end_ts"], r["peak_ts"], round(r["peak_surge"], 6), r["highest_level"])
           for r in tides.storm_surges(split).collect()]
    assert sorted(got) == sorted(storms) and len(storms) > 3
    found = {r["station"]: (r["months"], r["pairs"], None if r["trend"] is None else round(r["trend"], 6)) for r in tides.level_trend(split).collect()}
    assert found == trend and trend["A"][1] > 10


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_readings(spark, data_dir, folder):
    """Surges of every station of the stored readings add up to zero."""
    rows = jobs.tide_and_surge(spark, f"{data_dir}/{folder}").collect()
    total, size = defaultdict(float), defaultdict(float)
    for r in rows:
        total[r["station"]] += r["surge"]
        size[r["station"]] += abs(r["observed"])
    assert total and all(abs(total[s]) < 1e-9 * size[s] + 1e-6 for s in total)


def test_series_are_not_shuffled_to_meet_a_row_per_station(spark, capsys):
    rows = [("A", START + i * STEP, 100 * math.cos(i / 12)) for i in range(6 * 24 * 20)]
    split = tides.tide_and_surge(spark.createDataFrame(rows, "station string, timestamp long, observed double"))
    capsys.readouterr()
    split.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_weights_are_not_shuffled_with_every_row(series, capsys):
    filled = tides.fill_gaps(series, tides.fit_tides(series))
    capsys.readouterr()
    filled.explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not any("weights" in columns for columns in shuffled)
