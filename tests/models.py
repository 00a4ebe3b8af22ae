"""Small sequential models of the log scans and imports, written from their rules.

They process plain Python lists row by row and serve as independent
references for the distributed jobs.
"""

from __future__ import annotations

import datetime as dt
import math
import re

FLOOR_MS = 946_684_800_000
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}")
TIME_FRAC = re.compile(r"[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")
TIME_NOFRAC = re.compile(r"[0-9]{2}:[0-9]{2}:[0-9]{2}")
BOM = "\ufeff"


def level_of(tok: str):
    if not DECIMAL.fullmatch(tok):
        return None
    v = float(tok)
    return v if math.isfinite(v) else None


def time_of(d: str, t: str, optional_fraction: bool):
    if not DATE.fullmatch(d):
        return None
    if TIME_FRAC.fullmatch(t):
        frac = int(t[9:12])
    elif optional_fraction and TIME_NOFRAC.fullmatch(t):
        frac = 0
    else:
        return None
    try:
        x = dt.datetime.strptime(f"{d} {t[:8]}", "%d.%m.%Y %H:%M:%S")
    except ValueError:
        return None
    return int((x - dt.datetime(1970, 1, 1)).total_seconds()) * 1000 + frac


def station_of(path: str) -> str:
    m = re.search(r"/data/gauges/([^/]+)/", path)
    return m.group(1) if m else ""


def base_of(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def strict_file(lines):
    """lines: [(line_no, text)] of one file -> (failed, [(line_no, ts, level)], first_bad)."""
    out, bad = [], None
    for no, text in sorted(lines):
        if no == 1 and text.startswith(BOM):
            text = text[1:]
        f = text.split(" ")
        if len(f) != 3 or f[0] == "":
            continue
        lvl = level_of(f[2])
        if lvl is None:
            continue
        ts = time_of(f[0], f[1], optional_fraction=False)
        if ts is None:
            bad = no if bad is None else min(bad, no)
            continue
        if ts > FLOOR_MS:
            out.append((no, ts, lvl))
    return bad is not None, ([] if bad is not None else out), bad


def lenient_line(no: int, text: str, legacy: bool):
    if not legacy and no == 1 and text.startswith(BOM):
        text = text[1:]
    text = text.strip()
    if not text or text.startswith("#"):
        return None
    tok = text.split()
    if len(tok) < 3:
        return None
    ts = time_of(tok[0], tok[1], optional_fraction=not legacy)
    lvl = level_of(tok[2])
    if ts is None or lvl is None:
        return None
    if not legacy and ts <= FLOOR_MS:
        return None
    return ts, lvl


def quartiles(values):
    s = sorted(values)
    n = len(s)

    def q(p):
        pos = p * (n - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1)
        return s[lo] + (s[hi] - s[lo]) * (pos - lo)

    return q(0.25), q(0.75)


def replace_sequential(store, applications):
    """store: list of (station, ts, level, source_file); applications: list of
    (station, rows, extent) in order, rows already cleaned; extent (lo, hi)."""
    cur = list(store)
    for station, rows, (lo, hi) in applications:
        if not rows:
            continue
        cur = [r for r in cur if not (r[0] == station and lo <= r[1] <= hi)]
        cur.extend(rows)
    return cur
