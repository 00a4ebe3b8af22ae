"""Time buckets: the grouping keys of every series.

``bucket_start(t, freq)`` maps epoch milliseconds to the start of its bucket,
again in epoch milliseconds.  Fixed-width buckets are integer arithmetic;
calendar buckets go through ``DATE`` values, so no bucket depends on the
session time zone.  ``freq`` may be a Python string (one frequency for the
whole job) or a string Column (one frequency per row, e.g. per request).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.config import DAY_MS
from gaugeflow.functions.timecols import col_of, date_to_ms, floor_to, ms_to_date

# Chart frequencies and their nominal widths in milliseconds (used for gap
# rules only; the buckets themselves follow the calendar).
WIDTHS = {
    "second": 1_000,
    "10min": 600_000,
    "hour": 3_600_000,
    "day": 86_400_000,
    "week": 604_800_000,
    "decade": 864_000_000,
    "month": 2_629_746_000,
    "quarter": 7_889_238_000,
    "year": 31_556_952_000,
}
CHART_FREQUENCIES = tuple(WIDTHS)
DEFAULT_FREQUENCY = "day"

# Gap rules for the two finest frequencies: (threshold, longest gap filled
# with one marker per missing bucket).  Coarser frequencies use 1.5 and 2
# widths.
_GAP_OVERRIDES = {
    "second": (10_000, 60_000),
    "10min": (1_200_000, 259_200_000),
}

# Labels of chart points.
_LABELS = {"second": "dd.MM.yy HH:mm:ss", "10min": "dd.MM.yy HH:mm", "hour": "dd.MM.yy HH:mm"}
_DATE_LABEL = "dd.MM.yy"

# Frequencies whose charts are thinned to the point cap.
THINNED = ("second", "10min")


@dataclass(frozen=True)
class GapRule:
    width: int
    threshold: int
    max_fill: int


def gap_rule(freq: str) -> GapRule:
    w = WIDTHS[freq]
    thr, fill = _GAP_OVERRIDES.get(freq, ((3 * w) // 2, 2 * w))
    return GapRule(w, thr, fill)


def normalize_frequency(freq: str) -> str:
    """Unknown frequencies fall back to ``day``, as the chart command does."""
    return freq if freq in WIDTHS else DEFAULT_FREQUENCY


def _day_number(t: Column) -> Column:
    return (t - F.pmod(t, F.lit(DAY_MS))) / F.lit(DAY_MS)


def _calendar(t: Column, freq: str) -> Column:
    d = ms_to_date(t)
    if freq == "day":
        return floor_to(t, DAY_MS)
    if freq == "week":
        # Day 0 (1970-01-01) is a Thursday; Mondays are days with (n + 3) % 7 == 0.
        n = _day_number(t).cast("long")
        return (n - F.pmod(n + F.lit(3), F.lit(7))) * F.lit(DAY_MS)
    if freq == "decade":
        first = F.trunc(d, "MM")
        third = F.least(F.floor((F.dayofmonth(d) - 1) / 10), F.lit(2)).cast("int")
        return date_to_ms(F.date_add(first, third * 10))
    if freq == "decade_mod10":
        return date_to_ms(F.date_sub(d, F.pmod(F.dayofmonth(d) - 1, F.lit(10))))
    if freq in ("month", "quarter", "year"):
        return date_to_ms(F.trunc(d, {"month": "MM", "quarter": "quarter", "year": "year"}[freq]))
    raise ValueError(freq)


def bucket_start(t: Column | str, freq: str | Column) -> Column:
    """Start of the bucket holding ``t``.

    Static frequencies: second, minute, 10min, hour, day, week (Monday),
    decade (days 1-10, 11-20, 21-end), decade_mod10 (starts 1, 11, 21, 31),
    month, quarter, year.  A Column frequency selects among the chart
    frequencies per row and falls back to ``day``.
    """
    t = col_of(t)
    if isinstance(freq, Column):
        expr = None
        for name in CHART_FREQUENCIES:
            branch = bucket_start(t, name)
            expr = F.when(freq == name, branch) if expr is None else expr.when(freq == name, branch)
        return expr.otherwise(bucket_start(t, DEFAULT_FREQUENCY))
    fixed = {"second": 1_000, "minute": 60_000, "10min": 600_000, "hour": 3_600_000}
    if freq in fixed:
        return floor_to(t, fixed[freq])
    return _calendar(t, freq)


def period_end_label(t: Column | str, freq: str) -> Column:
    """00:00 UTC of the last day of the week (Sunday), month, quarter or year holding ``t``."""
    t = col_of(t)
    d = ms_to_date(t)
    if freq == "week":
        return bucket_start(t, "week") + F.lit(6 * DAY_MS)
    if freq == "month":
        return date_to_ms(F.last_day(d))
    if freq == "quarter":
        return date_to_ms(F.last_day(F.add_months(F.trunc(d, "quarter"), 2)))
    if freq == "year":
        return date_to_ms(F.make_date(F.year(d), F.lit(12), F.lit(31)))
    raise ValueError(freq)


def label_pattern(freq: str) -> str:
    return _LABELS.get(freq, _DATE_LABEL)


def label(t: Column | str, freq: str | Column) -> Column:
    """Chart label: seconds for ``second``, minutes for ``10min`` and ``hour``, else the date."""
    from gaugeflow.functions.timecols import fmt

    t = col_of(t)
    if isinstance(freq, Column):
        return (
            F.when(freq == "second", fmt(t, _LABELS["second"]))
            .when(freq.isin("10min", "hour"), fmt(t, _LABELS["hour"]))
            .otherwise(fmt(t, _DATE_LABEL))
        )
    return fmt(t, label_pattern(freq))


def width_col(freq: Column) -> Column:
    """Nominal width per row for a frequency column (unknown means ``day``)."""
    cases = None
    for name, w in WIDTHS.items():
        cases = F.when(freq == name, F.lit(w)) if cases is None else cases.when(freq == name, F.lit(w))
    return cases.otherwise(F.lit(WIDTHS[DEFAULT_FREQUENCY]))


def gap_rule_cols(freq: Column) -> tuple[Column, Column, Column]:
    """(width, threshold, max_fill) per row for a frequency column."""
    w = t = m = None
    for name in CHART_FREQUENCIES:
        r = gap_rule(name)
        if w is None:
            w, t, m = (F.when(freq == name, F.lit(r.width)), F.when(freq == name, F.lit(r.threshold)),
                       F.when(freq == name, F.lit(r.max_fill)))
        else:
            w, t, m = (w.when(freq == name, F.lit(r.width)), t.when(freq == name, F.lit(r.threshold)),
                       m.when(freq == name, F.lit(r.max_fill)))
    d = gap_rule(DEFAULT_FREQUENCY)
    return w.otherwise(F.lit(d.width)), t.otherwise(F.lit(d.threshold)), m.otherwise(F.lit(d.max_fill))
