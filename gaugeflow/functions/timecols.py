"""Time expressions over epoch milliseconds.

Everything here is a plain Column expression evaluated inside whole-stage
code generation.  Times are epoch milliseconds in UTC; conversions go
through ``TIMESTAMP_NTZ`` and ``DATE`` values so that results never depend
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.config import DAY_MS

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(t: Column | str, width_ms: int | Column) -> Column:
    """Floor epoch milliseconds to a multiple of ``width_ms`` (works below zero too)."""
    t = col_of(t)
    w = width_ms if isinstance(width_ms, Column) else F.lit(width_ms)
    return t - F.pmod(t, w)


def ms_to_ntz(t: Column | str) -> Column:
    """Epoch milliseconds as a zone-free timestamp holding the UTC wall clock."""
    return F.timestamp_add("MILLISECOND", col_of(t), F.expr(_EPOCH_NTZ))


def ntz_to_ms(ts: Column) -> Column:
    """Inverse of :func:`ms_to_ntz`."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), ts)


def ms_to_date(t: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    t = col_of(t)
    return F.date_from_unix_date(((t - F.pmod(t, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int"))


def date_to_ms(d: Column) -> Column:
    """00:00 UTC of a date, in epoch milliseconds."""
    return F.unix_date(d).cast("long") * F.lit(DAY_MS)


def fmt(t: Column | str, pattern: str) -> Column:
    """Format epoch milliseconds with a datetime pattern, in UTC."""
    return F.date_format(ms_to_ntz(t), pattern)


def date_label(t: Column | str) -> Column:
    """``dd.MM.yyyy`` label used by the date-range picker."""
    return fmt(t, "dd.MM.yyyy")


def iso_label(t: Column | str) -> Column:
    """ISO ``yyyy-MM-ddTHH:mm:ss`` label."""
    return fmt(t, "yyyy-MM-dd'T'HH:mm:ss")


def parse_date_param(text: Column) -> Column:
    """Parse a request date written exactly as ``yyyy-MM-dd`` or ``dd.MM.yyyy``.

    Anything else, including impossible dates such as 31.02., gives null.
    """
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    dotted = F.when(text.rlike(r"^\d{2}\.\d{2}\.\d{4}\z"), F.try_to_date(text, "dd.MM.yyyy"))
    return F.coalesce(iso, dotted)


def parse_date_literal(text: str):
    """Driver-side check of a date parameter; returns a ``datetime.date``.

    Raises ``ValueError`` for any form other than ``yyyy-MM-dd`` or ``dd.MM.yyyy``.
    """
    import datetime as _dt
    import re

    s = text
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        return _dt.datetime.strptime(s, "%Y-%m-%d").date()
    if re.fullmatch(r"\d{2}\.\d{2}\.\d{4}", s):
        return _dt.datetime.strptime(s, "%d.%m.%Y").date()
    raise ValueError(f"unrecognised date {text!r}: use yyyy-MM-dd or dd.MM.yyyy")


def date_ms(d) -> int:
    """00:00 UTC of a ``datetime.date`` in epoch milliseconds."""
    import datetime as _dt

    return (d - _dt.date(1970, 1, 1)).days * DAY_MS
