"""Level expressions: validity, number parsing and log-line formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.config import FLOOR_MS
from gaugeflow.functions.timecols import col_of, fmt

# An ASCII decimal number: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent.  Screening with this
# pattern before casting keeps out what a cast would otherwise accept
# (``NaN``, ``inf``, ``1d``, ``0x1p3``) and what it would reject only later
# (``1,5``, a Unicode minus).
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

_INF = float("inf")


def is_finite(level: Column | str) -> Column:
    """True for finite doubles; false for NaN, +/-infinity and null."""
    level = col_of(level)
    # NaN compares greater than every number in Spark, so one comparison
    # excludes NaN and both infinities.
    return F.coalesce(F.abs(level) < F.lit(_INF), F.lit(False))


def is_valid_reading(level: Column | str = "level", t: Column | str = "timestamp_ms") -> Column:
    """A reading any series may use: finite level, time strictly after 2000-01-01."""
    return (col_of(t) > F.lit(FLOOR_MS)) & is_finite(level)


def parse_decimal(text: Column) -> Column:
    """ASCII decimal text to a finite double; null for anything else."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(is_finite(value), value)


def log_line(t: Column | str, level: Column | str) -> Column:
    """``dd.MM.yyyy HH:mm:ss.SSS level`` with the level to six decimals, as loggers write it."""
    return F.format_string("%s %.6f", fmt(t, "dd.MM.yyyy HH:mm:ss.SSS"), col_of(level))


def nan_to_null(x: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    x = col_of(x)
    return F.when(~F.isnan(x), x)


def std_or_zero(std: Column | str) -> Column:
    """A bucket's missing standard deviation (one reading) reported as 0.0."""
    return F.coalesce(nan_to_null(std), F.lit(0.0))
