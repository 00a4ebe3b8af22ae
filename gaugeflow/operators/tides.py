"""Tides: the regular part of a station's water level, what remains of it, and its turning points.

All functions take a series with one row per station and non-empty ten-minute
bucket: ``station, timestamp, observed``.
"""

from __future__ import annotations

import itertools

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.config import DAY_MS, broadcast_if_small
from gaugeflow.functions.timecols import ms_to_date, ms_to_ntz
from gaugeflow.operators.ordering import block_of, previous_in_order

# Speeds of the four largest tides, in degrees per hour.
TIDES = {"M2": 28.9841042, "S2": 30.0, "K1": 15.0410686, "O1": 13.9430356}
BUCKET_MS = 600_000
ORIGIN_MS = 1_577_836_800_000  # 2020-01-01, from which hours are counted
LEAST_BUCKETS = 432  # three days of data
LEAST_SPAN_MS = 15 * DAY_MS  # shorter series can't tell the tides apart
LONGEST_FILL_MS = 3 * DAY_MS
TURN_WINDOW_MS = 10_800_000
LARGEST_STEP_MS = 1_200_000
EQUAL = 0.000001
BLOCK_MS = 4096 * BUCKET_MS


def tide_terms(t: Column) -> list[Column]:
    """The constant, then cosine and sine of every tide."""
    hours = (t - F.lit(ORIGIN_MS)) / F.lit(3_600_000.0)
    angles = [F.radians(hours * F.lit(speed)) for speed in TIDES.values()]
    return [F.lit(1.0), *itertools.chain.from_iterable((F.cos(a), F.sin(a)) for a in angles)]


def fit_tides(series: DataFrame) -> DataFrame:
    """(station, level, weights): least-squares weights of :func:`tide_terms`, as differences from ``level``.

    One pass adds up the products of all terms per station; the systems of nine
    equations are then solved next to each other.  Stations with too few
    buckets or too short a span are left out.  Tables with one row per station
    are worked out at once, so that a series needs no shuffle to meet them.
    """
    means = series.groupBy("station").agg(
        F.avg("observed").alias("level"), F.count(F.lit(1)).alias("n"), (F.max("timestamp") - F.min("timestamp")).alias("span"))
    means = means.where((F.col("n") >= LEAST_BUCKETS) & (F.col("span") >= LEAST_SPAN_MS)).select("station", "level")
    size = 1 + 2 * len(TIDES)
    names = [f"t{i}" for i in range(size)]
    x = series.join(broadcast_if_small(means), "station").select(
        "station", "level", (F.col("observed") - F.col("level")).alias("y"), *(c.alias(n) for c, n in zip(tide_terms(F.col("timestamp")), names)))
    products = [F.sum(F.col(a) * F.col(b)) for a, b in itertools.combinations_with_replacement(names, 2)]
    sums = x.groupBy("station", "level").agg(F.array(*products).alias("terms"), F.array(*(F.sum(F.col(a) * F.col("y")) for a in names)).alias("values"))

    @F.pandas_udf("array<double>")
    def solved(terms: pd.Series, values: pd.Series) -> pd.Series:
        import numpy as np

        if not len(terms):
            return pd.Series([], dtype=object)
        a, b = np.zeros((len(terms), size, size)), np.stack(values)
        upper = np.triu_indices(size)
        a[:, upper[0], upper[1]] = a[:, upper[1], upper[0]] = np.stack(terms)
        return pd.Series([np.linalg.lstsq(m, v, rcond=1e-15)[0] for m, v in zip(a, b)])

    return broadcast_if_small(sums.select("station", "level", solved("terms", "values").alias("weights")))


def fitted_tide(t: Column) -> Column:
    """The tide at a time, from the columns of :func:`fit_tides`."""
    out = F.col("level")
    for i, term in enumerate(tide_terms(t)):
        out = out + F.get("weights", i) * term
    return out


def tide_amplitudes(fit: DataFrame) -> DataFrame:
    """``station, tide, amplitude``: half the range of each tide."""
    each = F.array(*(F.struct(F.lit(name).alias("tide"), F.hypot(F.get("weights", 2 * i + 1), F.get("weights", 2 * i + 2)).alias("amplitude"))
                     for i, name in enumerate(TIDES)))
    return fit.select("station", F.explode(each).alias("x")).select("station", "x.*")


def tide_and_surge(series: DataFrame, fit: DataFrame | None = None) -> DataFrame:
    """Split ``observed`` into the fitted ``tide`` and the ``surge`` that remains."""
    x = series.join(fit_tides(series) if fit is None else fit, "station").withColumn("tide", fitted_tide(F.col("timestamp")))
    return x.select("station", "timestamp", "observed", "tide", (F.col("observed") - F.col("tide")).alias("surge"))


def high_low_waters(series: DataFrame) -> DataFrame:
    """``station, timestamp, kind, level``: buckets that no other within three hours exceeds or undercuts.

    Of a plateau the first bucket counts.  A bucket with a gap within the three
    hours on either side doesn't count.  Windows run inside blocks of four
    weeks, each with three hours of its neighbours.
    """
    home, near = block_of("timestamp", BLOCK_MS), TURN_WINDOW_MS
    blocks = F.array_distinct(F.array(home, block_of(F.col("timestamp") - near, BLOCK_MS), block_of(F.col("timestamp") + near, BLOCK_MS)))
    x = series.select("station", "timestamp", F.col("observed").alias("level"), home.alias("_home"), F.explode(blocks).alias("_block"))
    order = Window.partitionBy("station", "_block").orderBy("timestamp")
    earlier, later = order.rangeBetween(-near, -1), order.rangeBetween(1, near)
    x = x.withColumns({"_before": F.col("timestamp") - F.lag("timestamp").over(order), "_after": F.lead("timestamp").over(order) - F.col("timestamp")})
    x = x.select("*", *(f("level").over(w).alias(n) for f, w, n in (
        (F.max, earlier, "_max1"), (F.min, earlier, "_min1"), (F.max, later, "_max2"), (F.min, later, "_min2"))),
        F.min("timestamp").over(earlier).alias("_first"), F.max("timestamp").over(later).alias("_last"),
        F.max("_after").over(earlier).alias("_step1"), F.max("_before").over(later).alias("_step2"))
    whole = ((F.col("_first") - (F.col("timestamp") - near) <= LARGEST_STEP_MS) & (F.col("timestamp") + near - F.col("_last") <= LARGEST_STEP_MS)
             & (F.greatest("_step1", "_step2") <= LARGEST_STEP_MS))
    high = (F.col("level") - F.col("_max1") >= EQUAL) & (F.col("_max2") - F.col("level") < EQUAL)
    low = (F.col("_min1") - F.col("level") >= EQUAL) & (F.col("level") - F.col("_min2") < EQUAL)
    return x.where((F.col("_block") == F.col("_home")) & whole & (high | low)).select(
        "station", "timestamp", F.when(high, F.lit("high")).otherwise(F.lit("low")).alias("kind"), "level")


def fill_gaps(series: DataFrame, fit: DataFrame) -> DataFrame:
    """``station, timestamp, level, filled``: gaps of up to three days filled with the tide and the surge between their ends.

    Stations without a fit keep their measured rows only.  Their weights are
    joined a second time after the shuffle, so that they don't travel with every row.
    """
    x = series.join(fit, "station", "left")
    surge = (F.col("observed") - fitted_tide(F.col("timestamp"))).alias("surge")
    x = x.select("station", "observed", F.struct("timestamp", surge).alias("_point"))
    x = previous_in_order(x, ["station"], "_point", block_of(F.col("_point.timestamp"), BLOCK_MS), out="_prev")
    x = x.withColumn("timestamp", F.col("_point.timestamp")).join(fit, "station", "left")
    p, c, width = F.col("_prev.timestamp"), F.col("timestamp"), F.lit(BUCKET_MS)
    fills = F.col("weights").isNotNull() & (c - p > width) & (c - p <= LONGEST_FILL_MS)
    begin = F.when(fills, p + width).otherwise(c)
    x = x.withColumn("_t", F.explode(F.sequence(begin, c, width)))
    part = (F.col("_t") - p) / (c - p)
    surge = F.col("_prev.surge") + (F.col("_point.surge") - F.col("_prev.surge")) * part
    measured = F.col("_t") == c
    return x.select("station", F.col("_t").alias("timestamp"), F.when(measured, F.col("observed")).otherwise(fitted_tide(F.col("_t")) + surge).alias("level"),
                    (~measured).alias("filled"))


def storm_surges(split: DataFrame, quantile: float = 0.99, apart_ms: int = 3 * DAY_MS, margin: float = 0.001) -> DataFrame:
    """Times with unusually high surges, one row per storm, from the rows of :func:`tide_and_surge`.

    A surge is high above the station's ``quantile``; high buckets up to
    ``apart_ms`` apart belong to one storm.
    """
    limits = split.groupBy("station").agg(F.percentile("surge", quantile).alias("limit"))
    high = split.join(broadcast_if_small(limits), "station").where(F.col("surge") - F.col("limit") > margin)
    # Sessions close at their gap exactly, so a millisecond more still joins buckets that far apart.
    storms = high.groupBy("station", F.session_window(ms_to_ntz("timestamp"), f"{apart_ms + 1} milliseconds").alias("w")).agg(
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"), F.max("surge").alias("peak_surge")).drop("w")
    day = F.floor(F.col("timestamp") / F.lit(DAY_MS))
    days = storms.withColumn("_day", F.explode(F.sequence(F.floor(F.col("start_ts") / F.lit(DAY_MS)), F.floor(F.col("end_ts") / F.lit(DAY_MS)))))
    inside = split.withColumn("_day", day).join(days, ["station", "_day"]).where(F.col("timestamp").between(F.col("start_ts"), F.col("end_ts")))
    return inside.groupBy("station", "start_ts", "end_ts", "peak_surge").agg(
        F.min(F.when(F.col("peak_surge") - F.col("surge") < margin, F.col("timestamp"))).alias("peak_ts"), F.max("observed").alias("highest_level")).select(
        "station", "start_ts", "end_ts", "peak_ts", "peak_surge", "highest_level")


def level_trend(split: DataFrame, least_days: int = 15) -> DataFrame:
    """``station, months, pairs, trend``: the median yearly rise between equal months of different years, in millimetres."""
    date = ms_to_date("timestamp")
    months = split.groupBy("station", F.year(date).alias("year"), F.month(date).alias("month")).agg(
        F.avg("surge").alias("value"), F.count_distinct(date).alias("days")).where(F.col("days") >= least_days)
    # At most one row per year and calendar month.
    years = months.groupBy("station", "month").agg(F.array_sort(F.collect_list(F.struct("year", "value"))).alias("y"))
    slopes = F.flatten(F.transform("y", lambda a: F.transform(
        F.filter("y", lambda b: b["year"] > a["year"]), lambda b: (b["value"] - a["value"]) / (b["year"] - a["year"]))))
    found = years.select("station", F.size("y").alias("n"), slopes.alias("slopes"))
    counts = found.groupBy("station").agg(F.sum("n").alias("months"))
    trend = found.select("station", F.explode("slopes").alias("slope")).groupBy("station").agg(
        F.count(F.lit(1)).alias("pairs"), F.median("slope").alias("trend"))
    every = split.select("station").distinct()
    return (every.join(counts, "station", "left").join(trend, "station", "left").fillna(0, ["months", "pairs"])
            .select("station", "months", "pairs", "trend"))
