"""Store and series summaries: ranges, years, counts, latest buckets, previews.

All of these are single partial aggregates (or a bounded top-k per key);
none needs the data in time order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.buckets import bucket_start
from gaugeflow.functions.levels import is_finite
from gaugeflow.functions.timecols import date_label, ms_to_date
from gaugeflow.operators.selection import valid_readings


def date_range(df: DataFrame) -> DataFrame:
    """First and last valid reading of the whole store (nulls when there is none)."""
    v = valid_readings(df)
    a = v.agg(F.min("timestamp_ms").alias("first_ts"), F.max("timestamp_ms").alias("last_ts"))
    return a.select(date_label("first_ts").alias("first_date"), date_label("last_ts").alias("last_date"),
                    "first_ts", "last_ts")


def available_years(df: DataFrame) -> DataFrame:
    """Distinct UTC years holding valid readings, ascending."""
    y = valid_readings(df).select(F.year(ms_to_date("timestamp_ms")).alias("year")).distinct()
    return y.orderBy("year")


def series_ranges(df: DataFrame, keys: Sequence[str] = ("station",), requested_end: str | None = None) -> DataFrame:
    """First and last valid reading per series, as times and ``dd.MM.yyyy`` dates.

    With ``requested_end`` (a date), ``end_gap_ms`` is the midnight after it
    minus the last reading (negative when the data run past it).
    """
    from gaugeflow.config import DAY_MS
    from gaugeflow.functions.timecols import date_ms, parse_date_literal

    a = valid_readings(df).groupBy(*keys).agg(F.min("timestamp_ms").alias("first_ts"),
                                              F.max("timestamp_ms").alias("last_ts"))
    a = a.select(*keys, "first_ts", "last_ts", date_label("first_ts").alias("first_date"),
                 date_label("last_ts").alias("last_date"))
    if requested_end is not None:
        end = date_ms(parse_date_literal(requested_end)) + DAY_MS
        a = a.withColumn("end_gap_ms", F.lit(end).cast("long") - F.col("last_ts"))
    return a


def store_summary(df: DataFrame, keys: Sequence[str] = ("station",)) -> DataFrame:
    """Row count, finite rows and level extremes per series and for the whole table.

    The whole-table row has null keys.  Extremes are over finite levels, 0.0
    when there are none.  One ``rollup`` aggregate computes both levels.
    """
    fin = is_finite("level")
    lvl = F.when(fin, F.col("level"))
    a = df.rollup(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(fin).alias("finite_rows"),
        F.coalesce(F.min(lvl), F.lit(0.0)).alias("min_level"), F.coalesce(F.max(lvl), F.lit(0.0)).alias("max_level"),
        F.grouping_id().alias("_g"))
    # Keep per-series rows and the grand total, not intermediate subtotals.
    full = (1 << len(keys)) - 1
    return a.where((F.col("_g") == 0) | (F.col("_g") == full)).drop("_g")


def count_buckets(df: DataFrame, freq: str = "10min", keys: Sequence[str] = ("station",)) -> DataFrame:
    """Number of distinct non-empty buckets per series."""
    return df.groupBy(*keys).agg(F.count_distinct(bucket_start("timestamp_ms", freq)).alias("buckets"))


def latest_buckets(df: DataFrame, n: int = 10, freq: str = "10min", keys: Sequence[str] = ("station",)) -> DataFrame:
    """The ``n`` newest non-empty buckets per series with count and mean; rank 1 is newest.

    Buckets are aggregated first (partial aggregation), then ranked per
    series; the rank window sees one row per bucket, and Spark's window
    group limit keeps only the top ``n`` per task before the shuffle.
    """
    keys = list(keys)
    b = valid_readings(df).groupBy(*keys, bucket_start("timestamp_ms", freq).alias("timestamp")).agg(
        F.count(F.lit(1)).alias("count"), F.avg("level").alias("mean"))
    w = Window.partitionBy(*keys).orderBy(F.col("timestamp").desc())
    r = b.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return r.select(*keys, F.col("rank").cast("int"), "timestamp", "count", "mean")


def recent_bucket_counts(df: DataFrame, days: int = 30, width_ms: int = 600_000,
                         keys: Sequence[str] = ("station",)) -> DataFrame:
    """Buckets over all data and over the exact last ``days`` days before each
    series' last reading (unaligned), with the readings in that period."""
    keys = list(keys)
    v = valid_readings(df).withColumn("_b", F.floor(F.col("timestamp_ms") / F.lit(width_ms)).cast("long"))
    last = v.groupBy(*keys).agg(F.max("timestamp_ms").alias("last_ts"))
    x = v.join(last, keys, "inner")
    recent = F.col("timestamp_ms") >= F.col("last_ts") - F.lit(days * 86_400_000)
    return x.groupBy(*keys, "last_ts").agg(
        F.count_distinct("_b").alias("buckets_all"),
        F.count_distinct(F.when(recent, F.col("_b"))).alias("buckets_30d"),
        F.count_if(recent).alias("readings_30d"))


def latest_bucket_vs_last(df: DataFrame, width_ms: int = 600_000, keys: Sequence[str] = ("station",)) -> DataFrame:
    """The newest bucket of each series against its last reading."""
    keys = list(keys)
    v = valid_readings(df)
    last = v.groupBy(*keys).agg(F.max("timestamp_ms").alias("last_ts")).withColumn(
        "last_bucket", F.col("last_ts") - F.pmod(F.col("last_ts"), F.lit(width_ms)))
    x = v.join(last, keys, "inner").where(F.col("timestamp_ms") >= F.col("last_bucket"))
    return x.groupBy(*keys, "last_ts", "last_bucket").agg(
        F.count(F.lit(1)).alias("last_count"), F.avg("level").alias("last_mean")).select(
        *keys, "last_ts", "last_bucket", (F.col("last_ts") - F.col("last_bucket")).alias("lag_ms"),
        "last_count", "last_mean")


def preview(df: DataFrame, n: int = 3) -> DataFrame:
    """Any ``n`` rows, to check that a load worked."""
    return df.limit(n)
