"""Bucket statistics: the core aggregation of every chart.

One ``groupBy(series, bucket)`` with partial (map-side) aggregation, so the
shuffle carries one small row per task and bucket, whatever the skew of the
series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.buckets import bucket_start, period_end_label
from gaugeflow.functions.timecols import col_of, iso_label
from gaugeflow.operators.ordering import block_of

STATS = ("mean", "std", "min", "max", "count")
TEN_DAYS_MS = 864_000_000
SORTED_ROWS = 1_000_000  # readings that a task sorts, on average
PERIOD_END_FREQUENCIES = ("week", "month", "quarter", "year")


def stats_aggs(level: str = "level") -> list[Column]:
    """Mean, sample standard deviation (null for one reading), min, max and count."""
    return [
        F.avg(level).alias("mean"),
        F.stddev_samp(level).alias("std"),
        F.min(level).alias("min"),
        F.max(level).alias("max"),
        F.count(F.lit(1)).alias("count"),
    ]


def bucket_stats(df: DataFrame, keys: Sequence[str], bucket: Column, out: str = "timestamp",
                 level: str = "level") -> DataFrame:
    """Statistics per ``(keys, bucket)``; one row per non-empty bucket."""
    return df.groupBy(*keys, bucket.alias(out)).agg(*stats_aggs(level))


def resample(df: DataFrame, freq: str | Column, keys: Sequence[str] = ("station",),
             t: str = "timestamp_ms", level: str = "level") -> DataFrame:
    """Bucket statistics at a chart frequency (see :func:`bucket_start`)."""
    return bucket_stats(df, keys, bucket_start(t, freq), level=level)


def resample_in_blocks(df: DataFrame, freq: str, keys: Sequence[str], block_ms: int, t: str = "timestamp_ms",
                       level: str = "level") -> DataFrame:
    """:func:`resample` for buckets that hold few readings, with the time block of each bucket in ``_blk``.

    Partial statistics of such buckets take more room than the readings, so
    the readings themselves are dealt out by series and block.  Windows and
    joins on series and block then need no further shuffle.  There are as many
    partitions as it takes for one to be sorted in memory.
    """
    x = df.select(*keys, level, bucket_start(t, freq).alias("timestamp"))
    parts = max(df.sparkSession.sparkContext.defaultParallelism, x.count() // SORTED_ROWS + 1)
    x = x.withColumn("_blk", block_of("timestamp", block_ms)).repartition(parts, *keys, "_blk")
    return x.groupBy(*keys, "_blk", "timestamp").agg(*stats_aggs(level))


def rollup_minutes(df: DataFrame, keys: Sequence[str] = ("station",), t: str = "timestamp_ms",
                   level: str = "level", width_ms: int = 600_000) -> DataFrame:
    """Ten-minute values as statistics of per-minute statistics.

    Mean is the unweighted mean of minute means, std the sample standard
    deviation of the non-null minute stds, min and max of the minute extremes
    and count the sum of minute counts.  This differs from direct ten-minute
    statistics on purpose.
    """
    minutes = resample(df, "minute", keys, t, level)
    ten = (F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(width_ms))).alias("timestamp")
    return minutes.groupBy(*keys, ten).agg(
        F.avg("mean").alias("mean"),
        F.stddev_samp("std").alias("std"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.sum("count").cast("long").alias("count"),
    )


def resample_period_end(df: DataFrame, keys: Sequence[str] = ("station",),
                        freqs: Sequence[str] = PERIOD_END_FREQUENCIES, t: str = "timestamp_ms",
                        level: str = "level") -> DataFrame:
    """End-labelled weeks (Sunday), months, quarters and years in one scan.

    Each reading is paired with its label at every frequency and all of them
    are aggregated in a single ``groupBy(keys, freq, timestamp)``; the partial
    aggregate runs before the shuffle, so the extra pairs never cross the
    network.
    """
    labels = F.array(*[F.struct(F.lit(f).alias("freq"), period_end_label(t, f).alias("timestamp"))
                       for f in freqs])
    x = df.select(*keys, level, F.explode(labels).alias("_p"))
    return x.groupBy(*keys, F.col("_p.freq").alias("freq"), F.col("_p.timestamp").alias("timestamp")).agg(
        *stats_aggs(level))


def resample_from_origin(df: DataFrame, keys: Sequence[str] = ("station",), width_ms: int = TEN_DAYS_MS,
                         t: str = "timestamp_ms", level: str = "level") -> DataFrame:
    """Fixed-width bins counted from 00:00 UTC of each series' first reading.

    The origin table has one row per series.
    """
    keys = list(keys)
    day = 86_400_000
    origin = df.groupBy(*keys).agg(F.min(t).alias("_first")).select(
        *keys, (F.col("_first") - F.pmod(F.col("_first"), F.lit(day))).alias("_origin"))
    x = df.join(origin, keys, "inner")
    off = F.col(t) - F.col("_origin")
    bucket = F.col("_origin") + (off - F.pmod(off, F.lit(width_ms)))
    return bucket_stats(x, keys, bucket, level=level)


def legacy_series(stats: DataFrame, min_count: int = 2) -> DataFrame:
    """Legacy presentation: drop buckets with fewer than ``min_count`` readings,
    label with ISO time and rename the statistics."""
    return (stats.where(F.col("count") >= min_count)
            .withColumn("time", iso_label("timestamp"))
            .withColumnsRenamed({"mean": "mean_level", "std": "std_level"}))


def with_sigma_band(series: DataFrame) -> DataFrame:
    """Add ``upper = mean + std``, ``lower = mean - std`` (null with either) and ``time_s``."""
    return series.withColumns({
        "time_s": col_of("timestamp").cast("double") / F.lit(1000.0),
        "upper": F.col("mean") + F.col("std"),
        "lower": F.col("mean") - F.col("std"),
    })
