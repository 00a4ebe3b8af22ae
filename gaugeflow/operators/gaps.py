"""Gap detection and gap markers on bucket series.

A series is one row per non-empty bucket (``timestamp`` plus statistics) per
key.  Gaps are found from the distance to the previous bucket, computed by
:func:`previous_in_order`, so no series is processed in a single task.
Markers are generated next to the bucket that ends the gap in the same pass
(one ``explode``), never by a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.config import materialize
from gaugeflow.functions.buckets import gap_rule
from gaugeflow.operators.ordering import block_of, previous_in_order, with_row_index
from gaugeflow.operators.resample import resample, resample_in_blocks

# Buckets per time block in the ordered helpers (bounds the rows a single
# window task sees).
BLOCK_BUCKETS = 4096

def _lit(v: int | Column) -> Column:
    return v.cast("long") if isinstance(v, Column) else F.lit(int(v)).cast("long")


def series_block(t: str | Column, width: int | Column) -> Column:
    """Time block of a bucket series: ``BLOCK_BUCKETS`` nominal widths per block."""
    return block_of(t, _lit(width) * F.lit(BLOCK_BUCKETS).cast("long"))


def chart_buckets(readings: DataFrame, freq: str, keys: Sequence[str]) -> DataFrame:
    """Bucket statistics for the gap steps below; seconds are dealt out in the blocks that those steps use."""
    if freq == "second":
        return resample_in_blocks(readings, freq, keys, gap_rule(freq).width * BLOCK_BUCKETS)
    return resample(readings, freq, keys)


def with_previous(series: DataFrame, keys: Sequence[str], width: int | Column,
                  t: str = "timestamp") -> DataFrame:
    """Add ``prev`` (previous bucket of the same series) and ``diff``."""
    block = None if "_blk" in series.columns else series_block(t, width)
    x = previous_in_order(series, keys, t, block, out="prev")
    return x.withColumn("diff", F.col(t) - F.col("prev"))


def find_gaps(series: DataFrame, keys: Sequence[str], width: int | Column, threshold: int | Column,
              max_fill: int | Column, t: str = "timestamp") -> DataFrame:
    """One row per gap: ``prev_ts, next_ts, diff, kind`` (short or long).

    A gap is a distance to the previous bucket strictly above ``threshold``;
    it is short up to ``max_fill`` and long beyond.
    """
    x = with_previous(series.select(*keys, t), keys, width, t)
    return x.where(F.col("diff") > _lit(threshold)).select(
        *keys,
        F.col("prev").alias("prev_ts"),
        F.col(t).alias("next_ts"),
        F.col("diff"),
        F.when(F.col("diff") <= _lit(max_fill), F.lit("short")).otherwise(F.lit("long")).alias("kind"),
    )


def marker_count(diff: Column, width: int | Column, threshold: int | Column, max_fill: int | Column) -> Column:
    """Number of markers inserted before a bucket ``diff`` after the previous one."""
    w, thr, fill = _lit(width), _lit(threshold), _lit(max_fill)
    short = F.greatest(F.ceil(diff / w).cast("long") - F.lit(1), F.lit(0).cast("long"))
    return (F.when(diff.isNull() | (diff <= thr), F.lit(0).cast("long"))
            .when(diff <= fill, short).otherwise(F.lit(1).cast("long")))


def marker_time(j: Column, prev: Column, diff: Column, width: int | Column, max_fill: int | Column) -> Column:
    """Time of the ``j``-th (0-based) marker after ``prev``."""
    return F.when(diff <= _lit(max_fill), prev + (j + F.lit(1)) * _lit(width)).otherwise(
        prev + F.floor(diff / F.lit(2)).cast("long"))


def _group_row(keys: Sequence[str], series_cols: Sequence[str], types: dict, t: str, j: Column,
               m: Column, width, max_fill) -> list[Column]:
    """Columns of item ``j`` of a bucket's group: markers ``0..m-1``, then the bucket."""
    is_bucket = j == m
    cols = []
    for c in series_cols:
        if c == t:
            cols.append(F.when(is_bucket, F.col(t))
                        .otherwise(marker_time(j, F.col("prev"), F.col("diff"), width, max_fill)).alias(c))
        elif c == "count":
            cols.append(F.when(is_bucket, F.col(c)).otherwise(F.lit(0).cast(types[c])).alias(c))
        else:
            cols.append(F.when(is_bucket, F.col(c)).otherwise(F.lit(None).cast(types[c])).alias(c))
    return [*keys, *cols]


def mark_gaps(series: DataFrame, keys: Sequence[str], width: int | Column, threshold: int | Column,
              max_fill: int | Column, t: str = "timestamp") -> DataFrame:
    """Insert gap markers between buckets.

    For consecutive buckets ``p < c`` with ``d = c - p``: when
    ``threshold < d <= max_fill`` one marker per missing bucket at
    ``p + i*width`` (``i = 1 .. ceil(d/width) - 1``); when ``d > max_fill``
    one marker at ``p + d div 2``, which may fall off the grid.  Markers carry
    null statistics and ``count = 0``.  Nothing is added before the first or
    after the last bucket.  Extra columns of ``series`` are kept on buckets
    and null on markers.  Each bucket emits its preceding markers and itself
    with one ``explode`` of an integer sequence (code-generated, no lambdas).
    """
    keys = list(keys)
    x = with_previous(series, keys, width, t)
    other = [c for c in series.columns if c not in (*keys, "_blk")]
    x = x.withColumn("_m", marker_count(F.col("diff"), width, threshold, max_fill))
    x = x.withColumn("_j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_m"))))
    return x.select(*_group_row(keys, other, dict(series.dtypes), t, F.col("_j"), F.col("_m"), width, max_fill))


def _numbered_in_blocks(series: DataFrame, keys: list[str], width: int | Column, threshold: int | Column,
                        max_fill: int | Column, t: str) -> DataFrame:
    """Add ``prev``, ``diff``, ``_m`` (markers before the bucket), ``_p`` (position) and ``_n`` (rows of the series).

    For series that are dealt out in blocks: one table with a row per block
    holds both the last bucket and the number of rows before it.  So the
    readings are dealt out twice, which takes less room than a saved copy.
    """
    def markers(diff: Column) -> Column:
        return marker_count(diff, width, threshold, max_fill)

    inside = Window.partitionBy(*keys, "_blk").orderBy(t)
    x = series.withColumn("prev", F.lag(t).over(inside))
    x = x.withColumn("_rows", markers(F.col(t) - F.col("prev")) + 1)
    blocks = x.groupBy(*keys, "_blk").agg(F.min(t).alias("_first"), F.max(t).alias("_last"), F.sum("_rows").alias("_rows"))
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    blocks = blocks.withColumn("_before", F.lag("_last").over(whole.orderBy("_blk")))
    blocks = blocks.withColumn("_lead", markers(F.col("_first") - F.col("_before")))
    rows = F.col("_lead") + F.col("_rows")
    upto = F.sum(rows).over(whole.orderBy("_blk").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    blocks = blocks.select(*keys, "_blk", "_before", (upto - F.col("_rows")).alias("_skip"), F.sum(rows).over(whole).alias("_n"))
    x = x.withColumn("_p", F.sum("_rows").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - 1)
    x = x.join(blocks, [*keys, "_blk"]).withColumns({"prev": F.coalesce("prev", "_before"), "_p": F.col("_p") + F.col("_skip")})
    x = x.withColumn("diff", F.col(t) - F.col("prev")).withColumn("_m", markers(F.col("diff")))
    return x.drop("_blk", "_rows", "_before", "_skip")


def mark_and_thin(series: DataFrame, keys: Sequence[str], width: int | Column, threshold: int | Column,
                  max_fill: int | Column, target: int, method: str = "stride", apply: Column | bool = True,
                  t: str = "timestamp") -> DataFrame:
    """Gap markers, positions and thinning in one pass, generating only kept rows.

    Equivalent to :func:`mark_gaps` followed by numbering the rows of each
    series in time order and thinning series longer than ``target`` (see
    :mod:`gaugeflow.operators.downsample`), but markers are never
    materialized: every bucket knows the positions ``[p - m, p]`` of its ``m``
    markers and itself from a weighted running count, works out which output
    positions fall in that range, and emits just those rows.  A per-second
    chart with millions of markers thus costs as much as its buckets.
    Adds ``position`` (int).
    """
    if method not in ("stride", "even"):
        raise ValueError("method must be stride or even")
    keys = list(keys)
    other = [c for c in series.columns if c not in (*keys, "_blk")]
    if "_blk" in series.columns:
        x = _numbered_in_blocks(series, keys, width, threshold, max_fill, t)
    else:
        x = with_previous(series, keys, width, t)
        x = x.withColumn("_m", marker_count(F.col("diff"), width, threshold, max_fill))
        # The numbering reads these rows twice (block totals and running counts);
        # saving them once keeps the previous-bucket step from running twice.
        x = with_row_index(materialize(x), keys, [t], series_block(t, width), out="_p", total="_n", weight=F.col("_m") + 1)
    lo, hi, n = F.col("_p") - F.col("_m"), F.col("_p"), F.col("_n")
    T = F.lit(int(target)).cast("long")
    one = F.lit(1).cast("long")
    empty = F.array().cast("array<bigint>")

    def seq(a: Column, b: Column) -> Column:
        return F.when(a <= b, F.sequence(a, b)).otherwise(empty)

    apply_col = apply if isinstance(apply, Column) else F.lit(bool(apply))
    thin = apply_col & (n > T)
    if method == "stride":
        step = F.floor((F.lit(2) * n + T) / (F.lit(2) * T)).cast("long")
        body = seq(F.ceil(lo / step).cast("long"),
                   F.least(F.floor(F.least(hi, n - 2) / step).cast("long"), T - one))
        tail = F.when(hi == n - one, seq(F.ceil((n - one) / step).cast("long"), T - one)).otherwise(empty)
        positions = F.concat(body, tail)
        row_of = F.least(F.col("position") * step, n - one)
    else:
        t1, n1 = T - one, n - one
        positions = seq(F.ceil(lo * t1 / n1).cast("long"),
                        F.least(F.ceil((hi + one) * t1 / n1).cast("long") - one, t1))
        row_of = F.floor(F.col("position") * n1 / t1).cast("long")
    x = x.withColumn("_thin", thin)
    x = x.withColumn("position", F.explode(F.when(F.col("_thin"), positions).otherwise(seq(lo, hi))))
    row = F.when(F.col("_thin"), row_of).otherwise(F.col("position"))
    x = x.withColumn("_j", row - (F.col("_p") - F.col("_m")))
    cols = _group_row(keys, other, dict(series.dtypes), t, F.col("_j"), F.col("_m"), width, max_fill)
    return x.select(*cols, F.col("position").cast("int").alias("position"))


def mark_gaps_for(series: DataFrame, keys: Sequence[str], freq: str, t: str = "timestamp") -> DataFrame:
    """:func:`mark_gaps` with the chart rules of a frequency."""
    r = gap_rule(freq)
    return mark_gaps(series, keys, r.width, r.threshold, r.max_fill, t)


def break_markers(series: DataFrame, keys: Sequence[str], threshold: int | Column, width: int | Column,
                  t: str = "timestamp") -> DataFrame:
    """Development-style breaks: before every bucket more than ``threshold``
    after the previous one, one row with null time, null statistics and
    ``count = 0``.

    Adds ``_order`` (the time of the bucket each row belongs to) and
    ``_kind`` (0 for a break, 1 for a bucket) for later numbering; a break
    sorts right before the bucket that ends the gap.
    """
    keys = list(keys)
    x = with_previous(series, keys, width, t)
    other = [c for c in series.columns if c not in keys]
    types = dict(series.dtypes)
    brk = [F.lit(0).cast(types[c]).alias(c) if c == "count"
           else (F.lit("").alias(c) if types[c] == "string" else F.lit(None).cast(types[c]).alias(c))
           for c in other]
    this = F.struct(*[F.col(c).alias(c) for c in other], F.lit(1).alias("_kind"))
    gap = F.struct(*brk, F.lit(0).alias("_kind"))
    rows = F.when(F.col("diff") > _lit(threshold), F.array(gap, this)).otherwise(F.array(this))
    return x.select(*keys, F.col(t).alias("_order"), F.explode(rows).alias("_r")).select(
        *keys, "_order", "_r.*")


def trim_trailing_empty(series: DataFrame, keys: Sequence[str], t: str = "timestamp") -> DataFrame:
    """Drop rows after the last bucket with a non-null mean, per series.

    Markers never end a series, so this only removes buckets whose every
    reading had no value.  The cut-off table has one row per series.
    """
    keys = list(keys)
    last = series.groupBy(*keys).agg(F.max(F.when(F.col("mean").isNotNull(), F.col(t))).alias("_last"))
    return series.join(last, keys, "inner").where(F.col(t) <= F.col("_last")).drop("_last")
