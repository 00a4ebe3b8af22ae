"""Order-dependent helpers that never put a whole series into one task.

A window ``partitionBy(series).orderBy(time)`` sends each series to a single
task; one busy station can hold a third of all rows.  These helpers cut each
series into time blocks, run the window inside ``(series, block)`` and
stitch blocks together with a small per-block table (one row per block),
whose own window is cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.timecols import col_of


def _by(keys: Sequence[str], *extra: str) -> Window:
    cols = [*keys, *extra]
    return Window.partitionBy(*cols) if cols else Window.partitionBy(F.lit(0))


def block_of(t: Column | str, block_ms: int | Column) -> Column:
    """Block number of a time value: ``floor(t / block_ms)``."""
    t = col_of(t)
    b = block_ms.cast("long") if isinstance(block_ms, Column) else F.lit(int(block_ms)).cast("long")
    return ((t - F.pmod(t, b)) / b).cast("long")


def _with_block(df: DataFrame, block: Column | None) -> DataFrame:
    return df if block is None else df.withColumn("_blk", F.coalesce(block, F.lit(0).cast("long")))


def previous_in_order(df: DataFrame, keys: Sequence[str], t: str, block: Column | None,
                      out: str = "prev") -> DataFrame:
    """Add ``out``: the previous value of ``t`` within each series, ordered by ``t``.

    ``block`` groups rows into contiguous time blocks (it must be
    non-decreasing in ``t``).  The first row of a block takes the last value
    of the nearest earlier non-empty block; the series' first row gets null.
    With ``None``, ``df`` has its blocks in the column ``_blk``, which stays.
    The per-block table is a partial aggregate of the input (one row per
    block), so the window's sort runs once.
    """
    keys = list(keys)
    x = _with_block(df, block)
    last = x.groupBy(*keys, "_blk").agg(F.max(t).alias("_blk_last"))
    last = last.select(*keys, "_blk", F.lag("_blk_last").over(_by(keys).orderBy("_blk")).alias("_prev_last"))
    x = x.withColumn(out, F.lag(t).over(_by(keys, "_blk").orderBy(t)))
    x = x.join(last, [*keys, "_blk"], "inner")
    return x.withColumn(out, F.coalesce(F.col(out), F.col("_prev_last"))).drop("_prev_last", *([] if block is None else ["_blk"]))


def with_row_index(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: Column | None,
                   out: str = "row_index", total: str | None = None, weight: Column | None = None) -> DataFrame:
    """Add ``out``: 0-based position of each row within its series in ``order``.

    ``block`` must be non-decreasing in ``order``; with ``None`` it is the column ``_blk``.  Rows are numbered inside
    ``(series, block)``; each block's offset is the running count of earlier
    blocks from a one-row-per-block partial aggregate of the input.  With
    ``total`` the series' row count is added too.  With ``weight`` (a
    non-negative integer per row) each row stands for that many consecutive
    positions and ``out`` is the position of its last one.
    """
    keys = list(keys)
    x = _with_block(df, block)
    if weight is not None:
        x = x.withColumn("_wt", weight.cast("long"))
    size = F.count(F.lit(1)) if weight is None else F.sum("_wt")
    counts = x.groupBy(*keys, "_blk").agg(size.alias("_cnt"))
    earlier = _by(keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    cols = [*keys, "_blk", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off")]
    if total:
        cols.append(F.sum("_cnt").over(_by(keys)).alias(total))
    counts = counts.select(*cols)
    ordered = _by(keys, "_blk").orderBy(*order)
    if weight is None:
        x = x.withColumn("_rn", F.row_number().over(ordered))
    else:
        x = x.withColumn("_rn", F.sum("_wt").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    x = x.join(counts, [*keys, "_blk"], "inner")
    x = x.withColumn(out, (F.col("_off") + F.col("_rn") - 1).cast("long"))
    return x.drop("_blk", "_off", "_rn", "_wt")
