"""Thinning of long series for plotting.

Both methods are decided row by row from the row's index and its series'
length, so thinning is a distributed filter plus a bounded ``explode``;
the series is never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import CHART_POINT_CAP
from gaugeflow.operators.ordering import with_row_index

METHODS = ("stride", "even")


def positions_stride(idx: Column, n: Column, target: int) -> Column:
    """Output positions taken by row ``idx`` of ``n`` under stride thinning.

    ``step = round(n / target)`` with halves up; position ``i`` (``0 ..
    target-1``) shows row ``min(i*step, n-1)``.  So the tail is lost when the
    step rounds down and the last row repeats when it rounds up.
    """
    T = F.lit(target).cast("long")
    step = F.floor((F.lit(2) * n + T) / (F.lit(2) * T)).cast("long")
    last = n - F.lit(1)
    first_tail = F.ceil(last / step).cast("long")
    body = F.when((idx < last) & (F.pmod(idx, step) == 0) & (F.floor(idx / step) < T),
                  F.array(F.floor(idx / step).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    tail = F.when(first_tail <= T - 1, F.sequence(first_tail, T - 1)).otherwise(F.array().cast("array<bigint>"))
    return F.when(idx == last, tail).otherwise(body)


def positions_even(idx: Column, n: Column, target: int) -> Column:
    """Output position of row ``idx`` of ``n`` under even thinning.

    Position ``i`` shows row ``floor(i*(n-1) / (target-1))``; with
    ``n > target`` each row is chosen at most once, and the first and last
    rows always are.
    """
    T1 = F.lit(target - 1).cast("long")
    n1 = n - F.lit(1)
    i = F.floor((idx * T1 + n1 - F.lit(1)) / n1).cast("long")
    hit = (i <= T1) & (F.floor(i * n1 / T1).cast("long") == idx)
    return F.when(hit, F.array(i)).otherwise(F.array().cast("array<bigint>"))


def downsample(series: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: Column,
               target: int = CHART_POINT_CAP, method: str = "stride",
               apply: Column | bool = True) -> DataFrame:
    """Number rows per series in ``order`` and thin series longer than ``target``.

    Adds ``position`` (int, from 0).  Series of at most ``target`` rows, and
    series where ``apply`` is false, keep every row with ``position`` = row
    index.  ``block`` must be non-decreasing in ``order``.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}")
    x = with_row_index(series, keys, order, block, out="_idx", total="_n")
    idx, n = F.col("_idx"), F.col("_n")
    pos = positions_stride(idx, n, target) if method == "stride" else positions_even(idx, n, target)
    apply_col = apply if isinstance(apply, Column) else F.lit(bool(apply))
    chosen = F.when(apply_col & (n > F.lit(target)), pos).otherwise(F.array(idx))
    x = x.withColumn("position", F.explode(chosen))
    return x.withColumn("position", F.col("position").cast("int")).drop("_idx", "_n")
