"""Kalman filter over a station's whole series, run block by block.

The level is taken as a random walk that is measured with noise.  What a block
of readings does to the filter depends on its start only through the variance
and the level there, as a linear map of (variance, 1, level) up to a common
factor.  So blocks are summarised next to each other, a short pass over the
summaries finds where each block starts, and all blocks are then filtered at once.
Sparse stations have few readings a day, so many blocks share a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.config import DAY_MS, materialize
from gaugeflow.operators.ordering import block_of

PROCESS_NOISE = 0.01  # growth of the variance per second
MEASUREMENT_NOISE = 1.0
GROUP_ROWS = 200_000  # readings that are handed to Python together, on average


def kalman_levels(readings: DataFrame, process_noise: float = PROCESS_NOISE, measurement_noise: float = MEASUREMENT_NOISE,
                  block_ms: int = DAY_MS) -> DataFrame:
    """``station, timestamp_ms, filtered, variance``: the filter's state after the last reading of each time.

    The first reading sets the level, with the variance of one measurement.
    Readings of one time are applied one after another, repeated rows each
    time; gaps add no rows.  Levels must be finite.
    """
    rows = materialize(readings.select("station", "timestamp_ms", "level", block_of("timestamp_ms", block_ms).alias("block")))
    q, r = process_noise / 1000, measurement_noise

    groups = rows.count() // GROUP_ROWS + 1

    def group() -> Column:
        return F.pmod(F.xxhash64("station", "block"), F.lit(groups)).alias("group")

    def in_order(rows: pd.DataFrame) -> Iterator[tuple[tuple, list[tuple[int, float]]]]:
        """The readings of each block, under its station and number."""
        for key, block in rows.sort_values(["timestamp_ms", "level"]).groupby(["station", "block"], dropna=False, sort=False):
            yield key, list(zip(block["timestamp_ms"].tolist(), block["level"].tolist()))

    def summaries(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([summary(*x) for x in in_order(rows)])

    def summary(key: tuple, block: list[tuple[int, float]]) -> tuple:
        """The linear map of a block: its variance is (vv * v + v1) / (dv * v + d1), its level likewise, counted from ``base``."""
        vv, v1, dv, d1, xx, xv, x1 = 1.0, 0.0, 0.0, 1.0, 1.0, 0.0, 0.0
        base = first = last = None
        for t, level in block:
            if base is None:
                base, first, last = level, t, t
            grown = q * (t - last)
            vv, v1 = vv + grown * dv, v1 + grown * d1
            xv, x1 = xv + vv * (level - base) / r, x1 + v1 * (level - base) / r
            dv, d1, last = dv + vv / r, d1 + v1 / r, t
            if dv > 1e100:  # only the ratios matter
                vv, v1, dv, d1, xx, xv, x1 = (x / dv for x in (vv, v1, dv, d1, xx, xv, x1))
        return *key, first, last, base, vv, v1, dv, d1, xx, xv, x1

    def starts(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        """The state before each block of a station; the first has none."""
        out, state = [], (None, None, None)
        for b in blocks.sort_values("block").itertuples(index=False):
            out.append((key[0], b.block, *state))
            last, x, v = state
            if last is None:
                state = b.last, b.base + b.xv / b.dv, b.vv / b.dv
            else:
                v += q * (b.first - last)
                below = b.dv * v + b.d1
                state = b.last, b.base + (b.xx * (x - b.base) + b.xv * v + b.x1) / below, (b.vv * v + b.v1) / below
        return pd.DataFrame(out, columns=["station", "block", "last", "x", "v"]).astype({"last": "Int64", "x": float, "v": float})

    def filtered(rows: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        begin = {(b.station, b.block): (b.last, b.x, b.v) for b in starts.astype({"last": object}).itertuples(index=False)}
        out = [(key[0], t, *state) for key, block in in_order(rows) for t, state in states(block, *begin[key]).items()]
        return pd.DataFrame(out, columns=["station", "timestamp_ms", "filtered", "variance"])

    def states(block: list[tuple[int, float]], last: int | None, x: float, v: float) -> dict[int, tuple[float, float]]:
        """Level and variance after the last reading of each time."""
        out = {}
        if pd.isna(last):
            last = None
        for t, level in block:
            if last is None:
                x, v = level, r
            else:
                v += q * (t - last)
                gain = v / (v + r)
                x, v = x + gain * (level - x), v * (1 - gain)
            last, out[t] = t, (x, v)
        return out

    numbers = ", ".join(f"{c} double" for c in ("base", "vv", "v1", "dv", "d1", "xx", "xv", "x1"))
    maps = rows.groupBy(group()).applyInPandas(summaries, f"station string, block long, first long, last long, {numbers}")
    begun = maps.groupBy("station").applyInPandas(starts, "station string, block long, last long, x double, v double")
    return (rows.groupBy(group()).cogroup(begun.groupBy(group()))
            .applyInPandas(filtered, "station string, timestamp_ms long, filtered double, variance double"))
