"""Outlier removal: per-file interquartile fences and the Hampel filter.

Quartiles are exact (linear interpolation between order statistics) via
``percentile``, a partial aggregate whose buffer holds one count per
distinct level of a group; gauge levels are millimetres with at most one
decimal, so that stays small however many rows a file holds.

Rolling medians are taken over frames of rows, not time.  Rows of one series
are put into arrays before they are shuffled, so each reading is moved once and
without its station and file names.  Series of up to ``PART_ROWS`` rows, as most
files are, go to one group each.  Longer ones are cut into parts of about so
many rows; each part also gets the rows around it that its frames reach, so a
single long file is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaugeflow.config import broadcast_if_small
from gaugeflow.functions.levels import is_finite
from gaugeflow.operators.ordering import block_of, with_row_index

FILE_KEYS = ("station", "source_file")
ORDER = ("timestamp_ms", "level")
# Long series are cut between time blocks (one hour).
RAW_BLOCK_MS = 3_600_000
PART_ROWS = 1_000_000
# Values in all frames of a part, which bounds the time of a task when windows are wide.
PART_VALUES = 1_000_000_000
# Rows that are put into arrays together before a shuffle.
PACKED_ROWS = 200_000


def _k(k: float | Column) -> Column:
    return k if isinstance(k, Column) else F.lit(float(k))


def level_profile(df: DataFrame, keys: Sequence[str] = FILE_KEYS, k: float | Column = 3.0,
                  level: str = "level") -> DataFrame:
    """Quartiles, IQR and fences per group, with count, min, max and mean.

    Non-finite levels are ignored.  Quartiles interpolate linearly at
    position ``q*(n-1)`` of the sorted levels, repeated rows counted.
    """
    q = F.percentile(level, [0.25, 0.75])
    p = df.where(is_finite(level)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"), q.alias("_q"),
        F.min(level).alias("min_level"), F.max(level).alias("max_level"), F.avg(level).alias("mean_level"))
    p = p.select(*keys, "row_count", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"),
                 "min_level", "max_level", "mean_level")
    p = p.withColumn("iqr", F.col("q3") - F.col("q1"))
    return p.withColumns({"lower": F.col("q1") - _k(k) * F.col("iqr"),
                          "upper": F.col("q3") + _k(k) * F.col("iqr")})


def iqr_fences(df: DataFrame, keys: Sequence[str] = FILE_KEYS, level: str = "level") -> DataFrame:
    """``keys, q1, q3`` per group (the multiplier is applied later).

    Equal levels are counted first, so that few rows are left to sort.
    """
    q = F.percentile(level, [0.25, 0.75], F.col("_times"))
    return df.groupBy(*keys, level).agg(F.count(F.lit(1)).alias("_times")).groupBy(*keys).agg(q.alias("_q")).select(
        *keys, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))


def inside_fences(level: Column, q1: Column, q3: Column, k: float | Column) -> Column:
    """``q1 - k*iqr <= level <= q3 + k*iqr``, both fences inclusive."""
    iqr = q3 - q1
    return level.between(q1 - _k(k) * iqr, q3 + _k(k) * iqr)


def iqr_filter(df: DataFrame, keys: Sequence[str] = FILE_KEYS, k: float = 3.0, level: str = "level",
               flag: str | None = None) -> DataFrame:
    """Keep finite readings inside their group's fences.

    ``IQR = 0`` keeps only levels equal to Q1, so a stuck sensor keeps
    everything while a single deviating reading is removed.  With ``flag``
    all finite rows are returned and the decision is a boolean column.  The
    fence table has one row per group; it is worked out at once and broadcast
    unless it is large.
    """
    keys = list(keys)
    fin = df.where(is_finite(level))
    fences = broadcast_if_small(iqr_fences(fin, keys, level))
    x = fin.join(fences, keys, "inner")
    keep = inside_fences(F.col(level), F.col("q1"), F.col("q3"), k)
    if flag:
        return x.withColumn(flag, keep).drop("q1", "q3")
    return x.where(keep).drop("q1", "q3")


def _median_of_sorted(arr: Column) -> Column:
    n = F.size(arr)
    lo = F.floor((n - 1) / 2).cast("int")
    hi = F.floor(n / 2).cast("int")
    return (F.get(arr, lo) + F.get(arr, hi)) / F.lit(2.0)


def _median_and_mad(win: Column) -> Column:
    """``struct(median, mad)`` of a sorted array.

    The median is bound to a lambda variable, so it is computed once per
    frame rather than once per element of the deviation array.
    """
    def with_median(w: Column) -> Column:
        def with_m(m: Column) -> Column:
            dev = F.sort_array(F.transform(w, lambda v: F.abs(v - m)))
            return F.struct(m.alias("median"), _median_of_sorted(dev).alias("mad"))

        return F.get(F.transform(F.array(_median_of_sorted(w)), with_m), 0)

    return F.get(F.transform(F.array(win), with_median), 0)


def rolling_median_mad(df: DataFrame, keys: Sequence[str] = FILE_KEYS, half_window: int | str = 50,
                       order: Sequence[str] = ORDER, with_mad: bool = True, level: str = "level",
                       t: str = "timestamp_ms", chunk_rows: int | None = None,
                       block_ms: int = RAW_BLOCK_MS, engine: str = "arrow") -> DataFrame:
    """Centred rolling median (and MAD) over rows ``i-h .. i+h`` of each series.

    Adds ``row_index`` (0-based in ``order``), ``median`` and, with
    ``with_mad``, ``mad``: the median of ``|x - median|`` over the same frame,
    using that frame's own median (unscaled, no 1.4826).  Frames shrink at a
    series' ends and ignore gaps in time.  ``half_window`` may name a column
    holding each series' own half-window (constant within a series).

    Spark has no median over an ordered row frame, so frames are evaluated
    either with NumPy on whole series or parts of them
    (``engine="arrow"``, the default: vectorized, about five times faster)
    or with built-in array functions over a bounded window
    (``engine="sql"``).  Either way a group holds about ``chunk_rows + 2h``
    rows, so memory per task is bounded whatever the file size.
    """
    keys = list(keys)
    if isinstance(half_window, str) and engine != "arrow":
        raise ValueError("a per-series half_window needs engine='arrow'")
    if not isinstance(half_window, str) and int(half_window) < 0:
        raise ValueError("half_window must be >= 0")
    if engine == "arrow":
        x = _with_parts(df.dropna(subset=keys) if keys else df, keys, half_window, t, block_ms, chunk_rows or PART_ROWS)
        return _rolling_arrow(x, keys, half_window, with_mad, level, list(order))
    if engine != "sql":
        raise ValueError("engine must be arrow or sql")
    h = F.lit(int(half_window)).cast("long")
    width = 2 * int(half_window) + 1
    c = F.lit(max(int(chunk_rows or max(4096, 2_000_000 // width)), width)).cast("long")
    x = with_row_index(df, keys, list(order), block_of(t, block_ms), out="row_index")
    idx = F.col("row_index")
    home = F.floor(idx / c).cast("long")
    before = F.floor(F.greatest(idx - h, F.lit(0)) / c).cast("long")
    after = F.floor((idx + h) / c).cast("long")
    x = x.withColumn("_home", home).withColumn("_chunk", F.explode(F.array_distinct(F.array(home, before, after))))
    hw = int(half_window)
    frame = Window.partitionBy(*keys, "_chunk").orderBy("row_index").rowsBetween(-hw, hw)
    x = x.withColumn("_win", F.sort_array(F.collect_list(level).over(frame)))
    x = x.where(F.col("_chunk") == F.col("_home")).drop("_chunk", "_home")
    if not with_mad:
        return x.withColumn("median", _median_of_sorted(F.col("_win"))).drop("_win")
    x = x.withColumn("_mm", _median_and_mad(F.col("_win")))
    return x.withColumns({"median": F.col("_mm.median"), "mad": F.col("_mm.mad")}).drop("_win", "_mm")


def _with_parts(df: DataFrame, keys: list[str], half_window: int | str, t: str, block_ms: int, part_rows: int) -> DataFrame:
    """Deal rows out to parts of their series: ``_part``, ``_first`` (rows of the series before the part's rows) and ``_home``.

    A row near a cut also goes to the parts whose frames reach it, there
    without ``_home``.  Cuts lie between time blocks, so counting the rows of
    each block is enough to place them.
    """
    h = F.max(half_window) if isinstance(half_window, str) else F.lit(int(half_window))
    width = F.lit(2) * F.col("_h") + F.lit(1)
    rows = F.greatest(width, F.least(F.lit(int(part_rows)), F.floor(F.lit(PART_VALUES) / width))).cast("long")
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), h.alias("_h")).withColumn("_rows", rows)
    long = broadcast_if_small(sizes.where(F.col("_n") > F.col("_rows")).drop("_n"))
    reach = long.agg(F.max("_h")).first()[0]
    if reach is None:
        return df.withColumns({"_part": F.lit(0).cast("long"), "_first": F.lit(0).cast("long"), "_home": F.lit(True)})
    # Rows without a time come first.
    block = F.coalesce(block_of(t, block_ms), F.lit(-(1 << 62)))
    near = max(int(reach), 1) - 1
    series = Window.partitionBy(*[F.col(k) for k in keys] or [F.lit(0)])
    held = df.join(long, keys) if keys else df.crossJoin(long)
    blocks = held.groupBy(*keys, "_rows", block.alias("_blk")).agg(F.count(F.lit(1)).alias("_n"))
    blocks = blocks.withColumn("_end", F.sum("_n").over(series.orderBy("_blk"))).withColumn("_begin", F.col("_end") - F.col("_n"))
    back, ahead = series.orderBy("_end").rangeBetween(-near, 0), series.orderBy("_begin").rangeBetween(0, near)
    blocks = blocks.withColumns({"_back": F.min("_blk").over(back), "_skip": F.min("_begin").over(back), "_ahead": F.max("_blk").over(ahead)})
    at = series.orderBy("_blk")
    blocks = blocks.withColumns({"_back": F.coalesce(F.lag("_back").over(at), "_blk"), "_skip": F.coalesce(F.lag("_skip").over(at), "_begin"),
                                 "_ahead": F.coalesce(F.lead("_ahead").over(at), "_blk")})
    parts = blocks.groupBy(*(F.col(k).alias(f"_of_{k}") for k in keys), F.floor(F.col("_begin") / F.col("_rows")).alias("_part")).agg(
        F.min("_blk").alias("_from"), F.max("_blk").alias("_to"), F.min("_back").alias("_back"), F.max("_ahead").alias("_ahead"), F.min("_skip").alias("_first"))
    x = df.withColumn("_blk", block)
    mine = F.col("_blk").between(F.col("_back"), F.col("_ahead"))
    for k in keys:
        mine = mine & (F.col(k) == F.col(f"_of_{k}"))
    x = x.join(broadcast_if_small(parts), mine, "left")
    return x.select(*df.columns, F.coalesce("_part", F.lit(0)).alias("_part"), F.coalesce("_first", F.lit(0)).alias("_first"),
                    F.coalesce(F.col("_blk").between(F.col("_from"), F.col("_to")), F.lit(True)).alias("_home"))


def in_arrays(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows with equal ``by`` columns as few rows, whose other columns are arrays.

    Rows that lie near each other share an array.  Ahead of a shuffle by these
    columns this saves most of its bytes, as their values are no longer repeated.
    """
    by, rest = list(by), [c for c in df.columns if c not in by]
    schema = T.StructType([df.schema[c] for c in by] + [T.StructField(c, T.ArrayType(df.schema[c].dataType)) for c in rest])
    most = PACKED_ROWS

    def pack(batches):
        import numpy as np
        import pyarrow as pa

        def arrays(held):
            rows = pa.Table.from_batches(held).combine_chunks()
            groups = rows.select(by).append_column("_place", pa.array(np.arange(len(rows)))).group_by(by, use_threads=False).aggregate([("_place", "list")])
            groups = groups.combine_chunks()
            place = groups["_place_list"].combine_chunks()
            sorted_rows = rows.select(rest).take(place.flatten()).combine_chunks()
            lists = [pa.ListArray.from_arrays(place.offsets, sorted_rows[c].combine_chunks()) for c in rest]
            return pa.table([*(groups[c] for c in by), *lists], names=[*by, *rest]).to_batches()

        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= most:
                yield from arrays(held)
                held, n = [], 0
        if n:
            yield from arrays(held)

    return df.mapInArrow(pack, schema)


def _rolling_arrow(x: DataFrame, keys: list[str], half_window: int | str, with_mad: bool,
                   level: str, order: list[str]) -> DataFrame:
    """Rolling medians of the rows of :func:`_with_parts`."""
    by = [*keys, "_part", "_first"]
    names = [c for c in x.columns if c not in ("_part", "_first", "_home")]
    stats = ["median", "mad"] if with_mad else ["median"]
    out_schema = T.StructType([x.schema[c] for c in names] + [T.StructField("row_index", T.LongType())] + [T.StructField(c, T.DoubleType()) for c in stats])

    # Everything the executors run is defined here, so it is shipped with the
    # task and needs no import of this package on the workers.
    def frame_stats(levels, home, h):
        """Median (and MAD) of frames ``i-h .. i+h`` of a sorted chunk, for home rows.

        ``levels`` holds the chunk's rows in order, including the halo rows of
        the neighbouring chunks; frames are cut at the array's ends, which are
        the series' ends wherever no halo exists.
        """
        import numpy as np
        from numpy.lib.stride_tricks import sliding_window_view

        n = len(levels)
        med = np.full(n, np.nan)
        mad = np.full(n, np.nan)
        width = 2 * h + 1
        full = np.zeros(n, dtype=bool)
        if n >= width:
            full[h:n - h] = True
        full &= home
        rows = np.nonzero(full)[0]
        step = max(1, 2_000_000 // width)  # frames copied at a time, whatever the window
        for begin in range(0, len(rows), step):
            part = rows[begin:begin + step]
            frames = sliding_window_view(levels, width)[part - h]
            m = np.median(frames, axis=1)
            med[part] = m
            if with_mad:
                mad[part] = np.median(np.abs(frames - m[:, None]), axis=1)
        for i in np.nonzero(home & ~full)[0]:
            w = levels[max(i - h, 0):min(i + h, n - 1) + 1]
            m = np.median(w)
            med[i] = m
            if with_mad:
                mad[i] = np.median(np.abs(w - m))
        return med, mad

    def per_part(arrays):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        rows = pa.table({c: arrays[c].combine_chunks().flatten() for c in arrays.column_names if c not in by})
        rows = rows.take(pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in order if c not in by], null_placement="at_start"))
        home = rows["_home"].to_numpy()
        h = (arrays if half_window in by else rows)[half_window][0].as_py() if isinstance(half_window, str) else int(half_window)
        found = dict(zip(("median", "mad"), frame_stats(rows[level].to_numpy().astype(np.float64), home, h)))
        index = np.flatnonzero(home)
        rows = rows.take(pa.array(index))

        def everywhere(value):
            some = pa.repeat(value, min(len(index), 10_000))
            return pa.chunked_array([some[:len(index) - a] for a in range(0, len(index), 10_000)])

        columns = {c: everywhere(arrays[c][0]) if c in by else rows[c] for c in names}
        columns["row_index"] = pa.array(arrays["_first"][0].as_py() + index)
        return pa.table(columns | {c: pa.array(found[c][index], from_pandas=True) for c in stats})

    return in_arrays(x, by).groupBy(*by).applyInArrow(per_part, out_schema)


def hampel_filter(df: DataFrame, keys: Sequence[str] = FILE_KEYS, half_window: int = 50, k: float = 3.0,
                  order: Sequence[str] = ORDER, flag: str | None = None, **kw) -> DataFrame:
    """Keep a row if ``mad = 0`` or ``|level - median| <= k*mad`` over its frame.

    One pass: frames are built from all input rows, including those that end
    up dropped.  Outliers are dropped, not replaced.  With ``flag`` every row
    is returned with the decision as a boolean column.
    """
    x = rolling_median_mad(df, keys, half_window, order, True, **kw)
    keep = (F.col("mad") == 0) | (F.abs(F.col("level") - F.col("median")) <= F.lit(float(k)) * F.col("mad"))
    x = x.withColumn(flag, keep) if flag else x.where(keep)
    return x.drop("row_index", "median", "mad")


def clean_two_stage(df: DataFrame, keys: Sequence[str] = FILE_KEYS, iqr_k: float = 3.0,
                    hampel_k: float = 3.0, half_window: int = 50) -> DataFrame:
    """The documented cleaning: per-group IQR fences, then Hampel over the survivors."""
    survivors = iqr_filter(df, keys, iqr_k)
    return hampel_filter(survivors, keys, half_window, hampel_k)


def removed_per_stage(df: DataFrame, keys: Sequence[str] = FILE_KEYS, iqr_k: float = 3.0,
                      hampel_k: float = 3.0, half_window: int = 50) -> DataFrame:
    """Rows in, removed by the IQR stage and removed by the Hampel stage, per group."""
    keys = list(keys)
    fin = df.where(is_finite("level"))
    stage1 = iqr_filter(fin, keys, iqr_k, flag="_iqr_keep")
    survivors = stage1.where("_iqr_keep").drop("_iqr_keep")
    stage2 = hampel_filter(survivors, keys, half_window, hampel_k, flag="_h_keep")
    a = stage1.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_in"),
                                  F.count_if(~F.col("_iqr_keep")).alias("removed_iqr"))
    b = stage2.groupBy(*keys).agg(F.count_if(~F.col("_h_keep")).alias("removed_hampel"))
    return a.join(b, keys, "left").fillna(0, ["removed_hampel"])
