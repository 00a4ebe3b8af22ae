"""Log-file scans: raw ``date time level`` lines to readings.

Input is a DataFrame of lines, ``path, line_no, line`` (one row per line of
each file, as ``spark.read.text`` plus ``_metadata.file_path`` would give).
Every line is judged by column expressions alone; file-level rules (a
strict scan fails a whole file on one bad timestamp) come from a
``groupBy(path)`` partial aggregate joined back, never from a window over a
whole file.

Three dialects:

* ``strict``: exactly three single-space-separated fields, an ASCII decimal
  level, ``dd.MM.yyyy HH:mm:ss.SSS`` time; an impossible timestamp on an
  otherwise valid line fails its file; times after 2000-01-01 only.
* ``lenient``: strips a byte-order mark and white space, skips blank and
  ``#`` lines, splits on any white space, ignores extra tokens, the
  fraction of a second is optional; bad lines are dropped one by one.
* ``legacy``: as lenient, but the fraction is required, a byte-order mark is
  not removed and there is no year-2000 floor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.config import DAY_MS, FLOOR_MS, spread
from gaugeflow.functions.levels import parse_decimal

MODES = ("strict", "lenient", "legacy")
GAUGE_ROOT = "/data/gauges/"
_BOM = "\ufeff"  # byte-order mark
# What the pattern below takes for white space; trimming by characters is far faster than by a pattern.
_BLANKS = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_WS = r"(?U)\s+"


def station_of(path: Column, root: str = GAUGE_ROOT) -> Column:
    """The folder right after ``root`` in a file path (the station code)."""
    import re

    return F.regexp_extract(path, re.escape(root) + r"([^/]+)/", 1)


def base_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def once(value: Column) -> Column:
    """``value``, computed a single time per row.

    Plain projections are copied into every later use; a generator's output is not.
    """
    return F.explode(F.array(value))


def parse_timestamp(date: Column, time: Column, fraction: str = "required") -> Column:
    """``dd.MM.yyyy`` and ``HH:mm:ss.SSS`` (fraction ``required``, ``optional`` or
    ``forbidden``) to epoch milliseconds in UTC; null unless a real date and time."""
    frac = {"required": r"\.\d{3}", "optional": r"(\.\d{3})?", "forbidden": ""}[fraction]
    shape = date.rlike(r"^\d{2}\.\d{2}\.\d{4}\z") & time.rlike(r"^\d{2}:\d{2}:\d{2}" + frac + r"\z")
    d = F.try_to_date(date, "dd.MM.yyyy")
    hh = F.substring(time, 1, 2).cast("int")
    mm = F.substring(time, 4, 2).cast("int")
    ss = F.substring(time, 7, 2).cast("int")
    ms = F.coalesce(F.substring(time, 10, 3).try_cast("int"), F.lit(0))
    ok = shape & d.isNotNull() & (hh < 24) & (mm < 60) & (ss < 60)
    value = (F.unix_date(d).cast("long") * F.lit(DAY_MS) + hh.cast("long") * F.lit(3_600_000)
             + mm.cast("long") * F.lit(60_000) + ss.cast("long") * F.lit(1000) + ms.cast("long"))
    return F.when(ok, value)


def _file_fields(lines: DataFrame, root: str) -> list[Column]:
    return [station_of(F.col("path"), root).alias("station"), base_name(F.col("path")).alias("source_file")]


def strict_candidates(lines: DataFrame) -> DataFrame:
    """Every line of the strict dialect with its verdict.

    Adds ``candidate`` (three fields, first non-empty, numeric level),
    ``timestamp_ms``, ``level`` and ``bad_time`` (a candidate whose date and
    time do not parse).
    """
    text = F.when(F.col("line_no") == 1, F.regexp_replace("line", "^" + _BOM, "")).otherwise(F.col("line"))
    x = spread(lines).select("path", "line_no", once(F.split(text, " ", -1)).alias("_p"))
    parts = F.col("_p")
    x = x.select("path", "line_no", F.size(parts).alias("_n"), F.get(parts, 0).alias("_d"),
                 F.get(parts, 1).alias("_t"), parse_decimal(F.get(parts, 2)).alias("level"))
    candidate = (F.col("_n") == 3) & (F.col("_d") != "") & F.col("level").isNotNull()
    ts = parse_timestamp(F.col("_d"), F.col("_t"), "required")
    return x.select(
        "path", "line_no",
        F.coalesce(candidate, F.lit(False)).alias("candidate"),
        ts.alias("timestamp_ms"),
        "level",
    ).withColumn("bad_time", F.col("candidate") & F.col("timestamp_ms").isNull())


def file_status(lines: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Per-file outcome of the strict scan.

    ``line_count``, ``empty``, ``failed`` (some candidate line has an
    impossible timestamp), ``parsed_rows`` (candidates after 2000-01-01; 0
    when failed) and ``first_bad_line``.  With ``paths`` (a one-column
    DataFrame of requested paths) every requested path gets a row, including
    paths without lines.
    """
    c = strict_candidates(lines)
    agg = c.groupBy("path").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.coalesce(F.max("bad_time"), F.lit(False)).alias("failed"),
        F.count_if(F.col("candidate") & (F.col("timestamp_ms") > F.lit(FLOOR_MS))).alias("_ok"),
        F.min(F.when(F.col("bad_time"), F.col("line_no"))).alias("first_bad_line"),
    )
    if paths is not None:
        agg = paths.select("path").distinct().join(agg, "path", "left")
    return agg.select(
        "path",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        F.col("line_count").isNull().alias("empty"),
        F.coalesce(F.col("failed"), F.lit(False)).alias("failed"),
        F.when(F.coalesce(F.col("failed"), F.lit(False)), F.lit(0)).otherwise(F.coalesce(F.col("_ok"), F.lit(0)))
        .cast("long").alias("parsed_rows"),
        F.col("first_bad_line").cast("long"),
    )


def parse_strict(lines: DataFrame, root: str = GAUGE_ROOT) -> DataFrame:
    """Readings of the strict dialect; failed files give no rows."""
    c = strict_candidates(lines)
    failed = c.groupBy("path").agg(F.max("bad_time").alias("failed")).where("failed").select("path")
    ok = c.where(F.col("candidate") & (F.col("timestamp_ms") > F.lit(FLOOR_MS)))
    ok = ok.join(failed, "path", "left_anti")
    return ok.select("path", "line_no", *_file_fields(ok, root), "timestamp_ms", "level")


def _tokens(lines: DataFrame, strip_bom: bool) -> DataFrame:
    text = F.col("line")
    if strip_bom:
        text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^" + _BOM, "")).otherwise(text)
    text = F.btrim(text, F.lit(_BLANKS))
    keep = (text != "") & ~text.startswith("#")
    return spread(lines).select("path", "line_no", once(F.when(keep, F.split(text, _WS, -1))).alias("_tok"))


def parse_lenient(lines: DataFrame, root: str = GAUGE_ROOT, legacy: bool = False) -> DataFrame:
    """Readings of the lenient (or, with ``legacy``, the legacy) dialect."""
    t = _tokens(lines, strip_bom=not legacy)
    tok = F.col("_tok")
    t = t.where(F.size(tok) >= 3).select("path", "line_no", F.get(tok, 0).alias("_d"), F.get(tok, 1).alias("_t"),
                                         F.get(tok, 2).alias("_v"))
    ts = parse_timestamp(F.col("_d"), F.col("_t"), "required" if legacy else "optional")
    level = parse_decimal(F.col("_v"))
    # Without this, the filters below would parse each time and level again.
    x = t.select("path", "line_no", once(F.struct(ts.alias("timestamp_ms"), level.alias("level"))).alias("_r"))
    x = x.select("path", "line_no", "_r.*")
    x = x.where(F.col("timestamp_ms").isNotNull() & F.col("level").isNotNull())
    if not legacy:
        x = x.where(F.col("timestamp_ms") > F.lit(FLOOR_MS))
    return x.select("path", "line_no", *_file_fields(x, root), "timestamp_ms", "level")


def parse_logs(lines: DataFrame, mode: str = "strict", root: str = GAUGE_ROOT) -> DataFrame:
    """Parse log lines in one of :data:`MODES`."""
    if mode == "strict":
        return parse_strict(lines, root)
    if mode == "lenient":
        return parse_lenient(lines, root)
    if mode == "legacy":
        return parse_lenient(lines, root, legacy=True)
    raise ValueError(f"mode must be one of {MODES}")


def plain_path(uri: Column) -> Column:
    """The path that a user would name for a file's URI: decoded, and without ``file:`` for local files."""
    return F.regexp_replace(F.url_decode(F.regexp_replace(uri, r"\+", "%2B")), "^file:(//)?(?=/)", "")


def _underscored_files(spark: SparkSession, folders: list[str]) -> list[str]:
    """Log files below ``folders`` whose names begin with ``_`` or ``.``, which Spark's readers pass over."""
    jvm, conf, found = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), []
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            uri = files.next().getPath().toString()
            name = uri.rsplit("/", 1)[-1]
            # Names without an extension and checksums are marks that file systems and jobs leave.
            if name[0] in "_." and "." in name[1:] and not name.endswith(".crc"):
                found.append(uri)
    return found


def _read_streamed(spark: SparkSession, uris: list[str]) -> DataFrame:
    """``path, line_no, line`` of some files, read line by line in tasks."""
    def read(batches):
        import io
        import itertools

        import pandas as pd
        from pyarrow import fs

        for uri in (u for b in batches for u in b["uri"]):
            path = uri.removeprefix("file:")
            source, inner = (fs.LocalFileSystem(), path) if path != uri else fs.FileSystem.from_uri(uri)
            with source.open_input_stream(inner) as raw:
                lines = enumerate(io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="\n"), 1)
                while some := list(itertools.islice(lines, 50_000)):
                    yield pd.DataFrame({"path": path, "line_no": [n for n, _ in some], "line": [x.removesuffix("\n") for _, x in some]})

    paths = spark.createDataFrame([(u,) for u in uris], "uri string").repartition(min(len(uris), 1000))
    return paths.mapInPandas(read, "path string, line_no long, line string")


def read_log_files(spark: SparkSession, paths: list[str] | str, recursive: bool = False,
                   line_end: str | None = None) -> DataFrame:
    """Read text log files as ``path, line_no, line``.

    With ``recursive`` all files below the given folders are read.  Lines end
    at a line feed, a carriage return or both, or only at ``line_end``.

    Line numbers come from the byte offset order inside each file: lines are
    numbered with a row index over ``(path, offset)`` blocks, so large files
    are spread over tasks.  Use this for real log folders; the scans above
    accept any DataFrame of the same shape.
    """
    from gaugeflow.operators.ordering import with_row_index

    df = spark.read.text(paths, lineSep=line_end, recursiveFileLookup=recursive).select(
        plain_path(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    # Within a split, monotonically increasing ids follow file order.
    df = with_row_index(df, ["path"], ["_start", "_mid"], F.col("_start"), out="_idx")
    df = df.select("path", (F.col("_idx") + 1).alias("line_no"), "line")
    hidden = _underscored_files(spark, [paths] if isinstance(paths, str) else paths) if recursive else []
    return df.unionByName(_read_streamed(spark, hidden)) if hidden else df
