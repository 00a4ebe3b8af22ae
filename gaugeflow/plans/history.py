"""The readings store over time: what every import added and removed, and any past state.

An import removes stored rows of its station within its file's time range.  So
each row lives from the file entry that added it to the first later entry whose
range covers it.  With both ends known, the store before or after any request
is a selection of rows, and no import has to be replayed one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.config import DAY_MS, materialize
from gaugeflow.functions.buckets import bucket_start, label
from gaugeflow.operators.gaps import mark_gaps_for
from gaugeflow.operators.ordering import with_row_index
from gaugeflow.operators.selection import valid_readings
from gaugeflow.plans.imports import STORE_COLUMNS, lowest_seq, replace_import


def day_number(t: Column) -> Column:
    return F.floor(t / F.lit(DAY_MS)).cast("long")


def effective_extents(per_entry: DataFrame) -> DataFrame:
    """``station, lo, hi, seq`` of the file entries that add at least one row."""
    return per_entry.where(~F.col("failed") & (F.col("kept_rows") >= 1)).select("station", "lo", "hi", "seq")


def with_lifetimes(stored: DataFrame, incoming: DataFrame, extents: DataFrame) -> DataFrame:
    """All rows that were ever in the store, with ``seq`` and ``gone``.

    ``seq`` is the file entry that added a row (:func:`lowest_seq` for rows of
    ``stored``), ``gone`` the one that removed it, null while it is there.
    Entries are looked up by station and day, one row each, so a row is never
    multiplied.
    """
    rows = stored.select(*STORE_COLUMNS).withColumn("seq", lowest_seq()).unionByName(incoming.select(*STORE_COLUMNS, "seq"))
    days = F.explode(F.sequence(day_number(F.col("lo")), day_number(F.col("hi"))))
    later = extents.select("station", "lo", "hi", "seq", days.alias("_day")).groupBy("station", "_day").agg(
        F.array_sort(F.collect_list(F.struct("seq", "lo", "hi"))).alias("_later"))
    x = rows.withColumn("_day", day_number(F.col("timestamp_ms"))).join(later, ["station", "_day"], "left")
    removes = F.filter("_later", lambda e: (e["seq"] > F.col("seq")) & F.col("timestamp_ms").between(e["lo"], e["hi"]))
    return x.select(*STORE_COLUMNS, "seq", F.get(removes, 0)["seq"].alias("gone"))


def import_run_log(stored: DataFrame, lines: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per file entry of the documented import: what it read, cleaned away, replaced and added.

    ``store_rows`` is the size of the whole store after the entry.
    """
    _, per_entry, incoming = replace_import(stored, lines, requests, hampel=True, with_incoming=True)
    gone = with_lifetimes(stored, incoming, effective_extents(per_entry)).where("gone is not null")
    replaced = gone.groupBy(F.col("gone").alias("seq")).agg(F.count(F.lit(1)).alias("replaced_rows"))
    log = materialize(per_entry.join(replaced, "seq", "left").fillna(0, ["replaced_rows"]))
    day = day_number(F.unix_millis("requested_at"))
    log = log.withColumn("requested_at", F.col("seq.requested_at"))
    for rows, total in (("kept_rows", "_in"), ("replaced_rows", "_out")):
        log = with_row_index(log, [], ["seq"], day, out=total, weight=F.col(rows))
    return log.select(
        "request_id", (F.col("pos") + 1).cast("int").alias("entry"), "path",
        F.when(F.col("failed"), F.lit("error")).otherwise(F.lit("ready")).alias("status"), "raw_rows",
        F.col("removed_iqr").alias("iqr_removed"), F.col("removed_hampel").alias("hampel_removed"),
        F.col("kept_rows").alias("added_rows"), "replaced_rows",
        (F.lit(stored.count()) + F.col("_in") - F.col("_out")).alias("store_rows"))


def request_versions(per_entry: DataFrame) -> DataFrame:
    """``station, request_id, request, version``: a station's requests in order, from 1."""
    order = Window.partitionBy("station").orderBy("request")
    request = F.struct("seq.requested_at", "seq.request_id")
    touched = effective_extents(per_entry).select("station", request.alias("request")).distinct()
    return touched.select("station", F.col("request.request_id").alias("request_id"), "request", F.row_number().over(order).alias("version"))


def daily_versions(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Daily statistics of each station after every request that touched it; version 0 is the state before the first.

    ``rows`` comes from :func:`with_lifetimes`.  Rows with the same lifetime are
    summed up per day first, so a reading is read once however many states hold it.
    """
    request = {c: F.when(F.col(c).isNotNull(), F.struct(f"{c}.requested_at", f"{c}.request_id")) for c in ("seq", "gone")}
    parts = valid_readings(rows).groupBy(
        "station", bucket_start("timestamp_ms", "day").alias("timestamp"), request["seq"].alias("born"), request["gone"].alias("died")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("level").alias("mean"), F.var_pop("level").alias("var"), F.min("level").alias("min"), F.max("level").alias("max"))
    born = versions.select("station", F.col("request").alias("born"), F.col("version").alias("from"))
    died = versions.select("station", F.col("request").alias("died"), F.col("version").alias("to"))
    last = versions.groupBy("station").agg(F.max("version").alias("last"))
    parts = (parts.join(last, "station").join(born, ["station", "born"], "left").join(died, ["station", "died"], "left")
             .withColumns({"from": F.coalesce("from", F.lit(0)), "to": F.coalesce(F.col("to") - 1, "last")}).where("from <= to"))
    held = parts.withColumn("version", F.explode(F.sequence("from", "to"))).groupBy("station", "version", "timestamp").agg(
        F.sum("n").alias("count"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.collect_list(F.struct("n", "mean", "var")).alias("parts"))
    squares = F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["n"] * (p["var"] + (p["mean"] - F.col("mean")) * (p["mean"] - F.col("mean"))))
    std = F.when(F.col("count") > 1, F.when(F.col("min") == F.col("max"), F.lit(0.0)).otherwise(F.sqrt(squares / (F.col("count") - 1))))
    return held.select("station", "version", "timestamp", "mean", std.alias("std"), "min", "max", "count")


def request_history(stored: DataFrame, lines: DataFrame, requests: DataFrame) -> DataFrame:
    """The daily chart series of every station that a request touched, ``before`` and ``after`` that request."""
    _, per_entry, incoming = replace_import(stored, lines, requests, with_incoming=True)
    versions = materialize(request_versions(per_entry))
    series = materialize(daily_versions(with_lifetimes(stored, incoming, effective_extents(per_entry)), versions))
    marked = mark_gaps_for(series, ["station", "version"], "day").withColumn("datetime", label("timestamp", "day"))
    # The state after one request is the state before the next.
    shown = versions.select("station", "request_id", F.explode(F.array(
        F.struct(F.lit("before").alias("state"), (F.col("version") - 1).alias("version")),
        F.struct(F.lit("after").alias("state"), F.col("version").alias("version")))).alias("x")).select("station", "request_id", "x.*")
    return marked.join(shown, ["station", "version"]).select(
        "request_id", "station", "state", "timestamp", "datetime", "mean", "std", "min", "max", "count")
