"""Constants shared by all jobs and a session factory for local runs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Readings must lie strictly after 2000-01-01T00:00:00Z (epoch milliseconds).
FLOOR_MS = 946_684_800_000
DAY_MS = 86_400_000

# Chart point cap for the finest frequencies.
CHART_POINT_CAP = 10_000


def session(app_name: str = "gaugeflow", cores: int | str = "*", shuffle_partitions: int = 8,
            checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a local session configured the way the jobs expect.

    On a cluster, create the session with your own launcher instead; the jobs
    only rely on adaptive execution being on and on ``spark.checkpoint.dir``
    naming a shared folder when they need to cut lineage.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for staging tables and streaming checkpoints.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when set;
    otherwise, with a local master, a ``_gaugeflow`` folder inside the SQL
    warehouse.  Other masters need the setting: executors share no local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_gaugeflow")
    return root


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under :func:`shared_root` for one run of a job."""
    return os.path.join(shared_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared folder (see :func:`shared_root`) as the checkpoint folder if none is."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return spark.sparkContext.getCheckpointDir()


def materialize(df):
    """Checkpoint ``df`` to the shared folder and continue from the saved copy.

    Used where one intermediate result (typically an aggregated series, far
    smaller than the raw readings) feeds several branches of a plan: without
    it, every branch would rescan and re-aggregate the input.  The reliable
    checkpoint survives the loss of executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def is_small(df, limit: int = 64_000_000) -> bool:
    """Whether all rows of ``df`` take at most ``limit`` bytes, so that a join may broadcast them."""
    from pyspark.sql import functions as F

    size = F.lit(16 * len(df.columns))
    for name, kind in df.dtypes:
        if kind == "string":
            size = size + F.coalesce(F.octet_length(name), F.lit(0))
    return (df.agg(F.sum(size)).first()[0] or 0) <= limit


def broadcast_if_small(df):
    """Save the short side of a join, and have it broadcast if it :func:`is_small`.

    Spark guesses the size of an aggregate from its input, so without this the
    long side would be shuffled to meet a few rows.
    """
    df = materialize(df)
    return df.hint("broadcast") if is_small(df) else df


def spread(df):
    """Spread rows over the cluster's cores before heavy per-row work.

    Only when the input has fewer partitions than the default parallelism
    (a small table stored as one row group); large inputs already arrive in
    many splits and are left as they are, so no shuffle is added at scale.
    Streams are left as they arrive.
    """
    if df.isStreaming:
        return df
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
