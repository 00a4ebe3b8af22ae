"""Reading the text tables and saving intermediate results in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_FILE = 100_000


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where the setting is missing, a local master gets a temporary folder; any
    other master needs the setting, because executors do not share local disks.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    root = tempfile.mkdtemp(prefix="llm-shared-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def saved(df: DataFrame, name: str, rows: int | None = None, split: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the written table.

    The written copy cuts the lineage and survives the loss of any executor.
    Where the caller knows about how many ``rows`` there are, small tables go
    to few files instead of one for each shuffle partition.  Readers that want
    one value of the last column, ``split``, read the files of that value only.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    if rows is not None:
        df = df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_FILE))
    df.write.parquet(path, partitionBy=split)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")
