"""Mix sources to target weights by drawing each document's number of copies from a Poisson distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.storage import saved, table

BROADCAST_SOURCES = 100_000  # one short row each: some tens of MB at most
PART_MEAN = 500.0  # larger means are drawn as sums of parts, where exp(-mean) is still a normal double

# Distribution function of a Poisson variable with mean ``part_mean``, at 0, 1, 2, ...
POISSON_STEPS = """
aggregate(
    sequence(1, cast(ceil(part_mean + 12 * sqrt(part_mean)) as int) + 20),
    named_struct('p', exp(-part_mean), 'total', exp(-part_mean), 'steps', array(exp(-part_mean))),
    (a, k) -> named_struct('p', a.p * part_mean / k, 'total', a.total + a.p * part_mean / k,
                           'steps', concat(a.steps, array(a.total + a.p * part_mean / k))),
    a -> a.steps)
"""


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, size: float | None = None) -> DataFrame:
    """Per source: its documents and the mean number of copies of each that meets the target weights.

    ``weights`` default to the same weight for every source present; a source
    that they leave out gets none.  ``size`` is the expected number of rows of
    the mixture, by default that of the input.
    """
    spark = docs.sparkSession
    counts = docs.groupBy(F.col("source").cast("string").alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        counts = counts.withColumn("weight", F.lit(1.0))
    else:
        targets = spark.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        counts = counts.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    whole = docs.agg(F.count("*").alias("rows")) if size is None else spark.range(1).select(F.lit(float(size)).alias("rows"))
    total = counts.agg(F.sum("weight").alias("total"))
    return (counts.crossJoin(F.broadcast(total)).crossJoin(F.broadcast(whole))  # one row each
            .select("source", "n", (F.col("weight") / F.col("total") * F.col("rows") / F.col("n")).alias("rate")))


def copies(key: Column, seed: int) -> Column:
    """Number of copies: the inverse Poisson distribution at a uniform number hashed from ``key``.

    Uses the columns ``parts`` and ``steps`` of the document's source.
    """
    uniform = lambda part: F.shiftrightunsigned(F.xxhash64(key, F.lit(seed), part), 11) / F.lit(float(2**53))
    return F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0),
                       lambda n, part: n + F.size(F.filter(F.col("steps"), lambda step: step <= uniform(part))))


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, size: float | None = None, seed: int = 17) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights, in a global random order.

    A document's number of copies depends only on its ``doc_id`` (its text
    where that is null), the seed and its source's rate, so a lost task
    repeats the same draw.  Null sources form one source.  All columns of
    ``docs`` are returned unchanged, whatever their names; repeated rows are
    drawn alike; an empty table gives an empty one.
    """
    rates = saved(source_rates(docs, weights, size)
                  .withColumn("parts", F.ceil(F.col("rate") / PART_MEAN).cast("int")).where("parts > 0")
                  .withColumn("part_mean", F.col("rate") / F.col("parts"))
                  .select(F.col("source").alias("rated"), "parts", F.expr(POISSON_STEPS).alias("steps")), "rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    key = F.when(F.col("doc.doc_id").isNull(), F.xxhash64("doc.text")).otherwise(F.xxhash64("doc.doc_id"))
    drawn = (docs.select(F.struct("*").alias("doc"))
             .join(rates, F.col("doc.source").cast("string").eqNullSafe(F.col("rated")))
             .select("doc", key.alias("key"), copies(key, seed).alias("n")).where("n > 0")
             .select("doc", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"), "key"))
    place = F.xxhash64(F.col("key"), F.col("copy"), F.lit(seed + 1))
    return drawn.select("doc", place.alias("place")).repartition("place").sortWithinPartitions("place").select("doc.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents mixed to equal weights of their sources."""
    return mix(table(spark, root, "documents"))
