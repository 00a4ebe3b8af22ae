"""Near-duplicates among embedding vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.graph import components, linked, local_roots
from gaugeflow.llm.storage import saved, table

LEAST_PASSES = 16
WINDOW = 256  # vectors that each is compared with in a pass, at least
DENSE_BITS = 2  # how many more leading bits a pair must share where vectors lie densely
CODE_BITS = 48
SLACK = 1e-5  # more than the rounding error of a cosine in single precision


def usable(rows: DataFrame) -> DataFrame:
    """Rows (id, label, x) with finite vectors that are not zero."""
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    label = F.col("label").cast("string") if "label" in rows.columns else F.lit(None).cast("string")
    return rows.select(F.col("vec_id").cast("long").alias("id"), label.alias("label"), x.alias("x")).where(
        F.col("id").isNotNull() & F.col("x").isNotNull() & ~bad & F.exists("x", lambda v: v != 0))


def matrix(column) -> np.ndarray:
    return np.array([np.asarray(x) for x in column], np.float64)


def from_bytes(column, kind: type = np.float64) -> np.ndarray:
    """Vectors of one length that :func:`to_bytes` has packed; far cheaper to pass on than lists."""
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1).astype(np.float64)


def to_bytes(x: np.ndarray, kind: type = np.float64) -> list[bytes]:
    return [row.tobytes() for row in x.astype(kind)]


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps tiny and huge vectors in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def choose_passes(size: int, threshold: float, recall: float = 0.999) -> int:
    """How many sorted passes over ``size`` vectors find a pair at the threshold with this chance.

    A pair meets in a pass if it shares so many leading bits that few others lie between.
    """
    bits = max(0.0, math.log2(max(size, 1) / WINDOW) + DENSE_BITS)
    meet = (1 - math.acos(min(max(threshold, -1.0), 1.0)) / math.pi) ** bits
    return LEAST_PASSES if meet == 1 else max(LEAST_PASSES, math.ceil(math.log(1 - recall) / math.log1p(-meet)))


def sorted_pass_links(items: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of neighbours in several orders whose cosine reaches the threshold, but for rounding.

    Each pass sorts vectors of one label and size by a string of random
    hyperplane bits and compares each with the next ``WINDOW`` ones.  The
    largest label sets the number of passes.  A task returns each vector with
    the smallest one it is connected to, and the rows at both ends of its
    range, which then meet those of the ranges beside it.
    """
    passes = choose_passes(items.groupBy("label").count().agg(F.max("count")).first()[0] or 0, threshold)
    order = ["turn", "label", "size", "code", "id"]

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["x"].map(len)):
                x = unit(matrix(part["x"]))
                packed = to_bytes(x, np.float32)
                for i in range(passes):
                    planes = np.random.default_rng([i, size]).standard_normal((size, CODE_BITS))
                    code = (x @ planes > 0) @ (1 << np.arange(CODE_BITS, dtype=np.int64)[::-1])
                    yield pd.DataFrame({"turn": i, "label": part["label"], "size": size, "code": code, "id": part["id"], "x": packed})

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})]
        for _, part in group.groupby(["turn", "label", "size"]):
            x, ids = np.frombuffer(b"".join(part["x"]), np.float32).reshape(len(part), -1), part["id"].to_numpy()
            a, b = [], []
            for i in range(0, len(x), WINDOW):
                left, right = np.nonzero(np.triu(x[i:i + WINDOW] @ x[i:i + 2 * WINDOW].T >= threshold - SLACK, 1))
                a.append(left + i)
                b.append(right + i)
            root = local_roots(len(x), np.concatenate(a), np.concatenate(b))
            tied = root != np.arange(len(x))
            out.append(pd.DataFrame({"a": ids[tied], "b": ids[root[tied]]}))
        return pd.concat(out)

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def ends(rows: pd.DataFrame, first: int) -> pd.DataFrame:
            return rows.assign(a=None, b=None, range=TaskContext.get().partitionId(), place=np.arange(first, first + len(rows)))

        rest, done = None, 0
        for batch in batches:
            if done < WINDOW:
                yield ends(batch.head(WINDOW - done), done)
            group = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            yield compared(group).assign(**dict.fromkeys([*order, "x", "range", "place"]))
            rest, done = group.tail(WINDOW), done + len(batch)
        if done > WINDOW:
            new = min(WINDOW, done - WINDOW)
            yield ends(rest.tail(new), done - new)

    columns = "turn int, label string, size int, code long, id long, x binary"
    spread = items.mapInPandas(codes, columns).repartitionByRange(*order).sortWithinPartitions(*order)
    found = saved(spread.mapInPandas(neighbours, f"a long, b long, {columns}, range int, place long"), "sorted-neighbours")
    ends = found.where("place is not null")
    sizes = sorted(ends.groupBy("range").agg(F.max("place") + 1).collect())  # one row per task
    starts = np.cumsum([0, *(n for _, n in sizes)])
    begin = {r: int(at) for (r, _), at in zip(sizes, starts)}
    borders = starts[1:-1]

    def at_borders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            place = batch["range"].map(begin).to_numpy(np.int64) + batch["place"].to_numpy(np.int64)
            low, high = np.searchsorted(borders, place - WINDOW, "right"), np.searchsorted(borders, place + WINDOW, "right")
            rows = np.repeat(np.arange(len(batch)), high - low)
            border = np.arange(len(rows)) - np.repeat(np.cumsum(high - low) - high, high - low)
            yield batch.iloc[rows][[*order, "x"]].assign(border=border)

    across = (ends.mapInPandas(at_borders, f"{columns}, border long").groupBy("border")
              .applyInPandas(lambda group: compared(group.sort_values(order)), "a long, b long"))
    return found.where("a is not null").select("a", "b").unionByName(across)


def near_vectors(rows: DataFrame, threshold: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row (vec_id, label, embedding).

    Two vectors are linked if their labels are equal and their cosine reaches
    the threshold.  Vectors that are null, zero or not finite, and rows without
    a label, have no links.  Equal vectors count as one item with a weight.
    Sorted passes find the groups; inside a group all pairs are compared, so
    dense groups lose no links to the window.
    """
    good = usable(rows).where("label is not null")
    good = saved(good.withColumn("key", F.xxhash64("label", F.transform("x", lambda v: v + 0.0))), "vectors")
    items = good.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("weight"), F.any_value("label").alias("label"), F.any_value("x").alias("x"))
    items = saved(items, "different-vectors")
    roots = components(sorted_pass_links(items.select("id", "label", "x"), threshold))
    groups = roots.unionByName(roots.select(F.col("root").alias("id"), "root").distinct())

    def similar(left: list, right: list) -> np.ndarray:
        return unit(matrix(left)) @ unit(matrix(right)).T >= threshold

    found = linked(items.join(groups, "id").select("id", "root", "weight", F.col("x").alias("content")), similar)
    result = items.select("key", "id", "weight").join(found, "id", "left").select(
        "key", F.coalesce("root", "id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    per_row = good.select("id", "key").join(result, "key").groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id")).join(per_row, F.col("vec_id") == F.col("id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all embeddings, compared within their labels."""
    return near_vectors(table(spark, root, "embeddings"))
