"""Groups of linked items: connected components, and all links within candidate groups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.storage import saved

TILE = 512  # items on each side of one comparison


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest one that it is connected to by the pairs (a, b)."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        apart = root[a] != root[b]
        if not apart.any():
            break
        a, b = a[apart], b[apart]
    while (root[root] != root).any():
        root = root[root]
    return root


def components(edges: DataFrame) -> DataFrame:
    """(id, root) for every item of ``edges`` (a, b) that has a smaller one in its connected component.

    Alternates two steps that hang neighbours below the smallest item known
    around them, until all components are stars.  No task gathers a component.
    """
    def lowest(e: DataFrame) -> DataFrame:
        return e.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))

    edges, before = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = lowest(large)
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = saved(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "edges")


def links(items: DataFrame, similar: Callable[[list, list], np.ndarray]) -> DataFrame:
    """All links between items of one candidate group: (id, links, root).

    ``items`` has the columns id, root (of the candidate group), weight and
    content.  ``similar`` compares two lists of contents and gives a matrix of
    booleans.  Large groups are cut into tiles that meet pair by pair, so a
    task holds two tiles at most and a pair of items is compared once.
    ``links`` adds up the weights of the linked items; rows of one id are
    summed by :func:`linked`.  ``root`` is the smallest item reached within a tile.
    """
    sizes = items.groupBy("root").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("id"), F.col("tiles"))
    rows = (items.join(sizes, "root").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    # Small groups share a task: they are told apart inside it.
    batch = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("root"), F.lit(4096))).otherwise(F.col("root"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in group.sort_values(["root", "id"]).groupby("root", sort=False):
            ids, weight, own = part["id"].to_numpy(), part["weight"].to_numpy(), part["own"].to_numpy()
            left, right = np.flatnonzero(own == part["low"].iloc[0]), np.flatnonzero(own == part["high"].iloc[0])
            content = list(part["content"])
            near = similar([content[i] for i in left], [content[i] for i in right])
            same = part["low"].iloc[0] == part["high"].iloc[0]
            if same:
                np.fill_diagonal(near, False)
            count = np.zeros(len(ids), np.int64)
            count[left] += near @ weight[right]
            if not same:
                count[right] += weight[left] @ near
            a, b = np.nonzero(near)
            out.append(pd.DataFrame({"id": ids, "links": count, "root": ids[local_roots(len(ids), left[a], right[b])]}))
        return pd.concat(out)

    return (rows.groupBy((F.col("tiles") == 1).alias("whole"), batch.alias("batch"), "low", "high")
            .applyInPandas(compare, "id long, links long, root long"))


def linked(items: DataFrame, similar: Callable[[list, list], np.ndarray]) -> DataFrame:
    """(id, links, root): links of each item, and the smallest item of its component of verified links."""
    found = saved(links(items, similar), "links")
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return (found.groupBy("id").agg(F.sum("links").alias("links")).join(roots, "id", "left")
            .select("id", "links", F.coalesce("root", "id").alias("root")))
