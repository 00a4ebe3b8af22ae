"""Nearest neighbours by a neighbour graph that NN-descent builds and a greedy search walks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.storage import saved, table
from gaugeflow.llm.vectors import from_bytes, matrix, to_bytes, usable

NEIGHBOURS = 20  # kept per vector in the graph
ROUNDS = 3
BEAM = 256  # nearest vectors that a search keeps and follows
LEAF = 400  # vectors that are compared with each other to start the graph
TREES = 3
EDGES = "id long, other long, distance double"


def apart(x: np.ndarray) -> np.ndarray:
    """Squared distances between all rows; infinite to themselves."""
    x = x - x.mean(axis=0)
    norm = (x * x).sum(axis=1)
    out = norm[:, None] + norm - 2 * x @ x.T
    np.fill_diagonal(out, np.inf)
    return out


def nearest_within(parts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """Edges to the nearest vectors within each part (vectors, ids, bounds), if they are shorter than the vector's bound."""
    out = []
    for x, ids, bound in parts:
        if (n := min(NEIGHBOURS, len(ids) - 1)) > 0:
            far = apart(x)
            near = np.argpartition(far, n - 1, axis=1)[:, :n]
            distance = np.take_along_axis(far, near, 1)
            row, place = np.nonzero(distance < bound[:, None])
            out.append((ids[row], ids[near[row, place]], distance[row, place]))
    found = [np.concatenate(column) for column in zip(*out)] if out else [[], [], []]
    return pd.DataFrame(dict(zip(("id", "other", "distance"), found))).drop_duplicates(["id", "other"])


def best(edges: DataFrame) -> DataFrame:
    """The nearest ``NEIGHBOURS`` of each vector, each once."""
    order = Window.partitionBy("id").orderBy("distance", "other")
    return edges.repartition("id").groupBy("id", "other").agg(F.min("distance").alias("distance")).withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= NEIGHBOURS).drop("place")


def first_graph(items: DataFrame, count: int) -> DataFrame:
    """Compare vectors in cells of a few hundred that random directions cut out, several times over."""
    cuts = max(1, round((count / LEAF) ** 0.5))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["x"].map(len)):
                x = from_bytes(part["x"], np.float32)
                for turn in range(TREES):
                    along = x @ np.random.default_rng([turn, size]).standard_normal((x.shape[1], 2))
                    yield pd.DataFrame({"turn": turn, "size": size, "p": along[:, 0], "q": along[:, 1], "id": part["id"], "x": part["x"]})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["q", "id"])
        parts = np.array_split(np.arange(len(group)), -(-len(group) // LEAF))
        x, ids = from_bytes(group["x"], np.float32), group["id"].to_numpy()
        return nearest_within((x[i], ids[i], np.full(len(i), np.inf)) for i in parts)

    rows = saved(items.mapInPandas(project, "turn int, size int, p double, q double, id long, x binary"), "projected")
    steps = rows.groupBy("turn", "size").agg(F.percentile_approx("p", F.array(*[F.lit(i / cuts) for i in range(1, cuts)] or [F.lit(1.0)]), 10_000).alias("steps"))
    strip = F.size(F.filter("steps", lambda s: s < F.col("p")))
    # Strips that ties have made too long are dealt out by a hash.
    cells = rows.join(F.broadcast(steps), ["turn", "size"]).withColumn("strip", strip).drop("steps")  # one row per turn and size
    many = cells.groupBy("turn", "size", "strip").agg(F.ceil(F.count("*") / (8 * LEAF * cuts)).alias("parts"))
    cells = cells.join(many, ["turn", "size", "strip"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    return best(cells.groupBy("turn", "size", "strip", "part").applyInPandas(compare, EDGES))


def neighbour_graph(items: DataFrame) -> DataFrame:
    """An approximate graph of nearest neighbours (id, other, distance) of the rows (id, x), by NN-descent.

    Each round joins every vector with its neighbours and with some that it is
    a neighbour of, one for each of ``NEIGHBOURS`` hash slots, and compares all
    of those with each other.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["x"].map(len)):
                yield pd.DataFrame({"id": part["id"], "x": to_bytes(matrix(part["x"]), np.float32)})

    items = saved(items.mapInPandas(pack, "id long, x binary"), "packed")
    count = items.count()
    graph = saved(first_graph(items, count), "graph", count * NEIGHBOURS)
    groups = max(1, count // 300)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["centre", "id"], ignore_index=True)
        x, ids, bound = (group[name].to_numpy() for name in ("x", "id", "bound"))
        return nearest_within((from_bytes(x[i], np.float32), ids[i], bound[i]) for i in group.groupby("centre").indices.values())

    for turn in range(ROUNDS):
        slot = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(NEIGHBOURS))
        back = graph.groupBy("other", slot.alias("slot")).agg(F.min_by("id", F.xxhash64("id", "other", F.lit(turn))).alias("member"))
        around = graph.select(F.col("id").alias("centre"), F.col("other").alias("member")).unionByName(
            back.select(F.col("other").alias("centre"), "member")).unionByName(items.select(F.col("id").alias("centre"), F.col("id").alias("member")))
        # Only edges that shorten the list of a vector, or fill it, are of use.
        bounds = graph.groupBy("id").agg(F.when(F.count("*") == NEIGHBOURS, F.max("distance")).alias("bound"))
        bounded = items.join(bounds, "id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
        joined = around.join(bounded, F.col("member") == F.col("id")).select("centre", "id", "x", "bound")
        found = joined.groupBy(F.pmod(F.xxhash64("centre"), F.lit(groups)).alias("group")).applyInPandas(compare, EDGES)
        graph = saved(best(found.unionByName(graph)), "graph", count * NEIGHBOURS)
    return graph


def euclidean(x: Column, y: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(x, y, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, d: total + d))


def search(queries: DataFrame, items: DataFrame, graph: DataFrame) -> DataFrame:
    """Greedy search from start points: (query, id, distance) of the ``BEAM`` nearest vectors met.

    ``queries`` has the columns query, y and start, which is a vector equal to
    y.  Each query is one row with its beam, nearest first.  A step follows the
    graph from all vectors of the beam that were not followed yet, and only
    vectors nearer than the end of a full beam come back.  It ends when there
    is none left to follow.
    """
    back = graph.groupBy("other", F.pmod(F.xxhash64("id"), F.lit(NEIGHBOURS))).agg(F.min("id").alias("id"))
    links = graph.select("id", "other").unionByName(back.select(F.col("other").alias("id"), F.col("id").alias("other")))
    nodes = saved(items.join(links.groupBy("id").agg(F.collect_set("other").alias("ahead")), "id", "left"), "nodes", items.count())
    met = F.struct("distance", "id", "ahead")  # no links ahead: followed
    asked = queries.count()
    state = saved(queries.join(nodes.select("id", "ahead"), F.col("start") == F.col("id")).withColumn("distance", F.lit(0.0))
                  .select("query", "y", F.array(met).alias("beam")), "beams", asked)
    while not state.where(F.exists("beam", lambda v: v["ahead"].isNotNull())).isEmpty():
        ahead = F.flatten(F.filter("beam.ahead", lambda v: v.isNotNull()))
        end = F.when(F.size("beam") == BEAM, F.element_at("beam", -1)["distance"])
        pairs = state.select("query", "y", end.alias("end"), F.explode(F.array_except(ahead, F.col("beam.id"))).alias("id"))
        found = (pairs.join(nodes, "id").where(F.size("x") == F.size("y")).withColumn("distance", euclidean(F.col("x"), F.col("y")))
                 .where("end is null or distance <= end").groupBy("query").agg(F.collect_list(met).alias("found")))
        followed = F.transform("beam", lambda v: v.withField("ahead", F.lit(None).cast("array<long>")))
        both = F.when(F.col("found").isNull(), followed).otherwise(F.concat(followed, "found"))
        state = saved(state.join(found, "query", "left").select("query", "y", F.slice(F.sort_array(both), 1, BEAM).alias("beam")), "beams", asked)
    return state.select("query", F.explode("beam").alias("met")).select("query", "met.id", "met.distance")


def nearest(rows: DataFrame, queries: DataFrame, n: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``n`` nearest other rows of each query found, by Euclidean distance.

    ``rows`` has the columns vec_id and embedding; ``queries`` are some of
    them and start their search at their own place in the graph.  Vectors that are null, zero or
    not finite take no part.  Equal vectors share a node of the graph, and ties go to the smaller id.
    """
    good = saved(usable(rows).select("id", F.transform("x", lambda v: v + 0.0).alias("x")).withColumn("node", F.xxhash64("x")), "vectors")
    nodes = saved(good.groupBy("node").agg(F.any_value("x").alias("x")).withColumnRenamed("node", "id"), "different-vectors", good.count())
    graph = neighbour_graph(nodes)
    asked = good.join(queries.select(F.col("vec_id").cast("long").alias("id")).distinct(), "id").select(F.col("id").alias("query"), F.col("x").alias("y"), F.col("node").alias("start"))
    met = search(asked, nodes, graph)
    first = met.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))).where(F.col("place") <= 4 * n)
    # A node stands for equal vectors; of those only the n + 1 smallest ids can be among the n nearest.
    members = good.select("node", "id").distinct().withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("id"))).where(F.col("place") <= n + 1).drop("place")
    found = first.select("query", F.col("id").alias("node"), "distance").join(members, "node").where("query <> id")
    return (found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))).where(F.col("rank") <= n)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score")))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    rows = table(spark, root, "embeddings")
    return nearest(rows, rows.where(F.col("vec_id") % 100 == 0))
