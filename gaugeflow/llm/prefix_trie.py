"""The trie of all openings that conversations share, with statistics of every node.

Conversations are sorted by their paths (one code per turn) and cut into
ranges.  Only nodes on the way to a splitter between two ranges can have
conversations in several ranges; they form the skeleton, which every task
knows.  A task finishes all other nodes of its range while it streams through
the sorted paths, and hands in partial sums for skeleton nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.storage import saved

CODE = 32  # characters that stand for one turn in a path
ID_BITS = 12  # conversations with equal paths are listed in runs of up to 4096 ids
PATHS_PER_RANGE = 200_000
SAMPLES_PER_RANGE = 16
ROWS_PER_BATCH = 20_000
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def coded_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, code, size): the turns of each conversation in order, without their texts.

    ``turns`` has the columns conv_id, turn, role and text.  ``place`` counts
    from 0 by ``turn``, nulls first; equal numbers go by role, then by text.
    Null roles and texts are empty.  ``code`` stands for role and text,
    ``size`` is the length of the text in UTF-8 bytes.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), F.substring(text, 1, 32).alias("begin"),
                        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("code"), F.octet_length(text).cast("long").alias("size"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "begin", "code")
    return rows.select("conv_id", (F.row_number().over(order) - 1).alias("place"), "code", "size")


def conversation_paths(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Different paths with the conversations that have them: (path, part, sizes, ids, n, first), in runs of ids."""
    paths = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", "code", "size"))).alias("turns"))
    paths = members.select("conv_id").distinct().join(paths, "conv_id", "left").select(
        "conv_id", F.coalesce(F.array_join("turns.code", ""), F.lit("")).alias("path"), F.coalesce("turns.size", F.array().cast("array<long>")).alias("sizes"))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    return paths.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("part")).agg(
        F.any_value("sizes").alias("sizes"), ids.alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("first"))


def common_turns(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b)) // CODE
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * CODE] == b[:middle * CODE]:
            low = middle
        else:
            high = middle - 1
    return low


@dataclass
class Skeleton:
    """All nodes on the way to a splitter, numbered from the root (0): ``child`` leads from a node and a turn to the next node."""

    splitters: list[str]
    child: dict[tuple[int, str], int] = field(default_factory=dict)
    parent: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])

    @classmethod
    def of(cls, sample: list[str], ranges: int) -> Skeleton:
        """Cut a sorted sample of paths into equal parts; a splitter is no longer than it takes to differ from the one before."""
        splitters, before = [], ""
        for i in range(1, ranges):
            path = sample[len(sample) * i // ranges] if sample else ""
            short = path[:(common_turns(before, path) + 1) * CODE]
            if path != before and short not in splitters[-1:]:
                splitters.append(short)
            before = path
        out = cls(splitters)
        for path in splitters:
            node = 0
            for i in range(0, len(path), CODE):
                step = node, path[i:i + CODE]
                if step not in out.child:
                    out.child[step] = len(out.parent)
                    out.parent.append(node)
                    out.depth.append(out.depth[node] + 1)
                node = out.child[step]
        return out


def skeleton_of(paths: DataFrame) -> Skeleton:
    """Splitters from a sample of about ``SAMPLES_PER_RANGE`` paths per range, chosen by hash."""
    rows = paths.count()
    ranges = max(paths.sparkSession.sparkContext.defaultParallelism, rows // PATHS_PER_RANGE)
    every = max(1, rows // (ranges * SAMPLES_PER_RANGE))
    sample = paths.where(F.pmod(F.xxhash64("path"), F.lit(every)) == 0).select("path").distinct().toPandas()["path"]
    return Skeleton.of(sorted(sample), ranges)


class Node:
    """A node that may still get conversations; ``waiting`` holds finished children that need its smallest conversation."""

    __slots__ = ("size", "number", "n", "first", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, size: int, number: int | None):
        self.size, self.number = size, number
        self.n = self.children = self.leaves = self.saved = 0
        self.first = self.ends = None
        self.waiting = []


NOTHING = hashlib.sha256().hexdigest()


class RangeTrie:
    """Builds the nodes of one range from sorted paths; rows of finished nodes and partial sums gather in ``rows``."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton, self.rows = skeleton, []
        self.path, self.open = "", [Node(0, 0)]

    def add(self, path: str, sizes, ids: str, n: int, first: int) -> None:
        same = common_turns(self.path, path)
        self.close(same + 1)
        for depth in range(same, len(path) // CODE):
            number = self.skeleton.child.get((self.open[-1].number, path[depth * CODE:(depth + 1) * CODE]))
            self.open.append(Node(int(sizes[depth]), number))
        self.path, node = path, self.open[-1]
        if node.ends is None:
            node.ends = hashlib.sha256()
        else:
            node.ends.update(b",")
        node.ends.update(ids.encode())
        node.n += n
        node.first = first if node.first is None else min(node.first, first)

    def close(self, keep: int = 0) -> None:
        """Finish all open nodes but the first ``keep``."""
        while len(self.open) > keep:
            node, depth = self.open.pop(), len(self.open)
            parent = self.open[-1] if self.open else None
            ends = node.ends.hexdigest() if node.ends else None
            for row in node.waiting:
                row[2] = node.first
            self.rows += node.waiting
            if parent is not None:
                parent.n += node.n
                parent.first = node.first if parent.first is None else min(parent.first, node.first)
            if node.number is not None:
                self.rows.append([node.first, depth, None, node.n, node.children, node.leaves, node.saved, ends, node.number, None, node.size])
                continue
            leaves, gain = node.leaves or 1, node.saved + (node.n - 1) * node.size
            row = [node.first, depth, None, node.n, node.children, leaves, gain, ends or NOTHING, None, parent.number, node.size]
            (self.rows if parent.number is not None else parent.waiting).append(row)
            parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + leaves, parent.saved + gain


def range_tries(paths: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Finished nodes, and partial sums of skeleton nodes (those with a ``node`` number), of every range."""
    shared = paths.sparkSession.sparkContext.broadcast(skeleton)
    columns = [c.split()[0] for c in NODE.split(", ")] + ["node", "parent", "size"]

    @F.pandas_udf("int")
    def range_of(path: pd.Series) -> pd.Series:
        return pd.Series(pd.Index(shared.value.splitters, dtype=object).searchsorted(path.to_numpy(object), side="right"))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def taken(trie: RangeTrie) -> pd.DataFrame:
            rows, trie.rows = trie.rows, []
            return pd.DataFrame(rows, columns=columns, dtype=object)

        trie, now = None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.range != now:
                    if trie:
                        trie.close()
                        yield taken(trie)
                    trie, now = RangeTrie(shared.value), row.range
                trie.add(row.path, row.sizes, row.ids, row.n, row.first)
                if len(trie.rows) > ROWS_PER_BATCH:
                    yield taken(trie)
        if trie:
            trie.close()
            yield taken(trie)

    ranges = len(skeleton.splitters) + 1
    dealt = paths.withColumn("range", range_of("path")).repartitionById(ranges, F.col("range")).sortWithinPartitions("range", "path", "part")
    return dealt.select("range", "path", "sizes", "ids", "n", "first").mapInPandas(build, f"{NODE}, node int, parent int, size long")


def skeleton_rows(partial: DataFrame, skeleton: Skeleton) -> pd.DataFrame:
    """Add up the partial sums of all ranges, then pass them on from children to parents; one row per skeleton node."""
    total = partial.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"), F.max("size").alias("size")).toPandas().set_index("node").sort_index()
    first, n, children, leaves, gain, size = (total[c].tolist() for c in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "size"))
    for i in reversed(range(len(total))):  # every node of the skeleton leads to some conversation, and children come after parents
        leaves[i], gain[i] = leaves[i] or 1, gain[i] + (n[i] - 1) * size[i]
        if i:
            up = skeleton.parent[i]
            children[up], leaves[up], gain[up] = children[up] + 1, leaves[up] + leaves[i], gain[up] + gain[i]
    return pd.DataFrame({
        "conv_id": first, "depth": skeleton.depth[:len(total)], "parent_conv_id": [first[p] if p >= 0 else None for p in skeleton.parent[:len(total)]],
        "n_convs": n, "n_children": children, "n_leaves": leaves, "saved_tokens": gain, "ends_sha256": total["ends_sha256"].fillna(NOTHING).tolist()}, dtype=object)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each different opening of the conversations, from the empty one on.

    ``turns`` is what :func:`coded_turns` returns; ``members`` names all
    conversations (conv_id) where some may have no turns.  ``conv_id`` is the
    smallest conversation that starts this way, ``parent_conv_id`` that of the
    opening without the last turn, ``n_convs`` their number.  ``n_leaves``
    counts openings below that no conversation continues.  ``saved_tokens``
    adds up, over the node and all below it, the bytes of text that need not be
    processed again when conversations share their openings.  ``ends_sha256``
    digests the ids of conversations that end here.  Without conversations there are no rows.
    """
    paths = saved(conversation_paths(turns, turns if members is None else members), "conversation-paths")
    skeleton = skeleton_of(paths)
    found = saved(range_tries(paths, skeleton), "range-tries")
    spark, names = paths.sparkSession, [c.split()[0] for c in NODE.split(", ")]
    top = skeleton_rows(found.where("node is not null"), skeleton)
    above = spark.createDataFrame(pd.DataFrame({"parent": range(len(top)), "above": top["conv_id"].astype("int64")}), "parent int, above long")
    # One row per skeleton node.
    rest = found.where("node is null").join(F.broadcast(above), "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return spark.createDataFrame(list(top.itertuples(index=False, name=None)), NODE).unionByName(rest.select(*names))
