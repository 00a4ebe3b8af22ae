"""Find documents with nearly the same word n-grams by MinHash bands."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.graph import components, linked, links
from gaugeflow.llm.repeats import gram_hashes
from gaugeflow.llm.storage import saved, table
from gaugeflow.llm.words import mixed, slices, split_words

COLUMNS = 4096  # n-grams that one matrix product compares


def choose_bands(threshold: float, recall: float = 0.999, most: int = 150) -> tuple[int, int]:
    """(bands, rows): the most selective bands of at most ``most`` hashes that find a pair at the threshold with this chance."""
    def bands(rows: int) -> int:
        return math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))

    rows = max([r for r in range(1, most) if bands(r) * r <= most], default=1)
    return bands(rows), rows


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-grams of each text, as sorted hashes, and where each text's begin.

    A text with fewer words has one n-gram of them all; a text without words has none.
    """
    words = split_words(column, lower=True)
    hashes = gram_hashes(words.hashes, size) if len(words.start) else np.zeros(0, np.uint64)
    count = np.diff(words.first)
    doc = np.repeat(np.arange(len(count)), count)
    whole = np.arange(len(hashes)) + size <= words.first[1:][doc]
    for d in np.flatnonzero((count > 0) & (count < size)):
        a, b = words.first[d:d + 2]
        hashes[a], whole[a] = gram_hashes(words.hashes[a:b], int(b - a))[0], True
    hashes, doc = hashes[whole], doc[whole]
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.append(True, (np.diff(hashes) != 0) | (np.diff(doc) != 0))[:len(hashes)]
    return hashes[new], np.searchsorted(doc[new], np.arange(len(count) + 1))


def set_hashes(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One signed hash for each set of n-grams."""
    total = np.append(np.uint64(0), np.cumsum(mixed(grams ^ np.uint64(0x5BF03635))))[first]
    return mixed(total[1:] - total[:-1]).view(np.int64)


def rows_with(docs: DataFrame, make, schema: str) -> DataFrame:
    """Rows made from the n-grams of ``text``, next to the first column, in slices of a few megabytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield make(part)

    return docs.mapInArrow(run, schema)


def sketches(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """(id, key, bands, signature): a hash of each text's set of n-grams and of each band of its MinHash values.

    ``signature`` holds one byte of each of these values.
    """
    scale = np.random.default_rng(3).integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        grams, first = shingles(part["text"], size)
        filled = np.flatnonzero(np.diff(first))
        low = (grams >> np.uint64(32)).astype(np.uint32)
        out = np.zeros((bands, len(filled)), np.uint64)
        signature = np.zeros((len(filled), bands * rows), np.uint8)
        for i in range(bands * rows if len(filled) else 0):
            least = np.minimum.reduceat((low ^ scale[-1 - i]) * scale[i], first[filled])
            signature[:, i] = least & np.uint32(255)
            out[i // rows] = mixed(out[i // rows] + least + np.uint64(i))
        keys = pa.array(set_hashes(grams, first), mask=np.diff(first) == 0)
        before = np.append(0, np.cumsum(np.diff(first) > 0)).astype(np.int32)
        lists = pa.ListArray.from_arrays(before * bands, out.T.ravel().view(np.int64))
        signatures = pa.Array.from_buffers(pa.binary(), len(before) - 1, [None, pa.py_buffer(before * (bands * rows)), pa.py_buffer(signature)])
        return pa.RecordBatch.from_arrays([part["id"], keys, lists, signatures], ["id", "key", "bands", "signature"])

    return rows_with(docs, make, "id long, key long, bands array<long>, signature binary")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """(key, content): the whole set of n-grams, once for each different set."""
    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        grams, first = shingles(part["text"], size)
        content = pa.array([grams[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(set_hashes(grams, first)), content], ["key", "content"])

    return rows_with(docs, make, "key long, content binary").dropDuplicates(["key"])


def similar_sets(threshold: float):
    """Compares lists of n-gram sets: which pairs have at least this Jaccard similarity."""
    def compare(left: list[bytes], right: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(x, np.uint64) for x in left + right]
        size = np.array([len(x) for x in sets])
        _, which, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), size)
        shared = times[which] > 1
        column, owner = np.unique(which[shared], return_inverse=True)[1], owner[shared]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        common = np.zeros((len(left), len(right)), np.float32)
        for begin in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            a, b = np.searchsorted(column, [begin, begin + COLUMNS])
            held = np.zeros((len(sets), COLUMNS), np.float32)
            held[owner[a:b], column[a:b] - begin] = 1
            common += held[:len(left)] @ held[len(left):].T
        return common >= threshold * (size[:len(left), None] + size[None, len(left):] - common) - 1e-3

    return compare


def similar_signatures(threshold: float, hashes: int):
    """Compares lists of signatures: which pairs can have this similarity, allowing for six standard errors."""
    least = hashes * threshold - 6 * math.sqrt(hashes * threshold * (1 - threshold))

    def compare(left: list[bytes], right: list[bytes]) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), hashes).T.copy() for x in (left, right))
        same = np.zeros((len(left), len(right)), np.uint16)
        for x, y in zip(a, b):
            same += x[:, None] == y
        return same >= least

    return compare


def candidate_groups(sets: DataFrame, threshold: float, hashes: int) -> DataFrame:
    """(key, root) for each set of n-grams that may be similar to another one; similar sets share a root.

    ``sets`` has the columns key, bands and signature.  Sharing a band is not
    enough to join a group: sets that meet there are first compared by their
    whole signatures, so texts with a common template do not chain into one
    group.  Bands in which the same sets meet are compared once.
    """
    banded = saved(sets.select("key", F.posexplode("bands").alias("band", "hash")), "bands")
    meeting = (banded.groupBy("band", "hash").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(key))").alias("members")).where("n > 1")
               .groupBy("n", "members").agg(F.min(F.struct("band", "hash")).alias("at")).select("at.*"))
    items = (banded.join(meeting, ["band", "hash"]).select("key", F.xxhash64("band", "hash").alias("root"))
             .join(sets.select("key", "signature"), "key")
             .select(F.col("key").alias("id"), "root", F.lit(1).alias("weight"), F.col("signature").alias("content")))
    near = saved(links(items, similar_signatures(threshold, hashes)).where("links > 0").select("id", "root"), "near")
    groups = components(near.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return groups.unionByName(groups.select(F.col("root").alias("id"), "root").distinct()).withColumnRenamed("id", "key")


def row_name(doc_id: Column, text: Column) -> Column:
    """The id of a document; one without an id goes by a hash of its text."""
    return F.coalesce(doc_id.cast("long"), F.xxhash64(F.coalesce(text.cast("string"), F.lit(""))))


def near_copies(docs: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """(doc, class_id, n_links): the class of each document, and how many others are similar to it.

    Documents are similar if their sets of lower-case word n-grams have at
    least this Jaccard similarity.  A class holds all documents that links
    connect; ``class_id`` is its smallest ``doc_id``.  Texts with equal sets
    count as one item with a weight.  Band hashes and signatures give candidate
    groups, inside which all pairs are verified on the full sets.  Null texts
    and texts without words are alone, with their own id.  Rows without a
    ``doc_id`` take part under a hash of their text.
    """
    bands, rows = choose_bands(threshold)
    text = F.col("text").cast("string").alias("text")
    name = row_name(F.col("doc_id"), F.col("text"))
    sketched = saved(sketches(docs.select(name.alias("id"), text), size, bands, rows), "sketches")
    sets = sketched.where("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("weight"), F.any_value("bands").alias("bands"), F.any_value("signature").alias("signature"))
    groups = saved(candidate_groups(sets, threshold, bands * rows).join(sets.select("key", "id", "weight"), "key"), "groups")
    texts = docs.select(name.alias("id"), text).join(groups.select("id"), "id", "left_semi")
    items = groups.drop("id").join(shingle_sets(texts, size), "key").select(F.col("key").alias("id"), "root", "weight", "content")
    found = linked(items, similar_sets(threshold)).select(F.col("id").alias("key"), "links", "root")
    own = docs.select(F.struct("*").alias("doc"), name.alias("id"))
    classes = (sets.select("key", "id", "weight").join(found, "key", "left")
               .select("key", F.coalesce("root", "key").alias("root"), "id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    names = classes.groupBy("root").agg(F.min("id").alias("class_id"))
    per_text = sketched.select("id", "key").distinct().join(classes.drop("id").join(names, "root"), "key", "left")
    return own.join(per_text.groupBy("id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links")), "id", "left").select(
        "doc", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of nearly equal documents and the number of similar ones, per document."""
    return near_copies(table(spark, root, "documents").select("doc_id", "text")).select(F.col("doc.doc_id").alias("doc_id"), "class_id", "n_links")
