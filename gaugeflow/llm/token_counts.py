"""Token counts of texts at every prefix, which answer length questions without encoding again."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from gaugeflow.llm.pieces import NONE, SPACE, START, PieceModel, load
from gaugeflow.llm.storage import table
from gaugeflow.llm.words import STEP, mixed, powers, ragged, slices, text_bytes

CELLS = 400_000  # characters of words that are worked on together
KNOWN = 1_000_000  # distinct words that a task remembers
CONTEXT = 4096  # tokens that fit into one training sequence


def prefix_counts(model: PieceModel, chars: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Pieces of every prefix of some words: ``counts[word, i]`` for its first ``i`` characters.

    ``chars`` holds a word's character numbers in each row, ``size`` their
    number, longest word first.  The encoding of a prefix ends with the one
    piece that stays apart from the encoding of what comes before it, so its
    count is one more than the count at the place where that piece begins.
    """
    n, longest = chars.shape
    most = min(model.longest, longest)
    scale = powers(most + 1)
    prefix = np.zeros((n, longest + 1), np.uint64)
    last, counts = np.full((n, longest + 1), NONE, np.int64), np.zeros((n, longest + 1), np.int64)
    last[:, 0] = START
    for i in range(1, longest + 1):
        live = int(np.searchsorted(-size, -i, "right"))  # words with at least i characters
        prefix[:live, i] = prefix[:live, i - 1] * STEP + model.codes[chars[:live, i - 1]]
        width = np.arange(1, min(i, most) + 1)
        key = prefix[:live, i, None] - prefix[:live, i - width] * scale[width]
        at = np.minimum(np.searchsorted(model.keys, key), len(model.keys) - 1)
        word, column = np.nonzero(model.keys[at] == key)
        piece, begin = model.piece[at[word, column]], i - width[column]
        before = last[word, begin]
        apart = before == START
        inner = np.flatnonzero(before >= 0)
        apart[inner] = model.fits(before[inner], piece[inner])
        word, piece, begin = word[apart], piece[apart], begin[apart]
        if len(np.unique(word)) < live:
            raise ValueError("The vocabulary lacks single characters that its pieces hold.")
        last[word, i], counts[word, i] = piece, counts[word, begin] + 1
    return counts


class PrefixCounter:
    """Counts the tokens of all prefixes of texts; remembers words between calls."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known, self.begin, self.changes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int8)

    def learn(self, text: np.ndarray, chars: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By how much each further character of some words changes the count: (flat changes, where each word's begin)."""
        begin = np.cumsum(size) - size
        changes = np.zeros(int(size.sum()), np.int8)
        unknown = chars[start] == 0  # one character that no piece has; it is spelt in UTF-8 bytes
        code = text[start[unknown]]
        changes[begin[unknown]] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        order = np.flatnonzero(~unknown)
        order = order[np.argsort(-size[order], kind="stable")]
        while len(order):
            some, order = np.split(order, [max(1, CELLS // int(size[order[0]]))])
            place = start[some][:, None] + np.arange(size[some[0]])
            counts = prefix_counts(self.model, chars[np.minimum(place, len(chars) - 1)], size[some])
            inside = np.arange(size[some[0]]) < size[some][:, None]
            changes[ragged(begin[some], size[some])] = np.diff(counts, axis=1)[inside]
        return changes, begin

    def count(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(changes, first): text ``d`` has ``changes[first[d]:first[d + 1]]``, one for each code point."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.int8), np.zeros(len(offsets), np.int64)
        text = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        first = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
        filled = np.diff(first) > 0
        # Every text begins with a space of its own.
        symbols = np.insert(np.where(text == 32, SPACE, text), first[:-1][filled], SPACE)
        opens = first[:-1][filled] + np.arange(filled.sum())
        chars = self.model.index[symbols]
        near = chars[:-1].astype(np.int64) * len(self.model.codes) + chars[1:]
        cut = np.append(True, (self.model.together[near >> 3] >> (near & 7).astype(np.uint8)) & 1 == 0)
        cut[opens] = True
        start = np.flatnonzero(cut)
        size = np.diff(np.append(start, len(symbols)))
        code = np.where(chars > 0, self.model.codes[chars], symbols.astype(np.uint64) * STEP)
        code = code * powers(int(size.max()))[np.arange(len(symbols)) - np.repeat(start, size)]
        words, where, which = np.unique(mixed(np.add.reduceat(code, start) + size.astype(np.uint64)), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN:
            self.forget()
        new = ~np.isin(words, self.known, assume_unique=True)
        changes, begin = self.learn(symbols, chars, start[where[new]], size[where[new]])
        known, begin = np.append(self.known, words[new]), np.append(self.begin, begin + len(self.changes))
        order = np.argsort(known, kind="stable")
        self.known, self.begin, self.changes = known[order], begin[order], np.append(self.changes, changes)
        out = self.changes[ragged(self.begin[np.searchsorted(self.known, words)][which], size)]
        out[opens + 1] += out[opens]
        return np.delete(out, opens), first


def with_prefix_counts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Rows (doc, n_tokens, changes) with the exact token count of each ``text`` at every prefix.

    ``doc`` holds all columns of ``docs``.  Byte ``i`` of ``changes`` says, as a
    signed number, by how much code point ``i`` changes the count, so the count
    of a prefix is the sum of its bytes; :func:`tokens_in` and
    :func:`longest_within` read it.  Whole texts of any length are counted;
    null and empty texts have no tokens; repeated rows are counted alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # the size of the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(PieceModel(**shared.value))
        for batch in batches:
            for part in slices(batch.append_column("text", pc.struct_field(batch["doc"], "text").cast(pa.large_string())), "text"):
                changes, first = counter.count(part["text"])
                total = np.append(0, np.cumsum(changes, dtype=np.int64))
                held = changes.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], pa.array(np.diff(total[first])), pa.array([held[a:b] for a, b in zip(first[:-1], first[1:])], pa.binary())],
                    ["doc", "n_tokens", "changes"])

    rows = docs.select(F.struct("*").alias("doc"))
    return rows.mapInArrow(count, StructType([*rows.schema.fields]).add("n_tokens", LongType()).add("changes", BinaryType()))


def tokens_in(changes: Column, n_chars: Column | int) -> Column:
    """Tokens of the first ``n_chars`` code points of a text; of the whole text if it is shorter."""
    @F.pandas_udf("long")
    def total(changes: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([None if c is None or pd.isna(k) else int(np.frombuffer(c, np.int8)[:max(int(k), 0)].sum(dtype=np.int64))
                          for c, k in zip(changes, n)], dtype="Int64")

    return total(changes, n_chars if isinstance(n_chars, Column) else F.lit(n_chars))


def longest_within(changes: Column, budget: int) -> Column:
    """Code points of the longest prefix that has at most ``budget`` tokens."""
    @F.pandas_udf("long")
    def longest(changes: pd.Series) -> pd.Series:
        def one(c: bytes | None) -> int | None:
            if c is None:
                return None
            if 4 * len(c) <= budget:  # no character takes more than four tokens
                return len(c)
            within = np.flatnonzero(np.cumsum(np.frombuffer(c, np.int8), dtype=np.int64) <= budget)
            return int(within[-1]) + 1 if len(within) else 0

        return pd.Series([one(c) for c in changes], dtype="Int64")

    return longest(changes)


def truncated(counted: DataFrame, budget: int) -> DataFrame:
    """The documents of :func:`with_prefix_counts`, each ``text`` cut to the longest prefix with at most ``budget`` tokens."""
    whole = F.col("doc.text").cast("string")
    text = F.when(F.col("n_tokens") <= budget, whole).otherwise(F.substring(whole, F.lit(1), F.col("_fits").cast("int")))
    names = counted.schema["doc"].dataType.names
    return counted.withColumn("_fits", longest_within(F.col("changes"), budget)).select(
        *(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in names))


def document_token_counts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Per document: its bytes and tokens, whether it exceeds the context, and how many of its characters fit."""
    model = load(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counted = with_prefix_counts(table(spark, root, "documents").select("doc_id", "text"), model)
    return counted.select(
        F.col("doc.doc_id").alias("doc_id"), F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"), longest_within(F.col("changes"), CONTEXT).alias("n_chars_within"))
