"""Align the tokens of two vocabularies over a corpus, and count which tokens stand for each other.

Both vocabularies cut a text at its words, so tokens are aligned once for each
different word of a block of texts.  Where one token of each covers the same
bytes, the partner is known from the vocabularies alone; such links are counted
in a vector with one place per token.  Only other pairs are shuffled.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.blocks import packed, unpacked
from gaugeflow.llm.storage import saved, table
from gaugeflow.llm.words import ragged, slices

BLOCK_BYTES = 3_000_000
BATCH = 10_000  # words that are encoded together
# Both vocabularies always cut before a single space between a character other than a space and one that is no white space.
WORD_BREAK = re.compile(r" (?<!  )(?=\S)")
DIGITS = 7  # room for the digits of a token id


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """The bytes of every token: those of token ``i`` are ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Vocabulary:
        return cls(np.frombuffer(b"".join(tokens), np.uint8), np.append(0, np.cumsum([len(t) for t in tokens])))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def size(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spelt(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ragged(self.offsets[ids], self.size[ids])]


@dataclass
class Pair:
    """Two tokenizers as the contents of their files, their vocabularies, and for each token of A the one of B with the same bytes."""

    a_file: str
    b_file: bytes
    a: Vocabulary
    b: Vocabulary
    same: np.ndarray

    def encoders(self):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        first = Tokenizer.from_str(self.a_file)
        first.encode_special_tokens = True  # their strings in a text are ordinary text
        second = SentencePieceProcessor(model_proto=self.b_file)
        return (lambda words: [x.ids for x in first.encode_batch_fast([" " + w for w in words], add_special_tokens=False)],
                lambda words: second.encode(words, num_threads=1))


def load_pair(a_path: str, b_path: str) -> Pair:
    """Read a byte-level vocabulary (``.json``) and one of pieces (``.model``) on the driver."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    with open(a_path, encoding="utf-8") as a, open(b_path, "rb") as b:
        a_file, b_file = a.read(), b.read()
    first, second, code = Tokenizer.from_str(a_file), SentencePieceProcessor(model_proto=b_file), byte_characters()
    entries = {i: t for t, i in first.get_vocab(with_added_tokens=False).items()}
    a_tokens = [bytes(code.get(c, 63) for c in entries.get(i, "")) for i in range(max(entries) + 1)]

    def spelt(i: int) -> bytes:
        if second.is_byte(i):
            return bytes([int(second.id_to_piece(i)[3:-1], 16)])
        return b"" if second.is_control(i) or second.is_unknown(i) else second.id_to_piece(i).replace("▁", " ").encode()

    b_tokens = [spelt(i) for i in range(second.get_piece_size())]
    ids = {t: i for i, t in enumerate(b_tokens) if t and second.is_byte(i)} | {t: i for i, t in enumerate(b_tokens) if t and not second.is_byte(i)}
    return Pair(a_file, b_file, Vocabulary.of(a_tokens), Vocabulary.of(b_tokens), np.array([ids.get(t, -1) for t in a_tokens]))


def token_ids(words: list[str], encode: Callable[[list[str]], list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words one after another, and how many each word has."""
    ids, count = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(words), BATCH):
        lists = encode(words[i:i + BATCH])
        count.append(np.fromiter(map(len, lists), np.int64, len(lists)))
        ids.append(np.fromiter(chain.from_iterable(lists), np.int64, int(count[-1].sum())))
    return np.concatenate(ids), np.concatenate(count)


@dataclass
class AlignedWords:
    """Different words with their tokens: ``n_a``, ``n_b`` and ``groups`` per word, its groups as text, and its links.

    Word ``w`` links token ``link_a[i]`` with ``link_b[i]`` for ``i`` from ``first[w]`` to ``first[w + 1]``.
    """

    sound: np.ndarray  # whether the tokens of both spell the word
    n_a: np.ndarray
    n_b: np.ndarray
    groups: np.ndarray
    text: list[bytes]
    first: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(words: list[str], pair: Pair, encoders) -> AlignedWords:
    raw = [b" " + w.encode() for w in words]
    size = np.fromiter(map(len, raw), np.int64, len(raw))
    (a, n_a), (b, n_b) = (token_ids(words, encode) for encode in encoders)
    word_a, word_b = (np.repeat(np.arange(len(words)), n) for n in (n_a, n_b))
    sound = (np.bincount(word_a, pair.a.size[a], len(words)) == size) & (np.bincount(word_b, pair.b.size[b], len(words)) == size)
    data = np.frombuffer(b"".join(w for w, s in zip(raw, sound) if s), np.uint8)
    of = np.repeat(np.flatnonzero(sound), size[sound])
    differ = (pair.a.spelt(a[sound[word_a]]) != data) | (pair.b.spelt(b[sound[word_b]]) != data)
    sound[of[differ]] = False

    keep_a, keep_b = sound[word_a], sound[word_b]
    a, b, word_a, word_b = a[keep_a], b[keep_b], word_a[keep_a], word_b[keep_b]
    end_a, end_b = np.cumsum(pair.a.size[a]), np.cumsum(pair.b.size[b])
    length = int(end_a[-1]) if len(end_a) else 0
    ends = np.zeros((2, length + 1), bool)
    ends[0, end_a] = ends[1, end_b] = True
    both = ends[0] & ends[1]
    group = np.cumsum(both)
    group_a, group_b = group[end_a - 1], group[end_b - 1]
    # Every place where a token of either ends closes the part that one token of each shares.
    close = np.flatnonzero(ends[0] | ends[1])
    at_a, at_b = (np.cumsum(e)[close - 1] for e in ends)

    # Groups as text: the ids of A, a bar, the ids of B, a semicolon.
    in_a, in_b = (np.bincount(g, minlength=int(both.sum())) for g in (group_a, group_b))
    place_a = np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]
    place_b = np.arange(len(b)) + np.cumsum(in_a)[group_b]
    ids, mark, word = (np.empty(len(a) + len(b), t) for t in (np.int64, np.uint8, np.int64))
    ids[place_a], ids[place_b], word[place_a], word[place_b] = a, b, word_a, word_b
    mark[place_a] = np.where(np.diff(group_a, append=-1) != 0, ord("|"), ord(","))
    mark[place_b] = np.where(np.diff(group_b, append=-1) != 0, ord(";"), ord(","))
    written = np.zeros((len(ids), DIGITS + 1), np.uint8)
    for i in range(DIGITS):
        power = 10 ** (DIGITS - 1 - i)
        written[:, i] = np.where((ids >= power) | (power == 1), 48 + ids // power % 10, 0)
    written[:, DIGITS] = mark
    ends_at = np.append(0, np.cumsum(np.bincount(word, (written != 0).sum(axis=1), len(words)).astype(np.int64)))
    letters = written[written != 0].tobytes()

    return AlignedWords(
        sound, np.where(sound, n_a, 0), np.where(sound, n_b, 0), np.bincount(word_a[np.diff(group_a, append=-1) != 0], minlength=len(words)),
        [letters[i:j] for i, j in zip(ends_at[:-1], ends_at[1:])],
        np.append(0, np.cumsum(np.bincount(word_a[at_a], minlength=len(words)))), a[at_a], b[at_b])


def different(groups: np.ndarray, items: np.ndarray, n_items: int) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of a group and an item below ``n_items``."""
    key = np.unique(groups * max(n_items, 1) + items)
    return key // max(n_items, 1), key % max(n_items, 1)


def encode_blocks(docs: DataFrame, pair: Pair) -> DataFrame:
    """Encode and align all texts once; saved as rows (block, payload, pairs, documents, exact).

    ``pairs`` and ``documents`` count in how many documents of the block a pair
    is linked.  The last row of each task has no block but ``exact``: in how
    many of its documents each token of A is linked with the one that has its bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pair)  # the size of the vocabularies

    def align_block(part: pa.RecordBatch, pair: Pair, encoders, exact: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        number, which, first = {}, [], [0]
        for text in part["text"].to_pylist():
            if text:
                which += [number.setdefault(w, len(number)) for w in WORD_BREAK.split(text)]
            first.append(len(which))
        which, first = np.array(which, np.int64), np.array(first)
        words = align(list(number), pair, encoders)
        doc = np.repeat(np.arange(len(part)), np.diff(first))
        # A text that either vocabulary can't spell has no tokens.
        fails = np.bincount(doc[~words.sound[which]], minlength=len(part)) > 0
        which, doc = which[~fails[doc]], doc[~fails[doc]]
        first = np.searchsorted(doc, np.arange(len(part) + 1))

        pairs, link = np.unique(words.link_a * len(pair.b) + words.link_b, return_inverse=True)
        in_doc, word = different(doc, which, len(number))
        links = np.diff(words.first)[word]
        _, held = different(np.repeat(in_doc, links), link[ragged(words.first[word], links)], len(pairs))
        documents = np.bincount(held, minlength=len(pairs))
        a, b = pairs // len(pair.b), pairs % len(pair.b)
        known = pair.same[a] == b
        exact[a[known]] += documents[known]

        digest = [hashlib.sha256(b"".join([words.text[w] for w in which[i:j]])[:-1]).hexdigest() if j > i else ""
                  for i, j in zip(first[:-1], first[1:])]

        def total(per_word: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(per_word[which]))[first])

        rows = pa.record_batch({
            "doc_id": part["doc_id"], "n_a": total(words.n_a), "n_b": total(words.n_b), "n_groups": total(words.groups),
            "n_links": total(np.diff(words.first)), "groups_sha256": digest})
        payload = [packed(x) for x in (rows, pa.record_batch({"word": which.astype(np.int32)}), pa.record_batch({"first": first}),
                                       pa.record_batch({"link": link.astype(np.int32)}), pa.record_batch({"first": words.first}),
                                       pa.record_batch({"pair": pairs}))]
        used = ~known & (documents > 0)
        return payload, pairs[used], documents[used]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = shared.value
        encoders, exact = pair.encoders(), np.zeros(len(pair.a), np.int64)
        block = TaskContext.get().partitionId() << 32
        names = ["block", "payload", "pairs", "documents", "exact"]
        types = [pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64())]
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip([block, *align_block(part, pair, encoders, exact), None], types)], names)
                block += 1
        if exact.any():
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip([None, None, None, None, exact], types)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return saved(rows.mapInArrow(encode, "block long, payload array<binary>, pairs array<long>, documents array<long>, exact array<long>"), "aligned")


@dataclass
class Alignment:
    """Aligned texts: ``blocks`` as :func:`encode_blocks` saves them, and how many documents link each pair of tokens."""

    pair: Pair
    blocks: DataFrame
    exact: np.ndarray  # for each token of A, documents that link it with the token of the same bytes
    shuffled: DataFrame  # (pair, documents) for all other pairs; pair is A's id times the size of B, plus B's id

    @property
    def links(self) -> DataFrame:
        """(a, b, documents): in how many documents each pair of tokens is linked."""
        some = np.flatnonzero(self.exact)
        known = self.blocks.sparkSession.createDataFrame(
            pd.DataFrame({"a": some, "b": self.pair.same[some], "documents": self.exact[some]}), "a long, b long, documents long")
        size = F.lit(len(self.pair.b))
        return known.unionByName(self.shuffled.select(F.floor(F.col("pair") / size).alias("a"), (F.col("pair") % size).alias("b"), "documents"))


def aligned(docs: DataFrame, pair: Pair) -> Alignment:
    """Align every whole text of ``docs`` (doc_id, text) and count the links over the corpus.

    Null and empty texts, and texts that a vocabulary can't spell byte by byte,
    have no tokens.  Repeated rows count as documents of their own.
    """
    blocks = encode_blocks(docs, pair)
    # One row for each token of A at most.
    exact = np.zeros(len(pair.a), np.int64)
    known = (blocks.where("exact is not null").select(F.posexplode("exact").alias("a", "n")).where("n > 0")
             .groupBy("a").agg(F.sum("n").alias("n")).toPandas())
    exact[known["a"]] = known["n"]
    counts = asked_pairs(blocks).groupBy("pair").agg(F.sum("n").alias("documents"))
    return Alignment(pair, blocks, exact, saved(counts, "pair-counts"))


def asked_pairs(blocks: DataFrame) -> DataFrame:
    return (blocks.where("block is not null").select("block", F.explode(F.arrays_zip("pairs", "documents")).alias("x"))
            .select("block", F.col("x.pairs").alias("pair"), F.col("x.documents").alias("n")))


def scored(found: Alignment) -> DataFrame:
    """Per document, how well its links agree with the corpus.

    ``n_best`` counts links whose pair is linked in most documents among all
    pairs of its token of A, ties included; ``count_sum`` adds up the pairs' documents.
    """
    size, exact = len(found.pair.b), found.exact
    top = found.shuffled.groupBy(F.floor(F.col("pair") / size).alias("a")).agg(F.max("documents").alias("n")).toPandas()
    best = exact.copy()  # one number for each token of A
    best[top["a"]] = np.maximum(best[top["a"]], top["n"])
    shared = found.blocks.sparkSession.sparkContext.broadcast((exact, best, found.pair.same))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        exact, best, same = shared.value
        for batch in batches:
            for payload, asked, told in zip(batch["payload"], batch["asked"], batch["told"]):
                rows, *arrays = map(unpacked, payload)
                word, first, link, link_first, pairs = (x.column(0).to_numpy() for x in arrays)
                a, b = pairs // size, pairs % size
                known = same[a] == b
                count = np.where(known, exact[a], 0)
                if asked is not None:
                    count[np.searchsorted(pairs, asked)] = told
                per_word = [np.diff(np.append(0, np.cumsum(x[link]))[link_first]) for x in (count == best[a], count)]
                out = rows.to_pandas(integer_object_nulls=True)
                out["n_best"], out["count_sum"] = (np.diff(np.append(0, np.cumsum(x[word]))[first]) for x in per_word)
                yield out

    answers = (asked_pairs(found.blocks).join(found.shuffled, "pair").groupBy("block")
               .agg(F.collect_list(F.struct("pair", "documents")).alias("x"))
               .select("block", F.col("x.pair").alias("asked"), F.col("x.documents").alias("told")))
    return (found.blocks.where("block is not null").select("block", "payload").join(answers, "block", "left")
            .mapInPandas(score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))


def document_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per document: tokens of a byte-level and a piece vocabulary, their common groups, and how usual their links are."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    pair = load_pair(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return scored(aligned(table(spark, root, "documents"), pair))
