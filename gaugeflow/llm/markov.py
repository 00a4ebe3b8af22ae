"""A hidden Markov language model: trained with Baum-Welch over the whole corpus, scored with the forward recursion.

States emit word classes.  The most frequent words are classes of their own;
the others are classed by their last two bytes.  Within a class, words have
their smoothed share of its tokens.  So the model has a fixed size for any
vocabulary, and a text's probability covers every one of its words.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.blocks import cut_by_range, gathered, key_ranges, packed, replies, spread_out, squeeze, to_blocks, unpacked
from gaugeflow.llm.language import held_out
from gaugeflow.llm.storage import saved, table
from gaugeflow.llm.words import BYTE_CODES, split_words

STATES = 12
HEAD = 2_000  # words that are classes of their own
SHAPES = 1_024  # classes of the other words
CLASSES = HEAD + SHAPES
SPAN = 64  # tokens that training takes as one sequence
SLICES = 8  # the model is renewed after each of these parts of the corpus
PASSES = 5  # over the whole corpus, at most
LEAST_GAIN = 0.01  # of the log-likelihood per token; a pass that gains less is the last
END = np.uint64(SHAPES - 1)  # the token after every text


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A key for every lower-case word and text end, and where each text's begin; the low bits of a key are its shape."""
    words = split_words(texts, lower=True)
    last = np.maximum(words.end - 1, 0)
    before = np.where(words.end - words.start > 1, words.data[np.maximum(last - 1, 0)] if len(last) else last, 0)
    shape = (BYTE_CODES[words.data[last]] * np.uint64(3) + BYTE_CODES[before]) >> np.uint64(40) if len(last) else np.zeros(0, np.uint64)
    keys = (words.hashes & ~np.uint64(SHAPES - 1)) | (shape % np.uint64(SHAPES - 1))
    return np.insert(keys, words.first[1:], END), words.first + np.arange(len(words.first))


def expect(classes: np.ndarray, size: np.ndarray, opens: np.ndarray, model: tuple[np.ndarray, np.ndarray, np.ndarray]
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected counts of first states, transitions and emissions, and the log-likelihood, of rows with ``size`` classes each.

    Rows that open a text begin with the model's first states, the others with its usual ones.
    """
    start, move, emit = model
    order = np.argsort(-size, kind="stable")
    classes, size, opens = classes[order], size[order], opens[order]
    first = np.where(opens[:, None], start, np.linalg.matrix_power(move, SPAN)[0])
    live = [int(np.searchsorted(-size, -t, "left")) for t in range(classes.shape[1])]  # rows longer than t
    ahead, fit = np.zeros((*classes.shape, STATES), np.float32), 0.0
    for t, n in enumerate(live):
        p = (first if t == 0 else ahead[:n, t - 1] @ move) * emit[classes[:n, t]]
        scale = p.sum(axis=1, keepdims=True)
        ahead[:n, t] = p / scale
        fit += float(np.log(scale).sum(dtype=np.float64))
    moves, back = np.zeros((STATES, STATES)), np.ones((len(size), STATES), np.float32)
    for t in reversed(range(len(live))):
        n = live[t]
        here = ahead[:n, t] * back[:n]
        here /= here.sum(axis=1, keepdims=True)
        if t:
            out = emit[classes[:n, t]] * back[:n]
            both = out / np.maximum(((ahead[:n, t - 1] @ move) * out).sum(axis=1, keepdims=True), 1e-30)
            moves += ahead[:n, t - 1].T @ both * move
            back[:n] = out @ move.T
            back[:n] /= back[:n].sum(axis=1, keepdims=True)
        ahead[:n, t] = here
    real = np.arange(classes.shape[1]) < size[:, None]
    flat, weight = classes[real], ahead[real]
    emits = np.stack([np.bincount(flat, weight[:, k], CLASSES) for k in range(STATES)], axis=1)
    return ahead[opens, 0].sum(axis=0), moves, emits, fit


def model_of(counts: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, transition and emission probabilities from counts; classes that a state never emits keep a small share."""
    start, move, emit = counts
    usual = emit.sum(axis=1, keepdims=True) + 0.5
    emit = emit + 20 * usual / usual.sum()
    return tuple(x.astype(np.float32) for x in ((start + 1) / (start + 1).sum(), (move + 1) / (move + 1).sum(axis=1, keepdims=True), emit / emit.sum(axis=0)))


def spans(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into rows of at most ``SPAN`` tokens: their classes, their sizes, and which of them open a text."""
    rows = -(-np.diff(first) // SPAN)
    within = np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows)
    cuts = np.repeat(first[:-1], rows) + within * SPAN
    size = np.minimum(np.repeat(first[1:], rows) - cuts, SPAN)
    return classes[np.minimum(cuts[:, None] + np.arange(SPAN), max(len(classes) - 1, 0))], size, within == 0


def trained(classed: DataFrame, rows_of: Callable[[object], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the model to the rows that ``rows_of`` gives for each block, by incremental Baum-Welch.

    Each step adds up the expected counts of one slice of the blocks across
    the partitions; they replace that slice's earlier counts, and the model is
    renewed from the counts of all slices.  Only sums reach the driver: one
    row per word class, whatever the size of the corpus.
    """
    rng = np.random.default_rng(5)
    model = model_of((np.ones(STATES), rng.random((STATES, STATES)) + 5 * np.eye(STATES), rng.random((CLASSES, STATES))))
    columns = [f"s{k}" for k in range(STATES)]
    sums, before = np.zeros((SLICES, 2 + STATES + CLASSES, STATES)), -np.inf
    for _ in range(PASSES):
        for part in range(SLICES):

            def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                total = np.zeros(sums.shape[1:])
                for group in batches:
                    for block in group.itertuples(index=False):
                        classes, size, opens = rows_of(block)
                        if len(size):
                            start, move, emit, fit = expect(classes, size, opens, model)
                            total += np.vstack([np.eye(1, STATES) * fit + np.eye(1, STATES, 1) * size.sum(), start, move, emit])
                used = np.flatnonzero(total.any(axis=1))
                yield pd.DataFrame(total[used], columns=columns).assign(cell=used)

            cells = classed.where(F.col("slice") == part).mapInPandas(count, ", ".join(f"{c} double" for c in columns) + ", cell int").groupBy("cell").agg(
                *(F.sum(c).alias(c) for c in columns)).collect()
            sums[part] = 0
            for r in cells:
                sums[part, r.cell] = r[1:]
            _, start, move, emit = np.split(sums.sum(axis=0), [1, 2, 2 + STATES])
            model = model_of((start[0], move, emit))
        fit, size = sums[:, 0, :2].sum(axis=0)
        if fit / max(size, 1) - before < LEAST_GAIN:
            break
        before = fit / max(size, 1)
    return model


def forward(classes: np.ndarray, first: np.ndarray, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 of each text's exact probability, by the forward recursion with scaling; texts advance together."""
    start, move, emit = (x.astype(np.float64) for x in model)
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, left, total, p = first[:-1][order], -size[order], np.zeros(len(size)), None
    for t in range(int(size.max(initial=0))):
        n = int(np.searchsorted(left, -t, "left"))
        p = (start if t == 0 else p[:n] @ move) * emit[classes[begin[:n] + t]]
        scale = p.sum(axis=1)
        p /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(size))
    out[order] = total
    return out


def score(docs: DataFrame, fold: int | None = None, folds: int = 5) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of each whole text, learning from all but one fold.

    A document's fold is the CRC-32 of its ``doc_id`` as text, modulo
    ``folds``; without ``fold``, all documents are learnt from, as are those
    without an id.  ``base_score`` is the log10 probability by smoothed word
    frequencies, ``score`` that by the hidden Markov model.  A null text is
    empty and consists of its end only.  Repeated rows are scored and learnt from
    each time; an empty table gives no rows.
    """
    blocks = to_blocks(docs)
    ranges = key_ranges(blocks, 1.0)

    def learnt(batch: pa.RecordBatch, first: np.ndarray) -> np.ndarray:
        kept = [fold is None or i is None or zlib.crc32(str(i).encode()) % folds != fold for i in batch["doc_id"].to_pylist()]
        return np.repeat(np.array(kept, bool), np.diff(first))

    def send(row) -> Iterator[tuple[int, bytes]]:
        batch = unpacked(row.payload)
        keys, first = tokens(batch["text"])
        names, which = np.unique(keys, return_inverse=True)
        times = np.bincount(which, learnt(batch, first), len(names)).astype(np.int64)
        cuts = cut_by_range(names, ranges)
        for i, (k, t) in enumerate(zip(np.split(names, cuts), np.split(times, cuts))):
            if len(k):
                yield i, packed(pa.record_batch({"key": k, "times": t}))

    def add_up(part: int, payloads: list[bytes]) -> Iterator[bytes]:
        sent = [unpacked(x) for x in payloads]
        names, which = np.unique(np.concatenate([x["key"].to_numpy() for x in sent]), return_inverse=True)
        times = np.bincount(which, np.concatenate([x["times"].to_numpy() for x in sent])).astype(np.int64)
        for total in np.split(times[which], np.cumsum([len(x) for x in sent])[:-1]):
            yield squeeze(total)
        # For the whole corpus: the tokens and words of each shape, and the most frequent words.
        shape = (names & np.uint64(SHAPES - 1)).astype(np.int64)
        top = np.argsort(-times, kind="stable")[:HEAD]
        top = top[times[top] > 0]
        yield packed(pa.record_batch({
            "kind": np.append(np.arange(SHAPES), np.full(len(top), -1)),
            "key": np.append(np.zeros(SHAPES, np.int64), names[top].view(np.int64)),
            "times": np.append(np.bincount(shape, times, SHAPES).astype(np.int64), times[top]),
            "words": np.append(np.bincount(shape, times > 0, SHAPES).astype(np.int64), np.ones(len(top), np.int64))}))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch["reply"]:
                yield unpacked(x.as_py())

    counted = saved(replies(blocks, send, add_up), "word-counts")
    summary = saved(counted.where("block < 0").select("reply").mapInArrow(unpack, "kind long, key long, times long, words long"), "vocabulary")
    head = summary.where("kind < 0").orderBy(F.desc("times"), "key").limit(HEAD).collect()
    by_shape = summary.where("kind >= 0").groupBy("kind").agg(F.sum("times").alias("times"), F.sum("words").alias("words")).collect()
    names = np.array([r.key for r in head], np.int64).view(np.uint64)
    order = np.argsort(names)
    names = names[order]
    shape_times, shape_words = np.zeros(SHAPES), np.zeros(SHAPES)
    for r in by_shape:
        shape_times[r.kind], shape_words[r.kind] = r.times, r.words
    total, vocabulary = int(shape_times.sum()), int(shape_words.sum())
    own = (names & np.uint64(SHAPES - 1)).astype(np.int64)
    shape_times -= np.bincount(own, np.array([r.times for r in head], float)[order] if len(order) else None, SHAPES)
    shape_words -= np.bincount(own, minlength=SHAPES)

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in batches:
            for row in group.itertuples(index=False):
                batch = unpacked(row.payload)
                keys, first = tokens(batch["text"])
                seen, which = np.unique(keys, return_inverse=True)
                answers = dict(row.answers)
                times = np.concatenate([spread_out(answers[i]) for i in sorted(answers)])
                at = np.minimum(np.searchsorted(names, seen), max(len(names) - 1, 0))
                frequent = names[at] == seen if len(names) else np.zeros(len(seen), bool)
                shape = (seen & np.uint64(SHAPES - 1)).astype(np.int64)
                within = np.where(frequent, 0, np.log10((times + 0.5) / (shape_times[shape] + 0.5 * (shape_words[shape] + 1))))
                base = np.log10((times + 0.5) / (total + 0.5 * (vocabulary + 1)))
                classes = np.where(frequent, at, HEAD + shape).astype(np.int16)
                add = lambda x: np.add.reduceat(x[which], first[:-1])
                yield pd.DataFrame({
                    "payload": [squeeze(classes[which])], "learn": [squeeze(learnt(batch, first)[first[:-1]].astype(np.int8))],
                    "docs": [packed(pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": np.diff(first), "n_known": add((times > 0).astype(np.int64)),
                                                     "base_score": add(base), "within": add(within)}))],
                    "slice": [((row.block >> 32) + row.block) % SLICES]})

    classed = saved(blocks.join(gathered(counted), "block").mapInPandas(classify, "payload binary, learn binary, docs binary, slice int"), "classes", split="slice")

    def read(row) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
        docs = unpacked(row.docs)
        return spread_out(row.payload), np.append(0, np.cumsum(docs["n_tokens"].to_numpy())), docs

    def learnt_rows(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        classes, first, _ = read(row)
        use, size = spread_out(row.learn).astype(bool), np.diff(first)
        return spans(classes[np.repeat(use, size)], np.append(0, np.cumsum(size[use])))

    model = trained(classed, learnt_rows)
    known = docs.sparkSession.sparkContext.broadcast(model)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in batches:
            parts = [read(row) for row in group.itertuples(index=False)]
            if parts:
                first = np.append(0, np.cumsum(np.concatenate([np.diff(x[1]) for x in parts])))
                out = pa.Table.from_batches([x[2] for x in parts]).to_pandas(integer_object_nulls=True)
                out["score"] = forward(np.concatenate([x[0] for x in parts]), first, known.value) + out.pop("within")
                yield out.assign(train_tokens=total)[["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]]

    return classed.mapInPandas(finish, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents, learnt from four fifths of them."""
    return score(table(spark, root, "documents"), fold=1).withColumn("held_out", held_out(1, 5)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
