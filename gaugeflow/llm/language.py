"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.llm.storage import saved, table
from gaugeflow.llm.words import slices, text_bytes

SIZE_BITS = 11  # n-grams are counted in 2 ** SIZE_BITS dimensions
GRAMS = 3
CENTROIDS = 4  # per language
SAMPLE = 1_000  # labelled texts per language, on average, that a model is fitted on
ROUNDS = 12
UNKNOWN = "und"
LENGTHS = 2 ** np.arange(3, 9)  # letters from which a text has the next limit; long texts may mix contents, so the last holds for them all
LEAST_TEXTS = 8  # of one length that a limit is learnt from


def gram_counts(column: pa.Array) -> np.ndarray:
    """Logarithmic counts of letter n-grams of 1 to ``GRAMS`` bytes, one row per text."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    size = 1 << SIZE_BITS
    out = np.zeros((len(offsets) - 1) * size + 1, np.float32)
    if len(data):
        letter = np.arange(256, dtype=np.uint32)
        letter[:97] = letter[123:128] = 32  # everything else in ASCII counts as a gap between words
        codes = letter[data]
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) << SIZE_BITS
        left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))  # bytes up to the text's end
        gram = np.zeros(len(data), np.uint32)
        for n in range(1, GRAMS + 1):
            gram[:len(data) - n + 1] = (gram[:len(data) - n + 1] << np.uint32(8)) + codes[n - 1:]
            place = ((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - SIZE_BITS)
            out += np.bincount(np.where(left >= n, row + place, len(out) - 1), minlength=len(out))
    return np.log1p(out[:-1].reshape(-1, size))


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    """``centroids`` has ``CENTROIDS`` unit vectors for each entry of ``languages``; ``least`` has the similarities below which a text is rejected, by language and length."""

    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    least: np.ndarray

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, cosine similarity to its nearest centroid, and whether that is near enough."""
        near = unit(gram_counts(column) * self.weights) @ self.centroids.T
        best = near.reshape(len(near), len(self.languages), -1).max(axis=2)
        found = best.argmax(axis=1)
        score = best[np.arange(len(best)), found]
        length = np.searchsorted(LENGTHS, pc.fill_null(pc.utf8_length(column), 0).to_numpy(zero_copy_only=False), "right")
        return found, np.clip(score.astype(float), 0, 1), score >= self.least[found, length]


def fit(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, using about ``sample`` whole texts of each language.

    The texts are taken by a hash of ``doc_id``.  Every language is clustered
    in a task of its own; only centroids reach the driver.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    share = usable.groupBy(F.col("lang").alias("of")).agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("language sample")), 11) / F.lit(float(2**53))
    rows = saved(usable.join(share, F.col("lang") == F.col("of")).where(chance < F.col("share")).select("text", "lang"), "language-sample")

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(1 << SIZE_BITS), 0
        for batch in batches:
            for part in slices(batch, "text", rows=1000):
                counts = gram_counts(part["text"])
                total, n = total + (counts > 0).sum(axis=0), n + len(counts)
        yield pa.RecordBatch.from_pydict({"n": [n], "held": [total]})

    seen = rows.mapInArrow(document_counts, "n long, held array<double>").collect()
    n, held = sum(r.n for r in seen), np.sum([r.held for r in seen], axis=0)
    weights = np.log((1 + n) / (1 + held)).astype(np.float32) + 1

    def vectors(texts: pa.Array) -> np.ndarray:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return unit(np.vstack([gram_counts(part["text"]) for part in slices(batch, "text", rows=1000)]) * weights)

    def centres(x: np.ndarray) -> np.ndarray:
        centre = x[np.random.default_rng(1).choice(len(x), CENTROIDS, replace=len(x) < CENTROIDS)]
        for _ in range(ROUNDS):
            near = (x @ centre.T).argmax(axis=1)
            centre = unit(np.stack([x[near == i].sum(axis=0) if (near == i).any() else centre[i] for i in range(CENTROIDS)]))
        return centre

    def limits(texts: pa.Array, centre: np.ndarray) -> list[float]:
        """Limits below the similarities of texts that ``centre`` was not learnt from, cut to each length; a few wrong labels do not lower them."""
        out = [0.0]
        for length in LENGTHS:
            long = texts.filter(pc.greater_equal(pc.utf8_length(texts), int(length)))
            if len(long) < LEAST_TEXTS:
                out.append(out[-1])
                continue
            low, middle = np.quantile((vectors(pc.utf8_slice_codeunits(long, 0, int(length))) @ centre.T).max(axis=1), [0.05, 0.5])
            out.append(float(low - (middle - low) / 2))
        return out

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(group["text"].sort_values(), pa.string())
        x, apart = vectors(texts), np.random.default_rng(2).permutation(len(texts)) % 4 == 0
        least = limits(texts.filter(pa.array(apart)), centres(x[~apart])) if len(x) > 1 else [0.0] * (len(LENGTHS) + 1)
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "centre": [centres(x).ravel().tolist()], "least": [least]})

    found = sorted(rows.groupBy("lang").applyInPandas(cluster, "lang string, centre array<float>, least array<double>").collect())
    return LanguageModel([r.lang for r in found], weights,
                         np.array([r.centre for r in found], np.float32).reshape(-1, 1 << SIZE_BITS), np.array([r.least for r in found]))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows (doc, lang_pred, score, accepted), where ``doc`` holds all columns of ``docs``.

    Whole texts are used, and nothing but the text.  Null texts and texts
    without a letter are ``und`` with score 0 and not accepted, as is
    everything where the model knows no language.  ``accepted`` is false
    where the text lies farther from all centroids of its language than nearly
    all labelled texts of its length.
    """
    known = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.centroids, model.least))  # a few vectors per language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*known.value)
        for batch in batches:
            for part in slices(batch.append_column("text", pc.struct_field(batch["doc"], "text")), "text", rows=1000):
                if model.languages:
                    lang, score, near = model.predict(part["text"])
                    lang = pa.array(model.languages).take(pa.array(lang))
                else:
                    lang, score, near = [UNKNOWN] * len(part), np.zeros(len(part)), np.zeros(len(part), bool)
                yield pa.RecordBatch.from_arrays([part["doc"], part["lettered"], pa.array(lang, pa.string()), pa.array(score), pa.array(near)],
                                                 ["doc", "lettered", "lang_pred", "score", "accepted"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.struct("*").alias("doc"), lettered.alias("lettered"))
    out = rows.mapInArrow(predict, StructType([*rows.schema.fields]).add("lang_pred", "string").add("score", "double").add("accepted", "boolean"))
    yes = F.col("lettered")
    return out.select("doc", F.when(yes, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                      F.when(yes, F.col("score")).otherwise(0.0).alias("score"), (yes & F.col("accepted")).alias("accepted"))


def held_out(fold: int, folds: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    model = fit(docs.where(~held_out(2, 4)))
    return identify(docs.select("doc_id", "text"), model).select(
        F.col("doc.doc_id").alias("doc_id"), "lang_pred", "score", "accepted").select(
        "doc_id", held_out(2, 4).alias("held_out"), "lang_pred", "score", "accepted")
