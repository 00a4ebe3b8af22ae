"""Token counts at every prefix equal those of the vocabulary's own library."""

import os

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from gaugeflow.llm import token_counts as tc
from gaugeflow.llm.pieces import load

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts: spaces in odd places, control and unknown characters, the vocabulary's own special strings.
TEXTS = ["The water level rose, then fell again.", "", None, " ", "   leading and  double   spaces ", "a\nb\r\n\tc", "<s> </s> <unk> <0x0A>",
         "naïve Überfluss für 12.345,67 €", "日本語のテキスト 🌊🌊 ▁ x", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "ththththererererinininingngng" * 5, "\0\x7f", "é"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


def test_every_prefix_is_counted_as_the_library_does(library):
    changes, first = tc.PrefixCounter(load(PATH)).count(pa.array(TEXTS))
    for text, a, b in zip(TEXTS, first[:-1], first[1:]):
        text = text or ""
        assert np.cumsum(changes[a:b], dtype=int).tolist() == [len(library.encode(text[:i])) for i in range(1, len(text) + 1)]


def test_questions_are_answered_from_the_stored_counts(spark, library):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    counted = tc.with_prefix_counts(docs, load(PATH))
    rows = counted.select("doc.*", "changes", tc.tokens_in(counted["changes"], 7).alias("seven"), tc.longest_within(counted["changes"], 5).alias("fits"),
                          counted["n_tokens"].alias("n")).drop("changes").toPandas()
    cut = {r["doc_id"]: r for r in tc.truncated(counted, 5).collect()}
    for _, r in rows.iterrows():
        text = r["text"] or ""
        count = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        assert (r["n"], r["seven"], r["fits"]) == (count[-1], count[min(7, len(text))], max(i for i, c in enumerate(count) if c <= 5))
        assert cut[r["doc_id"]]["text"] == (None if r["text"] is None else text[:r["fits"]]) and cut[r["doc_id"]]["n_tokens"] == "kept"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_are_counted_whole(spark, data_dir, library, folder):
    root = f"{data_dir}/{folder}"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = tc.document_token_counts(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n = len(library.encode(texts[r["doc_id"]]))
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(texts[r["doc_id"]].encode()), n, n > 4096)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tc.with_prefix_counts(docs, load(PATH)).count() == 0
