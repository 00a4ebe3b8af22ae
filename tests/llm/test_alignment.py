"""The alignment of two vocabularies against a plain comparison of all token pairs."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gaugeflow.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def by_comparison(texts):
    """{id: row} for {id: text}, comparing the byte ranges of all tokens."""
    a, b, code = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B), alignment.byte_characters()
    a.encode_special_tokens = True

    def spelt(i):
        return bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    links, groups, tokens = {}, {}, {}
    for doc, text in texts.items():
        links[doc], groups[doc], tokens[doc] = [], [], (0, 0)
        if not text:
            continue
        ia = a.encode(" " + text, add_special_tokens=False).ids
        ib = b.encode(text)
        ta, tb = [bytes(code[c] for c in a.id_to_token(i)) for i in ia], [spelt(i) for i in ib]
        if b"".join(ta) != (" " + text).encode() or b"".join(tb) != (" " + text).encode():
            continue
        tokens[doc] = len(ia), len(ib)
        i = j = 0
        while i < len(ia):
            x, y = [i], [j]
            while (p := sum(len(ta[k]) for k in x)) != (q := sum(len(tb[k]) for k in y)):
                if p < q:
                    x.append(x[-1] + 1)
                else:
                    y.append(y[-1] + 1)
            groups[doc].append(",".join(str(ia[k]) for k in x) + "|" + ",".join(str(ib[k]) for k in y))
            ends = lambda t, some: [(k, sum(len(t[m]) for m in some if m < k), sum(len(t[m]) for m in some if m <= k)) for k in some]
            links[doc] += [(ia[k], ib[m]) for k, s, e in ends(ta, x) for m, u, v in ends(tb, y) if s < v and u < e]
            i, j = x[-1] + 1, y[-1] + 1
    count = Counter(p for doc in links for p in set(links[doc]))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return {doc: (*tokens[doc], len(groups[doc]), len(links[doc]), sum(count[p] == best[p[0]] for p in links[doc]), sum(count[p] for p in links[doc]),
                  hashlib.sha256(";".join(groups[doc]).encode()).hexdigest() if groups[doc] else "") for doc in texts}, count


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

# Made-up texts: odd spaces, special strings of both vocabularies, a character that stands for a space in pieces.
TEXTS = ["The water level rose again.", "The water level rose again.", "", None, " ", "  two  spaces\n and\n\n lines \t end ", "<|endoftext|> <s> don't", "naïve 日本 🌊 12345",
         "not spelt ▁ here", "anananana ananana", "\0 \x1f\x85  x 　 y", "x " * 50, "internationalisation unbelievableness"]


def test_small_texts_match_a_comparison_of_all_tokens(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").repartition(3)
    found = alignment.aligned(docs, alignment.load_pair(A, B))
    want, count = by_comparison(dict(enumerate(TEXTS)))
    assert {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in alignment.scored(found).collect()} == want
    assert {(r["a"], r["b"]): r["documents"] for r in found.links.collect()} == count


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_match_a_comparison_of_all_tokens(spark, data_dir, folder, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 50_000)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect()}
    got = {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in alignment.document_alignment(spark, f"{data_dir}/{folder}").collect()}
    assert got == by_comparison(texts)[0]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.scored(alignment.aligned(docs, alignment.load_pair(A, B))).count() == 0
