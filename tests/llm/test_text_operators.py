"""Text operators on small tables, against brute force, with nulls, empty texts, repeated rows and clashing columns."""

import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import language, markov, mixing, pieces, privacy, repeats, similar_texts

WORD = r"[^\x20\x09-\x0D]+"
LONG = " ".join(f"w{i % 997}x{i}" for i in range(4000))
SHARED = " ".join(f"common{i}" for i in range(80))
SCHEMA = "doc_id long, text string, lang string, source string, key string, doc string, id long"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \t\n", "one", "one", SHARED, SHARED, SHARED + " end", "start " + SHARED, LONG, "a b " * 300,
             LONG[:3000] + " " + SHARED, "Ünï çödé 日本 🙂 " * 3, "x" * 1500, "x" * 1500 + " y"]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s1", "k", "d", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, SHARED, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_passages_of_earlier_documents_go(docs, none):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    words = {r.doc_id: re.findall(WORD, r.text or "") for r in rows.collect()}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - 12):
            first.setdefault(tuple(words[d][i:i + 13]), d)
    got = {r.doc_id: r for r in repeats.without_copied_passages(rows).collect()}
    for d, w in words.items():
        gone = [any(first[tuple(w[j:j + 13])] < d for j in range(max(0, i - 12), min(i, len(w) - 13) + 1)) for i in range(len(w))]
        assert bytes(got[d].kept).decode() == " ".join(x for x, g in zip(w, gone) if not g)
        assert (got[d].n_units, got[d].n_removed) == (len(w), sum(gone))
    assert repeats.without_copied_passages(docs).count() == docs.count()
    assert repeats.without_copied_passages(none).count() == 0


def test_repeated_strings_go(docs, none):
    rows = docs.collect()
    texts = [(r.text or "").encode() for r in rows]
    times = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    expected = []
    for r, t in zip(rows, texts):
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if times[t[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        expected.append((r.doc_id, len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(t, gone) if not g)))
    got = [(r.doc_id, r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeated_strings(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert repeats.without_repeated_strings(none).count() == 0


def test_near_copies(docs, none):
    got = {r.doc.doc_id: (r.class_id, r.n_links) for r in similar_texts.near_copies(docs).collect()}
    hashed = docs.where("doc_id is null").select(F.xxhash64("text")).first()[0]
    group = min(5, hashed)
    assert {got[i] for i in (5, 6, 7, 8, None)} == {(group, 5)}  # six rows, one of them repeated
    assert got[3] == got[4] == (3, 1)
    assert all(got[i] == (i, 0) for i in (0, 1, 2, 9, 12, 13, 14))
    assert similar_texts.near_copies(none).count() == 0


def test_bands_reach_the_recall():
    for threshold in (0.5, 0.8, 0.9):
        bands, rows = similar_texts.choose_bands(threshold)
        assert 1 - (1 - threshold**rows)**bands >= 0.999 and bands * rows <= 150


def test_scores(docs, none):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    words = {r.doc_id: re.findall(WORD, (r.text or "").translate({i: i + 32 for i in range(65, 91)})) + [None] for r in rows.collect()}
    learnt = Counter(w for d, ws in words.items() if zlib.crc32(str(d).encode()) % 5 != 1 for w in ws)
    for r in markov.score(rows, fold=1).collect():
        assert (r.n_tokens, r.train_tokens) == (len(words[r.doc_id]), sum(learnt.values()))
        assert r.n_known == sum(w in learnt for w in words[r.doc_id])
        whole = sum(learnt.values()) + 0.5 * (len(learnt) + 1)
        assert math.isclose(r.base_score, sum(math.log10((learnt[w] + 0.5) / whole) for w in words[r.doc_id]), rel_tol=1e-9)
        assert r.score < 0
    assert markov.score(none).count() == 0


def test_forward_is_exact():
    import itertools

    import numpy as np

    rng = np.random.default_rng(0)
    model = markov.model_of((rng.random(markov.STATES), rng.random((markov.STATES,) * 2), rng.random((markov.CLASSES, markov.STATES))))
    start, move, emit = (x.astype(float) for x in model)
    seen = np.array([3, 1, 7, 5])
    total = sum(start[p[0]] * emit[3, p[0]] * move[p[0], p[1]] * emit[1, p[1]] * move[p[1], p[2]] * emit[7, p[2]]
                for p in itertools.product(range(markov.STATES), repeat=3))
    got = markov.forward(seen, np.array([0, 3, 4]), model)
    assert np.allclose(10**got, [total, (start * emit[5]).sum()], rtol=1e-6)


def test_expected_counts_are_those_of_all_paths():
    import itertools

    import numpy as np

    rng = np.random.default_rng(1)
    model = markov.model_of((rng.random(markov.STATES), rng.random((markov.STATES,) * 2), rng.random((markov.CLASSES, markov.STATES))))
    start, move, emit = (x.astype(float) for x in model)
    texts = np.array([3, 1, 7, 5, 3])  # two texts, of three classes and of two
    first, moves, emits, fit = np.zeros_like(start), np.zeros_like(move), np.zeros_like(emit), 0.0
    for seen in (texts[:3], texts[3:]):
        paths = list(itertools.product(range(markov.STATES), repeat=len(seen)))
        chance = np.array([start[p[0]] * np.prod([move[a, b] for a, b in itertools.pairwise(p)]) * np.prod([emit[c, k] for c, k in zip(seen, p)]) for p in paths])
        fit += np.log(chance.sum())
        for p, w in zip(paths, chance / chance.sum()):
            first[p[0]] += w
            for a, b in itertools.pairwise(p):
                moves[a, b] += w
            for c, k in zip(seen, p):
                emits[c, k] += w
    got = markov.expect(*markov.spans(texts, np.array([0, 3, 5])), model)
    assert all(np.allclose(a, b, rtol=1e-4, atol=1e-5) for a, b in zip(got, (first, moves, emits, fit)))


def test_training_rows_cover_every_text_once():
    import numpy as np

    first = np.array([0, 1, 130, 194, 194 + 65])
    classes = np.arange(first[-1])
    rows, size, opens = markov.spans(classes, first)
    assert [c for row, n in zip(rows, size) for c in row[:n]] == list(classes)
    assert list(rows[opens, 0]) == list(first[:-1])


def test_pieces_equal_the_library(docs, none):
    import os

    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = pieces.load(path), SentencePieceProcessor(model_file=path)
    for r in pieces.encoded(docs, model).collect():
        assert r.pieces == (None if r.doc.text is None else library.encode(r.doc.text))
        assert r.exact is (None if r.doc.text is None else True)
    assert pieces.encoded(none, model).count() == 0


def test_private_data(spark, none):
    # Invented addresses and numbers.
    text = "Ä write to ann.b@example.org or 10.0.0.256 10.0.0.25, card 4111 1111 1111 1111 tel +49 (30) 1234567."
    rows = spark.createDataFrame([(1, text, "s"), (2, None, "d"), (3, "", "x"), (None, "plain", None), (1, text, "s")], "doc_id long, text string, spans string")
    spans = {r.doc.doc_id: [(s.kind, r.text[s.start:s.end]) for s in r.spans] for r in privacy.private_spans(rows).collect()}
    assert spans[1] == [("email", "ann.b@example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567")]
    clean = {r.doc_id: r for r in privacy.sanitised(rows).collect()}
    assert clean[1].text == "Ä write to <email> or 10.0.0.256 <ip>, card <card> tel <phone>."
    assert clean[2].text is None and clean[3].text == "" and clean[None].text == "plain" and clean[1].spans == "s"
    assert privacy.sanitised(none).count() == 0


def test_terms_that_give_an_identifier_away(spark):
    # Invented name and number: the name stands next to the number in many different sentences.
    told = [(i, f"a{i} b{i} Zebulon +49 30 1234567 c{i} d{i}") for i in range(8)]
    rows = spark.createDataFrame([*told, (8, "ask zebulon today"), *[(i, f"ask someone today {i}") for i in range(9, 4000)]], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitised(rows).where("doc_id < 12").collect()}
    assert "ebulon" not in clean[0] + clean[8] and clean[9] == "ask someone today 9"


def test_terms_far_from_a_frequent_identifier(spark):
    # Invented name and address: the name opens each letter, the address ends it, and a tenth of the documents are such letters.
    letters = [(i, "Dear Zebulon " + " ".join(f"w{i}x{j}" for j in range(40)) + " please write to zeb@example.org") for i in range(20)]
    copied = " ".join(f"copied{j}" for j in range(20))
    copies = [(i, f"p{i} q{i} {copied} ask ann@example.org {copied[::-1]} r{i} s{i}") for i in range(20, 30)]
    rows = spark.createDataFrame([*letters, *copies, *[(i, f"Dear someone please write to us {i}") for i in range(30, 200)]], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitised(rows).collect()}
    assert all("Zebulon" not in clean[i] and clean[i].startswith("Dear ") and clean[i].endswith("please write to <email>") for i in range(20))
    assert all("copied9 copied10" in clean[i] for i in range(20, 30)) and clean[30] == "Dear someone please write to us 30"


def test_mixing_meets_weights(spark, none):
    rows = spark.range(30_000).selectExpr("id as doc_id", "if(id % 10 = 0, 'rare', if(id % 10 < 8, 'common', null)) as source", "'t' as text", "1 as n", "2 as rate")
    counts = {r.source: r["count"] for r in mixing.mix(rows).groupBy("source").count().collect()}
    assert all(abs(n - 10_000) < 500 for n in counts.values()) and len(counts) == 3
    counts = {r.source: r["count"] for r in mixing.mix(rows, {"rare": 3, None: 1}, 2_000).groupBy("source").count().collect()}
    assert abs(counts["rare"] - 1500) < 150 and abs(counts[None] - 500) < 100 and "common" not in counts
    assert sorted(mixing.mix(rows).columns) == sorted(rows.columns)
    assert mixing.mix(none).count() == 0


def test_language(spark, none):
    rows = [(i, " ".join(("the house and " if i % 2 else "der haus und ") + f"x{i}" for _ in range(5)), "en" if i % 2 else "de", "k") for i in range(80)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    odd = spark.createDataFrame([(100, None, None, None), (101, "12 34", "en", None), (102, "", None, None), (103, "and the house", "de", None)], labelled.schema)
    got = {r.doc.doc_id: r for r in language.identify(labelled.union(odd), language.fit(labelled)).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows) and got[103].lang_pred == "en"
    assert all((got[i].lang_pred, got[i].score, got[i].accepted) == ("und", 0.0, False) for i in (100, 101, 102))
    assert language.identify(none, language.fit(none)).count() == 0
    assert {r.lang_pred for r in language.identify(odd, language.fit(none)).collect()} == {"und"}


def test_texts_of_no_known_language_are_rejected(spark):
    import random

    # Made-up texts: random sentences of common words, and random letters.
    pick = random.Random(1)
    words = {"en": "the house and water of this river with their which would have been there other people about time".split(),
             "de": "das haus und wasser von diesem fluss mit ihren welche hatten gewesen dort andere menschen zeit nicht auch".split(),
             "nl": "het huis en het water van deze rivier met hun die zouden hebben geweest daar andere mensen over tijd niet ook".split()}

    def text(lang, n):
        return " ".join(pick.choices(words[lang], k=n))

    labelled = spark.createDataFrame([(i, text(lang, pick.choice((1, 60, 300))), lang) for i in range(300) for lang in [("en", "de")[i % 2]]], "doc_id long, text string, lang string")
    known = [text(lang, n) for lang in ("en", "de") for n in (8, 30, 300) for _ in range(10)]
    foreign = [text("nl", n) for n in (30, 300) for _ in range(10)]
    letters = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz    ", k=n)) for n in (100, 2000) for _ in range(10)]
    rows = spark.createDataFrame(list(enumerate(known + foreign + letters)), "doc_id long, text string")
    got = {r.doc.doc_id: r.accepted for r in language.identify(rows, language.fit(labelled)).collect()}
    assert sum(got[i] for i in range(60)) >= 57 and not any(got[i] for i in range(60, 100))
