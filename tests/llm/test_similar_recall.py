"""Similar texts: recall against brute force, and texts that share a template."""

import random
from collections import Counter

import pytest

from gaugeflow.llm import similar_texts


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_links_equal_brute_force_near_the_threshold(spark):
    # Made-up texts: each has partners that differ from it in some places.
    pick = random.Random(5)
    texts = []
    for family in range(400):
        base = [f"f{family}w{pick.randrange(10**6)}" for _ in range(200)]
        for copy in range(3):
            changed = list(base)
            for at in pick.sample(range(200), pick.randrange(1, 7)):
                changed[at] = f"c{copy}x{at}"
            texts.append(" ".join(changed))
    sets = [shingles(t) for t in texts]
    pairs = [(a, b) for f in range(0, len(texts), 3) for a, b in ((f, f + 1), (f, f + 2), (f + 1, f + 2))]
    similar = [(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    expected = Counter(x for pair in similar for x in pair)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc.doc_id: r.n_links for r in similar_texts.near_copies(rows).collect()}
    assert 200 < len(similar) < len(pairs) - 200
    assert all(got[i] <= expected[i] for i in got)
    assert sum(got.values()) >= 0.99 * 2 * len(similar)


@pytest.mark.parametrize("shared", [110, 185])
def test_a_common_template_joins_no_group(spark, shared):
    # Made-up texts with the same opening: at 110 of 200 words alike by about 0.37, at 185 by about 0.83.
    opening = " ".join(f"t{i}" for i in range(shared))
    texts = [(i, opening + " " + " ".join(f"d{i}w{j}" for j in range(200 - shared))) for i in range(700)]
    rows = spark.createDataFrame(texts, "id long, text string")
    bands, size = similar_texts.choose_bands(0.8)
    groups = similar_texts.candidate_groups(similar_texts.sketches(rows, 5, bands, size), 0.8, bands * size)
    assert groups.count() == (700 if shared == 185 else 0)
    assert groups.select("root").distinct().count() == (shared == 185)


def test_a_row_without_id_and_text_is_no_other_document(spark):
    rows = spark.createDataFrame([(42, "some text"), (None, None)], "doc_id long, text string")
    assert len({r.class_id for r in similar_texts.near_copies(rows).collect()}) == 2
