"""Whole blocks of texts reach Python one at a time."""

from gaugeflow.llm import repeats


def test_blocks_are_not_handed_over_in_batches(spark):
    # Made-up texts; the second repeats the first.
    text = "".join(chr(97 + i * i % 23) for i in range(900))
    docs = spark.createDataFrame([(1, text), (2, text), (3, "other")], "doc_id long, text string")
    found = repeats.without_repeated_strings(docs)
    assert "MapInPandas" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r.doc_id, r.n_removed) for r in found.orderBy("doc_id").collect()] == [(1, 900), (2, 900), (3, 0)]
