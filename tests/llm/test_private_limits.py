"""Private data in texts at the edge: endless domains and very short names."""

from gaugeflow.llm import privacy


def test_a_domain_of_very_many_parts(spark):
    address = "x@a" + ".a" * 100_000  # made up
    rows = spark.createDataFrame([(1, f"{address} end")], "doc_id long, text string")
    assert [(s.kind, s.start, s.end) for s in privacy.private_spans(rows).first().spans] == [("email", 0, len(address))]


def test_names_of_two_letters(spark):
    # Invented name and number: the name stands next to the number in many different sentences.
    told = [(i, f"a{i} b{i} Li +49 30 1234567 c{i} d{i}") for i in range(8)]
    rows = spark.createDataFrame([*told, *[(i, f"ask us today {i}") for i in range(9, 4000)]], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in privacy.sanitised(rows).where("doc_id < 12").collect()}
    assert not any(" Li " in clean[i] for i in range(8)) and clean[9] == "ask us today 9"
