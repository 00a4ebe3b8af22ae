"""Find personal data and the terms that give it away, and take both out of texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.storage import saved, table

# Kind, pattern, a cheap test that every text with a match passes, and what a match must satisfy.
# Possessive loops and the lookbehinds only spare the matcher work; they match the same strings.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
TERM = "term"
SPACES = r"[\x20\x09-\x0D]+"

HIDDEN = "\0"  # stands for an identifier among the words of its text
NEAR_WORDS = 5  # words on either side of an identifier that make up its surroundings
BESIDE = 2  # the same for a term
LEAST_CONTEXTS = 3  # different surroundings in which term and identifier must occur together
LEAST_SHARE = 0.5  # of the documents with the term, the share that hold the identifier
LEAST_PART = 0.8  # of the identifier's own information, the part that the term must give
LEAST_BITS = 24.0  # information from all documents with both; less can be chance


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits satisfies the Luhn checksum."""
    def value(i: Column) -> Column:
        d = F.ascii(F.substring(number, F.length(number) - i, F.lit(1))) - 48
        twice = d * 2
        return F.when(i % 2 == 0, d).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


KINDS = {
    "email": (EMAIL, lambda text: text.contains("@"), lambda m: F.lit(True)),
    "ip": (IP, lambda text: text.rlike(r"[0-9]\.[0-9]"), lambda m: m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")),
    "card": (CARD, lambda text: text.rlike(r"(?:[0-9][\x20-]?){11}[0-9]"),
             lambda m: F.length(digits(m)).between(12, 19) & passes_luhn(digits(m))),
    "phone": (PHONE, lambda text: text.rlike(r"\+[0-9]"), lambda m: F.length(digits(m)).between(9, 15)),
}
SPAN = "array<struct<start:int,kind_order:int,kind:string,end:int,value:string>>"


def matches(text: Column, pattern: Column, kind: str, order: int) -> Column:
    """All leftmost matches with their places in code points: the pieces between matches give the distances."""
    found = F.arrays_zip(F.call_function("split", text, pattern, F.lit(-1)).alias("before"),
                         F.call_function("regexp_extract_all", text, pattern, F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(a: Column, x: Column) -> Column:
        begin = a["at"] + F.length(x["before"])
        end = begin + F.length(x["value"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"),
                        end.alias("end"), x["value"].alias("value"))
        return F.when(x["value"].isNull(), a).otherwise(
            F.struct(end.alias("at"), F.concat(a["spans"], F.array(span)).alias("spans")))

    return F.aggregate(found, start, step, lambda a: a["spans"])


def identifiers(text: Column) -> Column:
    """E-mail addresses, IP addresses, card numbers and phone numbers of a text, by place."""
    def of_kind(order: int, kind: str) -> Column:
        pattern, may_match, valid = KINDS[kind]
        found = F.filter(matches(text, F.lit(pattern), kind, order), lambda s: valid(s["value"]))
        return F.when(may_match(text), found).otherwise(F.array().cast(SPAN))

    return F.array_sort(F.concat(*(of_kind(i, kind) for i, kind in enumerate(KINDS))))


def replaced(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """``text`` with a label in place of each span; overlapping spans are replaced together, by the label of the first."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(a: Column, s: Column) -> Column:
        clear = F.call_function("substring", text, a["at"] + 1, s["start"] - a["at"])
        return F.when(s["start"] < a["at"], F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(a["out"], clear, label(s)).alias("out")))

    return F.aggregate(spans, start, step, lambda a: F.concat(a["out"], F.call_function("substring", text, a["at"] + 1, F.length(text))))


def telling_terms(found: DataFrame) -> DataFrame:
    """Terms that give away an identifier, one row each: (term).

    A term is told by the corpus: it occurs anywhere in documents with the
    identifier, in several different surroundings, at least ``LEAST_SHARE`` of
    all documents with the term hold that identifier, and the term gives nearly
    all the information that the identifier itself would.  Copies of one
    passage are one surrounding.  ``found`` has the columns text and spans.
    """
    holding = found.where(F.size("spans") > 0).select(F.xxhash64("text").alias("of"), "text", "spans")
    before = F.split(F.expr("substring(text, greatest(span.start - 120, 0) + 1, least(span.start, 120))"), SPACES)
    after = F.split(F.expr("substring(text, span.end + 1, 120)"), SPACES)
    near = F.concat(*(F.slice(F.filter(words, lambda w: w != ""), 1, NEAR_WORDS) for words in (F.reverse(before), after)))
    # Documents with equal texts share a key and are counted by ``copies``.
    copies = holding.groupBy("of").agg(F.count("*").alias("copies"))
    held = (holding.select("of", "text", F.explode("spans").alias("span")).select("of", F.col("span.value").alias("entity"), F.xxhash64(F.transform(near, F.lower)).alias("around"))
            .groupBy("of", "entity").agg(F.min("around").alias("around")).join(copies, "of"))
    held = saved(held, "identifiers")
    known = held.groupBy("entity").agg(F.sum("copies").alias("documents"), F.count("*").alias("texts")).where(F.col("texts") >= LEAST_CONTEXTS).drop("texts")
    held = saved(held.join(known, "entity"), "frequent-identifiers")

    words = F.split(F.lower(replaced(F.col("text"), F.col("spans"), lambda s: F.lit(HIDDEN))), SPACES)
    beside = F.transform("words", lambda w, i: F.struct(w.alias("term"), F.xxhash64(
        F.slice("words", F.greatest(i + 1 - BESIDE, F.lit(1)), F.least(i, F.lit(BESIDE)) + 1 + BESIDE)).alias("beside")))
    terms = (holding.join(held, "of", "left_semi").select("of", words.alias("words"))
             .select("of", F.explode(beside).alias("word")).select("of", "word.*")
             .where((F.col("term") != "") & ~F.col("term").contains(HIDDEN)).groupBy("of", "term").agg(F.min("beside").alias("beside")))
    terms = saved(terms, "words-with-identifiers")
    often = terms.groupBy("term").agg(F.count("*").alias("texts")).where(F.col("texts") >= LEAST_CONTEXTS).select("term")
    spread = saved(found.select(F.explode(F.array_distinct(F.split(F.lower("text"), SPACES))).alias("term"))
                   .groupBy("term").agg(F.count("*").alias("with_term")).join(often, "term", "left_semi"), "word-counts")
    # A term in more documents than this can't reach the share, so frequent words are never paired.
    rare = F.col("with_term") * LEAST_SHARE <= F.col("documents")
    most = held.agg(F.max("documents").alias("documents"))
    few = spread.crossJoin(F.broadcast(most)).where(rare).drop("documents")  # one row
    pairs = (terms.join(few, "term").join(held, "of").where(rare)
             .groupBy("entity", "term", F.xxhash64("around", "beside").alias("context"))
             .agg(F.sum("copies").alias("n"), F.any_value("with_term").alias("with_term"), F.any_value("documents").alias("documents"))
             .groupBy("entity", "term").agg(F.count("*").alias("contexts"), F.sum("n").alias("together"),
                                            F.any_value("with_term").alias("with_term"), F.any_value("documents").alias("documents")))
    size = found.agg(F.count("*").alias("size"))
    share = F.col("together") / F.col("with_term")
    own = F.log2(F.col("size") / F.col("documents"))
    bits = own + F.log2(share)
    return (pairs.where((F.col("contexts") >= LEAST_CONTEXTS) & (share >= LEAST_SHARE)).crossJoin(F.broadcast(size))  # one row
            .where((bits >= own * LEAST_PART) & (bits * F.col("together") >= LEAST_BITS)).select("term").distinct())


def term_pattern(terms: Column) -> Column:
    """A pattern for any of the terms as a whole word, in any case."""
    quoted = F.transform(terms, lambda t: F.regexp_replace(t, r"([^\p{L}\p{N}])", r"\\$1"))
    return F.concat(F.lit(r"(?iu)(?<![^\x20\x09-\x0D])(?:"), F.array_join(quoted, "|"), F.lit(r")(?![^\x20\x09-\x0D])"))


def private_spans(docs: DataFrame) -> DataFrame:
    """``docs`` packed as ``doc``, with its text (null: empty) and ``spans``: identifiers and telling terms by place.

    Works on whole texts of any length.  Repeated rows are kept and treated
    alike; columns of any name stay inside ``doc``.
    """
    text = F.coalesce(F.col("doc.text").cast("string"), F.lit(""))
    packed = docs.select(F.struct("*").alias("doc"))
    found = packed.select("doc", text.alias("text")).withColumn("spans", identifiers(F.col("text")))
    terms = saved(telling_terms(found.select("text", "spans")), "terms")
    if terms.isEmpty():
        return found
    held = (packed.select(text.alias("text")).select(F.xxhash64("text").alias("of"), F.explode(F.array_distinct(F.split(F.lower("text"), SPACES))).alias("term"))
            .join(terms, "term", "left_semi").groupBy("of").agg(F.sort_array(F.collect_set("term")).alias("terms")))
    held = saved(held, "texts-with-terms")  # of known size, so whole texts are shuffled only if these are many
    more = matches(F.col("text"), term_pattern(F.col("terms")), TERM, len(KINDS))
    return (found.join(held, F.xxhash64("text") == F.col("of"), "left")
            .select("doc", "text", F.when(F.col("terms").isNull(), F.col("spans"))
                    .otherwise(F.array_sort(F.concat("spans", more))).alias("spans")))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with identifiers generalised to their kind, as ``<email>``, and telling terms removed.

    Overlapping spans are replaced together, by the kind of the first.  Null texts stay null.
    """
    def label(s: Column) -> Column:
        return F.when(s["kind"] == TERM, F.lit("")).otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))

    clean = replaced(F.col("text"), F.col("spans"), label)
    columns = [F.when(F.size("spans") == 0, F.col("doc.text")).otherwise(clean).alias(c) if c == "text" else F.col("doc")[c].alias(c)
               for c in docs.columns]
    return private_spans(docs).select(*columns)


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many identifiers of each kind it holds and where all private spans lie."""
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != TERM)
    return private_spans(table(spark, root, "documents")).select(
        F.col("doc.doc_id").alias("doc_id"), *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
