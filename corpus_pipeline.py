"""Prepare a corpus for language-model training: from raw documents to token ids, stage by stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm import language, mixing, pieces, privacy, similar_texts
from gaugeflow.llm.storage import saved, table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose text is near enough to one of the languages that the labels name."""
    return language.identify(docs, language.fit(docs)).where("accepted").select("doc.*")


def one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near copies, that with the smallest id."""
    found = similar_texts.near_copies(docs)
    own = similar_texts.row_name(F.col("doc.doc_id"), F.col("doc.text"))
    return found.where(own == F.col("class_id")).dropDuplicates(["class_id"]).select("doc.*")


def without_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace identifiers by their kind and remove terms that give them away."""
    return privacy.sanitised(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that all sources have the same weight, in random order."""
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of every text, with the vocabulary in the folder that TOKENIZER_DIR names."""
    model = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encoded(docs, model).select("doc.doc_id", "pieces", "exact")


STAGES = [
    ("known language", known_language),
    ("one of each class", one_of_each_class),
    ("without private data", without_private_data),
    ("mixed sources", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before has written."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
