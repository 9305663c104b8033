"""From raw documents to token ids: the text operators as one pipeline.

Each stage takes ``(spark, docs, folder)`` and returns a table, which is stored and read again
before the next stage, so a lost executor never repeats finished stages.  All stages but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seastate.llm import exact_dedup, language, near_dedup, source_mix, subword
from seastate.llm.jobs import tokenizer_file
from seastate.plans.io import publish_new
from seastate.sources.tables import Tables

NEAR_SIMILARITY = 0.8


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents mainly in a known language; ``lang`` holds it."""
    return language.keep_known_languages(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.drop_equal_texts(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs, NEAR_SIMILARITY)


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The words that a mix of all sources by weight takes; a document may come twice."""
    return source_mix.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, ids``: the subword pieces of each text."""
    return subword.encoded_documents(docs, subword.load_vocabulary(tokenizer_file()))


STAGES = [
    ("known languages", known_languages),
    ("distinct texts", distinct_texts),
    ("distinct contents", distinct_contents),
    ("weighted mix", weighted_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = Tables(spark, folder).documents
    for name, stage in STAGES:
        docs = publish_new(spark, "pipeline_" + name.replace(" ", "_"), stage(spark, docs, folder))
    return docs
