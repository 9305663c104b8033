"""Text jobs on a data folder: each reads the folder's tables and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm import (embedding_dedup, exact_dedup, fingerprints, language, language_model, licenses, near_dedup,
                          phrases, repeated_passages, source_mix, subword, whitening)
from seastate.sources.tables import Tables


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text, white space aside."""
    return exact_dedup.equal_texts(Tables(spark, folder).documents)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word runs."""
    return near_dedup.near_duplicates(Tables(spark, folder).documents)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of each document."""
    return source_mix.taken_words(Tables(spark, folder).documents)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licenses.scan_licenses(Tables(spark, folder).documents)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.9."""
    return embedding_dedup.linked_vectors(Tables(spark, folder).embeddings)


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages of 200 bytes that occur twice."""
    return repeated_passages.removal_report(Tables(spark, folder).documents)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model learned from nine tenths of them."""
    docs = Tables(spark, folder).documents
    scored = language_model.score_texts(docs, ~language.held_out(10, 0))
    return scored.select("doc_id", language.held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document, with a model learned from three quarters of them."""
    return language.languages_with_holdout(Tables(spark, folder).documents)


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def subword_encoding(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Subword pieces of each document, with digests of them and of the text they decode to."""
    vocabulary = subword.load_vocabulary(model_file or tokenizer_file())
    return subword.encoding_report(Tables(spark, folder).documents, vocabulary)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading components of each vector in standard deviations.

    ``deviation`` is NULL where it exceeds 64 bits; ``exact_deviation`` always has it.
    """
    found = whitening.whitened_components(Tables(spark, folder).embeddings)
    return found.select("vec_id", "component", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
                        "explained", "identity_error", F.col("deviation").alias("exact_deviation"))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together most."""
    return phrases.collocations(Tables(spark, folder).documents)


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy."""
    return fingerprints.fingerprint_edits(Tables(spark, folder).documents)
