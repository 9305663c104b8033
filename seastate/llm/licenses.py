"""Licence detection: exact phrases and near-complete licence notices in whole texts.

Words are runs of letters and digits (and any character above U+007F) of the text
with A-Z lower-cased.  Two searches run over every document:

* phrases, whose words must stand consecutively anywhere in the text;
* notices, by an exact set-similarity join between text blocks and the notice
  templates: a block matches if it contains at least ``CONTAINMENT`` of a template's
  distinct words.  The template's words are ordered by how many documents hold them.
  A matching block must hold one of its rarest ``n - ceil(t * n) + 1`` words (prefix
  filter), at least ``ceil(t * n)`` template words in all (length filter), and enough
  of the template's words from the first shared one on (positional filter).

Each notice has blocks of its own, twice as long as the notice and starting every notice length,
so a copy of it lies whole inside one of them wherever it begins.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastate.llm.license_notices import NOTICES
from seastate.plans.io import publish_new

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

CONTAINMENT = 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def spaced_words(text: Column) -> Column:
    """The lower-cased words of a text with one space before and after each; NULL counts as empty."""
    between = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _BETWEEN, " ")
    return F.concat(F.lit(" "), F.ltrim(F.rtrim(between)), F.lit(" "))


def notice_words(notice: str) -> list[str]:
    """The words of a notice by the rule of :func:`spaced_words`."""
    return re.findall("[a-z0-9]+", notice.lower())


def _with_words(docs: DataFrame) -> DataFrame:
    """``doc_id, spaced``; the array in between makes Spark compute the words once, however often they are used."""
    once = F.array(F.struct("doc_id", spaced_words(F.col("text")).alias("spaced")))
    return docs.select(F.inline(once))


def _count_spaces(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Add ``n_base, first_word, last_word, base_labels`` for ``spaced``, the words with one space around each."""
    n_words = F.col("n_words")
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in phrases.items():
        text, found = F.col("spaced"), F.col("spaced").contains(f" {phrase} ")
        counts.append(F.when(found, F.regexp_count(text, F.lit(f" {phrase}(?= )"))).otherwise(0))
        firsts.append(F.when(found, _count_spaces(F.substring_index(text, f" {phrase} ", 1))))
        after = _count_spaces(F.substring_index(text, f" {phrase} ", -1))
        lasts.append(F.when(found, n_words - after - len(phrase.split())))
        labels.append(F.when(found, F.lit(label)))
    return docs.withColumns({
        "n_base": sum(counts[1:], counts[0]).cast("long"),
        "first_word": F.array_min(F.array(*firsts)).cast("long"),
        "last_word": F.array_max(F.array(*lasts)).cast("long"),
        "base_labels": F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))),
    })


def ordered_templates(present: DataFrame, notices: dict[str, str], containment: float) -> list[tuple]:
    """``(label, words from rare to frequent, words a match needs, length)`` per notice.

    ``present`` has one row per document and template word it holds.  The result is as
    large as the notices, however many documents there are.
    """
    held = {r["word"]: r["count"] for r in present.groupBy("word").count().collect()}
    out = []
    for label, text in notices.items():
        words = notice_words(text)
        ordered = sorted(set(words), key=lambda w: (held.get(w, 0), w))
        out.append((label, ordered, _needed(ordered, containment), len(words)))
    return out


def _needed(distinct, containment: float) -> int:
    return math.ceil(containment * len(distinct) - 1e-9)


def notice_matches(docs: DataFrame, templates: list[tuple]) -> DataFrame:
    """``doc_id, label, containment`` of each notice that some block of the document matches.

    ``docs`` has ``doc_id, words``.
    """
    spark = docs.sparkSession
    ranked = [(label, word, place, len(ordered), needed, length)
              for label, ordered, needed, length in templates for place, word in enumerate(ordered)]
    terms = spark.createDataFrame(ranked, "label string, word string, place int, size int, needed int, length int")
    prefix = sorted({w for _, ordered, needed, _ in templates for w in ordered[:len(ordered) - needed + 1]})

    spots = (docs.filter(F.arrays_overlap("words", F.array(*map(F.lit, prefix))))
             .select("doc_id", F.posexplode("words").alias("at", "word")).join(F.broadcast(terms), "word"))
    block = F.floor(F.col("at") / F.col("length"))
    held = spots.select("doc_id", "label", "place", "size", "needed", F.explode(F.array(block - 1, block)).alias("block")).distinct()
    shared = held.groupBy("doc_id", "block", "label").agg(
        F.count(F.lit(1)).alias("overlap"), F.min("place").alias("first"),
        F.first("size").alias("size"), F.first("needed").alias("needed"))
    matched = shared.filter((F.col("first") <= F.col("size") - F.col("needed"))
                            & (F.col("overlap") >= F.col("needed")))
    return matched.groupBy("doc_id", "label").agg(F.max(F.col("overlap") / F.col("size")).alias("containment"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """Licence phrases and notices per document.

    Columns: ``doc_id, n_words, n_base`` (places of phrases), ``first_word, last_word``
    (their smallest and largest start, NULL without one), ``base_labels`` and ``labels``
    (sorted, comma-joined; ``labels`` has those of matched notices too) and ``score``: 1
    with a phrase, else the best containment of a matched notice, else 0.  ``doc_id`` must be unique.

    Texts are read once.  Only a text that holds enough words of some notice keeps its words for the join.
    """
    spark = docs.sparkSession
    templates = {label: sorted(set(notice_words(text))) for label, text in notices.items()}
    vocabulary = sorted(set().union(*templates.values()))
    told = _with_words(docs).withColumns({
        "n_words": F.when(F.col("spaced") == "  ", 0).otherwise(_count_spaces(F.col("spaced")) - 1).cast("long"),
        "present": F.array_intersect(F.split("spaced", " "), F.array(*map(F.lit, vocabulary)))})
    enough = F.lit(False)
    for words in templates.values():
        enough |= F.size(F.array_intersect("present", F.array(*map(F.lit, words)))) >= _needed(words, containment)
    told = phrase_places(told, phrases).withColumn("words", F.when(enough, F.split(F.trim("spaced"), " "))).drop("spaced")
    told = publish_new(spark, "license_phrases", told)

    ordered = ordered_templates(told.select(F.explode("present").alias("word")), notices, containment)
    matches = notice_matches(told.filter("words IS NOT NULL").select("doc_id", "words"), ordered)
    matches = matches.groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("containment").alias("best"))

    both = F.array_sort(F.array_union("base_labels", F.coalesce("more", F.array().cast("array<string>"))))
    return told.join(matches, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join(both, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
