"""Exact deduplication of texts with a separate path for very frequent ones.

Two texts are equal when they are identical after white space (space and U+0009 to
U+000D) is removed; NULL counts as empty.  Of equal texts the one with the most code
points in its original form is kept, then the smallest ``doc_id``.

Digests are computed once and stored.  A Misra-Gries style summary (``approx_top_k``)
names the digests that may be frequent; their true counts and winners are aggregated
exactly and broadcast, at most ``FREQUENT`` rows, so copies of a popular text never
meet in one task.  All other digests go through an ordinary shuffle, where a group
can hold no more than the summary's error bound (rows / ``TRACKED``) or the count of
the least frequent text that was broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.plans.io import publish_new

FREQUENT = 1024
TRACKED = 4096
SPACE = " \t\n\x0b\x0c\r"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, length in code points and SHA-256 of the text without white space."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.char_length(text).alias("length"),
                       F.sha2(F.translate(text, SPACE, ""), 256).alias("text_sha256"))


def equal_texts(docs: DataFrame, frequent: int = FREQUENT, tracked: int = TRACKED) -> DataFrame:
    """One row per document: the document kept of its group, the group's size, its digest.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256``.  Empty and NULL texts
    form one group.  Other columns of ``docs`` are not read.
    """
    digests = publish_new(docs.sparkSession, "text_digests", text_digests(docs))
    heavy = (digests.agg(F.expr(f"approx_top_k(text_sha256, {frequent}, {tracked})").alias("top"))
             .select(F.explode("top.item").alias("text_sha256")))
    best = F.max(F.struct("length", (-F.col("doc_id")).alias("minus_id"))).alias("best")
    winners = (digests.join(F.broadcast(heavy), "text_sha256", "left_semi")
               .groupBy("text_sha256").agg(best, F.count(F.lit(1)).alias("group_size")))
    winners = publish_new(docs.sparkSession, "frequent_texts", winners)

    popular = digests.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    rest = (digests.join(F.broadcast(winners), "text_sha256", "left_anti")
            .withColumns({"best": F.max(F.struct("length", (-F.col("doc_id")).alias("minus_id"))).over(group),
                          "group_size": F.count(F.lit(1)).over(group)}))
    keep_id = -F.col("best.minus_id")
    return popular.unionByName(rest).select(
        "doc_id", keep_id.alias("keep_id"), "group_size",
        (F.col("doc_id") == keep_id).alias("kept"), "text_sha256")


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`equal_texts` does not keep."""
    dropped = equal_texts(docs).filter("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
