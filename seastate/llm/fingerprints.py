"""Order-sensitive document fingerprints (Order MinHash), in built-in column functions.

A text is read as its runs of ``RUN_WORDS`` words, each numbered by how often it came before, so
repeats count as often as they occur.  The ``SIGNATURES`` runs with the smallest hashes are selected;
each is paired with the next larger one, the two are put back in text order and hashed together.
The pairs of two texts agree where the texts have the same runs, as often and in the same order, so their
shared part falls with every edit, and also when passages change places.

Texts are compared as sequences of words between white space (space, U+0009 to U+000D).  A text of fewer
than ``RUN_WORDS`` words is one run; a text without words, NULL included, has an empty fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seastate.plans.io import publish_new

RUN_WORDS = 2
SIGNATURES = 64
PLACE_BITS = 30  # no string holds as many words as would need more
_PLACE = (1 << PLACE_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once although ``body`` may use it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _content(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(~_PLACE))


def _pack(content: Column, place: Column) -> Column:
    """A hash without its last bits, which hold a place in the text instead."""
    return _content(content).bitwiseOR(place.cast("long"))


def _numbered(runs: Column) -> Column:
    """Sorted, packed runs, hashed anew with the number of equal runs before them in the text."""
    last = F.size(runs) - 1
    begins = F.filter(F.sequence(F.lit(0), last), lambda j: (j == 0) | (
        _content(F.get(runs, j)) != _content(F.get(runs, F.greatest(j - 1, F.lit(0))))))

    def of_group(groups: Column) -> Column:
        return F.flatten(F.transform(groups, lambda begin, q: F.transform(
            F.slice(runs, begin + 1, F.coalesce(F.get(groups, q + 1), last + 1) - begin),
            lambda run, number: _pack(F.xxhash64(_content(run), number), run.bitwiseAND(F.lit(_PLACE))))))

    return _let(begins, of_group)


def _paired(chosen: Column) -> Column:
    """32-bit hashes of each selected run with the next, in text order."""
    def pair(run: Column, j: Column) -> Column:
        other = F.get(chosen, (j + 1) % F.size(chosen))
        ahead = run.bitwiseAND(F.lit(_PLACE)) <= other.bitwiseAND(F.lit(_PLACE))
        return F.hash(_content(F.when(ahead, run).otherwise(other)), _content(F.when(ahead, other).otherwise(run)))

    return F.array_distinct(F.transform(chosen, pair))


def signatures(text: Column) -> Column:
    """The distinct signatures of a text, at most ``SIGNATURES``."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), "")

    def of_words(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - RUN_WORDS + 1, F.lit(1))),
                           lambda i: _pack(F.xxhash64(F.slice(words, i, F.lit(RUN_WORDS))), i))
        chosen = _let(F.sort_array(runs), lambda runs: F.slice(F.sort_array(_numbered(runs)), 1, SIGNATURES))
        return F.when(F.size(words) > 0, _let(chosen, _paired)).otherwise(F.array().cast("array<int>"))

    return _let(words, of_words)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal signatures, 0 to 1; 1 for two empty fingerprints."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def as_text(found: Column) -> Column:
    """Signatures as one string, eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda x: F.lower(F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")


def following_ids(docs: DataFrame) -> DataFrame:
    """``doc_id, next_id, n_chars``: the next larger ``doc_id`` of each; after the largest, the smallest.

    Ids are dealt out by range; only the first of each range passes between tasks.
    """
    ids = (docs.filter("doc_id IS NOT NULL").groupBy("doc_id")
           .agg(F.max(F.coalesce(F.char_length("text"), F.lit(0))).cast("long").alias("n_chars")))
    ids = publish_new(docs.sparkSession, "ordered_ids",
                      ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()))
    heads = ids.groupBy("part").agg(F.min("doc_id").alias("head"))
    everything = Window.partitionBy(F.lit(0))  # one row per range
    heads = heads.select("part", F.coalesce(F.lead("head").over(everything.orderBy("part")), F.min("head").over(everything)).alias("after"))
    following = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return (ids.withColumn("following", following).join(F.broadcast(heads), "part")
            .select("doc_id", F.coalesce("following", "after").alias("next_id"), "n_chars"))


def edited_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, next_id, text, edited``: the last quarter of each text replaced by the start of the next document.

    The replaced part has floor(code points / 4) code points, and so has the new one unless the next
    document is shorter.  Where rows share a ``doc_id``, each is edited, and the smallest text is the next
    document's.  A row without ``doc_id`` has no next document and only loses its last quarter.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = publish_new(docs.sparkSession, "next_documents", following_ids(docs))
    wanted = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("before"), F.expr("int(n_chars div 4)").alias("quarter"))
    # Both joins take NULL for a value like others, so that they can share one shuffle of the texts.
    starts = (texts.join(wanted, texts.doc_id.eqNullSafe(wanted.doc_id)).groupBy("before")
              .agg(F.min(F.left("text", F.col("quarter"))).alias("start"), F.first(wanted.doc_id).alias("next_id")))
    quarter = F.expr("int(char_length(text) div 4)")
    return texts.join(starts, texts.doc_id.eqNullSafe(starts.before), "left").select(
        "doc_id", "next_id", "text",
        F.concat(F.left("text", F.char_length("text") - quarter), F.left(F.coalesce("start", F.lit("")), quarter)).alias("edited"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of their edited forms, and how alike they are.

    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``; see
    :func:`edited_texts`.  ``near_next`` is 0 for a row without ``doc_id``.
    """
    found = edited_texts(docs).select(
        "doc_id", "next_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        signatures(F.col("text")).alias("own"), signatures(F.col("edited")).alias("changed"))
    found = publish_new(docs.sparkSession, "fingerprints", found)
    nexts = found.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("own").alias("others"))
    return found.join(nexts, "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        F.when(F.col("others").isNull(), 0.0).otherwise(likeness(F.col("own"), F.col("others"))).alias("near_next"))
