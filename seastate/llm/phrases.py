"""Phrases of two or three words that stand together more often than chance, per language.

The counts are kept as stripes: each prefix of one or two words has an associative counter of the
words that follow it.  Tasks build stripes from whole texts, and stripes of the same prefix are merged
entry by entry.  A phrase's count is an entry, so the stripes answer every question about a phrase:
its extensions and the most frequent of them, and the counts of its parts.

A phrase cannot be more frequent than its parts.  So words are counted first, and a stripe is only built
where all shorter parts may reach the least count; a bit table of fixed size tells, and its rare mistakes
merely leave some entries to be dropped after merging.  The stripes of very frequent prefixes, at most
``1 / HOT_SHARE`` of them, are cut into slices by the next word, so none is merged in one task.
Only whole documents go to a task, never a whole language.

Words are compared by 64-bit hashes that include the language; the text of a frequent word is kept
once.  Two of m distinct words share a hash with a chance of about m * m / 2^65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seastate.llm.bit_table import bit_table, pair_keys
from seastate.llm.textarrays import lower, mix, take_strings, text_slices, word_bounds, word_hashes
from seastate.plans.io import publish_new

LEAST_COUNT = 10
BEST = 2000
SUBSUMED_PERCENT = 50
SCORE_UNIT = 1_000_000
HOT_SHARE = 1e-3
COMBINED = 1 << 21
SLICE_BYTES = 1 << 22
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True


def _words(batches) -> Iterator[tuple]:
    """Per slice: lower-cased bytes, word starts and ends, word hashes, which next word is in the same piece, owner."""
    for batch, data, offsets in text_slices(batches, limit=SLICE_BYTES):
        data = lower(data)
        broken = _BREAKS[data]
        data = np.where(broken, np.uint8(0x20), data)
        starts, ends, firsts = word_bounds(data, offsets)
        if not len(starts):
            continue
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        languages = batch.column("language").to_numpy(zero_copy_only=False).view(np.uint64)
        hashes = mix(word_hashes(data, starts, ends) ^ languages[owner])
        piece = np.cumsum(broken, dtype=np.int32)[starts]
        joined = np.zeros(len(starts), dtype=bool)
        joined[:-1] = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1])
        yield batch, data, starts, ends, hashes, joined, owner


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce("lang", F.lit("und"))
    return docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("language"))


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, w`` (its hash) and ``f`` (how often it occurs)."""
    def count(batches):
        for batch, data, starts, ends, hashes, _, owner in _words(batches):
            w, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(owner[at])), take_strings(data, starts[at], ends[at]),
                 pa.array(w.view(np.int64)), pa.array(n)], ["lang", "word", "w", "f"])

    return (texts.mapInArrow(count, "lang string, word string, w long, f long")
            .groupBy("lang", "word", "w").agg(F.sum("f").alias("f")))


def _hot(counts: DataFrame, columns: list[str], total: int) -> np.ndarray:
    """Keys that make up at least ``HOT_SHARE`` of all words; there cannot be more than its inverse."""
    rows = counts.filter(F.col("f") >= total * HOT_SHARE).select(columns).collect()
    keys = np.array([list(r) for r in rows], dtype=np.int64).reshape(-1, len(columns)).view(np.uint64)
    return keys[:, 0] if len(columns) == 1 else pair_keys(keys[:, 0], keys[:, 1])


def _combined(prefix: np.ndarray, following: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Entries of equal prefix and next word added up, in the order of both; ``prefix`` has one row per word."""
    order = np.lexsort((following, *prefix))
    prefix, following = prefix[:, order], following[order]
    new = np.concatenate(([True], (following[1:] != following[:-1]) | (prefix[:, 1:] != prefix[:, :-1]).any(axis=0)))
    at = np.flatnonzero(new)
    return prefix[:, at], following[at], np.add.reduceat(counts[order], at)


def stripes(texts: DataFrame, length: int, frequent: Broadcast, hot: np.ndarray, least: int) -> DataFrame:
    """``a, b, next, f``: merged entries of the stripes of all prefixes of ``length`` words.

    Entries below ``least`` are dropped.  ``b`` is 0 for prefixes of one word.
    """
    def packed(prefix, following, counts):
        key = prefix[0] if length == 1 else pair_keys(*prefix)
        cut = np.where(np.isin(key, hot), (following >> np.uint64(58)).astype(np.int64), 0)
        begins = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (cut[1:] != cut[:-1]))))
        offsets = pa.array(np.append(begins, len(key)).astype(np.int32))
        counter = pa.MapArray.from_arrays(offsets, pa.array(following.view(np.int64)), pa.array(counts))
        second = prefix[1][begins].view(np.int64) if length == 2 else np.zeros(len(begins), dtype=np.int64)
        for at in range(0, len(begins), 50_000):
            end = min(at + 50_000, len(begins))
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix[0][begins[at:end]].view(np.int64)), pa.array(second[at:end]),
                 pa.array(cut[begins[at:end]]), counter.slice(at, end - at)], ["a", "b", "cut", "counter"])

    def build(batches):
        table, held, size = frequent.value, [], 0
        for *_, hashes, joined, _ in _words(batches):
            if length == 1:
                known = table.find(hashes)
                place = np.flatnonzero(joined[:-1] & known[:-1] & known[1:])
            else:
                known = joined[:-1] & table.find(pair_keys(hashes[:-1], hashes[1:]))
                place = np.flatnonzero(known[:-1] & known[1:])
            if not len(place):
                continue
            prefix = np.stack([hashes[place + i] for i in range(length)])
            held.append(_combined(prefix, hashes[place + length], np.ones(len(place), dtype=np.int64)))
            size += len(held[-1][1])
            if size > COMBINED:
                held = [_combined(*(np.concatenate(x, axis=-1) for x in zip(*held)))]
                size = len(held[0][1])
                if size > COMBINED // 2:
                    yield from packed(*held[0])
                    held, size = [], 0
        if held:
            yield from packed(*_combined(*(np.concatenate(x, axis=-1) for x in zip(*held))))

    built = texts.mapInArrow(build, "a long, b long, cut long, counter map<long,long>")
    return (built.repartition("a", "b", "cut").select("a", "b", "cut", F.explode("counter").alias("next", "n"))
            .groupBy("a", "b", "cut", "next").agg(F.sum("n").alias("f")).filter(F.col("f") >= least).drop("cut"))


def _score(a, left, right):
    """floor(SCORE_UNIT * a * a / (left * right)) without rounding."""
    a, left, right = (F.col(c).cast("decimal(19,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(SCORE_UNIT).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends; phrases do not cross
    pieces.  A phrase of count ``a`` is cut where its parts, of counts ``l`` and ``r``, explain it best;
    ``score`` is a^2 / (l * r) in millionths.  A phrase is left out if half of its places or more lie in
    one longer phrase.  ``n`` counts all words of the language.  A NULL text is empty, a NULL ``lang`` is
    ``und``; repeated rows count each time; only ``text`` and ``lang`` are read.
    """
    spark, texts = docs.sparkSession, _texts(docs)
    counted = publish_new(spark, "phrase_words", word_counts(texts))
    totals = counted.groupBy("lang").agg(F.sum("f").alias("n"))
    total = counted.agg(F.coalesce(F.sum("f"), F.lit(0))).first()[0]
    words = counted.filter(F.col("f") >= least)

    table = bit_table(words, ["w"])
    pairs = publish_new(spark, "phrase_pairs", stripes(texts, 1, table, _hot(words, ["w"], total), least).select(
        "a", F.col("next").alias("b"), "f"))
    table = bit_table(pairs, ["a", "b"])
    triples = publish_new(spark, "phrase_triples", stripes(texts, 2, table, _hot(pairs, ["a", "b"], total), least).select(
        "a", "b", F.col("next").alias("c"), "f"))

    def word(column):
        return words.select(F.col("w").alias(column), F.col("word").alias(f"{column}_word"), F.col("f").alias(f"{column}_f"))

    longest = (triples.select("a", "b", "f").unionByName(triples.select(F.col("b").alias("a"), F.col("c").alias("b"), "f"))
               .groupBy("a", "b").agg(F.max("f").alias("longest")))
    two = (pairs.join(longest, ["a", "b"], "left")
           .filter(F.coalesce("longest", F.lit(0)) * 100 < F.col("f") * SUBSUMED_PERCENT)
           .join(word("a").join(words.select(F.col("w").alias("a"), "lang"), "a"), "a").join(word("b"), "b")
           .select("lang", F.concat_ws(" ", "a_word", "b_word").alias("phrase"), F.col("f").alias("a"),
                   F.col("a_f").alias("l"), F.col("b_f").alias("r"), _score("f", "a_f", "b_f").alias("score")))
    three = (triples.join(pairs.withColumnRenamed("f", "ab_f"), ["a", "b"])
             .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("f").alias("bc_f")), ["b", "c"])
             .join(word("a").join(words.select(F.col("w").alias("a"), "lang"), "a"), "a").join(word("b"), "b").join(word("c"), "c")
             .withColumns({"early": _score("f", "a_f", "bc_f"), "late": _score("f", "ab_f", "c_f")}))
    late = F.col("late") < F.col("early")
    three = three.select("lang", F.concat_ws(" ", "a_word", "b_word", "c_word").alias("phrase"), F.col("f").alias("a"),
                         F.when(late, F.col("ab_f")).otherwise(F.col("a_f")).alias("l"),
                         F.when(late, F.col("c_f")).otherwise(F.col("bc_f")).alias("r"), F.least("early", "late").alias("score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    chosen = (two.unionByName(three).withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= best)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
              .filter(F.col("rank") <= best))
    return chosen.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
