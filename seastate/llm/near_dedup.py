"""Near-duplicate documents by MinHash bands, odd sketches and an exact check.

A document's set holds its distinct runs of five lower-cased words (the whole sequence, if
it has fewer).  Documents are linked when the Jaccard similarity of their sets is at least
``SIMILARITY``; linked documents, directly or in steps, form a group.

1. One pass over the texts gives each document 80 MinHash values, folded into 20 band keys
   of 4 and into an odd sketch: a 256-bit map in which every value flips one bit.
2. Documents with equal sets are handled as one.
3. Documents that share a band key are candidates.  Two sketches differ in at most two bits
   per differing MinHash value, so a pair that differs in more than ``SKETCH_BITS`` is
   dropped; a linked pair is lost that way with a chance under 1e-8, and by sharing no band
   with one under 1e-6.  A second odd sketch, of all shingles, differs in no more bits than the
   sets differ in shingles, so it drops near misses and never a linked pair.
4. Candidates are confirmed on their full sets.  First each member of a band bucket is
   compared with two hubs of the bucket (its smallest id and its best-connected document);
   that joins a group of copies in a linear number of pairs.  Then the members that are still
   apart from the first hub are compared with all members that are not in their group.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.llm.bit_table import bit_table
from seastate.llm.components import connected_components
from seastate.llm.textarrays import lower, mix, per_text, text_slices, word_bounds, word_hashes
from seastate.plans.io import publish_new

SHINGLE_WORDS = 5
SIMILARITY = 0.85
BANDS, ROWS = 20, 4
SKETCH_BITS = 68
SET_BITS = 512
SKETCH = [f"s{i}" for i in range(4)]
SET_SKETCH = [f"e{i}" for i in range(SET_BITS // 64)]
_RNG = np.random.default_rng(2024)
_FACTORS = _RNG.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)
_PLACES = _RNG.integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes (52 bits) of each text of a slice, and where each text's begin."""
    data = lower(data)
    starts, ends, firsts = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    counts = np.diff(firsts)
    owner = np.repeat(np.arange(len(counts)), counts)
    last = np.minimum(firsts[1:][owner] - np.arange(len(words)), k)  # words from here to the text's end, k at most
    h = np.zeros(len(words), dtype=np.uint64)
    for i in range(min(k, len(words))):
        h[:len(words) - i] += np.where(last[:len(words) - i] > i, words[i:] * _PLACES[i], np.uint64(0))
    begins = np.zeros(len(words), dtype=bool)
    begins[firsts[:-1][counts > 0]] = True
    use = (last == k) | (begins & (counts[owner] < k))
    h = mix(h + last.astype(np.uint64))[use] >> np.uint64(12)
    keyed = np.sort(h | (owner[use].astype(np.uint64) << np.uint64(52)))
    if len(keyed):
        keyed = keyed[np.concatenate(([True], keyed[1:] != keyed[:-1]))]
    bounds = np.searchsorted(keyed >> np.uint64(52), np.arange(len(counts) + 1, dtype=np.uint64))
    return keyed & np.uint64((1 << 52) - 1), bounds


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b`` (a 128-bit hash of the set), ``bands`` and the two sketches in 64-bit words."""
    def sign(batches):
        for batch, data, offsets in text_slices(batches):
            sets, firsts = shingle_sets(data, offsets)
            sizes = np.diff(firsts)
            least = np.empty((BANDS * ROWS, len(sizes)), dtype=np.uint64)
            values = np.empty_like(sets)
            for k in range(BANDS * ROWS):
                np.multiply(sets, _FACTORS[k], out=values)
                values += _SHIFTS[k]
                least[k] = per_text(values, firsts, np.minimum) >> np.uint64(24)
            bands = np.zeros((len(sizes), BANDS), dtype=np.uint64)
            for k in range(BANDS * ROWS):
                bands[:, k // ROWS] += mix(least[k] + np.uint64(k)) * _PLACES[k % ROWS]
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            sketch = np.zeros((4, len(sizes)), dtype=np.uint64)
            for k in range(BANDS * ROWS):
                place = mix(least[k] * _PLACES[5] + np.uint64(k)) & np.uint64(255)
                for part in range(4):
                    sketch[part] ^= np.where(place >> np.uint64(6) == part, np.uint64(1) << (place & np.uint64(63)), np.uint64(0))
            place = np.repeat(np.arange(len(sizes)), sizes) * SET_BITS + (mix(sets ^ _PLACES[7]) & np.uint64(SET_BITS - 1)).astype(np.int64)
            odd = (np.bincount(place, minlength=len(sizes) * SET_BITS) & 1).astype(np.uint8).reshape(-1, SET_BITS)
            sketch = [*sketch, *np.packbits(odd, axis=1, bitorder="little").view(np.uint64).T]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS),
                                             pa.array(bands.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(per_text(mix(sets), firsts).view(np.int64)),
                 pa.array(per_text(mix(sets ^ _PLACES[6]), firsts).view(np.int64)), lists,
                 *(pa.array(np.ascontiguousarray(s).view(np.int64)) for s in sketch)],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", *SKETCH, *SET_SKETCH])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, "
        + ", ".join(f"{name} long" for name in (*SKETCH, *SET_SKETCH)))


def _sets(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """``doc_id, shingles`` of the candidates, and of a few others that their bit table lets pass."""
    table = bit_table(candidates.select(F.xxhash64("doc_id").alias("key")), ["key"])

    def chosen(batches):
        for batch in batches:
            yield batch.filter(pa.array(table.value.find(batch.column("key").to_numpy().view(np.uint64))))

    def build(batches):
        for batch, data, offsets in text_slices(chosen(batches)):
            sets, firsts = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(sets.view(np.int64)))],
                ["doc_id", "shingles"])

    return docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key")).mapInArrow(build, "doc_id long, shingles array<long>")


def _alike(similarity: float):
    """Pairs whose sizes and sketches allow the similarity."""
    def differing(words):
        return reduce(add, (F.bit_count(F.col(f"x.{w}").bitwiseXOR(F.col(f"y.{w}"))) for w in words))

    percent = round(similarity * 100)
    small, large = F.least("x.n_shingles", "y.n_shingles"), F.greatest("x.n_shingles", "y.n_shingles")
    return ((small * 100 >= large * percent) & (differing(SKETCH) <= SKETCH_BITS)
            & (differing(SET_SKETCH) * (100 + percent) <= (small + large) * (100 - percent)))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
            .filter(shared * 100 >= union * round(similarity * 100)).select("a", "b"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` of the document's group and ``kept`` marks that
    document.  Texts without words, NULL included, link with nothing.
    """
    spark = docs.sparkSession
    signed = publish_new(spark, "minhash_signatures", signatures(docs))
    same = signed.filter("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    firsts = signed.join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    banded = firsts.select("doc_id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    banded = banded.join(shared, "key")
    degree = banded.groupBy("doc_id").agg(F.sum("members").alias("degree"))
    facts = firsts.drop("bands", "set_a", "set_b").join(degree, "doc_id")
    facts = publish_new(spark, "candidate_facts", facts)
    members = publish_new(spark, "band_members", banded.select("key", "doc_id").join(facts, "doc_id"))
    sets = publish_new(spark, "shingle_sets", _sets(docs, facts))

    hubs = members.groupBy("key").agg(F.min("doc_id").alias("low"), F.max_by("doc_id", "degree").alias("top"))
    hubs = hubs.select("key", F.explode(F.array_distinct(F.array("low", "top"))).alias("doc_id")).join(facts, "doc_id")
    pairs = (members.alias("x").join(hubs.alias("y"), F.col("x.key") == F.col("y.key"))
             .filter((F.col("x.doc_id") != F.col("y.doc_id")) & _alike(similarity))
             .select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct())
    pairs = publish_new(spark, "near_pairs", pairs)
    links = publish_new(spark, "near_links", _confirmed(pairs, sets, similarity))
    grouped = connected_components(links)

    labelled = members.join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    heads = labelled.groupBy("key").agg(F.min_by("component", "doc_id").alias("head"),
                                        F.min("component").alias("low"), F.max("component").alias("high"))
    open_members = labelled.join(heads.filter("low <> high").select("key", "head"), "key")
    open_members = publish_new(spark, "open_members", open_members)
    apart = open_members.filter("component <> head")
    more = (apart.alias("x").join(open_members.alias("y"), F.col("x.key") == F.col("y.key"))
            .filter((F.col("x.component") != F.col("y.component")) & _alike(similarity))
            .select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct())
    more = publish_new(spark, "near_links", _confirmed(more.join(pairs, ["a", "b"], "left_anti"), sets, similarity))
    if not more.isEmpty():
        grouped = connected_components(links.unionByName(more))

    groups = same.join(grouped.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "set_a", "set_b").join(groups, ["set_a", "set_b", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document, the smallest ``doc_id``, of each near-duplicate group."""
    dropped = near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
