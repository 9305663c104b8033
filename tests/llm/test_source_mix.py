from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seastate.llm.source_mix import mixed_documents, number_sources, permuted, taken_words, target_sizes
from seastate.sources.tables import Tables

from .helpers import ODD_TEXTS, SCHEMA, WORD, documents


def test_permutation_is_a_bijection():
    for size in (1, 2, 3, 100, 1025):
        assert sorted(permuted(np.arange(size), size, 9)) == list(range(size))


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """The sharing rule source by source."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target = {}
    while len(target) < len(names):
        free = [s for s in names if s not in target]
        unit = (share * sum(sizes.values()) - sum(target.values())) / sum(weight[s] for s in free)
        full = [s for s in free if unit * weight[s] > most * sizes[s]]
        target |= {s: most * sizes[s] for s in full} if full else {s: unit * weight[s] for s in free}
    return target


def targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    return {r.source: r.target for r in target_sizes(number_sources(rows)).collect()}


def test_targets_stop_at_twice_the_source(spark):
    sizes = {"a": 10, "b": 1000, None: 1000, "c": 1000}
    target = targets(spark, sizes)
    assert target["a"] == 20 and target["b"] <= 2000
    assert abs(sum(target.values()) - 1.5 * 3010) < 1e-6
    assert abs(target["c"] / target["b"] - 2) < 1e-9 or target["c"] == 2000
    assert target == pytest.approx(plain_targets(sizes))


def test_targets_of_many_uneven_sources(spark):
    sizes = {f"s{i}\U0001f30a" if i % 5 else f"\uffee{i}": i ** 3 % 7919 * 10 ** (i % 4) for i in range(700)} | {None: 3, "": 0}
    assert targets(spark, sizes) == pytest.approx(plain_targets(sizes))


def test_every_document_its_own_source(spark):
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("site"), "id").alias("source"),
                                       F.expr("repeat('word ', 1 + id % 7)").alias("text"))
    row = taken_words(docs).agg(F.count("*"), F.sum("size"), F.sum("taken"), F.max(F.col("taken") / F.col("size"))).first()
    assert row[0] == 100_000 and row[3] <= 2 and abs(row[2] / row[1] - 1.5) < 0.1


def test_taken_words_meet_targets(spark, medium):
    docs = Tables(spark, medium).documents
    rows = taken_words(docs).collect()
    text = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in text.items()}
    assert all(r.taken <= 2 * r["size"] for r in rows)
    sums = defaultdict(int)
    for r in rows:
        sums[r.source_size, r.target] += r.taken
    assert all(abs(taken - target) <= 0.03 * target + 256 for (_, target), taken in sums.items())
    assert sorted(map(tuple, rows)) == sorted(map(tuple, taken_words(docs).collect()))


def test_mixed_documents_hold_the_words_taken(spark, medium):
    docs = Tables(spark, medium).documents.withColumn("slot", F.lit("x"))
    taken = {r.doc_id: r.taken for r in taken_words(docs).collect() if r.taken}
    words, whole = defaultdict(int), 0
    source = {r.doc_id: r.text for r in docs.collect()}
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    for r in out.collect():
        words[r.doc_id] += len(WORD.findall(r.text))
        assert r.n_chars == len(r.text)
        whole += r.text == source[r.doc_id]
        assert not Counter(WORD.findall(r.text)) - Counter(WORD.findall(source[r.doc_id]))
    assert words == taken and whole > 0


def test_odd_and_empty_tables(spark):
    rows = taken_words(documents(spark, ODD_TEXTS, source=None)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.taken <= 2 * r["size"] for r in rows)
    assert taken_words(documents(spark, [None, ""])).agg(F.sum("taken")).first()[0] == 0
    empty = spark.createDataFrame([], SCHEMA)
    assert taken_words(empty).count() == 0 and mixed_documents(empty).count() == 0
