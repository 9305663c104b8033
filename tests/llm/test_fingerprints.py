import hashlib
import random

from pyspark.sql import functions as F

from seastate.llm.fingerprints import SIGNATURES, fingerprint_edits, likeness, signatures
from seastate.sources.tables import Tables

from .helpers import ODD_TEXTS, SCHEMA, documents


def edited(rows):
    """``{doc_id: (n_chars, digest of the edited text)}`` for unique ids."""
    rows = sorted((i, t or "") for i, t in rows)
    out = {}
    for k, (i, text) in enumerate(rows):
        cut, after = len(text) // 4, rows[(k + 1) % len(rows)][1]
        out[i] = (len(text), hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest())
    return out


def test_edited_texts_match_plain_version(spark, medium):
    stored = Tables(spark, medium).documents
    for docs in (stored, stored.repartition(13, "text"), documents(spark, ODD_TEXTS), documents(spark, ["just one text"])):
        got = fingerprint_edits(docs).collect()
        want = edited([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
        assert len(got) == len(want) and {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == want


def test_fingerprints_tell_edits_from_other_texts(spark, medium):
    docs = Tables(spark, medium).documents
    rows = fingerprint_edits(docs).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert all(0 <= x <= 1 for r in rows for x in (r.near_edited, r.near_next))
    long = [r for r in rows if r.text and len(r.text.split()) >= 40]
    assert sum(r.near_edited for r in long) / len(long) > 0.4
    assert sum(r.near_next for r in long) / len(long) < 0.1
    by_text = {}
    for r in rows:
        by_text.setdefault(r.text, set()).add(r.fingerprint)
        assert len(r.fingerprint) % 8 == 0 and len(r.fingerprint) <= 8 * SIGNATURES
    assert all(len(prints) == 1 for prints in by_text.values())


def alike(spark, a, b):
    frame = spark.createDataFrame([(a, b)], "a string, b string")
    return frame.select(likeness(signatures(F.col("a")), signatures(F.col("b")))).first()[0]


def test_order_and_repeats_count(spark):
    words = [f"w{i}" for i in range(1000)]
    text = " ".join(words)
    swapped = " ".join(words[500:] + words[:500])
    rng = random.Random(4)
    few = list(words)
    for i in rng.sample(range(1000), 10):
        few[i] = "new"
    assert alike(spark, text, text + "  ") == 1
    assert alike(spark, text, " ".join(few)) > 0.8
    assert alike(spark, text, swapped) < 0.75  # same runs, other order
    assert alike(spark, "a b " * 30, "a b " * 300) < 0.5 < alike(spark, "a b " * 290, "a b " * 300)
    assert alike(spark, "", None or " ") == 1 and alike(spark, "", "a") == 0


def test_repeated_and_missing_ids_keep_every_row(spark, odd):
    rows = [(1, "a b c d e f g h", None, None, None)] * 2 + [(None, "abcdefgh", None, None, None), (2, None, None, None, None)]
    got = fingerprint_edits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 8), (1, 15), (1, 15), (2, 0)]
    stored = Tables(spark, odd).documents
    assert fingerprint_edits(stored).count() == stored.count()


def test_no_python_in_the_plan_and_empty_table(spark, medium):
    plan = fingerprint_edits(Tables(spark, medium).documents)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert fingerprint_edits(spark.createDataFrame([], SCHEMA)).count() == 0
