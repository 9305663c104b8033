import math
import random
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from seastate.llm import language_model
from seastate.llm.language import held_out
from seastate.llm.language_model import score_texts
from seastate.sources.tables import Tables

from .helpers import ODD_TEXTS, SCHEMA, WORD, documents, lower


def expected(rows):
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if crc32(str(i).encode()) % 10 for w in ws)
    n, v = sum(counts.values()), len(counts)
    return {i: (len(ws), sum(w in counts for w in ws), n, sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws))
            for i, ws in tokens.items()}


@pytest.mark.parametrize("most", [50, 1 << 18])
def test_counts_and_base_score(spark, medium, most):
    for docs in (Tables(spark, medium).documents, documents(spark, ODD_TEXTS * 2)):
        want = expected([(r.doc_id, r.text) for r in docs.collect()])
        rows = score_texts(docs, ~held_out(10, 0), most).collect()
        assert len(rows) == len(want)
        for r in rows:
            assert tuple(r)[1:4] == want[r.doc_id][:3]
            assert r.base_score == pytest.approx(want[r.doc_id][3], rel=1e-9)
            assert r.score < 0 and math.isfinite(r.score)


def test_model_generalises_to_held_out_texts(spark, medium):
    """The base gives every unknown word the same chance, whatever its letters; the model has to spell it."""
    docs = Tables(spark, medium).documents
    held = docs.filter(held_out(10, 0) & (F.length("text") > 200) & F.col("text").rlike("^[A-Za-z ,.\n]+$"))
    shuffled = held.select((F.col("doc_id") + 10**6).alias("doc_id"), F.reverse("text").alias("text"))
    both = docs.select("doc_id", "text").unionByName(shuffled)
    scored = score_texts(both, ~held_out(10, 0) & (F.col("doc_id") < 10**6))
    normal, base, bits = scored.join(held.select("doc_id"), "doc_id").agg(F.sum("score"), F.sum("base_score"), F.avg("bits_per_byte")).first()
    reversed_ = scored.filter("doc_id >= 1000000").agg(F.sum("score")).first()[0]
    assert normal > 1.12 * base and bits < 2.8
    assert reversed_ < 1.3 * normal


def test_empty_tables(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert score_texts(documents(spark, ["a b", None]), F.lit(False)).count() == 2


def test_weights_learn_from_every_word(spark, monkeypatch):
    learned, fit = [], language_model._fit_weights

    def counted(tokens, counts):
        learned.append(tokens.count())
        return fit(tokens.limit(100), counts)

    monkeypatch.setattr(language_model, "_fit_weights", counted)
    texts = [" ".join(f"{i:x}" for i in range(at, at + 5000)) for at in range(0, 420_000, 5000)]
    score_texts(documents(spark, texts), F.lit(True))
    assert learned == [420_001]


@pytest.mark.parametrize("most", [50, 1 << 18])
def test_word_order_counts(spark, most):
    """Made-up sentences: the same words score worse when shuffled."""
    rng = random.Random(0)
    parts = [[f"{kind}{i}" for i in range(30)] for kind in ("who", "does", "what", "where")]
    texts = [" ".join(rng.choice(p) for _ in range(50) for p in parts) for _ in range(60)]
    shuffled = [" ".join(rng.sample(t.split(), 200)) for t in texts[50:]]
    scores = {r.doc_id: r.score for r in score_texts(documents(spark, texts + shuffled), F.col("doc_id") < 50, most).collect()}
    assert all(scores[i + 10] < 1.1 * scores[i] for i in range(50, 60))
