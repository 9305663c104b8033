import random
import re
from collections import Counter

from seastate.llm.phrases import collocations
from seastate.sources.tables import Tables

from .helpers import ODD_TEXTS, SCHEMA, documents, lower


def expected(rows, least=10, best=2000):
    """All phrases up to three words counted in a dictionary, by language."""
    found, out = {}, set()
    for text, lang in rows:
        f = found.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            f.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in found.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        longer = Counter()
        for p, c in f.items():
            if len(p) == 3 and c >= least:
                longer[p[:2]], longer[p[1:]] = max(c, longer[p[:2]]), max(c, longer[p[1:]])
        scored = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and 100 * longer[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, n, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)}
    return out


def check(docs, **limits):
    got = [tuple(r) for r in collocations(docs, **limits).collect()]
    want = expected([(r.text, r.lang) for r in docs.select("text", "lang").collect()], **limits)
    assert len(got) == len(set(got)) and set(got) == want
    return want


def test_matches_plain_counts_on_stored_documents(spark, medium, odd):
    assert check(Tables(spark, medium).documents)
    check(Tables(spark, odd).documents.repartition(7), least=3, best=50)


def test_odd_texts_ties_and_unknown_languages(spark):
    texts = ["New York, new york; NEW\tyork! x y z", "x y z x y z", None, *ODD_TEXTS] * 12
    docs = documents(spark, texts, lang=None).unionByName(documents(spark, ["été à la été à"] * 15, lang="fr"))
    assert check(docs) and check(docs, best=2)


def test_frequent_prefixes_and_small_tasks(spark, monkeypatch):
    from seastate.llm import phrases

    monkeypatch.setattr(phrases, "SLICE_BYTES", 400)
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["the", "of", "sea", "ice", "a", "deep"], [50, 9, 5, 4, 3, 1], k=60)) for _ in range(80)]
    assert check(documents(spark, texts))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
