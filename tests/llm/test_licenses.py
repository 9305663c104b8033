import random
import re

from seastate.llm.licenses import NOTICES, PHRASES, notice_words, scan_licenses
from seastate.sources.tables import Tables

from .helpers import ODD_TEXTS, SCHEMA, documents, lower

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(text):
    words = WORD.findall(lower(text))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return (len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))


def base(docs):
    return {r.doc_id: tuple(r)[1:6] for r in scan_licenses(docs).collect()}


def test_phrases_match_plain_version(spark, medium):
    texts = ODD_TEXTS + ["Under the MIT-License. under the mit license!", "CC BY-NC cc by nc", "by nc cc by nc", "(Apache License, Version 2.0)",
                         "under the\nmité license", "under the mit license"]
    for docs in (documents(spark, texts), Tables(spark, medium).documents):
        assert base(docs) == {r.doc_id: expected(r.text) for r in docs.collect()}


def block_labels(text):
    """Every notice that some block holds at least 80 % of, by looking at all blocks."""
    words, out = WORD.findall(lower(text)), set()
    for label, notice in NOTICES.items():
        own = notice_words(notice)
        for at in range(-len(own), len(words), len(own)):
            if len(set(own) & set(words[max(at, 0):at + 2 * len(own)])) >= 0.8 * len(set(own)) - 1e-9:
                out.add(label)
    return out


def test_notices_match_a_look_at_every_block(spark, medium):
    rng = random.Random(6)
    every = sorted({w for notice in NOTICES.values() for w in notice_words(notice)})
    texts = []
    for label, notice in NOTICES.items():
        words = notice_words(notice)
        for start in (0, 1, len(words) // 2, len(words) - 1, 997):
            lost = set(rng.sample(range(len(words)), len(words) // rng.choice([4, 10, 50])))
            kept = [w for i, w in enumerate(words) if i not in lost]
            texts.append(" ".join([f"x{i}" for i in range(start)] + kept + rng.choices(every, k=20)))
            texts.append(" ".join([f"x{i}" for i in range(start)] + words))
    docs = documents(spark, texts)
    for frame in (docs, Tables(spark, medium).documents):
        rows = scan_licenses(frame).join(frame.select("doc_id", "text"), "doc_id").collect()
        for r in rows:
            want = block_labels(r.text) | set(filter(None, r.base_labels.split(",")))
            assert set(filter(None, r.labels.split(","))) == want
    whole = {r.doc_id: r.labels.split(",") for r in scan_licenses(docs).collect()}
    labels = [label for label in NOTICES for _ in range(5)]
    assert all(label in whole[2 * i + 1] for i, label in enumerate(labels))  # a whole notice is found wherever it begins


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
