import hashlib
import random

import pytest

from seastate.llm.repeated_passages import removal_report, repeated_spans
from seastate.sources.tables import Tables

from .helpers import ODD_TEXTS, SCHEMA, documents


def expected(rows, length=200):
    seen: dict[bytes, int] = {}
    texts = {i: (t or "").encode() for i, t in rows}
    for t in texts.values():
        for at in range(len(t) - length + 1):
            key = hashlib.blake2b(t[at:at + length], digest_size=16).digest()
            seen[key] = seen.get(key, 0) + 1
    out = set()
    for i, t in texts.items():
        gone = bytearray(len(t))
        for at in range(len(t) - length + 1):
            if seen[hashlib.blake2b(t[at:at + length], digest_size=16).digest()] > 1:
                gone[at:at + length] = b"\1" * length
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out.add((i, len(t), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), hashlib.sha256(kept).hexdigest()))
    return out


def check(docs, length=200):
    got = {tuple(r) for r in removal_report(docs, length).collect()}
    assert got == expected([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], length)


def passages():
    """Made-up texts that share passages of many lengths, at many places."""
    rng = random.Random(8)
    make = lambda n: "".join(rng.choices("abcdefghij é", k=n))
    shared = [make(n) for n in (150, 190, 199, 200, 201, 260, 400, 900)]
    texts = []
    for _ in range(120):
        parts = [make(rng.randrange(150))]
        for _ in range(rng.randrange(4)):
            s = rng.choice(shared)
            a = rng.randrange(len(s) // 3)
            parts += [s[a:len(s) - rng.randrange(len(s) // 4)], make(rng.randrange(80))]
        texts.append("".join(parts))
    return texts + [shared[-1] * 3, "ab" * 300, "x" * 199, "x" * 200, "x" * 201] + ODD_TEXTS + texts[:5]


def test_matches_plain_version_on_made_up_passages(spark):
    check(documents(spark, passages()))


def test_crowded_anchors_give_the_same_spans(spark):
    docs = documents(spark, passages())

    def windows(rows):
        return {(r.doc_id, i) for r in rows for i in range(r.low, r.high + 1)}

    assert windows(repeated_spans(docs, group=1).collect()) == windows(repeated_spans(docs).collect())


def test_matches_plain_version_on_stored_documents(spark, small):
    check(Tables(spark, small).documents)


def test_empty_table(spark):
    assert removal_report(spark.createDataFrame([], SCHEMA)).count() == 0
