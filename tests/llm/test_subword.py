import os
import random

import numpy as np
import pytest

from seastate.llm.subword import decode, encode_slice, encoded_documents, encoding_report, load_vocabulary
from seastate.sources.tables import Tables

from .helpers import ODD_TEXTS, SCHEMA, documents


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def total(v, ids, text):
    """Score of an encoding, spelled characters counting once."""
    known = {i: s for s, i in v.scores.values()}
    spelled = b"".join(v.texts[i] for i in ids if i not in known)
    return sum(known.get(i, 0.0) for i in ids) + v.unknown * len(spelled.decode())


def slow_best(v, text):
    data = b" " + text.encode() if text else b""
    best = [0.0] + [-1e300] * len(data)
    for at in range(len(data)):
        if data[at] & 0xC0 != 0x80:
            n = len(data[at:].decode()[0].encode())
            best[at + n] = max(best[at + n], best[at] + v.unknown)
            for n in range(1, v.longest + 1):
                if data[at:at + n] in v.scores and at + n <= len(data):
                    best[at + n] = max(best[at + n], best[at] + v.scores[data[at:at + n]][0])
    return best[-1]


TEXTS = ODD_TEXTS + ["  two  spaces ", "▁mark▁", "tab\tand\nnewline", "க்\U0001f9ea rare", "recommendations " * 9, "a" * 70 + " " + "zq" * 60]


def test_best_score_and_round_trip(spark, vocabulary):
    rows = encoded_documents(documents(spark, TEXTS), vocabulary).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert decode(vocabulary, np.array(r.ids, int)).decode() == text
        assert total(vocabulary, r.ids, text) == pytest.approx(slow_best(vocabulary, text))


def test_same_ids_as_a_unigram_encoder(spark, medium, vocabulary):
    from tokenizers import Tokenizer, models

    pieces = [("", 0.0)] * len(vocabulary.texts)
    for text, (score, i) in vocabulary.scores.items():
        pieces[i] = (text.decode(), score)
    pieces = [(p or f"\0{i}\0", s if p else -1e6) for i, (p, s) in enumerate(pieces)]
    other = Tokenizer(models.Unigram(pieces, 0, False))
    texts = [r.text for r in Tables(spark, medium).documents.filter("text RLIKE '^[a-z A-Z.,]+$'").limit(100).collect()]
    for text in texts:
        data = text.encode()
        ids = encode_slice(vocabulary, np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0]
        assert total(vocabulary, ids, text) == pytest.approx(total(vocabulary, other.encode(" " + text).ids, text))


def test_chunks_give_the_best_score_too(spark, vocabulary):
    rng = random.Random(3)
    texts = ["".join(rng.choices(["the ", "recommend", "ation", "s", "é", " ", "中", "\n", "international"], k=120)) for _ in range(12)]
    texts += ["representations" * 20, " " * 90, "x" * 200]
    for chunk in (7, 50):
        for r in encoded_documents(documents(spark, texts), vocabulary, chunk).collect():
            assert decode(vocabulary, np.array(r.ids, int)).decode() == texts[r.doc_id]
            assert total(vocabulary, r.ids, texts[r.doc_id]) == pytest.approx(slow_best(vocabulary, texts[r.doc_id]))


def test_report_restores_stored_texts(spark, medium, vocabulary):
    from pyspark.sql import functions as F

    docs = Tables(spark, medium).documents
    found = encoding_report(docs, vocabulary).join(docs, "doc_id")
    assert found.count() == docs.count()
    assert found.filter(F.col("text_sha256") != F.sha2(F.coalesce("text", F.lit("")), 256)).isEmpty()


def test_empty_table(spark, vocabulary):
    assert encoding_report(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0
