import hashlib
import re
from collections import defaultdict

from seastate.llm.exact_dedup import drop_equal_texts, equal_texts
from seastate.sources.tables import Tables

from .helpers import ODD_TEXTS, SCHEMA, documents


def expected(rows):
    same = defaultdict(list)
    for i, t in rows:
        same[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    out = set()
    for text, members in same.items():
        keep = min(members)[1]
        digest = hashlib.sha256(text.encode()).hexdigest()
        out |= {(i, keep, len(members), i == keep, digest) for _, i in members}
    return out


def test_matches_plain_version_on_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS + ["a b c d", "abcd ", "ab cd"])
    got = {tuple(r) for r in equal_texts(docs).collect()}
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_rare_and_frequent_path_agree(spark, medium):
    docs = Tables(spark, medium).documents
    want = expected([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])
    for frequent, tracked in ((1, 8), (1024, 4096)):
        assert {tuple(r) for r in equal_texts(docs, frequent, tracked).collect()} == want


def test_drops_all_but_the_longest_original(spark):
    docs = documents(spark, ["a b", "a  b", "ab", "c", None, ""])
    assert sorted(r.doc_id for r in drop_equal_texts(docs).collect()) == [1, 3, 4]
    assert drop_equal_texts(docs).columns == docs.columns


def test_empty_table(spark):
    assert equal_texts(spark.createDataFrame([], SCHEMA)).count() == 0
