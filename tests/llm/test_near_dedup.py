import random
from itertools import combinations

from seastate.llm.near_dedup import drop_near_duplicates, near_duplicates
from seastate.sources.tables import Tables

from .helpers import ODD_TEXTS, SCHEMA, WORD, documents, groups, lower


def shingles(text):
    words = WORD.findall(lower(text))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    pairs = {p for ids in holders.values() for p in combinations(sorted(ids), 2)}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    component = groups(sets, links)
    return {(i, len(s), component[i], i == component[i]) for i, s in sets.items()}


def check(docs):
    got = {tuple(r) for r in near_duplicates(docs).collect()}
    assert got == expected([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_matches_all_pairs_version_on_odd_texts(spark):
    check(documents(spark, ODD_TEXTS * 2))


def test_many_short_texts_in_one_partition(spark):
    check(documents(spark, [f"short text number {i // 2}" for i in range(5000)]).coalesce(1))


def test_matches_all_pairs_version_on_stored_documents(spark, medium):
    check(Tables(spark, medium).documents)


def test_chains_of_edits_and_a_large_group(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts, base = [], [word() for _ in range(300)]
    for _ in range(40):  # each a few words away from the one before, so the ends are far apart
        base = list(base)
        base[rng.randrange(300)] = word()
        base[rng.randrange(300)] = word()
        texts.append(" ".join(base))
    hub = [word() for _ in range(200)]
    for _ in range(60):
        copy = list(hub)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(200)] = word()
        texts.append(" ".join(copy))
    rng.shuffle(texts)
    check(documents(spark, texts))


def test_drop_keeps_one_of_each_group(spark):
    long = " ".join(f"w{i}" for i in range(100))
    docs = documents(spark, ["other text here", long, long.upper(), long + " end", None, None])
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == [0, 1, 4, 5]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
