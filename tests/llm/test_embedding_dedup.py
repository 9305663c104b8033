import numpy as np

from seastate.llm import embedding_dedup
from seastate.llm.embedding_dedup import linked_vectors
from seastate.sources.tables import Tables

from .helpers import groups

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows):
    good = {}
    for i, v in rows:
        if v and None not in v and np.isfinite(v).all() and any(v):
            good[i] = np.array(v, dtype=float) / np.linalg.norm(np.array(v, dtype=float))
    ids = sorted(good)
    links = []
    for width in {len(v) for v in good.values()}:
        own = [i for i in ids if len(good[i]) == width]
        x = np.array([good[i] for i in own])
        a, b = np.nonzero(np.triu(x @ x.T >= 0.9, 1))
        links += [(own[i], own[j]) for i, j in zip(a, b)]
    component = groups([i for i, _ in rows], links)
    counts = {i: 0 for i, _ in rows}
    for a, b in links:
        counts[a] += 1
        counts[b] += 1
    return {(i, counts[i], component[i], i == component[i]) for i, _ in rows}


def check(vectors, **options):
    got = {tuple(r) for r in linked_vectors(vectors, **options).collect()}
    assert got == expected([(r.vec_id, r.embedding) for r in vectors.collect()])


def test_stored_and_odd_vectors(spark, medium, odd):
    for folder in (medium, odd):
        check(Tables(spark, folder).embeddings)


def test_many_cells_and_blocks_lose_no_link(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    x = centres[rng.integers(0, 6, 900)] + rng.normal(size=(900, 8)) * 0.35  # cosines on both sides of the threshold
    x[:200] = x[0] + rng.normal(size=(200, 8)) * 0.01
    rows = [(i, [float(v) for v in r], 0) for i, r in enumerate(x.astype(np.float32))]
    check(spark.createDataFrame(rows, SCHEMA), block=64)


def test_unusable_vectors_link_with_nothing(spark):
    rows = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 0.0], [2.0, 0.0], [1.0, 0.0, 0.0], [1e-30, 0.0], [3e38, 1e38]]
    check(spark.createDataFrame([(i, v, None) for i, v in enumerate(rows)], SCHEMA))


def test_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vectors_are_not_copied_to_be_compared(spark, medium, monkeypatch):
    plans, publish = {}, embedding_dedup.publish_new

    def noted(spark, job, df):
        plans[job] = df._jdf.queryExecution().executedPlan().toString()
        return publish(spark, job, df)

    monkeypatch.setattr(embedding_dedup, "publish_new", noted)
    linked_vectors(Tables(spark, medium).embeddings, block=64)
    assert "Exchange" not in plans["vector_links"]
