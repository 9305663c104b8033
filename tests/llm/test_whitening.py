import numpy as np
import pytest

from seastate.llm.symmetric_eigen import leading_eigenpairs
from seastate.llm.whitening import whitened_components
from seastate.sources.tables import Tables

SCHEMA = "vec_id long, embedding array<float>, label int"


def matrices():
    rng = np.random.default_rng(3)
    a = rng.standard_normal((200, 40)) * np.geomspace(1, 1e-3, 40)
    twins = np.kron(np.eye(2), np.cov(a[:, :12].T))  # every eigenvalue twice
    return [np.cov(a.T), twins, np.eye(9), np.zeros((5, 5)), np.ones((6, 6)), np.array([[4.0]]), np.diag([1.0, 5, 3])]


@pytest.mark.parametrize("number", range(7))
def test_eigenpairs_match_a_dense_solver(number):
    v = matrices()[number]
    values, x = leading_eigenpairs(v, len(v))
    norm = max(np.abs(v).max(), 1e-300)
    assert np.allclose(values, np.linalg.eigvalsh(v)[::-1], atol=1e-13 * len(v) * norm)
    assert np.abs(x.T @ x - np.eye(len(v))).max() < 1e-9
    assert np.abs(v @ x - x * values).max() < 1e-12 * len(v) * norm


def expected(rows):
    """``{vec_id: (n, deviation, projections by component), ...}`` and the shares, by NumPy and Python integers."""
    rows = [(i, v) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    x = np.array([[int(np.floor(64 * float(c))) + 1_000_000 for c in v] for _, v in rows])
    n, sums = len(x), [sum(int(c) for c in column) for column in x.T]
    centred = x - np.array(sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    spread = [sum((n * int(c) - s) ** 2 for c, s in zip(v, sums)) for v in x]
    return n, {i: d for (i, _), d in zip(rows, spread)}, {i: p for (i, _), p in zip(rows, centred @ vectors / np.sqrt(values))}, values / values.sum()


def check(frame):
    n, spread, projected, shares = expected([(r.vec_id, r.embedding) for r in frame.select("vec_id", "embedding").collect()])
    got = whitened_components(frame).collect()
    width = min(32, len(shares))
    assert len(got) == len(projected) * width and {r.n for r in got} == {n}
    assert all(int(r.deviation) == spread[r.vec_id] for r in got)
    assert all(abs(r.explained - shares[r.component - 1]) <= 1e-9 for r in got)
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-6
    signs = {}
    for r in got:
        want = projected[r.vec_id][r.component - 1]
        if abs(want) > 0.1:
            signs.setdefault(r.component, set()).add(np.sign(want) == np.sign(r.whitened))
        assert abs(abs(want) - abs(r.whitened)) < 1e-6
    assert all(len(s) == 1 for s in signs.values())


def test_matches_numpy_on_stored_vectors(spark, medium, odd):
    check(Tables(spark, medium).embeddings)
    check(Tables(spark, odd).embeddings.dropDuplicates(["vec_id"]).repartition(5))


def test_unusable_vectors_are_left_out(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v, 0) for i, v in enumerate(rng.standard_normal((50, 3)).tolist())]
    odd = [(50, None, 0), (51, [], 0), (52, [1.0, None, 2.0], 0), (53, [1.0, float("nan"), 2.0], 0),
           (54, [float("inf"), 0.0, 0.0], 0)]
    check(spark.createDataFrame(rows + odd, SCHEMA))
    longer = spark.createDataFrame([*rows, (60, [1.0, 2.0], 0), (61, [3e30, 0.0, 0.0], 0)], SCHEMA)
    assert {r.vec_id for r in whitened_components(longer).collect()} == set(range(50))


def test_large_entries_keep_exact_deviations(spark):
    rows = [(1, [1e12, 3.0], 0), (2, [-1e12, 5.5], 0), (3, [7.0, 0.25], 0)]
    got = {r.vec_id: int(r.deviation) for r in whitened_components(spark.createDataFrame(rows, SCHEMA)).collect()}
    stored = spark.createDataFrame(rows, SCHEMA).collect()
    assert got == expected([(r.vec_id, r.embedding) for r in stored])[1]


def test_no_variance_and_no_rows(spark):
    same = whitened_components(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)).collect()
    assert len(same) == 4 and {(r.whitened, r.explained, int(r.deviation)) for r in same} == {(None, None, 0)}
    assert whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
