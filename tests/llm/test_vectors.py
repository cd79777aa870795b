"""Vector operators against plain computations on small rows."""

import numpy as np
import pytest

from salesmart.llm import vector_codes, whitening
from salesmart.sources.storage import RunFolder

SCHEMA = "id bigint, vector array<double>, label int, code string"


def lloyd(x, parts, entries, rounds):
    """Codes, errors and codebooks by full scans."""
    cut = x.reshape(len(x), parts, -1)
    books = [cut[:entries, p].copy() for p in range(parts)]
    for step in range(rounds + 1):
        far = [((cut[:, p, None] - books[p][None]) ** 2).sum(axis=2) for p in range(parts)]
        code = np.stack([f.argmin(axis=1) for f in far], axis=1)
        if step == rounds:
            return code, sum(f.min(axis=1) for f in far), np.stack(books)
        for p in range(parts):
            for k in set(code[:, p]):
                books[p][k] = cut[code[:, p] == k, p].sum(axis=0) // (code[:, p] == k).sum()


@pytest.mark.parametrize(
    "step, entries", [(1 / 1024, 16), (1 / 4, 16), (5e3, 16), (1 / 1024, 256)], ids=["fine", "many ties", "large numbers", "largest codebook"]
)
def test_codes_equal_full_scans(spark, step, entries):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(0, 3, (400, 8))) * step
    rows = [(k, v.tolist(), k % 3 or None, "clash") for k, v in enumerate(x)]
    odd = [(-1, None, 1, ""), (-2, [1.0, None] * 4, 1, ""), (-3, [float("nan")] * 8, 1, ""), (-4, [float("-inf")] * 8, 1, "")]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    coded, books = vector_codes.encode_vectors(docs, RunFolder(spark, "test"), entries=entries)
    code, error, expected = lloyd(np.floor(x * 1024).astype(np.int64), 4, entries, vector_codes.ROUNDS)
    assert {r.id: (tuple(r.code), r.error, r.label) for r in coded.collect()} == {
        k: (tuple(code[k]), error[k], k % 3 or None) for k in range(400)
    }
    assert (books == expected).all()


def test_codes_of_few_short_and_repeated_vectors(spark):
    rows = [(None, [1.0, 2.0, 3.0], None, ""), (1, [1.0, 2.0, 3.0, 0.0], 1, ""), (1, [1.0, 2.0, 3.0, 0.0], 1, ""), (2, [], 1, "")]
    coded, books = vector_codes.encode_vectors(spark.createDataFrame(rows, SCHEMA), RunFolder(spark, "test"))
    found = sorted((r.id or 0, bytes(r.code), r.error) for r in coded.collect())
    assert found == [(0, b"\0\0\0\0", 0), (1, b"\0\0\0\0", 0), (1, b"\0\0\0\0", 0), (2, b"\2\2\2\0", 0)] and books.shape == (4, 4, 1)
    coded, _ = vector_codes.encode_vectors(spark.createDataFrame([], SCHEMA), RunFolder(spark, "test"))
    assert coded.isEmpty()


def test_minres_finds_the_least_residual():
    rng = np.random.default_rng(2)
    turn, _ = np.linalg.qr(rng.normal(size=(30, 30)))
    system, right = turn @ np.diag(np.r_[-3:-1:10j, 1:4:20j]) @ turn.T, rng.normal(size=(30, 2))
    for steps in (1, 4, 9):
        found = whitening.minres(lambda x: system @ x, right, steps)
        for k in range(2):
            powers = np.linalg.qr(np.stack([np.linalg.matrix_power(system, j) @ right[:, k] for j in range(steps)], axis=1))[0]
            best = np.linalg.lstsq(system @ powers, right[:, k], rcond=None)[0]
            assert np.allclose(system @ found[:, k], system @ powers @ best, atol=1e-8)


@pytest.mark.parametrize("width, count", [(1, 1), (20, 32), (60, 20), (400, 12)])
def test_leading_pairs_reach_double_precision(width, count):
    x = np.random.default_rng(3).normal(size=(900, width)) * np.linspace(1, 3, width)
    matrix = x.T @ x / len(x)
    values, vectors = whitening.leading_pairs(lambda y: matrix @ y, width, min(count, width))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * values[0]


def test_whitening_far_from_zero(spark):
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(0, 9, (500, 12)) @ rng.normal(size=(12, 12))) + 10.0**6
    x[:, 5] = 7
    rows = [(k, v.tolist(), 1, "clash") for k, v in enumerate(x)] + [(900, None, 1, ""), (901, [None] * 12, 1, ""), (902, [float("inf")] * 12, 1, "")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    model = whitening.fit_whitening(vectors, RunFolder(spark, "test"))
    exact = x - x.mean(axis=0)
    assert model.count == 500 and model.totals() == x.sum(axis=0).astype(int).tolist()
    assert model.explained[:11] == pytest.approx(np.linalg.eigvalsh(exact.T @ exact)[::-1][:11] / (exact**2).sum(), rel=1e-12)
    found = {r.id: r.components for r in whitening.whiten(vectors, model).collect()}
    assert set(found) == set(range(500)) and all(c[11] is None for c in found.values())
    white = np.array([found[k][:11] for k in range(500)])
    assert np.abs(white.T @ white / 500 - np.eye(11)).max() < 1e-11 and model.deviation < 1e-11
    empty = vectors.limit(0)
    assert whitening.whiten(empty, whitening.fit_whitening(empty, RunFolder(spark, "test"))).isEmpty()
