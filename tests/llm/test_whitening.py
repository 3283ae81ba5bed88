"""Whitened vectors against a covariance that is computed in one place."""

import numpy as np

from turnwise.llm.whitening import principal_components, whiten

SCHEMA = "vec_id bigint, embedding array<float>"


def expected(matrix, components=32, grid=64):
    x = np.floor(np.asarray(matrix, dtype=np.float32).astype(float) * grid).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    apart = (n * x - sums) / n
    values, vectors = np.linalg.eigh(apart.T @ apart / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    count = min(components, int((values > 1e-9 * values[0]).sum()))
    white = apart @ vectors[:, :count] / np.sqrt(values[:count])
    deviation = [sum(int(c) ** 2 for c in row) for row in n * x - sums]
    return white, values[:count] / values.sum(), deviation


def collected(rows, count):
    white = np.zeros((len({r["vec_id"] for r in rows}), count))
    ids = {v: i for i, v in enumerate(sorted({r["vec_id"] for r in rows}))}
    for r in rows:
        white[ids[r["vec_id"]], r["component"] - 1] = r["whitened"]
    return white


def test_equals_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((400, 40)) * np.linspace(1, 9, 40) + 15_625
    rows = whiten(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], SCHEMA).repartition(7)).collect()
    white, shares, deviation = expected(matrix)
    assert len(rows) == 400 * 32
    got = collected(rows, 32)
    assert np.allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-8)
    for r in rows:
        assert r["n"] == 400 and r["deviation"] == deviation[r["vec_id"]] and r["identity_error"] < 1e-9
        assert abs(r["explained"] / shares[r["component"] - 1] - 1) < 1e-9


def test_few_directions_odd_vectors_and_repeated_rows(spark):
    rng = np.random.default_rng(4)
    flat = np.round(rng.standard_normal((60, 3)) * 3) @ np.round(rng.standard_normal((3, 8)) * 2)
    good = [(i % 40, v.tolist()) for i, v in enumerate(np.vstack((flat, flat[:5])))]
    odd = [(900, None), (901, []), (902, [1.0] * 7 + [None]), (903, [float("nan")] * 8), (904, [float("inf")] * 8), (905, [1.0, 2.0])]
    rows = whiten(spark.createDataFrame(good + odd, SCHEMA)).collect()
    white, shares, _ = expected(np.vstack((flat, flat[:5])))
    assert white.shape[1] == 3 and len(rows) == 65 * 3
    assert {r["vec_id"] for r in rows} == set(range(40)) and max(r["identity_error"] for r in rows) < 1e-9
    assert np.allclose(sorted({r["explained"] for r in rows}, reverse=True), shares)


def test_nothing_to_fit_and_clashing_columns(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, [1.0, 2.0], "a", 5), (2, [1.0, 4.0], "b", 6)], SCHEMA + ", x string, length int")
    assert [abs(round(r["whitened"], 9)) for r in whiten(rows).collect()] == [1, 1]


def test_equal_variances_and_early_end():
    calls = []

    def product(matrix):
        def run(w):
            calls.append(1)
            return matrix.T @ (matrix @ w), float((matrix**2).sum())

        return run

    same = np.vstack((np.eye(6), -np.eye(6)))
    vectors, variances, total = principal_components(product(same), 6, 12, 4)
    assert np.allclose(vectors @ vectors.T, np.eye(4)) and np.allclose(variances, 1 / 6) and np.isclose(total, 1)
    calls.clear()
    rng = np.random.default_rng(5)
    falling = rng.standard_normal((500, 100)) * 0.3 ** np.arange(100)
    falling -= falling.mean(axis=0)
    vectors, variances, _ = principal_components(product(falling), 100, 500, 5)
    want = np.linalg.svd(falling)[2][:5]
    assert np.allclose(np.abs((vectors * want).sum(axis=1)), 1, atol=1e-9) and len(calls) < 40
