"""Found neighbours against a comparison of all vectors."""

import numpy as np
from pyspark.sql import functions as F

from turnwise.llm.neighbour_search import cut_graph, near_graph, nearest_neighbours, train_router

SCHEMA = "vec_id bigint, embedding array<float>"


def brute(rows, every, nearest=5):
    """Nearest others of each query by cosine, ties to the smaller id."""
    good = {i: np.asarray(v, dtype=np.float32).astype(float) for i, v in rows if v and all(c is not None and np.isfinite(c) for c in v) and any(v)}
    found = {}
    for i, q in good.items():
        if i % every == 0:
            scores = [(-(q * v).sum() / np.sqrt((q * q).sum() * (v * v).sum()), j) for j, v in good.items() if j != i and len(v) == len(q)]
            found[i] = sorted((round(s, 12), j) for s, j in scores)[:nearest]
    return found


def search(spark, rows, every, **options):
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0, **options).collect()
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append((round(-r["score"], 12), r["vec_id"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_few_vectors_ties_and_odd_ones(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.standard_normal(6).tolist()) for i in range(30)]
    rows += [(100 + i, rows[7][1]) for i in range(20)] + [(200 + i, rows[10][1]) for i in range(3)]
    rows += [(300, None), (310, []), (320, [0.0] * 6), (330, [None] * 6), (340, [float("nan")] * 6), (350, [1.0, 2.0]), (351, [2.0, 1.0]), (360, [1.0])]
    want = {i: near for i, near in brute(rows, 10).items() if near}
    assert search(spark, rows, 10) == want
    assert [j for _, j in want[100]] == [7, 101, 102, 103, 104] and len(want[350]) == 1


def test_recall_on_clusters_and_on_noise(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16)) * 2
    for spread in (0.7, 8):
        vectors = centres[rng.integers(0, 40, 4_000)] + spread * rng.standard_normal((4_000, 16))
        rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
        want, got = brute(rows, 20), search(spark, rows, 20, partition_rows=500)
        hits = sum(len({j for _, j in want[i]} & {j for _, j in got[i]}) for i in want)
        assert set(got) == set(want) and all(len(g) == 5 for g in got.values())
        assert hits >= 0.9 * 5 * len(want)


def test_queries_visit_few_partitions_of_clusters():
    rng = np.random.default_rng(3)
    units = rng.standard_normal((30, 16))[rng.integers(0, 30, 3_000)] + 0.2 * rng.standard_normal((3_000, 16))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    part = cut_graph(near_graph(units, 10), 10)
    assert np.bincount(part, minlength=10).max() <= 330
    router = train_router(units, 10)
    sizes = np.bincount(router.probabilities(units).argmax(axis=1), minlength=10)
    assert router.visits(units, sizes, 6).sum(axis=1).mean() < 3


def test_empty_table_and_clashing_columns(spark):
    assert search(spark, [], 5) == {}
    rows = spark.createDataFrame([(0, [1.0, 0.0], 1, "x"), (1, [1.0, 1.0], 2, "y")], SCHEMA + ", key int, asks string")
    got = nearest_neighbours(rows, F.col("vec_id") == 0).first()
    assert (got["query_id"], got["rank"], got["vec_id"]) == (0, 1, 1) and abs(got["score"] - 0.5**0.5) < 1e-12
