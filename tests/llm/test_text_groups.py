"""Near-duplicate documents and vectors against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from turnwise.llm.components import connected_components
from turnwise.llm.embedding_groups import embedding_groups
from turnwise.llm.near_duplicates import _sketch, near_duplicates

WORDS = [f"w{i}" for i in range(400)]


def shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def smallest_reachable(ids, linked):
    component = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(component[a], component[b])
            if component[a] != low or component[b] != low:
                component[a] = component[b] = low
                changed = True
    return component


def texts():
    rng = random.Random(5)
    out = [None, "", " \t\n", "one two", "ONE  two", "two one", "é É", "é é", "a b c d e", "a b c d e f"]
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.choice((8, 40, 120, 600)))]
        for edits in (0, 0, 1, 1, 2, 3, 4, 6):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            out.append(" ".join(words))
    return out


def check_documents(spark, rows):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id bigint, text string, node int, band string")
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    sets = {i: shingles(t) for i, t in rows}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, pairs)
    assert {i: (len(s), want[i], want[i] == i) for i, s in sets.items()} == {i: tuple(r)[1:] for i, r in got.items()}


def test_near_duplicates_equal_brute_force(spark):
    check_documents(spark, [(7 * i % 1009 - 50, t) for i, t in enumerate(texts())])


def test_crowded_bands_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr("turnwise.llm.near_duplicates.BLOCK", 3)
    check_documents(spark, list(enumerate(texts())))


def test_copies_share_a_set_id_wherever_they_stand():
    texts = ["a long text of seven plain words", *(" ".join(WORDS[i : i + 90]) for i in range(200))]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(402)), "text": texts + texts})
    (out,) = _sketch([batch])
    ids = list(zip(out.column("set_a").to_pylist(), out.column("set_b").to_pylist()))
    assert ids[:201] == ids[201:] and len(set(ids)) == 201


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(5, 5), (100, 101), (101, 100)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("cell_rows", [2_000, 20])
def test_embedding_groups_equal_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr("turnwise.llm.embedding_groups.CELL_ROWS", cell_rows)
    monkeypatch.setattr("turnwise.llm.embedding_groups.BLOCK", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(25, 16))
    good = [(centres[i % 25] + rng.normal(size=16) * 0.12 * (i % 4)).astype(np.float32).tolist() for i in range(200)]
    good += good[:5] + [[x * 3 for x in good[7]], [1.0, 2.0], [2.0, 4.0]]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15]
    vectors = [(3 * i + 1, v) for i, v in enumerate(good + odd)]
    got = embedding_groups(spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")).collect()
    unit = {i: np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) for i, v in vectors[: len(good)]}
    pairs = [(a, b) for a in unit for b in unit if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.95]
    want = smallest_reachable([i for i, _ in vectors], pairs)
    links = {i: sum(i in p for p in pairs) for i, _ in vectors}
    assert {tuple(r) for r in got} == {(i, links[i], want[i], want[i] == i) for i, _ in vectors}
