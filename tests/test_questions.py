"""Groups of similar questions against comparing every pair."""

import datetime as dt
import random
import unicodedata
from collections import Counter
from urllib.parse import quote

import brute
import pytest

from turnwise.operators import similar_sets
from turnwise.operators.components import connected_components
from turnwise.operators.similar_sets import group_alike
from turnwise.plans import question_jobs


def word_runs(text):
    return "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text).split(" ")


def parts_of(key):
    words = [w for w in word_runs(key.removeprefix("airesp:")) if w]
    return frozenset(words if len(words) == 1 else zip(words, words[1:]))


def components(sets, alike=(4, 5)):
    """Smallest node that each one reaches through alike sets, by comparing all pairs."""
    root = {node: node for node in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    nodes = sorted(sets)
    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if sets[a] and sets[b] and alike[1] * len(sets[a] & sets[b]) >= alike[0] * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {node: find(node) for node in nodes}


def test_groups_equal_comparing_all_pairs(spark, base):
    requests = Counter(r["cache_key"] for r in brute.requests(base) if r["cache_key"])
    found = components({key: parts_of(key) for key in requests})
    groups = {}
    for key, group in found.items():
        groups.setdefault(group, []).append(key)
    want = {}
    for members in groups.values():
        leader = min(members, key=lambda k: (-requests[k], k.encode()))
        want |= {key: (leader, len(members), requests[key]) for key in members}
    got = {r["cache_key"]: (r["group_key"], r["group_size"], r["requests"]) for r in question_jobs.group_similar_questions(spark, base).collect()}
    assert got == want


def test_small_differences_in_wording(spark, tmp_path):
    """Made-up questions: punctuation, an added word, words in another order."""
    asked = ["What's the time in Rome now?", "what s  the time in rome now", "so what's the time in rome now", "now in rome what's the time", "time", "Time!", "?!", "?"]
    rows = [(i, dt.datetime(2024, 3, 1), "h", "https://h/audio?question=" + quote(q), None) for i, q in enumerate(asked + asked[2:3])]
    spark.createDataFrame(rows, "fetch_id long, fetched_at timestamp, host string, url string, user_agent string").write.parquet(str(tmp_path / "audio_fetches.parquet"))
    got = {r["cache_key"]: (r["group_key"], r["group_size"], r["requests"]) for r in question_jobs.group_similar_questions(spark, str(tmp_path)).collect()}
    first = "airesp:" + asked[2]
    alone = {f"airesp:{q}": (f"airesp:{q}", 1, 1) for q in (asked[3], "?!", "?")}
    assert got == alone | {
        "airesp:what's the time in rome now?": (first, 3, 1),
        "airesp:what s  the time in rome now": (first, 3, 1),
        first: (first, 3, 2),
        "airesp:time": ("airesp:time", 2, 1),
        "airesp:time!": ("airesp:time", 2, 1),
    }


def test_sets_of_all_sizes_with_very_common_members(spark, monkeypatch):
    monkeypatch.setattr("turnwise.operators.similar_sets.BLOCK", 5)
    rng = random.Random(7)
    sets = {}
    for family in range(60):
        core = {f"c{rng.randrange(6)}" for _ in range(4)} | {f"f{family}-{i}" for i in range(rng.choice([0, 1, 3, 5, 9, 16, 30]))}
        for _ in range(6):
            members = set(core)
            for _ in range(rng.randrange(0, 5)):
                if rng.random() < 0.5 and len(members) > 1:
                    members.remove(rng.choice(sorted(members)))
                else:
                    members.add(f"x{rng.randrange(300)}")
            sets[f"n{len(sets):03d}"] = frozenset(members)
    sets = {node: members for members, node in {m: n for n, m in reversed(sets.items())}.items()}
    want = components(sets)
    linked = Counter(want.values())
    got = group_alike(spark.createDataFrame([(n, sorted(m)) for n, m in sets.items()], "node string, members array<string>"))
    assert {r["node"]: r["component"] for r in got.collect()} == {n: c for n, c in want.items() if linked[c] > 1}


@pytest.mark.parametrize("alike", [(4, 5), (1, 2), (9, 10)])
def test_long_sets_and_other_shares(spark, alike):
    rng = random.Random(11)
    sets = {}
    for size in [1, 2, 3, 4, 7, 10, 15, 19, 20, 21, 45, 84, 90, 130] * 2:
        core = rng.sample(range(400), size)
        for _ in range(5):
            out = rng.randrange(0, 2 + size * (alike[1] - alike[0]) // alike[1])
            members = set(core[out:]) | {rng.randrange(400) for _ in range(rng.randrange(0, out + 2))}
            sets[len(sets)] = frozenset(members or core)
    sets = {node: members for members, node in {m: n for n, m in reversed(sets.items())}.items()}
    want = components(sets, alike)
    linked = Counter(want.values())
    got = group_alike(spark.createDataFrame([(n, sorted(m)) for n, m in sets.items()], "node long, members array<long>"), alike)
    assert {r["node"]: r["component"] for r in got.collect()} == {n: c for n, c in want.items() if linked[c] > 1}


def test_few_pairs_are_compared(spark, monkeypatch):
    """Made-up questions of few words in one pattern, and near copies of one long question."""
    compared = []
    confirmed = similar_sets._confirmed
    monkeypatch.setattr(similar_sets, "_confirmed", lambda pairs, *more: compared.append(pairs.count()) or confirmed(pairs, *more))
    rng = random.Random(5)
    patterned = {f"how do you say {' '.join(f'w{rng.randrange(12)}' for _ in range(4))} in {language}" for language in ("greek", "german") for _ in range(500)}
    long = " ".join(f"l{i}" for i in range(30))
    copies = {f"remind me at {i} {long}" for i in range(500)}
    sets = {q: parts_of(q) for q in sorted(patterned | copies)}
    got = group_alike(spark.createDataFrame([(n, [" ".join(p) for p in m]) for n, m in sets.items()], "node string, members array<string>"))
    groups = Counter(r["component"] for r in got.collect())
    assert groups[min(copies)] == len(copies)
    assert sum(compared) < 2 * len(sets)


def test_components_of_a_long_chain_and_of_no_links(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 100), (7, 7), (200, 200)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {90: 90, 100: 90}
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
