"""Time-to-live deduplication, store lookups and read-through answering."""

import datetime as dt

import brute
import pytest
from turnwise.plans import answer_jobs, cache_jobs, store_jobs


def test_ttl_dedup_requests(spark, base):
    got = {r["request_id"]: (r["status"], r["source_request_id"]) for r in cache_jobs.ttl_dedup_requests(spark, base).collect()}
    assert got == brute.ttl_dedup(brute.requests(base), dt.timedelta(hours=24))


def test_ttl_what_if(spark, base):
    got = {r["ttl_hours"]: (r["fills"], r["hits"]) for r in cache_jobs.ttl_what_if(spark, base).collect()}
    reqs = brute.requests(base)
    for h in [1, 6, 24, 72]:
        res = brute.ttl_dedup(reqs, dt.timedelta(hours=h))
        fills = sum(1 for s, _ in res.values() if s == "fill")
        assert got[h] == (fills, len(res) - fills), h


def test_lookup_responses(spark, base):
    got = {
        r["request_id"]: (r["hit"], r["source_request_id"], r["audio_length"])
        for r in cache_jobs.lookup_responses(spark, base).collect()
    }
    assert got == brute.lookup(base)
    hits = {r["request_id"] for r in cache_jobs.cache_hits(spark, base).collect()}
    misses = {r["request_id"] for r in cache_jobs.cache_misses(spark, base).collect()}
    assert hits == {k for k, v in got.items() if v[0]}
    assert misses == {k for k, v in got.items() if not v[0]}


def test_answer_questions(spark, base):
    got = {
        r["request_id"]: (r["outcome"], r["source_request_id"], r["audio_length"], r["http_status"])
        for r in answer_jobs.answer_questions(spark, base).collect()
    }
    status = {"hit": 200, "generated": 200, "missing_question": 400}
    want = {
        k: (v["outcome"], v["source_request_id"], v["audio_length"], status.get(v["outcome"], 500))
        for k, v in brute.answer_questions(base).items()
    }
    assert got == want


def test_compact_and_live(spark, base):
    store = brute.rows(base, "response_store")
    by = brute.store_by_key(base)
    got = {r["cache_key"]: (r["written_at"], r["source_request_id"], r["audio_length"]) for r in store_jobs.compact_response_store(spark, base).collect()}
    want = {}
    for k, ws in by.items():
        w = max(ws, key=brute.write_order)
        want[k] = (w["written_at"].replace(tzinfo=None), w["source_request_id"], len(w["audio"]))
    assert {k: v[1:] for k, v in got.items()} == {k: v[1:] for k, v in want.items()}
    as_of = dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc)
    got_live = {r["cache_key"]: (r["source_request_id"], r["audio_length"]) for r in cache_jobs.live_responses_as_of(spark, base).collect()}
    want_live = {}
    for k, ws in by.items():
        w = brute.latest_write(ws, as_of)
        if w is not None and as_of < w["expires_at"]:
            want_live[k] = (w["source_request_id"], len(w["audio"]))
    assert got_live == want_live
    assert len(store) >= len(got)


def test_store_live_entries_daily(spark, base):
    by = brute.store_by_key(base)
    got = {r["day"]: (r["live_keys"], r["live_empty"]) for r in store_jobs.store_live_entries_daily(spark, base).collect()}
    day = dt.date(2024, 2, 27)
    while day <= dt.date(2024, 3, 31):
        t = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        live = empty = 0
        for ws in by.values():
            w = brute.latest_write(ws, t)
            if w is not None and t < w["expires_at"]:
                if len(w["audio"]) > 0:
                    live += 1
                else:
                    empty += 1
        assert got[day] == (live, empty), day
        day += dt.timedelta(days=1)


def test_masked_store_entries(spark, base):
    by = brute.store_by_key(base)
    want = {}
    for k, ws in by.items():
        for e in ws:
            if len(e["audio"]) != 0:
                continue
            cands = [g for g in ws if len(g["audio"]) > 0 and brute.write_order(g) < brute.write_order(e) and e["written_at"] < g["expires_at"]]
            if cands:
                g = max(cands, key=brute.write_order)
                want[(k, e["written_at"].replace(tzinfo=None), e["source_request_id"])] = g["written_at"].replace(tzinfo=None)
    got = {
        (r["cache_key"], r["written_at"], r["source_request_id"]): r["hidden_written_at"]
        for r in store_jobs.masked_store_entries(spark, base).collect()
    }
    assert got == want


@pytest.mark.parametrize("slots", [1, 7, 100_000])
def test_ttl_dedup_for_any_slots(spark, base, slots):
    from turnwise.operators import dedup
    from turnwise.plans.common import Inputs

    reqs = Inputs(spark, base).keyed_requests()
    got = {r["request_id"]: (r["status"], r["source_request_id"]) for r in dedup.dedup_within_ttl(reqs, 24, slots).collect()}
    assert got == brute.ttl_dedup(brute.requests(base), dt.timedelta(hours=24))
    counts = {r["ttl_hours"]: (r["fills"], r["hits"]) for r in dedup.ttl_fill_counts(reqs, [1, 24], slots).collect()}
    for h in [1, 24]:
        res = brute.ttl_dedup(brute.requests(base), dt.timedelta(hours=h))
        fills = sum(1 for s, _ in res.values() if s == "fill")
        assert counts[h] == (fills, len(res) - fills)


@pytest.mark.parametrize("slots", [1, 7, 100_000])
def test_answer_questions_for_any_slots(spark, base, slots):
    from turnwise.operators import answering
    from turnwise.plans.common import Inputs

    inp = Inputs(spark, base)
    out = answering.answer_requests(
        inp.requests(), inp.raw("response_store"), inp.raw("agent_replies"), inp.raw("tts_renders"), slots=slots
    )
    got = {r["request_id"]: (r["outcome"], r["source_request_id"], r["audio_length"]) for r in out.collect()}
    want = {k: (v["outcome"], v["source_request_id"], v["audio_length"]) for k, v in brute.answer_questions(base).items()}
    assert got == want


def test_masked_writes_small_rows(spark):
    """Hand-built store rows: masking, a tie, and an expiry out of write order."""
    from turnwise.operators import responses

    t = lambda h: dt.datetime(2024, 3, 1) + dt.timedelta(hours=h)
    rows = [
        # key a: good at 0 (24 h), empty at 5 hides it; empty at 30 hides nothing.
        ("a", b"x", t(0), t(24), 1, 1),
        ("a", b"", t(5), t(29), 2, 1),
        ("a", b"", t(30), t(54), 3, 1),
        # key b: good at 0 valid 100 h, good at 10 valid 1 h, empty at 20: the older one is still valid.
        ("b", b"x", t(0), t(100), 4, 1),
        ("b", b"y", t(10), t(11), 5, 1),
        ("b", b"", t(20), t(44), 6, 1),
        # key c: empty and good at the same time and id: the good one is not earlier.
        ("c", b"", t(0), t(24), 7, 1),
        ("c", b"z", t(0), t(24), 7, 1),
        # key d: good write with no id is earlier than an empty one at the same time with an id.
        ("d", b"z", t(0), t(24), None, 1),
        ("d", b"", t(0), t(24), 8, 1),
    ]
    df = spark.createDataFrame(
        rows, "cache_key string, audio binary, written_at timestamp, expires_at timestamp, source_request_id long, batch_id long"
    )
    got = {(r["cache_key"], r["written_at"]): r["hidden_written_at"] for r in responses.masked_writes(df).collect()}
    assert got == {("a", t(5)): t(0), ("b", t(20)): t(0), ("d", t(0)): t(0)}


def test_upsert_response_store(spark, base):
    ans = brute.answer_questions(base)
    by = brute.store_by_key(base)
    for k, v in ans.items():
        if v["outcome"] == "generated" and v["audio_length"]:
            by[v["cache_key"]].append(
                dict(written_at=v["ts"], source_request_id=k, audio=b"x" * v["audio_length"], batch_id=20240401)
            )
    want = {}
    for key, ws in by.items():
        w = max(ws, key=brute.write_order)
        want[key] = (w["source_request_id"], len(w["audio"]))
    got = {r["cache_key"]: (r["source_request_id"], r["audio_length"]) for r in answer_jobs.upsert_response_store(spark, base).collect()}
    assert got == want


def test_writing_a_batch_again_replaces_it_alone(spark, tmp_path):
    from turnwise.operators.batches import BatchTable

    table = BatchTable(spark, str(tmp_path / "history"), "k string, n long")

    def rows():
        return sorted(map(tuple, table.read().collect()))

    assert rows() == [] and table.finished() == {}
    one, two = (spark.createDataFrame([(k, n)], "k string, n long") for k, n in (("a", 1), ("b", 2)))
    table.write(1, one)
    table.write(2, two)
    assert rows() == [("a", 1), ("b", 2)]
    table.write(2, two)
    assert rows() == [("a", 1), ("b", 2)] and set(table.finished()) == {1, 2}
    # A stopped write: rows without a record of its end.
    two.write.parquet(str(tmp_path / "history/rows/batch_id=1/write=stopped"))
    assert rows() == [("a", 1), ("b", 2)]
    table.write(2, two.where("n > 5"))
    assert rows() == [("a", 1)] and set(table.finished()) == {1, 2}
    assert [r["k"] for r in table.read(before=1).collect()] == [] and [r["k"] for r in table.read(without=2).collect()] == ["a"]


def test_lookup_small_rows_far_expiry(spark):
    """Hand-built rows: hours 0..25 around a write at hour 1, an empty write hiding it, a far-off expiry."""
    from turnwise.operators import responses

    t = lambda h: dt.datetime(2024, 3, 1) + dt.timedelta(hours=h)
    store = spark.createDataFrame(
        [
            ("k", b"a", t(1), t(25), 7, 1),
            ("m", b"a", t(0), t(10), 1, 1),
            ("m", b"", t(1), t(25), 2, 1),
            ("far", b"a", t(0), dt.datetime(2900, 1, 1), None, 1),
        ],
        "cache_key string, audio binary, written_at timestamp, expires_at timestamp, source_request_id long, batch_id long",
    )
    reqs = spark.createDataFrame(
        [(1, t(0), "k"), (2, t(1), "k"), (3, t(24), "k"), (4, t(25), "k"), (5, t(2), "m"), (6, t(0.5), "m"),
         (7, t(500), "far"), (8, t(-1), "far")],
        "request_id long, ts timestamp, cache_key string",
    )
    got = {r["request_id"]: (r["hit"], r["hit_source_request_id"]) for r in responses.lookup(reqs, store).collect()}
    assert got == {1: (False, None), 2: (True, 7), 3: (True, 7), 4: (False, None), 5: (False, None),
                   6: (True, 1), 7: (True, None), 8: (False, None)}


def test_ttl_small_rows(spark):
    """Hand-built requests: hits do not extend the window; at equal times the lower id fills."""
    from turnwise.operators import dedup

    t = lambda h: dt.datetime(2024, 3, 1) + dt.timedelta(hours=h)
    rows = [(1, t(0), "k"), (2, t(23), "k"), (3, t(24), "k"), (4, t(47), "k"), (5, t(49), "k"),
            (7, t(5), "j"), (6, t(5), "j"), (8, t(29), "j"), (9, None, None)]
    df = spark.createDataFrame(rows, "request_id long, ts timestamp, cache_key string")
    want = {1: ("fill", 1), 2: ("hit", 1), 3: ("fill", 3), 4: ("hit", 3), 5: ("fill", 5),
            6: ("fill", 6), 7: ("hit", 6), 8: ("fill", 8)}
    for slots in (1, 24, 1440):
        got = {r["request_id"]: (r["status"], r["source_request_id"]) for r in dedup.dedup_within_ttl(df, 24, slots).collect()}
        assert got == want, slots


def test_write_order_ties_small_rows(spark):
    """Hand-built writes at the same time: a NULL source id is the older write."""
    from turnwise.operators import responses

    t = lambda h: dt.datetime(2024, 3, 1) + dt.timedelta(hours=h)
    store = spark.createDataFrame(
        [("a", b"x", t(0), t(24), None, 1), ("a", b"", t(0), t(24), 5, 1),
         ("b", b"", t(0), t(24), None, 1), ("b", b"x", t(0), t(24), 5, 1)],
        "cache_key string, audio binary, written_at timestamp, expires_at timestamp, source_request_id long, batch_id long",
    )
    reqs = spark.createDataFrame([(1, t(1), "a"), (2, t(1), "b")], "request_id long, ts timestamp, cache_key string")
    got = {r["request_id"]: (r["hit"], r["hit_source_request_id"]) for r in responses.lookup(reqs, store).collect()}
    assert got == {1: (False, None), 2: (True, 5)}
    view = {r["cache_key"]: (r["source_request_id"], r["audio_length"]) for r in responses.current_view(store).collect()}
    assert view == {"a": (5, 0), "b": (5, 1)}
