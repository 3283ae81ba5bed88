"""Streaming jobs equal their batch counterparts, across micro-batches and a restart."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from turnwise.operators import routing
from turnwise.plans import cache_jobs, call_jobs, ingest_jobs, store_jobs
from turnwise.sources.tables import SCHEMAS, read_table
from turnwise.streaming import jobs

LATE = dt.timedelta(days=3)


def stage(spark, base, name, folder, chunks, first=0, last=None):
    """Write a table in row order as chunk folders first..last-1 (arrival order)."""
    rows = read_table(spark, base, name).toPandas()
    size = -(-len(rows) // chunks)
    for i in range(first, chunks if last is None else last):
        part = rows.iloc[i * size:(i + 1) * size]
        spark.createDataFrame(part, read_table(spark, base, name).schema).coalesce(1).write.parquet(f"{folder}/chunk_{i:03d}")
    return f"{folder}/chunk_*"


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="turnwise-stream-")


def allowed_missing(arrivals, key_ts):
    """Keys whose time is over 3 days behind the largest time before them, or within 3 days of the end."""
    top = None
    out = set()
    end = max(t for _, t in arrivals)
    for k, t in arrivals:
        if (top is not None and t < top - LATE) or t > end - LATE:
            out.add(k)
        top = t if top is None else max(top, t)
    return out


def late_ids(arrivals):
    """Keys whose time is over 3 days behind the largest time before them."""
    top, out = None, set()
    for k, t in arrivals:
        if top is not None and t < top - LATE:
            out.add(k)
        top = t if top is None else max(top, t)
    return out


def test_route_turns_stream_restart(spark, base, folder):
    phrases = routing.load_phrases(read_table(spark, base, "hangup_phrases"))
    src = stage(spark, base, "speech_hooks", f"{folder}/src", 4, 0, 2)
    jobs.route_turns(spark, src, phrases, f"{folder}/out", max_files=1)
    stage(spark, base, "speech_hooks", f"{folder}/src", 4, 2, 4)
    got = jobs.route_turns(spark, src, phrases, f"{folder}/out", max_files=1)
    want = ingest_jobs.route_turns(spark, base)
    g = sorted(tuple(r) for r in got.select("request_id", "caller", "action").collect())
    w = sorted(tuple(r) for r in want.select("request_id", "caller", "action").collect())
    assert g == w
    # The first captures come again after all others, in another run.
    first = spark.read.parquet(f"{folder}/src/chunk_000")
    first.write.parquet(f"{folder}/src/chunk_100")
    again = jobs.route_turns(spark, src, phrases, f"{folder}/out", max_files=1)
    assert sorted(tuple(r) for r in again.select("request_id", "caller", "action").collect()) == w


def test_service_log_stream(spark, base, folder):
    src = stage(spark, base, "service_log", f"{folder}/src", 3)
    got = jobs.ingest_service_log(spark, src, f"{folder}/out", max_files=1)
    want = ingest_jobs.ingest_service_log(spark, base)
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))


def test_ttl_dedup_stream(spark, base, folder):
    src = stage(spark, base, "audio_fetches", f"{folder}/src", 5)
    rows = jobs.ttl_dedup_requests(spark, src, f"{folder}/out", max_files=1).collect()
    got = {r["request_id"]: (r["status"], r["source_request_id"]) for r in rows}
    assert len(got) == len(rows)
    batch = cache_jobs.ttl_dedup_requests(spark, base).collect()
    want = {r["request_id"]: (r["status"], r["source_request_id"]) for r in batch}
    key_of = {r["request_id"]: r["cache_key"] for r in batch}
    arrivals = [(r["fetch_id"], r["fetched_at"]) for r in read_table(spark, base, "audio_fetches").select("fetch_id", "fetched_at").collect()]
    missing = set(want) - set(got)
    assert set(got) <= set(want)
    assert missing <= allowed_missing(arrivals, None)
    # A dropped late row can change later decisions of its key; other keys match exactly.
    touched = {key_of[k] for k in missing}
    assert all(got[k] == want[k] for k in got if key_of[k] not in touched)


def test_sessionize_stream(spark, base, folder):
    phrases = routing.load_phrases(read_table(spark, base, "hangup_phrases"))
    src = stage(spark, base, "speech_hooks", f"{folder}/src", 5)
    rows = jobs.sessionize_calls(spark, src, phrases, f"{folder}/out", max_files=1).collect()
    got = {r["request_id"]: (r["caller"], r["call_no"], r["turn"], r["action"]) for r in rows}
    assert len(got) == len(rows)
    want = {r["request_id"]: (r["caller"], r["call_no"], r["turn"], r["action"]) for r in call_jobs.sessionize_calls(spark, base).collect()}
    assert set(got) <= set(want)
    missing = set(want) - set(got)
    touched = {want[k][0] for k in missing}
    assert all(got[k] == want[k] for k in got if got[k][0] not in touched)
    speech = read_table(spark, base, "speech_hooks").where("path = '/speech-result'").select("hook_id", "received_at").collect()
    allowed = allowed_missing([(r["hook_id"], r["received_at"]) for r in speech], None)
    # A call that is still open at the end is held back as a whole.
    held = {want[k][:2] for k in missing & allowed}
    assert got and all(k in allowed or want[k][:2] in held for k in missing)


def test_unfetched_answers_stream(spark, base, folder):
    from turnwise.operators.linking import link_turns_to_fetches
    from turnwise.plans.common import Inputs

    inp = Inputs(spark, base)
    stage(spark, base, "speech_hooks", f"{folder}/hooks", 4, 0, 2)
    stage(spark, base, "audio_fetches", f"{folder}/fetches", 4, 0, 2)
    watch = lambda: jobs.unfetched_answers(spark, f"{folder}/hooks/chunk_*", f"{folder}/fetches/chunk_*", inp.phrases(), f"{folder}/out", max_files=1)
    watch()
    stage(spark, base, "speech_hooks", f"{folder}/hooks", 4, 2, 4)
    stage(spark, base, "audio_fetches", f"{folder}/fetches", 4, 2, 4)
    rows = watch().collect()
    got = {r["request_id"]: tuple(r)[1:] for r in rows}
    assert len(got) == len(rows)

    turns = inp.turns()
    first = {r["turn_id"]: r["fetch_id"] for r in link_turns_to_fetches(turns, inp.requests(), inp.raw("audio_fetches")).collect()}
    said = {r["request_id"]: (r["ts"], r["caller"], r["host"], r["text"]) for r in turns.collect()}
    want = {turn: said[turn] for turn, fetch in first.items() if fetch is None}
    hooks = [(r["hook_id"], r["received_at"]) for r in inp.raw("speech_hooks").select("hook_id", "received_at").collect()]
    fetches = [(r["fetch_id"], r["fetched_at"]) for r in inp.raw("audio_fetches").select("fetch_id", "fetched_at").collect()]
    end = min(max(t for _, t in hooks), max(t for _, t in fetches)) - LATE
    late = late_ids(hooks)
    assert want and got
    assert all(k in late or want[k][0] + dt.timedelta(minutes=5) >= end for k in set(want) - set(got))
    # Only a late fetch may be missed.
    assert {first[k] for k in set(got) - set(want)} <= late_ids(fetches)
    assert all(got[k] == want[k] for k in set(got) & set(want))


def test_fetches_at_the_edges_of_the_wait(spark, folder):
    # Made-up turns, each with a question and host of its own: offsets of the turn and of its fetches in microseconds.
    minute = 60_000_000
    cases = {
        "at once": (7 * minute, [7 * minute]),
        "just in time": (7 * minute, [12 * minute]),
        "too late": (7 * minute, [12 * minute + 1]),
        "before": (7 * minute, [7 * minute - 1]),
        "before and too late": (9 * minute, [8 * minute, 14 * minute + 1]),
        "before and next": (9 * minute, [6 * minute, 11 * minute]),
        "never": (10 * minute, []),
    }
    begin = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    at = lambda us: begin + dt.timedelta(microseconds=us)
    form = "From=%2B1&SpeechResult={}"
    hooks = [(i, at(t), "A.example", "/speech-result", form.format(q.replace(" ", "+"))) for i, (q, (t, _)) in enumerate(cases.items())]
    hooks += [*hooks, (90, at(9 * minute), None, "/speech-result", form.format("no+host")), (99, at(9000 * minute), "x", "/speech-result", form.format("end"))]
    fetches = [(at(t), f"https://a.example/audio?question={q.replace(' ', '+')}") for q, (_, times) in cases.items() for t in times]
    fetches = [(i, t, "a.example", url, None) for i, (t, url) in enumerate([*fetches, (at(9000 * minute), "https://x/audio?question=other")])]
    for name, rows in {"speech_hooks": hooks, "audio_fetches": fetches}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}/chunk_0")
    found = jobs.unfetched_answers(spark, f"{folder}/speech_hooks/chunk_*", f"{folder}/audio_fetches/chunk_*", ["bye"], f"{folder}/out").collect()
    assert sorted(r["text"] for r in found) == ["before", "before and too late", "never", "no host", "too late"]
    assert {r["text"]: r["ts"] for r in found}["too late"].timestamp() == at(7 * minute).timestamp()


@pytest.mark.parametrize("merge_every", [2, 10])
def test_upsert_stream(spark, base, folder, merge_every, monkeypatch):
    monkeypatch.setattr(jobs, "MERGE_EVERY", merge_every)
    src = stage(spark, base, "response_store", f"{folder}/src", 3)
    got = jobs.upsert_response_store(spark, src, f"{folder}/out", max_files=1)
    want = store_jobs.compact_response_store(spark, base)
    cols = ["cache_key", "written_at", "source_request_id", "audio_length"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())
    assert set(jobs._view_versions(spark, f"{folder}/out").finished()) == ({1} if merge_every == 2 else set())
    hist = spark.read.parquet(f"{folder}/out/history")
    assert hist.count() == read_table(spark, base, "response_store").count()


def test_hourly_counts_stream(spark, base, folder):
    from turnwise.plans.common import Inputs

    src = stage(spark, base, "audio_fetches", f"{folder}/src", 4)
    got = {r["window_start"]: (r["requests"], r["blank"]) for r in jobs.request_counts_hourly(spark, src, f"{folder}/out", max_files=1).collect()}
    reqs = Inputs(spark, base).requests()
    want = {
        r["h"]: (r["n"], r["b"])
        for r in reqs.groupBy(F.date_trunc("hour", "ts").alias("h")).agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("error").isNotNull(), 1)).alias("b")
        ).collect()
    }
    end = max(want)
    fetches = read_table(spark, base, "audio_fetches").select("fetch_id", "fetched_at").collect()
    late = allowed_missing([(r["fetch_id"], r["fetched_at"]) for r in fetches], None)
    late_per_hour = {}
    for r in fetches:
        if r["fetch_id"] in late:
            h = r["fetched_at"].replace(minute=0, second=0, microsecond=0)
            late_per_hour[h] = late_per_hour.get(h, 0) + 1
    for k, v in got.items():
        assert want[k][0] - late_per_hour.get(k, 0) <= v[0] <= want[k][0], k
        if k not in late_per_hour:
            assert want[k] == v, k
    top = max(r["fetched_at"] for r in fetches)
    for k, (n, _) in want.items():
        if n > late_per_hour.get(k, 0) and k + dt.timedelta(hours=1) <= top - LATE:
            assert k in got, k


def test_answer_questions_stream(spark, base, folder):
    from turnwise.operators import answering
    from turnwise.plans.common import Inputs

    inp = Inputs(spark, base)
    phrases = inp.phrases()
    src = stage(spark, base, "speech_hooks", f"{folder}/src", 4)
    got_rows = jobs.answer_questions(
        spark, src, phrases, inp.raw("response_store"), inp.raw("agent_replies"), inp.raw("tts_renders"),
        f"{folder}/out", max_files=1,
    ).collect()
    got = {r["hook_id"]: (r["outcome"], r["http_status"], r["cache_key"], r["audio_length"]) for r in got_rows}
    assert len(got) == len(got_rows)

    # The same flow as one batch over every webhook.
    utt = inp.utterances()
    turns = routing.route_utterances(utt.where(F.col("error").isNull()), phrases)
    reqs = turns.where((F.col("action") == "answer") & (F.col("text") != "")).select(
        "request_id", "ts", F.col("text").alias("question"),
        F.concat(F.lit("airesp:"), F.lower(F.translate("text", "İΣ", "iσ"))).alias("cache_key"),
    )
    answered = answering.answer_requests(reqs, inp.raw("response_store"), inp.raw("agent_replies"), inp.raw("tts_renders"))
    want = {r["request_id"]: (r["outcome"], r["http_status"], r["cache_key"], r["audio_length"]) for r in answered.collect()}
    for r in utt.where(F.col("error").isNotNull()).collect():
        want[r["request_id"]] = ("bad_request", 400, None, None)
    for r in turns.where((F.col("action") == "hangup")).collect():
        want[r["request_id"]] = ("hangup", 200, None, None)
    for r in turns.where((F.col("action") == "answer") & (F.col("text") == "")).collect():
        want[r["request_id"]] = ("missing_question", 400, None, None)
    assert set(got) <= set(want)
    missing = set(want) - set(got)
    touched = {want[k][2] for k in missing if want[k][2] is not None}
    assert {k: v for k, v in got.items() if v != want[k] and want[k][2] not in touched} == {}
    speech = inp.raw("speech_hooks").where("path = '/speech-result'").select("hook_id", "received_at").collect()
    assert missing <= allowed_missing([(r["hook_id"], r["received_at"]) for r in speech], None)
    assert {o for o, *_ in got.values()} >= {"hit", "generated", "ai_error", "hangup", "missing_question", "bad_request"}
    # Store writes and dead letters hold what the outcomes say.
    written = {r["source_request_id"]: len(r["audio"]) for r in spark.read.parquet(f"{folder}/out/store_batches").collect()}
    assert written == {k: v[3] for k, v in got.items() if v[0] == "generated" and v[3]}
    dead = {r["hook_id"]: r["outcome"] for r in spark.read.parquet(f"{folder}/out/dead_letters").collect()}
    assert dead == {k: v[0] for k, v in got.items() if v[1] == 500}
    assert spark.read.parquet(f"{folder}/out/quarantine").count() == sum(v[0] == "bad_request" for v in got.values())


def test_late_row_quarantine(spark, base, folder):
    chunks = 4
    src = stage(spark, base, "speech_hooks", f"{folder}/src", chunks)
    quarantined = jobs.late_row_quarantine(spark, src, f"{folder}/out", max_files=1).collect()
    got = {r["hook_id"] for r in quarantined}
    rows = read_table(spark, base, "speech_hooks").toPandas()
    size = -(-len(rows) // chunks)
    want, top = set(), None
    for i in range(chunks):
        part = rows.iloc[i * size:(i + 1) * size]
        if top is not None:
            want |= set(part.loc[part["received_at"] < top - LATE, "hook_id"])
        m = part["received_at"].max()
        top = m if top is None else max(top, m)
    assert got == want
    accepted = spark.read.parquet(f"{folder}/out/accepted").count()
    assert accepted + len(quarantined) == len(rows)


def test_decisions_continue_over_many_small_batches(spark, folder):
    """Made-up requests and turns, each in a file of its own: fills, calls and ids carry on."""
    begin = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    at = lambda hours: begin + dt.timedelta(hours=hours)
    hours = [0, 23, 24, 47, 49, 0, 200]
    for i, h in enumerate(hours):
        number = i if i != 5 else 0  # the first capture comes again
        fetch = (number, at(h), "h", f"https://h/audio?question={'end' if h == 200 else 'a'}", None)
        hook = (number, at(h), "h", "/speech-result", "From=%2B1&SpeechResult=" + ("bye" if h == 23 else "a"))
        spark.createDataFrame([fetch], SCHEMAS["audio_fetches"]).coalesce(1).write.parquet(f"{folder}/fetches/chunk_{i}")
        spark.createDataFrame([hook], SCHEMAS["speech_hooks"]).coalesce(1).write.parquet(f"{folder}/hooks/chunk_{i}")
    deduped = jobs.ttl_dedup_requests(spark, f"{folder}/fetches/chunk_*", f"{folder}/ttl", max_files=1, lateness="30 hours")
    got = sorted((r["request_id"], r["status"], r["source_request_id"]) for r in deduped.collect())
    assert got == [(0, "fill", 0), (1, "hit", 0), (2, "fill", 2), (3, "hit", 2), (4, "fill", 4)]
    numbered = jobs.sessionize_calls(spark, f"{folder}/hooks/chunk_*", ["bye"], f"{folder}/calls", 2 * 3600, max_files=1, lateness="30 hours")
    got = sorted((r["request_id"], r["call_no"], r["turn"]) for r in numbered.collect())
    assert got == [(0, 1, 1), (1, 2, 1), (2, 3, 1), (3, 4, 1), (4, 5, 1)]
