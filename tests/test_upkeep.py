"""Mending the store, erasing a caller and comparing agent versions, against row-by-row rules."""

import json
from collections import Counter

import brute
from test_reports import brute_links

from turnwise.plans import enrich_jobs, erasure_jobs, store_jobs

TABLES = ["speech_hooks", "audio_fetches", "agent_replies", "tts_renders", "response_store", "service_log"]


def test_repaired_store(spark, base, tmp_path):
    want = set()
    for w in brute.rows(base, "response_store"):
        if w["audio"] != b"":
            key = brute.lower(brute.strip(w["cache_key"])).removeprefix("airesp:")
            want.add(("airesp:" + brute.strip(key), w["written_at"], w["expires_at"], w["source_request_id"], w["batch_id"], w["audio"]))
    want = Counter((*(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in w[:-1]), len(w[-1])) for w in want)
    assert Counter(tuple(r) for r in store_jobs.repair_response_store(spark, base).collect()) == want


def test_repaired_keys(spark):
    keys = {"AIRESP:WHY? ": "airesp:why?", " airesp: Why?": "airesp:why?", "why?": "airesp:why?", "airesp:airesp:x": "airesp:airesp:x"}
    got = spark.createDataFrame([(k,) for k in keys], "k string").select("k", store_jobs.mended_key("k")).collect()
    assert dict(map(tuple, got)) == keys


def test_erased_caller(spark, base, tmp_path):
    turns = brute.turns(base)
    caller = Counter(t["caller"] for t in turns if t["caller"]).most_common(2)[1][0]
    links = brute_links(base)
    fetches = {links[t["request_id"]] for t in turns if t["caller"] == caller and links.get(t["request_id"]) is not None}
    rows = {name: brute.rows(base, name) for name in TABLES}
    replies = {r["reply_id"] for r in rows["agent_replies"] if r["fetch_id"] in fetches}
    erased = {
        "speech_hooks": lambda r: brute.first(brute.parse_pairs(r["body"] or "", True), "From") == caller,
        "audio_fetches": lambda r: r["fetch_id"] in fetches,
        "agent_replies": lambda r: r["fetch_id"] in fetches,
        "tts_renders": lambda r: r["reply_id"] in replies,
        "response_store": lambda r: r["source_request_id"] in fetches,
        "service_log": lambda r: brute.parse_log(r["value"])[1:3] == ("utterance", caller),
    }
    want = {name: sum(map(erased[name], rows[name])) for name in TABLES}
    want = {name: (n, len(rows[name]) - n) for name, n in want.items()}
    got = {r["table_name"]: (r["erased"], r["kept"]) for r in erasure_jobs.erase_caller_data(spark, base, caller).collect()}
    assert got == want and want["speech_hooks"][0] and want["audio_fetches"][0]

    # From what is left, nothing more is erased.
    for name, table in erasure_jobs.without_caller(spark, base, caller).items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{base}/hangup_phrases.parquet").write.parquet(f"{tmp_path}/hangup_phrases.parquet")
    again = erasure_jobs.erase_caller_data(spark, str(tmp_path), caller).collect()
    assert {r["table_name"]: (r["erased"], r["kept"]) for r in again} == {name: (0, kept) for name, (_, kept) in want.items()}


def test_compared_agents(spark, base):
    last = {}
    for r in sorted(brute.rows(base, "agent_replies"), key=lambda r: (r["requested_at"], r["reply_id"])):
        if brute.answer_of(r["body"]):
            last[brute.key_of(brute.strip(r["question"]))] = r
    bodies = {brute.strip(r["question"]): r["body"] for r in last.values() if brute.strip(r["question"])}

    def recorded(payload):
        return bodies[json.loads(payload)["message"]]

    def silent(payload):
        if "?" in payload:
            raise RuntimeError("made-up failure")
        return "data: [DONE]"

    same = {r["cache_key"]: r for r in enrich_jobs.compare_agent_versions(spark, base, recorded, 4).collect()}
    assert set(same) == {k for k, r in last.items() if brute.strip(r["question"])}
    assert all(r["outcome"] == "answered" and r["similarity"] == 1 and r["old_answer"] == r["new_answer"] for r in same.values())
    for r in enrich_jobs.compare_agent_versions(spark, base, silent, 4).collect():
        asked = brute.strip(last[r["cache_key"]]["question"])
        assert (r["outcome"], r["new_answer"], r["similarity"]) == ("ai_error" if "?" in asked else "empty_answer", None, None)
