"""Store write latency, the rebuilt store and answer drift against row-by-row rules."""

import datetime as dt
import unicodedata

import brute
import pytest

from turnwise.plans import reply_jobs, store_jobs


def test_store_write_latency(spark, base):
    store = brute.store_by_key(base)
    hits = brute.lookup(base)
    want = {}
    for r in brute.requests(base):
        if r["cache_key"] is None or hits[r["request_id"]][0]:
            continue
        fills = [w["written_at"] for w in store.get(r["cache_key"], []) if w["source_request_id"] == r["request_id"] and w["audio"] and w["written_at"] >= r["ts"]]
        fill = min(fills, default=None)
        want[r["request_id"]] = (r["cache_key"], fill and fill.replace(tzinfo=None), fill and (fill - r["ts"]) / dt.timedelta(seconds=1))
    got = {r["request_id"]: (r["cache_key"], r["written_at"], r["latency_seconds"]) for r in store_jobs.store_write_latency(spark, base).collect()}
    assert got == want
    assert any(latency is not None for _, _, latency in want.values())


def usable_replies(base):
    return {r["reply_id"]: r for r in brute.rows(base, "agent_replies") if brute.answer_of(r["body"])}


def test_rebuild_response_store(spark, base):
    replies, writes = usable_replies(base), {}
    for t in brute.rows(base, "tts_renders"):
        reply = replies.get(t["reply_id"])
        if t["status"] == 200 and t["audio"] is not None and reply and reply["error"] is None and brute.strip(reply["question"]):
            at = t["requested_at"].replace(tzinfo=None)
            key = brute.key_of(brute.strip(reply["question"]))
            writes[t["render_id"]] = (key, at, at + brute.DAY, reply["fetch_id"], len(t["audio"]), int(f"{at:%Y%m%d}"))
    last = {}
    for render, w in writes.items():
        last[w[0]] = max(last.get(w[0], (dt.datetime.min,)), (w[1], w[3], render))
    want = {render: (*w, last[w[0]][2] == render) for render, w in writes.items()}
    got = {r["render_id"]: tuple(r)[1:] for r in store_jobs.rebuild_response_store(spark, base).collect()}
    assert got == want and len(want) > len(last) > 0


def test_answer_drift_by_age(spark, base):
    def words(answer):
        spaced = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in answer)
        return {brute.lower(w) for w in spaced.split(" ") if w}

    by_key = {}
    for r in usable_replies(base).values():
        by_key.setdefault(brute.key_of(brute.strip(r["question"])), []).append((r["requested_at"], r["reply_id"], words(brute.answer_of(r["body"]))))
    ages = {}
    for replies in by_key.values():
        replies.sort(key=lambda r: r[:2])
        for (before, _, old), (at, _, new) in zip(replies, replies[1:]):
            ages.setdefault((at - before) // brute.HOUR, []).append(len(old & new) / len(old | new) if old | new else 1)
    got = {r["age_hours"]: (r["pairs"], r["similarity"]) for r in reply_jobs.answer_drift_by_age(spark, base).collect()}
    assert got == {age: (len(s), pytest.approx(sum(s) / len(s))) for age, s in ages.items()} and got
