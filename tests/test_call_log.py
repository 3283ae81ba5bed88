"""The exported call log against rules that follow each turn."""

import datetime as dt

import brute

from turnwise.plans import answer_jobs


def test_call_log(spark, base, monkeypatch):
    turns = {t["request_id"]: t for t in brute.turns(base)}
    asked = [dict(request_id=i, ts=t["ts"], question=t["text"], cache_key=brute.key_of(t["text"])) for i, t in turns.items() if t["action"] == "answer" and t["text"]]
    monkeypatch.setattr(brute, "requests", lambda _: asked)
    outcomes = brute.answer_questions(base)
    by_question, by_fetch = {}, {}
    for r in sorted(brute.rows(base, "agent_replies"), key=lambda r: (r["requested_at"], r["reply_id"])):
        by_question[r["question"]] = by_fetch[r["fetch_id"]] = brute.answer_of(r["body"])

    def answer(request):
        o = outcomes[request]
        if o["outcome"] == "generated":
            return by_question[turns[request]["text"]]
        if o["outcome"] != "hit":
            return None
        source = o["source_request_id"]
        return answer(source) if source in outcomes else by_fetch.get(source) or None

    want = {}
    for request, (caller, call_no, turn, action, ts, text) in brute.sessionize(base, dt.timedelta(seconds=300)).items():
        outcome = "hangup" if action == "hangup" else outcomes[request]["outcome"] if text else "missing_question"
        heard = answer(request) if request in outcomes else None
        want[request] = (caller, call_no, turn, ts.replace(tzinfo=None), text, outcome, heard)
    got = answer_jobs.export_call_log(spark, base).collect()
    assert {r["request_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert {(o == "hit", heard is not None) for *_, o, heard in want.values()} >= {(True, True), (False, True)}
