"""Store misses answered through user functions, and a store that lasts between runs.

The agent and speech functions, and what they say, are made up for the tests.
"""

import json

import brute

from turnwise.plans import answer_jobs, enrich_jobs
from turnwise.plans.common import Inputs

KINDS = ["ai_error", "empty_answer", "tts_error", "generated", "generated"]


def kind_of(question):
    return KINDS[len(question) % len(KINDS)]


def backends():
    kinds = KINDS

    def agent(payload):
        question = json.loads(payload)["message"]
        kind = kinds[len(question) % len(kinds)]
        if kind == "ai_error":
            raise RuntimeError("no agent")
        return "data: [DONE]\n" if kind == "empty_answer" else "data: " + json.dumps({"text": f"{kind} {question}"}) + "\n"

    def speech(payload, voice_id):
        text = json.loads(payload)["text"]
        return (429, b"") if text.startswith("tts_error") else (200, b"audio")

    return agent, speech, "voice", 4


def by_request(rows):
    return {r["request_id"]: (r["outcome"], r["source_request_id"], r["audio_length"]) for r in rows}


def test_misses_go_to_the_backends_and_stay_in_the_store(spark, base, tmp_path, monkeypatch):
    questions = {r["question"] for r in brute.requests(base) if r["question"]}
    monkeypatch.setattr(brute, "replay", lambda _: {q: (kind_of(q), 5 if kind_of(q) == "generated" else None) for q in questions})
    want = by_request({"request_id": k, **v} for k, v in brute.answer_questions(base).items())
    store = str(tmp_path / "store")

    def run(batch_id):
        return by_request(enrich_jobs.answer_through_backends(spark, base, *backends(), batch_id=batch_id, store_dir=store).collect())

    def written():
        rows = answer_jobs.store_batches(Inputs(spark, base), store).read()
        return sorted((r["batch_id"], r["source_request_id"]) for r in rows.select("batch_id", "source_request_id").collect())

    assert run(1) == want
    first = written()
    assert first and {b for b, _ in first} == {1}
    assert run(1) == want and written() == first  # again: nothing changes
    later = run(2)  # sees what the first run wrote
    for _, request in first:
        assert later[request] == ("hit", request, 5)
    view = answer_jobs.upsert_response_store(spark, base, batch_id=3, store_dir=store)
    assert view.where("batch_id = 1").count() > 0
