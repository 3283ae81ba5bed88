"""Decoders and routing against the row-by-row rules."""

import brute
from turnwise.plans import ingest_jobs


def _by(rows, key="request_id"):
    return {r[key]: r for r in rows}


def test_ingest_speech_webhooks(spark, base):
    got = _by([r.asDict() for r in ingest_jobs.ingest_speech_webhooks(spark, base).collect()])
    want = _by(brute.utterances(base))
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g["caller"], g["text"], g["error"], g["host"]) == (w["caller"], w["text"], w["error"], w["host"]), k


def test_ingest_audio_fetches(spark, base):
    got = _by([r.asDict() for r in ingest_jobs.ingest_audio_fetches(spark, base).collect()])
    want = _by(brute.requests(base))
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g["question"], g["cache_key"], g["error"]) == (w["question"], w["cache_key"], w["error"]), k


def test_ingest_service_log(spark, base):
    got = sorted(
        (r["instance"], str(r["ts"]), r["kind"], r["caller"], r["detail"])
        for r in ingest_jobs.ingest_service_log(spark, base).collect()
    )
    want = []
    for row in brute.rows(base, "service_log"):
        ts, kind, caller, detail = brute.parse_log(row["value"])
        want.append((row["instance"], str(ts.replace(tzinfo=None)) if ts else "None", kind, caller, detail))
    assert got == sorted(want)


def test_route_turns(spark, base):
    got = {r["request_id"]: r["action"] for r in ingest_jobs.route_turns(spark, base).collect()}
    want = {t["request_id"]: t["action"] for t in brute.turns(base)}
    assert got == want


def test_speech_turn_replies(spark, base):
    from urllib.parse import quote

    got = {r["request_id"]: (r["reply"], r["audio_url"]) for r in ingest_jobs.speech_turn_replies(spark, base).collect()}
    ph = brute.phrases(base)
    want = {}
    for u in brute.utterances(base):
        if u["error"]:
            want[u["request_id"]] = ("bad_request", None)
        elif any(p in brute.lower(u["text"]) for p in ph):
            want[u["request_id"]] = ("hangup", None)
        else:
            url = None if u["host"] is None else f"https://{u['host']}/audio?question={quote(u['text'], safe='-_.~')}"
            want[u["request_id"]] = ("play", url)
    assert got == want


def test_hangup_phrase_counts(spark, base):
    got = {r["phrase"]: r["turns"] for r in ingest_jobs.hangup_phrase_counts(spark, base).collect()}
    ph = brute.phrases(base)
    want = {p: sum(1 for t in brute.turns(base) if p in brute.lower(t["text"])) for p in ph}
    assert got == want


def test_classify_outcomes_small_rows(spark):
    """Hand-built stage results: the first matching rule wins."""
    from turnwise.operators import answering

    rows = [
        (1, "bad_request", None, None, None, None, None, None),
        (2, None, "hangup", "bye", None, None, None, None),
        (3, None, "answer", "  ", None, None, None, None),
        (4, None, "answer", "q", True, None, None, None),
        (5, None, "answer", "q", False, "timeout", None, None),
        (6, None, "answer", "q", False, None, "", None),
        (7, None, "answer", "q", False, None, "a b", False),
        (8, None, "answer", "q", False, None, "a b", True),
    ]
    df = spark.createDataFrame(
        rows, "id long, error string, action string, question string, hit boolean, agent_error string, answer string, tts_ok boolean"
    )
    from turnwise.functions import text

    df = df.withColumn("question", text.strip_ws("question"))
    got = {r["id"]: (r["outcome"], r["http_status"]) for r in answering.classify_outcomes(df).collect()}
    assert got == {
        1: ("bad_request", 400), 2: ("hangup", 200), 3: ("missing_question", 400), 4: ("hit", 200),
        5: ("ai_error", 500), 6: ("empty_answer", 500), 7: ("tts_error", 500), 8: ("generated", 200),
    }


def test_key_questions_and_audio_requests(spark):
    """Hand-built turns: padding, case, blank text and escaping."""
    from urllib.parse import quote

    from turnwise.operators import routing

    df = spark.createDataFrame(
        [(1, "h.example", "\t Hello?\u00a0", "answer"), (2, "h.example", "  ", "answer"), (3, None, "a b+c*~é&?", "answer"),
         (4, "h.example", "bye", "hangup")],
        "request_id long, host string, text string, action string",
    )
    keyed = {r["request_id"]: r["cache_key"] for r in routing.key_questions(df).collect()}
    assert keyed == {1: "airesp:hello?", 3: "airesp:a b+c*~é&?", 4: "airesp:bye"}
    urls = {r["request_id"]: r["audio_url"] for r in routing.build_audio_requests(df).collect()}
    assert urls == {1: "https://h.example/audio?question=" + quote("\t Hello?\u00a0", safe="-_.~"),
                    2: "https://h.example/audio?question=%20%20", 3: None}
    assert quote("a b+c*~é&?", safe="-_.~") == "a%20b%2Bc%2A~%C3%A9%26%3F"


def test_log_lines_small_rows(spark):
    """Hand-built log lines (made up for the test) covering each parsing rule."""
    import datetime as dt

    from turnwise.sources import ingest

    lines = [
        "2024/01/01 00:00:07 🗣️ Received from +15550000001: time: now?",
        "2024/01/01 00:00:08 🔵 Cache miss: TTS error: why",
        "2024/01/01 00:00:00 .env file loaded successfully",
        "2024/02/30 00:00:00 Cache miss: x",
        "continuation of a transcript",
        '2024/01/01 00:00:09 Calling VoxLab with text: "hi"',
        "2024/01/01 00:00:09 Calling nobody",
        "2024/01/01 00:00:09 Received from x",
        "2024/01/01 00:00:10 💾 Cached response for: q",
    ]
    df = spark.createDataFrame([("i", v) for v in lines], "instance string, value string")
    got = [(r["ts"], r["kind"], r["caller"], r["detail"]) for r in ingest.ingest_service_log(df).collect()]
    t = lambda s: dt.datetime(2024, 1, 1, 0, 0, s)
    assert got == [
        (t(7), "utterance", "+15550000001", "time: now?"),
        (t(8), "miss", None, "TTS error: why"),
        (t(0), "other", None, ".env file loaded successfully"),
        (None, "other", None, "2024/02/30 00:00:00 Cache miss: x"),
        (None, "other", None, "continuation of a transcript"),
        (t(9), "tts_call", None, '"hi"'),
        (t(9), "other", None, "Calling nobody"),
        (t(9), "other", None, "Received from x"),
        (t(10), "stored", None, "q"),
    ]


def test_form_decoding_small_rows(spark):
    """Hand-built webhook bodies and fetch URLs covering the decoding rules."""
    import datetime as dt

    from turnwise.sources import ingest

    t = dt.datetime(2024, 3, 1)
    bodies = [
        (1, "From=%2B15550000001&SpeechResult=+Hi+there+"),
        (2, "SpeechResult=a&SpeechResult=b"),
        (3, "From=x"),
        (4, "SpeechResult=a&x=%zz"),
        (5, "SpeechResult=a;b"),
        (6, "SpeechResult=%+1"),
        (7, None),
        (8, "Speech%52esult=%C3%A9%FF&From"),
    ]
    hooks = spark.createDataFrame(
        [(i, t, "h", "/speech-result", b) for i, b in bodies] + [(1, t, "h", "/speech-result", bodies[0][1])],
        "hook_id long, received_at timestamp, host string, path string, body string",
    )
    got = {r["request_id"]: (r["caller"], r["text"], r["error"]) for r in ingest.ingest_utterances(hooks).collect()}
    assert got == {
        1: ("+15550000001", "Hi there", None), 2: ("", "a", None), 3: ("x", "", None),
        4: (None, None, "bad_request"), 5: (None, None, "bad_request"), 6: (None, None, "bad_request"),
        7: ("", "", None), 8: ("", "é�", None),
    }
    urls = [
        (1, "https://h/audio?question=%zz&question=c"),
        (2, "https://h/audio?question=%20"),
        (3, "https://h/audio?text=hi"),
        (4, "http://h:443/audio?x=1&question=+Where+is%3F+#frag"),
        (5, "https://h/audio"),
    ]
    fetches = spark.createDataFrame([(i, t, u) for i, u in urls], "fetch_id long, fetched_at timestamp, url string")
    got = {r["request_id"]: (r["question"], r["cache_key"], r["error"]) for r in ingest.ingest_audio_requests(fetches).collect()}
    assert got == {
        1: ("c", "airesp:c", None), 2: ("", None, "missing_question"), 3: ("", None, "missing_question"),
        4: ("Where is?", "airesp:where is?", None), 5: ("", None, "missing_question"),
    }
