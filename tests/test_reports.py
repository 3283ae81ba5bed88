"""Report jobs against row-by-row computations over the same tables."""

import datetime as dt
from collections import Counter, defaultdict

import brute
from turnwise.plans import answer_jobs, approx_jobs, cache_jobs, call_jobs, ingest_jobs, log_jobs, reply_jobs

GAP = dt.timedelta(seconds=300)


def day(t):
    return t.astimezone(dt.timezone.utc).date() if t.tzinfo else t.date()


def test_answer_reports(spark, base):
    ans = brute.answer_questions(base)
    got = {r["outcome"]: r["requests"] for r in answer_jobs.cache_status_counts(spark, base).collect()}
    assert got == dict(Counter(v["outcome"] for v in ans.values()))
    got = {(r["day"], r["outcome"]): r["requests"] for r in answer_jobs.daily_outcome_counts(spark, base).collect()}
    assert got == dict(Counter((day(v["ts"]), v["outcome"]) for v in ans.values()))
    per_day = defaultdict(lambda: [0, 0])
    for v in ans.values():
        if v["outcome"] != "missing_question":
            per_day[day(v["ts"])][0] += 1
            per_day[day(v["ts"])][1] += v["outcome"] == "hit"
    got = {r["day"]: (r["requests"], r["hits"], r["hit_rate"]) for r in answer_jobs.daily_hit_rate(spark, base).collect()}
    assert got == {d: (n, h, h / n) for d, (n, h) in per_day.items()}
    by_key = defaultdict(list)
    for k, v in ans.items():
        if v["cache_key"] is not None:
            by_key[v["cache_key"]].append((v["ts"], k, v["outcome"]))
    want = {}
    for key, rs in by_key.items():
        if not any(o in ("hit", "generated") for _, _, o in rs):
            rs.sort()
            want[key] = (len(rs), rs[0][0].replace(tzinfo=None), rs[-1][0].replace(tzinfo=None), rs[-1][2])
    got = {r["cache_key"]: (r["requests"], r["first_seen"], r["last_seen"], r["last_outcome"]) for r in answer_jobs.never_answered_questions(spark, base).collect()}
    assert got == want


def test_outcome_counts_by_host_and_dead_letters(spark, base):
    ans = brute.answer_questions(base)
    hosts = {r["fetch_id"]: r["host"] for r in brute.rows(base, "audio_fetches")}
    got = {(r["host"], r["outcome"]): r["requests"] for r in answer_jobs.outcome_counts_by_host(spark, base).collect()}
    assert got == dict(Counter((hosts[k], v["outcome"]) for k, v in ans.items()))
    failed = {"missing_question": 400, "ai_error": 500, "empty_answer": 500, "tts_error": 500}
    want = {("fetch", k): (v["outcome"], failed[v["outcome"]]) for k, v in ans.items() if v["outcome"] in failed}
    for u in brute.utterances(base):
        if u["error"]:
            want[("webhook", u["request_id"])] = ("bad_request", 400)
    got = {(r["kind"], r["id"]): (r["outcome"], r["http_status"]) for r in answer_jobs.dead_letter_requests(spark, base).collect()}
    assert got == want


def test_popularity(spark, base):
    reqs = [r for r in brute.requests(base) if r["cache_key"]]
    by_key = defaultdict(list)
    for r in reqs:
        by_key[r["cache_key"]].append(r)
    want = {}
    for k, rs in by_key.items():
        first = min(rs, key=lambda r: (r["ts"], r["request_id"]))
        want[k] = (len({r["question"] for r in rs}), first["question"], len(rs))
    got = {r["cache_key"]: (r["spellings"], r["first_question"], r["requests"]) for r in cache_jobs.question_spellings(spark, base).collect()}
    assert got == want
    ranked = sorted(want.items(), key=lambda kv: (-kv[1][2], kv[0]))[:20]
    got = [(r["rank"], r["cache_key"], r["requests"], r["spellings"]) for r in cache_jobs.hot_questions_top20(spark, base).orderBy("rank").collect()]
    assert got == [(i + 1, k, v[2], v[0]) for i, (k, v) in enumerate(ranked)]
    n = len(reqs)
    got = {r["cache_key"]: r["est_requests"] for r in approx_jobs.approx_hot_questions(spark, base).collect()}
    for k, v in want.items():
        if v[2] >= 0.01 * n:
            assert k in got
        if k in got:
            assert v[2] >= 0.005 * n and abs(got[k] - v[2]) <= 0.005 * n


def test_prewarm_and_reuse(spark, base):
    as_of = dt.datetime(2024, 3, 31, tzinfo=dt.timezone.utc)
    store = brute.store_by_key(base)
    counts = Counter(r["cache_key"] for r in brute.requests(base) if r["cache_key"] and as_of - dt.timedelta(days=7) <= r["ts"] < as_of)
    want = {}
    for k, n in counts.items():
        if n >= 5:
            w = brute.latest_write(store.get(k, []), as_of)
            if w is None or len(w["audio"]) == 0 or w["expires_at"] <= as_of:
                want[k] = n
    got = {r["cache_key"]: r["requests_7d"] for r in cache_jobs.prewarm_candidates(spark, base).collect()}
    assert got == want
    reuse = defaultdict(list)
    for r in brute.requests(base):
        if r["cache_key"] is None:
            continue
        w = brute.latest_write(store.get(r["cache_key"], []), r["ts"])
        if w is not None and len(w["audio"]) > 0 and r["ts"] < w["expires_at"]:
            reuse[(r["cache_key"], w["written_at"].replace(tzinfo=None), w["source_request_id"])].append(r["ts"].replace(tzinfo=None))
    got = {(r["cache_key"], r["written_at"], r["source_request_id"]): (r["hits"], r["first_hit"], r["last_hit"]) for r in cache_jobs.response_reuse(spark, base).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in reuse.items()}


def test_call_reports(spark, base):
    s = brute.sessionize(base, GAP)
    per_caller = defaultdict(list)
    for rid, (caller, call, turn, action, ts, text) in s.items():
        per_caller[caller].append((call, action, ts, text))
    want = {}
    for caller, rs in per_caller.items():
        keys = {brute.key_of(t) for _, a, _, t in rs if a == "answer" and t}
        want[caller] = (
            max(c for c, *_ in rs), len(rs), sum(a == "hangup" for _, a, _, _ in rs), len(keys),
            min(t for _, _, t, _ in rs).replace(tzinfo=None), max(t for _, _, t, _ in rs).replace(tzinfo=None),
        )
    got = {r["caller"]: (r["calls"], r["turns"], r["hangups"], r["distinct_keys"], r["first_seen"], r["last_seen"]) for r in call_jobs.caller_activity(spark, base).collect()}
    assert got == want
    sizes = Counter(Counter((v[0], v[1]) for v in s.values()).values())
    got = {r["turns"]: r["calls"] for r in call_jobs.call_length_histogram(spark, base).collect()}
    assert got == dict(sizes)
    seen = {}
    want = {}
    for rid, (caller, call, turn, action, ts, text) in sorted(s.items(), key=lambda kv: (kv[1][0], kv[1][1], kv[1][2])):
        if action != "answer" or not text:
            continue
        k = (caller, call, brute.key_of(text))
        if k in seen:
            want[rid] = (caller, call, turn, k[2], seen[k])
        else:
            seen[k] = turn
    got = {r["request_id"]: (r["caller"], r["call_no"], r["turn"], r["cache_key"], r["first_turn"]) for r in call_jobs.repeat_questions_in_call(spark, base).collect()}
    assert got == want
    calls_h = Counter(v[4].hour for v in s.values() if v[2] == 1)
    turns_h = Counter(v[4].hour for v in s.values())
    got = {r["hour_of_day"]: (r["calls"], r["turns"]) for r in call_jobs.call_load_by_hour(spark, base).collect()}
    assert got == {h: (calls_h.get(h, 0), turns_h[h]) for h in turns_h}


def test_webhook_reports(spark, base):
    hooks = brute.distinct_by(brute.rows(base, "speech_hooks"), "hook_id")
    speech = sorted((h for h in hooks if h["path"] == "/speech-result" and h["body"]), key=lambda h: (h["received_at"], h["hook_id"]))
    want = {}
    for i, h in enumerate(speech):
        for g in speech[:i]:
            if g["body"] == h["body"] and h["received_at"] - g["received_at"] <= dt.timedelta(seconds=60):
                want[h["hook_id"]] = (g["hook_id"], (h["received_at"] - g["received_at"]).total_seconds())
                break
    got = {r["hook_id"]: (r["first_hook_id"], r["delay_seconds"]) for r in ingest_jobs.webhook_retry_deliveries(spark, base).collect()}
    assert got == want
    utt = [u for u in brute.utterances(base) if u["error"] is None]
    first = {}
    for u in utt:
        first[u["caller"]] = min(first.get(u["caller"], u["ts"]), u["ts"])
    by_day = defaultdict(set)
    for u in utt:
        by_day[day(u["ts"])].add(u["caller"])
    got = {r["day"]: (r["callers"], r["new_callers"], r["returning"]) for r in ingest_jobs.new_callers_daily(spark, base).collect()}
    want = {}
    for d, cs in by_day.items():
        new = sum(1 for c in cs if day(first[c]) == d)
        want[d] = (len(cs), new, len(cs) - new)
    assert got == want
    calls = defaultdict(list)
    for h in hooks:
        if h["path"] not in ("/voice", "/speech-result"):
            continue
        pairs = brute.parse_pairs(h["body"] or "", skip_bad=False)
        if pairs is None:
            continue
        sid = brute.first(pairs, "CallSid", None)
        if sid:
            calls[sid].append((h["received_at"], h["hook_id"], h["path"], brute.first(pairs, "From")))
    want = {}
    for sid, rs in calls.items():
        if any(p == "/voice" for *_, p, _ in rs) and not any(p == "/speech-result" for *_, p, _ in rs):
            f = min(r for r in rs if r[2] == "/voice")
            want[sid] = (f[3], f[0].replace(tzinfo=None))
    got = {r["call_sid"]: (r["caller"], r["started_at"]) for r in ingest_jobs.silent_calls(spark, base).collect()}
    assert got == want


def test_reply_reports(spark, base):
    replies = brute.rows(base, "agent_replies")
    renders = brute.rows(base, "tts_renders")
    answers = {r["reply_id"]: brute.answer_of(r["body"]) for r in replies}
    health = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in replies:
        h = health[day(r["requested_at"])]
        h[0] += 1
        h[1] += r["error"] is not None
        h[2] += r["error"] is None and r["http_status"] != 200
        h[3] += r["error"] is None and answers[r["reply_id"]] == ""
        h[4] += r["body"] is not None and brute.scan_body(r["body"])[2] > 0
    got = {r["day"]: [r["replies"], r["transport_errors"], r["error_pages"], r["empty_answers"], r["truncated"]] for r in reply_jobs.agent_reply_health_daily(spark, base).collect()}
    assert got == dict(health)
    words = defaultdict(list)
    for r in replies:
        a = answers[r["reply_id"]]
        if a:
            words[day(r["requested_at"])].append(len(a.split()))
    got = {r["day"]: (r["answers"], round(r["avg_words"], 9), r["max_words"]) for r in reply_jobs.answer_length_daily(spark, base).collect()}
    assert got == {d: (len(w), round(sum(w) / len(w), 9), max(w)) for d, w in words.items()}
    ok = lambda t: t["status"] == 200 and t["audio"] is not None and len(t["audio"]) > 0
    chars = defaultdict(lambda: [0, 0, 0])
    for t in renders:
        c = chars[day(t["requested_at"])]
        c[0] += 1
        c[1] += ok(t)
        c[2] += len(answers.get(t["reply_id"], ""))
    got = {r["day"]: [r["renders"], r["ok_renders"], r["characters"]] for r in reply_jobs.tts_characters_daily(spark, base).collect()}
    assert got == dict(chars)
    latest = {}
    for r in replies:
        a = answers[r["reply_id"]]
        if not a:
            continue
        k = brute.key_of(brute.strip(r["question"]))
        if k not in latest or (r["requested_at"], r["reply_id"]) > (latest[k]["requested_at"], latest[k]["reply_id"]):
            latest[k] = r
    got = {r["cache_key"]: (r["reply_id"], r["answer"]) for r in reply_jobs.answer_catalog(spark, base).collect()}
    assert got == {k: (r["reply_id"], answers[r["reply_id"]]) for k, r in latest.items()}
    per = defaultdict(list)
    for t in renders:
        per[t["reply_id"]].append(t)
    want = {}
    for rid, a in answers.items():
        ts = per.get(rid, [])
        if a and ts and not any(ok(t) for t in ts):
            last = max(ts, key=lambda t: (t["requested_at"], t["render_id"]))
            want[rid] = (a, len(ts), last["status"], last["error"])
    got = {r["reply_id"]: (r["answer"], r["attempts"], r["last_status"], r["last_error"]) for r in reply_jobs.tts_retry_queue(spark, base).collect()}
    assert got == want


def test_log_reports(spark, base):
    events = [(r["instance"],) + brute.parse_log(r["value"]) for r in brute.rows(base, "service_log")]
    got = {(r["hour"], r["instance"], r["kind"]): r["lines"] for r in log_jobs.log_kind_counts_hourly(spark, base).collect()}
    want = Counter((ts.replace(minute=0, second=0, tzinfo=None), inst, kind) for inst, ts, kind, _, _ in events if ts)
    assert got == dict(want)
    hm = defaultdict(lambda: [0, 0])
    for inst, ts, kind, _, _ in events:
        if ts and kind in ("hit", "miss"):
            hm[ts.date()][kind == "miss"] += 1
    got = {r["day"]: (r["hits"], r["misses"], r["hit_ratio"]) for r in log_jobs.log_hit_ratio_daily(spark, base).collect()}
    assert got == {d: (h, m, h / (h + m)) for d, (h, m) in hm.items()}
    logged = Counter(ts.date() for _, ts, kind, _, _ in events if ts and kind == "utterance")
    captured = Counter(day(u["ts"]) for u in brute.utterances(base) if u["error"] is None)
    got = {r["day"]: (r["logged"], r["captured"], r["difference"]) for r in log_jobs.log_capture_reconciliation(spark, base).collect()}
    assert got == {d: (n, captured.get(d, 0), n - captured.get(d, 0)) for d, n in logged.items()}


def test_approx_reports(spark, base):
    utt = [u for u in brute.utterances(base) if u["error"] is None]
    exact = defaultdict(set)
    for u in utt:
        exact[day(u["ts"])].add(u["caller"])
    got = {r["day"]: r["callers_est"] for r in approx_jobs.approx_distinct_callers_daily(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - len(c)) <= 0.05 * len(c) for d, c in exact.items())
    durations = sorted(
        r["duration_seconds"] for r in call_jobs.call_summaries(spark, base).collect()
    )
    n = len(durations)
    got = approx_jobs.approx_call_duration_quantiles(spark, base).collect()[0]
    for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        ranks = [i + 1 for i, v in enumerate(durations) if v == got[name]]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def brute_links(base, wait=dt.timedelta(seconds=300)):
    reqs = {r["request_id"]: r for r in brute.requests(base)}
    fetches = brute.distinct_by(brute.rows(base, "audio_fetches"), "fetch_id")
    by = defaultdict(list)
    for f in fetches:
        q = reqs[f["fetch_id"]]
        if q["error"] is None:
            by[(f["host"].lower(), q["question"])].append((f["fetched_at"], f["fetch_id"]))
    links = {}
    for t in brute.turns(base):
        if t["action"] != "answer" or not t["text"]:
            continue
        host = (t["host"] or "").lower() if t["host"] is not None else None
        cands = [c for c in by.get((host, t["text"]), []) if t["ts"] <= c[0] <= t["ts"] + wait]
        links[t["request_id"]] = min(cands)[1] if cands else None
    return links


def test_call_outcomes(spark, base):
    links = brute_links(base)
    ans = brute.answer_questions(base)
    s = brute.sessionize(base, GAP)
    want = {(row[0], row[1]): [0, 0, 0, 0, 0] for row in s.values()}
    failed = {"missing_question", "ai_error", "empty_answer", "tts_error"}
    for rid, fid in links.items():
        caller, call = s[rid][0], s[rid][1]
        w = want[(caller, call)]
        w[0] += 1
        if fid is None:
            w[4] += 1
            continue
        o = ans[fid]["outcome"]
        w[1] += o == "hit"
        w[2] += o == "generated"
        w[3] += o in failed
    got = {(r["caller"], r["call_no"]): [r["questions"], r["hits"], r["generated"], r["failed"], r["unfetched"]] for r in answer_jobs.call_outcomes(spark, base).collect()}
    assert got == want


def test_more_approx_reports(spark, base):
    keys = defaultdict(set)
    for r in brute.requests(base):
        if r["cache_key"]:
            keys[day(r["ts"])].add(r["cache_key"])
    got = {r["day"]: r["keys_est"] for r in approx_jobs.approx_distinct_questions_daily(spark, base).collect()}
    assert set(got) == set(keys)
    assert all(abs(got[d] - len(k)) <= 0.05 * len(k) for d, k in keys.items())

    fetched = {f["fetch_id"]: f["fetched_at"] for f in brute.rows(base, "audio_fetches")}
    reply_fetch = {r["reply_id"]: r["fetch_id"] for r in brute.rows(base, "agent_replies")}
    lat = defaultdict(list)
    for t in brute.rows(base, "tts_renders"):
        if t["status"] == 200 and t["audio"] and t["reply_id"] in reply_fetch and reply_fetch[t["reply_id"]] in fetched:
            lat[day(t["requested_at"])].append((t["requested_at"] - fetched[reply_fetch[t["reply_id"]]]).total_seconds())
    got = {r["day"]: r for r in approx_jobs.approx_generation_latency_quantiles(spark, base).collect()}
    assert set(got) == set(lat)
    for d, values in lat.items():
        values.sort()
        n = len(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[d][name]) < 1e-6]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (d, name)
