"""Call sessionization and the call reports built on it."""

import datetime as dt

import brute
from turnwise.plans import call_jobs


def test_sessionize_calls(spark, base):
    got = {r["request_id"]: (r["caller"], r["call_no"], r["turn"], r["action"]) for r in call_jobs.sessionize_calls(spark, base).collect()}
    want = {k: v[:4] for k, v in brute.sessionize(base, dt.timedelta(seconds=300)).items()}
    assert got == want


def test_sessionize_small_buckets_match(spark, base):
    """Cutting timelines into small buckets must not change the result."""
    from turnwise.operators import calls
    from turnwise.plans.common import Inputs

    turns = Inputs(spark, base).turns().select("request_id", "ts", "caller", "action")
    a = {r["request_id"]: (r["call_no"], r["turn"]) for r in calls.sessionize_calls(turns, 300, bucket_seconds=60).collect()}
    b = {r["request_id"]: (r["call_no"], r["turn"]) for r in calls.sessionize_calls(turns, 300, bucket_seconds=10**7).collect()}
    assert a == b


def test_call_summaries(spark, base):
    s = brute.sessionize(base, dt.timedelta(seconds=300))
    calls = {}
    for rid, (caller, call, turn, action, ts, text) in s.items():
        c = calls.setdefault((caller, call), [])
        c.append((ts, rid, action, text))
    got = {(r["caller"], r["call_no"]): (r["turns"], r["questions"], r["ended_by"], r["duration_seconds"]) for r in call_jobs.call_summaries(spark, base).collect()}
    want = {}
    for k, ts in calls.items():
        ts.sort()
        q = sum(1 for _, _, a, t in ts if a == "answer" and brute.strip(t or "") != "")
        want[k] = (len(ts), q, "hangup" if ts[-1][2] == "hangup" else "silence", (ts[-1][0] - ts[0][0]).total_seconds())
    assert got == want


def test_sessionize_small_rows(spark):
    """Hand-built turns: a hang-up, a silence, bucket edges and an empty caller."""
    from turnwise.operators import calls

    t = lambda s: dt.datetime(2024, 3, 1) + dt.timedelta(seconds=s)
    rows = [
        (1, t(0), "a", "answer"), (2, t(10), "a", "hangup"), (3, t(20), "a", "answer"), (4, t(80), "a", "answer"),
        (5, t(100), "a", "answer"), (6, t(100), "a", "answer"),  # same time: id order
        (7, t(119), "a", "answer"),  # 19 s later across a bucket edge at 110 s
        (8, t(5), "", "answer"), (9, t(300), "", "answer"),
    ]
    df = spark.createDataFrame(rows, "request_id long, ts timestamp, caller string, action string")
    for bucket in (1, 7, 10, 3600):
        got = {r["request_id"]: (r["call_no"], r["turn"]) for r in calls.sessionize_calls(df, 60, bucket).collect()}
        assert got == {1: (1, 1), 2: (1, 2), 3: (2, 1), 4: (3, 1), 5: (3, 2), 6: (3, 3), 7: (3, 4), 8: (1, 1), 9: (2, 1)}, bucket
