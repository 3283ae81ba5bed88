"""Daily runs on one lasting store against one run over all days."""

import datetime as dt
from collections import Counter

import brute

from turnwise.plans import answer_jobs
from turnwise.plans.common import Inputs


def expected(base):
    """The report by day, from answering all requests in one go."""
    outcomes = brute.answer_questions(base)
    stored = {(w["cache_key"], w["written_at"], w["source_request_id"]) for w in brute.rows(base, "response_store")}
    days = {}
    for o in outcomes.values():
        counts = days.setdefault(o["ts"].date(), Counter())
        counts["requests"] += 1
        counts["hits"] += o["outcome"] == "hit"
        counts["generated"] += o["outcome"] == "generated"
        counts["failed"] += o["outcome"] not in ("hit", "generated")
        counts["writes"] += o["outcome"] == "generated" and o["source_request_id"] is not None
        fill = outcomes.get(o["source_request_id"]) if o["outcome"] == "hit" else None
        made = fill and fill["outcome"] == "generated" and fill["cache_key"] == o["cache_key"]
        if made and (o["cache_key"], fill["ts"], o["source_request_id"]) not in stored:
            later = [w for k, w, s in stored if k == o["cache_key"] and s == o["source_request_id"] and fill["ts"] < w <= o["ts"]]
            counts["carried_hits"] += fill["ts"].date() < o["ts"].date() and not later
    return days


def by_day(rows):
    return {r["run_date"]: Counter({k: v for k, v in r.asDict().items() if k != "run_date"}) for r in rows.collect()}


def test_daily_runs_equal_one_run(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    want, store = expected(base), str(tmp_path / "series")
    assert by_day(answer_jobs.backfill_answers_daily(spark, base, store)) == want
    assert sum(c["carried_hits"] for c in want.values()) > 0
    table = answer_jobs.store_batches(Inputs(spark, base), f"{store}/writes")
    before = sorted(map(str, table.read().collect())), table.finished()
    assert len(before[0]) == sum(c["writes"] for c in want.values())
    # Nothing is left to do; then one day is repeated.
    assert by_day(answer_jobs.backfill_answers_daily(spark, base, store)) == want and table.finished() == before[1]
    assert by_day(answer_jobs.backfill_answers_daily(spark, base, store, again=(dt.date(2024, 3, 5),))) == want
    assert sorted(map(str, table.read().collect())) == before[0]
    assert {day for day, name in table.finished().items() if before[1][day] != name} == {20240305}


def test_only_live_writes_are_carried_on(spark):
    """Made-up writes: replaced, expired and empty ones are not needed later."""
    from pyspark.sql import functions as F

    from turnwise.operators import answering

    at = lambda h: dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)
    rows = [("a", at(0), at(48), 1, 5), ("a", at(2), at(26), 2, 6), ("b", at(0), at(24), 3, 5), ("c", at(0), at(48), 4, 5), ("c", at(1), at(48), None, 0), ("d", at(3), at(48), None, 7), ("d", at(3), at(27), 9, 8)]
    writes = spark.createDataFrame(rows, answer_jobs.STORE_SIZES)
    live = answering.live_writes(writes, F.lit(at(24)))
    assert sorted((r["cache_key"], r["source_request_id"], r["size"]) for r in live.collect()) == [("a", 2, 6), ("d", 9, 8)]
