"""Properties: round trips and independence from partitioning and row order."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from turnwise.operators import answers, dedup, routing
from turnwise.sources import ingest

# Text drawn from all planes, plus the white space and case-mapping characters
# the rules single out.
TEXT = st.text(
    alphabet=st.one_of(
        st.characters(blacklist_categories=["Cs"]),
        st.sampled_from(list(brute.WS + "İΣ+%&=#?;~*")),
    ),
    max_size=40,
)


@settings(max_examples=8, deadline=None)
@given(texts=st.lists(TEXT, min_size=1, max_size=60))
def test_audio_url_round_trip(spark, texts):
    """The question decoded from a built audio URL is the turn's trimmed text."""
    rows = [(i, "h.example", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "request_id long, host string, text string")
    urls = df.select("request_id", "text", routing.audio_url(F.col("host"), F.col("text")).alias("url"))
    fetches = urls.select(
        F.col("request_id").alias("fetch_id"), F.lit(dt.datetime(2024, 3, 1)).cast("timestamp").alias("fetched_at"), "url"
    )
    got = {r["request_id"]: r["question"] for r in ingest.ingest_audio_requests(fetches).collect()}
    assert got == {i: brute.strip(t) for i, t in enumerate(texts)}


def test_assembly_ignores_partitioning(spark, data_root):
    base = f"{data_root}/odd"
    replies = brute.rows(base, "agent_replies")
    df = spark.read.parquet(f"{base}/agent_replies.parquet")
    one = {r["reply_id"]: r["answer"] for r in answers.assemble_answers(df.coalesce(1), ["reply_id"]).collect()}
    many = {r["reply_id"]: r["answer"] for r in answers.assemble_answers(df.repartition(13, F.rand(7)), ["reply_id"]).collect()}
    assert one == many == {r["reply_id"]: brute.answer_of(r["body"]) for r in replies}


def test_ttl_dedup_ignores_order_and_partitioning(spark, data_root):
    from turnwise.plans.common import Inputs

    reqs = Inputs(spark, f"{data_root}/odd").keyed_requests()
    a = {r["request_id"]: (r["status"], r["source_request_id"]) for r in dedup.dedup_within_ttl(reqs, 24).collect()}
    shuffled = reqs.repartition(11, F.rand(3)).orderBy(F.rand(5))
    b = {r["request_id"]: (r["status"], r["source_request_id"]) for r in dedup.dedup_within_ttl(shuffled, 24).collect()}
    assert a == b
    # Fills of a key are at least 24 hours apart, and a key's first request fills.
    info = {r["request_id"]: r for r in brute.requests(f"{data_root}/odd") if r["cache_key"]}
    by_key = {}
    for rid, (status, _) in a.items():
        by_key.setdefault(info[rid]["cache_key"], []).append((info[rid]["ts"], rid, status))
    for rows in by_key.values():
        rows.sort()
        assert rows[0][2] == "fill"
        fills = [t for t, _, s in rows if s == "fill"]
        assert all(b - a >= dt.timedelta(hours=24) for a, b in zip(fills, fills[1:]))
