"""Approximate reports: sketches instead of exact distinct counts and sorts.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` are partial
aggregates: each task keeps a fixed-size sketch, so memory does not grow with the
data and hot groups are merged from per-task sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.plans.call_jobs import call_summaries
from turnwise.plans.common import Inputs, utc_day

# Relative standard deviation of the distinct-count sketches; 1% keeps every
# daily estimate well within 5% of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketches: rank error at most 1/accuracy of n.
PERCENTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]
HEAVY_SHARE = 0.01


def approx_distinct_callers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct callers per day."""
    u = Inputs(spark, base_dir).utterances().where(F.col("error").isNull())
    return u.groupBy(utc_day("ts").alias("day")).agg(
        F.approx_count_distinct("caller", DISTINCT_RSD).alias("callers_est")
    )


def approx_distinct_questions_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct store keys requested per day."""
    r = Inputs(spark, base_dir).keyed_requests()
    return r.groupBy(utc_day("ts").alias("day")).agg(F.approx_count_distinct("cache_key", DISTINCT_RSD).alias("keys_est"))


def approx_hot_questions(spark: SparkSession, base_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Keys that take at least ``share`` of all keyed requests, with their counts.

    Per-key counts are partial aggregates (one row per key and task before the
    shuffle); the total is a scalar subquery, so no row is broadcast or crossed.
    """
    r = Inputs(spark, base_dir).keyed_requests().select("cache_key")
    total = r.select(F.count(F.lit(1)).alias("n")).scalar()
    counts = r.groupBy("cache_key").agg(F.count(F.lit(1)).alias("est_requests"))
    return counts.where(F.col("est_requests") >= F.lit(share) * total)


def approx_call_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of call duration in seconds."""
    s = call_summaries(spark, base_dir)
    q = F.percentile_approx("duration_seconds", QUANTILES, PERCENTILE_ACCURACY)
    return s.agg(q.alias("q")).select(*[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_generation_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily approximate percentiles of seconds from audio fetch to successful render."""
    inp = Inputs(spark, base_dir)
    renders = inp.raw("tts_renders").where((F.col("status") == 200) & (F.octet_length("audio") > 0)).select(
        "reply_id", "requested_at"
    )
    replies = inp.raw("agent_replies").select("reply_id", "fetch_id")
    fetches = inp.raw("audio_fetches").select("fetch_id", "fetched_at").dropDuplicates(["fetch_id"])
    lat = renders.join(replies, "reply_id").join(fetches, "fetch_id").select(
        "requested_at",
        ((F.unix_micros("requested_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000.0)).alias("latency"),
    )
    q = F.percentile_approx("latency", QUANTILES, PERCENTILE_ACCURACY)
    return lat.groupBy(utc_day("requested_at").alias("day")).agg(q.alias("q")).select(
        "day", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def turn_to_audio_latency(spark: SparkSession, base_dir: str, max_wait_seconds: int = 300) -> DataFrame:
    """Daily latency from a played speech turn to the fetch of its answer audio.

    Turns are linked to fetches by ``operators.linking.link_turns_to_fetches``.
    Columns: day, turns, matched, p50, p90, p99 (seconds; NULL if nothing matched).
    """
    from turnwise.operators import linking

    inp = Inputs(spark, base_dir)
    links = linking.link_turns_to_fetches(inp.turns(), inp.requests(), inp.raw("audio_fetches"), max_wait_seconds)
    per_turn = links.select(F.to_date("turn_ts").alias("day"), "latency_seconds")
    q = F.percentile_approx("latency_seconds", QUANTILES, PERCENTILE_ACCURACY)
    return per_turn.groupBy("day").agg(
        F.count(F.lit(1)).alias("turns"), F.count("latency_seconds").alias("matched"), q.alias("q")
    ).select("day", "turns", "matched", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
