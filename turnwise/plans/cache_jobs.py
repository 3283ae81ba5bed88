"""Cache jobs: store lookups, time-to-live deduplication and question popularity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from turnwise.operators import dedup, responses
from turnwise.plans.common import Inputs

LIVE_AS_OF = dt.datetime(2024, 3, 20, tzinfo=dt.timezone.utc)
PREWARM_AS_OF = dt.datetime(2024, 3, 31, tzinfo=dt.timezone.utc)
PREWARM_MIN_REQUESTS = 5
WHAT_IF_TTLS = [1, 6, 24, 72]


def _ts_lit(t: dt.datetime) -> F.Column:
    return F.lit(t).cast("timestamp")


def lookup_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each keyed request with whether a live, non-empty stored response could serve it."""
    inp = Inputs(spark, base_dir)
    looked = responses.lookup(inp.keyed_requests().select("request_id", "ts", "cache_key"), inp.raw("response_store"))
    return looked.select(
        "request_id",
        "ts",
        "cache_key",
        "hit",
        F.col("hit_source_request_id").alias("source_request_id"),
        F.col("hit_audio_length").alias("audio_length"),
    )


def cache_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed requests a live, non-empty stored response could serve."""
    return lookup_responses(spark, base_dir).where("hit").select("request_id", "ts", "cache_key")


def cache_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed requests no live, non-empty stored response could serve, with their question."""
    inp = Inputs(spark, base_dir)
    looked = responses.lookup(
        inp.keyed_requests().select("request_id", "ts", "cache_key", "question"), inp.raw("response_store")
    )
    return looked.where(~F.col("hit")).select("request_id", "ts", "cache_key", "question")


def live_responses_as_of(spark: SparkSession, base_dir: str, as_of: dt.datetime = LIVE_AS_OF) -> DataFrame:
    """Store entries live at ``as_of``: each key's latest write then, if unexpired."""
    live = responses.live_as_of(Inputs(spark, base_dir).raw("response_store"), _ts_lit(as_of))
    return live.select("cache_key", "written_at", "expires_at", "source_request_id", "audio_length")


def ttl_dedup_requests(spark: SparkSession, base_dir: str, ttl_hours: int = 24) -> DataFrame:
    """Mark which keyed requests fill the store and which reuse a live fill (empty store)."""
    return dedup.dedup_within_ttl(Inputs(spark, base_dir).keyed_requests(), ttl_hours)


def ttl_what_if(spark: SparkSession, base_dir: str, ttls: list[int] = WHAT_IF_TTLS) -> DataFrame:
    """Fills and hits that each time-to-live would give, from one scan."""
    return dedup.ttl_fill_counts(Inputs(spark, base_dir).keyed_requests(), ttls)


def key_popularity(requests: DataFrame) -> DataFrame:
    """Per key: requests, distinct spellings and the first request's question."""
    return requests.groupBy("cache_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("question").alias("spellings"),
        F.min(F.struct("ts", "request_id", "question")).alias("_first"),
    )


def hot_questions_top20(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` most requested keys with how many spellings lead to each."""
    pop = key_popularity(Inputs(spark, base_dir).keyed_requests())
    ranked = pop.orderBy(F.col("requests").desc(), F.col("cache_key").asc()).limit(top)
    w = Window.orderBy(F.col("requests").desc(), F.col("cache_key").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "cache_key", "requests", "spellings"
    )


def question_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: distinct spellings, the first one seen, and the number of requests."""
    pop = key_popularity(Inputs(spark, base_dir).keyed_requests())
    return pop.select("cache_key", "spellings", F.col("_first.question").alias("first_question"), "requests")


def prewarm_candidates(
    spark: SparkSession, base_dir: str, as_of: dt.datetime = PREWARM_AS_OF, min_requests: int = PREWARM_MIN_REQUESTS
) -> DataFrame:
    """Keys requested at least ``min_requests`` times in the week before ``as_of`` with no live entry."""
    from turnwise.sources import ingest

    inp = Inputs(spark, base_dir)
    t = _ts_lit(as_of)
    # Copies share fetched_at, so the week can be cut before deduplication and
    # the range reaches the Parquet scan.
    week = (F.col("fetched_at") >= t - F.expr("INTERVAL 7 DAYS")) & (F.col("fetched_at") < t)
    recent = ingest.ingest_audio_requests(inp.raw("audio_fetches").where(week)).where(F.col("cache_key").isNotNull())
    popular = recent.groupBy("cache_key").agg(F.count(F.lit(1)).alias("requests_7d")).where(
        F.col("requests_7d") >= min_requests
    )
    live = responses.live_as_of(inp.raw("response_store"), t).where(F.col("audio_length") > 0).select("cache_key")
    return popular.join(live, "cache_key", "left_anti")


def response_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored write: how many requests it served, and the first and last of them."""
    looked = lookup_responses_full(spark, base_dir).where("hit")
    return looked.groupBy("cache_key", F.col("hit_written_at").alias("written_at"), F.col("hit_source_request_id").alias("source_request_id")).agg(
        F.count(F.lit(1)).alias("hits"), F.min("ts").alias("first_hit"), F.max("ts").alias("last_hit")
    )


def lookup_responses_full(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return responses.lookup(inp.keyed_requests().select("request_id", "ts", "cache_key"), inp.raw("response_store"))
