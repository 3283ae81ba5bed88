"""Ingest jobs: decode captured webhooks, fetches and log lines into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.operators import routing
from turnwise.plans.common import Inputs, keep, utc_day
from turnwise.session import path_exists, run_dir
from turnwise.sources import ingest


# DuckDB statement of what host_traffic_daily returns, over the raw tables as views.
HOST_TRAFFIC_DAILY_SQL = """
WITH h AS (SELECT DISTINCT ON (hook_id) hook_id, received_at, host, path FROM speech_hooks)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, lower(host) AS host,
       count(*) FILTER (WHERE path = '/voice') AS calls_started,
       count(*) FILTER (WHERE path = '/speech-result') AS turns,
       count(*) FILTER (WHERE path NOT IN ('/voice', '/speech-result')) AS other
FROM h
GROUP BY ALL
"""


def ingest_speech_webhooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode speech-result webhooks into utterances; malformed forms go to quarantine.

    Writes ``utterances`` and ``quarantine`` and returns both, with ``error``
    telling them apart.
    """
    utt = Inputs(spark, base_dir).utterances()
    # One pass writes both tables: folders table=utterances and table=quarantine.
    folder = run_dir(spark, "ingest_speech_webhooks")
    tagged = utt.withColumn("table", F.when(F.col("error").isNull(), F.lit("utterances")).otherwise(F.lit("quarantine")))
    tagged.write.partitionBy("table").parquet(folder)
    schema = utt.schema
    parts = [
        spark.read.schema(schema).parquet(f"{folder}/table={t}")
        if path_exists(spark, f"{folder}/table={t}")
        else spark.createDataFrame([], schema)
        for t in ("utterances", "quarantine")
    ]
    return parts[0].unionByName(parts[1])


def ingest_audio_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse audio fetch URLs into question requests with their store key; writes ``requests``."""
    return keep(spark, "ingest_audio_fetches", {"requests": Inputs(spark, base_dir).requests()})["requests"]


def ingest_service_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse raw log lines into typed events; writes ``log_events``."""
    return keep(spark, "ingest_service_log", {"log_events": Inputs(spark, base_dir).log_events()})["log_events"]


def speech_turn_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each speech webhook's reply: bad_request, hangup, or play with the audio URL; writes ``replies``."""
    inp = Inputs(spark, base_dir)
    replies = routing.reply_decisions(inp.utterances(), inp.phrases())
    return keep(spark, "speech_turn_replies", {"replies": replies})["replies"]


def route_turns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed speech turns labelled 'hangup' or 'answer'."""
    return Inputs(spark, base_dir).turns().select("request_id", "ts", "caller", "action")


def hangup_phrase_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many turns contain each hang-up phrase (0 for phrases that never match)."""
    inp = Inputs(spark, base_dir)
    phrases = inp.phrases()
    hits = (
        inp.turns()
        .select(F.explode(routing.matched_phrases(F.col("text"), phrases)).alias("phrase"))
        .groupBy("phrase")
        .agg(F.count(F.lit(1)).alias("turns"))
    )
    table = inp.raw("hangup_phrases").where(F.col("phrase").isNotNull()).select("phrase").distinct()
    return table.join(hits, "phrase", "left").select("phrase", F.coalesce("turns", F.lit(0)).cast("long").alias("turns"))


def webhook_retry_deliveries(spark: SparkSession, base_dir: str, window_seconds: int = 60) -> DataFrame:
    """Speech webhooks delivered again under a new id within ``window_seconds``.

    Rows are bucketed by (body, time bucket of the window's width); each bucket
    also receives a copy of the previous bucket's rows, so every look-back window
    lies inside one group, and no body's whole history lands in one task.
    """
    from pyspark.sql import Window

    hooks = (
        Inputs(spark, base_dir)
        .raw("speech_hooks")
        .where((F.col("path") == ingest.SPEECH_PATH) & F.col("body").isNotNull() & (F.col("body") != ""))
        .select("hook_id", "received_at", "body")
        .dropDuplicates(["hook_id"])
    )
    width = window_seconds * 1_000_000
    t = F.unix_micros("received_at")
    shifted = hooks.withColumn("_t", t).withColumn("_b0", F.floor(F.col("_t") / F.lit(width)).cast("long")).withColumn(
        "_shift", F.explode(F.array(F.lit(0), F.lit(1)))
    ).withColumn("_b", F.col("_b0") + F.col("_shift"))
    w = Window.partitionBy("body", "_b").orderBy("_t").rangeBetween(-width, 0)
    first = F.min(F.struct("_t", "hook_id")).over(w)
    scored = shifted.withColumn("_first", first).where(F.col("_shift") == 0)
    retries = scored.where(F.col("_first.hook_id") != F.col("hook_id"))
    return retries.select(
        "hook_id",
        F.col("_first.hook_id").alias("first_hook_id"),
        ((F.col("_t") - F.col("_first._t")) / F.lit(1_000_000.0)).alias("delay_seconds"),
    )


def host_traffic_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily webhooks per lower-cased host: calls started, turns and stray requests."""
    hooks = Inputs(spark, base_dir).raw("speech_hooks").select("hook_id", "received_at", "host", "path").dropDuplicates(["hook_id"])
    return hooks.groupBy(utc_day("received_at").alias("day"), F.lower("host").alias("host")).agg(
        F.count(F.when(F.col("path") == ingest.VOICE_PATH, 1)).alias("calls_started"),
        F.count(F.when(F.col("path") == ingest.SPEECH_PATH, 1)).alias("turns"),
        F.count(F.when(~F.col("path").isin(ingest.VOICE_PATH, ingest.SPEECH_PATH), 1)).alias("other"),
    )


def new_callers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: distinct callers, those calling for the first time, and returning ones."""
    utt = Inputs(spark, base_dir).utterances().where(F.col("error").isNull())
    per_day = utt.groupBy("caller", utc_day("ts").alias("day")).agg(F.lit(1).alias("_x"))
    first = utt.groupBy("caller").agg(utc_day(F.min("ts")).alias("first_day"))
    joined = per_day.join(first, "caller")
    out = joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("callers"),
        F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_callers"),
    )
    return out.select("day", "callers", "new_callers", (F.col("callers") - F.col("new_callers")).alias("returning"))


def silent_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls answered ('/voice') in which the caller never produced a speech result."""
    hooks = Inputs(spark, base_dir).raw("speech_hooks").where(
        F.col("path").isin(ingest.VOICE_PATH, ingest.SPEECH_PATH)
    ).dropDuplicates(["hook_id"])
    decoded = ingest.decode_webhooks(hooks).where(
        F.col("error").isNull() & F.col("call_sid").isNotNull() & (F.col("call_sid") != "")
    )
    per_call = decoded.groupBy(F.col("call_sid")).agg(
        F.max((F.col("path") == ingest.SPEECH_PATH).cast("int")).alias("_spoke"),
        F.min(F.when(F.col("path") == ingest.VOICE_PATH, F.struct("received_at", "hook_id", "caller"))).alias("_first"),
    )
    return per_call.where((F.col("_spoke") == 0) & F.col("_first").isNotNull()).select(
        "call_sid", F.col("_first.caller").alias("caller"), F.col("_first.received_at").alias("started_at")
    )
