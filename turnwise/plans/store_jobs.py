"""Store jobs: compaction, daily liveness and validation of the response store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.functions import text
from turnwise.operators import responses
from turnwise.operators.answers import assemble_answers
from turnwise.plans.common import Inputs, keep


# DuckDB statements of what some jobs return, over the raw tables as views.
REPLAYED_STORE_WRITES_SQL = """
SELECT cache_key, timezone('UTC', written_at) AS written_at, source_request_id, batch_id, count(*) AS copies
FROM response_store
GROUP BY cache_key, audio, written_at, expires_at, source_request_id, batch_id
HAVING count(*) >= 2
"""

STORE_KEY_ANOMALIES_SQL = """
WITH k AS (
  SELECT cache_key,
         'airesp:' || lower(trim(CASE WHEN starts_with(cache_key, 'airesp:') THEN cache_key[8:] ELSE cache_key END,
           chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) ||
           chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) ||
           chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS canonical_key
  FROM response_store
)
SELECT cache_key, any_value(canonical_key) AS canonical_key, count(*) AS writes
FROM k WHERE cache_key <> canonical_key
GROUP BY cache_key
"""

LIVE_FIRST_DAY = dt.date(2024, 2, 27)
LIVE_LAST_DAY = dt.date(2024, 3, 31)


def compact_response_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per key (latest write, expired or empty included); writes ``current``."""
    view = responses.current_view(Inputs(spark, base_dir).raw("response_store"))
    return keep(spark, "compact_response_store", {"current": view})["current"]


def store_live_entries_daily(
    spark: SparkSession, base_dir: str, first_day: dt.date = LIVE_FIRST_DAY, last_day: dt.date = LIVE_LAST_DAY
) -> DataFrame:
    """Live keys at the end of each day, split into serving and empty entries.

    Each write is a key's entry from its time until the key's next write; it is
    counted at every day end inside that span before it expires. Spans come from
    a bucketed scan, so no key's history sits in one task.
    """
    spans = responses.write_spans(Inputs(spark, base_dir).raw("response_store"))
    end = F.least(F.coalesce(F.col("until"), F.col("expires_at")), F.col("expires_at"))
    # Candidate days D around the span; T = the midnight that ends D.
    # Clipped to the calendar asked for, so a far-off expiry adds no rows.
    lo_day = F.greatest(F.date_sub(F.to_date("written_at"), 1), F.lit(first_day))
    hi_day = F.least(F.to_date(end), F.lit(last_day))
    days = spans.where((F.col("written_at") < end) & (lo_day <= hi_day)).select(
        F.explode(F.sequence(lo_day, hi_day)).alias("day"),
        "written_at",
        "audio_length",
        end.alias("_end"),
    )
    t = F.to_timestamp(F.date_add(F.col("day"), 1))
    live = days.where((F.col("written_at") <= t) & (t < F.col("_end")))
    counts = live.groupBy("day").agg(
        F.count(F.when(F.col("audio_length") > 0, 1)).alias("live_keys"),
        F.count(F.when(F.col("audio_length") == 0, 1)).alias("live_empty"),
    )
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    )
    return calendar.join(counts, "day", "left").select(
        "day", F.coalesce("live_keys", F.lit(0)).alias("live_keys"), F.coalesce("live_empty", F.lit(0)).alias("live_empty")
    )


def masked_store_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Empty writes that hide an older, still valid stored response."""
    return responses.masked_writes(Inputs(spark, base_dir).raw("response_store"))


def canonical_key(key) -> F.Column:
    k = F.col(key) if isinstance(key, str) else key
    rest = F.when(k.startswith(text.KEY_PREFIX), k.substr(len(text.KEY_PREFIX) + 1, 1 << 30)).otherwise(k)
    return text.key_of_raw(rest)


def store_key_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys not in canonical form, with their canonical key and write count; writes ``quarantine``."""
    store = Inputs(spark, base_dir).raw("response_store")
    bad_rows = store.where(F.col("cache_key") != canonical_key("cache_key"))
    kept = keep(spark, "store_key_anomalies", {"quarantine": bad_rows})["quarantine"]
    return kept.groupBy("cache_key").agg(F.count(F.lit(1)).alias("writes")).select(
        "cache_key", canonical_key("cache_key").alias("canonical_key"), "writes"
    )


def mended_key(key) -> F.Column:
    """The key that a request for the same question has, however an old writer spelt it."""
    plain = text.simple_lower(text.strip_ws(key))
    return text.key_of_raw(F.regexp_replace(plain, f"^{text.KEY_PREFIX}", ""))


def repair_response_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of store writes without its faults.

    Keys that no request can match are corrected, writes that a replayed batch repeated
    count once, and empty writes, which hide good answers, are taken out. Writes ``history``
    with the audio and ``quarantine`` with the empty writes as they were.

    Columns: cache_key, written_at, expires_at, source_request_id, batch_id, audio_length.
    """
    store = Inputs(spark, base_dir).raw("response_store")
    empty = F.coalesce(F.octet_length("audio") == 0, F.lit(False))
    mended = store.where(~empty).withColumn("cache_key", mended_key("cache_key"))
    tables = keep(spark, "repair_response_store", {"history": mended.distinct(), "quarantine": store.where(empty)})
    return tables["history"].select(
        "cache_key", "written_at", "expires_at", "source_request_id", "batch_id", F.octet_length("audio").cast("int").alias("audio_length")
    )


def replayed_store_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical store rows recorded more than once, with their size."""
    store = Inputs(spark, base_dir).raw("response_store")
    cols = ["cache_key", "audio", "written_at", "expires_at", "source_request_id", "batch_id"]
    return (
        store.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("cache_key", "written_at", "source_request_id", "batch_id", "copies")
    )


def store_write_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time from each cache miss to the store write that was made for it.

    A write belongs to a miss by its source request and key; of several, the first
    non-empty one after the miss counts. A miss whose answer failed or was empty has none.
    Columns: request_id, cache_key, missed_at, written_at, latency_seconds.
    """
    inp = Inputs(spark, base_dir)
    store = inp.raw("response_store")
    asked = responses.lookup(inp.keyed_requests().select("request_id", "ts", "cache_key"), store)
    misses = asked.where("not hit").select("request_id", "cache_key", F.col("ts").alias("missed_at"))
    made = store.where(F.octet_length("audio") > 0).select(F.col("source_request_id").alias("request_id"), F.col("cache_key").alias("key"), "written_at")
    own = (misses["request_id"] == made["request_id"]) & (misses["cache_key"] == made["key"]) & (made["written_at"] >= misses["missed_at"])
    filled = misses.join(made, own, "left").select(misses["request_id"], "cache_key", "missed_at", "written_at")
    first = filled.groupBy("request_id", "cache_key", "missed_at").agg(F.min("written_at").alias("written_at"))
    took = (F.unix_micros("written_at") - F.unix_micros("missed_at")) / F.lit(1e6)
    return first.withColumn("latency_seconds", took)


def rebuild_response_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of store writes, rebuilt from recorded agent and speech calls.

    Every render that gave audio for a usable answer was written to the store when it was
    made, for 24 hours. Writes ``history`` with the audio, partitioned by batch_id (the UTC
    day as yyyymmdd), and ``current`` with each key's latest write, expired or empty or not.

    Columns: render_id, cache_key, written_at, expires_at, source_request_id, audio_length,
    batch_id, latest.
    """
    inp = Inputs(spark, base_dir)
    replies = inp.raw("agent_replies").where(F.col("error").isNull() & ~text.is_blank("question"))
    answered = assemble_answers(replies, ["reply_id", "fetch_id", "question"]).where("answer != ''")
    spoken = inp.raw("tts_renders").where((F.col("status") == 200) & F.col("audio").isNotNull())
    written = F.col("requested_at")
    history = spoken.join(answered, "reply_id").select(
        "render_id",
        text.key_of_raw("question").alias("cache_key"),
        "audio",
        written.alias("written_at"),
        (written + F.expr(f"INTERVAL {responses.TTL_HOURS} HOURS")).alias("expires_at"),
        F.col("fetch_id").alias("source_request_id"),
        F.date_format(written, "yyyyMMdd").cast("bigint").alias("batch_id"),
    )
    history = keep(spark, "rebuild_response_store", {"history": history}, {"history": ["batch_id"]})["history"]
    columns = ["render_id", "expires_at", F.octet_length("audio").cast("int").alias("audio_length"), "batch_id"]
    last = history.groupBy("cache_key").agg(F.max(F.struct("written_at", "source_request_id", *columns)).alias("last"))
    current = keep(spark, "rebuild_response_store", {"current": last.select("cache_key", "last.*")})["current"]
    # Joined by render, not by key, so a key with very many writes stays spread out.
    latest = current.select("render_id", F.lit(True).alias("latest"))
    return history.join(latest, "render_id", "left").select(
        "render_id", "cache_key", "written_at", "expires_at", "source_request_id", columns[2], "batch_id", F.coalesce("latest", F.lit(False)).alias("latest")
    )
