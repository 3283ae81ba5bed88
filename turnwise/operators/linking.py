"""Links between speech turns and the audio fetches their replies caused."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnwise.operators import routing


def link_turns_to_fetches(
    turns: DataFrame, requests: DataFrame, fetches: DataFrame, max_wait_seconds: int = 300
) -> DataFrame:
    """Each played turn with the first fetch of its audio URL.

    A turn that was answered with an audio URL (action 'answer', non-blank
    text) is linked to the first fetch with the same question on the same host
    (case-insensitive) at or after the turn, within ``max_wait_seconds``.

    Rows are grouped by (host, question, time bucket of the wait's width); each
    bucket also holds the next bucket's fetches, and a reverse running ``last``
    finds the nearest later fetch, so no pairs are formed and a popular question
    is spread over its time buckets.

    ``turns``: request_id, ts, host, text, action. ``requests``: decoded fetches
    (request_id, question, error). ``fetches``: raw audio_fetches (for host).
    Returns turn_id, turn_ts, fetch_id (NULL if none), latency_seconds.
    """
    played = turns.where((F.col("action") == routing.ANSWER) & (F.col("text") != "")).select(
        F.lower("host").alias("_h"), F.col("text").alias("_q"), F.unix_micros("ts").alias("_t"),
        F.lit(1).alias("_turn"), F.col("request_id").alias("_id"),
    )
    width = max_wait_seconds * 1_000_000
    hosts = fetches.select(F.col("fetch_id").alias("request_id"), "host", "fetched_at").dropDuplicates(["request_id"])
    got = requests.where(F.col("error").isNull()).select("request_id", "question").join(hosts, "request_id").select(
        F.lower("host").alias("_h"), F.col("question").alias("_q"), F.unix_micros("fetched_at").alias("_t"),
        F.lit(0).alias("_turn"), F.col("request_id").alias("_id"),
    )
    played = played.withColumn("_b", F.floor(F.col("_t") / F.lit(width)).cast("long"))
    got = got.withColumn("_b0", F.floor(F.col("_t") / F.lit(width)).cast("long")).select(
        "_h", "_q", "_t", "_turn", "_id", F.explode(F.array(F.col("_b0"), F.col("_b0") - 1)).alias("_b")
    )
    rows = played.unionByName(got)
    w = Window.partitionBy("_h", "_q", "_b").orderBy(
        F.col("_t").desc(), F.col("_turn").asc(), F.col("_id").desc()
    ).rowsBetween(Window.unboundedPreceding, 0)
    nxt = F.last(F.when(F.col("_turn") == 0, F.struct(F.col("_t").alias("t"), F.col("_id").alias("id"))), ignorenulls=True).over(w)
    matched = rows.withColumn("_f", nxt).where(F.col("_turn") == 1)
    ok = F.coalesce((F.col("_f.t") - F.col("_t")) <= width, F.lit(False))
    return matched.select(
        F.col("_id").alias("turn_id"),
        F.timestamp_micros("_t").alias("turn_ts"),
        F.when(ok, F.col("_f.id")).alias("fetch_id"),
        F.when(ok, (F.col("_f.t") - F.col("_t")) / F.lit(1_000_000.0)).alias("latency_seconds"),
    )


def unfetched_turns(turns: DataFrame, fetches: DataFrame, max_wait_seconds: int = 300) -> DataFrame:
    """The turns whose question nobody fetched from their host (in any case) within the wait.

    Time is cut into slots as wide as the wait. Any fetch in a turn's own slot that comes after
    it is in time for it, and any fetch of the next slot comes after it. So the last fetch of the
    former and the first of the latter tell whether a turn was answered, however many there are.

    Both need ts, host and text (the question). Returns the rows of ``turns`` as they are.
    """
    width = max_wait_seconds * 1_000_000
    t = F.unix_micros("ts")
    slot = F.floor(t / F.lit(width)).cast("long")
    host = F.coalesce(F.concat(F.lit("/"), F.lower("host")), F.lit(""))
    summed = fetches.groupBy(host.alias("_h"), F.col("text").alias("_q"), slot.alias("_s")).agg(F.min(t).alias("first"), F.max(t).alias("last"))
    own = summed.select("_h", "_q", "_s", F.col("last").alias("_last"), F.lit(None).cast("long").alias("_next"))
    following = summed.select("_h", "_q", (F.col("_s") - 1).alias("_s"), F.lit(None).cast("long").alias("_last"), F.col("first").alias("_next"))
    near = own.unionAll(following).groupBy("_h", "_q", "_s").agg(F.max("_last").alias("_last"), F.min("_next").alias("_next"))
    joined = turns.withColumns({"_h": host, "_q": F.col("text"), "_s": slot}).join(near, ["_h", "_q", "_s"], "left")
    fetched = F.coalesce(F.col("_last") >= t, F.lit(False)) | F.coalesce(F.col("_next") <= t + F.lit(width), F.lit(False))
    return joined.where(~fetched).select(*turns.columns)
