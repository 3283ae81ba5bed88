"""Read-through answering of audio requests against the response store.

Each keyed request, in (ts, request_id) order per key, is served by the key's
latest write at or before ts (from the store or from this run's own writes) if
that write has non-empty audio and ts < expires_at. Otherwise it is answered by
replaying the recorded agent reply and speech render for its exact question:

    ai_error      no reply for the question, or the latest reply has an error
    empty_answer  the latest reply has no usable chunk
    tts_error     no render of that reply, or its latest render is not 200 or has no audio
    generated     otherwise; non-empty audio is written at ts for 24 hours

The replay outcome of a question is a join. The latest store write before a request is
a running maximum over time slots of its key. Between two store writes, the requests that
would write and are not served form a chain of fills, each live for the time-to-live;
``fills`` finds them with no key's requests in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwise.operators import timeline
from turnwise.operators.answers import assemble_answers
from turnwise.operators.fills import SLOTS, with_fills
from turnwise.session import written_once

HOUR_US = 3_600_000_000

MISSING_QUESTION = "missing_question"
HIT = "hit"
AI_ERROR = "ai_error"
EMPTY_ANSWER = "empty_answer"
TTS_ERROR = "tts_error"
GENERATED = "generated"

# HTTP status of each outcome.
HTTP_STATUS = {
    "bad_request": 400,
    "hangup": 200,
    MISSING_QUESTION: 400,
    HIT: 200,
    AI_ERROR: 500,
    EMPTY_ANSWER: 500,
    TTS_ERROR: 500,
    GENERATED: 200,
}


def http_status(outcome_col) -> F.Column:
    expr = None
    for name, code in HTTP_STATUS.items():
        expr = (F.when(outcome_col == name, F.lit(code)) if expr is None else expr.when(outcome_col == name, F.lit(code)))
    return expr.cast("int")


def classify_outcomes(df: DataFrame) -> DataFrame:
    """Give each request one outcome and HTTP status from its stage results.

    Reads, where present, ``error`` (form decoding), ``action`` (routing),
    ``question``, ``hit``, ``agent_error``, ``answer`` and ``tts_ok``; the first
    matching rule wins: bad_request, hangup, missing_question, hit, ai_error,
    empty_answer, tts_error, else generated.
    """
    cols = set(df.columns)

    def col(name: str, default):
        return F.col(name) if name in cols else F.lit(default)

    outcome = (
        F.when(col("error", None).isNotNull(), F.lit("bad_request"))
        .when(col("action", None) == F.lit("hangup"), F.lit("hangup"))
        .when(F.coalesce(col("question", ""), F.lit("")) == "", F.lit(MISSING_QUESTION))
        .when(F.coalesce(col("hit", False), F.lit(False)), F.lit(HIT))
        .when(col("agent_error", None).isNotNull(), F.lit(AI_ERROR))
        .when(F.coalesce(col("answer", "x"), F.lit("")) == "", F.lit(EMPTY_ANSWER))
        .when(~F.coalesce(col("tts_ok", True), F.lit(False)), F.lit(TTS_ERROR))
        .otherwise(F.lit(GENERATED))
    )
    return df.withColumn("outcome", outcome).withColumn("http_status", http_status(F.col("outcome")))


def replay_outcomes(replies: DataFrame, renders: DataFrame) -> DataFrame:
    """What generating an answer for each recorded question gives.

    One row per distinct agent_replies question: question, q_outcome, reply_id,
    render_id and gen_length (bytes of the render's audio when generated).
    """
    answered = assemble_answers(replies, ["reply_id", "requested_at", "question", "error"])
    latest_reply = answered.groupBy("question").agg(
        F.max(F.struct("requested_at", "reply_id", "error", "answer")).alias("r")
    ).select("question", "r.reply_id", "r.error", "r.answer")
    latest_render = renders.groupBy("reply_id").agg(
        F.max(
            F.struct("requested_at", "render_id", "status", F.octet_length("audio").cast("int").alias("len"))
        ).alias("t")
    ).select("reply_id", "t.render_id", "t.status", "t.len")
    joined = latest_reply.join(latest_render, "reply_id", "left")
    outcome = (
        F.when(F.col("error").isNotNull(), F.lit(AI_ERROR))
        .when(F.col("answer") == "", F.lit(EMPTY_ANSWER))
        .when(F.col("render_id").isNull() | (F.col("status") != 200) | F.col("status").isNull() | F.col("len").isNull(), F.lit(TTS_ERROR))
        .otherwise(F.lit(GENERATED))
    )
    return joined.select(
        "question",
        outcome.alias("q_outcome"),
        "reply_id",
        "render_id",
        F.when(outcome == GENERATED, F.col("len")).alias("gen_length"),
    )


def write_sizes(store: DataFrame) -> DataFrame:
    """Store writes with the size of their audio in place of the bytes."""
    size = F.col("size") if "size" in store.columns else F.octet_length("audio").cast("int")
    return store.select("cache_key", "written_at", "expires_at", "source_request_id", size.alias("size"))


def live_writes(writes: DataFrame, now: Column) -> DataFrame:
    """Each key's latest write, unless it has expired: all that requests from ``now`` on need of them.

    ``writes`` are those before ``now``, as ``write_sizes`` gives them.
    """
    latest = F.max(F.struct("written_at", "source_request_id", "expires_at", "size")).alias("w")  # null is the lowest source
    return writes.groupBy("cache_key").agg(latest).select("cache_key", "w.*").where((F.col("expires_at") > now) & (F.col("size") > 0))


def _latest_writes(requests: DataFrame, store: DataFrame, slot_us: int) -> DataFrame:
    """Add ``stored``, the key's latest store write at or before each request, or null."""
    # Only keys that are requested matter. Of the audio just its length enters the join.
    writes = write_sizes(store).join(requests.select("cache_key").distinct(), "cache_key", "left_semi").select(
        "cache_key",
        F.unix_micros("written_at").alias("t"),
        F.lit(False).alias("asks"),
        F.struct(
            F.unix_micros("written_at").alias("t"),
            "source_request_id",  # null is the lowest
            F.unix_micros("expires_at").alias("until"),
            "size",
        ).alias("write"),
    )
    events = requests.withColumn("asks", F.lit(True)).unionByName(writes, allowMissingColumns=True)
    events = events.withColumn("slot", F.floor(F.col("t") / F.lit(slot_us)).cast("long"))
    latest = timeline.with_running(events, ["cache_key"], "slot", ["t", "asks"], maxes={"stored": "write"})
    return latest.where("asks").drop("asks", "write", "slot")


def answer_requests(
    requests: DataFrame,
    store: DataFrame,
    replies: DataFrame,
    renders: DataFrame,
    ttl_hours: int = 24,
    replay: DataFrame | None = None,
    slots: int = SLOTS,
) -> DataFrame:
    """Outcome of every request, read through the store.

    ``requests`` needs request_id, ts, question and cache_key (NULL for blank
    questions). Returns request_id, ts, question, cache_key, outcome,
    http_status, source_request_id, audio_length, written (a new store write),
    hit_from_run, hit_written_at, reply_id and render_id (of the replayed answer).
    ``store`` may have just the sizes (``write_sizes``) of its audio.
    ``replay`` may pass a precomputed ``replay_outcomes`` table. ``slots`` is the number
    of time slots in one time-to-live; it changes the work, not the result.
    """
    ttl_us = int(ttl_hours * HOUR_US)
    if replay is None:
        replay = replay_outcomes(replies, renders)
    joined = requests.select("request_id", "ts", "question", "cache_key").join(replay, "question", "left").withColumn(
        "q_outcome", F.coalesce(F.col("q_outcome"), F.lit(AI_ERROR))
    )
    # All steps below read this, so the requests are decoded and joined once.
    joined = written_once(joined, "replayed")
    keyed = joined.where(F.col("cache_key").isNotNull()).withColumn("t", F.unix_micros("ts"))
    keyed = _latest_writes(keyed, store, max(1, ttl_us // slots))

    served = F.coalesce((F.col("stored.size") > 0) & (F.col("t") < F.col("stored.until")), F.lit(False))
    # A write by a request is older than a store write at the same time with a larger source.
    outdone = F.coalesce((F.col("stored.t") == F.col("t")) & (F.col("stored.source_request_id") >= F.col("request_id")), F.lit(False))
    keyed = keyed.withColumns({
        "served": served,
        "outdone": outdone,
        "writes": ~served & (F.col("q_outcome") == GENERATED) & (F.coalesce("gen_length", F.lit(0)) > 0),
    })
    since = F.concat_ws("/", *[F.coalesce(F.col(f"stored.{name}").cast("string"), F.lit("")) for name in ("t", "source_request_id")])
    chains = keyed.withColumns({
        "chain": F.concat("cache_key", F.lit("\n"), since),
        "id": F.col("request_id"),
        "can": F.col("writes") & ~F.col("outdone"),
        "size": F.col("gen_length"),
    })
    decided = with_fills(chains, ttl_us, slots)
    from_run = F.col("fill").isNotNull() & (F.col("fill.id") != F.col("request_id"))
    hit = F.col("served") | from_run
    written = F.col("writes") & ~from_run
    keyed_out = decided.select(
        "request_id",
        "ts",
        "question",
        "cache_key",
        F.when(hit, F.lit(HIT)).otherwise(F.col("q_outcome")).alias("outcome"),
        F.when(F.col("served"), F.col("stored.source_request_id"))
        .when(from_run, F.col("fill.id"))
        .when(written, F.col("request_id"))
        .alias("source_request_id"),
        F.when(F.col("served"), F.col("stored.size"))
        .when(from_run, F.col("fill.size"))
        .when(F.col("q_outcome") == GENERATED, F.col("gen_length"))
        .cast("int")
        .alias("audio_length"),
        written.alias("written"),
        F.when(hit, from_run).alias("hit_from_run"),
        F.timestamp_micros(F.when(F.col("served"), F.col("stored.t")).when(from_run, F.col("fill.t"))).alias("hit_written_at"),
        F.when(~hit, F.col("reply_id")).alias("reply_id"),
        F.when(~hit, F.col("render_id")).alias("render_id"),
    )
    blank = joined.where(F.col("cache_key").isNull()).select(
        "request_id",
        "ts",
        "question",
        "cache_key",
        F.lit(MISSING_QUESTION).alias("outcome"),
        F.lit(None).cast("long").alias("source_request_id"),
        F.lit(None).cast("int").alias("audio_length"),
        F.lit(False).alias("written"),
        F.lit(None).cast("boolean").alias("hit_from_run"),
        F.lit(None).cast("timestamp").alias("hit_written_at"),
        F.lit(None).cast("long").alias("reply_id"),
        F.lit(None).cast("long").alias("render_id"),
    )
    out = keyed_out.unionByName(blank)
    return out.withColumn("http_status", http_status(F.col("outcome")))


def answer_audio(outcomes: DataFrame, store: DataFrame, renders: DataFrame) -> DataFrame:
    """Audio bytes returned to each hit or generated request: request_id, audio.

    Generated requests take their render's audio; hits of this run's writes take
    the filling request's render audio; hits of stored writes take the stored
    bytes (identical repeated store rows collapse to one).
    """
    render_audio = renders.select("render_id", "audio")
    generated = outcomes.where(F.col("outcome") == GENERATED).select("request_id", "render_id").join(
        render_audio, "render_id"
    ).select("request_id", "audio")
    fillers = outcomes.where(F.col("written")).select(
        F.col("request_id").alias("hit_source_request_id"), F.col("render_id").alias("_fill_render")
    )
    run_hits = (
        outcomes.where((F.col("outcome") == HIT) & F.col("hit_from_run"))
        .select("request_id", F.col("source_request_id").alias("hit_source_request_id"))
        .join(fillers, "hit_source_request_id")
        .join(render_audio.withColumnRenamed("render_id", "_fill_render"), "_fill_render")
        .select("request_id", "audio")
    )
    stored = store.select(
        "cache_key", "written_at", F.coalesce("source_request_id", F.lit(-1)).alias("_src"),
        F.col("source_request_id").isNull().alias("_null_src"), "audio",
    ).groupBy("cache_key", "written_at", "_src", "_null_src").agg(F.max("audio").alias("audio"))
    store_hits = (
        outcomes.where((F.col("outcome") == HIT) & ~F.col("hit_from_run"))
        .select(
            "request_id", "cache_key", F.col("hit_written_at").alias("written_at"),
            F.coalesce("source_request_id", F.lit(-1)).alias("_src"),
            F.col("source_request_id").isNull().alias("_null_src"),
        )
        .join(stored, ["cache_key", "written_at", "_src", "_null_src"])
        .select("request_id", "audio")
    )
    return generated.unionByName(run_hits).unionByName(store_hits)
