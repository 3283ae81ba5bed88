"""Answer jobs: read-through answering of audio requests and its reports."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.functions import text
from turnwise.operators import answering, answers, calls, responses, routing
from turnwise.operators.batches import BatchTable
from turnwise.plans.common import Inputs, keep, utc_day
from turnwise.session import run_dir

NEW_BATCH_ID = 20240401
FAILED = [answering.MISSING_QUESTION, answering.AI_ERROR, answering.EMPTY_ANSWER, answering.TTS_ERROR]
OUTCOME_COLUMNS = ["request_id", "cache_key", "outcome", "http_status", "source_request_id", "audio_length"]


def _answer(inp: Inputs) -> DataFrame:
    return answering.answer_requests(
        inp.requests(), inp.raw("response_store"), inp.raw("agent_replies"), inp.raw("tts_renders")
    )


def store_batches(inp: Inputs, store_dir: str) -> BatchTable:
    """The store writes that runs add to the folder ``store_dir``, by batch."""
    return BatchTable(inp.spark, store_dir, inp.raw("response_store").schema)


def stored_writes(inp: Inputs, store_dir: str | None, batch_id: int) -> DataFrame:
    """The captured store writes and those that earlier runs added to ``store_dir``.

    Rows of ``batch_id`` itself are left out, so that answering a batch again starts
    from the same store and gives the same writes.
    """
    store = inp.raw("response_store")
    return store.unionByName(store_batches(inp, store_dir).read(without=batch_id)) if store_dir else store


def run_answering(
    spark: SparkSession,
    base_dir: str,
    batch_id: int = NEW_BATCH_ID,
    store_dir: str | None = None,
    replies: DataFrame | None = None,
    renders: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Answer every audio request and keep the results.

    Writes ``outcomes`` (one row per request), ``dead_letters`` (failed requests)
    and the new store writes as batch ``batch_id`` of ``store_batches``
    (an ``operators.batches`` table). Returns those tables plus ``audio``, the bytes
    returned to each hit or generated request, computed lazily from them.

    With ``store_dir``, a folder that lasts between runs, the batches go there and
    later runs answer from them too. ``replies`` and ``renders`` take the place of the
    recorded ones.
    """
    inp = Inputs(spark, base_dir)
    folder = run_dir(spark, "answer_questions")
    outcomes_path = f"{folder}/outcomes"
    replies = inp.raw("agent_replies") if replies is None else replies
    renders = inp.raw("tts_renders") if renders is None else renders
    store = stored_writes(inp, store_dir, batch_id)
    answering.answer_requests(inp.requests(), store, replies, renders).write.parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    audio = answering.answer_audio(outcomes, store, renders)
    batches = store_batches(inp, store_dir or f"{folder}/store_batches")
    batches.write(batch_id, new_writes(outcomes, renders, batch_id))
    dead = outcomes.where(F.col("outcome").isin(FAILED)).select(
        "request_id", "ts", "question", "outcome", "http_status"
    )
    dead.write.parquet(f"{folder}/dead_letters")
    return {
        "outcomes": outcomes,
        "audio": audio,
        "store_batches": batches.read(),
        "dead_letters": spark.read.parquet(f"{folder}/dead_letters"),
    }


def new_writes(outcomes: DataFrame, renders: DataFrame, batch_id: int) -> DataFrame:
    """Store rows for the answers that were generated; their bytes come from their renders."""
    audio = outcomes.where("written").select("request_id", "render_id").join(renders.select("render_id", "audio"), "render_id")
    return responses.batch_writes(outcomes, audio.select("request_id", "audio"), batch_id)


BACKFILL_OUTCOMES = (
    "request_id bigint, ts timestamp, cache_key string, outcome string, http_status int, source_request_id bigint, "
    "audio_length int, written boolean, carried boolean"
)


STORE_SIZES = "cache_key string, written_at timestamp, expires_at timestamp, source_request_id bigint, size int"


def _answers_by_day(inp: Inputs, requests: DataFrame) -> dict[str, DataFrame]:
    """What the runs of the requests' days read: ``asked``, ``replay`` and ``audio`` by day, and ``store`` without audio.

    A day's run opens just its own part, so the recorded answers are read once for all days.
    """
    renders = inp.raw("tts_renders")
    once = keep(inp.spark, "backfill", {"replay": answering.replay_outcomes(inp.raw("agent_replies"), renders), "store": answering.write_sizes(inp.raw("response_store"))})
    replay = requests.select("day", "question").distinct().join(once["replay"], "question")
    replay = keep(inp.spark, "backfill", {"replay-by-day": replay}, {"replay-by-day": ["day"]})["replay-by-day"]
    used = replay.where(F.col("gen_length") > 0).select("day", "render_id").distinct()
    audio = used.join(renders.select("render_id", "audio"), "render_id")
    audio = keep(inp.spark, "backfill", {"audio-by-day": audio}, {"audio-by-day": ["day"]})["audio-by-day"]
    return {"asked": requests, "replay": replay, "audio": audio, "store": once["store"]}


def backfill_answers_daily(spark: SparkSession, base_dir: str, store_dir: str | None = None, again: tuple[date, ...] = ()) -> DataFrame:
    """Answer the recorded requests in one run per UTC day, on one store that lasts.

    Each run answers a day's requests from the captured store and what the runs of earlier
    days stored, and adds its own writes under ``store_dir`` as the day's batch, with each
    request's outcome. Days that are finished there are not run again, so a stopped series
    goes on where it ended; ``again`` names days to repeat, which gives the same rows and
    the same store. Without ``store_dir`` the series has a folder of its own.

    One row per day with requests: run_date, requests, hits, carried_hits (served by what an
    earlier day's run stored), generated, failed and writes.
    """
    inp = Inputs(spark, base_dir)
    store_dir = store_dir or run_dir(spark, "backfill_answers_daily")
    writes, done = store_batches(inp, f"{store_dir}/writes"), BatchTable(spark, f"{store_dir}/outcomes", BACKFILL_OUTCOMES)
    # What is still live after each day, so that a run need not read the whole store.
    live = BatchTable(spark, f"{store_dir}/live", STORE_SIZES)
    requests = inp.requests().withColumn("day", F.date_format("ts", "yyyyMMdd").cast("bigint"))
    requests = keep(spark, "backfill", {"requests": requests}, {"requests": ["day"]})["requests"]
    days = {row["day"] for row in requests.select("day").distinct().collect()}
    repeated = {int(f"{day:%Y%m%d}") for day in again}
    runs = sorted(days - set(done.finished()) | days & repeated)
    tables = _answers_by_day(inp, requests.where(F.col("day").isin(runs))) if runs else {}
    for day in runs:
        begin = datetime.strptime(str(day), "%Y%m%d").replace(tzinfo=timezone.utc)
        end = F.lit(begin + timedelta(days=1))
        last = max((before for before in live.finished() if before < day), default=None)
        if last is None:
            store = tables["store"].unionByName(answering.write_sizes(writes.read(before=day)))
        else:
            since = datetime.strptime(str(last), "%Y%m%d").replace(tzinfo=timezone.utc) + timedelta(days=1)
            store = tables["store"].where(F.col("written_at") >= F.lit(since)).unionByName(live.read(only=last))
        store = store.where(F.col("written_at") < end)
        asked, replay, audio = (tables[name].where(F.col("day") == day).drop("day") for name in ("asked", "replay", "audio"))
        answered = answering.answer_requests(asked, store, inp.raw("agent_replies"), inp.raw("tts_renders"), replay=replay)
        answered = keep(spark, "backfill", {f"answered-{day}": answered})[f"answered-{day}"]
        writes.write(day, new_writes(answered, audio, day))
        live.write(day, answering.live_writes(store.unionByName(answering.write_sizes(writes.read(only=day))), end))
        # A write lives for a day, so only the day before can have made one that is served now.
        earlier = writes.read(before=day, since=int(f"{begin - timedelta(days=1):%Y%m%d}"))
        made = earlier.select("cache_key", F.col("written_at").alias("hit_written_at"), "source_request_id", F.lit(True).alias("made"))
        served = answered.join(made, ["cache_key", "hit_written_at", "source_request_id"], "left")
        carried = (F.col("outcome") == answering.HIT) & ~F.col("hit_from_run") & F.col("made").isNotNull()
        # Recorded last: the day is finished when its outcomes are.
        done.write(day, served.withColumn("carried", F.coalesce(carried, F.lit(False))))
    outcome = F.col("outcome")
    return done.read().groupBy(utc_day("ts").alias("run_date")).agg(
        F.count("*").alias("requests"),
        F.count_if(outcome == answering.HIT).alias("hits"),
        F.count_if("carried").alias("carried_hits"),
        F.count_if(outcome == answering.GENERATED).alias("generated"),
        F.count_if(outcome.isin(FAILED)).alias("failed"),
        F.count_if("written").alias("writes"),
    )


def answer_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every audio request read through the store: hit, generated or a failure."""
    return run_answering(spark, base_dir)["outcomes"].select(*OUTCOME_COLUMNS)


def answer_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcomes of all requests, with request time, for the reports below (not written)."""
    return _answer(Inputs(spark, base_dir))


def cache_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of requests per outcome."""
    return answer_outcomes(spark, base_dir).groupBy("outcome").agg(F.count(F.lit(1)).alias("requests"))


def daily_outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per UTC day of request time and outcome."""
    o = answer_outcomes(spark, base_dir)
    return o.groupBy(utc_day("ts").alias("day"), "outcome").agg(F.count(F.lit(1)).alias("requests"))


def daily_hit_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: answerable requests, hits and the share served from the store."""
    o = answer_outcomes(spark, base_dir).where(F.col("outcome") != answering.MISSING_QUESTION)
    agg = o.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("outcome") == answering.HIT, 1)).alias("hits")
    )
    return agg.withColumn("hit_rate", (F.col("hits") / F.col("requests")).cast("double"))


def never_answered_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose every request failed, with counts, first and last request and last outcome."""
    o = answer_outcomes(spark, base_dir).where(F.col("cache_key").isNotNull())
    agg = o.groupBy("cache_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.max(F.col("outcome").isin(answering.HIT, answering.GENERATED).cast("int")).alias("_served"),
        F.max(F.struct("ts", "request_id", "outcome")).alias("_last"),
    )
    return agg.where(F.col("_served") == 0).select(
        "cache_key", "requests", "first_seen", "last_seen", F.col("_last.outcome").alias("last_outcome")
    )


def outcome_counts_by_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per serving host (as captured) and outcome."""
    inp = Inputs(spark, base_dir)
    hosts = inp.raw("audio_fetches").select(F.col("fetch_id").alias("request_id"), "host").dropDuplicates(["request_id"])
    o = _answer(inp).select("request_id", "outcome").join(hosts, "request_id")
    return o.groupBy("host", "outcome").agg(F.count(F.lit(1)).alias("requests"))


def dead_letter_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every malformed webhook and failed audio request with reason and status; writes ``dead_letters``."""
    inp = Inputs(spark, base_dir)
    hooks = inp.utterances().where(F.col("error").isNotNull()).select(
        F.lit("webhook").alias("kind"),
        F.col("request_id").alias("id"),
        "ts",
        F.col("error").alias("outcome"),
        F.lit(400).alias("http_status"),
        F.lit(None).cast("string").alias("question"),
    )
    fetches = _answer(inp).where(F.col("outcome").isin(FAILED)).select(
        F.lit("fetch").alias("kind"),
        F.col("request_id").alias("id"),
        "ts",
        "outcome",
        "http_status",
        "question",
    )
    return keep(spark, "dead_letter_requests", {"dead_letters": hooks.unionByName(fetches)})["dead_letters"]


def upsert_response_store(
    spark: SparkSession, base_dir: str, batch_id: int = NEW_BATCH_ID, store_dir: str | None = None
) -> DataFrame:
    """Merge this run's new writes, as batch ``batch_id``, into the store's current view.

    Writing the batch again replaces only that batch, also if it has no rows now.
    ``store_dir`` names a history that lasts between runs; without it the run has one
    of its own. The view is the latest write per key over the given store and the history.
    """
    run = run_answering(spark, base_dir, batch_id, store_dir)
    store = Inputs(spark, base_dir).raw("response_store")
    folder = run_dir(spark, "upsert_response_store")
    view = responses.current_view(store.unionByName(run["store_batches"].select(*store.columns)))
    view.write.parquet(f"{folder}/current")
    return spark.read.parquet(f"{folder}/current").select(*responses.VIEW_COLUMNS)


def call_outcomes(spark: SparkSession, base_dir: str, gap_seconds: int = 300, max_wait_seconds: int = 300) -> DataFrame:
    """Per call: questions asked, and how many the store answered, were generated or failed.

    Calls come from sessionizing turns (``gap_seconds``); each played question is
    linked to the first fetch of its audio URL (``operators.linking``) and takes
    that fetch's read-through outcome. Questions whose audio was never fetched
    count as ``unfetched``. A call without played questions has zeros.

    Columns: caller, call_no, questions, hits, generated, failed, unfetched.
    """
    from turnwise.operators import linking

    inp = Inputs(spark, base_dir)
    turns = inp.turns()
    numbered = calls.sessionize_calls(turns.select("request_id", "ts", "caller", "action", "text"), gap_seconds)
    links = linking.link_turns_to_fetches(turns, inp.requests(), inp.raw("audio_fetches"), max_wait_seconds)
    outcomes = _answer(inp).select(F.col("request_id").alias("fetch_id"), "outcome")
    played = links.join(outcomes, "fetch_id", "left").select(F.col("turn_id").alias("request_id"), "fetch_id", "outcome", F.lit(True).alias("played"))
    per_turn = numbered.join(played, "request_id", "left")
    return per_turn.groupBy("caller", "call_no").agg(
        F.count("played").alias("questions"),
        F.count(F.when(F.col("outcome") == answering.HIT, 1)).alias("hits"),
        F.count(F.when(F.col("outcome") == answering.GENERATED, 1)).alias("generated"),
        F.count(F.when(F.col("outcome").isin(FAILED), 1)).alias("failed"),
        F.count(F.when(F.col("played") & F.col("fetch_id").isNull(), 1)).alias("unfetched"),
    )


def export_call_log(spark: SparkSession, base_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Every turn of every call with what was said, how it was answered and the answer heard.

    Turns ask the store as audio requests do, in the order in which they came. The answer of
    a generated one is what was sent to speech. A hit repeats the answer that made its audio:
    that of an earlier turn or, for audio from the captured store, that of the latest agent
    call for the request that stored it, if one was recorded. Writes ``call_log``.

    Columns: request_id, caller, call_no, turn, ts, text, outcome, answer.
    """
    inp = Inputs(spark, base_dir)
    turns = keep(spark, "export_call_log", {"turns": inp.turns().select("request_id", "ts", "caller", "action", "text")})["turns"]
    numbered = calls.sessionize_calls(turns, gap_seconds).select("request_id", "caller", "call_no", "turn", "ts", "text", "action")
    replies = inp.raw("agent_replies")
    asked = turns.where((F.col("action") == routing.ANSWER) & (F.col("text") != ""))
    asked = asked.select("request_id", "ts", F.col("text").alias("question"), text.store_key(F.col("text")).alias("cache_key"))
    answered = answering.answer_requests(asked, inp.raw("response_store"), replies, inp.raw("tts_renders"))
    answered = keep(spark, "export_call_log", {"answered": answered.select("request_id", "outcome", "source_request_id", "hit_from_run", "written", "reply_id")})["answered"]

    said = answers.assemble_answers(replies, ["reply_id", "fetch_id", "requested_at"]).where("answer != ''")
    said = keep(spark, "export_call_log", {"answers": said})["answers"]
    generated = answered.where(F.col("outcome") == answering.GENERATED).join(said, "reply_id").select("request_id", "answer")
    hits = answered.where(F.col("outcome") == answering.HIT).select("request_id", "source_request_id", "hit_from_run")
    filled = answered.where("written").select(F.col("request_id").alias("source_request_id"), F.lit(True).alias("hit_from_run"))
    filled = filled.join(generated.withColumnRenamed("request_id", "source_request_id"), "source_request_id")
    # Which call was the latest is settled before empty answers are left out.
    last = replies.groupBy("fetch_id").agg(F.max(F.struct("requested_at", "reply_id")).alias("last")).select("last.reply_id")
    stored = said.join(last, "reply_id").select(F.col("fetch_id").alias("source_request_id"), F.lit(False).alias("hit_from_run"), "answer")
    reused = hits.join(filled.unionByName(stored), ["source_request_id", "hit_from_run"]).select("request_id", "answer")

    heard = answered.select("request_id", "outcome").join(generated.unionByName(reused), "request_id", "left")
    other = F.when(F.col("action") == routing.HANGUP, routing.HANGUP).otherwise(answering.MISSING_QUESTION)
    log = numbered.join(heard, "request_id", "left").select("request_id", "caller", "call_no", "turn", "ts", "text", F.coalesce("outcome", other).alias("outcome"), "answer")
    return keep(spark, "export_call_log", {"call_log": log})["call_log"]
