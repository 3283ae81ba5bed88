"""Reply jobs: agent reply chunks, answers, health and speech-synthesis reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.functions import text
from turnwise.operators import answers, timeline
from turnwise.plans.common import Inputs, utc_day


# DuckDB statements of what some jobs return, over the raw tables as views.
TTS_STATUS_DAILY_SQL = """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, status,
       count(*) AS renders,
       count(*) FILTER (WHERE status = 200 AND octet_length(audio) = 0) AS empty_audio
FROM tts_renders
GROUP BY ALL
"""

VOICE_USAGE_SQL = """
SELECT voice_id, count(*) AS renders,
       count(*) FILTER (WHERE status = 200 AND octet_length(audio) > 0) AS ok,
       coalesce(sum(CASE WHEN status = 200 THEN coalesce(octet_length(audio), 0) END), 0) AS audio_bytes
FROM tts_renders
GROUP BY voice_id
"""

DAY_US = 86_400_000_000


def extract_reply_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per usable text chunk of each agent reply body, with its line number."""
    replies = Inputs(spark, base_dir).raw("agent_replies").where(F.col("body").isNotNull())
    return answers.extract_chunks(replies, ["reply_id"])


def assemble_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reply's answer: its usable chunks joined in order with one space."""
    return answers.assemble_answers(Inputs(spark, base_dir).raw("agent_replies"), ["reply_id"])


def agent_reply_health_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of agent calls: transport errors, error pages, empty answers, cut-short replies."""
    replies = Inputs(spark, base_dir).raw("agent_replies")
    a = answers.assemble_answers(replies, ["reply_id", "requested_at", "error", "http_status", "body"])
    a = answers.line_audit(a)
    ok = F.col("error").isNull()
    return a.groupBy(utc_day("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("replies"),
        F.count(F.when(~ok, 1)).alias("transport_errors"),
        F.count(F.when(ok & ~F.coalesce(F.col("http_status") == 200, F.lit(False)), 1)).alias("error_pages"),
        F.count(F.when(ok & (F.col("answer") == ""), 1)).alias("empty_answers"),
        F.count(F.when(F.col("long_line") > 0, 1)).alias("truncated"),
    )


def truncated_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replies whose reading stopped at an oversized line, with what was kept and lost."""
    replies = Inputs(spark, base_dir).raw("agent_replies").where(F.col("body").isNotNull()).select("reply_id", "body")
    audited = answers.line_audit(replies).where(F.col("long_line") > 0)
    return audited.select("reply_id", "long_line", F.col("usable").alias("kept_chunks"), "lost_data_lines")


def skipped_sse_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per reply: data lines read, usable chunks and skipped data lines."""
    replies = Inputs(spark, base_dir).raw("agent_replies").where(F.col("body").isNotNull()).select("reply_id", "body")
    return answers.line_audit(replies).select("reply_id", "data_lines", "usable", "skipped")


def answer_length_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: non-empty answers, mean and largest length in words."""
    a = answers.assemble_answers(Inputs(spark, base_dir).raw("agent_replies"), ["reply_id", "requested_at"])
    a = a.where(F.col("answer") != "").withColumn("_words", text.count_words(F.col("answer")))
    return a.groupBy(utc_day("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("answers"),
        F.avg("_words").cast("double").alias("avg_words"),
        F.max("_words").cast("int").alias("max_words"),
    )


def tts_status_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speech-synthesis calls per day and returned status (NULL for transport errors)."""
    r = Inputs(spark, base_dir).raw("tts_renders")
    return r.groupBy(utc_day("requested_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("renders"),
        F.count(F.when((F.col("status") == 200) & (F.octet_length("audio") == 0), 1)).alias("empty_audio"),
    )


def _ok_render() -> F.Column:
    return F.coalesce((F.col("status") == 200) & (F.octet_length("audio") > 0), F.lit(False))


def tts_characters_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: renders, successful renders and characters of the answers sent to speech."""
    inp = Inputs(spark, base_dir)
    a = answers.assemble_answers(inp.raw("agent_replies"), ["reply_id"]).select(
        "reply_id", F.char_length("answer").alias("_chars")
    )
    r = inp.raw("tts_renders").select("reply_id", "requested_at", "status", "audio").join(a, "reply_id", "left")
    return r.groupBy(utc_day("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("renders"),
        F.count(F.when(_ok_render(), 1)).alias("ok_renders"),
        F.coalesce(F.sum("_chars"), F.lit(0)).cast("long").alias("characters"),
    )


def voice_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per voice: renders, successful renders and bytes of audio returned with status 200."""
    r = Inputs(spark, base_dir).raw("tts_renders")
    return r.groupBy("voice_id").agg(
        F.count(F.lit(1)).alias("renders"),
        F.count(F.when(_ok_render(), 1)).alias("ok"),
        F.coalesce(
            F.sum(F.when(F.col("status") == 200, F.coalesce(F.octet_length("audio"), F.lit(0)))), F.lit(0)
        ).cast("long").alias("audio_bytes"),
    )


def reply_key(question) -> F.Column:
    return text.key_of_raw(question)


def redundant_agent_calls(spark: SparkSession, base_dir: str, window_hours: int = 24) -> DataFrame:
    """Per day: successful agent calls, and those that repeated one for the same key within 24 h.

    A call is redundant exactly when the previous successful call of its key is
    less than ``window_hours`` earlier, so one bucketed previous-row scan per key
    decides it.
    """
    r = Inputs(spark, base_dir).raw("agent_replies").where(F.col("error").isNull()).select(
        "reply_id", "requested_at", reply_key(F.col("question")).alias("_key")
    )
    r = r.withColumn("_b", timeline.time_bucket("requested_at", 86_400))
    prev = timeline.with_previous(r, ["_key"], "_b", ["requested_at", "reply_id"], ["requested_at"])
    redundant = F.col("prev_requested_at").isNotNull() & (
        (F.unix_micros("requested_at") - F.unix_micros("prev_requested_at")) < F.lit(window_hours * 3_600_000_000)
    )
    return prev.groupBy(utc_day("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.count(F.when(redundant, 1)).alias("redundant")
    )


def answer_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recent non-empty answer per store key, as a question-and-answer catalog."""
    a = answers.assemble_answers(
        Inputs(spark, base_dir).raw("agent_replies"), ["reply_id", "requested_at", "question"]
    ).where(F.col("answer") != "")
    best = a.groupBy(reply_key(F.col("question")).alias("cache_key")).agg(
        F.max(F.struct("requested_at", "reply_id", "question", "answer")).alias("r")
    )
    return best.select(
        "cache_key", "r.reply_id", "r.question", "r.answer", F.col("r.requested_at").alias("answered_at")
    )


def tts_retry_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replies with a usable answer whose every speech render failed."""
    inp = Inputs(spark, base_dir)
    a = answers.assemble_answers(inp.raw("agent_replies"), ["reply_id"]).where(F.col("answer") != "")
    per_reply = inp.raw("tts_renders").groupBy("reply_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(_ok_render().cast("int")).alias("_any_ok"),
        F.max(F.struct("requested_at", "render_id", "status", "error")).alias("_last"),
    )
    return a.join(per_reply.where(F.col("_any_ok") == 0), "reply_id").select(
        "reply_id", "answer", "attempts", F.col("_last.status").alias("last_status"), F.col("_last.error").alias("last_error")
    )


def distinct_words(answer) -> F.Column:
    return F.array_distinct(text.words(text.simple_lower(answer)))


def word_similarity(words, others) -> F.Column:
    """Share of the words of either list that both have; 1 if there are none."""
    either = F.size(F.array_union(words, others))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(words, others)) / either)


def answer_drift_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """How alike a fresh answer is to the previous one to the same question, by its age.

    The similarity of two answers is the share of their distinct words, in lower case, that
    both have; it tells how long stored answers may be reused. Each key's answers are
    compared with the one just before, in time buckets, so a popular question is spread out.

    Columns: age_hours (whole hours between the two), pairs, similarity (their mean).
    """
    replies = Inputs(spark, base_dir).raw("agent_replies")
    answered = answers.assemble_answers(replies, ["reply_id", "requested_at", "question"]).where("answer != ''")
    found = answered.select("reply_id", "requested_at", reply_key(F.col("question")).alias("key"), distinct_words("answer").alias("words"))
    found = found.withColumn("day", timeline.time_bucket("requested_at", 86_400))
    pairs = timeline.with_previous(found, ["key"], "day", ["requested_at", "reply_id"], ["requested_at", "words"]).where("prev_words is not null")
    age = F.floor((F.unix_micros("requested_at") - F.unix_micros("prev_requested_at")) / F.lit(3_600_000_000)).cast("bigint")
    return pairs.groupBy(age.alias("age_hours")).agg(F.count("*").alias("pairs"), F.avg(word_similarity("words", "prev_words")).alias("similarity"))
