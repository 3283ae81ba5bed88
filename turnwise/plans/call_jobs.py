"""Call jobs: turns grouped into calls, and summaries of calls and callers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.functions import text
from turnwise.operators import calls
from turnwise.operators.routing import ANSWER, HANGUP
from turnwise.plans.common import Inputs

GAP_SECONDS = 300


def call_turns(spark: SparkSession, base_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Turns with call_no and turn, plus ts and text."""
    turns = Inputs(spark, base_dir).turns().select("request_id", "ts", "caller", "action", "text")
    return calls.sessionize_calls(turns, gap_seconds)


def sessionize_calls(spark: SparkSession, base_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Each caller's turns grouped into calls ending at a hang-up or a silence of ``gap_seconds``."""
    return call_turns(spark, base_dir, gap_seconds).select("request_id", "caller", "call_no", "turn", "action")


def summarize_calls(turns: DataFrame) -> DataFrame:
    """One row per (caller, call_no) from sessionized turns with ts and text."""
    question = (F.col("action") == ANSWER) & ~text.is_blank(F.col("text"))
    agg = turns.groupBy("caller", "call_no").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).cast("int").alias("turns"),
        F.count(F.when(question, 1)).cast("int").alias("questions"),
        F.max(F.struct("ts", "request_id", "action")).alias("_last"),
    )
    return agg.select(
        "caller",
        "call_no",
        "started_at",
        "ended_at",
        "turns",
        "questions",
        F.when(F.col("_last.action") == HANGUP, F.lit("hangup")).otherwise(F.lit("silence")).alias("ended_by"),
        ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)).alias("duration_seconds"),
    )


def call_summaries(spark: SparkSession, base_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per reconstructed call: caller, start, end, turns, questions and how it ended."""
    return summarize_calls(call_turns(spark, base_dir, gap_seconds))


def caller_activity(spark: SparkSession, base_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Per caller: calls, turns, hang-ups, distinct question keys, first and last contact."""
    t = call_turns(spark, base_dir, gap_seconds)
    key = F.when((F.col("action") == ANSWER) & ~text.is_blank(F.col("text")), text.key_of_raw(F.col("text")))
    return t.groupBy("caller").agg(
        F.max("call_no").cast("long").alias("calls"),
        F.count(F.lit(1)).alias("turns"),
        F.count(F.when(F.col("action") == HANGUP, 1)).alias("hangups"),
        F.count_distinct(key).alias("distinct_keys"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


def call_length_histogram(spark: SparkSession, base_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """How many calls have each number of turns."""
    s = call_summaries(spark, base_dir, gap_seconds)
    return s.groupBy("turns").agg(F.count(F.lit(1)).alias("calls"))


def repeat_questions_in_call(spark: SparkSession, base_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Turns that repeat a question key already asked earlier in the same call."""
    t = call_turns(spark, base_dir, gap_seconds).where(
        (F.col("action") == ANSWER) & ~text.is_blank(F.col("text"))
    ).withColumn("cache_key", text.key_of_raw(F.col("text")))
    # A partial aggregate finds each (call, key)'s first turn, so a long call of a
    # busy line is never buffered whole as one window group.
    keys = ["caller", "call_no", "cache_key"]
    first = t.groupBy(*keys).agg(F.min("turn").alias("first_turn"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return (
        t.join(first, keys)
        .where(F.col("turn") > F.col("first_turn"))
        .select("request_id", "caller", "call_no", "turn", "cache_key", "first_turn")
    )


def call_load_by_hour(spark: SparkSession, base_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Calls started and turns per UTC hour of day over the whole period."""
    t = call_turns(spark, base_dir, gap_seconds)
    starts = t.where(F.col("turn") == 1)
    by_turn = t.groupBy(F.hour("ts").alias("hour_of_day")).agg(F.count(F.lit(1)).alias("turns"))
    by_call = starts.groupBy(F.hour("ts").alias("hour_of_day")).agg(F.count(F.lit(1)).alias("calls"))
    return by_turn.join(by_call, "hour_of_day", "full").select(
        F.col("hour_of_day").cast("int"),
        F.coalesce("calls", F.lit(0)).alias("calls"),
        F.coalesce("turns", F.lit(0)).alias("turns"),
    )
