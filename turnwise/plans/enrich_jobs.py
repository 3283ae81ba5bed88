"""Enrichment jobs: call user-supplied agent and speech functions at scale."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.functions import text
from turnwise.operators import answering, answers, enrich, responses
from turnwise.plans import answer_jobs, reply_jobs
from turnwise.plans.common import Inputs, keep


def answer_through_backends(
    spark: SparkSession,
    base_dir: str,
    agent_fn: Callable[[str], str],
    tts_fn: Callable[[str, str], tuple[int, bytes]],
    voice_id: str,
    parallelism: int,
    batch_id: int = answer_jobs.NEW_BATCH_ID,
    store_dir: str | None = None,
) -> DataFrame:
    """Outcome of every audio request, with new answers where the store has none to serve.

    Only questions that some request asks while no stored write serves it are sent to
    the agent, each once, and only their non-empty answers to speech. New audio enters
    the store as batch ``batch_id``; with a lasting ``store_dir`` the next run serves it.
    """
    inp = Inputs(spark, base_dir)
    asked = inp.requests().where(F.col("cache_key").isNotNull()).select("request_id", "ts", "question", "cache_key")
    missed = responses.lookup(asked, answer_jobs.stored_writes(inp, store_dir, batch_id)).where(~F.col("hit"))
    # Replies and renders take the form of recorded ones, one for each question.
    no_time = F.lit(None).cast("timestamp").alias("requested_at")
    replies = enrich.generate_answers(missed, agent_fn, parallelism)
    replies = replies.select(F.monotonically_increasing_id().alias("reply_id"), no_time, "question", "body", "error")
    replies = keep(spark, "backend_replies", {"replies": replies})["replies"]
    spoken = answers.assemble_answers(replies.where(F.col("error").isNull()), ["reply_id"])
    renders = enrich.synthesize_audio(spoken, tts_fn, voice_id, parallelism)
    renders = renders.select(F.col("reply_id").alias("render_id"), "reply_id", no_time, "status", "audio")
    renders = keep(spark, "backend_renders", {"renders": renders})["renders"]
    run = answer_jobs.run_answering(spark, base_dir, batch_id, store_dir, replies, renders)
    return run["outcomes"].select(*answer_jobs.OUTCOME_COLUMNS)


def generate_agent_replies(
    spark: SparkSession, base_dir: str, agent_fn: Callable[[str], str], parallelism: int
) -> DataFrame:
    """One agent reply per distinct non-blank question; errors are kept as data.

    Writes ``replies`` once and returns it read back, so results never depend on
    repeated or retried calls.
    """
    questions = Inputs(spark, base_dir).requests().where(F.col("error").isNull()).select("question")
    replies = enrich.generate_answers(questions, agent_fn, parallelism)
    return keep(spark, "generate_agent_replies", {"replies": replies})["replies"]


def synthesize_answer_audio(
    spark: SparkSession,
    base_dir: str,
    tts_fn: Callable[[str, str], tuple[int, bytes]],
    voice_id: str,
    parallelism: int,
) -> DataFrame:
    """Speech audio for every reply's assembled answer with one voice; writes ``renders``."""
    a = answers.assemble_answers(Inputs(spark, base_dir).raw("agent_replies"), ["reply_id"])
    rendered = enrich.synthesize_audio(a, tts_fn, voice_id, parallelism)
    return keep(spark, "synthesize_answer_audio", {"renders": rendered})["renders"]


def compare_agent_versions(spark: SparkSession, base_dir: str, agent_fn: Callable[[str], str], parallelism: int) -> DataFrame:
    """How the answers of another version of the agent differ from the recorded ones.

    Asks the last answered question of each store key again, each distinct question once.
    The similarity of two answers is the share of their distinct words that both have.
    Writes ``comparison``.

    Columns: cache_key, old_answer, outcome (answered, empty_answer or ai_error),
    new_answer and similarity, both null unless answered.
    """
    catalog = reply_jobs.answer_catalog(spark, base_dir)
    old = catalog.select("cache_key", text.strip_ws("question").alias("question"), F.col("answer").alias("old_answer")).where("question != ''")
    old = keep(spark, "compare_agent_versions", {"recorded": old})["recorded"]
    replies = enrich.generate_answers(old, agent_fn, parallelism)
    # Kept before it is used, so that a retried call cannot change the answers.
    replies = keep(spark, "compare_agent_versions", {"replies": replies})["replies"]
    new = answers.assemble_answers(replies, ["question", "error"])
    outcome = F.when(F.col("error").isNotNull(), answering.AI_ERROR).when(F.col("answer") == "", answering.EMPTY_ANSWER).otherwise("answered")
    answered = F.col("outcome") == "answered"
    alike = reply_jobs.word_similarity(reply_jobs.distinct_words("old_answer"), reply_jobs.distinct_words("answer"))
    compared = old.join(new.withColumn("outcome", outcome), "question").select(
        "cache_key", "old_answer", "outcome", F.when(answered, F.col("answer")).alias("new_answer"), F.when(answered, alike).alias("similarity")
    )
    return keep(spark, "compare_agent_versions", {"comparison": compared})["comparison"]
