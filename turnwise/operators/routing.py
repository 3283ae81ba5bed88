"""Routing of speech turns: hang-up phrases, reply decisions and audio URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwise.functions import text

HANGUP = "hangup"
ANSWER = "answer"
PLAY = "play"


def load_phrases(phrases: DataFrame) -> list[str]:
    """The hang-up phrases as a list.

    The table is configuration that people write, so its size does not follow the
    traffic. The phrases become a literal array inside the plan, so every task
    matches them locally with no join.
    """
    rows = phrases.select("phrase").where(F.col("phrase").isNotNull()).distinct().collect()
    return sorted(r["phrase"] for r in rows)


def _phrase_array(phrases: list[str]) -> Column:
    if not phrases:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(p) for p in phrases])


def matched_phrases(text_col, phrases: list[str]) -> Column:
    """The phrases that occur in the lower-cased text (no word boundaries)."""
    lowered = F.coalesce(text.simple_lower(text_col), F.lit(""))
    return F.filter(_phrase_array(phrases), lambda p: F.contains(lowered, p))


def is_hangup(text_col, phrases: list[str]) -> Column:
    lowered = F.coalesce(text.simple_lower(text_col), F.lit(""))
    return F.exists(_phrase_array(phrases), lambda p: F.contains(lowered, p))


def route_utterances(utterances: DataFrame, phrases: list[str]) -> DataFrame:
    """Add ``action``: 'hangup' if the text contains a phrase, else 'answer'."""
    return utterances.withColumn(
        "action", F.when(is_hangup(F.col("text"), phrases), F.lit(HANGUP)).otherwise(F.lit(ANSWER))
    )


def audio_url(host, question) -> Column:
    """https://<host>/audio?question=<escaped question>; NULL if host is NULL."""
    return F.concat(F.lit("https://"), host, F.lit("/audio?question="), text.query_escape(question))


def reply_decisions(utterances: DataFrame, phrases: list[str]) -> DataFrame:
    """Each webhook's reply: 'bad_request', 'hangup' or 'play' with its audio URL."""
    reply = (
        F.when(F.col("error").isNotNull(), F.lit("bad_request"))
        .when(is_hangup(F.col("text"), phrases), F.lit(HANGUP))
        .otherwise(F.lit(PLAY))
    )
    return utterances.select("request_id", reply.alias("reply"), "host", "text").select(
        "request_id",
        "reply",
        F.when(F.col("reply") == PLAY, audio_url(F.col("host"), F.col("text"))).alias("audio_url"),
    )


def key_questions(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Keep rows with a non-blank question and add ``question`` (trimmed) and ``cache_key``."""
    q = text.strip_ws(F.col(text_col))
    return (
        df.withColumn("question", q)
        .where(F.coalesce(F.col("question") != F.lit(""), F.lit(False)))
        .withColumn("cache_key", text.store_key(F.col("question")))
    )


def build_audio_requests(routed: DataFrame) -> DataFrame:
    """Keep 'answer' turns and add the ``audio_url`` their reply plays."""
    return routed.where(F.col("action") == ANSWER).withColumn("audio_url", audio_url(F.col("host"), F.col("text")))
