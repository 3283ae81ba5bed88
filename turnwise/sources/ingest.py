"""Decoders of captured webhooks, audio fetch URLs and service log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions import forms, logs, text

SPEECH_PATH = "/speech-result"
VOICE_PATH = "/voice"
BAD_REQUEST = "bad_request"
MISSING_QUESTION = "missing_question"


def decode_webhooks(hooks: DataFrame) -> DataFrame:
    """Decode every webhook body: error, caller, text and the CallSid.

    Returns the input columns plus ``error`` ('bad_request' if any pair is
    malformed), ``caller`` (first From), ``text`` (first SpeechResult, trimmed)
    and ``call_sid`` (first CallSid, NULL if absent). Decoded fields are NULL on
    malformed rows.
    """
    pairs = forms.decoded_pairs("body", names=["From", "SpeechResult", "CallSid"])
    bad = forms.has_malformed_pair("body")
    return (
        hooks.withColumn("_bad", bad)
        .withColumn("_pairs", F.when(~F.col("_bad"), pairs))
        .withColumn("error", F.when(F.col("_bad"), F.lit(BAD_REQUEST)))
        .withColumn("caller", F.when(~F.col("_bad"), forms.first_value(F.col("_pairs"), "From")))
        .withColumn("text", F.when(~F.col("_bad"), text.strip_ws(forms.first_value(F.col("_pairs"), "SpeechResult"))))
        .withColumn("call_sid", forms.first_value(F.col("_pairs"), "CallSid", default=None))
        .drop("_bad", "_pairs")
    )


def ingest_utterances(hooks: DataFrame) -> DataFrame:
    """Speech-result webhooks as utterances (one row per distinct hook_id).

    Columns: request_id, ts, caller, host, text, error. Malformed forms keep their
    row with error 'bad_request' and NULL caller and text.
    """
    speech = hooks.filter(F.col("path") == SPEECH_PATH).select("hook_id", "received_at", "host", "body")
    decoded = decode_webhooks(speech.dropDuplicates(["hook_id"]))
    return decoded.select(
        F.col("hook_id").alias("request_id"),
        F.col("received_at").alias("ts"),
        "caller",
        "host",
        "text",
        "error",
    )


def decode_audio_requests(fetches: DataFrame, *more: str) -> DataFrame:
    """Question requests from fetch URLs, one per input row (no deduplication).

    The question is the first well-formed ``question`` parameter of the URL's
    query, trimmed; malformed pairs are skipped. Blank questions get error
    'missing_question' and no key. Columns: request_id, ts, question, cache_key,
    error, then the columns of ``fetches`` named in ``more``.
    """
    pairs = forms.decoded_pairs(forms.query_string("url"), skip_malformed=True, names=["question"])
    q = text.strip_ws(forms.first_value(pairs, "question"))
    return fetches.select(
        F.col("fetch_id").alias("request_id"),
        F.col("fetched_at").alias("ts"),
        q.alias("question"),
        *more,
    ).select(
        "request_id",
        "ts",
        "question",
        F.when(F.col("question") != "", text.store_key(F.col("question"))).alias("cache_key"),
        F.when(F.col("question") == "", F.lit(MISSING_QUESTION)).alias("error"),
        *more,
    )


def ingest_audio_requests(fetches: DataFrame) -> DataFrame:
    """Audio fetches as question requests, one row per distinct fetch_id."""
    return decode_audio_requests(fetches.select("fetch_id", "fetched_at", "url").dropDuplicates(["fetch_id"]))


def ingest_service_log(lines: DataFrame) -> DataFrame:
    """Typed log events: instance, ts, kind, caller, detail (one per line)."""
    return logs.parse_log_lines(lines.select("instance", "value")).select("instance", "ts", "kind", "caller", "detail")
