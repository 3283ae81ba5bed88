"""Parsing of the service's free-text log lines into typed events.

Each line is ``yyyy/MM/dd HH:mm:ss <message>``; messages often start with an emoji.
After any leading non-ASCII code points (emoji, variation selectors) and spaces,
the first matching message prefix decides the kind. A line without a valid leading time is kind
``other`` with the whole line as detail.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Message prefixes and the event kind each one marks, in matching order.
# 'Received from ' and 'Calling ' need a separator as well (see parse_log_value).
KIND_PREFIXES = [
    ("Received from ", "utterance"),
    ("Redis cache hit: ", "hit"),
    ("Cache miss: ", "miss"),
    ("Error calling Python AI: ", "ai_error"),
    ("TTS error: ", "tts_error"),
    ("Redis SET error: ", "store_error"),
    ("Cached response for: ", "stored"),
    ("JSON parse error: ", "parse_error"),
    ("Calling ", "tts_call"),
]
UTTERANCE_SEPARATOR = ": "
TTS_CALL_SEPARATOR = " with text: "
LOG_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"

_TIME_RE = r"^(\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}) "


def _after(c: Column, sep: str) -> Column:
    """Text after the first ``sep`` (caller checks that it occurs)."""
    return c.substr(F.instr(c, sep) + F.lit(len(sep)), F.lit(1 << 30))


def parse_log_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ts, kind, caller and detail parsed from each line's ``value_col``.

    Built in steps so each intermediate (time stamp, message, prefix) is
    computed once per row.
    """
    v = F.col(value_col)
    prefix_re = "^(" + "|".join(re.escape(p) for p, _ in KIND_PREFIXES) + ")"
    kind_of = F.lit("other")
    for prefix, name in reversed(KIND_PREFIXES):
        kind_of = F.when(F.col("_prefix") == prefix, F.lit(name)).otherwise(kind_of)
    sep_ok = (
        F.when(F.col("_kind0") == "utterance", F.instr("_rest", UTTERANCE_SEPARATOR) > 0)
        .when(F.col("_kind0") == "tts_call", F.instr("_rest", TTS_CALL_SEPARATOR) > 0)
        .otherwise(F.lit(True))
    )
    detail = (
        F.when(F.col("_kind") == "utterance", _after(F.col("_rest"), UTTERANCE_SEPARATOR))
        .when(F.col("_kind") == "tts_call", _after(F.col("_rest"), TTS_CALL_SEPARATOR))
        .when(F.col("_kind") == "other", F.col("_message"))
        .otherwise(F.col("_rest"))
    )
    out = (
        lines.withColumn("ts", F.try_to_timestamp(F.nullif(F.regexp_extract(v, _TIME_RE, 1), F.lit("")), F.lit(LOG_TIME_FORMAT)))
        .withColumn(
            "_message",
            F.when(
                F.col("ts").isNotNull(),
                F.regexp_replace(F.regexp_replace(v.substr(F.lit(21), F.lit(1 << 30)), r"^[^\x00-\x7F]+", ""), r"^ +", ""),
            ),
        )
        .withColumn("_prefix", F.regexp_extract("_message", prefix_re, 1))
        .withColumn("_rest", F.col("_message").substr(F.length("_prefix") + 1, F.lit(1 << 30)))
        .withColumn("_kind0", kind_of)
        .withColumn("_kind", F.when(sep_ok, F.col("_kind0")).otherwise(F.lit("other")))
        .withColumn("kind", F.when(F.col("ts").isNull(), F.lit("other")).otherwise(F.col("_kind")))
        .withColumn(
            "caller",
            F.when(F.col("_kind") == "utterance", F.substring_index(F.col("_rest"), UTTERANCE_SEPARATOR, 1)),
        )
        .withColumn("detail", F.when(F.col("ts").isNull(), v).otherwise(detail))
    )
    return out.drop("_message", "_prefix", "_rest", "_kind0", "_kind")
