"""Declared schemas of the raw tables and readers that apply them.

Reading with a declared schema skips inference and fails fast on a drifted file.
Every reader returns a lazy DataFrame, so Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "speech_hooks": "hook_id bigint, received_at timestamp, host string, path string, body string",
    "audio_fetches": "fetch_id bigint, fetched_at timestamp, host string, url string, user_agent string",
    "agent_replies": (
        "reply_id bigint, fetch_id bigint, requested_at timestamp, question string, "
        "http_status int, body string, error string"
    ),
    "tts_renders": (
        "render_id bigint, reply_id bigint, requested_at timestamp, voice_id string, "
        "status int, audio binary, error string"
    ),
    "response_store": (
        "cache_key string, audio binary, written_at timestamp, expires_at timestamp, "
        "source_request_id bigint, batch_id bigint"
    ),
    "service_log": "instance string, value string",
    "hangup_phrases": "phrase string",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def distinct_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Count repeated captures once: rows equal in ``id_col`` are copies.

    ``dropDuplicates`` on the id hash-partitions on an evenly spread id and
    removes copies map-side first, so it scales with no hot key.
    """
    return df.dropDuplicates([id_col])
