"""Erasing a caller from the recorded tables on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.functions import forms, logs
from turnwise.operators.linking import link_turns_to_fetches
from turnwise.plans.common import Inputs, keep

MONITORING_LINE = "+15550100000"


def without_caller(spark: SparkSession, base_dir: str, caller: str) -> dict[str, DataFrame]:
    """The recorded tables without a caller's rows, each written once.

    A caller's rows are their webhooks on any path, the fetches of the answers to their
    questions, what the agent and the speech service made for these fetches, what that
    put into the store, and the log lines that quote the caller. A fetch goes even if
    another caller's turn led to it too. All other rows stay as they are.
    """
    inp = Inputs(spark, base_dir)
    hooks, fetches, log = inp.raw("speech_hooks"), inp.raw("audio_fetches"), inp.raw("service_log")
    turns = inp.turns().where(F.col("caller") == caller)
    links = link_turns_to_fetches(turns, inp.requests(), fetches).where("fetch_id is not null")
    erased = keep(spark, "erase_caller_data", {"fetches": links.select("fetch_id").distinct()})["fetches"]
    replies = inp.raw("agent_replies")
    replies_erased = replies.join(erased, "fetch_id", "left_semi").select("reply_id").distinct()

    sender = forms.first_value(forms.decoded_pairs("body", skip_malformed=True, names=["From"]), "From")
    quoted = (F.col("_kind") == "utterance") & (F.col("_caller") == caller)
    lines = logs.parse_log_lines(log.select("*", F.col("value").alias("_line")), "_line")
    lines = lines.withColumnsRenamed({"kind": "_kind", "caller": "_caller"})
    kept = {
        "speech_hooks": hooks.where(sender != caller),
        "audio_fetches": fetches.join(erased, "fetch_id", "left_anti"),
        "agent_replies": replies.join(erased, "fetch_id", "left_anti"),
        "tts_renders": inp.raw("tts_renders").join(replies_erased, "reply_id", "left_anti"),
        "response_store": inp.raw("response_store").join(erased.toDF("source_request_id"), "source_request_id", "left_anti"),
        "service_log": lines.where(~F.coalesce(quoted, F.lit(False))),
    }
    return keep(spark, "erase_caller_data", {name: rows.select(*inp.raw(name).columns) for name, rows in kept.items()})


def erase_caller_data(spark: SparkSession, base_dir: str, caller: str = MONITORING_LINE) -> DataFrame:
    """Write the recorded tables without a caller's rows; count what was erased and kept.

    Columns: table_name, erased, kept. Repeated rows count each time.
    """
    inp, counts = Inputs(spark, base_dir), None
    for name, rows in without_caller(spark, base_dir, caller).items():
        both = rows.select(F.lit(True).alias("kept")).unionAll(inp.raw(name).select(F.lit(False)))
        kept = F.count_if("kept")
        n = both.agg((F.count_if(~F.col("kept")) - kept).alias("erased"), kept.alias("kept")).select(F.lit(name).alias("table_name"), "*")
        counts = n if counts is None else counts.unionByName(n)
    return counts
