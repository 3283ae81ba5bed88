"""Calls: a caller's turns grouped until a hang-up or a silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnwise.operators import timeline
from turnwise.operators.routing import HANGUP

# Width of the time buckets that split a caller's timeline across tasks.
DEFAULT_BUCKET_SECONDS = 3600


def sessionize_calls(
    turns: DataFrame, gap_seconds: int, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Number each caller's calls and the turns within them.

    ``turns`` needs request_id, ts, caller and action. Per caller, in (ts,
    request_id) order, a call starts at the first turn, after a 'hangup' turn,
    and at a turn at least ``gap_seconds`` after the previous one. Adds
    ``call_no`` (from 1 per caller) and ``turn`` (from 1 per call).

    A caller's timeline is cut into ``bucket_seconds`` buckets, so no task holds
    all of a hot caller's turns. Whether a turn starts a call depends only on the
    turn before it, so one window per (caller, bucket) decides every turn but a
    bucket's first; a per-bucket summary (first and last turn, counts, last
    start), scanned per caller, decides those and carries call numbers and
    positions across bucket edges.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    df = turns.withColumn("_bucket", timeline.time_bucket("ts", bucket_seconds)).repartition("caller", "_bucket")
    w = Window.partitionBy("caller", "_bucket").orderBy("ts", "request_id")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    prev_ts = F.lag("ts").over(w)
    prev_action = F.lag("action").over(w)
    local = df.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_start",
        F.coalesce(
            (prev_action == F.lit(HANGUP)) | ((F.unix_micros("ts") - F.unix_micros(prev_ts)) >= gap), F.lit(False)
        ),
    )
    local = local.withColumn("_ls", F.sum(F.col("_start").cast("int")).over(run)).withColumn(
        "_lm", F.max(F.when(F.col("_start"), F.col("_rn"))).over(run)
    )

    summary = local.groupBy("caller", "_bucket").agg(
        F.min(F.struct("ts", "request_id")).alias("_first"),
        F.max(F.struct("ts", "request_id", "action")).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("_start").cast("int")).alias("_s"),
        F.max(F.when(F.col("_start"), F.col("_rn"))).alias("_m"),
    )
    ws = Window.partitionBy("caller").orderBy("_bucket")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("_last").over(ws)
    summary = summary.withColumn(
        "_first_start",
        prev_last.isNull()
        | (prev_last["action"] == F.lit(HANGUP))
        | ((F.unix_micros(F.col("_first.ts")) - F.unix_micros(prev_last["ts"])) >= gap),
    )
    summary = summary.withColumn("_starts", F.col("_s") + F.col("_first_start").cast("long")).withColumn(
        "_rows_before", F.coalesce(F.sum("_n").over(before), F.lit(0))
    ).withColumn("_starts_before", F.coalesce(F.sum("_starts").over(before), F.lit(0)))
    summary = summary.withColumn(
        "_last_start",
        F.coalesce(
            F.col("_rows_before") + F.col("_m"), F.when(F.col("_first_start"), F.col("_rows_before") + 1)
        ),
    ).withColumn("_last_start_before", F.max("_last_start").over(before))
    summary = summary.select(
        "caller", "_bucket", "_first_start", "_rows_before", "_starts_before", "_last_start_before"
    )

    out = local.join(summary, ["caller", "_bucket"])
    rank = F.col("_rows_before") + F.col("_rn")
    start_rank = F.greatest(
        F.col("_rows_before") + F.col("_lm"),
        F.when(F.col("_first_start"), F.col("_rows_before") + 1),
        F.col("_last_start_before"),
    )
    call_no = F.col("_starts_before") + F.col("_first_start").cast("long") + F.col("_ls")
    return out.withColumn("call_no", call_no.cast("long")).withColumn(
        "turn", (rank - start_rank + 1).cast("int")
    ).drop(
        "_bucket", "_rn", "_start", "_ls", "_lm", "_first_start", "_rows_before", "_starts_before", "_last_start_before"
    )
