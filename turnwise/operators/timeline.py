"""Ordered scans over a partition key's timeline that stay parallel under skew.

A window partitioned only by an entity (a caller, a key) sends all of a hot
entity's rows to one task. Here the timeline is cut into time buckets: windows run
per (entity, bucket), and what crosses bucket edges (the previous row, running
counts) comes from a per-bucket summary, which is small and is itself scanned per
entity. Results equal those of a single window over the whole entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts_col: str, bucket_seconds: int) -> Column:
    """Bucket number of a timestamp: whole ``bucket_seconds`` since the epoch."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def with_previous(
    df: DataFrame,
    part: list[str],
    bucket: str,
    order: list[str],
    carry: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add the previous row's ``carry`` columns and the 1-based rank in ``part``.

    Rows are ordered by ``order`` within each ``part``; ``bucket`` must be
    non-decreasing in that order. Adds ``<prefix><col>`` for each carried column
    (NULL on a part's first row) and ``_rank``.
    """
    # One explicit shuffle on (part, bucket); the window and the summary both
    # read it, so the input is computed once.
    df = df.repartition(*part, bucket)
    w = Window.partitionBy(*part, bucket).orderBy(*order)
    local = df.withColumn("_rn", F.row_number().over(w))
    for c in carry:
        local = local.withColumn(prefix + c, F.lag(c).over(w))

    last = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias("_c_" + c) for c in carry]))
    summary = df.groupBy(*part, bucket).agg(last.alias("_last"), F.count(F.lit(1)).alias("_n"))
    ws = Window.partitionBy(*part).orderBy(bucket)
    summary = summary.select(
        *part,
        bucket,
        F.lag("_last").over(ws).alias("_prev_last"),
        F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    out = local.join(summary, on=[*part, bucket], how="inner")
    for c in carry:
        out = out.withColumn(
            prefix + c, F.when(F.col("_rn") == 1, F.col("_prev_last")["_c_" + c]).otherwise(F.col(prefix + c))
        )
    return out.withColumn("_rank", F.col("_before") + F.col("_rn")).drop("_rn", "_prev_last", "_before")


def with_running(
    df: DataFrame,
    part: list[str],
    bucket: str,
    order: list[str],
    sums: dict[str, str] | None = None,
    maxes: dict[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima (current row included) over each ``part``.

    ``sums`` and ``maxes`` map an output name to an input column; NULL inputs are
    ignored, and a running max with no input yet is NULL.
    """
    sums = sums or {}
    maxes = maxes or {}
    w = Window.partitionBy(*part, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df
    for out, src in sums.items():
        local = local.withColumn("_ls_" + out, F.coalesce(F.sum(src).over(w), F.lit(0)))
    for out, src in maxes.items():
        local = local.withColumn("_lm_" + out, F.max(src).over(w))

    aggs = [F.coalesce(F.sum(src), F.lit(0)).alias("_bs_" + out) for out, src in sums.items()]
    aggs += [F.max(src).alias("_bm_" + out) for out, src in maxes.items()]
    summary = df.groupBy(*part, bucket).agg(*aggs)
    ws = Window.partitionBy(*part).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.coalesce(F.sum("_bs_" + out).over(ws), F.lit(0)).alias("_cs_" + out) for out in sums]
    cols += [F.max("_bm_" + out).over(ws).alias("_cm_" + out) for out in maxes]
    summary = summary.select(*part, bucket, *cols)

    out_df = local.join(summary, on=[*part, bucket], how="inner")
    for out in sums:
        out_df = out_df.withColumn(out, F.col("_cs_" + out) + F.col("_ls_" + out)).drop("_cs_" + out, "_ls_" + out)
    for out in maxes:
        out_df = out_df.withColumn(out, F.greatest(F.col("_cm_" + out), F.col("_lm_" + out))).drop(
            "_cm_" + out, "_lm_" + out
        )
    return out_df
