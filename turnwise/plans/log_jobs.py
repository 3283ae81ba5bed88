"""Log jobs: monitoring from the service's own log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from turnwise.plans.common import Inputs, utc_day


def log_kind_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log events per UTC hour, instance and kind."""
    e = Inputs(spark, base_dir).log_events().where(F.col("ts").isNotNull())
    return e.groupBy(F.date_trunc("hour", "ts").alias("hour"), "instance", "kind").agg(F.count(F.lit(1)).alias("lines"))


def log_hit_ratio_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily cache hit ratio as logged: hits / (hits + misses)."""
    e = Inputs(spark, base_dir).log_events().where(F.col("kind").isin("hit", "miss") & F.col("ts").isNotNull())
    agg = e.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.when(F.col("kind") == "hit", 1)).alias("hits"),
        F.count(F.when(F.col("kind") == "miss", 1)).alias("misses"),
    )
    return agg.withColumn("hit_ratio", (F.col("hits") / (F.col("hits") + F.col("misses"))).cast("double"))


def log_capture_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day with logged utterances: logged vs captured well-formed speech webhooks."""
    inp = Inputs(spark, base_dir)
    logged = inp.log_events().where((F.col("kind") == "utterance") & F.col("ts").isNotNull()).groupBy(
        utc_day("ts").alias("day")
    ).agg(F.count(F.lit(1)).alias("logged"))
    captured = inp.utterances().where(F.col("error").isNull()).groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("captured")
    )
    return logged.join(captured, "day", "left").select(
        "day", "logged", F.coalesce("captured", F.lit(0)).alias("captured"),
        (F.col("logged") - F.coalesce("captured", F.lit(0))).alias("difference"),
    )


# Kinds that end the handling of a logged cache miss.
MISS_ENDINGS = ["stored", "ai_error", "tts_error"]


def log_miss_outcomes(spark: SparkSession, base_dir: str, window_seconds: int = 120) -> DataFrame:
    """Tie each logged cache miss to what ended it, from the log alone.

    Log lines carry no request id. A miss of question q on an instance ends
    with 'stored' if that instance logs 'Cached response for: q' within
    ``window_seconds``; otherwise with the first 'ai_error' or 'tts_error' line
    of the instance in that window; otherwise it is 'unresolved'. Lines are
    grouped by (instance, time bucket of the window's width), each bucket also
    holding the next bucket's lines, so a search never leaves its group.

    Columns: instance, ts, question, outcome, resolved_at, seconds.
    """
    e = Inputs(spark, base_dir).log_events().where(F.col("ts").isNotNull())
    width = window_seconds * 1_000_000
    e = e.withColumn("_t", F.unix_micros("ts")).withColumn("_b", F.floor(F.col("_t") / F.lit(width)).cast("long"))
    misses = e.where(F.col("kind") == "miss").select(
        "instance", "_b", "_t", "ts", F.col("detail").alias("question"), F.lit(1).alias("_is_miss"),
        F.lit(None).cast("string").alias("_ek"),
    )
    # An ending line at bucket b is visible to misses of buckets b and b - 1.
    ends = e.where(F.col("kind").isin(MISS_ENDINGS)).select(
        "instance", F.explode(F.array(F.col("_b"), F.col("_b") - 1)).alias("_b"), "_t",
        F.lit(None).cast("timestamp").alias("ts"), F.col("detail").alias("question"), F.lit(0).alias("_is_miss"),
        F.col("kind").alias("_ek"),
    )

    def next_ending(rows: DataFrame, part: list[str]) -> F.Column:
        # Reverse time order: the nearest ending at or after a miss is the last
        # ending seen so far; at equal times endings sort before the miss.
        w = Window.partitionBy(*part).orderBy(F.col("_t").desc(), F.col("_is_miss").asc()).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return F.last(F.when(F.col("_is_miss") == 0, F.struct("_t", "_ek")), ignorenulls=True).over(w)

    stored = misses.unionByName(ends.where(F.col("_ek") == "stored"))
    stored = stored.withColumn("_s", next_ending(stored, ["instance", "_b", "question"])).where("_is_miss = 1")
    errors = misses.unionByName(ends.where(F.col("_ek") != "stored"))
    errors = errors.withColumn("_e", next_ending(errors, ["instance", "_b"])).where("_is_miss = 1")
    key = ["instance", "_t", "question"]
    in_window = lambda c: F.when((F.col(c + "._t") - F.col("_t")) <= width, F.col(c))
    found_s = stored.select(*key, in_window("_s").alias("_s")).dropDuplicates(key)
    found_e = errors.select(*key, in_window("_e").alias("_e")).dropDuplicates(key)
    out = misses.select(*key, "ts").join(found_s, key).join(found_e, key)
    outcome = (
        F.when(F.col("_s").isNotNull(), F.lit("stored"))
        .when(F.col("_e").isNotNull(), F.col("_e._ek"))
        .otherwise(F.lit("unresolved"))
    )
    resolved = F.coalesce(F.col("_s._t"), F.col("_e._t"))
    return out.select(
        "instance",
        "ts",
        "question",
        outcome.alias("outcome"),
        F.timestamp_micros(resolved).alias("resolved_at"),
        ((resolved - F.col("_t")) / F.lit(1_000_000.0)).alias("seconds"),
    )
