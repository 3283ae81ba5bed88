"""Time-to-live deduplication of keyed requests.

Per key, in (ts, request_id) order, a request 'fill's the store unless an earlier
fill f covers it (f.ts <= ts < f.ts + ttl), in which case it is a 'hit' of f.
Hits do not extend the window. This is a recurrence over fills, not over rows: a
gap test against the previous row gives wrong answers. ``fills`` finds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.operators.fills import SLOTS, fill_counts, with_fills

FILL = "fill"
HIT = "hit"
HOUR_US = 3_600_000_000


def _keyed(requests: DataFrame, keep: list[str]) -> DataFrame:
    return requests.where(F.col("cache_key").isNotNull()).select(
        F.col("cache_key").alias("chain"),
        F.unix_micros("ts").alias("t"),
        F.col("request_id").alias("id"),
        F.lit(True).alias("can"),
        F.lit(None).cast("int").alias("size"),
        *keep,
    )


def dedup_within_ttl(requests: DataFrame, ttl_hours: float = 24, slots: int = SLOTS, keep: list[str] | None = None) -> DataFrame:
    """Mark each keyed request 'fill' or 'hit' with its covering fill's id.

    ``requests`` needs request_id, ts and cache_key (NULL keys are dropped). ``slots``
    is the number of time slots in one time-to-live; it changes the work, not the result.
    Returns request_id, cache_key, status, source_request_id and the columns named in ``keep``.
    """
    return with_fills(_keyed(requests, keep or []), int(ttl_hours * HOUR_US), slots).select(
        F.col("id").alias("request_id"),
        F.col("chain").alias("cache_key"),
        F.when(F.col("fill.id") == F.col("id"), FILL).otherwise(HIT).alias("status"),
        F.col("fill.id").alias("source_request_id"),
        *(keep or []),
    )


def ttl_fill_counts(requests: DataFrame, ttl_hours: list[int], slots: int = SLOTS) -> DataFrame:
    """Fills and hits that each time-to-live would give, counted in one pass for all."""
    counts = fill_counts(_keyed(requests, []), [int(h * HOUR_US) for h in ttl_hours], slots)
    return counts.select((F.col("ttl_us") / F.lit(HOUR_US)).cast("int").alias("ttl_hours"), "fills", "hits")
