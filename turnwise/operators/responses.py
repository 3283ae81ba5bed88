"""The response store: history of writes, current view and as-of lookups.

A write is (cache_key, audio, written_at, expires_at, source_request_id,
batch_id). At time t a key's entry is its latest write with written_at <= t,
ordered by written_at, then source_request_id with NULL lowest. The entry serves a
request at t if its audio is non-empty and t < expires_at; a newer empty write
hides an older good one. Keys are compared byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwise.operators import timeline

DAY_SECONDS = 86_400
TTL_HOURS = 24

VIEW_COLUMNS = ["cache_key", "written_at", "expires_at", "source_request_id", "audio_length", "batch_id"]


def write_order(prefix: str = "") -> list[Column]:
    """Sort fields of a write: written_at, then source_request_id with NULL lowest."""
    src = F.col(prefix + "source_request_id")
    return [F.col(prefix + "written_at"), src.isNotNull(), F.coalesce(src, F.lit(0))]


def _latest_write_struct() -> Column:
    return F.max(
        F.struct(
            *[c.alias(f"_o{i}") for i, c in enumerate(write_order())],
            F.col("expires_at"),
            F.col("source_request_id"),
            F.octet_length("audio").cast("int").alias("audio_length"),
            F.col("batch_id"),
        )
    )


def current_view(history: DataFrame) -> DataFrame:
    """One row per key: its latest write, regardless of expiry.

    A max over a struct is a partial (map-side) aggregate, so a hot key costs
    one row per task before the shuffle. Columns: cache_key, written_at,
    expires_at, source_request_id, audio_length, batch_id.
    """
    agg = history.groupBy("cache_key").agg(_latest_write_struct().alias("w"))
    return agg.select(
        "cache_key",
        F.col("w._o0").alias("written_at"),
        "w.expires_at",
        "w.source_request_id",
        "w.audio_length",
        "w.batch_id",
    )


def live_as_of(history: DataFrame, as_of) -> DataFrame:
    """Entries live at ``as_of``: each key's latest write at or before it, unexpired."""
    t = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    view = current_view(history.where(F.col("written_at") <= t))
    return view.where(t < F.col("expires_at"))


def write_spans(history: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """For each key and distinct write time, the winning write and how long it is latest.

    Returns cache_key, written_at, source_request_id, expires_at, audio_length,
    batch_id and ``until``: the next later write time of the key (NULL if none).
    The write is the key's entry for written_at <= t < until.
    """
    per_time = history.groupBy("cache_key", "written_at").agg(
        F.max(
            F.struct(
                F.col("source_request_id").isNotNull().alias("_h"),
                F.coalesce("source_request_id", F.lit(0)).alias("_s"),
                "source_request_id",
                "expires_at",
                F.octet_length("audio").cast("int").alias("audio_length"),
                "batch_id",
            )
        ).alias("w")
    )
    per_time = per_time.select(
        "cache_key", "written_at", "w.source_request_id", "w.expires_at", "w.audio_length", "w.batch_id"
    )
    # The next write time, found as the previous row of a reversed timeline so the
    # bucketed scan can carry it across bucket edges.
    rev = per_time.withColumn("_neg", -F.unix_micros("written_at")).withColumn(
        "_b", -timeline.time_bucket("written_at", bucket_seconds)
    )
    out = timeline.with_previous(rev, ["cache_key"], "_b", ["_neg"], ["written_at"], prefix="_next_")
    return out.withColumnRenamed("_next_written_at", "until").drop("_neg", "_b", "_rank")


def serving_spans(history: DataFrame) -> DataFrame:
    """Time spans in which a key's entry serves requests: [start, end).

    A span is [written_at, min(until, expires_at)) of a non-empty write.
    """
    spans = write_spans(history)
    end = F.least(F.coalesce(F.col("until"), F.col("expires_at")), F.col("expires_at"))
    return spans.where((F.col("audio_length") > 0)).select(
        "cache_key",
        F.col("written_at").alias("start"),
        end.alias("end"),
        "written_at",
        "source_request_id",
        "audio_length",
    ).where(F.col("start") < F.col("end"))


def _explode_days(spans: DataFrame, start: str, end: str, lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    """One row per UTC day that a span [start, end) overlaps, in column ``_day``.

    ``lo`` and ``hi`` (epoch microseconds) clip spans to the times that are
    probed, so a far-off expiry does not multiply rows.
    """
    s = F.unix_micros(F.col(start))
    e = F.unix_micros(F.col(end)) - 1
    if lo is not None:
        s = F.greatest(s, lo)
    if hi is not None:
        e = F.least(e, hi)
    day_us = F.lit(DAY_SECONDS * 1_000_000)
    clipped = spans.where(s <= e)
    return clipped.withColumn(
        "_day", F.explode(F.sequence(F.floor(s / day_us).cast("long"), F.floor(e / day_us).cast("long")))
    )


def lookup(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Left as-of join of keyed requests to the store, limited by expiry.

    ``requests`` needs request_id, ts and cache_key. Adds ``hit`` and, for hits,
    the serving write's written_at, source_request_id and audio_length.

    Serving spans of a key never overlap, so each request matches at most one.
    Spans are cut into UTC days and joined on (key, day): an equi-join that Spark
    can broadcast when the span side is small or shuffle with skew splitting
    when it is not, and that spreads a hot key over its days.
    """
    # Spans only matter where requests are; clip them to the requests' time range.
    span = requests.select(
        F.struct(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi"))
    ).scalar()
    spans = _explode_days(serving_spans(history), "start", "end", span["lo"], span["hi"]).select(
        F.col("cache_key").alias("_k"),
        "_day",
        "start",
        "end",
        F.col("written_at").alias("hit_written_at"),
        F.col("source_request_id").alias("hit_source_request_id"),
        F.col("audio_length").alias("hit_audio_length"),
    )
    req = requests.withColumn("_day", F.floor(F.unix_seconds("ts") / DAY_SECONDS).cast("long"))
    cond = (
        (req["cache_key"] == spans["_k"])
        & (req["_day"] == spans["_day"])
        & (spans["start"] <= req["ts"])
        & (req["ts"] < spans["end"])
    )
    joined = req.join(spans, cond, "left")
    return joined.select(
        *[req[c] for c in requests.columns],
        spans["_k"].isNotNull().alias("hit"),
        "hit_written_at",
        "hit_source_request_id",
        "hit_audio_length",
    )


def batch_writes(outcomes: DataFrame, audio: DataFrame, batch_id: int, ttl_hours: int = TTL_HOURS) -> DataFrame:
    """Store rows for one batch of generated answers (non-empty audio only)."""
    return (
        outcomes.where(F.col("written"))
        .join(audio, "request_id")
        .select(
            "cache_key",
            "audio",
            F.col("ts").alias("written_at"),
            (F.col("ts") + F.expr(f"INTERVAL {ttl_hours} HOURS")).alias("expires_at"),
            F.col("request_id").alias("source_request_id"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
    )


def masked_writes(history: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Empty writes that hide an older write that would still be serving.

    For each distinct empty write e, the latest earlier (by write order)
    non-empty write g of its key with e.written_at < g.expires_at.

    A bucketed running max over each key's writes gives, at e, the latest
    earlier non-empty write g* and the largest expiry of all earlier non-empty
    writes. If g* is still valid it is the answer; if no earlier expiry reaches
    e, there is none. Only the rare rest (g* expired while an older write is
    still valid, possible only when expiries are not in write order) is solved
    by joining e to the spans of valid writes cut into days.
    """
    rows = history.select(
        "cache_key", "written_at", "expires_at", "source_request_id", "batch_id",
        (F.octet_length("audio") > 0).alias("_good"),
    ).distinct()
    src = F.col("source_request_id")
    rows = rows.withColumns(
        {
            "_wt": F.unix_micros("written_at"),
            "_has": src.isNotNull(),
            "_sv": F.coalesce(src, F.lit(0)),
            "_b": timeline.time_bucket("written_at", bucket_seconds),
        }
    )
    # Equal write order: empty rows sort first, so a tied good row is not "earlier".
    order = ["_wt", "_has", "_sv", "_good"]
    g_struct = F.when(F.col("_good"), F.struct("_wt", "_has", "_sv", F.unix_micros("expires_at").alias("exp"), "written_at"))
    rows = rows.withColumns({"_g": g_struct, "_gexp": F.when(F.col("_good"), F.unix_micros("expires_at"))})
    scanned = timeline.with_running(rows, ["cache_key"], "_b", order, maxes={"_last_good": "_g", "_max_exp": "_gexp"})
    empty = scanned.where(~F.col("_good"))
    found = empty.where(F.col("_last_good.exp") > F.col("_wt")).select(
        "cache_key", "written_at", "source_request_id", "batch_id",
        F.col("_last_good.written_at").alias("hidden_written_at"),
    )
    rest = empty.where(
        ~F.coalesce(F.col("_last_good.exp") > F.col("_wt"), F.lit(False))
        & F.coalesce(F.col("_max_exp") > F.col("_wt"), F.lit(False))
    ).select("cache_key", "written_at", "source_request_id", "batch_id")
    return found.unionByName(_masked_by_join(rest, rows.where("_good")))


def _masked_by_join(empty: DataFrame, good: DataFrame) -> DataFrame:
    """Exact search for the rare empty writes whose latest earlier good write has expired."""
    empty = empty.withColumn("_day", F.floor(F.unix_seconds("written_at") / DAY_SECONDS).cast("long"))
    span = empty.select(
        F.struct(F.min(F.unix_micros("written_at")).alias("lo"), F.max(F.unix_micros("written_at")).alias("hi"))
    ).scalar()
    good = _explode_days(
        good.where(F.col("written_at") < F.col("expires_at")), "written_at", "expires_at", span["lo"], span["hi"]
    ).select(
        F.col("cache_key").alias("_k"), "_day", F.col("written_at").alias("g_written_at"),
        F.col("source_request_id").alias("g_src"), F.col("expires_at").alias("g_expires_at"),
    )
    e_src = F.coalesce(empty["source_request_id"], F.lit(0))
    g_src = F.coalesce(good["g_src"], F.lit(0))
    earlier = (good["g_written_at"] < empty["written_at"]) | (
        (good["g_written_at"] == empty["written_at"])
        & (
            (good["g_src"].isNull() & empty["source_request_id"].isNotNull())
            | (good["g_src"].isNotNull() & empty["source_request_id"].isNotNull() & (g_src < e_src))
        )
    )
    cond = (
        (empty["cache_key"] == good["_k"]) & (empty["_day"] == good["_day"]) & earlier
        & (empty["written_at"] < good["g_expires_at"])
    )
    pairs = empty.join(good, cond, "inner")
    best = F.max(F.struct(good["g_written_at"], good["g_src"].isNotNull(), g_src))
    return pairs.groupBy(
        empty["cache_key"], empty["written_at"], empty["source_request_id"], empty["batch_id"]
    ).agg(best["g_written_at"].alias("hidden_written_at"))
