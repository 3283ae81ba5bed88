"""Streaming jobs: each starts queries over a source folder and runs them to the end.

``source`` is a folder (or glob) of Parquet files in arrival order; ``out`` is a
folder owned by the job where it keeps checkpoints and output tables. Running a
job again with the same ``out`` resumes from the checkpoints: files already
processed are not read again and committed output is not repeated. Each job
returns its result table read back from the sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnwise.functions import text
from turnwise.operators import answering, calls, dedup, linking, routing
from turnwise.operators.batches import BatchTable
from turnwise.plans import answer_jobs
from turnwise.session import configure_session, path_exists
from turnwise.sources import ingest
from turnwise.streaming.arrivals import Arrivals, written
from turnwise.streaming.sources import DEFAULT_LATENESS, table_stream, to_parquet, write_once

HOUR_US = 3_600_000_000
MERGE_EVERY = 10
VIEW_ENTRY = (
    "cache_key string, w struct<written_at timestamp, _h boolean, _s bigint, expires_at timestamp, "
    "source_request_id bigint, audio_length int, batch_id bigint>"
)
LATENESS_US = 72 * HOUR_US
WEBHOOK = "request_id long, ts timestamp, question string, action string, error string, host string, path string, body string"
DECIDED = (
    "request_id long, ts timestamp, question string, cache_key string, outcome string, http_status int, source_request_id long, "
    "audio_length int, written boolean, render_id long, host string, path string, body string"
)


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()


def _run(rows: DataFrame, save: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand every micro-batch that has not been finished yet to ``save``."""
    _await(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(save).trigger(availableNow=True).start())


def _decoded_turns(hooks: DataFrame) -> DataFrame:
    return ingest.decode_webhooks(hooks).select(
        F.col("hook_id").alias("request_id"), F.col("received_at").alias("ts"), "caller", "host", "text", "error"
    )


def route_turns(
    spark: SparkSession, source: str, phrases: list[str], out: str, max_files: int | None = None
) -> DataFrame:
    """Decode and route speech turns as webhooks arrive; malformed ones go to quarantine.

    Every turn is kept however late it arrives, and a repeated capture of a hook id gives no
    second row however late the copy is. The ids seen are kept by the day of their webhooks;
    copies have the same day, so a micro-batch reads, and even lists, just the days that occur
    in it. Writes ``turns`` (request_id, ts, caller, action) and ``quarantine``.
    """
    configure_session(spark)
    hooks = table_stream(spark, source, "speech_hooks", max_files).where(F.col("path") == ingest.SPEECH_PATH)
    seen = Arrivals(spark, f"{out}/seen", "request_id long, ts timestamp")

    def save(batch: DataFrame, epoch: int) -> None:
        seen.add(batch.select(F.col("hook_id").alias("request_id"), F.col("received_at").alias("ts")), epoch)
        known = seen.earlier().select(F.col("request_id").alias("hook_id"))
        write_once(batch.dropDuplicates(["hook_id"]).join(known, "hook_id", "left_anti"), f"{out}/fresh/epoch={epoch}")
        decoded = _decoded_turns(spark.read.schema(batch.schema).parquet(f"{out}/fresh/epoch={epoch}"))
        turns = routing.route_utterances(decoded.where(F.col("error").isNull()), phrases)
        write_once(turns.select("request_id", "ts", "caller", "action"), f"{out}/turns/epoch={epoch}")
        write_once(decoded.where(F.col("error").isNotNull()), f"{out}/quarantine/epoch={epoch}")

    _run(hooks, save, f"{out}/_checkpoints/turns")
    return written(spark, f"{out}/turns", "request_id long, ts timestamp, caller string, action string")


def ingest_service_log(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Parse log lines as they are shipped into the ``log_events`` table."""
    configure_session(spark)
    lines = table_stream(spark, source, "service_log", max_files)
    events = ingest.ingest_service_log(lines)
    _await(to_parquet(events, f"{out}/log_events", f"{out}/_checkpoints/log_events"))
    return spark.read.parquet(f"{out}/log_events")


def ttl_dedup_requests(
    spark: SparkSession, source: str, out: str, ttl_hours: float = 24,
    max_files: int | None = None, lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Time-to-live deduplication of keyed fetch requests on a stream.

    Rows wait until the watermark passes them and are then decided in event-time order, for
    all keys at once. Only live fills are carried from one micro-batch to the next; a fill is
    dropped once it has expired. Repeated captures of a fetch_id count once.
    """
    configure_session(spark)
    fetches = table_stream(spark, source, "audio_fetches", max_files)
    waiting = Arrivals(spark, f"{out}/arrivals", "request_id long, ts timestamp, cache_key string", lateness)

    def save(batch: DataFrame, epoch: int) -> None:
        if not waiting.add(ingest.decode_audio_requests(batch), epoch):
            return
        due = waiting.due().where(F.col("cache_key").isNotNull()).dropDuplicates(["request_id"])
        if waiting.before.passed is not None:
            due = due.unionByName(written(spark, f"{out}/fills", "request_id long, ts timestamp, cache_key string", waiting.before.decided))
        write_once(dedup.dedup_within_ttl(due, ttl_hours, keep=["ts"]), f"{out}/marked/epoch={epoch}")
        marked = spark.read.parquet(f"{out}/marked/epoch={epoch}")
        fresh = marked if waiting.before.passed is None else marked.where(F.col("ts") >= F.timestamp_micros(F.lit(waiting.before.passed)))
        write_once(fresh.drop("ts"), f"{out}/decisions/epoch={epoch}")
        live = F.unix_micros("ts") + F.lit(int(ttl_hours * HOUR_US)) > F.lit(waiting.now.passed)
        write_once(marked.where((F.col("status") == dedup.FILL) & live).select("request_id", "ts", "cache_key"), f"{out}/fills/epoch={epoch}")

    _run(fetches, save, f"{out}/_checkpoints/decisions")
    return written(spark, f"{out}/decisions", "request_id long, cache_key string, status string, source_request_id long")


def sessionize_calls(
    spark: SparkSession, source: str, phrases: list[str], out: str, gap_seconds: int = 300,
    max_files: int | None = None, lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Number calls per caller as turns arrive and emit each call's turns when it ends.

    A call ends at a hang-up or once no turn can follow within the gap. Turns of open calls
    are carried to the next micro-batch; of ended calls only each caller's number of them is.
    """
    configure_session(spark)
    hooks = table_stream(spark, source, "speech_hooks", max_files).where(F.col("path") == ingest.SPEECH_PATH)
    turn = "request_id long, ts timestamp, caller string, action string"
    waiting = Arrivals(spark, f"{out}/arrivals", f"{turn}, error string", lateness)

    def save(batch: DataFrame, epoch: int) -> None:
        if not waiting.add(routing.route_utterances(_decoded_turns(batch), phrases), epoch):
            return
        turns = waiting.due().where(F.col("error").isNull()).drop("error").dropDuplicates(["request_id"])
        ended_before = spark.createDataFrame([], "caller string, calls long")
        if waiting.before.passed is not None:
            turns = turns.unionByName(written(spark, f"{out}/open", turn, waiting.before.decided))
            ended_before = written(spark, f"{out}/ended", "caller string, calls long", waiting.before.decided)
        write_once(calls.sessionize_calls(turns, gap_seconds), f"{out}/numbered/epoch={epoch}")
        numbered = spark.read.parquet(f"{out}/numbered/epoch={epoch}")
        # Only a caller's last call can still be open.
        last = numbered.groupBy("caller").agg(F.max(F.struct("ts", "request_id", "action", "call_no")).alias("last")).select("caller", "last.*")
        follows = F.unix_micros("ts") + F.lit(gap_seconds * 1_000_000) > F.lit(waiting.now.passed)
        still = last.where((F.col("action") != routing.HANGUP) & follows).select("caller", "call_no")
        write_once(numbered.join(still, ["caller", "call_no"], "left_semi").select("request_id", "ts", "caller", "action"), f"{out}/open/epoch={epoch}")
        ended = numbered.join(still, ["caller", "call_no"], "left_anti")
        call_no = (F.col("call_no") + F.coalesce("calls", F.lit(0))).alias("call_no")
        write_once(ended.join(ended_before, "caller", "left").select("request_id", "caller", call_no, "turn", "action"), f"{out}/calls/epoch={epoch}")
        counts = ended.groupBy("caller").agg(F.max("call_no").alias("calls")).unionByName(ended_before)
        write_once(counts.groupBy("caller").agg(F.sum("calls").alias("calls")), f"{out}/ended/epoch={epoch}")

    _run(hooks, save, f"{out}/_checkpoints/calls")
    return written(spark, f"{out}/calls", "request_id long, caller string, call_no long, turn int, action string")


def unfetched_answers(
    spark: SparkSession, hooks: str, fetches: str, phrases: list[str], out: str, max_wait_seconds: int = 300,
    max_files: int | None = None, lateness: str = DEFAULT_LATENESS,
) -> DataFrame:
    """Question turns whose answer audio nobody fetched in time, as webhooks and fetches arrive.

    A fetch answers a turn if it asks the same question of the same host (in any case), at
    or up to ``max_wait_seconds`` after the turn. A turn is decided once the watermark, the
    smaller one of both streams, has passed that time. Repeated captures give one row.
    ``hooks`` and ``fetches`` are folders of arriving files.

    Returns request_id, ts, caller, host and text of each such turn.
    """
    configure_session(spark)
    wait_us = max_wait_seconds * 1_000_000
    # Both streams in one query, with the same columns: a fetch is a row without a body.
    hooks = table_stream(spark, hooks, "speech_hooks", max_files).where(F.col("path") == ingest.SPEECH_PATH)
    fetches = table_stream(spark, fetches, "audio_fetches", max_files).select("fetch_id", "fetched_at", "host", "url")
    both = hooks.withColumn("stream", F.lit(0)).unionByName(fetches.withColumn("stream", F.lit(1)), allowMissingColumns=True)
    waiting = Arrivals(spark, f"{out}/arrivals", "stream int, request_id long, ts timestamp, caller string, host string, text string", lateness, wait_us, 2)

    def save(batch: DataFrame, epoch: int) -> None:
        turns = _decoded_turns(batch.where("stream = 0"))
        asks = F.col("error").isNull() & ~routing.is_hangup(F.col("text"), phrases) & (F.col("text") != "")
        asked = ingest.decode_audio_requests(batch.where("stream = 1"), "host")
        # Rows without a question only move the watermark.
        turns = turns.withColumns({"stream": F.lit(0), "text": F.when(asks, F.col("text"))}).drop("error")
        asked = asked.select(F.lit(1).alias("stream"), "request_id", "ts", "host", F.when(F.col("error").isNull(), F.col("question")).alias("text"))
        if not waiting.add(turns.unionByName(asked, allowMissingColumns=True), epoch):
            return
        rows = waiting.due(wait_us).where(F.col("text").isNotNull())
        end = F.unix_micros("ts") + F.lit(wait_us)
        turns = rows.where((F.col("stream") == 0) & (end < F.lit(waiting.now.passed)))
        if waiting.before.passed is not None:
            turns = turns.where(end >= F.lit(waiting.before.passed))
        turns = turns.dropDuplicates(["request_id"]).select("request_id", "ts", "caller", "host", "text")
        write_once(linking.unfetched_turns(turns, rows.where("stream = 1"), max_wait_seconds), f"{out}/unfetched/epoch={epoch}")

    _run(both, save, f"{out}/_checkpoints/unfetched")
    return written(spark, f"{out}/unfetched", "request_id long, ts timestamp, caller string, host string, text string")


def upsert_response_store(spark: SparkSession, source: str, out: str, max_files: int | None = None) -> DataFrame:
    """Keep the store's history and current view up to date as writes arrive.

    History: every arriving row, appended under ``history`` partitioned by
    batch_id through an exactly-once file sink. View: a streaming max per key
    of (written_at, source_request_id with NULL lowest) in the state store; each
    micro-batch's changed keys are written once under ``view_changes``. After every
    ``MERGE_EVERY`` micro-batches they are merged into a new version of the view, so
    reading it takes the last version and the few changes since.
    """
    configure_session(spark)
    writes = table_stream(spark, source, "response_store", max_files)
    q1 = to_parquet(writes, f"{out}/history", f"{out}/_checkpoints/history", partition_by=["batch_id"])
    latest = writes.groupBy("cache_key").agg(
        F.max(
            F.struct(
                "written_at",
                F.col("source_request_id").isNotNull().alias("_h"),
                F.coalesce("source_request_id", F.lit(0)).alias("_s"),
                "expires_at",
                "source_request_id",
                F.octet_length("audio").cast("int").alias("audio_length"),
                "batch_id",
            )
        ).alias("w")
    )

    def save(batch: DataFrame, epoch: int) -> None:
        write_once(batch, f"{out}/view_changes/epoch={epoch}")
        if (epoch + 1) % MERGE_EVERY == 0:
            _view_versions(spark, out).write(epoch, _merged_view(spark, out, epoch))

    q2 = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/_checkpoints/view")
        .foreachBatch(save)
        .trigger(availableNow=True)
        .start()
    )
    _await(q1, q2)
    return current_view(spark, out)


def current_view(spark: SparkSession, out: str) -> DataFrame:
    """The current store view kept by ``upsert_response_store`` under ``out``."""
    view = _merged_view(spark, out)
    return view.select("cache_key", "w.written_at", "w.expires_at", "w.source_request_id", "w.audio_length", "w.batch_id")


def _view_versions(spark: SparkSession, out: str) -> BatchTable:
    return BatchTable(spark, f"{out}/view", VIEW_ENTRY)


def _merged_view(spark: SparkSession, out: str, upto: int | None = None) -> DataFrame:
    """Each key's latest change, from the last version before ``upto`` and the changes after it."""
    versions = _view_versions(spark, out)
    last = max((epoch for epoch in versions.finished() if upto is None or epoch < upto), default=-1)
    changes = spark.read.schema(f"{VIEW_ENTRY}, epoch bigint").parquet(f"{out}/view_changes").where(F.col("epoch") > last)
    if upto is not None:
        changes = changes.where(F.col("epoch") <= upto)
    entries = changes.drop("epoch").unionByName(versions.read(only=last))
    return entries.groupBy("cache_key").agg(F.max("w").alias("w"))


def request_counts_hourly(
    spark: SparkSession, source: str, out: str, max_files: int | None = None, lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """Hourly event-time counts of fetch requests and blank questions.

    Windows are emitted once the watermark passes their end; repeated captures
    are dropped first, both with state bounded by the watermark.
    """
    configure_session(spark)
    fetches = table_stream(spark, source, "audio_fetches", max_files).withWatermark("fetched_at", lateness)
    fetches = fetches.dropDuplicates(["fetch_id", "fetched_at"])
    reqs = ingest.decode_audio_requests(fetches)
    counts = reqs.groupBy(F.window("ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("error").isNotNull(), 1)).alias("blank")
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "requests", "blank")
    _await(to_parquet(counts, f"{out}/hourly", f"{out}/_checkpoints/hourly"))
    return spark.read.parquet(f"{out}/hourly")


def _progress_max(spark: SparkSession, folder: str, before_epoch: int):
    """Largest event time (µs) recorded by micro-batches before ``before_epoch``, or None."""
    if not path_exists(spark, folder):
        return None
    rows = (
        spark.read.parquet(folder)
        .where(F.col("epoch") < before_epoch)
        .agg(F.max("max_t").alias("m"))
        .collect()
    )
    return rows[0]["m"]


def late_row_quarantine(
    spark: SparkSession, source: str, out: str, max_files: int | None = None, lateness_us: int = LATENESS_US
) -> DataFrame:
    """Divert speech webhooks that arrive behind the watermark into ``quarantine``.

    The watermark of a micro-batch is the largest received_at of all earlier
    micro-batches minus the lateness (as Spark defines it); rows behind it go to
    ``quarantine`` with the watermark they missed, the others to ``accepted``.
    Each micro-batch records its largest time under ``progress``, written once,
    so a replayed batch sees the same watermark.

    Returns the quarantine: hook_id, received_at, host, path, watermark,
    behind_seconds.
    """
    configure_session(spark)
    hooks = table_stream(spark, source, "speech_hooks", max_files)

    def handle(batch: DataFrame, epoch: int) -> None:
        prev = _progress_max(spark, f"{out}/progress", epoch)
        wm = None if prev is None else prev - lateness_us
        t = F.unix_micros("received_at")
        late = F.lit(False) if wm is None else (t < F.lit(wm))
        marked = batch.withColumn("_late", late)
        write_once(marked.where(~F.col("_late")).drop("_late"), f"{out}/accepted/epoch={epoch}")
        quarantined = marked.where(F.col("_late")).select(
            "hook_id", "received_at", "host", "path",
            F.timestamp_micros(F.lit(wm)).alias("watermark") if wm is not None else F.lit(None).cast("timestamp").alias("watermark"),
            ((F.lit(wm) - t) / F.lit(1_000_000.0)).alias("behind_seconds") if wm is not None else F.lit(None).cast("double").alias("behind_seconds"),
        )
        write_once(quarantined, f"{out}/quarantine/epoch={epoch}")
        batch_max = batch.agg(F.max(t).alias("m")).collect()[0]["m"]
        top = max(x for x in [prev, batch_max] if x is not None) if (prev is not None or batch_max is not None) else None
        write_once(spark.createDataFrame([(top,)], "max_t long"), f"{out}/progress/epoch={epoch}")

    q = (
        hooks.writeStream.option("checkpointLocation", f"{out}/_checkpoints/quarantine")
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    _await(q)
    return spark.read.schema(
        "hook_id long, received_at timestamp, host string, path string, watermark timestamp, behind_seconds double"
    ).parquet(f"{out}/quarantine")


def answer_questions(
    spark: SparkSession,
    source: str,
    phrases: list[str],
    store: DataFrame,
    replies: DataFrame,
    renders: DataFrame,
    out: str,
    max_files: int | None = None,
    lateness: str = DEFAULT_LATENESS,
    ttl_hours: int = 24,
) -> DataFrame:
    """Run the webhook-to-audio flow incrementally, carrying the store across micro-batches.

    Malformed, hang-up and blank webhooks are decided as they arrive. Questions wait until
    the watermark has passed them and are then served in (received_at, hook_id) order, from
    the latest write of their key. Only live writes are carried from one micro-batch to the
    next: ``store`` is read once, when the stream first starts, and no micro-batch reads what
    earlier ones stored. Webhooks that arrive more than ``lateness`` behind the newest are left out.

    Every micro-batch writes its outcomes, store writes (``store_batches``, as batch_id =
    micro-batch id), malformed webhooks (``quarantine``) and failed requests
    (``dead_letters``) once, so a replayed micro-batch changes nothing.

    Returns the decided rows: hook_id, outcome, http_status, cache_key, audio_length.
    """
    configure_session(spark)
    hooks = table_stream(spark, source, "speech_hooks", max_files).where(F.col("path") == ingest.SPEECH_PATH)
    write_once(answering.replay_outcomes(replies, renders), f"{out}/replay")
    write_once(answering.write_sizes(store), f"{out}/store")
    replay, stored = spark.read.parquet(f"{out}/replay"), spark.read.parquet(f"{out}/store")
    waiting = Arrivals(spark, f"{out}/arrivals", WEBHOOK, lateness)

    def save(batch: DataFrame, epoch: int) -> None:
        decoded = ingest.decode_webhooks(batch)
        action = F.when(F.col("error").isNull(), F.when(routing.is_hangup(F.col("text"), phrases), routing.HANGUP).otherwise(routing.ANSWER))
        # Only malformed webhooks are passed on as they came.
        raw = {name: F.when(F.col("error").isNotNull(), F.col(name)) for name in ("host", "path", "body")}
        turns = decoded.withColumns({"action": action, **raw}).withColumnsRenamed({"hook_id": "request_id", "received_at": "ts", "text": "question"})
        moved = waiting.add(turns, epoch)
        asking = F.coalesce((F.col("action") == routing.ANSWER) & (F.col("question") != ""), F.lit(False))
        known = waiting.added().where(~asking).dropDuplicates(["request_id"]).join(waiting.earlier().select("request_id"), "request_id", "left_anti")
        decided = spark.createDataFrame([], DECIDED).unionByName(answering.classify_outcomes(known), allowMissingColumns=True)
        if moved:
            asked = waiting.due().where(asking).dropDuplicates(["request_id"]).withColumn("cache_key", text.store_key("question"))
            now = F.timestamp_micros(F.lit(waiting.now.passed))
            writes = stored.where(F.col("written_at") < now)
            if waiting.before.passed is not None:
                writes = writes.where(F.col("written_at") >= F.timestamp_micros(F.lit(waiting.before.passed)))
                writes = writes.unionByName(spark.read.parquet(f"{out}/live/epoch={waiting.before.decided}"))
            answered = answering.answer_requests(asked, writes, replies, renders, ttl_hours, replay)
            decided = answered.unionByName(decided, allowMissingColumns=True)
        write_once(decided.select(*StructType.fromDDL(DECIDED).names), f"{out}/decided/epoch={epoch}")
        rows = written(spark, f"{out}/decided", DECIDED, epoch)
        if moved:
            made = rows.where("written").select(
                "cache_key", F.col("ts").alias("written_at"), (F.col("ts") + F.make_dt_interval(hours=F.lit(ttl_hours))).alias("expires_at"),
                F.col("request_id").alias("source_request_id"), F.col("audio_length").alias("size"),
            )
            write_once(answering.live_writes(writes.unionByName(made), now), f"{out}/live/epoch={epoch}")
        write_once(answer_jobs.new_writes(rows, renders, epoch).drop("batch_id"), f"{out}/store_batches/batch_id={epoch}")
        malformed = rows.where(F.col("outcome") == ingest.BAD_REQUEST)
        write_once(malformed.select(F.col("request_id").alias("hook_id"), F.col("ts").alias("received_at"), "host", "path", "body"), f"{out}/quarantine/epoch={epoch}")
        failed = rows.where(F.col("outcome").isin(answering.AI_ERROR, answering.EMPTY_ANSWER, answering.TTS_ERROR))
        write_once(failed.select(F.col("request_id").alias("hook_id"), "ts", "question", "outcome", "http_status"), f"{out}/dead_letters/epoch={epoch}")

    _run(hooks, save, f"{out}/_checkpoints/answers")
    return written(spark, f"{out}/decided", DECIDED).select(F.col("request_id").alias("hook_id"), "outcome", "http_status", "cache_key", "audio_length")
