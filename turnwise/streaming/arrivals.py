"""What a stream has brought, kept by day of event time, and how far its watermark has come."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnwise.session import path_exists
from turnwise.streaming.sources import write_once

DAY_US = 86_400_000_000
RECORD = "passed long, decided long, newest map<int, long>, held array<struct<epoch: long, day: long>>"


class Step(NamedTuple):
    """A micro-batch's place in the stream. Times are in microseconds, None before the first."""

    epoch: int
    passed: int | None  # the watermark: no row before it is taken any more
    decided: int | None  # the last micro-batch that moved the watermark
    newest: dict[int, int]
    held: list[tuple[int, int]]


class Arrivals:
    """The rows of a stream, for jobs that decide them in event-time order.

    Each micro-batch's rows are written once, and a small record names their days. A job
    reads back the rows that the watermark has passed since the last micro-batch, from the
    days they are of, with DataFrame operators and however many there are for one key. So
    neither a row that waits nor one that is decided is touched again.

    Rows have ts. With ``streams`` above one they also have stream, from 0, and the watermark
    is that of the slowest. Rows behind it are left out. Without ``lateness`` there is no
    watermark and every row is kept. Days stay readable for ``overlap_us`` after the watermark.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, lateness: str | None = None, overlap_us: int = 0, streams: int = 1):
        self.spark, self.folder, self.overlap_us, self.streams = spark, folder, overlap_us, streams
        self.schema = StructType.fromDDL(schema)
        late = f"SELECT unix_micros(timestamp'1970-01-01 00:00:00Z' + INTERVAL {lateness})"
        self.lateness_us = None if lateness is None else spark.sql(late).first()[0]
        self.before = self.now = Step(-1, None, None, {}, [])

    def add(self, rows: DataFrame, epoch: int) -> bool:
        """Keep a micro-batch's rows; tells whether the watermark has moved."""
        self.before = before = self._step(epoch - 1)
        rows = rows.select(*self.schema.names).withColumn("day", F.coalesce(F.floor(F.unix_micros("ts") / F.lit(DAY_US)), F.lit(0)).cast("long"))
        if before.passed is not None:
            rows = rows.where(F.col("ts") >= _time(before.passed))
        path = f"{self.folder}/rows/epoch={epoch}"
        write_once(rows, path, ["day"])
        stream = F.col("stream") if self.streams > 1 else F.lit(0)
        kept = self.spark.read.schema(StructType([*self.schema.fields]).add("day", "long")).parquet(path)
        found = kept.groupBy("day", stream.alias("of")).agg(F.max(F.unix_micros("ts")).alias("t")).collect()
        newest = dict(before.newest)
        for row in found:
            if row["t"] is not None:
                newest[row["of"]] = max(row["t"], newest.get(row["of"], row["t"]))
        passed = before.passed
        if self.lateness_us is not None and len(newest) == self.streams:
            passed = min(newest.values()) - self.lateness_us
        held = [*before.held, *((epoch, day) for day in sorted({row["day"] for row in found}))]
        if before.passed is not None:
            held = [(e, day) for e, day in held if (day + 1) * DAY_US > before.passed - self.overlap_us]
        moved = passed != before.passed
        self.now = Step(epoch, passed, epoch if moved else before.decided, newest, held)
        write_once(self.spark.createDataFrame([self.now[1:]], RECORD).coalesce(1), f"{self.folder}/records/epoch={epoch}")
        return moved

    def added(self) -> DataFrame:
        """The rows of this micro-batch."""
        return self._read([(epoch, day) for epoch, day in self.now.held if epoch == self.now.epoch])

    def earlier(self) -> DataFrame:
        """Rows of earlier micro-batches, of the days that occur in this one; a repeated capture has the same day."""
        days = {day for epoch, day in self.now.held if epoch == self.now.epoch}
        return self._read([(epoch, day) for epoch, day in self.now.held if epoch < self.now.epoch and day in days])

    def due(self, overlap_us: int = 0) -> DataFrame:
        """Rows that the watermark has passed with this micro-batch, and those up to ``overlap_us`` before them."""
        low = None if self.before.passed is None else self.before.passed - overlap_us
        days = [(e, day) for e, day in self.now.held if day * DAY_US < self.now.passed and (low is None or (day + 1) * DAY_US > low)]
        rows = self._read(days).where(F.col("ts") < _time(self.now.passed))
        return rows if low is None else rows.where(F.col("ts") >= _time(low))

    def _read(self, days: list[tuple[int, int]]) -> DataFrame:
        paths = [f"{self.folder}/rows/epoch={epoch}/day={day}" for epoch, day in days]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _step(self, epoch: int) -> Step:
        if epoch != self.now.epoch:
            row = self.spark.read.schema(RECORD).parquet(f"{self.folder}/records/epoch={epoch}").first()
            self.now = Step(epoch, row["passed"], row["decided"], row["newest"], [tuple(pair) for pair in row["held"]])
        return self.now


def _time(us: int):
    return F.timestamp_micros(F.lit(us))


def written(spark: SparkSession, path: str, schema: str, epoch: int | None = None) -> DataFrame:
    """What micro-batches have written under ``path``, or just the one ``epoch``; no rows if there is nothing yet."""
    path = path if epoch is None else f"{path}/epoch={epoch}"
    names = StructType.fromDDL(schema).names
    found = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return found.select(*names)
