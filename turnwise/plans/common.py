"""Shared inputs of the jobs, built lazily from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.operators import routing
from turnwise.session import configure_session, run_dir
from turnwise.sources import ingest
from turnwise.sources.tables import read_table


class Inputs:
    """The raw tables of one folder and the decoded tables derived from them."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = configure_session(spark)
        self.base_dir = base_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def utterances(self) -> DataFrame:
        return ingest.ingest_utterances(self.raw("speech_hooks"))

    def turns(self) -> DataFrame:
        """Well-formed utterances with their routing action."""
        good = self.utterances().where(F.col("error").isNull())
        return routing.route_utterances(good, self.phrases())

    def phrases(self) -> list[str]:
        return routing.load_phrases(self.raw("hangup_phrases"))

    def requests(self) -> DataFrame:
        return ingest.ingest_audio_requests(self.raw("audio_fetches"))

    def keyed_requests(self) -> DataFrame:
        return self.requests().where(F.col("cache_key").isNotNull())

    def log_events(self) -> DataFrame:
        return ingest.ingest_service_log(self.raw("service_log"))


def utc_day(col) -> F.Column:
    return F.to_date(col)


def keep(spark: SparkSession, job: str, tables: dict[str, DataFrame], partition_by: dict | None = None) -> dict[str, DataFrame]:
    """Write each table under a new run folder of ``job``; return them read back."""
    folder = run_dir(spark, job)
    out = {}
    for name, df in tables.items():
        path = f"{folder}/{name}"
        writer = df.write.mode("errorifexists")
        cols = (partition_by or {}).get(name)
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(path)
        out[name] = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    return out
