"""Stream sources and sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from turnwise.session import path_exists
from turnwise.sources.tables import SCHEMAS

DEFAULT_LATENESS = "3 days"


def table_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``source`` with the declared schema of ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def to_parquet(df: DataFrame, path: str, checkpoint: str, mode: str = "append", partition_by: list[str] | None = None,
               available_now: bool = True) -> StreamingQuery:
    """Start an exactly-once Parquet file sink (its log lists committed files)."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a micro-batch's table unless a complete copy is already there.

    A replayed micro-batch finds its earlier, complete output (marked by
    ``_SUCCESS``) and skips; an incomplete earlier attempt of the same batch is
    replaced.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
