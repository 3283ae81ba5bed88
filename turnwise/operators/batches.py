"""Tables of batches that last between runs, where a batch can be written again."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnwise.session import path_exists

_FINISHED = "batch_id bigint, write string, finished_at timestamp"


class BatchTable:
    """A folder of batches and a record of finished writes.

    Every write of a batch goes to a folder of its own, and counts once it is recorded as
    finished; of several the last one stands. So a stopped run leaves no rows behind, a batch
    that is written again replaces its earlier rows even if it has none now, other batches
    stay as they are, and no file is ever changed or removed.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.schema = spark.createDataFrame([], schema).schema

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write ``rows`` as the batch ``batch_id``, in place of what it held."""
        name = uuid.uuid4().hex
        rows.select(*self.schema.names).write.parquet(self._path(batch_id, name))
        done = self.spark.createDataFrame([(batch_id, name, datetime.now(timezone.utc))], _FINISHED)
        done.coalesce(1).write.mode("append").parquet(f"{self.folder}/finished")

    def finished(self) -> dict[int, str]:
        """Batches that are finished, each with the write that stands."""
        if not path_exists(self.spark, f"{self.folder}/finished"):
            return {}
        done = self.spark.read.schema(_FINISHED).parquet(f"{self.folder}/finished")
        last = done.groupBy("batch_id").agg(F.max(F.struct("finished_at", "write")).alias("last"))
        return {row["batch_id"]: row["write"] for row in last.select("batch_id", "last.write").collect()}

    def read(self, before: int | None = None, without: int | None = None, only: int | None = None, since: int | None = None) -> DataFrame:
        """Rows of all finished batches, or of those before ``before``, from ``since`` on, other than ``without``, or just of ``only``."""
        paths = [
            self._path(batch, name)
            for batch, name in sorted(self.finished().items())
            if (before is None or batch < before) and batch != without and (only is None or batch == only) and (since is None or batch >= since)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _path(self, batch_id: int, name: str) -> str:
        return f"{self.folder}/rows/batch_id={batch_id}/write={name}"
