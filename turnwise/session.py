"""Session settings the jobs rely on, and where jobs write their tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that change results, not only speed:
# - UTC makes days and hours UTC calendar units.
# - Duplicate JSON keys keep their last value, as the agent protocol's decoder does.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for speed and skew at scale; applied only where the user left them unset.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows that a join would drop are filtered before the shuffle, also in tables under 10 GB.
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "32MB",
}

OUTPUT_CONF = "spark.turnwise.output.dir"


_SHIPPED: set[str] = set()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs; returns the same session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    _ship_package_locally(spark)
    context = spark.sparkContext
    if not context.getCheckpointDir() and (spark.conf.get(OUTPUT_CONF, None) or context.master.startswith("local")):
        context.setCheckpointDir(shared_root(spark))
    return spark


def _ship_package_locally(spark: SparkSession) -> None:
    """In local mode, make this package importable by Python workers.

    Python steps (per-key scans, user functions) run in worker processes that
    import this package. On a cluster it is installed on the executors or passed
    with ``--py-files``; in local mode it is zipped once per application and
    added with ``addPyFile``, so workers find it whatever their working folder.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    import os
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="turnwise-pyfiles-"), "turnwise.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def shared_root(spark: SparkSession) -> str:
    """Folder for written tables and stream checkpoints.

    Uses ``spark.turnwise.output.dir`` if set, else the cluster's
    ``spark.checkpoint.dir``. In local mode with neither set, a fresh folder is made
    and registered as the checkpoint directory; on a cluster the setting is required,
    since a machine-local folder is not visible to executors.
    """
    root = spark.conf.get(OUTPUT_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.turnwise.output.dir) to a shared folder"
            )
        root = tempfile.mkdtemp(prefix="turnwise-")
        spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(OUTPUT_CONF, root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job; runs never overwrite each other."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def written_once(rows: DataFrame, job: str) -> DataFrame:
    """The rows as a table in a new folder, for steps that read them several times."""
    path = run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
