"""Session settings and the shared work folder.

Jobs that cut lineage or publish tables write under the folder the cluster
names in ``spark.checkpoint.dir``; it must be visible to every executor
(HDFS, S3, a shared mount).  A caller may point published outputs elsewhere
with ``listing_analytics.output.dir``.  Each job run writes a new folder;
nothing a job did not write in the same run is ever removed.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "listing_analytics.output.dir"

# Settings the jobs are designed for.  AQE re-plans shuffles at run time,
# merges small shuffle partitions towards the advisory size and splits skewed
# ones; scans read up to 256 MB per task, so 100 TB is about 400k scan tasks;
# checkpoint files of a finished job are removed by Spark once unreferenced;
# streaming state lives in RocksDB, off the JVM heap, with changelog
# checkpoints; timestamps are shown in UTC.  Set spark.sql.shuffle.partitions
# to a few times the total executor cores and let AQE coalesce.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "listing-analytics", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the folder."""
    shared_dir(spark)
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for published outputs: the configured output folder, else a
    ``listing_analytics`` folder inside the shared checkpoint folder."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{shared_dir(spark)}/listing_analytics"
    return "/".join([base.rstrip("/"), *parts])


def run_folder(base: str) -> str:
    """A folder under ``base`` no earlier run used.  Names sort by start time,
    so the newest run is the last one."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A new run folder under ``output_dir(*parts)``."""
    return run_folder(output_dir(spark, *parts))


def write_mode(replace: bool) -> str:
    """Writers fail on an existing path unless the caller asks to replace it."""
    return "overwrite" if replace else "errorifexists"


def dataset_tag(tables_dir: str) -> str:
    """Short stable name for a tables folder, so outputs of different inputs
    never share a folder."""
    folder = tables_dir.rstrip("/")
    name = folder.rsplit("/", 1)[-1]
    digest = hashlib.sha1(folder.encode()).hexdigest()[:8]
    return f"{name}-{digest}"
