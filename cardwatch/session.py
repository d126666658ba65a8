"""Session settings and the shared work folder.

Jobs take the caller's ``SparkSession``. ``build_session`` is a convenience for
scripts and tests; on a cluster, pass the same settings to ``spark-submit``.

Jobs that write (landed CSV, feature tables, models, stream sinks) put their
output under the shared folder named by ``spark.checkpoint.dir``. That folder
must be visible to every executor (HDFS, object store, NFS). Only a local-mode
session without the setting gets a private folder made for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs at scale:
# - AQE re-plans joins at runtime: a dimension whose shuffle output is small
#   becomes a broadcast (a measured size bound), a skewed partition of a hot
#   terminal or cardholder is split, and small shuffle partitions are merged.
# - Timestamps are timestamp_ntz throughout; UTC keeps any zoned value stable.
# - RocksDB keeps streaming de-duplication state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_conf(executors: int, cores_per_executor: int) -> dict[str, str]:
    """Partition sizing for a cluster run over large tables.

    Shuffles start wide (about four partitions per core) and AQE merges them
    toward 256 MB; scans split files at 256 MB. A skewed partition (the hot
    terminal) is split once it is five times the median and above 512 MB.
    """
    cores = executors * cores_per_executor
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(max(200, 4 * cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
    }


def build_session(master: str | None = None, app: str = "cardwatch", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``.
    Without ``master`` the one given by spark-submit (or Spark's default) is
    kept."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``. A local-mode session without it gets a
    fresh private folder, which is then recorded as its checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="cardwatch-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``."""
    return f"{shared_dir(spark)}/cardwatch/{job}/{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str) -> tuple:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system API."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())

