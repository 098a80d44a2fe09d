"""Session helpers: settings the jobs read and the folders they write to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Session settings that every job assumes. UTC keeps calendar dates of
# timestamps independent of where the cluster runs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

WORK_DIR_KEY = "spark.tandem.workDir"
SALT_KEY = "spark.tandem.secret.salt"


def build_session(master: str | None = None, app: str = "tandem", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def _shared(spark: SparkSession, *keys: str) -> str | None:
    """The first folder set among the session's settings; on a cluster, the first that all executors share."""
    found = [path.rstrip("/") for key in keys if (path := _conf(spark, key))]
    own = f"{os.getcwd()}/spark-warehouse"  # Spark's default, on the driver's own disk
    shared = [path for path in found if path.removeprefix("file:") != own]
    master = spark.sparkContext.master
    if shared and master.partition("[")[0] != "local":
        return shared[0]
    if not master.startswith("local"):
        raise ValueError(f"set {' or '.join(keys)} to a folder that all executors share")
    return found[0] if found else None


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Folder under which jobs write their tables: `spark.tandem.workDir`, else the warehouse folder.

    On a cluster whose warehouse folder was never set, it lies in the checkpoint folder, which executors share.
    The folder keeps its scheme, so it names the same file system on every machine.
    """
    root = _shared(spark, WORK_DIR_KEY, "spark.sql.warehouse.dir", "spark.checkpoint.dir") or "spark-warehouse"
    return "/".join([root, "tandem", *parts])


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, the same on every call; one under the work folder if unset."""
    path = _shared(spark, "spark.checkpoint.dir", WORK_DIR_KEY, "spark.sql.warehouse.dir")
    if not _conf(spark, "spark.checkpoint.dir"):
        path = work_dir(spark, "checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def stream_checkpoint(spark: SparkSession, *parts: str) -> str:
    """Checkpoint location of a streaming query: always the same, so that a restart resumes it."""
    return "/".join([checkpoint_dir(spark), "streams", *parts])


def path_token(path: str) -> str:
    """Short stable name for an input folder, used to keep outputs of inputs apart."""
    import hashlib

    norm = os.path.abspath(path) if "://" not in path else path
    base = os.path.basename(norm.rstrip("/")) or "root"
    return f"{base}-{hashlib.sha256(norm.encode()).hexdigest()[:8]}"
