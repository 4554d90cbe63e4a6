"""Session helpers: a tuned local session and the shared work folder.

Jobs that cut lineage (iterative graph steps) or that write intermediate tables
use the folder the cluster names in ``spark.checkpoint.dir``. That folder must be
on shared storage on a cluster; a machine-local folder is only acceptable in
local mode, where :func:`ensure_checkpoint_dir` falls back to one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and shuffle
# sizes from runtime statistics, splits skewed partitions and only turns a join
# into a broadcast when the measured side is under the threshold.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
}


# Runtime SQL settings the jobs apply to the session they run in. Log records
# have 85 columns and the tag and id arrays are long expressions over them;
# constraint propagation (inferring and re-checking filters through every
# alias) then takes far longer to plan than the jobs take to run, so it is off.
# Geocoder responses may repeat a key of an object; the last value then counts.
JOB_SQL_SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply_job_settings(spark: SparkSession) -> None:
    """Set :data:`JOB_SQL_SETTINGS` on the session (runtime settings only)."""
    for key, value in JOB_SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app_name: str = "adtrail",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session for local runs and tests.

    On a cluster, create the session with the cluster's own settings instead and
    apply :data:`ADAPTIVE_SETTINGS`; nothing in the library depends on this helper.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        # Iterative jobs leave a checkpoint per round, which goes once nothing refers to it.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in {**ADAPTIVE_SETTINGS, **JOB_SQL_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it when needed.

    The folder comes from the running context or from ``spark.checkpoint.dir``.
    Only when neither is set and the session runs in local mode does this create
    a private folder; on a cluster an unset folder is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="adtrail-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder.

    Jobs use it for intermediate tables and as the default output of runs that
    were given no output location. The folder itself is not created here.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/adtrail-work/{name}-{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of a folder of tables.

    Jobs read their inputs through this function, which also applies
    :data:`JOB_SQL_SETTINGS` to the session.
    """
    apply_job_settings(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark uses for it."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder on the file system Spark uses for it."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this library created in the same run (see :func:`work_path`).

    Refuses any path outside the library's own work area, so data and
    caller-given locations are never removed.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/") + "/adtrail-work/"
    if not path.startswith(root):
        raise ValueError(f"refusing to remove {path!r}: not a work folder of this library")
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)
