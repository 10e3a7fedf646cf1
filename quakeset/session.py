"""Spark session helpers.

The library never creates machine-local scratch space on its own: durable
intermediate state (checkpoints, staged outputs) goes under the folder that
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "quakeset",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time keeps wall-clock timestamps stable, AQE re-plans joins and
    coalesces shuffle partitions at run time, and the UI stays off.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Rows that hold whole accelerograms are wide: keep Arrow batches and
        # Parquet reader batches small so a task never buffers thousands of them.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
        "spark.sql.parquet.columnarReaderBatchSize": "256",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Raises when it is unset: jobs that cut lineage or stage outputs need a
    folder every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the configured checkpoint folder, or ``default`` where none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        spark.conf.set("spark.checkpoint.dir", default)
        root = default
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared folder; return it.

    Uses ``spark.checkpoint.dir`` when the SparkContext has no folder yet.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    sc.setCheckpointDir(root)
    return root


def materialize(df, name: str):
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor never replays the upstream plan) and
    lets several branches of a job share one computation of ``df``.
    """
    spark = df.sparkSession
    root = require_checkpoint_dir(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds a path, of any kind that Spark reads, and the path as it takes it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads is an existing folder."""
    system, target = file_system(spark, path)
    return system.exists(target) and system.getFileStatus(target).isDirectory()
