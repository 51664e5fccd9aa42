"""Session helpers: building a session and locating shared working folders."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "gavel", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on.

    A union of inputs that are each hash-partitioned by the same key can report
    that partitioning to a following window while its partitions are laid out
    side by side, which breaks later joins in Spark 4.1 ("Can't zip RDDs with
    unequal numbers of partitions"). Jobs here union bid sources before
    sequencing them, so the union's reported partitioning is switched off.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage cuts.

    It is the session's ``spark.checkpoint.dir``. When a local-mode session has
    none, a fresh temporary folder is created and registered; a cluster session
    without one is an error, because a machine-local folder is not visible to
    every executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="gavel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/gavel-{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be handed to Python file APIs."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder of the shared root and continue from it.

    Used where a plan reads an intermediate table several times: the work
    behind it runs once (one job, unlike an unpersisted eager checkpoint, which
    computes its input twice), and a lost executor is recovered from the stored
    files rather than by recomputing the lineage.
    """
    path = new_work_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def swap_in(spark: SparkSession, staged: str, target: str) -> None:
    """Put a finished folder in the place of ``target``.

    Nothing is deleted: what stood at ``target`` is kept beside it under a name that
    ends in ``.before-`` and the time. A stop between the two renames leaves both
    folders whole, and the next call completes the exchange.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    new, place = hadoop.Path(staged), hadoop.Path(target)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(place) and not files.rename(place, hadoop.Path(f"{target}.before-{time.time_ns()}")):
        raise OSError(f"cannot set aside {target}")
    if not files.rename(new, place):
        raise OSError(f"cannot move {staged} to {target}")
