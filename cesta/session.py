"""Session-level helpers: reliable checkpoint folder and scratch folders under it."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

JOBS_AT_ONCE = 8


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder used for reliable checkpoints, setting it from configuration if needed.

    On a cluster this must be a shared folder (HDFS, object store) named by the
    ``spark.checkpoint.dir`` setting.  Only a local-mode session with no setting at all gets a
    private temporary folder, since there every task runs on this machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="cesta-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path below the checkpoint folder for intermediate tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder below the checkpoint folder; read it back.

    This cuts the lineage like a checkpoint, but in one job, and later reads prune columns and
    push filters into the files.  If an executor is lost afterwards, nothing is recomputed.
    ``compression`` is the session's by default.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
    return spark.read.parquet(path)


def at_once(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Start independent Spark jobs together and return their results in order.

    Small jobs then share the executors instead of waiting for one another.  All jobs are
    finished or failed when this returns; the first failure is raised.
    """
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        started = [pool.submit(inherit(job)) for job in jobs]
    return [job.result() for job in started]
