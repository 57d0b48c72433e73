"""Shared folders for job outputs and lineage cuts.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can
reach; jobs write their tables and checkpoints below it. Only a session with
a local master that names none (a laptop, a test) gets a fresh local folder;
on a cluster a missing setting is an error, since a machine-local folder
would vanish with the executor that wrote it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_ROOT_CONF = "spark.lexistaff.outputDir"


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session; in local mode a fresh one is
    registered when none is set."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if current:
        if configured:
            return configured.rstrip("/")
        return current.rstrip("/").rsplit("/", 1)[0]
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="lexistaff-")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; never reused, so runs cannot collide."""
    root = spark.conf.get(_OUTPUT_ROOT_CONF, None) or f"{shared_dir(spark)}/lexistaff-out"
    return f"{root.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def store(df: DataFrame, path: str, *, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, which must be new, and return the stored table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder: recomputation after a lost
    executor reads the saved rows instead of replaying (and re-sampling) the plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
