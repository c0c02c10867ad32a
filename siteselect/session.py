"""Session settings and the shared working folder jobs write to."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, and Arrow for the few pandas steps.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs expect."""
    for k, v in SESSION_CONF.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", app: str = "siteselect",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings above; the Spark UI stays off."""
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**SESSION_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). When neither is set, a local session gets a fresh local folder.
    On a cluster that is an error, since executors don't share local folders.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="siteselect-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    path = f"{shared_dir(spark)}/siteselect/{job}/run-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def materialize(df):
    """Checkpoint ``df`` to the shared folder, computing it once.

    A reliable checkpoint writes in a second job; persisting first lets that
    job read the computed partitions instead of running the plan again. The
    persisted copy is released once the checkpoint files exist. The result
    has no lineage back to the inputs, so a lost executor re-reads the files.
    """
    shared_dir(df.sparkSession)
    kept = df.persist()
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither recompute nor lose it.

    The files survive lost executors, and their size tells Spark which joins it may broadcast.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
