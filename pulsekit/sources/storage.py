"""Where jobs keep the data they write: the cluster's shared checkpoint folder."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session setting that names the folder where merges and streams keep their progress between runs.
WORK_DIR = "pulsekit.work.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Jobs write intermediate and output tables only there, never to a
    machine-local temporary folder, so every executor sees the same files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    base = configured or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/pulsekit/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder where ``job`` goes on from its last run: below ``pulsekit.work.dir``, or a new one where that is unset."""
    work_dir = spark.conf.get(WORK_DIR, None)
    return f"{work_dir.rstrip('/')}/{job}" if work_dir else run_dir(spark, job)


def kept(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written to a new folder of ``job`` and read again: for tables that several later steps read."""
    path = run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
