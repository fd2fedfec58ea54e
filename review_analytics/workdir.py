"""Where jobs keep what they write: the session's shared checkpoint folder.

On a cluster every executor must see staging files, stored tables and
streaming checkpoints, so they live under ``spark.checkpoint.dir``, which a
cluster points at shared storage (HDFS, S3, a network file system). Only a
``local[...]`` session without that setting gets a fresh temporary folder,
because there the driver's disk is the only disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions only when missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="review-analytics-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder on shared storage: staging, stores "
        "and streaming checkpoints must be visible to every executor."
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/review_analytics/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, options: dict[str, int] | None = None) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps reread the files instead of computing the rows again, also
    after an executor is lost. ``options`` are those of Spark's Parquet writer.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.options(**options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
