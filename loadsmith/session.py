"""Session-level helpers: where jobs may put the files they write.

Jobs that write intermediate or output files put them under the shared folder
the cluster names in ``spark.checkpoint.dir``, never in a machine-local
temporary folder, so that every executor can see them and they survive the
loss of an executor.  The caller owns the session; nothing here changes its
settings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, run-unique folder below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/loadsmith/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame as Parquet below ``spark.checkpoint.dir`` and read it back.

    Unlike a cache it needs no executor to stay alive, and unlike ``checkpoint()``
    it computes the DataFrame once.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
