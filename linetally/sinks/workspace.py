"""Where jobs put their outputs and lineage cuts.

The shared folder is the cluster's ``spark.checkpoint.dir``. Only a local
session without one gets a private folder, set as its checkpoint folder so
that ``DataFrame.checkpoint()`` works there too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="linetally-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work root for one run."""
    return f"{work_root(spark)}/linetally-out/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the work root and read it back.

    This cuts the lineage: a lost executor costs only the work since the last
    saved table, and later steps do not repeat the earlier ones.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
