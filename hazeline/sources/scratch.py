"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from hazeline.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory; only local sessions fall back to a temporary one."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hazeline-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared scratch directory."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared scratch directory, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    root = get_shared_root(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet, which gives Spark size statistics and column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
