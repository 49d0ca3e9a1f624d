"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barmart.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an application-scoped temporary directory under the checkpoint directory."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    return Folder(spark, root).make_temporary(f"barmart-{purpose}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a reliable checkpoint."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(scratch_folder(spark, "checkpoints"))
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, truncating lineage and refreshing size statistics.

    Prefer this to `materialize` in iterative algorithms. A checkpoint retains the estimated size,
    and every self-join squares that estimate until planning takes longer than execution.
    """
    path = f"{scratch_folder(df.sparkSession, 'step')}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` as Parquet and compute its row count, or sum of `weight`, in the same job."""
    observation = Observation()
    total = count("*") if weight is None else F.sum(weight.cast("long"))
    materialized_df = materialize_as_parquet(
        df.observe(observation, total.alias("total"))
    )
    return materialized_df, observation.get["total"] or 0
