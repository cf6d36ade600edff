"""Tables kept as one folder for each version or micro-batch, ``batch=<number>``, under a common root.

A batch that is written again replaces its own folder and no other one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Rows of every micro-batch folder under ``root`` (optionally only batches before one id); None if none yet."""
    try:
        df = spark.read.parquet(root)
    except AnalysisException:
        return None
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df
