"""Shared pieces of the Structured Streaming jobs: sources, runs, and replay-safe keyed sinks.

Sinks written from ``foreachBatch`` are replay-safe: each micro-batch writes its
own folder ``batch=<id>`` in overwrite mode, so a batch re-run after a failure
replaces its own output instead of adding to it. A keyed table maintained this
way is read as "the row from the highest batch per key".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from dustline.sources.tables import read_table


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over one table, a single Parquet file or a folder of part files, as its files arrive."""
    # A pattern that matches the table alone: Spark takes no plain path of a single file for a stream.
    path = f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"
    return folder_stream(spark, path, read_table(spark, tables_dir, name).schema, max_files_per_trigger)


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over Parquet files landing in ``path`` (oldest first), with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything available now in micro-batches, then stop; re-raise a failure."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(df: DataFrame, keys: Sequence[str], batch: str = "batch") -> DataFrame:
    """For a keyed table written batch by batch, the row from the highest batch per key."""
    cols = [c for c in df.columns if c not in keys and c != batch]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(batch)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
