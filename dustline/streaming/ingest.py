"""Streaming ingest of feed snapshots and the per-micro-batch warehouse upsert.

``feed_ingest``: snapshots arrive as Parquet files; each micro-batch is
normalised with the same code as the batch job (:func:`dustline.plans.feeds.canonical`)
and written to its own batch folder, partitioned by ingest day, together with the
quarantined NT error entries. Progress lives in the checkpoint, so a restarted
query resumes after the last committed batch and never processes a snapshot twice.

``warehouse_upsert``: for each micro-batch of readings, merge the station
dimension, append the new facts and rebuild both marts. Every output is keyed by
the batch id and overwritten on replay, and each batch starts from the versions
left by earlier batches, so replaying a batch gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustline.plans import feeds, marts, warehouse
from dustline.session import new_run_dir
from dustline.sources.batches import batch_path, read_batches, write_batch
from dustline.sources.tables import read_table
from dustline.streaming.common import run_available_now, table_stream


def feed_ingest(snapshots: DataFrame, devices: DataFrame, root: str, checkpoint: str):
    """A stream writer normalising each micro-batch of snapshots into ``root/processed`` and ``root/quarantine``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(feeds.canonical(batch, devices), f"{root}/processed", batch_id, ["ingest_date"])
        write_batch(feeds.discover_nt_errors(batch), f"{root}/quarantine", batch_id)

    return snapshots.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)


def read_processed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/processed").select(*feeds.CANONICAL_COLUMNS)


def stream_feed_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Run the ingest stream over the snapshot table until it is drained; return the processed rows."""
    root = root or new_run_dir(spark, "feed_ingest")
    stream = table_stream(spark, tables_dir, "feed_snapshots")
    run_available_now(feed_ingest(stream, read_table(spark, tables_dir, "nt_devices"), root, f"{root}/_checkpoint"))
    return read_processed(spark, root)


# --- warehouse upsert per micro-batch ------------------------------------------------------------

def _current_dimension(spark: SparkSession, root: str, batch_id: int, initial: DataFrame) -> DataFrame:
    versions = read_batches(spark, f"{root}/station_info", before=batch_id)
    if versions is None:
        return initial.select(*warehouse.DIMENSION_COLUMNS)
    last = versions.agg(F.max("batch")).scalar()
    return versions.where(F.col("batch") == last).select(*warehouse.DIMENSION_COLUMNS)


def _facts_so_far(spark: SparkSession, root: str, batch_id: int, initial: DataFrame) -> DataFrame:
    base = initial.select(*warehouse.FACT_COLUMNS)
    appended = read_batches(spark, f"{root}/station_reads", before=batch_id)
    return base if appended is None else base.unionByName(appended.select(*warehouse.FACT_COLUMNS))


def apply_reading_batch(batch: DataFrame, batch_id: int, areas: DataFrame, stations: DataFrame, facts: DataFrame,
                        root: str) -> None:
    """Apply one micro-batch of canonical readings to the warehouse under ``root``.

    Per ingest day in the batch (in order): merge the dimension and write it, so that
    the next day's plan starts from a table, then find the facts not yet stored; then
    write the last dimension and the new facts under this batch id and rebuild both
    marts for the batch's latest ingest time. Every
    write is keyed by the batch id and overwrites, and the batch starts from the
    versions left by earlier batch ids, so applying the same batch again gives the
    same tables.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    # The ingest days of one micro-batch: a handful of dates.
    days = [r[0] for r in batch.select("ingest_date").distinct().orderBy("ingest_date").collect()]
    if not days:
        batch.unpersist()
        return
    dimension = _current_dimension(spark, root, batch_id, stations)
    facts_so_far = _facts_so_far(spark, root, batch_id, facts)
    fresh_parts = []
    by_day = batch_path(f"{root}/station_info_by_day", batch_id)
    for number, day in enumerate(days):
        merged = warehouse.scd2_merge(dimension, warehouse.station_batch(batch, areas, day), day)
        dimension = warehouse.write_new_version(merged, f"{by_day}/{number}")
        fresh_parts.append(warehouse.new_facts(facts_so_far, batch, dimension, day))
    write_batch(dimension, f"{root}/station_info", batch_id)
    dimension = spark.read.parquet(f"{root}/station_info/batch={batch_id}")
    fresh = fresh_parts[0]
    for part in fresh_parts[1:]:
        fresh = fresh.unionByName(part)
    write_batch(fresh.withColumn("ingest_date", F.to_date("ingest_datetime")), f"{root}/station_reads", batch_id,
                ["ingest_date"])
    now = batch.agg(F.max("ingest_datetime")).first()[0]
    all_facts = _facts_so_far(spark, root, batch_id + 1, facts)
    transaction = marts.mart_transaction_24h(all_facts, dimension, now)
    transaction.write.mode("overwrite").parquet(f"{root}/marts/mart_transaction_24h")
    written = spark.read.parquet(f"{root}/marts/mart_transaction_24h")
    marts.mart_accumulation_24h(written, dimension, now).write.mode("overwrite").parquet(
        f"{root}/marts/mart_accumulation_24h"
    )
    batch.unpersist()


def warehouse_upsert(readings: DataFrame, areas: DataFrame, stations: DataFrame, facts: DataFrame, root: str,
                     checkpoint: str):
    """A stream writer applying each micro-batch of canonical readings to the warehouse under ``root``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        apply_reading_batch(batch, batch_id, areas, stations, facts, root)

    return readings.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)


def stream_warehouse_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream the feed snapshots through normalisation into the warehouse; return the final accumulation mart."""
    root = root or new_run_dir(spark, "warehouse_stream")
    snapshots = table_stream(spark, tables_dir, "feed_snapshots")
    readings = feeds.canonical(snapshots, read_table(spark, tables_dir, "nt_devices"))
    run_available_now(warehouse_upsert(
        readings, read_table(spark, tables_dir, "admin_areas"), read_table(spark, tables_dir, "station_info"),
        read_table(spark, tables_dir, "station_reads"), root, f"{root}/_checkpoint",
    ))
    return spark.read.parquet(f"{root}/marts/mart_accumulation_24h")


def latest_dimension(spark: SparkSession, root: str) -> DataFrame:
    versions = spark.read.parquet(f"{root}/station_info")
    return versions.where(F.col("batch") == versions.agg(F.max("batch")).scalar()).drop("batch")

