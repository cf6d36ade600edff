"""Streams over device telemetry: valid samples, and switch state changes from summaries by device and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustline.plans.telemetry import present_number, switch_changes, switch_days
from dustline.session import new_run_dir
from dustline.sources.batches import batch_path, read_batches, write_batch
from dustline.streaming.common import latest_per_key, run_available_now, table_stream

SAMPLE_SCHEMA = ("device_id string, seq bigint, sent_at timestamp_ntz, temperature_c double, humidity_pct double, "
                 "switch_state string")


def valid_telemetry(samples: DataFrame) -> DataFrame:
    """Samples whose temperature and humidity are both present numbers (stateless)."""
    return samples.where(present_number("temperature_c") & present_number("humidity_pct"))


def stream_valid_telemetry(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "valid_telemetry")
    stream = valid_telemetry(table_stream(spark, tables_dir, "device_telemetry"))
    run_available_now(stream.writeStream.format("parquet").option("path", f"{root}/out")
                      .option("checkpointLocation", f"{root}/_checkpoint").outputMode("append"))
    return spark.read.parquet(f"{root}/out")


def apply_switch_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store one micro-batch of samples by day and work out anew what the devices in it did on those days.

    A day's summary doesn't depend on other days, so a sample may arrive in any order
    and however late. Both folders are the batch's own: one run again replaces them.
    """
    spark = batch.sparkSession
    write_batch(batch.withColumn("day", F.to_date("sent_at")), f"{root}/samples", batch_id, ["day"])
    arrived = spark.read.schema(f"{SAMPLE_SCHEMA}, day date").parquet(batch_path(f"{root}/samples", batch_id))
    touched = arrived.select("device_id", "day").distinct()
    # The few dates that a micro-batch holds samples of; only their folders are read.
    days = [row[0] for row in touched.select("day").distinct().collect()]
    if days:
        stored = read_batches(spark, f"{root}/samples", batch_id + 1).where(F.col("day").isin(*days))
        write_batch(switch_days(stored.join(touched, ["device_id", "day"], "left_semi")), f"{root}/days", batch_id)


def run_switch_changes(samples: DataFrame, root: str) -> DataFrame:
    """Run the stream until its input ends; the samples where a device's switch state changes, so far."""
    spark = samples.sparkSession
    kept = samples.select("device_id", "seq", "sent_at", "temperature_c", "humidity_pct", "switch_state")
    writer = kept.writeStream.foreachBatch(lambda batch, batch_id: apply_switch_batch(batch, batch_id, root))
    run_available_now(writer.option("checkpointLocation", f"{root}/_checkpoint"))
    days = read_batches(spark, f"{root}/days")
    if days is None:
        return spark.createDataFrame([], "device_id string, seq bigint, sent_at timestamp_ntz, switch_state string")
    return switch_changes(latest_per_key(days, ["device_id", "day"]))


def stream_switch_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The telemetry samples where a device's switch state changes; every device starts off."""
    return run_switch_changes(table_stream(spark, tables_dir, "device_telemetry"), root or new_run_dir(spark, "switch_changes"))


STREAM_VALID_TELEMETRY_SQL = """
SELECT * FROM device_telemetry
WHERE lower(CAST(temperature_c AS VARCHAR)) <> 'nan' AND lower(CAST(humidity_pct AS VARCHAR)) <> 'nan'
"""

STREAM_SWITCH_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT device_id, seq, sent_at, temperature_c, humidity_pct, switch_state
           FROM device_telemetry WHERE switch_state IS NOT NULL),
s AS (SELECT *, lower(trim(switch_state)) AS st,
             COALESCE(lag(lower(trim(switch_state))) OVER (PARTITION BY device_id ORDER BY sent_at, seq), 'off') AS prev
      FROM d)
SELECT device_id, seq, sent_at, switch_state FROM s WHERE st <> prev
"""
