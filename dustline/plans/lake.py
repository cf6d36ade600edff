"""Jobs over the lake folders the warehouse writes: raw payload files, processed partitions, exported CSV.

Each job first produces its folder with the warehouse's own writers (landing,
partitioned processed rows, clustered facts, mart export) and then reads it the
way a downstream user would, so the readers are exercised on real layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType)

from dustline.plans import feeds, marts, runs
from dustline.plans.feeds import PCD_SCHEMA
from dustline.session import new_run_dir
from dustline.sources import files
from dustline.sources.sinks import export_csv, land_payloads, stage_batch, write_partitions
from dustline.sources.tables import read_table


def _landed(spark: SparkSession, tables_dir: str) -> str:
    root = new_run_dir(spark, "raw")
    land_payloads(read_table(spark, tables_dir, "feed_snapshots"), root).count()
    return root


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed payload files (JSON only), with size and time; folders are not listed."""
    return files.file_manifest(spark, _landed(spark, tables_dir), [".json"])


def scan_json_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed PCD payload files read back as one document per file, with the file name per row."""
    root = _landed(spark, tables_dir)
    docs = files.scan_json_snapshots(spark, f"{root}/pcd/*/*/*.json", PCD_SCHEMA)
    return docs.select("file_name", F.size("stations").alias("stations"))


def scan_ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed readings written by ingest day, then one ingest time read back with partition pruning."""
    root = new_run_dir(spark, "processed")
    readings = feeds.canonical(read_table(spark, tables_dir, "feed_snapshots"), read_table(spark, tables_dir, "nt_devices"))
    write_partitions(readings, root, ["ingest_date"])
    latest = spark.read.parquet(root).agg(F.max("ingest_datetime")).first()[0]
    return files.scan_ingest_batch(spark, root, latest.strftime("%Y-%m-%d %H:%M:%S"))


def write_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table rewritten partitioned by ingest day and clustered by station and reading time."""
    root = new_run_dir(spark, "station_reads_clustered")
    return files.write_clustered(read_table(spark, tables_dir, "station_reads"), root, "ingest_datetime",
                                 ["data_owner", "station_id", "datetime"])


def replace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction mart replaced by a rebuild from the warehouse tables."""
    return files.replace_table(marts.transaction_24h_job(spark, tables_dir), new_run_dir(spark, "mart_transaction_24h"))


def append_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A collection created from one batch and extended by a second batch carrying a new field."""
    root = new_run_dir(spark, "customers")
    customers = read_table(spark, tables_dir, "customer")
    files.append_rows(customers.where(F.col("c_acctbal") < 0), root)
    extra = customers.where(~(F.col("c_acctbal") < 0) | F.col("c_acctbal").isNull()).withColumn(
        "balance_band", F.when(F.col("c_acctbal") >= 5000, "high").otherwise("normal"))
    return files.append_rows(extra, root)


def _exported(spark: SparkSession, tables_dir: str) -> str:
    root = new_run_dir(spark, "marts")
    runs.export_marts_csv(spark, tables_dir, root=root)
    return f"{root}/csv"


def scan_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported accumulation mart read back from CSV with inferred types and a column subset."""
    return files.scan_csv(spark, f"{_exported(spark, tables_dir)}/mart_accumulation_24h",
                          columns=["station_info_id", "data_owner", "pm25_value", "accum_color_0"])


TRANSACTION_CSV_SCHEMA = StructType([
    StructField("station_info_id", StringType()), StructField("master_datetime_utc", TimestampNTZType()),
    StructField("datetime_utc", TimestampNTZType()), StructField("data_owner", StringType()),
    StructField("pm25_aqi", LongType()), StructField("pm25_value", DoubleType()), StructField("pm25_color_id", LongType()),
    StructField("longitude", DoubleType()), StructField("latitude", DoubleType()), StructField("tb_id", StringType()),
    StructField("ap_id", StringType()), StructField("pv_id", StringType()),
])


def scan_csv_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported transaction mart read back with its declared schema."""
    return files.scan_csv_typed(spark, f"{_exported(spark, tables_dir)}/mart_transaction_24h", TRANSACTION_CSV_SCHEMA)


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical readings added to a day-partitioned dataset twice: the rerun replaces its partitions."""
    root = new_run_dir(spark, "processed")
    readings = feeds.canonical(read_table(spark, tables_dir, "feed_snapshots"), read_table(spark, tables_dir, "nt_devices"))
    write_partitions(readings, root, ["ingest_date"])
    write_partitions(readings, root, ["ingest_date"])
    return spark.read.parquet(root)


def stage_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical readings staged as a replaced table (an empty batch would be refused)."""
    readings = feeds.canonical(read_table(spark, tables_dir, "feed_snapshots"), read_table(spark, tables_dir, "nt_devices"))
    return stage_batch(readings, new_run_dir(spark, "staging"))


def export_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accumulation mart exported as one CSV file and read back."""
    root = new_run_dir(spark, "export")
    export_csv(marts.accumulation_24h_job(spark, tables_dir), root, ["data_owner", "datetime_utc", "station_info_id"])
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(root)
