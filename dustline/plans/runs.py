"""The scheduled warehouse run: raw payloads through discovery, the dimension, facts, marts and CSV.

One Spark job replaces the per-provider task graph: the four providers are
discovered in one plan each and unioned, so there is one dimension merge and one
fact append per run. Every output is written to a folder under the run's root;
a rerun of the same batch replaces its partitions rather than adding to them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustline.functions.timeutil import date_lit, ntz
from dustline.plans import feeds, marts, warehouse
from dustline.session import new_run_dir
from dustline.sources.batches import read_batches
from dustline.sources.sinks import export_csv, land_payloads, stage_batch, write_partitions
from dustline.sources.tables import read_table

DEFAULT_TODAY = date(2026, 12, 1)


def land_raw_payloads(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land every payload unchanged under owner / day / hour-minute folders; one row per snapshot."""
    root = root or new_run_dir(spark, "raw")
    return land_payloads(read_table(spark, tables_dir, "feed_snapshots"), root)


def build_marts(reads: DataFrame, stations: DataFrame, now: datetime, root: str) -> tuple[DataFrame, DataFrame]:
    """Replace both marts under ``root``; the accumulation mart is built from the written transaction mart."""
    spark = reads.sparkSession
    tx_path, acc_path = f"{root}/mart_transaction_24h", f"{root}/mart_accumulation_24h"
    marts.mart_transaction_24h(reads, stations, now).write.mode("overwrite").parquet(tx_path)
    transaction = spark.read.parquet(tx_path)
    marts.mart_accumulation_24h(transaction, stations, now).write.mode("overwrite").parquet(acc_path)
    return transaction, spark.read.parquet(acc_path)


def export_marts(transaction: DataFrame, accumulation: DataFrame, root: str) -> DataFrame:
    """Write each mart as one CSV file with a header and return (mart, rows_written)."""
    spark = transaction.sparkSession
    n_tx = export_csv(transaction, f"{root}/mart_transaction_24h",
                      ["data_owner", "station_info_id", "master_datetime_utc"])
    n_acc = export_csv(accumulation, f"{root}/mart_accumulation_24h", ["data_owner", "datetime_utc"])
    return spark.createDataFrame(
        [("mart_transaction_24h", n_tx), ("mart_accumulation_24h", n_acc)], "mart string, rows_written bigint"
    )


def export_marts_csv(spark: SparkSession, tables_dir: str, now: datetime = marts.DEFAULT_NOW,
                     root: str | None = None) -> DataFrame:
    """Write each mart as one CSV file with a header and return (mart, rows_written).

    Tables are read from ``tables_dir``.
    """
    root = root or new_run_dir(spark, "marts")
    transaction, accumulation = build_marts(
        read_table(spark, tables_dir, "station_reads"), read_table(spark, tables_dir, "station_info"), now,
        f"{root}/tables",
    )
    return export_marts(transaction, accumulation, f"{root}/csv")


def run_warehouse_batch(
    spark: SparkSession,
    tables_dir: str,
    today: date = DEFAULT_TODAY,
    now: datetime | None = None,
    root: str | None = None,
    hour: datetime | None = None,
) -> DataFrame:
    """One run end to end over the snapshots ingested on ``today`` (or only in the ingest ``hour`` given).

    Steps: land payloads; discover each provider (NT errors quarantined); map to
    the shared reading schema and stage it (an empty batch is refused); write the
    processed rows by ingest day; merge the station dimension into a new folder;
    append the new facts by ingest day; rebuild both marts; export them as CSV.
    Later runs over the same ``root`` start from the dimension and facts that earlier
    ones left there, so repeating a run adds nothing.
    Returns one row per step with the rows it wrote and where.
    """
    if hour is not None:
        hour = hour.replace(minute=0, second=0, microsecond=0)
        today = hour.date()
        now = now or hour + timedelta(minutes=59, seconds=59)
    now = now or datetime(today.year, today.month, today.day, 23, 59, 59)
    root = root or new_run_dir(spark, "warehouse")
    snapshots = read_table(spark, tables_dir, "feed_snapshots").where(
        F.to_date("ingest_datetime") == date_lit(today)
    )
    if hour is not None:
        snapshots = snapshots.where((F.col("ingest_datetime") >= ntz(hour))
                                    & (F.col("ingest_datetime") < ntz(hour + timedelta(hours=1))))
    devices = read_table(spark, tables_dir, "nt_devices")
    steps: list[tuple[str, int, str]] = []

    landed = land_payloads(snapshots, f"{root}/raw")
    steps.append(("land_raw_payloads", landed.count(), f"{root}/raw"))

    discovered = {
        "PCD": feeds.discover_pcd(snapshots),
        "CCDC": feeds.discover_ccdc(snapshots),
        "DPM": feeds.discover_dpm(snapshots),
        "NT": feeds.discover_nt(snapshots, devices),
    }
    for owner, df in discovered.items():
        path = f"{root}/discovery/{owner.lower()}"
        write_partitions(df.withColumn("data_owner", F.lit(owner)), path, ["data_owner", "ingest_date"])
        discovered[owner] = spark.read.parquet(path).drop("data_owner")
        steps.append((f"discover_{owner.lower()}", discovered[owner].count(), path))
    errors = feeds.discover_nt_errors(snapshots)
    errors.write.mode("overwrite").parquet(f"{root}/quarantine/nt_errors")
    steps.append(("quarantine_nt_errors", spark.read.parquet(f"{root}/quarantine/nt_errors").count(),
                  f"{root}/quarantine/nt_errors"))

    processed = feeds.canonical_from_discovery(
        discovered["PCD"], discovered["CCDC"], discovered["DPM"], discovered["NT"]
    ).select(*feeds.CANONICAL_COLUMNS)
    staged = stage_batch(processed, f"{root}/staging/processed")
    write_partitions(staged, f"{root}/processed", ["ingest_date"])
    steps.append(("processed", staged.count(), f"{root}/processed"))

    facts = read_table(spark, tables_dir, "station_reads")
    dimension, dim_path = warehouse.apply_day(staged, today, read_table(spark, tables_dir, "admin_areas"),
                                              read_table(spark, tables_dir, "station_info"), facts, root)
    steps.append(("station_info", dimension.count(), dim_path))

    facts_path = f"{root}/station_reads_appended"
    appended = read_batches(spark, facts_path)
    steps.append(("station_reads_appended", 0 if appended is None else appended.count(), facts_path))

    all_facts = warehouse.stored_facts(facts, facts_path)
    transaction, accumulation = build_marts(all_facts, dimension, now, f"{root}/marts")
    steps.append(("mart_transaction_24h", transaction.count(), f"{root}/marts/mart_transaction_24h"))
    steps.append(("mart_accumulation_24h", accumulation.count(), f"{root}/marts/mart_accumulation_24h"))
    exported = export_marts(transaction, accumulation, f"{root}/public")
    for row in exported.collect():
        steps.append((f"csv_{row['mart']}", row["rows_written"], f"{root}/public/{row['mart']}"))
    return spark.createDataFrame(steps, "step string, rows bigint, path string")


def hourly_warehouse_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run end to end over the snapshots ingested on ``today`` (or only in the ingest ``hour`` given).

    Tables are read from ``tables_dir``.
    """
    return run_warehouse_batch(spark, tables_dir)


def warehouse_backfill(spark: SparkSession, tables_dir: str, root: str | None = None,
                       days: Sequence[date] | None = None) -> DataFrame:
    """Replay the feed days in order through dimension and facts; every fact appended under ``root``.

    All readings are parsed once and written by ingest day. Each day then starts from
    the dimension and facts that the one before left in the root, so a replay that
    stopped can go on there, and one repeated appends nothing. ``days`` limits the
    replay, for instance to days that arrived since. Both marts are replaced after the
    last day. Facts carry the start and the name of the station version that they were
    linked to when they were appended; later versions don't change them.
    """
    root = root or new_run_dir(spark, "warehouse-backfill")
    areas, stations, facts = (read_table(spark, tables_dir, name) for name in ("admin_areas", "station_info", "station_reads"))
    readings = feeds.canonical(read_table(spark, tables_dir, "feed_snapshots"), read_table(spark, tables_dir, "nt_devices"))
    write_partitions(readings, f"{root}/processed", ["ingest_date"])
    processed = spark.read.parquet(f"{root}/processed")
    # One row for each ingest day, which only the names of the written folders are read for.
    stored = sorted(row[0] for row in processed.select("ingest_date").where("ingest_date IS NOT NULL").distinct().collect())
    for day in stored if days is None else sorted(set(days) & set(stored)):
        warehouse.apply_day(processed.where(F.col("ingest_date") == date_lit(day)), day, areas, stations,
                            facts, root)
    dimension, _ = warehouse.latest_stations(stations, root)
    appended = f"{root}/station_reads_appended"
    if stored:
        now = datetime.combine(stored[-1], time(23, 59, 59))
        build_marts(warehouse.stored_facts(facts, appended), dimension, now, f"{root}/marts")
    versions = dimension.select("station_info_id", F.col("start_date").alias("version_start"),
                                F.col("station_name_th").alias("version_name"))
    return warehouse.stored_facts(facts.limit(0), appended).join(versions, "station_info_id", "left").select(
        F.to_date("ingest_datetime").alias("ingest_date"), "data_owner", "station_id", "datetime", "ingest_datetime",
        "pm25_aqi", "pm25_value", "pm25_color_id", "version_start", "version_name")
