"""Written outputs: landed payload files, exported CSV files and partitioned writes."""

from __future__ import annotations

import csv
import glob
import hashlib
import os
import tempfile

from dustline.plans import runs
from dustline.sources.sinks import land_payloads, stage_batch
from dustline.sources.tables import read_table


def test_landed_payloads_are_byte_identical_and_rerun_safe(spark, small_dir):
    snapshots = read_table(spark, small_dir, "feed_snapshots")
    root = tempfile.mkdtemp(prefix="land-test-")
    first = {r["snapshot_id"]: r for r in land_payloads(snapshots, root).collect()}
    files = sorted(glob.glob(f"{root}/*/*/*/*.json"))
    assert len(files) == snapshots.count() == len(first)
    payloads = {r["snapshot_id"]: r["payload"] for r in snapshots.select("snapshot_id", "payload").collect()}
    for path in files:
        sid = int(os.path.basename(path)[:-5])
        data = open(path, "rb").read()
        assert data == payloads[sid].encode("utf-8")
        assert first[sid]["payload_md5"] == hashlib.md5(data).hexdigest()
        assert first[sid]["payload_bytes"] == len(data)
        owner, day, hhmm = path.split("/")[-4:-1]
        assert owner == first[sid]["data_owner"].lower() and day == str(first[sid]["ingest_date"])
        assert hhmm == first[sid]["ingest_hhmm"]
    land_payloads(snapshots, root).count()
    assert sorted(glob.glob(f"{root}/*/*/*/*.json")) == files


def test_exported_marts_are_single_ordered_csv_files(spark, small_dir):
    root = tempfile.mkdtemp(prefix="export-test-")
    counts = {r["mart"]: r["rows_written"] for r in runs.export_marts_csv(spark, small_dir, root=root).collect()}
    for mart, order in [("mart_transaction_24h", ["data_owner", "station_info_id", "master_datetime_utc"]),
                        ("mart_accumulation_24h", ["data_owner", "datetime_utc"])]:
        parts = glob.glob(f"{root}/csv/{mart}/part-*.csv")
        assert len(parts) == 1
        with open(parts[0], encoding="utf-8", newline="") as fh:
            rows = list(csv.DictReader(fh))
        assert len(rows) == counts[mart] == spark.read.parquet(f"{root}/tables/{mart}").count()
        keys = [tuple(r[c] for c in order) for r in rows]
        assert keys == sorted(keys)
        assert all(len(r["datetime_utc"]) == 19 for r in rows)


def test_staging_refuses_an_empty_batch(spark, small_dir):
    empty = read_table(spark, small_dir, "feed_snapshots").where("false")
    try:
        stage_batch(empty, tempfile.mkdtemp(prefix="stage-test-"))
    except ValueError:
        return
    raise AssertionError("an empty batch was staged")


def test_warehouse_run_agrees_with_the_standalone_jobs(spark, small_dir):
    from pyspark.sql import functions as F

    from dustline.plans import feeds, warehouse

    steps = {r["step"]: r for r in runs.run_warehouse_batch(spark, small_dir,
                                                            root=tempfile.mkdtemp(prefix="run-test-")).collect()}
    readings = feeds.canonical(read_table(spark, small_dir, "feed_snapshots"), read_table(spark, small_dir, "nt_devices"))
    day = readings.where(F.col("ingest_date") == "2026-12-01")
    assert steps["processed"]["rows"] == day.count()
    assert steps["station_reads_appended"]["rows"] == warehouse.fact_reads_merge(spark, small_dir).count()
    assert steps["station_info"]["rows"] == warehouse.station_dimension_merge_frame(spark, small_dir).count()
    current = spark.read.parquet(steps["station_info"]["path"]).where("is_current").count()
    assert steps["mart_transaction_24h"]["rows"] == 24 * current
    assert steps["mart_accumulation_24h"]["rows"] == current == steps["csv_mart_accumulation_24h"]["rows"]
