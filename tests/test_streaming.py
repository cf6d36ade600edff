"""Streams against their batch twins, across several micro-batches and a restart from the checkpoint."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from dustline.plans import feeds
from dustline.plans.telemetry import daily_on_time
from dustline.sources.tables import read_table
from dustline.streaming.common import folder_stream, run_available_now
from dustline.streaming.ingest import feed_ingest, read_processed
from dustline.streaming.telemetry import run_switch_changes


def _land_in_parts(df, folder, column, cuts):
    """Write a table's rows as several Parquet files, oldest first, the way they would arrive."""
    lo = None
    for i, hi in enumerate(cuts + [None]):
        part = df
        if lo is not None:
            part = part.where(F.col(column) >= lo)
        if hi is not None:
            part = part.where(F.col(column) < hi)
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/arrival_{i:03d}")
        lo = hi


def test_feed_ingest_restart_processes_each_snapshot_once(spark, small_dir):
    snapshots = read_table(spark, small_dir, "feed_snapshots")
    devices = read_table(spark, small_dir, "nt_devices")
    work = tempfile.mkdtemp(prefix="ingest-test-")
    landing, out, checkpoint = f"{work}/landing", f"{work}/out", f"{work}/checkpoint"
    # First arrivals: day one in two files, processed one file per micro-batch.
    day_one = snapshots.where(F.col("ingest_datetime") < "2026-12-01 00:00:00")
    _land_in_parts(day_one, landing, "ingest_datetime", ["2026-11-30 12:00:00"])
    run_available_now(feed_ingest(folder_stream(spark, f"{landing}/*", snapshots.schema, 1), devices, out, checkpoint))
    before = read_processed(spark, out).count()
    # Restart from the same checkpoint once the rest has arrived.
    rest = snapshots.where(F.col("ingest_datetime") >= "2026-12-01 00:00:00")
    rest.coalesce(1).write.parquet(f"{landing}/arrival_later")
    run_available_now(feed_ingest(folder_stream(spark, f"{landing}/*", snapshots.schema, 1), devices, out, checkpoint))
    got = read_processed(spark, out)
    want = feeds.canonical(snapshots, devices)
    assert 0 < before < got.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_switch_changes_in_any_order_of_arrival(spark):
    # Made-up samples of two devices; the first sample repeats the start state.
    rows = [("d1", 1, "2026-11-28 00:00:00", "off"), ("d1", 2, "2026-11-28 00:00:30", "on"),
            ("d1", 3, "2026-11-28 00:01:00", " ON "), ("d1", 4, "2026-11-28 00:01:30", None),
            ("d1", 5, "2026-11-28 00:02:00", "off"), ("d1", 5, "2026-11-28 00:02:00", "off"),
            ("d1", 6, "2026-11-29 00:02:00", "off"), ("d1", 7, "2026-11-30 00:02:00", "on"), ("d2", 1, "2026-11-28 00:00:00", "on")]
    df = spark.createDataFrame([(*r, 1.0, None) for r in rows],
                               "device_id string, seq long, sent_at string, switch_state string, temperature_c double, "
                               "humidity_pct double").withColumn("sent_at", F.col("sent_at").cast("timestamp_ntz"))
    for arrivals in ([(1, 2), (3, 4), (5, 7)], [(7, 7), (3, 5), (6, 6), (1, 2)]):
        work = tempfile.mkdtemp(prefix="switch-test-")
        for i, (lo, hi) in enumerate(arrivals[:-1]):
            df.where(F.col("seq").between(lo, hi)).coalesce(1).write.parquet(f"{work}/landing/part_{i}")
        run_switch_changes(folder_stream(spark, f"{work}/landing/*", df.schema, max_files_per_trigger=1), f"{work}/out")
        # Restart from the same checkpoint once the rest has arrived.
        df.where(F.col("seq").between(*arrivals[-1])).coalesce(1).write.parquet(f"{work}/landing/part_later")
        found = run_switch_changes(folder_stream(spark, f"{work}/landing/*", df.schema, max_files_per_trigger=1), f"{work}/out")
        assert sorted((r["device_id"], r["seq"]) for r in found.collect()) == [("d1", 2), ("d1", 5), ("d1", 7), ("d2", 1)]


def test_on_time_is_split_at_midnight(spark):
    # Made-up samples: on from 22:00 over a day without samples to 01:00 two days later.
    rows = [("d", 1, "2026-11-27 21:00:00", "off"), ("d", 2, "2026-11-27 22:00:00", "on"), ("d", 3, "2026-11-29 01:00:00", "Off "),
            ("d", 4, "2026-11-29 02:00:00", "broken"), ("d", 5, "2026-11-29 03:00:00", "on"), ("d", 5, "2026-11-29 03:00:00", "on"),
            ("e", 1, "2026-11-27 10:00:00", "on")]
    df = spark.createDataFrame([(*r, 1.0, 2.0) for r in rows],
                               "device_id string, seq long, sent_at string, switch_state string, temperature_c double, "
                               "humidity_pct double").withColumn("sent_at", F.col("sent_at").cast("timestamp_ntz"))
    got = sorted((r.device_id, r.day.day, r.on_seconds, r.samples, r.switches) for r in daily_on_time(df).collect())
    assert got == [("d", 27, 7200.0, 2, 1), ("d", 28, 86400.0, 0, 0), ("d", 29, 3600.0, 2, 2), ("e", 27, 0.0, 1, 1)]


def test_warehouse_batch_replay_changes_nothing(spark, small_dir):
    from dustline.streaming.ingest import apply_reading_batch

    readings = feeds.canonical(read_table(spark, small_dir, "feed_snapshots"), read_table(spark, small_dir, "nt_devices"))
    areas = read_table(spark, small_dir, "admin_areas")
    stations = read_table(spark, small_dir, "station_info")
    facts = read_table(spark, small_dir, "station_reads")
    root = tempfile.mkdtemp(prefix="upsert-test-")
    first_day = readings.where(F.col("ingest_date") == "2026-11-30")
    second_day = readings.where(F.col("ingest_date") == "2026-12-01")
    apply_reading_batch(first_day, 0, areas, stations, facts, root)
    apply_reading_batch(second_day, 1, areas, stations, facts, root)

    def snapshot():
        tables = {}
        for name in ["station_info", "station_reads", "marts/mart_transaction_24h", "marts/mart_accumulation_24h"]:
            tables[name] = sorted(map(tuple, spark.read.parquet(f"{root}/{name}").collect()), key=repr)
        return tables

    before = snapshot()
    apply_reading_batch(second_day, 1, areas, stations, facts, root)
    assert snapshot() == before
    current = spark.read.parquet(f"{root}/station_info").where("batch = 1 AND is_current")
    assert current.groupBy("data_owner", "station_id").count().where("count > 1").count() <= \
        stations.where("is_current").groupBy("data_owner", "station_id").count().where("count > 1").count()


def _reading(station, when, value, ingest, band=1):
    return (None, ingest, when, station, None, value, band, "NT")


def test_hourly_windows_do_not_depend_on_how_rows_arrive(spark, tmp_path):
    from datetime import datetime, timedelta

    from dustline.streaming import readings

    start = datetime(2026, 11, 1)
    rows = []
    for hour in range(0, 200, 3):
        when = start + timedelta(hours=hour, minutes=hour % 7)
        rows.append(_reading("a" if hour % 2 else "b", when, float(hour), when + timedelta(hours=1), hour % 6))
        rows.append(_reading("a", when.replace(minute=5), hour / 2, when + timedelta(hours=2 + hour % 60), 5 - hour % 6))
    # A correction eleven days late, a stale copy that late, and a window that only a late reading has.
    rows += [_reading("a", start + timedelta(hours=3), 99.0, start + timedelta(days=11), 5),
             _reading("a", start + timedelta(hours=9), 98.0, start - timedelta(days=1), 5),
             _reading("c", start + timedelta(hours=1), 7.0, start + timedelta(days=11, hours=1)), _reading(None, start, 1.0, start)]
    schema = ("station_info_id string, ingest_datetime timestamp_ntz, datetime timestamp_ntz, station_id string, pm25_aqi bigint, "
              "pm25_value double, pm25_color_id bigint, data_owner string")
    want_hours = sorted(map(tuple, readings.hourly_latest_batch(spark.createDataFrame(rows, schema)).collect()), key=repr)
    want_bands = sorted(map(tuple, readings.band_counts(
        readings.hourly_latest_batch(spark.createDataFrame(rows, schema))).collect()), key=repr)
    arrived = sorted(rows, key=lambda r: r[1])
    mixed = arrived[60:90] + arrived[:30] + arrived[90:] + arrived[30:60]
    for name, order, files in (("one", arrived, 1), ("many", arrived, 5), ("mixed", mixed, 4)):
        root, size = str(tmp_path / name), -(-len(rows) // files)
        for i in range(files):
            spark.createDataFrame(order[i * size : (i + 1) * size], schema).coalesce(1).write.parquet(f"{root}/landing/part_{i}")
        readings.run_hourly(folder_stream(spark, f"{root}/landing/*", spark.createDataFrame([], schema).schema, 1), root)
        hours = readings._final_rows(spark, root, "hourly", readings.HOURLY_KEY, readings.HOURLY_COLUMNS)
        assert sorted(map(tuple, hours.collect()), key=repr) == want_hours, name
        columns = [*readings.BAND_KEY, *[f"accum_color_{k}" for k in range(6)]]
        assert sorted(map(tuple, readings._final_rows(spark, root, "bands", readings.BAND_KEY, columns).collect()), key=repr) == want_bands
        emitted = spark.read.parquet(f"{root}/hourly")
        again = emitted.groupBy(*readings.HOURLY_KEY).count().where("count > 1")
        if name != "mixed":
            assert {(r.station_id, r.window_start) for r in again.collect()} <= {("a", start + timedelta(hours=3))}


def test_band_counts_equal_those_over_every_window_of_every_hour(spark):
    from datetime import datetime, timedelta

    from dustline.streaming import readings

    # Made-up hours with short and long gaps, one unknown band and one unknown owner.
    start = datetime(2026, 11, 1)
    rows = [(owner, station, start + timedelta(hours=h), None if h == 5 else h % 6)
            for owner, station in (("NT", "a"), (None, "b")) for h in (0, 1, 2, 5, 28, 29, 53, 54, 100)]
    hourly = spark.createDataFrame(rows, "data_owner string, station_id string, window_start timestamp_ntz, pm25_color_id long")
    want = readings.window_ends(hourly).groupBy(*readings.BAND_KEY).agg(
        *[F.count_if(F.col("pm25_color_id") == k).alias(f"accum_color_{k}") for k in range(1, 6)])
    got = readings.band_counts(hourly)
    assert sorted(map(tuple, got.drop("accum_color_0").collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_band_counts_of_one_long_history_are_spread_over_tasks(spark):
    from dustline.streaming import readings

    # Made-up station with a reading in two of three hours of most of a year, across the ends of several blocks.
    hourly = spark.sql("SELECT 'NT' AS data_owner, 'a' AS station_id, TIMESTAMP_NTZ'2026-01-01' + make_dt_interval(0, id) AS "
                       "window_start, id % 7 AS pm25_color_id FROM range(7000) WHERE id % 3 != 0 AND id % 700 > 30").localCheckpoint()
    want = readings.window_ends(hourly).groupBy(*readings.BAND_KEY).agg(
        *[F.count_if(F.col("pm25_color_id") == k).alias(f"accum_color_{k}") for k in range(1, 6)])
    got = readings._spread_band_counts(hourly)
    assert got.select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(map(tuple, got.drop("accum_color_0").collect())) == sorted(map(tuple, want.collect()))


def test_hourly_tasks_grow_with_the_rows(spark):
    from dustline.streaming import readings

    few = readings.task_count(spark, 1000)
    assert few == spark.sparkContext.defaultParallelism
    assert readings.task_count(spark, 1000 * few * readings.ROWS_PER_TASK) == 1000 * few
