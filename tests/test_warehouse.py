"""The station dimension, fact merge and marts: laws and hand-built cases."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dustline.plans import feeds, marts, runs, warehouse
from dustline.sources.tables import read_table

DAY = date(2026, 12, 1)
DIM_SCHEMA = (
    "station_info_id string, data_owner string, station_id string, station_name_th string, longitude double, "
    "latitude double, tb_id string, tb_th string, tb_en string, ap_id string, ap_th string, ap_en string, "
    "pv_id string, pv_th string, pv_en string, start_date date, end_date date, is_current boolean"
)
BATCH_SCHEMA = (
    "data_owner string, station_id string, station_name_th string, longitude double, latitude double, tb_id string, "
    "tb_th string, tb_en string, ap_id string, ap_th string, ap_en string, pv_id string, pv_th string, pv_en string"
)
AREA = ["t1", "ตำบล", "T1", "a1", "อำเภอ", "A1", "p1", "จังหวัด", "P1"]


def _dim_row(sid, key, name, lon, start, end=None, current=True, area=AREA):
    return (sid, "PCD", key, name, lon, 10.0, *area, start, end, current)


def test_scd2_merge_cases(spark):
    # Made-up dimension: unchanged, changed, absent, null-name and keys with two current rows, different or equal.
    dim = spark.createDataFrame([
        _dim_row("v1", "same", "A", 100.0, date(2026, 1, 1)),
        _dim_row("v2", "moved", "B", 100.0, date(2026, 1, 1)),
        _dim_row("v3", "absent", "C", 100.0, date(2026, 1, 1)),
        _dim_row("v4", "nullname", None, 100.0, date(2026, 1, 1)),
        _dim_row("v5", "twice", "D", 100.0, date(2026, 1, 1)),
        _dim_row("v6", "twice", "D2", 100.0, date(2026, 1, 1)),
        _dim_row("v7", "equal", "G", 100.0, date(2026, 1, 1)),
        _dim_row("v8", "equal", "G", 100.0, date(2026, 1, 1)),
        _dim_row("v0", "moved", "B", 99.0, date(2025, 1, 1), date(2026, 1, 1), False),
    ], DIM_SCHEMA)
    batch = spark.createDataFrame([
        ("PCD", "same", "A", 100.0, 10.0, *AREA),
        ("PCD", "moved", "B", 101.0, 10.0, *AREA),
        ("PCD", "nullname", "E", 100.0, 10.0, *AREA),
        ("PCD", "twice", "D", 100.0, 10.0, *AREA),
        ("PCD", "equal", "G", 100.0, 10.0, *AREA),
        ("PCD", "new", "F", 100.0, 10.0, *AREA),
    ], BATCH_SCHEMA)
    out = warehouse.scd2_merge(dim, batch, DAY)
    rows = out.collect()
    by_id = {r["station_info_id"]: r for r in rows}
    assert by_id["v1"]["is_current"] and by_id["v1"]["end_date"] is None
    assert not by_id["v2"]["is_current"] and by_id["v2"]["end_date"] == DAY
    assert by_id["v3"]["is_current"]
    assert not by_id["v4"]["is_current"]
    assert by_id["v5"]["is_current"] and not by_id["v6"]["is_current"]
    assert by_id["v0"]["end_date"] == date(2026, 1, 1)
    new = [r for r in rows if r["start_date"] == DAY]
    assert sorted(r["station_id"] for r in new) == ["moved", "new", "nullname"]
    assert all(r["is_current"] and r["end_date"] is None for r in new)
    assert all(by_id[v]["is_current"] and by_id[v]["end_date"] is None for v in ("v7", "v8"))
    current = [r["station_id"] for r in rows if r["is_current"] and r["station_id"] != "equal"]
    assert len(current) == len(set(current))
    again = warehouse.scd2_merge(out, batch, DAY)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_dimension_merge_twice_changes_nothing(spark, mid_dir):
    once = warehouse.station_dimension_merge_frame(spark, mid_dir).cache()
    readings = feeds.canonical(read_table(spark, mid_dir, "feed_snapshots"), read_table(spark, mid_dir, "nt_devices"))
    batch = warehouse.station_batch(readings, read_table(spark, mid_dir, "admin_areas"), DAY)
    twice = warehouse.scd2_merge(once, batch, DAY)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0
    current = once.where("is_current").select("data_owner", "station_id", *warehouse.TRACKED)
    differing = current.join(batch.select("data_owner", "station_id"), ["data_owner", "station_id"], "left_semi").exceptAll(
        batch.select(*current.columns))
    assert differing.join(batch.select(*current.columns), current.columns, "left_anti").where(
        "station_name_th IS NOT NULL AND tb_id IS NOT NULL AND longitude IS NOT NULL").count() == 0


def test_fact_merge_replay_appends_nothing(spark, mid_dir):
    readings = feeds.canonical(read_table(spark, mid_dir, "feed_snapshots"), read_table(spark, mid_dir, "nt_devices"))
    facts = read_table(spark, mid_dir, "station_reads")
    dim = read_table(spark, mid_dir, "station_info")
    fresh = warehouse.new_facts(facts, readings, dim, DAY).cache()
    assert fresh.count() > 0
    after = facts.select(*warehouse.FACT_COLUMNS).unionByName(fresh)
    assert warehouse.new_facts(after, readings, dim, DAY).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_mart_shapes(spark, scale):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    stations = read_table(spark, d, "station_info")
    tx = marts.transaction_24h_job(spark, d).cache()
    n_current = stations.where("is_current").count()
    assert tx.count() == 24 * n_current
    assert tx.groupBy("station_info_id").count().where("count <> 24").count() == 0
    acc = marts.mart_accumulation_24h(tx, stations).collect()
    assert len(acc) == n_current
    assert all(sum(r[f"accum_color_{k}"] for k in range(6)) == 24 for r in acc)
    silent = [r for r in acc if r["datetime_utc"] == datetime(1990, 1, 1)]
    assert all(r["accum_color_0"] == 24 and r["pm25_value"] == -999 for r in silent)


def test_latest_revision_prefers_newest_ingest(spark):
    rows = [
        ("s1", datetime(2026, 11, 30, 10, 0), datetime(2026, 11, 30, 11, 30), 10.0),
        ("s1", datetime(2026, 11, 30, 10, 0), datetime(2026, 11, 30, 12, 30), 20.0),
        ("s1", datetime(2026, 11, 30, 10, 5), datetime(2026, 11, 30, 12, 30), 30.0),
        ("s1", datetime(2026, 11, 28, 10, 0), datetime(2026, 11, 30, 12, 30), 40.0),
    ]
    reads = spark.createDataFrame(rows, "station_info_id string, datetime timestamp_ntz, ingest_datetime timestamp_ntz, "
                                        "pm25_value double").withColumn("pm25_aqi", F.lit(1).cast("bigint")).withColumn(
        "pm25_color_id", F.lit(1).cast("bigint"))
    got = marts.latest_revision(reads, datetime(2026, 11, 30, 23, 59, 59)).collect()
    assert [(r["datetime"].hour, r["pm25_value"]) for r in got] == [(10, 20.0)]


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", "k4"]), st.sampled_from(["A", "B", None]),
                       st.sampled_from([100.0, 101.0])), min_size=0, max_size=6),
    st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3", "k5"]), st.sampled_from(["A", "B", None]),
                       st.sampled_from([100.0, 101.0])), min_size=1, max_size=4, unique_by=lambda t: t[0]),
)
def test_scd2_laws(spark, dim_rows, batch_rows):
    # Made-up dimension versions (some keys with two current rows) and a made-up batch.
    dim = spark.createDataFrame(
        [_dim_row(f"v{i}", k, name, lon, date(2026, 1, 1)) for i, (k, name, lon) in enumerate(dim_rows)], DIM_SCHEMA)
    batch = spark.createDataFrame([("PCD", k, name, lon, 10.0, *AREA) for k, name, lon in batch_rows], BATCH_SCHEMA)
    once = warehouse.scd2_merge(dim, batch, DAY)
    rows = sorted(map(tuple, once.collect()), key=repr)
    twice = sorted(map(tuple, warehouse.scd2_merge(once, batch, DAY).collect()), key=repr)
    assert twice == rows
    current = [r for r in once.collect() if r["is_current"]]
    touched = {k for k, _, _ in batch_rows}
    for key in touched:
        mine = [r for r in current if r["station_id"] == key]
        name, lon = next((n, x) for k, n, x in batch_rows if k == key)
        before = [(n, x) for k, n, x in dim_rows if k == key]
        assert len(mine) == (len(before) if before and set(before) == {(name, lon)} else 1)
        assert all(r["station_name_th"] == name and r["longitude"] == lon for r in mine)
    before = {r["station_info_id"]: r for r in dim.collect()}
    for r in once.collect():
        if r["station_info_id"] in before:
            old = before[r["station_info_id"]]
            assert r["start_date"] == old["start_date"] and r["station_name_th"] == old["station_name_th"]
            assert r["is_current"] == old["is_current"] or (not r["is_current"] and r["end_date"] == DAY)


def test_facts_are_appended_once(spark, small_dir, tmp_path):
    root = str(tmp_path / "facts")
    first = warehouse.fact_reads_merge(spark, small_dir, root=root)
    stored = spark.read.parquet(f"{root}/station_reads_appended")
    assert first.count() == stored.count() > 0 and {str(r[0]) for r in stored.select("ingest_date").distinct().collect()} == {str(DAY)}
    assert warehouse.fact_reads_merge(spark, small_dir, root=root).count() == 0


def test_backfill_starts_each_day_from_the_one_before(spark, small_dir, tmp_path):
    root = str(tmp_path / "backfill")
    got = runs.warehouse_backfill(spark, small_dir, root=root)
    rows = sorted(map(tuple, got.collect()), key=repr)
    days = sorted({r[0] for r in rows})
    assert len(days) > 1 and len(rows) == len(set(rows))
    versions = spark.read.parquet(f"{root}/station_info").where("batch = 0")
    first_day = got.where(F.col("ingest_date") == days[0]).where("version_start IS NOT NULL")
    linked = first_day.join(versions.where("is_current").select(
        "data_owner", "station_id", F.col("start_date").alias("version_start"), F.col("station_name_th").alias("version_name")),
        ["data_owner", "station_id", "version_start"], "left_anti")
    assert linked.count() == 0
    # Again over the last day, then over all days: no fact is added, and the last day opens no version.
    before = spark.read.parquet(f"{root}/station_info").where(F.col("batch") == len(days) - 1).count()
    again = runs.warehouse_backfill(spark, small_dir, root=root, days=days[-1:])
    assert sorted(map(tuple, again.collect()), key=repr) == rows
    assert spark.read.parquet(f"{root}/station_info").where(F.col("batch") == len(days)).count() == before
    assert runs.warehouse_backfill(spark, small_dir, root=root).count() == len(rows)
    assert spark.read.parquet(f"{root}/marts/mart_accumulation_24h").count() > 0
