"""Area means, nearest neighbours, warehouse checks, deliveries and exact quantiles on small tables with known answers."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_comparison import assert_same_rows
from dustline.operators.quantiles import exact_quantiles
from dustline.operators.reshape import pivot_measures
from dustline.plans import audit, orders

READS = ("station_info_id string, ingest_datetime timestamp_ntz, datetime timestamp_ntz, station_id string, "
         "pm25_aqi bigint, pm25_value double, pm25_color_id bigint, data_owner string")
STATIONS = ("station_info_id string, data_owner string, station_id string, longitude double, latitude double, "
            "pv_id string, ap_id string, tb_id string, start_date date, end_date date, is_current boolean")


def _read(station, when, value, ingest=None, version="v", owner="NT", band=1):
    return (version, ingest or when, when, station, None, value, band, owner)


def _station(version, station, area, start, end=None, owner="NT", lon=100.0, lat=13.0):
    return (version, owner, station, lon, lat, area, area and area + "a", None, start, end, end is None)


@pytest.mark.parametrize("job, statement, digits", [
    (audit.warehouse_audit, audit.WAREHOUSE_AUDIT_SQL, 6), (audit.feed_delivery_report, audit.FEED_DELIVERY_REPORT_SQL, 6),
    (orders.order_pivot_measures, orders.ORDER_PIVOT_MEASURES_SQL, 8),
    (orders.order_numeric_profile, orders.ORDER_NUMERIC_PROFILE_SQL, 8),
    (orders.report_customer_segments, orders.REPORT_CUSTOMER_SEGMENTS_SQL, 6)])
def test_jobs_match_their_statements(spark, mid_dir, job, statement, digits):
    assert_same_rows(job(spark, mid_dir), statement, mid_dir, digits)


def test_audit_names_the_broken_rules(spark, tmp_path):
    now = datetime(2026, 11, 1)
    stations = spark.createDataFrame([
        _station("v1", "a", "p", date(2026, 1, 1), date(2026, 2, 1)), _station("v2", "a", "p", date(2026, 2, 1)),
        _station("v3", "b", "p", date(2026, 1, 1), date(2026, 3, 1)), _station("v4", "b", "p", date(2026, 2, 1), date(2026, 2, 2)),
        _station("v5", "b", "p", date(2026, 2, 20), date(2026, 4, 1)), _station("v6", "b", "p", date(2026, 2, 1), date(2026, 2, 1)),
        _station("v7", "c", "p", date(2026, 1, 1)), _station("v8", "c", "p", date(2026, 5, 1), owner="NT")], STATIONS)
    broken = {r.station_info_id: sorted(r.broken) for r in audit.broken_stations(stations).collect()}
    both = ["no_overlap", "one_current"]
    assert broken == {"v3": ["no_overlap"], "v4": ["no_overlap"], "v5": ["no_overlap"], "v7": both, "v8": both}
    reads = spark.createDataFrame([
        _read("a", now, 10.0, version="v2"), _read("a", now, 10.0, version="v2"), _read("b", now, 10.0, version=None),
        _read("b", now, 20.0, version="none", ingest=datetime(2026, 11, 2)), _read("b", now, None, version="v1", band=0, owner="DPM")], READS)
    got = {(r.rule, r.data_owner): (r.checked, r.failed) for r in audit.audit(reads, stations, str(tmp_path / "audit")).collect()}
    assert got["no_repeat", "NT"] == (4, 1) and got["has_version", "NT"] == (4, 1) and got["known_version", "NT"] == (4, 1)
    assert got["right_band", "NT"] == (4, 1) and got["own_version", "DPM"] == (1, 1) and got["one_current", "DPM"] == (0, 0)
    assert got["one_current", "NT"] == (8, 2) and len(got) == 14
    assert spark.read.parquet(str(tmp_path / "audit" / "station_reads")).where("rule = 'no_repeat'").count() == 1


def test_deliveries_show_silent_hours_and_repeats(spark):
    nt = json.dumps({"d1": {"result": {}}, "d2": {"error": None}, "d3": {"error": "offline"}})
    rows = [(1, "PCD", "2026-11-30 01:10:00", "f1", '{"stations": [{}, {}]}'), (2, "PCD", "2026-11-30 03:00:00", "f1", '{"stations": [{}, {}]}'),
            (3, "PCD", "2026-11-30 03:30:00", "f2", '{"stations": "none"}'), (4, "NT", "2026-11-30 03:59:59", "n", nt),
            (5, "NT", "2026-11-30 03:59:59", "n", nt), (6, "DPM", "2026-11-30 03:00:00", "d", "not json")]
    df = spark.createDataFrame(rows, "snapshot_id bigint, data_owner string, t string, object_name string, payload string")
    got = {(r.data_owner, r.hour.hour): tuple(r)[2:] for r in audit.delivery_report(
        df.withColumn("ingest_datetime", F.col("t").cast("timestamp_ntz"))).collect()}
    assert len(got) == 12 and got["PCD", 1] == (1, 0, 2, 0) and got["PCD", 2] == (0, 0, 0, 0)
    assert got["PCD", 3] == (2, 1, 0, 0) and got["NT", 3] == (2, 1, 3, 2) and got["DPM", 3] == (1, 0, 0, 0)


def test_quantiles_by_rank_equal_numpy(spark):
    random_ = random.Random(2)
    groups = {"a": [random_.gauss(0, 1) for _ in range(501)], None: [3.0, 1.0, 1.0, 2.0], "one": [5.0], "none": []}
    rows = [(key, v) for key, values in groups.items() for v in [*values, None]]
    df = spark.createDataFrame(rows, "g string, v double")
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r.quantiles for r in exact_quantiles(df, ["g"], "v", probabilities).collect()}
    assert got.pop("none") is None
    for key, quantiles in got.items():
        assert quantiles == pytest.approx(np.quantile(groups[key], probabilities).tolist())
    assert exact_quantiles(df.where("g = 'none'"), [], "v", [0.5]).first()[0] is None


def test_pivot_of_several_measures(spark):
    df = spark.createDataFrame([("x", "East", 1.0, 2.0), ("x", "East", 3.0, None), ("x", "North", 5.0, 1.0), ("y", "West", None, 4.0)],
                               "k string, region string, a double, b double")
    got = {r.k: r.asDict() for r in pivot_measures(df, "k", "region", ["a", "b"], ["sum", "mean"], ["East", "West"],
                                                   total="All", fill=0.0).collect()}
    assert got["x"]["sum_a_east"] == 4.0 and got["x"]["mean_b_east"] == 2.0 and got["x"]["sum_a_all"] == 9.0
    assert got["y"]["mean_a_west"] == 0.0 and got["All"]["mean_a_all"] == 3.0 and got["All"]["sum_b_west"] == 4.0


def test_customer_segments_fill_only_null_companies(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "Acme")], "customer_no int, company string")
    assert [tuple(r) for r in orders.customer_segments(df).orderBy("customer_no").collect()] == [
        (1, "End Customer", "B2B"), (2, "", "B2C"), (3, "Acme", "B2C")]
