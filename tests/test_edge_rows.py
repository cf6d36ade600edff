"""Null keys, copies, repeated runs and tables in several files; all rows here are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dustline.functions.strings import format_row
from dustline.operators import windows
from dustline.operators.cleaning import ordered_category
from dustline.operators.ordering import sample_rows
from dustline.plans import readings, runs, star, timeseries, warehouse
from dustline.sources.files import scan_csv
from dustline.sources.sinks import export_csv
from dustline.streaming.common import run_available_now, table_stream


def test_null_key_is_one_group(spark):
    df = spark.createDataFrame([(None, 1, 5.0), (None, 11, 7.0), ("a", 1, 1.0), (None, 25, 1.0)], "k string, t int, v double")
    got = windows.running_total_bucketed(df, ["v"], ["t"], ["k"], "t", 10, kind="number")
    assert sorted((r.t, r.v_running) for r in got.where("k IS NULL").collect()) == [(1, 5.0), (11, 12.0), (25, 13.0)]
    scaled = windows.scale_to_max(df, "v", keys=["k"])
    assert sorted(round(r.v_scaled, 1) for r in scaled.collect()) == [14.3, 71.4, 100.0, 100.0]
    assert readings.box_stats(df, "k", "v").where("k IS NULL").first()["median"] == 5.0


def test_month_names_match_in_full(spark):
    df = spark.createDataFrame([("June",), (" jun ",), ("Junk",), ("MAY",), (None,)], "m string")
    assert [r[0] for r in df.select(timeseries.month_number(F.col("m"))).collect()] == [6, 6, None, 5, None]


def test_sample_does_not_depend_on_partitions(spark):
    df = spark.range(400).select((F.col("id") % 100).alias("a"), F.lit(None).cast("string").alias("b"))
    one, other = (sorted(r.a for r in sample_rows(df.repartition(n), 50, seed=4).collect()) for n in (1, 7))
    assert one == other and len(one) == 50


def test_null_fields_and_levels(spark):
    df = spark.createDataFrame([("x", "low"), (None, None), ("y", "odd")], "a string, level string")
    assert [r[0] for r in df.select(format_row("%s (%s)", "a", "level")).collect()] == ["x (low)", None, "y (odd)"]
    assert [r.level_code for r in ordered_category(df, "level", ["low", "high"]).collect()] == [0, -1, -1]


def test_quotes_survive_csv(spark, tmp_path):
    text = 'say "hi", ok'
    export_csv(spark.createDataFrame([(1, text)], "n int, s string"), str(tmp_path / "out"), ["n"])
    assert scan_csv(spark, str(tmp_path / "out")).first()["s"] == text


def test_version_ids_differ_when_a_station_changes_back(spark):
    columns = {c: "string" for c in warehouse.DIMENSION_COLUMNS} | {
        "longitude": "double", "latitude": "double", "start_date": "date", "end_date": "date", "is_current": "boolean"}
    dim = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns.items()))
    for name in ("B", "C", "B"):
        row = {c: None for c in columns} | {"data_owner": "PCD", "station_id": "1", "station_name_th": name}
        batch = spark.createDataFrame([tuple(row.values())], dim.schema)
        dim = warehouse.scd2_merge(dim, batch, date(2026, 12, 1))
    assert dim.count() == dim.select("station_info_id").distinct().count() == 3


def test_repeated_run_adds_nothing(spark, small_dir, tmp_path):
    def run(hour: int) -> dict:
        done = runs.run_warehouse_batch(spark, small_dir, root=str(tmp_path), hour=datetime(2026, 12, 1, hour))
        return {r["step"]: r["rows"] for r in done.collect()}

    run(8)
    assert run(9) == run(9)


def test_stream_reads_a_table_in_several_files(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/device_telemetry.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "tables/device_telemetry.parquet"))
    for name, folder in (("one", small_dir), ("many", str(tmp_path / "tables"))):
        run_available_now(table_stream(spark, folder, "device_telemetry").writeStream.format("parquet").option(
            "path", str(tmp_path / name)).option("checkpointLocation", str(tmp_path / f"{name}-state")))
        assert spark.read.parquet(str(tmp_path / name)).count() == table.count()


def test_grouped_reducer_equals_native_quantiles(spark, small_dir):
    got = star.reduce_groups(spark, small_dir)
    want = spark.read.parquet(f"{small_dir}/orders.parquet").groupBy("o_custkey").agg(
        F.expr("percentile(o_totalprice, 0.75) - percentile(o_totalprice, 0.25)").alias("want"))
    both = got.join(want, "o_custkey", "full")
    assert both.count() > 10
    assert both.where("o_totalprice_reduced IS NULL OR want IS NULL OR abs(o_totalprice_reduced - want) > 1e-6").isEmpty()


def test_grouped_reducer_sees_nulls(spark):
    from dustline.operators.udf import reduce_groups

    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0), (None, None)], "k string, v double")
    got = reduce_groups(df, ["k"], ["v"], lambda values: float(10 * len(values) + values.isna().sum()))
    assert {r.k: r.v_reduced for r in got.collect()} == {"a": 21.0, "b": 10.0, None: 11.0}
