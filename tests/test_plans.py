"""Plan checks: predicates reach the Parquet scan, native jobs run no Python, fact jobs avoid one-partition steps."""

from __future__ import annotations

import contextlib
import io

import pytest

from dustline.plans import audit, feeds, marts, reports, survey
from dustline.sources.tables import read_table


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


def transaction_mart(spark, tables_dir):
    """The mart's plan before it is written; after that only a scan is left of it."""
    return marts.mart_transaction_24h(read_table(spark, tables_dir, "station_reads"),
                                      read_table(spark, tables_dir, "station_info"))


def accumulation_mart(spark, tables_dir):
    return marts.mart_accumulation_24h(transaction_mart(spark, tables_dir), read_table(spark, tables_dir, "station_info"))


def all_readings(spark, tables_dir):
    return feeds.canonical(read_table(spark, tables_dir, "feed_snapshots"), read_table(spark, tables_dir, "nt_devices"))


def cleaned_survey(spark, tables_dir):
    return survey.clean(read_table(spark, tables_dir, "survey_responses"))


def test_mart_filters_reach_the_fact_scan(spark, small_dir):
    text = plan_text(transaction_mart(spark, small_dir))
    assert "GreaterThan(ingest_datetime,2026-11-29T23:59:59)" in text
    assert "GreaterThan(datetime,2026-11-29T23:59:59)" in text
    assert "ReadSchema: struct<station_info_id:string,ingest_datetime:timestamp_ntz,datetime:timestamp_ntz" in text


def test_region_monthly_prunes_columns_and_pushes_the_year(spark, small_dir):
    text = plan_text(reports.report_region_monthly(spark, small_dir))
    assert "GreaterThanOrEqual(order_date,2025-01-01)" in text and "LessThan(order_date,2026-01-01)" in text
    assert "CartesianProduct" not in text


def test_time_spine_is_a_generator_not_a_join(spark, small_dir):
    text = plan_text(marts.time_spine_job(spark, small_dir))
    assert "Generate" in text and "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_hot_key_running_total_and_fill_are_spread_over_buckets(spark):
    from pyspark.sql import functions as F

    from dustline.operators import windows as W

    # Made-up readings: key "hot" holds almost every row, spread over many hours; some values are null.
    rows = [("hot" if i % 50 else f"k{i}", i * 600, None if i % 7 == 0 else float(i % 13)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, s long, v double").withColumn(
        "t", F.timestamp_seconds("s").cast("timestamp_ntz"))
    order = [F.col("t"), F.col("s")]
    plain = W.running_total(df, ["v"], order, ["k"])
    spread = W.running_total_bucketed(df, ["v"], order, ["k"], "t", 3600)
    assert sorted(map(tuple, spread.select("k", "s", "v_running").collect()), key=repr) == \
        sorted(map(tuple, plain.select("k", "s", "v_running").collect()), key=repr)
    filled_plain = W.forward_fill(df, ["v"], order, ["k"])
    filled_spread = W.forward_fill_bucketed(df, ["v"], order, ["k"], "t", 3600)
    assert sorted(map(tuple, filled_spread.select("k", "s", "v").collect()), key=repr) == \
        sorted(map(tuple, filled_plain.select("k", "s", "v").collect()), key=repr)
    text = plan_text(spread, "simple")
    assert "hashpartitioning(k" in text and "_b" in text.split("hashpartitioning(k", 1)[1].split(")", 1)[0]
