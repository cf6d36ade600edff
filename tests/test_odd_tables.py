"""Every job runs over the odd tables (nulls, repeated rows, repeated keys) and keeps its laws there."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dustline.plans import (documents, extract, feeds, marts, readings, reports, survey, telemetry, timeseries,
                            warehouse)

JOBS = [
    marts.transaction_24h_job, marts.accumulation_24h_job, feeds.canonical_readings_job, feeds.discover_pcd_job,
    feeds.discover_ccdc_job, feeds.discover_dpm_job, feeds.discover_nt_job, warehouse.geocode_stations,
    warehouse.station_dimension_merge_frame, warehouse.fact_reads_merge, readings.station_first_known_values,
    readings.province_daily_rank, readings.daily_top_readings, readings.reading_profile, readings.reading_histogram,
    readings.reading_box_stats, readings.reading_density, readings.approx_station_quantiles, readings.hourly_gap_fill,
    readings.station_daily_summary, readings.owner_band_crosstab, reports.report_top_spenders,
    reports.report_sales_totals, reports.report_quartile_summary, reports.report_dedupe_orders,
    reports.report_global_row_numbers, reports.report_crosstab_normalized, reports.report_pivot_with_totals,
    timeseries.passenger_changes, timeseries.passenger_autocorrelation, timeseries.passenger_adf_test,
    survey.clean_survey, survey.survey_impute, survey.survey_null_profile, documents.doc_not_match,
    documents.doc_update_rows, extract.extract_html_tables, extract.collect_group_tables, extract.flatten_ocr_results,
    telemetry.telemetry_correlation, telemetry.telemetry_melt,
]


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_runs_on_odd_tables(spark, odd_dir, job):
    job(spark, odd_dir).write.format("noop").mode("overwrite").save()


def test_global_row_numbers_gap_free_with_repeats(spark, odd_dir):
    out = reports.report_global_row_numbers(spark, odd_dir)
    n = spark.read.parquet(f"{odd_dir}/store_orders.parquet").count()
    assert sorted(r[0] for r in out.select("position").collect()) == list(range(n))


def test_dedupe_keeps_one_row_per_id(spark, odd_dir):
    out = reports.report_dedupe_orders(spark, odd_dir)
    assert out.count() == out.select("row_id").distinct().count()


def test_canonical_never_uses_text_nan(spark, odd_dir):
    out = feeds.canonical_readings_job(spark, odd_dir)
    assert out.where(F.lower("station_id") == "nan").count() == 0
