"""Every query that has a DuckDB statement gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import importlib

import pytest
from table_comparison import assert_same_rows

# (module, job function, statement constant); statements live beside the code they check.
CASES = [
    ("marts", "transaction_24h_job", "TRANSACTION_24H_SQL"),
    ("marts", "accumulation_24h_job", "ACCUMULATION_24H_SQL"),
    ("reports", "report_loss_lines", "REPORT_LOSS_LINES_SQL"),
    ("reports", "report_loss_lines_sql", "REPORT_LOSS_LINES_SQL"),
    ("reports", "report_late_shipments", "REPORT_LATE_SHIPMENTS_SQL"),
    ("reports", "report_top_spenders", "REPORT_TOP_SPENDERS_SQL"),
    ("reports", "report_spend_by_category", "REPORT_SPEND_BY_CATEGORY_SQL"),
    ("reports", "report_sales_totals", "REPORT_SALES_TOTALS_SQL"),
    ("reports", "report_sales_averages", "REPORT_SALES_AVERAGES_SQL"),
    ("reports", "report_region_revenue", "REPORT_REGION_REVENUE_SQL"),
    ("reports", "report_region_monthly", "REPORT_REGION_MONTHLY_SQL"),
    ("reports", "report_category_share", "REPORT_CATEGORY_SHARE_SQL"),
    ("reports", "report_open_orders", "REPORT_OPEN_ORDERS_SQL"),
    ("reports", "report_single_region_products", "REPORT_SINGLE_REGION_PRODUCTS_SQL"),
    ("reports", "report_best_sellers", "REPORT_BEST_SELLERS_SQL"),
    ("reports", "report_prolific_customers", "REPORT_PROLIFIC_CUSTOMERS_SQL"),
    ("reports", "report_ship_durations", "REPORT_SHIP_DURATIONS_SQL"),
    ("reports", "report_monthly_running", "REPORT_MONTHLY_RUNNING_SQL"),
    ("reports", "report_quartile_summary", "REPORT_QUARTILE_SUMMARY_SQL"),
    ("reports", "report_pivot_share_down", "PIVOT_SHARE_DOWN_SQL"),
    ("reports", "report_pivot_share_across", "PIVOT_SHARE_ACROSS_SQL"),
    ("reports", "report_pivot_with_totals", "PIVOT_WITH_TOTALS_SQL"),
    ("reports", "report_crosstab_normalized", "CROSSTAB_NORMALIZED_SQL"),
    ("reports", "report_global_row_numbers", "GLOBAL_ROW_NUMBERS_SQL"),
    ("feeds", "canonical_readings_job", "CANONICAL_READINGS_SQL"),
    ("warehouse", "geocode_stations", "GEOCODE_STATIONS_SQL"),
    ("warehouse", "fact_reads_merge", "FACT_READS_MERGE_SQL"),
    ("readings", "station_first_known_values", "STATION_FIRST_KNOWN_VALUES_SQL"),
    ("readings", "province_daily_rank", "PROVINCE_DAILY_RANK_SQL"),
    ("readings", "daily_top_readings", "DAILY_TOP_READINGS_SQL"),
    ("readings", "reading_profile", "READING_PROFILE_SQL"),
    ("readings", "reading_histogram", "READING_HISTOGRAM_SQL"),
    ("readings", "reading_box_stats", "READING_BOX_STATS_SQL"),
    ("readings", "reading_density", "READING_DENSITY_SQL"),
    ("readings", "hourly_gap_fill", "HOURLY_GAP_FILL_SQL"),
    ("readings", "station_daily_summary", "STATION_DAILY_SUMMARY_SQL"),
    ("readings", "owner_band_crosstab", "OWNER_BAND_CROSSTAB_SQL"),
    ("timeseries", "passenger_year_pivot", "PASSENGER_YEAR_PIVOT_SQL"),
    ("timeseries", "passenger_rolling_stats", "PASSENGER_ROLLING_STATS_SQL"),
    ("timeseries", "passenger_changes", "PASSENGER_CHANGES_SQL"),
    ("timeseries", "passenger_rebase", "PASSENGER_REBASE_SQL"),
    ("timeseries", "passenger_power_transforms", "PASSENGER_POWER_TRANSFORMS_SQL"),
    ("timeseries", "passenger_train_test_split", "PASSENGER_TRAIN_TEST_SPLIT_SQL"),
    ("timeseries", "passenger_autocorrelation", "PASSENGER_AUTOCORRELATION_SQL"),
    ("survey", "clean_survey", "CLEAN_SURVEY_SQL"),
    ("survey", "survey_salary_number", "SURVEY_SALARY_NUMBER_SQL"),
    ("survey", "survey_impute", "SURVEY_IMPUTE_SQL"),
    ("survey", "survey_generation_cohort", "SURVEY_GENERATION_COHORT_SQL"),
    ("survey", "survey_beverage_counts", "SURVEY_BEVERAGE_COUNTS_SQL"),
    ("survey", "survey_gender_counts", "SURVEY_GENDER_COUNTS_SQL"),
    ("survey", "survey_salary_bands", "SURVEY_SALARY_BANDS_SQL"),
    ("survey", "survey_category_codes", "SURVEY_CATEGORY_CODES_SQL"),
    ("documents", "doc_find_students", "DOC_FIND_STUDENTS_SQL"),
    ("documents", "doc_any_grade_match", "DOC_ANY_GRADE_MATCH_SQL"),
    ("documents", "doc_not_match", "DOC_NOT_MATCH_SQL"),
    ("documents", "doc_field_exists", "DOC_FIELD_EXISTS_SQL"),
    ("documents", "doc_delete_rows", "DOC_DELETE_ROWS_SQL"),
    ("extract", "flatten_ocr_results", "FLATTEN_OCR_RESULTS_SQL"),
    ("telemetry", "device_daily_on_time", "DEVICE_DAILY_ON_TIME_SQL"),
    ("telemetry", "telemetry_melt", "TELEMETRY_MELT_SQL"),
    ("telemetry", "telemetry_correlation", "TELEMETRY_CORRELATION_SQL"),
]

STREAM_CASES = [
    ("dustline.streaming.ingest", "stream_feed_ingest", "dustline.plans.feeds", "CANONICAL_READINGS_SQL"),
    ("dustline.streaming.readings", "stream_dedupe_reads", "dustline.streaming.readings", "STREAM_DEDUPE_READS_SQL"),
    ("dustline.streaming.readings", "stream_hourly_latest", "dustline.streaming.readings", "STREAM_HOURLY_LATEST_SQL"),
    ("dustline.streaming.readings", "stream_band_counts", "dustline.streaming.readings", "STREAM_BAND_COUNTS_SQL"),
    ("dustline.streaming.telemetry", "stream_valid_telemetry", "dustline.streaming.telemetry", "STREAM_VALID_TELEMETRY_SQL"),
    ("dustline.streaming.telemetry", "stream_switch_changes", "dustline.streaming.telemetry", "STREAM_SWITCH_CHANGES_SQL"),
]


def _paired(module: str) -> list[tuple[str, str, str]]:
    """Jobs of a module that have a statement named after them (JOB_NAME_SQL beside job_name)."""
    mod = importlib.import_module(f"dustline.plans.{module}")
    return [(module, n[:-4].lower(), n) for n in sorted(dir(mod))
            if n.endswith("_SQL") and callable(getattr(mod, n[:-4].lower(), None))]


CASES += _paired("star") + [
    ("marts", "latest_revision_job", "LATEST_REVISION_SQL"),
    ("marts", "time_spine_job", "TIME_SPINE_SQL"),
    ("marts", "band_hour_counts_job", "BAND_HOUR_COUNTS_SQL"),
    ("readings", "recomputed_bands", "RECOMPUTED_BANDS_SQL"),
]


@pytest.mark.parametrize("module,job,sql", CASES, ids=[f"{c[0]}.{c[1]}" for c in CASES])
def test_matches_duckdb(spark, mid_dir, module, job, sql):
    mod = importlib.import_module(f"dustline.plans.{module}")
    assert_same_rows(getattr(mod, job)(spark, mid_dir), getattr(mod, sql), mid_dir)


@pytest.mark.parametrize("module,job,sql_module,sql", STREAM_CASES, ids=[c[1] for c in STREAM_CASES])
def test_stream_matches_batch_statement(spark, small_dir, module, job, sql_module, sql):
    fn = getattr(importlib.import_module(module), job)
    statement = getattr(importlib.import_module(sql_module), sql)
    assert_same_rows(fn(spark, small_dir), statement, small_dir)
