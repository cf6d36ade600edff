"""Wall-clock jobs give the same rows whatever the session time zone (here one with a half-hour offset)."""

from __future__ import annotations

import pytest
from table_comparison import assert_same_rows

from dustline.plans import feeds, marts, readings, star
from dustline.streaming import readings as stream_readings

CASES = [
    (feeds.canonical_readings_job, feeds.CANONICAL_READINGS_SQL),
    (marts.transaction_24h_job, marts.TRANSACTION_24H_SQL),
    (readings.hourly_gap_fill, readings.HOURLY_GAP_FILL_SQL),
    (readings.station_daily_summary, readings.STATION_DAILY_SUMMARY_SQL),
    (star.elapsed, star.ELAPSED_SQL),
    (star.forward_fill, star.FORWARD_FILL_SQL),
    (stream_readings.stream_hourly_latest, stream_readings.STREAM_HOURLY_LATEST_SQL),
]


@pytest.fixture
def half_hour_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_rows_in_another_session_zone(half_hour_zone, small_dir, job, sql):
    assert_same_rows(job(half_hour_zone, small_dir), sql, small_dir)
