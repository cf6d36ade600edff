"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

from dustline.functions.pollution import pm25_band, pm25_colour
from dustline.functions.text import parse_date_text, parse_timestamp_text, split_items, text_to_number
from dustline.operators.nested import normalize_name
from dustline.plans.feeds import buddhist_to_gregorian


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_pm25_band_edges(spark):
    rows = [(v,) for v in [0.0, 15.0, 15.01, 25.0, 37.5, 75.0, 75.01, -1.0, None, float("nan")]]
    assert values(spark, rows, "v double", pm25_band("v")) == [1, 1, 2, 2, 3, 4, 5, 0, 0, 0]


def test_pm25_band_reads_text(spark):
    rows = [("12.5",), ("x",), ("",), ("80",), (None,)]
    assert values(spark, rows, "v string", pm25_band("v")) == [1, 0, 0, 5, 0]


def test_pm25_colour(spark):
    rows = [(v,) for v in [1.0, 20.0, 30.0, 50.0, 99.0, -5.0]]
    assert values(spark, rows, "v double", pm25_colour("v")) == ["blue", "green", "yellow", "orange", "red", None]


def test_text_to_number(spark):
    rows = [(t,) for t in ["45,000", "฿52,500.50", "48.3k", "2M", " 1,200 ", "NaN", "-", "", None, "abc", "12.5.1"]]
    got = values(spark, rows, "t string", text_to_number("t"))
    assert got[:5] == [45000.0, 52500.5, 48300.0, 2000000.0, 1200.0]
    assert got[5:] == [None] * 6


def test_date_and_time_text(spark):
    rows = [("1996-06-14",), ("25/03/1997",), ("-",), (None,), ("31/02/2000",)]
    got = values(spark, rows, "t string", parse_date_text("t"))
    assert [str(x) if x else None for x in got] == ["1996-06-14", "1997-03-25", None, None, None]
    rows = [("2026-03-28 22:38:22",), ("Tue Mar 17 10:50:30 2026",), ("Sun Mar 1 08:42:22 2026",), ("garbage",)]
    got = values(spark, rows, "t string", parse_timestamp_text("t"))
    assert [str(x) if x else None for x in got] == [
        "2026-03-28 22:38:22", "2026-03-17 10:50:30", "2026-03-01 08:42:22", None,
    ]


def test_split_items_trims_and_drops_blanks(spark):
    rows = [("tea, coffee ,, milk tea",), (None,)]
    assert values(spark, rows, "t string", split_items("t", ",")) == [["tea", "coffee", "milk tea"], None]


def test_buddhist_years(spark):
    rows = [("2567-02-29T00:00:00",), ("2026-11-30T13:00:00",), ("2569-11-30T00:10:00",), ("bad",)]
    got = values(spark, rows, "t string", buddhist_to_gregorian("t"))
    assert [str(x) if x else None for x in got] == [
        "2024-02-29 00:00:00", "2026-11-30 13:00:00", "2026-11-30 00:10:00", None,
    ]


def test_normalize_names():
    assert normalize_name(("stationID",)) == "station_id"
    assert normalize_name(("AQILast", "PM25", "value"), ["aqilast_"]) == "pm25_value"
    assert normalize_name(("AQILast", "AQI", "param"), ["aqilast_"]) == "aqi_param"
    assert normalize_name(("airQualityDataHourly", "pM25")) == "air_quality_data_hourly_pm25"
    assert normalize_name(("airQualityDataHourly", "nO2")) == "air_quality_data_hourly_no2"
    assert normalize_name(("station", "province", "nameTh")) == "station_province_name_th"
