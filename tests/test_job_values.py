"""Jobs over small tables that each test writes, compared with rows worked out by hand."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from dustline.operators import aggregates
from dustline.plans import documents, lake, runs, star, timeseries
from dustline.plans.survey import SKILLS
from dustline.sources import files

SNAPSHOTS = "snapshot_id bigint, data_owner string, ingest_datetime timestamp_ntz, object_name string, payload string"
DEVICES = ("dev_id string, id string, type string, name string, subdistrict string, district string, province_code string, "
           "province string, zipcode string, region string, longitude double, latitude double")
MORNING, NEXT_DAY = datetime(2026, 11, 30, 7, 5), datetime(2026, 12, 1, 7, 5)


@pytest.fixture
def tables(spark, tmp_path):
    """Writes tables given as name=(schema, rows) and returns their folder."""
    def write(**given):
        for name, (schema, rows) in given.items():
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def pcd(*stations):
    """A payload of PCD stations given as (id, date, time, PM2.5 value)."""
    return json.dumps({"stations": [
        {"stationID": sid, "nameTH": sid, "lat": "13.5", "long": "100.5",
         "AQILast": {"date": day, "time": time, "PM25": {"color_id": "1", "aqi": "20", "value": value}}}
        for sid, day, time, value in stations]})


@pytest.fixture
def feed_dir(tables):
    """Two PCD snapshots of different days, without devices."""
    first = pcd(("a", "2026-11-30", "07:00", "12.5"), ("b", "2026-11-30", "07:00", "-1"))
    return tables(nt_devices=(DEVICES, []), feed_snapshots=(SNAPSHOTS, [
        (1, "PCD", MORNING, "raw/1.json", first), (2, "PCD", NEXT_DAY, "raw/2.json", pcd(("a", "2026-12-01", "07:00", "30")))]))


# --- columns and types ---------------------------------------------------------------------------

def test_first_present_balance_column_is_kept(spark, tables):
    both = "c_custkey int, c_acctbal double, c_balance_usd double"
    df = star.keep_priority_column(spark, tables(customer=(both, [(1, 5.0, 7.0), (2, 6.0, None)])))
    assert df.columns == ["c_custkey", "balance"]
    # The choice is made per table, not per row: a null in the chosen column stays.
    assert values(df) == [(1, 7.0), (2, None)]


def test_columns_get_warehouse_types(spark, tables):
    schema = "n smallint, flag boolean, price decimal(10,2), at timestamp_ntz, sign_up_date string, tags array<int>"
    rows = [(3, True, None, MORNING, "2026-01-31", [1, 2]), (None, None, None, None, "soon", None)]
    df = star.cast_to_warehouse_types(spark, tables(events=(schema, rows)))
    assert [t for _, t in df.dtypes] == ["bigint", "bigint", "double", "timestamp_ntz", "date", "string"]
    assert values(df) == [(3, 1, None, MORNING, date(2026, 1, 31), "[1, 2]"), (None,) * 6]


def test_nulls_are_counted_per_column(spark, tables):
    df = star.null_profile(spark, tables(store_orders=("row_id int, segment string", [(1, None), (2, "x"), (3, None)])))
    assert values(df) == [(0, "row_id", "int", 0, 3), (1, "segment", "string", 2, 1)]


def test_rows_with_too_few_answers_go(spark, tables):
    schema = ", ".join(f"a{i} int" for i in range(16))
    rows = [tuple(i if j < present else None for j in range(16)) for i, present in enumerate([16, 14, 13, 0])]
    df = star.drop_null_rows(spark, tables(survey_responses=(schema, rows)))
    assert values(df, "a0") == [(0,), (1,)]


def test_columns_with_a_null_go(spark, tables):
    df = star.drop_null_columns(spark, tables(survey_responses=("a int, b string, c string", [(1, "", None), (2, "x", "y")])))
    assert df.columns == ["a", "b"]
    assert values(df) == [(1, ""), (2, "x")]


def test_each_skill_has_its_column(spark, tables):
    rows = [(1, "Python; SQL;;"), (2, None), (3, ""), (4, "R;Juggling")]
    found = star.multi_hot(spark, tables(survey_responses=("response_id int, skills string", rows))).collect()
    names = [f"skill_{s.lower()}" for s in SKILLS]
    assert {r.response_id: {n for n in names if r[n] == 1} for r in found} == {
        1: {"skill_python", "skill_sql"}, 2: set(), 3: set(), 4: {"skill_r"}}
    assert all(r[n] in (0, 1) for r in found for n in names)


# --- text, numbers and times ---------------------------------------------------------------------

def test_station_names_lose_their_code(spark, tables):
    items = [{"stationFullname": name} for name in ("np84 - Rim  Nam", "Rim Nam np84 - 2", None)]
    df = star.strip_pattern(spark, tables(feed_snapshots=(SNAPSHOTS, [(1, "DPM", MORNING, "x", json.dumps({"items": items}))])))
    assert values(df, "station_name") == [("Rim Nam np84 - 2",), ("Rim Nam",), (None,)]


def test_object_names_are_split(spark, tables):
    rows = [(1, "PCD", MORNING, "raw/pm25/pcd/2026-11-30/1.json", ""), (2, "PCD", MORNING, "raw", ""), (3, "PCD", MORNING, None, "")]
    df = star.split_to_columns(spark, tables(feed_snapshots=(SNAPSHOTS, rows)))
    assert values(df, "snapshot_id", "zone", "topic", "provider", "day") == [
        (1, "raw", "pm25", "pcd", "2026-11-30"), (2, "raw", None, None, None), (3, None, None, None, None)]


def test_money_text_becomes_a_number(spark, tables):
    amounts = {"€95.5M": 95_500_000.0, "12k": 12_000.0, "฿1,200": 1200.0, "-3": -3.0, "n/a": None, "1.2.3": None, "": None, None: None}
    df = star.money_to_number(spark, tables(survey_responses=("response_id int, salary string", list(enumerate(amounts)))))
    assert {r.salary: r.amount for r in df.collect()} == amounts


def test_reading_time_needs_date_and_time(spark, tables):
    payload = pcd(("a", "2026-11-30", "07:00", "1"), ("b", "2026-11-30", None, "1"), ("c", None, "07:00", "1"), ("d", "2026-11-30", "7 am", "1"))
    df = star.timestamp_from_parts(spark, tables(feed_snapshots=(SNAPSHOTS, [(1, "PCD", MORNING, "x", payload)])))
    assert values(df, "station_id", "datetime") == [("a", datetime(2026, 11, 30, 7)), ("b", None), ("c", None), ("d", None)]


def test_age_counts_calendar_years(spark, tables):
    rows = [(1, "1990-12-31"), (2, "2026-01-01"), (3, "unknown"), (4, None)]
    df = star.age_in_years(spark, tables(survey_responses=("response_id int, dob string", rows)))
    assert values(df, "response_id", "age") == [(1, 36), (2, 0), (3, None), (4, None)]


def test_instants_as_bangkok_and_utc_times(spark, tables):
    data = [{"device": "a", "timestamp": "2026-11-30T00:00:00+07:00"}, {"device": "b", "timestamp": "2026-11-30T20:30:00Z"},
            {"device": "c", "timestamp": None}]
    rows = [(1, "NT", MORNING, "x", json.dumps({"a": {"result": {"data": data}}}))]
    df = star.convert_zone(spark, tables(feed_snapshots=(SNAPSHOTS, rows), nt_devices=(DEVICES, [])))
    assert values(df) == [("a", datetime(2026, 11, 30), datetime(2026, 11, 29, 17)),
                          ("b", datetime(2026, 12, 1, 3, 30), datetime(2026, 11, 30, 20, 30)), ("c", None, None)]


def test_halves_are_rounded_three_ways(spark, tables):
    rows = [(1, 1, 2.5), (2, 1, 3.5), (3, 1, -2.5), (4, 1, None)]
    df = star.round_number(spark, tables(lineitem=("l_orderkey int, l_linenumber int, l_extendedprice double", rows)))
    assert values(df, "l_orderkey", "half_up", "half_even", "truncated") == [
        (1, 3.0, 2.0, 2), (2, 4.0, 4.0, 3), (3, -3.0, -2.0, -2), (4, None, None, None)]


# --- documents and user functions ----------------------------------------------------------------

def test_courses_and_best_scores(spark, tables):
    bodies = [{"courses": ["b", "a", None, "b"], "grades": [{"course": "x", "score": 1}, {"course": "x", "score": 3},
                                                            {"course": "y", "score": None}]},
              {"courses": [], "grades": []}, {"name": "no lists"}]
    rows = [(str(i), json.dumps(body)) for i, body in enumerate(bodies)]
    df = star.tidy_collections(spark, tables(student_docs=("doc_id string, body string", rows)))
    assert values(df) == [("0", ["a", "b"], {"x": 3.0, "y": None}), ("1", [], {}), ("2", None, None)]


def test_null_averages_are_taken_out(spark, tables):
    bodies = {"a": {"gpa": None, "name": "Ä"}, "b": {"gpa": 3.5}, "c": {"name": None}, "d": {"gpa": None}}
    folder = tables(student_docs=("doc_id string, body string", [(k, json.dumps(v)) for k, v in bodies.items()]))
    every = {r.doc_id: json.loads(r.body) for r in documents.doc_unset_field(spark, folder).collect()}
    assert every == {"a": {"name": "Ä"}, "b": {"gpa": 3.5}, "c": {"name": None}, "d": {}}
    first = {r.doc_id: json.loads(r.body) for r in documents.doc_unset_field(spark, folder, first_only=True).collect()}
    assert first == {**every, "d": {"gpa": None}}


def test_part_names_in_title_case(spark, tables):
    df = star.map_values(spark, tables(part=("p_partkey int, p_name string", [(1, "small green box"), (2, ""), (3, None)])))
    assert values(df, "p_partkey", "p_name_title") == [(1, "Small Green Box"), (2, ""), (3, None)]


def test_order_values_scaled_per_customer(spark, tables):
    rows = [(1, 10, 1.0), (1, 11, 2.0), (1, 12, 3.0), (1, 13, None), (2, 20, 5.0)]
    df = star.apply_groups(spark, tables(orders=("o_custkey bigint, o_orderkey bigint, o_totalprice double", rows)))
    # An order without a value and a customer's only order have no score.
    assert values(df.na.fill(99.0, ["zscore"])) == [(1, 10, -1.0), (1, 11, 0.0), (1, 12, 1.0), (1, 13, 99.0), (2, 20, 99.0)]


def test_stationarity_of_a_rising_series(spark):
    months = [date(2025 + m // 12, m % 12 + 1, 1) for m in range(14)]
    series = spark.createDataFrame([("r", month, i + 1) for i, month in enumerate(months)],
                                   "route_id string, month_start date, passengers int")
    rows = {r.transform: r for r in timeseries.stationarity_report(series).collect()}
    assert set(rows) == set(timeseries.TRANSFORMS)
    raw, diff, root_log = rows["raw"], rows["diff"], rows["diff_sqrt_log"]
    assert (raw.n, raw.last_rolling_mean, raw.rolling_mean_spread) == (14, 8.5, 2.0)
    assert raw.last_rolling_std == pytest.approx(13 ** 0.5)
    assert (diff.n, diff.last_rolling_mean, diff.last_rolling_std) == (13, 1.0, 0.0)
    assert root_log.n == 13


# --- files and written tables --------------------------------------------------------------------

def test_landed_files_are_listed(spark, feed_dir):
    found = values(lake.file_manifest(spark, feed_dir), "path", "length")
    payloads = {r.snapshot_id: len(r.payload.encode()) for r in spark.read.parquet(f"{feed_dir}/feed_snapshots.parquet").collect()}
    assert [(path.split("/pcd/")[1], size) for path, size in found] == [
        ("2026-11-30/0705/1.json", payloads[1]), ("2026-12-01/0705/2.json", payloads[2])]


def test_repeated_snapshots_are_landed_once_per_row(spark, tables):
    rows = [(1, "PCD", MORNING, None, "ä"), (1, "PCD", MORNING, None, "ä"), (2, "NT", NEXT_DAY, None, "")]
    df = runs.land_raw_payloads(spark, tables(feed_snapshots=(SNAPSHOTS, rows)))
    assert values(df, "snapshot_id", "data_owner", "ingest_date", "ingest_hhmm", "payload_bytes") == [
        *[(1, "PCD", date(2026, 11, 30), "0705", 2)] * 2, (2, "NT", date(2026, 12, 1), "0705", 0)]


def test_value_shares_need_no_common_task(spark):
    df = aggregates.value_counts(spark.createDataFrame([("a",), (None,), ("a",), ("b",)], "v string"), "v", normalize=True)
    assert values(df) == [("a", 2, 0.5), ("b", 1, 0.25), (None, 1, 0.25)]
    assert "Window" not in df._jdf.queryExecution().toString()


def test_landed_files_are_read_as_documents(spark, feed_dir):
    assert values(lake.scan_json_snapshots(spark, feed_dir)) == [("1.json", 2), ("2.json", 1)]


def test_last_ingest_time_is_read_alone(spark, feed_dir):
    assert values(lake.scan_ingest_batch(spark, feed_dir), "station_id", "ingest_datetime", "pm25_value") == [("a", NEXT_DAY, 30.0)]


def test_rerun_replaces_its_days(spark, feed_dir):
    assert values(lake.write_partitioned(spark, feed_dir), "station_id", "ingest_date", "pm25_value") == [
        ("a", date(2026, 11, 30), 12.5), ("a", date(2026, 12, 1), 30.0), ("b", date(2026, 11, 30), None)]


def test_clustered_facts_keep_all_rows(spark, tables):
    rows = [("PCD", "b", MORNING, MORNING), ("PCD", "a", MORNING, MORNING), ("NT", None, None, NEXT_DAY), ("PCD", "a", MORNING, MORNING)]
    schema = "data_owner string, station_id string, datetime timestamp_ntz, ingest_datetime timestamp_ntz"
    df = lake.write_clustered(spark, tables(station_reads=(schema, rows)))
    assert values(df) == sorted(((*r, r[3].date()) for r in rows), key=repr)


def test_table_is_replaced_whole(spark, tmp_path):
    path = str(tmp_path / "mart")
    files.replace_table(spark.createDataFrame([(1, "old"), (2, None)], "k int, v string"), path)
    assert values(files.replace_table(spark.createDataFrame([(3, None)], "k int, w string"), path)) == [(3, None)]


def test_later_rows_bring_a_new_column(spark, tables):
    schema = "c_custkey int, c_name string, c_acctbal double"
    rows = [(1, "a", -5.0), (2, None, 6000.0), (3, "c", 10.0)]
    df = lake.append_rows(spark, tables(customer=(schema, rows)))
    assert values(df, "c_custkey", "c_name", "balance_band") == [(1, "a", None), (2, None, "high"), (3, "c", "normal")]


def test_typed_csv(spark, tmp_path):
    (tmp_path / "in.csv").write_text('name,price,day\n"two\nlines","1,013.2",31/12/2026\n"say ""hi""",n/a,\n', encoding="utf-8")
    schema = StructType([StructField("name", StringType()), StructField("price", DoubleType()), StructField("day", DateType())])
    df = files.scan_csv_typed(spark, str(tmp_path / "in.csv"), schema, date_format="dd/MM/yyyy", thousands=["price"])
    assert df.schema == schema
    assert values(df) == [('say "hi"', None, None), ("two\nlines", 1013.2, date(2026, 12, 31))]


def test_latin_1_file_becomes_utf_8(spark, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "a.csv").write_bytes("name,note\ncafé,\nnaïve,\"a, b\"\n".encode("latin-1"))
    df = files.transcode_dataset(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert values(df) == [("café", None), ("naïve", "a, b")]
    assert "café".encode() in b"".join(p.read_bytes() for p in (tmp_path / "new").glob("part-*"))
