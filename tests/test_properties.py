"""Properties of jobs whose exact rows are open (random samples, permutations) or need hand-built input."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from dustline.functions.strings import duration_to_minutes, explode_to_bridge
from dustline.operators.cleaning import bin_by_edges, promote_section_headers
from dustline.operators.columns import drop_duplicate_columns, row_reduce
from dustline.operators.filters import slice_by_label, slice_by_position
from dustline.plans import star
from dustline.sources.tables import read_table


def test_sample_rows_job_is_exact_and_repeatable(spark, mid_dir):
    a = sorted(r[0] for r in star.sample_rows(spark, mid_dir).select("o_orderkey").collect())
    b = sorted(r[0] for r in star.sample_rows(spark, mid_dir).select("o_orderkey").collect())
    assert len(a) == 500 and a == b and len(set(a)) == 500


def test_shuffle_rows_is_a_permutation(spark, mid_dir):
    out = star.shuffle_rows(spark, mid_dir).collect()
    n = read_table(spark, mid_dir, "orders").count()
    assert sorted(r["position"] for r in out) == list(range(n))
    assert sorted(r["o_orderkey"] for r in out) == sorted(r[0] for r in read_table(spark, mid_dir, "orders").select("o_orderkey").collect())


def test_random_labels_are_roughly_uniform(spark, mid_dir):
    counts = Counter(r["label"] for r in star.assign_random_label(spark, mid_dir).collect())
    assert set(counts) == {"A", "B", "C"} and min(counts.values()) > 0.25 * sum(counts.values())


def test_slices(spark):
    df = spark.createDataFrame([(i, f"k{i}") for i in range(20)], "i int, k string")
    assert [r["i"] for r in slice_by_position(df, [F.col("i")], 2, 10, 3).orderBy("i").collect()] == [2, 5, 8]
    assert [r["i"] for r in slice_by_position(df, [F.col("i")], at=[0, 19], invert=True).collect()].count(0) == 0
    assert [r["i"] for r in slice_by_label(df, "k", "k3", "k6", [F.col("i")]).orderBy("i").collect()] == [3, 4, 5, 6]


def test_promote_section_headers(spark):
    # Made-up menu sheet: heading rows have no calories; a blank row is dropped.
    rows = [(0, "Drinks", None), (1, "Tea", 2.0), (2, "", 5.0), (3, "Cola", 140.0), (4, "Snacks", None), (5, "Chips", 150.0)]
    df = spark.createDataFrame(rows, "pos int, item string, calories double")
    got = sorted(tuple(r) for r in promote_section_headers(df, "item", "calories", [F.col("pos")]).select(
        "item", "category").collect())
    assert got == [("Chips", "Snacks"), ("Cola", "Drinks"), ("Tea", "Drinks")]


def test_duration_text(spark):
    df = spark.createDataFrame([("2 hours 5 minutes",), ("1 hour",), ("45 minutes",), ("soon",), (None,)], "t string")
    assert [r[0] for r in df.select(duration_to_minutes("t")).collect()] == [125, 60, 45, None, None]


def test_bin_by_edges_is_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (1.5,), (1e9,), (-1.0,), (None,)], "v double")
    got = [r[0] for r in df.select(bin_by_edges(F.col("v"), [0, 1, float("inf")], ["low", "high"])).collect()]
    assert got == [None, "low", "low", "high", "high", None, None]


def test_row_reduce_skips_nulls(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (None, None, None), (2.0, 0.0, 4.0)], "a double, b double, c double")
    means = [r["row_mean"] for r in row_reduce(df, ["a", "b", "c"], "mean").collect()]
    hm = [r["row_harmonic"] for r in row_reduce(df, ["a", "b", "c"], "harmonic").collect()]
    assert means == [2.0, None, 2.0] and hm[1] is None and hm[2] == 0.0


def test_drop_duplicate_columns_keeps_first(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int").toDF("x", "y", "x")
    out = drop_duplicate_columns(df)
    assert out.columns == ["x", "y"] and tuple(out.first()) == (1, 2)


def test_explode_to_bridge_keeps_empty_answers(spark):
    df = spark.createDataFrame([(1, "tea, coffee"), (2, None), (3, " , ")], "id int, b string")
    got = sorted((r["id"], r["item"]) for r in explode_to_bridge(df, "id", "b", ",").collect())
    assert got == [(1, "coffee"), (1, "tea"), (2, None), (3, None)]


def test_approx_quantiles_stay_within_the_rank_bound(spark, mid_dir):
    from dustline.plans import readings

    got = {(r["data_owner"], r["station_id"]): r for r in readings.approx_station_quantiles(spark, mid_dir).collect()}
    values: dict = {}
    for r in read_table(spark, mid_dir, "station_reads").where("pm25_value IS NOT NULL").select(
            "data_owner", "station_id", "pm25_value").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            v = got[key][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
