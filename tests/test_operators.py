"""DataFrame operators on hand-built rows: order, de-duplication, sampling, pivots, geometry, HTML."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dustline.operators import html as H
from dustline.operators.ordering import add_row_id, dedupe_keep_first, ntile_of_position, sample_rows
from dustline.operators.reshape import pivot_with_margins
from dustline.plans.timeseries import year_pivot


def test_add_row_id_is_gap_free_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=13).select((F.col("id") * 7919 % 5000).alias("k"))
    out = add_row_id(df.repartition(9), [F.col("k")], "pos", total="n").collect()
    assert sorted(r["pos"] for r in out) == list(range(5000))
    assert all(r["pos"] == r["k"] for r in out)
    assert {r["n"] for r in out} == {5000}


def test_add_row_id_keeps_ties_consecutive(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (0, "b"), (2, "c")], "k int, v string")
    out = sorted((r["pos"], r["k"]) for r in add_row_id(df, [F.col("k")], "pos", start=1).collect())
    assert out == [(1, 0), (2, 1), (3, 1), (4, 2)]


def test_ntile_matches_sql_ntile(spark):
    for n in [1, 3, 4, 5, 9, 10, 11]:
        df = spark.range(n).select(F.col("id").alias("p"), F.lit(n).alias("c"))
        got = [r[0] for r in df.select(ntile_of_position(F.col("p"), F.col("c"), 4)).collect()]
        size, rem = divmod(n, 4)
        want = []
        for seg in range(4):
            want += [seg + 1] * (size + (1 if seg < rem else 0))
        assert got == want


def test_dedupe_keep_first_orders_nulls_last(spark):
    rows = [(1, None, "z"), (1, "b", "y"), (1, "b", "x"), (2, None, None), (2, None, "a")]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    got = sorted(tuple(r) for r in dedupe_keep_first(df, ["id"]).collect())
    assert got == [(1, "b", "x"), (2, None, "a")]


def test_sample_is_exact_and_repeatable(spark):
    df = spark.range(0, 1000, numPartitions=7).union(spark.range(0, 10))  # made-up rows, ten of them repeated
    a = sorted(r[0] for r in sample_rows(df, 100, seed=3).collect())
    b = sorted(r[0] for r in sample_rows(df, 100, seed=3).collect())
    assert len(a) == 100 and a == b
    assert len(sample_rows(df, 5000, seed=3).collect()) == 1010


def test_pivot_margins_come_from_base_rows(spark):
    rows = [("r1", "Furniture", 1.0), ("r1", "Furniture", 3.0), ("r1", "Technology", 8.0)]
    df = spark.createDataFrame(rows, "region string, category string, profit double")
    got = {r["region"]: r for r in pivot_with_margins(df, "region", "category", "profit",
                                                      ["Furniture", "Technology"]).collect()}
    assert got["r1"]["furniture"] == 2.0 and got["r1"]["all"] == 4.0
    assert got["All"]["technology"] == 8.0 and got["All"]["all"] == 4.0


def test_year_pivot_fails_on_a_repeated_cell(spark):
    rows = [("R1", 2020, "Jan", 5), ("R1", 2020, "january", 6)]
    df = spark.createDataFrame(rows, "route_id string, year int, month string, passengers int")
    with pytest.raises(Exception):
        year_pivot(df).collect()
    ok = year_pivot(spark.createDataFrame(rows[:1] + [("R1", 2020, "FEB", None)], df.schema)).collect()
    assert ok[0]["jan"] == 5 and ok[0]["feb"] is None and ok[0]["mar"] is None


def _square(x0, y0, x1, y1):
    return [{"lon": x0, "lat": y0}, {"lon": x1, "lat": y0}, {"lon": x1, "lat": y1}, {"lon": x0, "lat": y1},
            {"lon": x0, "lat": y0}]


PAGE = """<html><head><script>var s='</p>';</script></head><body>
<div class="card"><div class="card-body"><h5>Rice &amp; Beans</h5><p>intro <p>more</p>
<a href="/c/0" class="btn">Start for $151</a></div></div>
<div class="card featured"><h5> Two&nbsp;Words </h5><a href="/c/1">Free</a></div>
<div class="card-body"><h5>not a card</h5></div>
<table class="wikitable"><thead><tr><th>Pos</th><th>Team</th><th>Pts</th></tr></thead>
<tbody><tr><td>1</td><td>Kara</td><td>9</td></tr><tr><td>2</td><td>Bua</td><td>x</td></tr></tbody></table>
<table class="match"><tr><td rowspan="2">A 0</td><td colspan="2">0&ndash;4</td><td>B</td></tr>
<tr><td colspan="3">Venue</td></tr></table>
</body></html>"""


def test_course_cards():
    assert H.course_cards(PAGE) == [(0, "Rice & Beans", "/c/0", 151), (1, "Two Words", "/c/1", None)]


def test_table_grid_spans():
    cells = [c for c in H.all_table_cells(PAGE) if c[0] == 1]
    assert (1, 0, 0, False, "A 0") in cells and (1, 1, 0, False, "A 0") in cells
    assert (1, 0, 1, False, "0–4") in cells and (1, 0, 2, False, "0–4") in cells
    assert {(r, c) for (_t, r, c, _h, x) in cells if x == "Venue"} == {(1, 1), (1, 2), (1, 3)}


def test_group_tables():
    assert H.group_tables(PAGE) == [("Group A", 1, "Kara", 9), ("Group A", 2, "Bua", None)]
