"""Operators that restate pandas behaviour give pandas' answers on small made-up frames."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dustline.operators import cleaning as C
from dustline.operators import reshape as R
from dustline.operators import windows as W
from dustline.operators.ordering import add_row_id

ROWS = [("North", "a", 1.0), ("North", "a", 3.0), ("North", "b", 8.0), ("South", "b", 2.0), ("South", "c", 5.0),
        ("South", "c", None), ("East", "a", 4.0)]


def frames(spark):
    pdf = pd.DataFrame(ROWS, columns=["region", "kind", "value"])
    return pdf, spark.createDataFrame(ROWS, "region string, kind string, value double")


def test_pivot_margins_match_pandas(spark):
    pdf, df = frames(spark)
    want = pdf.pivot_table(index="region", columns="kind", values="value", aggfunc="mean", margins=True, margins_name="All")
    got = {r["region"]: r for r in R.pivot_with_margins(df.where(F.col("value").isNotNull()), "region", "kind", "value",
                                                        ["a", "b", "c"]).collect()}
    for region in want.index:
        for kind, name in [("a", "a"), ("b", "b"), ("c", "c"), ("All", "all")]:
            w = want.loc[region, kind]
            g = got[region][name]
            assert (pd.isna(w) and g is None) or abs(w - g) < 1e-12


def test_rank_matches_pandas_min_method(spark):
    pdf, df = frames(spark)
    want = pdf.assign(r=pdf.groupby("region")["value"].rank(method="min", ascending=False))
    got = W.rank_rows(df, "value", ["region"]).where(F.col("value").isNotNull()).collect()
    got_map = {(r["region"], r["kind"], r["value"]): r["rank"] for r in got}
    for _, row in want.dropna(subset=["value"]).iterrows():
        assert got_map[(row.region, row.kind, row.value)] == row.r


def test_rolling_matches_pandas(spark):
    values = [float(v) for v in np.random.default_rng(3).normal(size=30)]
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(values)], "k string, t int, v double")
    got = [r for r in W.rolling_stats(df, "v", 12, [F.col("t")], ["k"]).orderBy("t").collect()]
    s = pd.Series(values)
    for r, m, sd in zip(got, s.rolling(12).mean(), s.rolling(12).std()):
        assert (pd.isna(m) and r["v_rolling_mean"] is None) or abs(m - r["v_rolling_mean"]) < 1e-9
        assert (pd.isna(sd) and r["v_rolling_std"] is None) or abs(sd - r["v_rolling_std"]) < 1e-9


def test_one_hot_matches_get_dummies(spark):
    pdf, df = frames(spark)
    want = pd.get_dummies(pdf["kind"], prefix="kind").astype(int)
    got = C.one_hot(df, "kind", ["a", "b", "c"]).toPandas()[["kind_a", "kind_b", "kind_c"]]
    assert (got.to_numpy() == want.to_numpy()).all()


def test_bins_match_cut_and_qcut(spark):
    values = [3.0, 7.5, 12.0, 12.0, 20.0, 35.0, 50.0, 61.0, 80.0, 99.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    edges, labels = [0, 10, 50, 100], ["low", "mid", "high"]
    want_cut = pd.cut(pd.Series(values), edges, labels=labels).astype(str).tolist()
    got_cut = [r[0] for r in df.select(C.bin_by_edges(F.col("v"), edges, labels)).collect()]
    assert got_cut == want_cut
    want_q = (pd.qcut(pd.Series(values), 4, labels=False) + 1).astype(str).tolist()
    got_q = [r["v_quantile"] for r in C.bin_by_quantile(df, "v", 4).collect()]
    assert got_q == want_q


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=60), st.integers(min_value=1, max_value=7))
def test_row_numbers_do_not_depend_on_partitioning(spark, keys, partitions):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k int, i int").repartition(partitions)
    got = sorted((r["pos"], r["k"], r["i"]) for r in add_row_id(df, [F.col("k"), F.col("i")], "pos").collect())
    want = [(p, k, i) for p, (k, i) in enumerate(sorted((k, i) for i, k in enumerate(keys)))]
    assert got == want


def test_melt_then_pivot_gives_the_input_back(spark):
    _, df = frames(spark)
    wide = df.groupBy("region").pivot("kind", ["a", "b", "c"]).agg(F.first("value"))
    long = R.melt(wide, ["region"], ["a", "b", "c"], "kind", "value")
    back = long.groupBy("region").pivot("kind", ["a", "b", "c"]).agg(F.first("value"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, wide.collect()), key=repr)
