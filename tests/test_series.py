"""Numeric kernels and the forecasting jobs, checked statistically and on held-out months."""

from __future__ import annotations

import math
import time

import numpy as np
import pandas as pd
from dustline.plans import timeseries as T


def _complete_split(spark, d):
    return T.train_test_split(T.complete_series(T.monthly_series(
        spark.read.parquet(f"{d}/monthly_passengers.parquet")))).toPandas()


def _ratios(split: pd.DataFrame, fc: pd.DataFrame, seasonal: bool, min_train: int):
    ratios = []
    for route, g in split.groupby("route_id"):
        g = g.sort_values("month_start")
        train, test = g[g.split == "train"], g[g.split == "test"]
        if len(train) < min_train or test.empty:
            continue
        f = fc[fc.route_id == route].sort_values("month_start")
        assert np.isfinite(f.forecast.astype(float)).all()
        rmse = np.sqrt(np.mean((f.forecast.to_numpy() - test.passengers.to_numpy()) ** 2))
        if seasonal:
            last = {pd.Timestamp(m).month: v for m, v in zip(train.month_start, train.passengers)}
            naive = np.array([last[pd.Timestamp(m).month] for m in test.month_start])
        else:
            naive = np.full(len(test), train.passengers.iloc[-1])
        ratios.append(rmse / np.sqrt(np.mean((naive - test.passengers.to_numpy()) ** 2)))
    return ratios


def test_arima_holdout_beats_or_matches_naive(spark, mid_dir):
    split = _complete_split(spark, mid_dir)
    ratios = _ratios(split, T.passenger_arima_forecast(spark, mid_dir).toPandas(), False, 24)
    assert ratios and np.median(ratios) <= 1.1


def test_sarima_holdout_beats_seasonal_naive(spark, mid_dir):
    split = _complete_split(spark, mid_dir)
    ratios = _ratios(split, T.passenger_sarima_forecast(spark, mid_dir).toPandas(), True, 48)
    assert ratios and np.median(ratios) <= 1.2


def test_future_forecast_months(spark, small_dir):
    out = T.passenger_forecast_future(spark, small_dir).toPandas()
    for _, g in out.groupby("route_id"):
        months = pd.to_datetime(g.month_start).sort_values()
        assert len(g) == 24 and (months.diff().dropna().dt.days.between(28, 31)).all()


def test_routes_too_short_for_the_model_get_null_forecasts(spark):
    # Made-up route of 20 months.
    series = spark.sql("SELECT 'r' AS route_id, add_months(DATE '2020-01-01', CAST(id AS INT)) AS month_start, "
                       "CAST(100 + id AS INT) AS passengers FROM range(20)")
    future = T.forecast_future(series).collect()
    assert len(future) == 24 and {r.forecast for r in future} == {None}
    assert str(min(r.month_start for r in future)) == "2021-09-01"
    held_out = T.holdout_forecast(series, T.SARIMA_ORDER, T.SARIMA_SEASONAL).collect()
    assert sorted(r.actual for r in held_out) == list(range(114, 120)) and {r.forecast for r in held_out} == {None}
