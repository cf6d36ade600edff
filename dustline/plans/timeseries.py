"""Analyses of many monthly passenger series at once (``monthly_passengers``).

Each route is one monthly series. Preparation, transforms, rolling statistics,
changes, splits and autocorrelations are native windows and joins partitioned by
route: a route holds at most one row per month, so every window partition is
bounded by its number of months. The PACF recursion and the ADF lag search run per
route in grouped pandas tasks; ARIMA models are fitted to batches of routes, with NumPy.
"""

from __future__ import annotations

from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from dustline.operators import series as kernels
from dustline.session import ship_package
from dustline.sources.tables import read_table

# English month names in calendar order, and their abbreviations.
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december"]
MONTH_ABBREVIATIONS = [name[:3] for name in MONTHS]
ACF_LAGS = 20
TRAIN_SHARE = "0.7"
BASE_MONTH = date(2020, 1, 1)
ARIMA_ORDER = (1, 1, 3)
SARIMA_ORDER = (1, 1, 3)
SARIMA_SEASONAL = (2, 1, 2, 12)
FUTURE_MONTHS = 24


def month_number(c: Column) -> Column:
    """1..12 from a three-letter or full English month name in any case; null otherwise."""
    months = F.create_map(*[F.lit(x) for i, m in enumerate(MONTHS, 1) for name in {m, m[:3]} for x in (name, i)])
    return F.try_element_at(months, F.lower(F.trim(c)))


def monthly_series(raw: DataFrame) -> DataFrame:
    """(route_id, month_start, passengers): one row per route and month, the larger count winning."""
    dated = raw.select(
        "route_id", F.make_date(F.col("year"), month_number(F.col("month")), F.lit(1)).alias("month_start"),
        "passengers",
    ).where(F.col("month_start").isNotNull())
    return dated.groupBy("route_id", "month_start").agg(F.max("passengers").alias("passengers"))


def complete_series(series: DataFrame) -> DataFrame:
    """Routes with no missing month between first and last and no null count."""
    shape = series.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("passengers").alias("_nn"),
        F.min("month_start").alias("_first"), F.max("month_start").alias("_last"),
    )
    ok = shape.where(
        (F.col("_n") == F.col("_nn"))
        & (F.months_between("_last", "_first").cast("int") + 1 == F.col("_n"))
    ).select("route_id")
    return series.join(ok, "route_id", "left_semi")


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_series(read_table(spark, tables_dir, "monthly_passengers"))


def _by_route() -> Window:
    return Window.partitionBy("route_id").orderBy("month_start")


def spread_routes(df: DataFrame, keys: tuple[str, ...] = ("route_id",)) -> DataFrame:
    """Hash-partition by route across every core before per-route model fits.

    The series tables are small in bytes but fits are compute-heavy; without an
    explicit partition count adaptive execution would coalesce them into one task.
    The grouped step that follows reuses this partitioning without a new shuffle.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


# --- wide table ------------------------------------------------------------------------------

def year_pivot(raw: DataFrame) -> DataFrame:
    """One row per (route, year), a column per month; a repeated cell fails the job.

    The check and the pivot are the same single aggregation: each month column is
    the cell's value unless the cell has more than one row, which raises.
    """
    m = month_number(F.col("month"))
    cells = []
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        repeated = F.count_if(m == i) > 1
        cells.append(
            F.when(repeated, F.raise_error(F.lit(f"repeated cell for month {name}")).cast("int"))
            .otherwise(F.max(F.when(m == i, F.col("passengers")))).cast("int").alias(name)
        )
    return raw.groupBy("route_id", F.col("year").cast("int").alias("year")).agg(*cells)


def passenger_year_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (route, year), a column per month; a repeated cell fails the job.

    Tables are read from ``tables_dir``.
    """
    return year_pivot(read_table(spark, tables_dir, "monthly_passengers"))


# --- windows over each route -----------------------------------------------------------------

def rolling_stats(series: DataFrame, n: int = 12) -> DataFrame:
    """Trailing n-row mean and sample deviation; null until the frame holds n non-null values."""
    w = _by_route().rowsBetween(1 - n, 0)
    full = F.count("passengers").over(w) == n
    return series.select(
        "route_id", "month_start", "passengers",
        F.when(full, F.avg("passengers").over(w)).alias("rolling_mean"),
        F.when(full, F.stddev_samp("passengers").over(w)).alias("rolling_std"),
    )


def passenger_rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing n-row mean and sample deviation; null until the frame holds n non-null values.

    Tables are read from ``tables_dir``.
    """
    return rolling_stats(_series(spark, tables_dir))


def changes(series: DataFrame) -> DataFrame:
    """Row lags, first and seasonal differences, percent change and change from the first value."""
    w = _by_route()
    x = F.col("passengers").cast("bigint")
    prev = F.lag(x, 1).over(w)
    first = F.first(x, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return series.select(
        "route_id", "month_start", "passengers",
        (x - prev).alias("diff_1"),
        (x - F.lag(x, 12).over(w)).alias("diff_12"),
        F.when(prev != 0, x / prev - 1).alias("pct_change"),
        (x - first).alias("from_first"),
        F.when(first != 0, x / first - 1).alias("rel_first"),
        F.months_between("month_start", F.lag("month_start", 1).over(w)).cast("int").alias("gap_months"),
    )


def passenger_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row lags, first and seasonal differences, percent change and change from the first value.

    Tables are read from ``tables_dir``.
    """
    return changes(_series(spark, tables_dir))


def rebase(series: DataFrame, base: date = BASE_MONTH) -> DataFrame:
    """Passengers relative to the same route's value in the base month, minus one."""
    at_base = F.max(F.when(F.col("month_start") == F.lit(base.isoformat()).cast("date"), F.col("passengers"))).over(
        Window.partitionBy("route_id")
    )
    return series.select(
        "route_id", "month_start", "passengers",
        F.when(at_base != 0, F.col("passengers") / at_base - 1).alias("rebased"),
    )


def passenger_rebase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers relative to the same route's value in the base month, minus one.

    Tables are read from ``tables_dir``.
    """
    return rebase(_series(spark, tables_dir))


def power_transforms(series: DataFrame) -> DataFrame:
    """Log, square root, cube root and square root of log of passengers, null where undefined."""
    x = F.col("passengers").cast("double")
    log_x = F.when(x > 0, F.log(x))
    return series.select(
        "route_id", "month_start",
        log_x.alias("log_x"),
        F.when(x >= 0, F.sqrt(x)).alias("sqrt_x"),
        F.cbrt(x).alias("cbrt_x"),
        F.when(log_x >= 0, F.sqrt(log_x)).alias("sqrt_log_x"),
    )


def passenger_power_transforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return power_transforms(_series(spark, tables_dir))


def train_test_split(series: DataFrame) -> DataFrame:
    """First round(0.7 n) rows of each route in time order are 'train' (half to even), the rest 'test'."""
    pos = F.row_number().over(_by_route())
    n = F.count(F.lit(1)).over(Window.partitionBy("route_id"))
    cut = F.expr(f"bround({TRAIN_SHARE} * _n, 0)")
    return series.withColumn("_pos", pos).withColumn("_n", n).select(
        "route_id", "month_start", "passengers",
        F.when(F.col("_pos") <= cut, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def passenger_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First round(0.7 n) rows of each route in time order are 'train' (half to even), the rest 'test'.

    Tables are read from ``tables_dir``.
    """
    return train_test_split(_series(spark, tables_dir))


# --- autocorrelation -------------------------------------------------------------------------

def differences(series: DataFrame) -> DataFrame:
    """d_t = x_t - x_(t-1) with a 0-based index t per route."""
    w = _by_route()
    return series.select(
        "route_id", (F.col("passengers") - F.lag("passengers", 1).over(w)).cast("double").alias("d"),
        (F.row_number().over(w) - 2).alias("t"),
    ).where(F.col("t") >= 0)


def autocorrelation(series: DataFrame, lags: int = ACF_LAGS) -> DataFrame:
    """ACF of each route's differenced series with Bartlett bands.

    Lag products come from a self-join on (route, t + k): at most ``lags + 1``
    partners per value, so the work is linear in the number of rows.
    """
    d = differences(series)
    stats = d.groupBy("route_id").agg(
        F.avg("d").alias("_mean"), F.count(F.lit(1)).alias("m"), (F.max("d") == F.min("d")).alias("_const")
    )
    c = d.join(stats, "route_id").select("route_id", "t", (F.col("d") - F.col("_mean")).alias("c"), "m", "_const")
    left = c.select("route_id", "t", "c", "m", "_const",
                    F.explode(F.sequence(F.lit(0), F.least(F.lit(lags), F.col("m") - 1))).alias("lag"))
    right = c.select(F.col("route_id").alias("_r"), F.col("t").alias("_t2"), F.col("c").alias("_c2"))
    prods = left.join(right, (left["route_id"] == right["_r"]) & (left["t"] + left["lag"] == right["_t2"]))
    num = prods.groupBy("route_id", "lag", "m", "_const").agg(F.sum(F.col("c") * F.col("_c2")).alias("_num"))
    by_route = Window.partitionBy("route_id")
    denom = F.max(F.when(F.col("lag") == 0, F.col("_num"))).over(by_route)
    acf = num.withColumn("acf", F.when(~F.col("_const") & (denom != 0), F.col("_num") / denom))
    prior = Window.partitionBy("route_id").orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    sq = F.coalesce(F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf"))).over(prior), F.lit(0.0))
    band = F.when(F.col("lag") >= 1, 1.96 * F.sqrt((1 + 2 * sq) / F.col("m")))
    return acf.select("route_id", F.col("lag").cast("int").alias("lag"), "acf", band.alias("band"))


def passenger_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ACF of each route's differenced series with Bartlett bands, over the tables in ``tables_dir``."""
    return autocorrelation(complete_series(_series(spark, tables_dir)))


PACF_SCHEMA = StructType([
    StructField("route_id", StringType()), StructField("lag", IntegerType()),
    StructField("pacf", DoubleType()), StructField("band", DoubleType()),
])


def _pacf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("lag")
    r = [None if pd.isna(v) else float(v) for v in pdf["acf"]]
    m = int(pdf["m"].iloc[0])
    values = kernels.pacf_from_acf(r)
    return pd.DataFrame({
        "route_id": pdf["route_id"].iloc[0], "lag": list(range(1, len(r))), "pacf": values,
        "band": [1.96 / m ** 0.5] * len(values),
    })


def partial_autocorrelation(series: DataFrame, lags: int = ACF_LAGS) -> DataFrame:
    """PACF by Durbin-Levinson over each route's ACF (a table of at most lags + 1 rows per route)."""
    acf = autocorrelation(series, lags)
    m = differences(series).groupBy("route_id").agg(F.count(F.lit(1)).alias("m"))
    ship_package(series.sparkSession)
    return acf.join(m, "route_id").groupBy("route_id").applyInPandas(_pacf_group, PACF_SCHEMA)


def passenger_partial_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PACF by Durbin-Levinson over each route's ACF (a table of at most lags + 1 rows per route).

    Tables are read from ``tables_dir``.
    """
    return partial_autocorrelation(complete_series(_series(spark, tables_dir)))


# --- ADF and the stationarity report ----------------------------------------------------------

ADF_FIELDS = [
    StructField("adf_stat", DoubleType()), StructField("p_value", DoubleType()), StructField("used_lag", IntegerType()),
    StructField("nobs", IntegerType()), StructField("crit_1pct", DoubleType()), StructField("crit_5pct", DoubleType()),
    StructField("crit_10pct", DoubleType()),
]
ADF_SCHEMA = StructType([StructField("route_id", StringType()), *ADF_FIELDS])


def _adf_row(values) -> dict:
    res = kernels.adf_test(values)
    if res is None:
        return {f.name: None for f in ADF_FIELDS}
    return res


def _adf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("month_start")
    row = {"route_id": pdf["route_id"].iloc[0], **_adf_row(pdf["passengers"].astype(float).to_numpy())}
    return pd.DataFrame([row], columns=[f.name for f in ADF_SCHEMA.fields])


def adf_by_route(series: DataFrame) -> DataFrame:
    """ADF test per route (constant, lag by AIC), one grouped task per route spread over all cores."""
    ship_package(series.sparkSession)
    return spread_routes(series).groupBy("route_id").applyInPandas(_adf_group, ADF_SCHEMA)


def passenger_adf_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adf_by_route(complete_series(_series(spark, tables_dir)))


TRANSFORMS = ["raw", "diff", "log", "sqrt", "cbrt", "sqrt_log", "diff_sqrt_log"]
REPORT_SCHEMA = StructType([
    StructField("route_id", StringType()), StructField("transform", StringType()), StructField("n", LongType()),
    StructField("last_rolling_mean", DoubleType()), StructField("last_rolling_std", DoubleType()),
    StructField("rolling_mean_spread", DoubleType()), *ADF_FIELDS, StructField("stationary_5pct", StringType()),
])


def _report_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("month_start")
    values = pdf["value"].astype(float).to_numpy()
    res = _adf_row(values)
    means = pdf["rolling_mean"].dropna()
    row = {
        "route_id": pdf["route_id"].iloc[0], "transform": pdf["transform"].iloc[0], "n": len(values),
        "last_rolling_mean": None if means.empty else float(means.iloc[-1]),
        "last_rolling_std": None if pdf["rolling_std"].dropna().empty else float(pdf["rolling_std"].dropna().iloc[-1]),
        "rolling_mean_spread": None if means.empty else float(means.max() - means.min()),
        **res,
        "stationary_5pct": None if res["p_value"] is None else ("yes" if res["p_value"] < 0.05 else "no"),
    }
    return pd.DataFrame([row], columns=[f.name for f in REPORT_SCHEMA.fields])


def stationarity_report(series: DataFrame) -> DataFrame:
    """Rolling statistics and ADF for seven variants of each route's series.

    The variants are computed natively and unpivoted into the grouping key, so the
    ADF runs once per (route, variant) group.
    """
    w = _by_route()
    x = F.col("passengers").cast("double")
    log_x = F.when(x > 0, F.log(x))
    sqrt_log = F.when(log_x >= 0, F.sqrt(log_x))
    wide = spread_routes(series).select(
        "route_id", "month_start", x.alias("raw"), (x - F.lag(x, 1).over(w)).alias("diff"), log_x.alias("log"),
        F.when(x >= 0, F.sqrt(x)).alias("sqrt"), F.cbrt(x).alias("cbrt"), sqrt_log.alias("sqrt_log"),
        (sqrt_log - F.lag(sqrt_log, 1).over(w)).alias("diff_sqrt_log"),
    )
    long = wide.unpivot(["route_id", "month_start"], TRANSFORMS, "transform", "value").where(F.col("value").isNotNull())
    rw = Window.partitionBy("route_id", "transform").orderBy("month_start").rowsBetween(-11, 0)
    full = F.count("value").over(rw) == 12
    rolled = long.select(
        "route_id", "transform", "month_start", "value",
        F.when(full, F.avg("value").over(rw)).alias("rolling_mean"),
        F.when(full, F.stddev_samp("value").over(rw)).alias("rolling_std"),
    )
    ship_package(series.sparkSession)
    return rolled.groupBy("route_id", "transform").applyInPandas(_report_group, REPORT_SCHEMA)


def passenger_stationarity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling statistics and ADF for seven variants of each route's series, over the tables in ``tables_dir``."""
    return stationarity_report(complete_series(_series(spark, tables_dir)))


# --- forecasting -----------------------------------------------------------------------------

def route_forecasts(series: DataFrame, order, seasonal, months_past_end: int = 0) -> DataFrame:
    """(route_id, test, last_month, forecast): one row per route, from the model fitted on its training months.

    ``test`` holds the test months in time order; ``forecast`` has a value for each of them and for
    ``months_past_end`` more, nulls where the training months are too few or one has no count. Routes
    come to the fit in batches, so one task fits many at a time.
    """
    ship_package(series.sparkSession)

    @F.pandas_udf("array<double>")
    def forecast(trains: pd.Series, horizons: pd.Series) -> pd.Series:
        fits = kernels.fit_css_many(trains, order, seasonal)
        return pd.Series([[None] * n if fit is None else kernels.forecast(train, fit, n).tolist()
                          for train, fit, n in zip(trains, fits, horizons)], dtype=object)

    months = F.sort_array(F.collect_list(F.struct("month_start", "passengers", "split")))
    routes = train_test_split(spread_routes(series)).groupBy("route_id").agg(months.alias("months")).select(
        "route_id", F.element_at("months", -1)["month_start"].alias("last_month"),
        F.filter("months", lambda m: m["split"] == "test").alias("test"),
        F.transform(F.filter("months", lambda m: m["split"] == "train"), lambda m: m["passengers"].cast("double")).alias("train"))
    return routes.select("route_id", "test", "last_month", forecast("train", F.size("test") + months_past_end).alias("forecast"))


def holdout_forecast(series: DataFrame, order, seasonal=(0, 0, 0, 1)) -> DataFrame:
    """Fit per route on its training months and forecast its test months."""
    months = route_forecasts(series, order, seasonal).select("route_id", F.inline(F.arrays_zip("test", "forecast")))
    return months.select("route_id", "test.month_start", F.col("test.passengers").cast("int").alias("actual"), "forecast")


def passenger_arima_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit per route on its training months and forecast its test months, over the tables in ``tables_dir``."""
    return holdout_forecast(complete_series(_series(spark, tables_dir)), ARIMA_ORDER)


def passenger_sarima_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit per route on its training months and forecast its test months, over the tables in ``tables_dir``."""
    return holdout_forecast(complete_series(_series(spark, tables_dir)), SARIMA_ORDER, SARIMA_SEASONAL)


def forecast_future(series: DataFrame, order=SARIMA_ORDER, seasonal=SARIMA_SEASONAL,
                    months: int = FUTURE_MONTHS) -> DataFrame:
    """Month starts past each route's last month, from the model fitted on its training months only."""
    routes = route_forecasts(series, order, seasonal, months)
    ahead = F.posexplode(F.slice("forecast", F.size("test") + 1, F.lit(months))).alias("_pos", "forecast")
    return routes.select("route_id", "last_month", ahead).select(
        "route_id", F.add_months("last_month", F.col("_pos") + 1).alias("month_start"), "forecast")


def passenger_forecast_future(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month starts past each route's last month, from the model fitted on its training months only.

    Tables are read from ``tables_dir``.
    """
    return forecast_future(complete_series(_series(spark, tables_dir)))


def forecast_rmse(forecasts: DataFrame) -> DataFrame:
    """Hold-out root mean squared error per route."""
    err = F.col("forecast") - F.col("actual")
    return forecasts.groupBy("route_id").agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count("forecast").alias("n"))


# --- DuckDB statements over views named as the tables ------------------------------------------

_MONTH_CASE = "CASE lower(substr(trim(month), 1, 3)) " + " ".join(
    f"WHEN '{m}' THEN {i}" for i, m in enumerate(MONTH_ABBREVIATIONS, start=1)
) + " END"

_DUCK_SERIES = f"""
raw AS (SELECT route_id, make_date(year, {_MONTH_CASE}, 1) AS month_start, passengers FROM monthly_passengers),
s AS (SELECT route_id, month_start, max(passengers) AS passengers FROM raw WHERE month_start IS NOT NULL GROUP BY 1, 2)"""

_DUCK_COMPLETE = _DUCK_SERIES + """,
ok AS (SELECT route_id FROM s GROUP BY route_id
       HAVING count(*) = count(passengers) AND date_diff('month', min(month_start), max(month_start)) + 1 = count(*)),
cs AS (SELECT * FROM s WHERE route_id IN (SELECT route_id FROM ok))"""

PASSENGER_YEAR_PIVOT_SQL = "SELECT route_id, CAST(year AS INTEGER) AS year, " + ", ".join(
    f"CAST(max(passengers) FILTER (WHERE {_MONTH_CASE} = {i}) AS INTEGER) AS {m}"
    for i, m in enumerate(MONTH_ABBREVIATIONS, start=1)
) + " FROM monthly_passengers GROUP BY route_id, year"

PASSENGER_ROLLING_STATS_SQL = f"""WITH {_DUCK_SERIES}
SELECT route_id, month_start, passengers,
  CASE WHEN count(passengers) OVER w = 12 THEN avg(passengers) OVER w END AS rolling_mean,
  CASE WHEN count(passengers) OVER w = 12 THEN stddev_samp(passengers) OVER w END AS rolling_std
FROM s WINDOW w AS (PARTITION BY route_id ORDER BY month_start ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

PASSENGER_CHANGES_SQL = f"""WITH {_DUCK_SERIES},
f AS (SELECT *, lag(passengers) OVER w AS prev, lag(passengers, 12) OVER w AS prev12,
             first_value(passengers IGNORE NULLS) OVER (PARTITION BY route_id ORDER BY month_start
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_x,
             lag(month_start) OVER w AS prev_month
      FROM s WINDOW w AS (PARTITION BY route_id ORDER BY month_start))
SELECT route_id, month_start, passengers, CAST(passengers - prev AS BIGINT) AS diff_1,
       CAST(passengers - prev12 AS BIGINT) AS diff_12,
       CASE WHEN prev <> 0 THEN passengers / prev - 1 END AS pct_change,
       CAST(passengers - first_x AS BIGINT) AS from_first,
       CASE WHEN first_x <> 0 THEN passengers / first_x - 1 END AS rel_first,
       CAST(date_diff('month', prev_month, month_start) AS INTEGER) AS gap_months
FROM f
"""

PASSENGER_REBASE_SQL = f"""WITH {_DUCK_SERIES},
b AS (SELECT route_id, passengers AS base FROM s WHERE month_start = DATE '2020-01-01')
SELECT s.route_id, s.month_start, s.passengers, CASE WHEN b.base <> 0 THEN s.passengers / b.base - 1 END AS rebased
FROM s LEFT JOIN b USING (route_id)
"""

PASSENGER_POWER_TRANSFORMS_SQL = f"""WITH {_DUCK_SERIES}
SELECT route_id, month_start, CASE WHEN passengers > 0 THEN ln(passengers) END AS log_x,
       CASE WHEN passengers >= 0 THEN sqrt(passengers) END AS sqrt_x, cbrt(passengers) AS cbrt_x,
       CASE WHEN passengers > 0 AND ln(passengers) >= 0 THEN sqrt(ln(passengers)) END AS sqrt_log_x
FROM s
"""

PASSENGER_TRAIN_TEST_SPLIT_SQL = f"""WITH {_DUCK_SERIES}
SELECT route_id, month_start, passengers,
       CASE WHEN row_number() OVER (PARTITION BY route_id ORDER BY month_start)
                 <= round_even(0.7 * count(*) OVER (PARTITION BY route_id), 0) THEN 'train' ELSE 'test' END AS split
FROM s
"""

PASSENGER_AUTOCORRELATION_SQL = f"""WITH {_DUCK_COMPLETE},
d AS (SELECT route_id, CAST(passengers - lag(passengers) OVER w AS DOUBLE) AS d, row_number() OVER w - 2 AS t
      FROM cs WINDOW w AS (PARTITION BY route_id ORDER BY month_start)),
d2 AS (SELECT * FROM d WHERE t >= 0),
st AS (SELECT route_id, avg(d) AS mu, count(*) AS m, max(d) = min(d) AS cst FROM d2 GROUP BY 1),
c AS (SELECT route_id, t, d - mu AS c, m, cst FROM d2 JOIN st USING (route_id)),
lg AS (SELECT a.route_id, r.k AS lag, sum(a.c * b.c) AS num, any_value(a.m) AS m, any_value(a.cst) AS cst
       FROM c a CROSS JOIN range(0, 21) r(k) JOIN c b ON b.route_id = a.route_id AND b.t = a.t + r.k
       WHERE r.k <= a.m - 1 GROUP BY 1, 2),
ac AS (SELECT *, CASE WHEN NOT cst AND max(num) FILTER (WHERE lag = 0) OVER (PARTITION BY route_id) <> 0
                      THEN num / max(num) FILTER (WHERE lag = 0) OVER (PARTITION BY route_id) END AS acf FROM lg)
SELECT route_id, CAST(lag AS INTEGER) AS lag, acf,
       CASE WHEN lag >= 1 THEN 1.96 * sqrt((1 + 2 * COALESCE(sum(CASE WHEN lag >= 1 THEN acf * acf END) OVER
            (PARTITION BY route_id ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / m) END AS band
FROM ac
"""


def passenger_forecast_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out RMSE per route of the ARIMA(1,1,3) forecasts."""
    return forecast_rmse(passenger_arima_forecast(spark, tables_dir))
