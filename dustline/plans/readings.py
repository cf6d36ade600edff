"""Analyses of the hourly PM2.5 fact table (``station_reads``) and the station dimension.

Scale notes: the fact table is the largest table and one station may hold a
tenth of it. Every job here reduces rows with a keyed aggregate (partial
aggregation before the shuffle) before any window runs, so windows see one row
per station-hour or per group, never raw readings of a hot station. Global
statistics (range, bandwidth) are one-row aggregates fed back as scalar
subqueries rather than collected to the driver or cross joined.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustline.functions.timeutil import trunc_hour
from dustline.operators.aggregates import quantiles_exact
from dustline.operators.quantiles import exact_quantiles
from dustline.sources.tables import read_table

BAND_HIGH_THRESHOLD = 37.5


def _reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_reads")


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_info")


# --- dimension -----------------------------------------------------------------------------

FIRST_KNOWN_FIELDS = ["station_name_th", "longitude", "latitude", "tb_id", "pv_id"]


def first_known_values(stations: DataFrame, fields: list[str] = FIRST_KNOWN_FIELDS) -> DataFrame:
    """Per station key, each field's first non-null value over versions ordered by start date then id.

    ``min_by`` skips rows whose ordering is null, so masking the ordering where the
    field is null picks the first non-null value of each column independently.
    """
    order = F.struct("start_date", "station_info_id")
    return stations.groupBy("data_owner", "station_id").agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in fields],
        F.count(F.lit(1)).alias("versions"),
    )


def station_first_known_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station key, each field's first non-null value over versions ordered by start date then id.

    Tables are read from ``tables_dir``.
    """
    return first_known_values(_stations(spark, tables_dir))


# --- per-province views --------------------------------------------------------------------

def _reads_with_province(reads: DataFrame, stations: DataFrame) -> DataFrame:
    valid = reads.where(F.col("pm25_value").isNotNull() & F.col("station_info_id").isNotNull())
    dim = stations.select(F.col("station_info_id").alias("_sid"), "pv_id")
    return valid.join(dim, valid["station_info_id"] == dim["_sid"], "inner").drop("_sid")


def province_rank(reads: DataFrame, stations: DataFrame) -> DataFrame:
    """Provinces ranked each day by mean PM2.5, with gaps (rank) and without (dense)."""
    daily = _reads_with_province(reads, stations).where(F.col("pv_id").isNotNull()).groupBy(
        F.to_date("datetime").alias("day"), "pv_id"
    ).agg(F.avg("pm25_value").alias("mean_pm25"))
    # Window over the (day, province) aggregate: bounded by days x provinces.
    w = Window.partitionBy("day").orderBy(F.col("mean_pm25").desc())
    return daily.select(
        "day", "pv_id", "mean_pm25",
        F.rank().over(w).cast("int").alias("rank"), F.dense_rank().over(w).cast("int").alias("dense"),
    )


def province_daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provinces ranked each day by mean PM2.5, with gaps (rank) and without (dense).

    Tables are read from ``tables_dir``.
    """
    return province_rank(_reads(spark, tables_dir), _stations(spark, tables_dir))


def daily_top(reads: DataFrame, stations: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest readings per province and day; exact repeats count once.

    Two rows that agree on every ordering column are the same output row, so
    ``dense_rank`` over the full ordering ranks distinct readings; Spark inserts a
    partial ``WindowGroupLimit`` before the shuffle, so a busy province-day sends at
    most k candidates per task.
    """
    base = _reads_with_province(reads, stations).select(
        "pv_id", F.to_date("datetime").alias("day"), "station_id", "datetime", "ingest_datetime", "pm25_value"
    )
    w = Window.partitionBy("pv_id", "day").orderBy(
        F.col("pm25_value").desc(), F.col("station_id").asc_nulls_last(), F.col("datetime").asc(),
        F.col("ingest_datetime").asc(),
    )
    ranked = base.withColumn("rank", F.dense_rank().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("pv_id", "day", "rank", "station_id", "datetime", "ingest_datetime", "pm25_value").distinct()


def daily_top_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` highest readings per province and day; exact repeats count once.

    Tables are read from ``tables_dir``.
    """
    return daily_top(_reads(spark, tables_dir), _stations(spark, tables_dir))


# --- distribution profiles -----------------------------------------------------------------

def profile(reads: DataFrame, key: str = "data_owner", value: str = "pm25_value") -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per group.

    Exact ``percentile`` keeps a map of distinct values to counts and merges it
    map-side; readings have one decimal place, so the map stays small however many
    rows a group holds.
    """
    v = F.col(value)
    q = quantiles_exact(v, [0.25, 0.5, 0.75])
    # Every group appears; only non-null values count (a group of nulls has n = 0).
    return reads.groupBy(key).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        q.alias("_q"), F.max(v).alias("max"),
    ).select(key, "n", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
             F.col("_q")[2].alias("q75"), "max")


def reading_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per group.

    Tables are read from ``tables_dir``.
    """
    return profile(_reads(spark, tables_dir))


def histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width counts over the data range; the last bin is closed; every bin is present."""
    v = F.col(value)
    values = df.where(v.isNotNull()).select(v.alias("v"))
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    width = (hi - lo) / bins
    b = F.when(hi == lo, F.lit(0)).otherwise(F.least(F.floor((F.col("v") - lo) / width), F.lit(bins - 1)))
    counts = values.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = stats.select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "lo", "hi")
    edges = edges.select(
        "bin", (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * (F.col("hi") - F.col("lo")) / bins).alias("upper"),
    )
    return edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def reading_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width counts over the data range; the last bin is closed; every bin is present.

    Tables are read from ``tables_dir``.
    """
    return histogram(_reads(spark, tables_dir), "pm25_value")


def box_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and the outlier count per group."""
    v = F.col(value)
    values = df.where(v.isNotNull()).select(key, v.alias("v"))
    quart = exact_quantiles(values, [key], "v", [0.25, 0.5, 0.75]).select(
        key, *[F.get("quantiles", F.lit(i)).alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    fences = quart.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    # One row per group; adaptive execution broadcasts it when it measures it small.
    joined = values.join(fences.withColumnRenamed(key, "_key"), F.col(key).eqNullSafe(F.col("_key")))
    inside = (F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))
    return joined.groupBy(key, "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("upper_whisker"),
        F.count_if(~inside).cast("bigint").alias("outliers"),
    )


def reading_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and the outlier count per group.

    Tables are read from ``tables_dir``.
    """
    return box_stats(_reads(spark, tables_dir), "data_owner", "pm25_value")


def kernel_density(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth s * n^(-1/5) on an even grid over the range.

    Values are first reduced to (distinct value, count) pairs, which is exact; only
    those pairs are spread over the grid, so the work grows with distinct values,
    not with rows.
    """
    v = F.col(value)
    values = df.where(v.isNotNull()).select(v.alias("v"))
    stats = values.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    n = stats.select("n").scalar()
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    h = stats.select((F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).alias("h")).scalar()
    distinct = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    grid = distinct.select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"))
    x = lo + F.col("j") * (hi - lo) / (points - 1)
    z = (x - F.col("v")) / h
    contrib = F.col("c") * F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    dens = grid.groupBy("j").agg(F.sum(contrib).alias("_s"))
    return dens.select(
        F.col("j").cast("int").alias("j"), (lo + F.col("j") * (hi - lo) / (points - 1)).alias("x"),
        F.try_divide(F.col("_s"), n * h).alias("density"),
    )


def reading_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth s * n^(-1/5) on an even grid over the range.

    Tables are read from ``tables_dir``.
    """
    return kernel_density(_reads(spark, tables_dir), "pm25_value")


def approx_quantiles(reads: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile per station with rank error about n/accuracy.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a station holding a tenth of the table costs no more memory.
    """
    v = F.col("pm25_value")
    q = F.percentile_approx(v, [0.5, 0.95], accuracy)
    return reads.where(v.isNotNull()).groupBy("data_owner", "station_id").agg(
        F.count(v).alias("n"), q.alias("_q")
    ).select("data_owner", "station_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_station_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile per station with rank error about n/accuracy.

    Tables are read from ``tables_dir``.
    """
    return approx_quantiles(_reads(spark, tables_dir))


# --- regular series and daily summaries ----------------------------------------------------

def gap_fill_hourly(reads: DataFrame) -> DataFrame:
    """Regular hourly series per station over its reading span, last known value carried forward.

    Readings are first reduced to one observed value per station-hour (newest
    ingest on the exact hour); the hourly spine is generated per station with
    ``sequence``; the forward fill is a window over that spine, which holds one row
    per hour however often the station reports.
    """
    keyed = reads.where(F.col("station_id").isNotNull())
    keys = ["data_owner", "station_id"]
    span = keyed.groupBy(*keys).agg(
        F.min(trunc_hour("datetime")).alias("_first"), F.max(trunc_hour("datetime")).alias("_last")
    )
    spine = span.select(*keys, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    observed = keyed.where(
        F.col("pm25_value").isNotNull() & (F.col("datetime") == trunc_hour("datetime"))
    ).groupBy(*keys, F.col("datetime").alias("hour")).agg(
        F.max_by("pm25_value", F.struct("ingest_datetime", "pm25_value")).alias("_obs")
    )
    series = spine.join(observed, keys + ["hour"], "left")
    w = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return series.select(
        *keys, "hour", F.last("_obs", ignorenulls=True).over(w).alias("filled"),
        F.col("_obs").isNotNull().alias("is_observed"),
    )


def hourly_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular hourly series per station over its reading span, last known value carried forward.

    Tables are read from ``tables_dir``.
    """
    return gap_fill_hourly(_reads(spark, tables_dir))


def daily_summary(reads: DataFrame, threshold: float = BAND_HIGH_THRESHOLD) -> DataFrame:
    """Per station and day: readings, distinct hours, mean and max, hours above a threshold, revisions.

    Staged aggregation instead of several distinct counts: (datetime) then (hour)
    then (day), each stage combining map-side on a prefix of the previous key.
    """
    keys = ["data_owner", "station_id"]
    v = F.col("pm25_value")
    per_time = reads.groupBy(
        *keys, F.to_date("datetime").alias("day"), trunc_hour("datetime").alias("hour"), "datetime"
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum(v).alias("s"), F.count(v).alias("c"), F.max(v).alias("m"))
    per_hour = per_time.groupBy(*keys, "day", "hour").agg(
        F.sum("rows").alias("rows"), F.sum("s").alias("s"), F.sum("c").alias("c"), F.max("m").alias("m"),
        F.count(F.lit(1)).alias("times"),
    )
    return per_hour.groupBy(*keys, "day").agg(
        F.sum("rows").cast("bigint").alias("readings"),
        F.count(F.lit(1)).cast("bigint").alias("hours"),
        F.try_divide(F.sum("s"), F.sum("c")).alias("mean_pm25"),
        F.max("m").alias("max_pm25"),
        F.count_if(F.col("m") > threshold).cast("bigint").alias("hours_over"),
        (F.sum("rows") - F.sum("times")).cast("bigint").alias("revisions"),
    )


def station_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and day: readings, distinct hours, mean and max, hours above a threshold, revisions.

    Tables are read from ``tables_dir``.
    """
    return daily_summary(_reads(spark, tables_dir))


def band_crosstab(reads: DataFrame, key: str = "data_owner", label: str = "All") -> DataFrame:
    """Readings by provider x band with an 'All' row, row totals and shares of the grand total."""
    counts = [F.count_if(F.col("pm25_color_id") == k).cast("bigint").alias(f"band_{k}") for k in range(6)]
    table = reads.rollup(key).agg(*counts, F.count(F.lit(1)).alias("total"), F.grouping(key).alias("_g"))
    # The rollup output has one row per provider plus one: a bounded table.
    grand = F.max(F.when(F.col("_g") == 1, F.col("total"))).over(Window.partitionBy())
    return table.select(
        F.when(F.col("_g") == 1, F.lit(label)).otherwise(F.col(key)).alias(key),
        *[f"band_{k}" for k in range(6)],
        F.col("total").cast("bigint").alias("total"),
        (F.col("total") / grand).alias("share"),
    )


def owner_band_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings by provider x band with an 'All' row, row totals and shares of the grand total.

    Tables are read from ``tables_dir``.
    """
    return band_crosstab(_reads(spark, tables_dir))


# --- DuckDB statements over views named as the tables ---------------------------------------

STATION_FIRST_KNOWN_VALUES_SQL = """
SELECT data_owner, station_id,
  arg_min(station_name_th, (start_date, station_info_id)) FILTER (WHERE station_name_th IS NOT NULL) AS station_name_th,
  arg_min(longitude, (start_date, station_info_id)) FILTER (WHERE longitude IS NOT NULL) AS longitude,
  arg_min(latitude, (start_date, station_info_id)) FILTER (WHERE latitude IS NOT NULL) AS latitude,
  arg_min(tb_id, (start_date, station_info_id)) FILTER (WHERE tb_id IS NOT NULL) AS tb_id,
  arg_min(pv_id, (start_date, station_info_id)) FILTER (WHERE pv_id IS NOT NULL) AS pv_id,
  count(*) AS versions
FROM station_info GROUP BY data_owner, station_id
"""

PROVINCE_DAILY_RANK_SQL = """
WITH d AS (
  SELECT CAST(r.datetime AS DATE) AS day, s.pv_id, avg(r.pm25_value) AS mean_pm25
  FROM station_reads r JOIN station_info s ON s.station_info_id = r.station_info_id
  WHERE r.pm25_value IS NOT NULL AND s.pv_id IS NOT NULL GROUP BY 1, 2)
SELECT day, pv_id, mean_pm25, CAST(rank() OVER (PARTITION BY day ORDER BY mean_pm25 DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY day ORDER BY mean_pm25 DESC) AS INTEGER) AS dense
FROM d
"""

DAILY_TOP_READINGS_SQL = """
WITH b AS (
  SELECT DISTINCT s.pv_id, CAST(r.datetime AS DATE) AS day, r.station_id, r.datetime, r.ingest_datetime, r.pm25_value
  FROM station_reads r JOIN station_info s ON s.station_info_id = r.station_info_id
  WHERE r.pm25_value IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY pv_id, day ORDER BY pm25_value DESC, station_id NULLS LAST,
                                   datetime, ingest_datetime) AS rank FROM b)
SELECT pv_id, day, CAST(rank AS INTEGER) AS rank, station_id, datetime, ingest_datetime, pm25_value FROM k WHERE rank <= 3
"""

READING_PROFILE_SQL = """
SELECT data_owner, count(pm25_value) AS n, avg(pm25_value) AS mean, stddev_samp(pm25_value) AS std,
       min(pm25_value) AS min, quantile_cont(pm25_value, 0.25) AS q25, quantile_cont(pm25_value, 0.5) AS q50,
       quantile_cont(pm25_value, 0.75) AS q75, max(pm25_value) AS max
FROM station_reads GROUP BY data_owner
"""

READING_HISTOGRAM_SQL = """
WITH s AS (SELECT min(pm25_value) AS lo, max(pm25_value) AS hi FROM station_reads),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 0 ELSE least(floor((pm25_value - s.lo) / ((s.hi - s.lo) / 10)), 9) END AS bin
      FROM station_reads, s WHERE pm25_value IS NOT NULL),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin)
SELECT CAST(g.i AS INTEGER) AS bin, s.lo + g.i * (s.hi - s.lo) / 10 AS lower, s.lo + (g.i + 1) * (s.hi - s.lo) / 10 AS upper,
       COALESCE(c.cnt, 0) AS count
FROM range(10) g(i) CROSS JOIN s LEFT JOIN c ON c.bin = g.i
"""

READING_BOX_STATS_SQL = """
WITH q AS (SELECT data_owner, quantile_cont(pm25_value, 0.25) AS q1, quantile_cont(pm25_value, 0.5) AS median,
                  quantile_cont(pm25_value, 0.75) AS q3
           FROM station_reads WHERE pm25_value IS NOT NULL GROUP BY data_owner)
SELECT q.data_owner, q.q1, q.median, q.q3,
       min(r.pm25_value) FILTER (WHERE r.pm25_value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(r.pm25_value) FILTER (WHERE r.pm25_value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE r.pm25_value < q.q1 - 1.5 * (q.q3 - q.q1) OR r.pm25_value > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM station_reads r JOIN q USING (data_owner) WHERE r.pm25_value IS NOT NULL
GROUP BY q.data_owner, q.q1, q.median, q.q3
"""

READING_DENSITY_SQL = """
WITH v AS (SELECT pm25_value AS x FROM station_reads WHERE pm25_value IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT i AS j, s.lo + i * (s.hi - s.lo) / 199 AS gx FROM range(200) t(i), s),
d AS (SELECT x, count(*) AS c FROM v GROUP BY x)
SELECT CAST(g.j AS INTEGER) AS j, g.gx AS x,
       sum(d.c * exp(-0.5 * ((g.gx - d.x) / s.h) ^ 2) / sqrt(2 * pi())) / (s.n * s.h) AS density
FROM g, d, s GROUP BY g.j, g.gx, s.n, s.h
"""

HOURLY_GAP_FILL_SQL = """
WITH k AS (SELECT * FROM station_reads WHERE station_id IS NOT NULL),
span AS (SELECT data_owner, station_id, min(date_trunc('hour', datetime)) AS f, max(date_trunc('hour', datetime)) AS l
         FROM k GROUP BY 1, 2),
spine AS (SELECT data_owner, station_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS hour FROM span),
obs AS (SELECT data_owner, station_id, datetime AS hour, arg_max(pm25_value, (ingest_datetime, pm25_value)) AS v
        FROM k WHERE pm25_value IS NOT NULL AND datetime = date_trunc('hour', datetime) GROUP BY 1, 2, 3)
SELECT s.data_owner, s.station_id, s.hour,
       last_value(o.v IGNORE NULLS) OVER (PARTITION BY s.data_owner, s.station_id ORDER BY s.hour
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled,
       o.v IS NOT NULL AS is_observed
FROM spine s LEFT JOIN obs o USING (data_owner, station_id, hour)
"""

STATION_DAILY_SUMMARY_SQL = """
SELECT data_owner, station_id, CAST(datetime AS DATE) AS day, count(*) AS readings,
       count(DISTINCT date_trunc('hour', datetime)) AS hours, avg(pm25_value) AS mean_pm25, max(pm25_value) AS max_pm25,
       count(DISTINCT date_trunc('hour', datetime)) FILTER (WHERE pm25_value > 37.5) AS hours_over,
       count(*) - count(DISTINCT datetime) AS revisions
FROM station_reads GROUP BY 1, 2, 3
"""

OWNER_BAND_CROSSTAB_SQL = """
WITH g AS (
  SELECT CASE WHEN grouping(data_owner) = 1 THEN 'All' ELSE data_owner END AS data_owner,
    count(*) FILTER (WHERE pm25_color_id = 0) AS band_0, count(*) FILTER (WHERE pm25_color_id = 1) AS band_1,
    count(*) FILTER (WHERE pm25_color_id = 2) AS band_2, count(*) FILTER (WHERE pm25_color_id = 3) AS band_3,
    count(*) FILTER (WHERE pm25_color_id = 4) AS band_4, count(*) FILTER (WHERE pm25_color_id = 5) AS band_5,
    count(*) AS total
  FROM station_reads GROUP BY ROLLUP (data_owner))
SELECT *, total / (SELECT count(*) FROM station_reads) AS share FROM g
"""


def recomputed_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's band and colour recomputed from its value, beside the band stored at ingest."""
    from dustline.functions.pollution import pm25_band, pm25_colour
    reads = _reads(spark, tables_dir).select("data_owner", "station_id", "datetime", "ingest_datetime", "pm25_value",
                                             "pm25_color_id")
    return reads.select("*", pm25_band("pm25_value").alias("band"), pm25_colour("pm25_value").alias("colour"))


RECOMPUTED_BANDS_SQL = """
SELECT data_owner, station_id, datetime, ingest_datetime, pm25_value, pm25_color_id,
  CAST(CASE WHEN pm25_value IS NULL OR isnan(pm25_value) OR pm25_value < 0 THEN 0 WHEN pm25_value <= 15 THEN 1
       WHEN pm25_value <= 25 THEN 2 WHEN pm25_value <= 37.5 THEN 3 WHEN pm25_value <= 75 THEN 4 ELSE 5 END AS BIGINT) AS band,
  CASE WHEN pm25_value IS NULL OR isnan(pm25_value) OR pm25_value < 0 THEN NULL WHEN pm25_value <= 15 THEN 'blue'
       WHEN pm25_value <= 25 THEN 'green' WHEN pm25_value <= 37.5 THEN 'yellow' WHEN pm25_value <= 75 THEN 'orange' ELSE 'red' END AS colour
FROM station_reads
"""
