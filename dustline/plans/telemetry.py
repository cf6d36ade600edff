"""Switch and climate samples from small devices (``device_telemetry``): reshaping and correlation.

The streaming jobs over the same table live in :mod:`dustline.streaming.telemetry`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustline.functions.timeutil import ntz_micros
from dustline.operators.aggregates import pearson
from dustline.operators.reshape import melt
from dustline.sources.tables import read_table

MEASURES = ["temperature_c", "humidity_pct"]


def _telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_telemetry")


def present_number(c: str) -> Column:
    """Not null and not NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def telemetry_melt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sample and measure; nulls and NaN kept, so the row count is twice the input's."""
    df = _telemetry(spark, tables_dir).select("device_id", "seq", "sent_at", *MEASURES)
    return melt(df, ["device_id", "seq", "sent_at"], MEASURES, "measure", "value")


def correlation_by_device(df: DataFrame, x: str = "temperature_c", y: str = "humidity_pct") -> DataFrame:
    """Pearson correlation per device over pairwise-complete samples (repeats included)."""
    complete = df.where(present_number(x) & present_number(y))
    return complete.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"), pearson(x, y).alias("r"))


def telemetry_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation per device over pairwise-complete samples (repeats included).

    Tables are read from ``tables_dir``.
    """
    return correlation_by_device(_telemetry(spark, tables_dir))


TELEMETRY_MELT_SQL = """
SELECT device_id, seq, sent_at, 'temperature_c' AS measure, temperature_c AS value FROM device_telemetry
UNION ALL
SELECT device_id, seq, sent_at, 'humidity_pct', humidity_pct FROM device_telemetry
"""

TELEMETRY_CORRELATION_SQL = """
SELECT device_id, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(temperature_c) > 0 AND var_pop(humidity_pct) > 0
            THEN corr(temperature_c, humidity_pct) END AS r
FROM device_telemetry
WHERE lower(CAST(temperature_c AS VARCHAR)) <> 'nan' AND lower(CAST(humidity_pct AS VARCHAR)) <> 'nan'
GROUP BY device_id
"""


# --- switch states, by device and day ----------------------------------------------------------

START_STATE = "off"
SWITCH_STATE = "lower(trim(switch_state))"


def switch_days(samples: DataFrame) -> DataFrame:
    """What a device's switch did within each day: the pieces that whole histories are put together from.

    One row per (device_id, day): ``first`` and ``last`` sample, ``changes`` (samples
    whose state differs from the one before that day, the first aside), ``on_seconds``
    between samples, and ``samples``. Samples stand in order of (sent_at, seq, state);
    repeated ones count once, those without a state don't. No task holds more than a
    device's day at once.
    """
    known = samples.select("device_id", "seq", "sent_at", "temperature_c", "humidity_pct", "switch_state").distinct().select(
        "device_id", F.to_date("sent_at").alias("day"),
        F.struct("sent_at", "seq", F.expr(SWITCH_STATE).alias("state"), "switch_state").alias("sample")).where(
        "sample.state IS NOT NULL")
    order = Window.partitionBy("device_id", "day").orderBy("sample")
    lasts = (ntz_micros(F.lead("sample.sent_at").over(order)) - ntz_micros("sample.sent_at")) / 1e6
    return known.withColumns({"_before": F.lag("sample.state").over(order), "_lasts": lasts}).groupBy("device_id", "day").agg(
        F.min("sample").alias("first"), F.max("sample").alias("last"),
        F.collect_list(F.when(F.col("sample.state") != F.col("_before"), F.col("sample"))).alias("changes"),
        F.coalesce(F.sum(F.when(F.col("sample.state") == "on", F.col("_lasts"))), F.lit(0.0)).alias("on_seconds"),
        F.count("*").alias("samples"))


def switch_changes(days: DataFrame) -> DataFrame:
    """The samples where a device's state changes, from its ``switch_days``; every device starts off."""
    before = F.lag("last.state", 1, START_STATE).over(Window.partitionBy("device_id").orderBy("day"))
    opened = F.when(F.col("first.state") != before, F.array("first")).otherwise(F.expr("slice(changes, 1, 0)"))
    return days.withColumn("opened", opened).select("device_id", F.explode(F.concat("opened", "changes")).alias("c")).select(
        "device_id", "c.seq", "c.sent_at", "c.switch_state")


def daily_on_time(samples: DataFrame) -> DataFrame:
    """How long each device was on per day, and how often it switched: (device_id, day, on_seconds, samples, switches).

    A state lasts until the next sample, however far that is; periods are split at
    midnight, and days without a sample have a row too. The last sample lasts no time.
    """
    history = Window.partitionBy("device_id").orderBy("day")
    days = switch_days(samples.where(f"{SWITCH_STATE} IN ('on', 'off')")).withColumns({
        "_before": F.lag("last.state", 1, START_STATE).over(history), "_next": F.lead("first.sent_at").over(history)})
    within = days.select("device_id", "day", "on_seconds", "samples", (
        F.size("changes") + (F.col("first.state") != F.col("_before")).cast("int")).cast("bigint").alias("switches"))
    gaps = days.where("_next IS NOT NULL").select(
        "device_id", "last", "_next", F.explode(F.expr("sequence(day, date(_next))")).alias("day"))
    start = F.greatest(F.col("last.sent_at"), F.col("day").cast("timestamp_ntz"))
    end = F.least(F.col("_next"), F.date_add("day", 1).cast("timestamp_ntz"))
    lasting = F.when(F.col("last.state") == "on", (ntz_micros(end) - ntz_micros(start)) / 1e6).otherwise(0.0)
    none = F.lit(0).cast("bigint")
    between = gaps.select("device_id", "day", lasting.alias("on_seconds"), none.alias("samples"), none.alias("switches"))
    return within.unionByName(between).groupBy("device_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("on_seconds", "samples", "switches")])


def device_daily_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each device was switched on per day, and how often it switched."""
    return daily_on_time(read_table(spark, tables_dir, "device_telemetry"))


DEVICE_DAILY_ON_TIME_SQL = """
WITH s AS (SELECT DISTINCT device_id, seq, sent_at, temperature_c, humidity_pct, lower(trim(switch_state)) AS state
           FROM device_telemetry WHERE lower(trim(switch_state)) IN ('on', 'off')),
p AS (SELECT *, lead(sent_at) OVER w AS next, coalesce(lag(state) OVER w, 'off') AS before
      FROM s WINDOW w AS (PARTITION BY device_id ORDER BY sent_at, seq, state)),
d AS (SELECT device_id, unnest(generate_series(date_trunc('day', min(sent_at)), max(sent_at), INTERVAL 1 DAY)) AS day
      FROM s GROUP BY device_id)
SELECT d.device_id, CAST(d.day AS DATE) AS day,
       coalesce(sum(CASE WHEN state = 'on' AND next > d.day AND sent_at < d.day + INTERVAL 1 DAY THEN epoch_us(
         least(next, d.day + INTERVAL 1 DAY)) - epoch_us(greatest(sent_at, d.day)) END), 0) / 1e6 AS on_seconds,
       count(*) FILTER (WHERE date_trunc('day', sent_at) = d.day) AS samples,
       count(*) FILTER (WHERE date_trunc('day', sent_at) = d.day AND state <> before) AS switches
FROM d JOIN p USING (device_id) GROUP BY ALL
"""
