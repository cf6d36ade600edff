"""Streams over the fact table: replay de-duplication, newest revision per hour, trailing band counts.

Event-time state is bounded by watermarks. Spark's watermarks need a zoned
timestamp, so each wall-clock time becomes the instant whose UTC reading is that
wall-clock time (no session-zone conversion); hourly windows then fall on the
wall-clock hours whatever the session time zone.

Hourly windows take revisions until the stream's ingest time is 72 hours past their
end; that ingest time is the clock that closes them. Each micro-batch writes, under its
own number, the clock, the windows still open and what it emitted, and starts from what
the one before left. So a window is emitted once, a batch run again replaces its own
output, and the state holds open windows only. A reading later than that is compared
with the emitted row of its window and replaces it if newer. The trailing band counts
follow the same clock. At the end of the input, open windows are emitted apart, and
replaced there if the stream goes on. The result doesn't depend on how rows are dealt
over micro-batches, nor on their order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustline.functions.timeutil import ntz, ntz_micros, trunc_hour
from dustline.session import new_run_dir
from dustline.sources.batches import batch_path, read_batches, write_batch
from dustline.streaming.common import latest_per_key, run_available_now, table_stream

HOURLY_KEY = ["data_owner", "station_id", "window_start"]
HOURLY_COLUMNS = ["data_owner", "station_id", "window_start", "datetime", "ingest_datetime", "pm25_value", "pm25_aqi",
                  "pm25_color_id"]
HOURLY_SCHEMA = ("data_owner string, station_id string, window_start timestamp_ntz, datetime timestamp_ntz, "
                 "ingest_datetime timestamp_ntz, pm25_value double, pm25_aqi bigint, pm25_color_id bigint")
BAND_KEY = ["data_owner", "station_id", "window_end"]
DEDUPE_DELAY = "24 hours"
REVISIONS = timedelta(hours=72)
TRAILING_HOURS = 24
# Rows are dealt over so many tasks that each sorts about this many, however large the table is.
ROWS_PER_TASK = 500_000
# Trailing counts are taken in blocks of so many hours of a station.
BLOCK_HOURS = 30 * 24


def event_time(col: str):
    """The instant whose UTC reading is the wall-clock time in ``col`` (for watermarks and windows)."""
    return F.timestamp_micros(ntz_micros(col))


# --- replayed readings ---------------------------------------------------------------------------

def dedupe_reads(reads: DataFrame, delay: str = DEDUPE_DELAY) -> DataFrame:
    """Drop a replayed reading seen before within ``delay`` of its ingest time (nulls equal).

    A replay is an exact copy of the reading, so the whole row is the key: that
    keeps apart distinct readings which share (owner, station, times) only because
    their station id is null. State is kept for ``delay`` of ingest time.
    """
    timed = reads.withColumn("_ingest_ts", event_time("ingest_datetime"))
    return timed.withWatermark("_ingest_ts", delay).dropDuplicatesWithinWatermark(reads.columns).drop("_ingest_ts")


def stream_dedupe_reads(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "dedupe_reads")
    stream = dedupe_reads(table_stream(spark, tables_dir, "station_reads"))
    run_available_now(stream.writeStream.format("parquet").option("path", f"{root}/out")
                      .option("checkpointLocation", f"{root}/_checkpoint").outputMode("append"))
    return spark.read.parquet(f"{root}/out")


# --- newest revision per station and hour ------------------------------------------------------------

def task_count(spark: SparkSession, rows: int) -> int:
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def newest_per_hour(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One reading per station and window: the one ingested last, ties by its other values, nulls smallest.

    ``within`` names columns that follow from the station and window and that the rows are already dealt by.
    """
    order = ["ingest_datetime", "datetime", "pm25_value", "pm25_aqi", "pm25_color_id"]
    return rows.groupBy(*within, *HOURLY_KEY).agg(F.max(F.struct(*order)).alias("_r")).select(*HOURLY_KEY, "_r.*").select(*HOURLY_COLUMNS)


def hourly_rows(reads: DataFrame) -> DataFrame:
    """Readings of known stations with the hour of their reading time."""
    return reads.where("station_id IS NOT NULL").withColumn("window_start", trunc_hour("datetime")).select(*HOURLY_COLUMNS)


def hourly_latest_batch(reads: DataFrame) -> DataFrame:
    """The newest reading per station and hour of reading time, in one batch query."""
    return newest_per_hour(hourly_rows(reads))


def window_ends(hourly: DataFrame, hours: int = TRAILING_HOURS) -> DataFrame:
    """Every hourly row with the end of each trailing window that it falls into."""
    ends = f"sequence(window_start + INTERVAL 1 HOUR, window_start + INTERVAL {hours} HOURS, INTERVAL 1 HOUR)"
    return hourly.select("data_owner", "station_id", "pm25_color_id", F.explode(F.expr(ends)).alias("window_end"))


def band_counts(hourly: DataFrame, hours: int = TRAILING_HOURS, tasks: int | None = None) -> DataFrame:
    """Per station and window end: hours in each band over the trailing ``hours`` hourly rows.

    Each hourly row gives the window that ends with it and, before a gap, those up to the next
    row or until it leaves the window: about one row each. The counts are a sliding frame over
    these; band 0 fills the window. Stations are counted in blocks of ``BLOCK_HOURS`` window ends,
    each with the rows that its first windows reach back to, so a task never has to hold a station's
    whole history. ``tasks`` deals the blocks over that many tasks.
    """
    keys = ["data_owner", "station_id", "_block"]
    own_hour = F.floor(ntz_micros("window_start") / 3_600_000_000) + 1
    blocks = F.sequence(F.floor(own_hour / BLOCK_HOURS), F.floor((own_hour + hours - 1) / BLOCK_HOURS))
    hourly = hourly.select("data_owner", "station_id", "window_start", "pm25_color_id", F.explode(blocks).alias("_block"))
    if tasks:
        hourly = hourly.repartition(tasks, *keys)
    station = Window.partitionBy(*keys)
    last = F.least(F.lead("window_start").over(station.orderBy("window_start")),
                   F.expr(f"window_start + INTERVAL {hours} HOURS"))
    ends = hourly.select(*keys, "window_start", "pm25_color_id", last.alias("_last")).select(
        *keys, "window_start", "pm25_color_id",
        F.explode(F.expr("sequence(window_start + INTERVAL 1 HOUR, _last, INTERVAL 1 HOUR)")).alias("window_end"))
    own = F.col("window_end") == F.expr("window_start + INTERVAL 1 HOUR")
    hour = F.floor(ntz_micros("window_end") / 3_600_000_000)
    timed = ends.select(*BAND_KEY, "_block", F.when(own, F.col("pm25_color_id")).alias("_band"), hour.alias("_hour"))
    frame = station.orderBy("_hour").rangeBetween(1 - hours, 0)
    counts = timed.select(*BAND_KEY, (F.floor(F.col("_hour") / BLOCK_HOURS) == F.col("_block")).alias("_inside"), *[
        F.count_if(F.col("_band") == k).over(frame).alias(f"accum_color_{k}") for k in range(1, 6)]).where("_inside")
    zero = (F.lit(hours) - sum((F.col(f"accum_color_{k}") for k in range(2, 6)), F.col("accum_color_1"))).cast("bigint")
    return counts.select(*BAND_KEY, zero.alias("accum_color_0"), *[f"accum_color_{k}" for k in range(1, 6)])


def _closed(end: str, clock: datetime | None):
    """Whether a window that ends at ``end`` takes no more revisions once the stream's ingest time is ``clock``."""
    return F.lit(False) if clock is None else F.expr(end) <= ntz(clock - REVISIONS)


def _last_batch(spark: SparkSession, root: str, before: int | None = None) -> tuple[int | None, datetime | None]:
    """The latest micro-batch written, before one if given, and the clock it left."""
    clocks = read_batches(spark, f"{root}/clock", before)
    return (None, None) if clocks is None else tuple(clocks.agg(F.max("batch"), F.max_by("clock", "batch")).first())


def _open_windows(spark: SparkSession, root: str, batch_id: int | None) -> DataFrame:
    """Windows that a micro-batch left open; none before the first."""
    empty = spark.createDataFrame([], HOURLY_SCHEMA)
    return empty if batch_id is None else spark.read.schema(HOURLY_SCHEMA).parquet(batch_path(f"{root}/open", batch_id))


def _valid_rows(emitted: DataFrame, keys: list[str]) -> DataFrame:
    """Of rows emitted more than once, the latest; a single micro-batch emits none twice."""
    rows, first, last = emitted.agg(F.count(F.lit(1)), F.min("batch"), F.max("batch")).first()
    if first == last:
        return emitted.drop("batch")
    return latest_per_key(emitted.repartition(task_count(emitted.sparkSession, rows), *keys), keys)


def _emitted_hours(spark: SparkSession, root: str, days: Iterable[date], before: int) -> DataFrame:
    """The valid rows of all windows emitted for some days, in micro-batches before one."""
    hours = read_batches(spark, f"{root}/hourly", before)
    if hours is None:
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return _valid_rows(hours.where(F.col("window_day").isin(*days)).drop("window_day"), HOURLY_KEY).select(*HOURLY_COLUMNS)


def _days_of(rows: DataFrame) -> set[date]:
    """The days that windows start on: a few dates, however many rows there are."""
    return {row[0] for row in rows.select(F.to_date("window_start")).distinct().collect()}


def _spread_band_counts(hourly: DataFrame, hours: int = TRAILING_HOURS) -> DataFrame:
    """Band counts of written hourly rows, dealt over as many tasks as the rows call for."""
    return band_counts(hourly, hours, task_count(hourly.sparkSession, hourly.count()))


def apply_hourly_batch(batch: DataFrame, batch_id: int, root: str, hours: int = TRAILING_HOURS) -> None:
    """Take in one micro-batch of readings; emit the windows and band counts that became final, and corrected ones."""
    spark = batch.sparkSession
    last, before = _last_batch(spark, root, batch_id)
    latest, rows, days = batch.agg(F.max("ingest_datetime"), F.count(F.lit(1)), F.count_distinct(F.to_date("datetime"))).first()
    if latest is None:
        return
    clock = max(latest, before or latest)
    end = "window_start + INTERVAL 1 HOUR"
    # Dealt by day and a share of its station hours: even tasks, each of which writes files for a few days only.
    tasks = task_count(spark, rows)
    shares = -(-4 * tasks // max(days, 1))
    dealt = hourly_rows(batch).unionByName(_open_windows(spark, root, last)).withColumns(
        {"_day": F.to_date("window_start"), "_share": F.pmod(F.hash("station_id", "window_start"), F.lit(shares))}).repartition(tasks, "_day", "_share")
    new = newest_per_hour(dealt, ["_day", "_share"]).checkpoint()
    standing = new.where(~_closed(end, before))
    write_batch(standing.where(~_closed(end, clock)), f"{root}/open", batch_id)
    final = standing.where(_closed(end, clock))
    if before:
        late = new.where(_closed(end, before))
        emitted = _emitted_hours(spark, root, _days_of(late), batch_id).join(late.select(*HOURLY_KEY), HOURLY_KEY, "left_semi")
        final = final.unionByName(newest_per_hour(late.unionByName(emitted)).exceptAll(emitted))
    write_batch(final.withColumn("window_day", F.to_date("window_start")), f"{root}/hourly", batch_id, ["window_day"])

    final = spark.read.schema(f"{HOURLY_SCHEMA}, window_day date").parquet(batch_path(f"{root}/hourly", batch_id))
    if before:
        days = {day + timedelta(days=n) for day in _days_of(final) for n in (-1, 0, 1)}
        first = (before - REVISIONS - timedelta(hours=hours)).date()
        days |= {first + timedelta(days=n) for n in range((clock - REVISIONS).date().toordinal() - first.toordinal() + 1)}
        counts = _spread_band_counts(_emitted_hours(spark, root, days, batch_id + 1), hours).where(_closed("window_end", clock))
        # Windows emitted before change only where an hour emitted before was corrected or came late.
        changed = window_ends(final.where(_closed(end, before)), hours).select(*BAND_KEY).distinct().withColumn("_changed", F.lit(True))
        due = counts.join(changed, BAND_KEY, "left").where(~_closed("window_end", before) | F.col("_changed")).drop("_changed")
    else:
        due = _spread_band_counts(final, hours).where(_closed("window_end", clock))
    write_batch(due, f"{root}/bands", batch_id)
    write_batch(spark.createDataFrame([(clock,)], "clock timestamp_ntz").coalesce(1), f"{root}/clock", batch_id)


def run_hourly(reads: DataFrame, root: str) -> None:
    """Run the stream until its input ends, then emit what is still open to folders of its own."""
    spark = reads.sparkSession
    writer = reads.writeStream.foreachBatch(lambda batch, batch_id: apply_hourly_batch(batch, batch_id, root))
    run_available_now(writer.option("checkpointLocation", f"{root}/_checkpoint"))
    last, clock = _last_batch(spark, root)
    standing = _open_windows(spark, root, last)
    standing.write.mode("overwrite").parquet(f"{root}/hourly_at_end")
    since = [] if clock is None else [
        (clock - REVISIONS).date() - timedelta(days=n) for n in range(-1, 2 + TRAILING_HOURS // 24)]
    recent = _emitted_hours(spark, root, since, (last or 0) + 1).unionByName(standing)
    _spread_band_counts(recent).where(~_closed("window_end", clock)).write.mode("overwrite").parquet(f"{root}/bands_at_end")


def _final_rows(spark: SparkSession, root: str, name: str, keys: list[str], columns: list[str]) -> DataFrame:
    at_end = spark.read.parquet(f"{root}/{name}_at_end").select(*columns)
    emitted = read_batches(spark, f"{root}/{name}")
    return at_end if emitted is None else _valid_rows(emitted.select(*columns, "batch"), keys).select(
        *columns).unionByName(at_end)


def stream_hourly_latest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The newest reading per station and hour, from the fact table read as a stream."""
    root = root or new_run_dir(spark, "hourly_latest")
    run_hourly(table_stream(spark, tables_dir, "station_reads"), root)
    return _final_rows(spark, root, "hourly", HOURLY_KEY, HOURLY_COLUMNS)


def stream_band_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Hours in each pollution band over the trailing 24 hours, per station and hour, from the fact table as a stream."""
    root = root or new_run_dir(spark, "band_counts")
    run_hourly(table_stream(spark, tables_dir, "station_reads"), root)
    return _final_rows(spark, root, "bands", BAND_KEY, [*BAND_KEY, *[f"accum_color_{k}" for k in range(6)]])


# --- DuckDB statements over views named as the tables -----------------------------------------------

STREAM_DEDUPE_READS_SQL = "SELECT DISTINCT * FROM station_reads"

STREAM_HOURLY_LATEST_SQL = """
SELECT data_owner, station_id, window_start, r.datetime AS datetime, r.ingest_datetime AS ingest_datetime,
       r.pm25_value AS pm25_value, r.pm25_aqi AS pm25_aqi, r.pm25_color_id AS pm25_color_id
FROM (SELECT data_owner, station_id, date_trunc('hour', datetime) AS window_start,
             arg_max(struct_pack(datetime := datetime, ingest_datetime := ingest_datetime, pm25_value := pm25_value,
                                 pm25_aqi := pm25_aqi, pm25_color_id := pm25_color_id),
                     struct_pack(i := ingest_datetime, d := datetime, kv := pm25_value IS NOT NULL, v := pm25_value,
                                 ka := pm25_aqi IS NOT NULL, a := pm25_aqi, c := pm25_color_id)) AS r
      FROM station_reads WHERE station_id IS NOT NULL GROUP BY 1, 2, 3)
"""

STREAM_BAND_COUNTS_SQL = "WITH h AS (" + STREAM_HOURLY_LATEST_SQL + """),
e AS (SELECT data_owner, station_id, pm25_color_id,
             unnest(generate_series(window_start + INTERVAL 1 HOUR, window_start + INTERVAL 24 HOUR, INTERVAL 1 HOUR)) AS window_end
      FROM h),
c AS (SELECT data_owner, station_id, window_end,
             count(*) FILTER (WHERE pm25_color_id = 1) AS a1, count(*) FILTER (WHERE pm25_color_id = 2) AS a2,
             count(*) FILTER (WHERE pm25_color_id = 3) AS a3, count(*) FILTER (WHERE pm25_color_id = 4) AS a4,
             count(*) FILTER (WHERE pm25_color_id = 5) AS a5
      FROM e GROUP BY 1, 2, 3)
SELECT data_owner, station_id, window_end, 24 - a1 - a2 - a3 - a4 - a5 AS accum_color_0, a1 AS accum_color_1,
       a2 AS accum_color_2, a3 AS accum_color_3, a4 AS accum_color_4, a5 AS accum_color_5
FROM c
"""
