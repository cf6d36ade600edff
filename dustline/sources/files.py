"""File and database sources, and table writers with a layout (partitioned, clustered, replaced, appended)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def scan_csv(spark: SparkSession, path: str, sep: str = ",", names: Sequence[str] | None = None,
             columns: Sequence[str] | None = None, n: int | None = None, header: bool = True) -> DataFrame:
    """CSV or TSV with inferred types; own header names, a column subset and a row cap are optional.

    Quoted fields may span lines. Inference reads the data once more; give a schema
    (:func:`scan_csv_typed`) for large inputs.
    """
    df = (spark.read.option("header", header).option("sep", sep).option("inferSchema", True)
          .option("multiLine", True).option("escape", '"').csv(path))
    if names:
        df = df.toDF(*names)
    if columns:
        df = df.select(*columns)
    return df.limit(n) if n is not None else df


def scan_csv_typed(spark: SparkSession, path: str, schema: StructType, date_format: str = "yyyy-MM-dd",
                   thousands: Sequence[str] = (), sep: str = ",") -> DataFrame:
    """CSV with a declared schema and date format.

    Columns listed in ``thousands`` hold grouped numbers ('1,013.2'): they are read
    as text, stripped of separators and cast to their declared type.
    """
    as_text = StructType([
        StructField(f.name, StringType() if f.name in thousands else f.dataType, True) for f in schema.fields
    ])
    df = (spark.read.schema(as_text).option("header", True).option("sep", sep).option("dateFormat", date_format)
          .option("multiLine", True).option("escape", '"').csv(path))
    return df.withColumns({c: F.regexp_replace(F.col(c), ",", "").try_cast(schema[c].dataType) for c in thousands})


def transcode_dataset(spark: SparkSession, src: str, dst: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read a CSV dataset in another encoding and write it as UTF-8; returns the written data."""
    df = spark.read.option("header", True).option("encoding", encoding).option("multiLine", True).option("escape", '"').csv(src)
    df.write.mode("overwrite").option("header", True).option("escape", '"').option("encoding", "UTF-8").csv(dst)
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(dst)


def scan_json_snapshots(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Each file is one JSON document; the file name and modification time travel with each row."""
    df = spark.read.schema(schema).option("multiLine", True).json(path)
    return df.select("*", F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("file_modified"))


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """A database table or query result, read in parallel ranges of a numeric column when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def file_manifest(spark: SparkSession, path: str, extensions: Sequence[str] = ()) -> DataFrame:
    """Objects under a prefix (recursively), filtered by extension; folders are not listed; contents not read."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    df = reader.load(path).select("path", "length", "modificationTime")
    if extensions:
        cond = None
        for ext in extensions:
            e = F.lower(F.col("path")).endswith(ext.lower())
            cond = e if cond is None else cond | e
        df = df.where(cond)
    return df


def scan_ingest_batch(spark: SparkSession, path: str, ingest_datetime: str, day_column: str = "ingest_date") -> DataFrame:
    """One ingest time out of a day-partitioned dataset: the day predicate prunes partitions, the time filters rows."""
    df = spark.read.parquet(path)
    day = F.to_date(F.lit(ingest_datetime).cast("timestamp_ntz"))
    return df.where((F.col(day_column) == day) & (F.col("ingest_datetime") == F.lit(ingest_datetime).cast("timestamp_ntz")))


def write_clustered(df: DataFrame, path: str, day_of: str, cluster_by: Sequence[str], day_column: str = "ingest_date",
                    partitions: int | None = None) -> DataFrame:
    """Partition by the day of a time column and cluster rows by key inside each file (min/max skipping).

    Range partitioning on (day, keys) gives each task a contiguous key range, and
    sorting within partitions makes each file's key statistics narrow.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    out = df.withColumn(day_column, F.to_date(day_of)).repartitionByRange(n, day_column, *cluster_by)
    out.sortWithinPartitions(day_column, *cluster_by).write.mode("append").partitionBy(day_column).parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Drop and rebuild a table from a query (the query must not read the same path)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Create or extend a table; rows with new fields widen the schema on read."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.option("mergeSchema", True).parquet(path)
