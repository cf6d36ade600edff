"""Writers: raw payload landing, partitioned tables with per-batch overwrite, staging and CSV export."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from dustline.session import ship_package

LANDED_SCHEMA = StructType([
    StructField("snapshot_id", LongType()),
    StructField("data_owner", StringType()),
    StructField("ingest_date", DateType()),
    StructField("ingest_hhmm", StringType()),
    StructField("payload_bytes", LongType()),
    StructField("payload_md5", StringType()),
])


def _write_payloads(root: str) -> callable:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root) if "://" in root else (pafs.LocalFileSystem(), root)
        made: set[str] = set()
        for pdf in batches:
            sizes, digests = [], []
            for sid, folder, payload in zip(pdf["snapshot_id"], pdf["folder"], pdf["payload"]):
                data = payload.encode("utf-8")
                if folder not in made:
                    filesystem.create_dir(f"{base}/{folder}", recursive=True)
                    made.add(folder)
                with filesystem.open_output_stream(f"{base}/{folder}/{int(sid)}.json") as fh:
                    fh.write(data)
                sizes.append(len(data))
                digests.append(hashlib.md5(data).hexdigest())
            yield pdf.drop(columns=["folder", "payload"]).assign(payload_bytes=sizes, payload_md5=digests)

    return write


def land_payloads(snapshots: DataFrame, root: str) -> DataFrame:
    """Write each payload byte-for-byte as ``root/<owner>/<yyyy-MM-dd>/<HHmm>/<snapshot_id>.json``.

    Files are written by the tasks that hold the rows (``mapInPandas``), one file
    per snapshot with a name fixed by its id, so running again over the same input
    rewrites the same files instead of adding more. Returns one row per snapshot
    describing what was landed.
    """
    ship_package(snapshots.sparkSession)
    day, time = F.date_format("ingest_datetime", "yyyy-MM-dd"), F.date_format("ingest_datetime", "HHmm")
    return snapshots.select(
        "snapshot_id", "data_owner", F.to_date("ingest_datetime").alias("ingest_date"), time.alias("ingest_hhmm"),
        F.concat_ws("/", F.lower("data_owner"), day, time).alias("folder"), "payload",
    ).mapInPandas(_write_payloads(root), LANDED_SCHEMA)


def write_partitions(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write a batch into a Hive-partitioned Parquet folder, replacing only the partitions it holds.

    Dynamic partition overwrite makes a rerun of the same batch replace its own
    partitions instead of adding duplicate files.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def stage_batch(df: DataFrame, path: str) -> DataFrame:
    """Replace the staging table with this batch; an empty batch is refused."""
    if df.isEmpty():
        raise ValueError("refusing to stage an empty batch")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> int:
    """One UTF-8 CSV file with a header, rows in ``order_by`` order; returns the data rows read back.

    Meant for bounded tables such as the 24-hour marts: the rows are brought into
    one partition and sorted there, so exactly one part file is written. Fields with
    commas, quotes or line breaks are quoted; nulls are empty fields; times are
    written as yyyy-MM-dd HH:mm:ss. An earlier export at ``path`` is replaced.
    """
    (
        df.repartition(1).sortWithinPartitions(*order_by).write.mode("overwrite")
        .option("header", True).option("escape", '"').option("encoding", "UTF-8").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    back = df.sparkSession.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return back.count()
