"""Sharding by extendible hashing: a shard is a hash prefix, and only oversized shards take another bit.

The directory maps hash prefixes to shards. One bucket holds everything at first;
as long as a bucket is over its byte limit, that bucket alone is split on its next
bit. Rows never move between other shards, so a later, larger run splits shards
but does not reshuffle them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustline.session import new_run_dir

SHARD_BYTES = 128 * 1024 * 1024
#: Bits by which directory cells are finer than shards at the limit would need.
SPARE_BITS = 6
HASH_BITS = 63


def _row_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")


def _cell(bits: int) -> Column:
    return F.expr(f"shiftright(shiftrightunsigned(xxhash64(doc_id, text), 1), {HASH_BITS - bits})")


def shard_directory(docs: DataFrame, limit: int = SHARD_BYTES) -> list[tuple[int, DataFrame]]:
    """The directory as tables (cell, depth, prefix), each for cells of the number of bits beside it.

    A cell is a hash prefix; its shard is the shortest of the cell's own prefixes
    whose rows fit the limit. Sizes are summed once per cell and then along the
    shorter prefixes, so the splits read a table of cells, not the rows. Only where
    a single cell is over the limit are its rows read again, at more bits; rows with
    equal hashes can't be parted and end in a bucket of all 63 bits.
    """
    total = docs.agg(F.sum(_row_bytes())).first()[0] or 0
    bits = min(HASH_BITS, (total // limit).bit_length() + SPARE_BITS)
    shortest, levels, rest = 0, [], docs
    while True:
        cells = rest.groupBy(_cell(bits).alias("cell")).agg(F.sum(_row_bytes()).alias("n_bytes")).checkpoint()
        along = cells.withColumn("depth", F.explode(F.sequence(F.lit(shortest), F.lit(bits)))).withColumn(
            "prefix", F.expr(f"shiftright(cell, {bits} - depth)"))
        full = F.sum("n_bytes") > limit
        buckets = along.groupBy("depth", "prefix").agg(full.alias("full")).where(
            ~F.col("full") | (F.col("depth") == HASH_BITS))
        directory = along.join(buckets, ["depth", "prefix"]).groupBy("cell").agg(
            F.min(F.struct("depth", "prefix")).alias("shard")).select("cell", "shard.*")
        # As a written table its size is known, so that a small one is broadcast and no text moves for the lookup.
        path = new_run_dir(docs.sparkSession, "shard-directory")
        directory.write.parquet(path)
        directory = docs.sparkSession.read.parquet(path)
        levels.append((bits, directory))
        over = cells.join(directory, "cell", "left_anti").select("cell")
        if bits == HASH_BITS or over.isEmpty():
            return levels
        rest = rest.withColumn("cell", _cell(bits)).join(over, "cell", "left_semi").drop("cell")
        shortest, bits = bits + 1, min(HASH_BITS, 2 * bits)


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Documents with the column ``shard``: the bits of their shard's hash prefix, "all" if nothing was split.

    Rows are dealt by a hash of ``doc_id`` and ``text``, so rows that share an id or
    a text part too; a null text has 0 bytes. Only rows equal in both stay together:
    a bucket that holds nothing but copies of one row, or one long document, may
    exceed the limit. All rows and other columns stay; a column named ``shard`` is
    replaced.
    """
    return _looked_up(docs.drop("shard"), shard_directory(docs.drop("shard"), limit))


def _looked_up(out: DataFrame, levels: list[tuple[int, DataFrame]]) -> DataFrame:
    """Documents with their shard's name, from the directory's levels."""
    names = out.columns
    shard = F.lit(None).cast("string")
    for number, (bits, directory) in enumerate(levels):
        at, depth, prefix = (f"_{name}_{number}" for name in ("cell", "depth", "prefix"))
        out = out.withColumn(at, _cell(bits)).join(directory.toDF(at, depth, prefix), at, "left")
        shard = F.coalesce(shard, F.when(F.col(depth) == 0, "all").otherwise(
            F.lpad(F.bin(F.col(prefix)), F.col(depth), F.lit("0"))))
    return out.select(*[F.col(f"`{name}`") for name in names], shard.alias("shard"))


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Write documents as Parquet under ``path``, one folder and file for each shard; returns the written table.

    There are as many write tasks as shards, so a task holds a few at most, whatever the size of the table.
    """
    levels = shard_directory(docs.drop("shard"), limit)
    shards = sum(directory.select("depth", "prefix").distinct().count() for _, directory in levels)
    _looked_up(docs.drop("shard"), levels).repartition(max(1, shards), "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.option("basePath", path).schema(
        docs.drop("shard").schema.add("shard", "string")).parquet(path)


def shard_report(docs: DataFrame) -> DataFrame:
    """Write all documents as shards and read them back: (doc_id, shard, n_bytes, shard_docs, shard_bytes)."""
    written = write_shards(docs, new_run_dir(docs.sparkSession, "shards")).select(
        "doc_id", "shard", _row_bytes().alias("n_bytes"))
    shards = written.groupBy("shard").agg(F.count("*").alias("shard_docs"), F.sum("n_bytes").alias("shard_bytes"))
    return written.join(shards, "shard").select("doc_id", "shard", "n_bytes", "shard_docs", "shard_bytes")
