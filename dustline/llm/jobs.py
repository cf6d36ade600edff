"""The jobs as functions of (spark, tables_dir), each over its whole table.

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR
names, unless a path is given.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustline.llm import (bpe, decontaminate, html_text, near_dup, personal_data, quality, secret_scan, sharding,
                          token_files, topk_search, warc)
from dustline.sources.tables import read_table


#: Stands for the fetch time of stored pages, which have none.
CAPTURED_AT = datetime(2026, 12, 1, tzinfo=timezone.utc)
#: One in so many vectors is a query of the search job.
QUERY_EVERY = 50


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page, without menus, adverts, notices and other boilerplate."""
    return html_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for each vector whose id is divisible by 50."""
    vectors = topk_search.integer_vectors(read_table(spark, tables_dir, "embeddings"))
    return topk_search.top_k(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)


def extendible_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents in shards of at most 128 MiB of text; each document's shard, with its size."""
    return sharding.shard_report(read_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files with a capture index and read them back through it."""
    return warc.archive_report(read_table(spark, tables_dir, "pages"), CAPTURED_AT)


def seekable_token_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents' token ids to seekable files; each document's place there and a checksum of its ids."""
    return token_files.token_file_report(
        read_table(spark, tables_dir, "documents"), tokenizer_file or tokenizer_path("byte_bpe_50k.json"))


def bpe_round_trip(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode all documents by byte-level BPE ranks and decode the ids; token counts and digests of both."""
    return bpe.tokens_with_digests(
        read_table(spark, tables_dir, "documents"), rank_file or tokenizer_path("byte_bpe_50k.tiktoken")
    ).drop("token_ids")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which."""
    return decontaminate.contamination_report(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind and all spans."""
    return secret_scan.secret_report(read_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near-duplicates, and which one of the group is kept."""
    return near_dup.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of good quality, from its text and its site, and whether it is kept."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts of plain identifiers by kind, and all spans with the disguised ones."""
    return personal_data.personal_data_report(read_table(spark, tables_dir, "documents"))
