"""A training corpus from raw documents: quality, near-duplicates, benchmark leaks, secrets, tokens.

``STAGES`` lists the steps in order as (name, function). Each function takes the
session, the documents that the step before kept, and the folder of the input
tables. Its result is written as Parquet and read again, so a lost executor costs
at most one step, and no plan spans two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dustline.llm import bpe, decontaminate, near_dup, quality, secret_scan
from dustline.llm.jobs import tokenizer_path
from dustline.session import new_run_dir
from dustline.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dup.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark text to a twentieth or more."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens in their texts replaced by a mark."""
    return secret_scan.redact_secrets(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, with digests of the ids and of the text decoded from them."""
    return bpe.tokens_with_digests(docs, tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("byte-level BPE", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's rows."""
    root = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
