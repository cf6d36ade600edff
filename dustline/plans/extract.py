"""Records and tables extracted from stored web pages, and OCR results flattened to rows.

Pages are parsed where they are stored: ``mapInPandas`` hands each task an Arrow
batch of (page_id, html) and the lenient parser in
:mod:`dustline.operators.html` emits rows; only the page id and the html column
are read from Parquet. OCR results need no Python: the JSON is parsed to a
VARIANT and exploded natively.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from dustline.operators import html as H
from dustline.session import ship_package
from dustline.sources.tables import read_table

CARD_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("position", IntegerType()), StructField("title", StringType()),
    StructField("href", StringType()), StructField("price", IntegerType()),
])
CELL_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("table_index", IntegerType()), StructField("row_index", IntegerType()),
    StructField("col_index", IntegerType()), StructField("is_header", BooleanType()), StructField("text", StringType()),
])
GROUP_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("group_label", StringType()), StructField("pos", IntegerType()),
    StructField("team", StringType()), StructField("pts", IntegerType()),
])


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_pages").select("page_id", "html")


# Pages parsed before their rows are handed back; bounds the output held in memory per task.
PAGES_PER_CHUNK = 200


def _per_page(extract, columns):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), PAGES_PER_CHUNK):
                chunk = pdf.iloc[start:start + PAGES_PER_CHUNK]
                rows = [(int(pid), *rec) for pid, html in zip(chunk["page_id"], chunk["html"]) for rec in extract(html)]
                yield pd.DataFrame(rows, columns=columns)

    return run


def course_cards(pages: DataFrame) -> DataFrame:
    ship_package(pages.sparkSession)
    return pages.mapInPandas(_per_page(H.course_cards, CARD_SCHEMA.fieldNames()), CARD_SCHEMA)


def extract_course_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_cards(_pages(spark, tables_dir))


def html_tables(pages: DataFrame) -> DataFrame:
    ship_package(pages.sparkSession)
    return pages.mapInPandas(_per_page(H.all_table_cells, CELL_SCHEMA.fieldNames()), CELL_SCHEMA)


def extract_html_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return html_tables(_pages(spark, tables_dir))


def group_tables(pages: DataFrame) -> DataFrame:
    ship_package(pages.sparkSession)
    return pages.mapInPandas(_per_page(H.group_tables, GROUP_SCHEMA.fieldNames()), GROUP_SCHEMA)


def collect_group_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_tables(_pages(spark, tables_dir))


def page_records(pages: DataFrame, tag: str, class_name: str | None, fields: dict[str, tuple[str, str | None]]) -> DataFrame:
    """One row per container element on every page: (page_id, position, a text column for each field).

    A container is an element ``tag``, with a class if given. ``fields`` names columns
    and says where each is found in the container: the first element of a tag, and its
    attribute, or None for its text. What isn't there is null.
    """
    ship_package(pages.sparkSession)
    schema = StructType([StructField("page_id", LongType()), StructField("position", IntegerType()),
                         *[StructField(name, StringType()) for name in fields]])

    def extract(html: str) -> list[tuple]:
        return [(i, *values) for i, values in enumerate(H.records(html, tag, class_name, fields))]

    return pages.select("page_id", "html").mapInPandas(_per_page(extract, schema.fieldNames()), schema)


#: The text that tells a match table from others on a standings page.
VENUE = "Venue:"
#: A year as the last part of an address's path, and a score of two whole numbers.
YEAR = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*+)?+[^?#]*/([0-9]{4})(?:[?#].*)?$"
SCORE = r"^([0-9]+) ?[-\u2013] ?([0-9]+)$"


def match_results(pages: DataFrame) -> DataFrame:
    """One row per match table, told by its venue: teams, score with both goals, venue, and the year in the address."""
    ship_package(pages.sparkSession)

    def extract(html: str) -> list[tuple]:
        return [(i, *(cells + [None] * 3)[:3], told) for i, (cells, told) in enumerate(H.tables_holding(html, VENUE))]

    columns = ["page_id", "match_no", "home", "score", "away", "told"]
    found = pages.select("page_id", "html").mapInPandas(
        _per_page(extract, columns), "page_id bigint, match_no int, home string, score string, away string, told string")

    def whole(text, pattern: str, group: int):
        return F.regexp_extract(text, pattern, group).try_cast("int")

    return found.join(pages.select("page_id", "url"), "page_id").select(
        "page_id", "match_no", whole("url", YEAR, 1).alias("year"), "home", "score", "away",
        whole("score", SCORE, 1).alias("home_goals"), whole("score", SCORE, 2).alias("away_goals"),
        F.trim(F.expr(f"substring(told, locate('{VENUE}', told) + {len(VENUE)})")).alias("venue"))


def extract_match_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match results from stored standings pages."""
    return match_results(read_table(spark, tables_dir, "web_pages"))


def flatten_ocr(results: DataFrame) -> DataFrame:
    """One row per recognised text line (array results) or table (object results); empty arrays give none."""
    v = F.parse_json(F.col("res"))
    kind = F.schema_of_variant(v)
    lines = F.try_variant_get(v, "$", "array<struct<text:string,confidence:double>>")
    base = ["result_id", "doc_name", "page_no", "region_no", "region_type", "bbox"]
    text_rows = results.where(kind.startswith("ARRAY")).select(*base, F.posexplode(lines).alias("line_no", "l")).select(
        *base, F.col("line_no").cast("int").alias("line_no"), F.col("l.text").alias("text"),
        F.col("l.confidence").alias("confidence"), F.lit(None).cast("string").alias("html"),
    )
    table_rows = results.where(kind.startswith("OBJECT")).select(
        *base, F.lit(0).alias("line_no"), F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("double").alias("confidence"), F.try_variant_get(v, "$.html", "string").alias("html"),
    )
    return text_rows.unionByName(table_rows)


def flatten_ocr_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per recognised text line (array results) or table (object results); empty arrays give none.

    Tables are read from ``tables_dir``.
    """
    return flatten_ocr(read_table(spark, tables_dir, "ocr_results"))


FLATTEN_OCR_RESULTS_SQL = """
WITH a AS (
  SELECT result_id, doc_name, page_no, region_no, region_type, bbox, CAST(res AS JSON[]) AS items
  FROM ocr_results WHERE json_type(res) = 'ARRAY'),
t AS (
  SELECT result_id, doc_name, page_no, region_no, region_type, bbox,
         CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS line_no, unnest(items) AS item FROM a)
SELECT result_id, doc_name, page_no, region_no, region_type, bbox, line_no, item->>'text' AS text,
       TRY_CAST(item->>'confidence' AS DOUBLE) AS confidence, CAST(NULL AS VARCHAR) AS html FROM t
UNION ALL
SELECT result_id, doc_name, page_no, region_no, region_type, bbox, 0, NULL, NULL, res->>'html'
FROM ocr_results WHERE json_type(res) = 'OBJECT'
"""
