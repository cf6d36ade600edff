"""A student document collection stored as JSON text (``student_docs``).

Queries, updates and deletes run as table-to-table jobs. Each body is parsed once
to a VARIANT, which keeps the difference between a missing field (SQL null from
``variant_get``) and a field present with JSON null (``is_variant_null``), and
keeps each value's JSON type. Updates rewrite the top-level object as a
``map<string, variant>``: keys are removed with ``map_filter`` and set with
``map_concat``, then the map is written back with ``to_json``. No query language
is parsed; predicates are Spark Columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dustline.operators.ordering import top_k
from dustline.session import new_run_dir
from dustline.sources.tables import read_table

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "student_docs")


PARSED = "_doc"


def parsed(docs: DataFrame) -> DataFrame:
    """The collection with each body parsed once into a VARIANT column that every predicate reuses."""
    return docs if PARSED in docs.columns else docs.withColumn(PARSED, F.parse_json(F.col("body")))


def doc() -> Column:
    """The parsed body (see :func:`parsed`)."""
    return F.col(PARSED)


def field(path: str) -> Column:
    """The value at a JSON path as a VARIANT: SQL null when missing, a variant null when JSON null."""
    return F.variant_get(doc(), path, "variant")


def present(path: str) -> Column:
    """The field exists, even with value null."""
    return field(path).isNotNull()


def is_json_null(path: str) -> Column:
    return F.coalesce(F.is_variant_null(field(path)), F.lit(False))


def is_number(path: str) -> Column:
    t = F.schema_of_variant(field(path))
    return F.coalesce(t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def number(path: str) -> Column:
    """The field as a double when it is a JSON number, else null."""
    return F.when(is_number(path), F.try_variant_get(doc(), path, "double"))


def text(path: str) -> Column:
    return F.when(F.schema_of_variant(field(path)) == "STRING", F.try_variant_get(doc(), path, "string"))


# --- find --------------------------------------------------------------------------------------

def find_students(docs: DataFrame, lo: float = 20, hi: float = 30, course: str = "math", prefix: str = "ka",
                  limit: int = 100) -> DataFrame:
    """Range on age, membership in courses, case-blind name prefix; project, sort, limit."""
    age = number("$.age")
    courses = F.try_variant_get(doc(), "$.courses", "array<string>")
    name = text("$.name")
    match = (age.between(lo, hi)) & F.coalesce(F.array_contains(courses, course), F.lit(False)) & F.coalesce(
        F.lower(name).startswith(prefix.lower()), F.lit(False)
    )
    found = parsed(docs).where(match).select(
        "doc_id", name.alias("name"), age.cast("bigint").alias("age"), number("$.gpa").alias("gpa")
    )
    ranked = top_k(found, limit, [F.col("gpa").desc_nulls_last(), F.col("doc_id").asc()])
    return ranked.select("position", "doc_id", "name", "age", "gpa")


def doc_find_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range on age, membership in courses, case-blind name prefix; project, sort, limit.

    Tables are read from ``tables_dir``.
    """
    return find_students(_docs(spark, tables_dir))


def any_grade_match(docs: DataFrame, course: str = "math", min_score: float = 90) -> DataFrame:
    """Documents where one element of ``grades`` matches course and minimum score together."""
    grades = F.try_variant_get(doc(), "$.grades", "array<struct<course:string,score:double>>")
    hits = F.size(F.filter(grades, lambda g: (g["course"] == course) & (g["score"] >= min_score)))
    counted = parsed(docs).select("doc_id", F.when(grades.isNotNull(), hits).cast("int").alias("matching_grades"))
    return counted.where(F.col("matching_grades") > 0)


def doc_any_grade_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents where one element of ``grades`` matches course and minimum score together.

    Tables are read from ``tables_dir``.
    """
    return any_grade_match(_docs(spark, tables_dir))


def not_match_age(docs: DataFrame, threshold: float = 30) -> DataFrame:
    """NOT (age >= threshold), which also holds where age is null, missing or not a number."""
    age = number("$.age")
    state = (
        F.when(~present("$.age"), F.lit("missing"))
        .when(is_json_null("$.age"), F.lit("null"))
        .when(age.isNull(), F.lit("other"))
        .when(age < threshold, F.lit("lower"))
    )
    return parsed(docs).select("doc_id", state.alias("age_state")).where(F.col("age_state").isNotNull())


def doc_not_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NOT (age >= threshold), which also holds where age is null, missing or not a number.

    Tables are read from ``tables_dir``.
    """
    return not_match_age(_docs(spark, tables_dir))


def doc_field_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    address_is_object = F.schema_of_variant(field("$.address")).startswith("OBJECT")
    return parsed(_docs(spark, tables_dir)).select(
        "doc_id", present("$.graduatedAt").alias("has_graduated_at"),
        F.coalesce(address_is_object & present("$.address.zip"), F.lit(False)).alias("has_zip"),
    )


# --- updates and deletes -------------------------------------------------------------------------

def _object_map() -> Column:
    return F.from_json(F.col("body"), "map<string,variant>")


def set_fields(docs: DataFrame, condition: Column, assignments: dict[str, str]) -> DataFrame:
    """Set top-level fields (values given as JSON text) on matching documents, adding absent keys."""
    keys = list(assignments)
    kept = F.map_filter(_object_map(), lambda k, _v: ~k.isin(*keys))
    added = F.create_map(*[x for k, j in assignments.items() for x in (F.lit(k), F.parse_json(F.lit(j)))])
    new_body = F.to_json(F.map_concat(kept, added))
    return parsed(docs).select(
        "doc_id", F.when(F.coalesce(condition, F.lit(False)), new_body).otherwise(F.col("body")).alias("body")
    )


def update_alumni(docs: DataFrame) -> DataFrame:
    """Documents with a non-null graduatedAt get fullTime false and status 'alumni'."""
    graduated = present("$.graduatedAt") & ~is_json_null("$.graduatedAt")
    return set_fields(docs, graduated, {"fullTime": "false", "status": '"alumni"'})


def doc_update_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The updated collection, written to a new folder and read back."""
    path = new_run_dir(spark, "student_docs")
    update_alumni(_docs(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unset_field(docs: DataFrame, condition: Column, key: str, first_only: bool = False) -> DataFrame:
    """Remove a top-level key from all matching documents, or from the matching one with the smallest id."""
    docs = parsed(docs)
    match = F.coalesce(condition, F.lit(False))
    if first_only:
        first_id = docs.where(match).agg(F.min("doc_id")).scalar()
        match = match & (F.col("doc_id") == first_id)
    new_body = F.to_json(F.map_filter(_object_map(), lambda k, _v: k != key))
    return docs.select("doc_id", F.when(match, new_body).otherwise(F.col("body")).alias("body"))


def doc_unset_field(spark: SparkSession, tables_dir: str, first_only: bool = False) -> DataFrame:
    """Remove a top-level key from all matching documents, or from the matching one with the smallest id.

    Tables are read from ``tables_dir``.
    """
    gpa_null = present("$.gpa") & is_json_null("$.gpa")
    return unset_field(_docs(spark, tables_dir), gpa_null, "gpa", first_only)


def delete_rows(docs: DataFrame, condition: Column | None) -> DataFrame:
    """Documents not matching ``condition``; no condition matches (and deletes) everything."""
    if condition is None:
        return docs.where(F.lit(False))
    return parsed(docs).where(~F.coalesce(condition, F.lit(False))).drop(PARSED)


def courses_missing_or_empty() -> Column:
    courses = F.try_variant_get(doc(), "$.courses", "array<variant>")
    return ~present("$.courses") | is_json_null("$.courses") | F.coalesce(F.size(courses) == 0, F.lit(False))


def doc_delete_rows(spark: SparkSession, tables_dir: str, delete_all: bool = False) -> DataFrame:
    """Documents not matching ``condition``; no condition matches (and deletes) everything.

    Tables are read from ``tables_dir``.
    """
    return delete_rows(_docs(spark, tables_dir), None if delete_all else courses_missing_or_empty())


# --- lists of changes ------------------------------------------------------------------------------

@dataclass(frozen=True)
class Change:
    """One change to a collection: set or remove top-level fields of matching documents, or delete them.

    ``values`` maps fields to JSON text, or to None to remove them; no values delete the
    document. ``first_only`` takes the match with the smallest id alone.
    """

    name: str
    condition: Callable[[], Column]
    values: Mapping[str, str | None] | None = None
    first_only: bool = False


def apply_changes(docs: DataFrame, changes: Sequence[Change]) -> tuple[DataFrame, list[tuple[str, int, int]]]:
    """The collection after all changes in order, each seeing the ones before; and (name, matched, changed) of each.

    Once a first match is known by its id, every change is a matter of one row. So the
    collection is only read for each change, to count matches, and never written between.
    """
    counts = []
    docs = docs.select("doc_id", "body")
    for change in changes:
        now = parsed(docs).withColumn("_match", F.coalesce(change.condition(), F.lit(False)))
        matched, first = now.where("_match").agg(F.count("*"), F.min("doc_id")).first()
        counts.append((change.name, matched, min(matched, 1) if change.first_only else matched))
        hit = F.col("_match") & (F.col("doc_id") == F.lit(first) if change.first_only else F.lit(True))
        if not matched:
            continue
        if change.values is None:
            docs = now.where(~hit).select("doc_id", "body")
            continue
        kept = F.map_filter(_object_map(), lambda k, _v: ~k.isin(*change.values))
        added = [x for k, v in change.values.items() if v is not None for x in (F.lit(k), F.parse_json(F.lit(v)))]
        body = F.to_json(F.map_concat(kept, F.create_map(*added)) if added else kept)
        docs = now.select("doc_id", F.when(hit, body).otherwise(F.col("body")).alias("body"))
    return docs, counts


#: Tidies study data: the first open question on full-time study is answered no, the others yes; empty grades go.
STUDY_CHANGES = [
    Change("first without fullTime", lambda: ~present("$.fullTime"), {"fullTime": "false"}, first_only=True),
    Change("others without fullTime", lambda: ~present("$.fullTime"), {"fullTime": "true"}),
    Change("first null gpa", lambda: is_json_null("$.gpa"), {"gpa": None}, first_only=True),
    Change("first part-time", lambda: F.try_variant_get(doc(), "$.fullTime", "boolean") == F.lit(False), first_only=True),
    Change("without gpa", lambda: ~present("$.gpa")),
]


def doc_apply_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The student collection after a list of changes, written to a new folder with the counts of matches beside it."""
    root = root or new_run_dir(spark, "changed-students")
    changed, counts = apply_changes(_docs(spark, tables_dir), STUDY_CHANGES)
    changed.write.parquet(f"{root}/student_docs")
    spark.createDataFrame(counts, "change string, matched bigint, changed bigint").coalesce(1).write.parquet(f"{root}/matches")
    return spark.read.parquet(f"{root}/student_docs")


# --- views of documents ----------------------------------------------------------------------------

def _without(value: Column, path: Sequence[str], arrays: bool = True) -> Column:
    """A VARIANT without what stands at ``path``, within an object or within every object of an array."""
    kind = F.schema_of_variant(value)
    fields = F.from_json(F.to_json(value), "map<string,variant>")
    if len(path) == 1:
        fields = F.map_filter(fields, lambda k, _v: k != path[0])
    else:
        fields = F.transform_values(fields, lambda k, v: F.when(k == path[0], _without(v, path[1:])).otherwise(v))
    result = F.when(kind.startswith("OBJECT"), F.parse_json(F.to_json(fields)))
    if arrays:
        each = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda x: _without(x, path, arrays=False))
        result = result.when(kind.startswith("ARRAY"), F.parse_json(F.to_json(each)))
    return result.otherwise(value)


def field_views(docs: DataFrame, include: Sequence[str], exclude: Sequence[str]) -> DataFrame:
    """(doc_id, included, excluded): each body with only some top-level fields, and without some dotted paths.

    Missing fields stay missing and null ones null; an object left empty stays.
    """
    rest = F.parse_json("body")
    for path in exclude:
        rest = _without(rest, path.split("."), arrays=False)
    only = F.map_filter(_object_map(), lambda k, _v: k.isin(*include))
    return docs.select("doc_id", F.to_json(only).alias("included"), F.to_json(rest).alias("excluded"))


def doc_field_views(spark: SparkSession, tables_dir: str, include: Sequence[str] = ("name", "gpa", "courses"),
                    exclude: Sequence[str] = ("address.street", "address.zip", "grades.score")) -> DataFrame:
    """Two views of each student: one with only chosen fields, one with private fields taken out."""
    return field_views(_docs(spark, tables_dir), include, exclude)


# --- DuckDB statements over views named as the tables (JSON functions) ----------------------

DOC_FIELD_EXISTS_SQL = """
SELECT doc_id, list_contains(json_keys(body), 'graduatedAt') AS has_graduated_at,
       COALESCE(json_type(body, '$.address') = 'OBJECT' AND list_contains(json_keys(body, '$.address'), 'zip'), false) AS has_zip
FROM student_docs
"""

DOC_NOT_MATCH_SQL = """
SELECT doc_id, s AS age_state FROM (
  SELECT doc_id, CASE WHEN NOT list_contains(json_keys(body), 'age') THEN 'missing'
                      WHEN json_type(body, '$.age') = 'NULL' THEN 'null'
                      WHEN json_type(body, '$.age') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'other'
                      WHEN CAST(json_extract(body, '$.age') AS DOUBLE) < 30 THEN 'lower' END AS s
  FROM student_docs) WHERE s IS NOT NULL
"""

DOC_ANY_GRADE_MATCH_SQL = """
SELECT doc_id, CAST(n AS INTEGER) AS matching_grades FROM (
  SELECT doc_id, len(list_filter(CAST(json_extract(body, '$.grades') AS JSON[]),
          lambda g: g->>'course' = 'math' AND TRY_CAST(g->>'score' AS DOUBLE) >= 90)) AS n
  FROM student_docs WHERE json_type(body, '$.grades') = 'ARRAY') WHERE n > 0
"""

DOC_FIND_STUDENTS_SQL = """
WITH m AS (
  SELECT doc_id, body->>'name' AS name, CAST(json_extract(body, '$.age') AS DOUBLE) AS age_d,
         CASE WHEN json_type(body, '$.gpa') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$.gpa') AS DOUBLE) END AS gpa
  FROM student_docs
  WHERE json_type(body, '$.age') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND CAST(json_extract(body, '$.age') AS DOUBLE) BETWEEN 20 AND 30
    AND json_type(body, '$.courses') = 'ARRAY'
    AND list_contains(CAST(json_extract(body, '$.courses') AS VARCHAR[]), 'math')
    AND json_type(body, '$.name') = 'VARCHAR' AND starts_with(lower(body->>'name'), 'ka'))
SELECT CAST(row_number() OVER (ORDER BY gpa DESC NULLS LAST, doc_id) AS INTEGER) AS position, doc_id, name,
       CAST(trunc(age_d) AS BIGINT) AS age, gpa
FROM m ORDER BY gpa DESC NULLS LAST, doc_id LIMIT 100
"""

DOC_DELETE_ROWS_SQL = """
SELECT doc_id, body FROM student_docs
WHERE list_contains(json_keys(body), 'courses') AND json_type(body, '$.courses') <> 'NULL'
  AND NOT (json_type(body, '$.courses') = 'ARRAY' AND json_array_length(body, '$.courses') = 0)
"""
