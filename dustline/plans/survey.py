"""Questionnaire clean-up and profiles (``survey_responses``).

Every recode, parse and multi-select expansion is a native column expression in
one projection over the table. Statistics used for imputation and binning
(median, mean, mode, quantile edges) are one-row aggregates fed back as scalar
subqueries, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dustline.functions.text import multi_hot, parse_date_text, parse_timestamp_text, recode, split_items, text_to_number
from dustline.session import new_run_dir
from dustline.sources.tables import read_table

# Free-form gender answers (trimmed, lower-cased) and the value each is recoded to; other non-blank text is 'Other'.
GENDER_CODES = {"m": "Male", "male": "Male", "f": "Female", "female": "Female"}
# Yes/no answers (case-blind) to booleans.
YES_NO = {"yes": True, "no": False}
# Likert answers in scale order, scored 1..5.
LIKERT_LEVELS = ["Strongly disagree", "Disagree", "Neutral", "Agree", "Strongly agree"]
# Known answers of the two multi-select questions, each becoming a 0/1 column.
BEVERAGES = ["tea", "coffee", "ice cream", "juice", "soda", "water", "milk tea"]
SKILLS = ["SQL", "Python", "Excel", "Statistics", "Spark", "Dashboards", "R", "Cloud"]
LIKERT_QUESTIONS = ["q1", "q2", "q3"]
SCORES = ["csi1", "csi2", "csi3", "csi4"]
# Generation cohorts by birth year (inclusive ranges); earlier births are left unlabelled.
COHORTS = [(1946, 1964, "Baby Boomer"), (1965, 1979, "Gen X"), (1980, 1994, "Gen Y"), (1995, 2012, "Gen Z")]
LATEST_COHORT = "Gen Alpha"
AGE_AS_OF_YEAR = 2026
# Fixed salary bands, right-closed: (0, 20000], (20000, 40000], (40000, 80000], (80000, inf).
SALARY_EDGES = [0, 20000, 40000, 80000]
SALARY_LABELS = ["low", "mid", "high", "top"]


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "survey_responses")


def gender(c="gender") -> Column:
    """'M', ' male ' -> 'Male'; 'f', 'Female' -> 'Female'; other text -> 'Other'; blank or null -> null."""
    t = F.lower(F.trim(F.col(c)))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(recode(F.col(c), GENDER_CODES, default="Other"))


def own_car(c="own_car") -> Column:
    return recode(F.col(c), YES_NO)


def own_car_text(c="own_car") -> Column:
    t = F.lower(F.trim(F.col(c)))
    return F.when(t.isin("yes", "no"), t)


def likert(c: str) -> Column:
    return recode(F.col(c), {lvl: i for i, lvl in enumerate(LIKERT_LEVELS, start=1)}).cast("int")


def salary_number(c="salary") -> Column:
    return text_to_number(F.col(c))


def clean(responses: DataFrame) -> DataFrame:
    """The whole form clean-up in one projection."""
    return responses.select(
        "response_id",
        parse_timestamp_text(F.col("submitted_at")).alias("submitted"),
        gender().alias("gender"),
        parse_date_text(F.col("dob")).alias("birth_date"),
        salary_number().alias("salary_num"),
        own_car().alias("own_car"),
        *[F.col(c).cast("int").alias(c) for c in SCORES],
        *[likert(q).alias(f"{q}_n") for q in LIKERT_QUESTIONS],
        *multi_hot(F.col("beverages"), ",", BEVERAGES, "bev"),
        *multi_hot(F.col("skills"), ";", SKILLS, "skill"),
    )


def clean_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the whole form in one projection and write it; returns the written table."""
    return write_clean_survey(_responses(spark, tables_dir), new_run_dir(spark, "clean-survey"))


def write_clean_survey(responses: DataFrame, path: str) -> DataFrame:
    """Write the cleaned table and return it read back."""
    clean(responses).write.mode("overwrite").parquet(path)
    return responses.sparkSession.read.parquet(path)


def survey_salary_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _responses(spark, tables_dir).select("response_id", "salary", salary_number().alias("salary_num"))


def mode_of(df: DataFrame, c: Column) -> Column:
    """Most frequent non-null value (ties to the smallest), as a scalar subquery."""
    counts = df.select(c.alias("v")).where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by("v", F.struct((-F.col("n")).alias("n"), F.col("v")))).scalar()


def impute(responses: DataFrame) -> DataFrame:
    """Salary by its median, scores by their mean, gender and car by their mode (whole-table statistics)."""
    base = responses.select(
        "response_id", salary_number().alias("salary_num"), *[F.col(c).cast("double").alias(c) for c in SCORES],
        gender().alias("gender"), own_car_text().alias("own_car"),
    )
    stats = base.agg(F.median("salary_num").alias("salary_num"), *[F.avg(c).alias(c) for c in SCORES])
    fills = {c: stats.select(c).scalar() for c in ["salary_num", *SCORES]}
    return base.select(
        "response_id",
        *[F.coalesce(F.col(c), fills[c]).alias(c) for c in ["salary_num", *SCORES]],
        F.coalesce(F.col("gender"), mode_of(base, F.col("gender"))).alias("gender"),
        F.coalesce(F.col("own_car"), mode_of(base, F.col("own_car"))).alias("own_car"),
    )


def survey_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary by its median, scores by their mean, gender and car by their mode (whole-table statistics).

    Tables are read from ``tables_dir``.
    """
    return impute(_responses(spark, tables_dir))


def cohort(birth: Column) -> Column:
    year = F.year(birth)
    expr = F.when(year.isNull(), F.lit(None).cast("string"))
    for lo, hi, label in COHORTS:
        expr = expr.when(year.between(lo, hi), F.lit(label))
    return expr.when(year > COHORTS[-1][1], F.lit(LATEST_COHORT))


def survey_generation_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    birth = parse_date_text(F.col("dob"))
    return _responses(spark, tables_dir).select(
        "response_id", birth.alias("birth_date"), cohort(birth).alias("cohort"),
        (F.lit(AGE_AS_OF_YEAR) - F.year(birth)).cast("int").alias("age"),
    )


def choice_counts(responses: DataFrame) -> DataFrame:
    """Respondents per item of each multi-select question and their share of all rows."""
    total = responses.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    parts = []
    for question, sep in [("beverages", ","), ("skills", ";")]:
        items = responses.select(F.explode(F.array_distinct(split_items(F.col(question), sep))).alias("item"))
        parts.append(items.groupBy("item").agg(F.count(F.lit(1)).alias("respondents"))
                     .select(F.lit(question).alias("question"), "item", "respondents"))
    counts = parts[0].unionByName(parts[1])
    return counts.select("question", "item", "respondents", (F.col("respondents") / total).alias("share"))


def survey_beverage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents per item of each multi-select question and their share of all rows.

    Tables are read from ``tables_dir``.
    """
    return choice_counts(_responses(spark, tables_dir))


def null_profile(df: DataFrame) -> DataFrame:
    """Type, null count and non-null count per column, in table order, from one aggregate."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(df.columns)])
    rows = [
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                 (F.col("_rows") - F.col(f"_c{i}")).alias("nulls"), F.col(f"_c{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def survey_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, null count and non-null count per column, in table order, from one aggregate.

    Tables are read from ``tables_dir``.
    """
    return null_profile(_responses(spark, tables_dir))


def survey_gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    coded = _responses(spark, tables_dir).select(gender().alias("gender"))
    counts = coded.groupBy("gender").agg(F.count(F.lit(1)).alias("count"))
    # One row per distinct recoded value: a bounded table.
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))


def category_codes(df: DataFrame, c: str, levels_for_flags: list[str]) -> DataFrame:
    """Zero-based codes of a column's distinct values in sorted order (null is -1), plus 0/1 flags."""
    distinct = df.select(F.col(c).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    # Distinct values of a categorical column: bounded by its vocabulary.
    ranked = distinct.select("_v", (F.row_number().over(Window.orderBy("_v")) - 1).cast("int").alias("_code"))
    joined = df.join(ranked, df[c] == ranked["_v"], "left")
    return joined.select(
        *df.columns, F.coalesce(F.col("_code"), F.lit(-1)).alias("code"),
        *[F.coalesce((F.col(c) == lvl).cast("int"), F.lit(0)).alias(f"is_{lvl.lower()}") for lvl in levels_for_flags],
    )


def survey_category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-based codes of a column's distinct values in sorted order (null is -1), plus 0/1 flags.

    Tables are read from ``tables_dir``.
    """
    coded = _responses(spark, tables_dir).select("response_id", gender().alias("gender"))
    return category_codes(coded, "gender", ["Female", "Male", "Other"])


def salary_bands(responses: DataFrame) -> DataFrame:
    """Quartile bins at interpolated quantile edges, and fixed right-closed bands."""
    base = responses.select("response_id", salary_number().alias("salary_num"))
    edges = base.agg(F.percentile("salary_num", F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75)])).alias("q"))
    q = edges.select("q").scalar()
    v = F.col("salary_num")
    quartile = (F.when(v.isNull(), F.lit(None)).when(v <= q[0], F.lit(1)).when(v <= q[1], F.lit(2))
                .when(v <= q[2], F.lit(3)).otherwise(F.lit(4))).cast("int")
    band = F.when(v.isNull() | (v <= SALARY_EDGES[0]), F.lit(None).cast("string"))
    for upper, label in zip(SALARY_EDGES[1:], SALARY_LABELS[:-1]):
        band = band.when(v <= upper, F.lit(label))
    band = band.otherwise(F.lit(SALARY_LABELS[-1]))
    return base.select("response_id", "salary_num", quartile.alias("quartile"), band.alias("band"))


def survey_salary_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartile bins at interpolated quantile edges, and fixed right-closed bands.

    Tables are read from ``tables_dir``.
    """
    return salary_bands(_responses(spark, tables_dir))



# --- DuckDB statements over views named as the tables ------------------------------------------

_DUCK_SALARY = """(SELECT CASE WHEN regexp_matches(b, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')
        THEN CAST(b AS DOUBLE) * CASE lower(right(t, 1)) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END END
  FROM (SELECT t, trim(regexp_replace(t, '[kKmM]$', '')) AS b
        FROM (SELECT regexp_replace(trim(salary), '[,$฿€£¥]', '', 'g') AS t)))"""
_DUCK_GENDER = """CASE WHEN gender IS NULL OR trim(gender) = '' THEN NULL
  WHEN lower(trim(gender)) IN ('m', 'male') THEN 'Male' WHEN lower(trim(gender)) IN ('f', 'female') THEN 'Female'
  ELSE 'Other' END"""
_DUCK_BIRTH = """CASE WHEN regexp_matches(trim(dob), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(trim(dob) AS DATE)
  WHEN regexp_matches(trim(dob), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
  THEN TRY_CAST(substr(trim(dob), 7, 4) || '-' || substr(trim(dob), 4, 2) || '-' || substr(trim(dob), 1, 2) AS DATE) END"""

SURVEY_SALARY_NUMBER_SQL = f"SELECT response_id, salary, {_DUCK_SALARY} AS salary_num FROM survey_responses"

SURVEY_GENDER_COUNTS_SQL = f"""
SELECT g AS gender, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT {_DUCK_GENDER} AS g FROM survey_responses) GROUP BY g
"""

SURVEY_GENERATION_COHORT_SQL = f"""
SELECT response_id, b AS birth_date,
  CASE WHEN year(b) BETWEEN 1946 AND 1964 THEN 'Baby Boomer' WHEN year(b) BETWEEN 1965 AND 1979 THEN 'Gen X'
       WHEN year(b) BETWEEN 1980 AND 1994 THEN 'Gen Y' WHEN year(b) BETWEEN 1995 AND 2012 THEN 'Gen Z'
       WHEN year(b) > 2012 THEN 'Gen Alpha' END AS cohort,
  CAST(2026 - year(b) AS INTEGER) AS age
FROM (SELECT response_id, {_DUCK_BIRTH} AS b FROM survey_responses)
"""

SURVEY_CATEGORY_CODES_SQL = f"""
WITH g AS (SELECT response_id, {_DUCK_GENDER} AS gender FROM survey_responses),
c AS (SELECT gender, CAST(row_number() OVER (ORDER BY gender) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT gender FROM g WHERE gender IS NOT NULL))
SELECT g.response_id, g.gender, COALESCE(c.code, -1) AS code,
  CAST(COALESCE(g.gender = 'Female', false) AS INTEGER) AS is_female,
  CAST(COALESCE(g.gender = 'Male', false) AS INTEGER) AS is_male,
  CAST(COALESCE(g.gender = 'Other', false) AS INTEGER) AS is_other
FROM g LEFT JOIN c USING (gender)
"""

SURVEY_BEVERAGE_COUNTS_SQL = """
WITH b AS (SELECT 'beverages' AS question, list_distinct(list_filter(list_transform(string_split(beverages, ','),
             lambda x: trim(x)), lambda x: x <> '')) AS items FROM survey_responses
           UNION ALL
           SELECT 'skills', list_distinct(list_filter(list_transform(string_split(skills, ';'),
             lambda x: trim(x)), lambda x: x <> '')) FROM survey_responses),
u AS (SELECT question, unnest(items) AS item FROM b)
SELECT question, item, count(*) AS respondents, count(*) / (SELECT count(*) FROM survey_responses) AS share
FROM u GROUP BY question, item
"""

SURVEY_IMPUTE_SQL = f"""
WITH b AS (SELECT response_id, {_DUCK_SALARY} AS salary_num, CAST(csi1 AS DOUBLE) AS csi1, CAST(csi2 AS DOUBLE) AS csi2,
                  CAST(csi3 AS DOUBLE) AS csi3, CAST(csi4 AS DOUBLE) AS csi4, {_DUCK_GENDER} AS gender,
                  CASE WHEN lower(trim(own_car)) IN ('yes', 'no') THEN lower(trim(own_car)) END AS own_car
           FROM survey_responses),
s AS (SELECT quantile_cont(salary_num, 0.5) AS ms, avg(csi1) AS m1, avg(csi2) AS m2, avg(csi3) AS m3, avg(csi4) AS m4 FROM b),
mg AS (SELECT gender FROM b WHERE gender IS NOT NULL GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1),
mc AS (SELECT own_car FROM b WHERE own_car IS NOT NULL GROUP BY own_car ORDER BY count(*) DESC, own_car LIMIT 1)
SELECT response_id, COALESCE(salary_num, s.ms) AS salary_num, COALESCE(csi1, s.m1) AS csi1, COALESCE(csi2, s.m2) AS csi2,
       COALESCE(csi3, s.m3) AS csi3, COALESCE(csi4, s.m4) AS csi4, COALESCE(b.gender, (SELECT gender FROM mg)) AS gender,
       COALESCE(b.own_car, (SELECT own_car FROM mc)) AS own_car
FROM b, s
"""

SURVEY_SALARY_BANDS_SQL = f"""
WITH b AS (SELECT response_id, {_DUCK_SALARY} AS salary_num FROM survey_responses),
q AS (SELECT quantile_cont(salary_num, 0.25) AS q1, quantile_cont(salary_num, 0.5) AS q2,
             quantile_cont(salary_num, 0.75) AS q3 FROM b)
SELECT response_id, salary_num,
  CAST(CASE WHEN salary_num IS NULL THEN NULL WHEN salary_num <= q1 THEN 1 WHEN salary_num <= q2 THEN 2
            WHEN salary_num <= q3 THEN 3 ELSE 4 END AS INTEGER) AS quartile,
  CASE WHEN salary_num IS NULL OR salary_num <= 0 THEN NULL WHEN salary_num <= 20000 THEN 'low'
       WHEN salary_num <= 40000 THEN 'mid' WHEN salary_num <= 80000 THEN 'high' ELSE 'top' END AS band
FROM b, q
"""

_DUCK_LIKERT = " ".join(f"WHEN '{lvl.lower()}' THEN {i}" for i, lvl in enumerate(LIKERT_LEVELS, start=1))
_DUCK_SUBMITTED = """COALESCE(
  CASE WHEN regexp_matches(trim(submitted_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?$')
       THEN TRY_CAST(trim(submitted_at) AS TIMESTAMP) END,
  try_strptime(trim(submitted_at), '%a %b %d %H:%M:%S %Y'))"""

CLEAN_SURVEY_SQL = f"""
SELECT response_id, {_DUCK_SUBMITTED} AS submitted, {_DUCK_GENDER} AS gender, {_DUCK_BIRTH} AS birth_date,
  {_DUCK_SALARY} AS salary_num,
  CASE lower(trim(own_car)) WHEN 'yes' THEN true WHEN 'no' THEN false END AS own_car,
  csi1, csi2, csi3, csi4,
  {", ".join(f"CAST(CASE lower(trim({q})) {_DUCK_LIKERT} END AS INTEGER) AS {q}_n" for q in LIKERT_QUESTIONS)},
  {", ".join(f"CAST(COALESCE(list_contains(list_transform(string_split(beverages, ','), lambda x: trim(x)), '{b}'), false) AS INTEGER) AS bev_{b.replace(' ', '_')}" for b in BEVERAGES)},
  {", ".join(f"CAST(COALESCE(list_contains(list_transform(string_split(skills, ';'), lambda x: trim(x)), '{k}'), false) AS INTEGER) AS skill_{k.lower()}" for k in SKILLS)}
FROM survey_responses
"""
