"""Preparation jobs: reading, label mapping, quarantine, profiles, fills and the one-hot tree input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.functions.text import level_text
from scorecraft.operators import cleaning as cl
from scorecraft.plans import common
from scorecraft.session import fresh_path
from scorecraft.sources import schemas
from scorecraft.sources.tables import read_table as read_validated, table_path


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrolment files read with the declared schema (columns checked, values untouched)."""
    return read_validated(spark, table_path(data_dir, "enrolments"), schemas.ENROLMENTS)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enrolment row with its outcome as 1 (Complete), 0 (Quit) or null (anything else)."""
    rows = cl.with_label(common.enrolments(spark, data_dir))
    return rows.select("enrolment_id", "loaded_at", "label")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows per outcome class with each class's share."""
    return cl.label_distribution(common.enrolments(spark, data_dir))


def quarantine_unlabelled_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose outcome is neither Complete nor Quit, written to their own table."""
    rows = cl.quarantined(common.enrolments(spark, data_dir)).select(
        "enrolment_id", "loaded_at", "service_status", "reason")
    path = fresh_path(spark, "quarantine")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows without identifier and leakage columns (fails if one of them is absent)."""
    return cl.drop_columns(common.enrolments(spark, data_dir), strict=True)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null (and NaN) count and percentage for each enrolment column that has any."""
    return cl.missing_profile(common.enrolments(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median fill of each numeric feature over labelled rows, with the number of values filled."""
    rows = cl.labelled(common.enrolments(spark, data_dir))
    return cl.median_fills(rows, schemas.NUMERIC_FEATURES)


def approx_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median fill (rank error under 0.01% of the count) for very large tables."""
    rows = cl.labelled(common.enrolments(spark, data_dir))
    return cl.approx_median_fills(rows, schemas.NUMERIC_FEATURES)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of each text feature over labelled rows (smallest text wins ties)."""
    rows = cl.labelled(common.enrolments(spark, data_dir))
    return cl.mode_fills(rows, schemas.TEXT_FEATURES)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and exact distinct non-null count of every enrolment column."""
    return cl.column_profile(common.enrolments(spark, data_dir))


def feature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous or categorical per segment and feature: numeric with 10+ distinct values is continuous.

    Missing values count as what preprocessing fills in, so a fill can be one more distinct value.
    """
    rows, _ = common.routed_enrolments(spark, data_dir, "threshold", labelled_only=True)
    rows = cl.apply_fills(rows, *cl.training_fills(rows, schemas.NUMERIC_FEATURES, schemas.TEXT_FEATURES))
    counts = cl.distinct_counts(rows, ["segment"], schemas.FEATURES)
    numeric = F.col("feature").isin(schemas.NUMERIC_FEATURES)
    role = F.when(numeric & (F.col("n_distinct") >= 10), "continuous").otherwise("categorical")
    return counts.select("segment", "feature", role.alias("role"), "n_distinct")


def one_hot_long(rows: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """(keys..., feature, variable) for each non-null categorical value; variable is feature_level."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), level_text(F.col(f), types[f]).alias("level"))
                    for f in features])
    long = rows.select(*keys, F.inline(arr)).where(F.col("level").isNotNull())
    return long.select(*keys, "feature", F.concat_ws("_", "feature", "level").alias("variable"))


def one_hot_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows expanded into one indicator per categorical level present, none dropped."""
    rows = cl.labelled(common.enrolments(spark, data_dir))
    return one_hot_long(rows, ["enrolment_id", "loaded_at"], schemas.CATEGORICAL_FEATURES)


def preprocessed(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """The clean modelling table (label 0/1, features filled, numeric as double)."""
    clean, _, _ = cl.clean_training_rows(common.enrolments(spark, data_dir), keep=keep)
    return clean


def preprocess_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the labelled table: quarantine unmapped labels, profile missing values, fill, write."""
    raw = common.enrolments(spark, data_dir)
    cl.quarantined(raw).write.parquet(fresh_path(spark, "prepare", "quarantine"))
    cl.missing_profile(raw).write.parquet(fresh_path(spark, "prepare", "missing_profile"))
    clean, _, _ = cl.clean_training_rows(cl.drop_columns(raw, strict=True))
    path = fresh_path(spark, "prepare", "clean")
    clean.write.parquet(path)
    return spark.read.parquet(path)


# -- reference SQL (DuckDB, tables as views under their names) --------------------------------
ENCODE_LABEL_SQL = """
SELECT enrolment_id, loaded_at,
       CAST(CASE WHEN service_status = 'Complete' THEN 1 WHEN service_status = 'Quit' THEN 0 END AS INTEGER) AS label
FROM enrolments
"""

LABEL_DISTRIBUTION_SQL = """
WITH lab AS (
  SELECT CASE WHEN service_status = 'Complete' THEN 1 WHEN service_status = 'Quit' THEN 0 END AS label
  FROM enrolments)
SELECT CAST(label AS INTEGER) AS label, count(*) AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM lab WHERE label IS NOT NULL GROUP BY label
"""

QUARANTINE_UNLABELLED_ENROLMENTS_SQL = """
SELECT enrolment_id, loaded_at, service_status, 'unmapped_label' AS reason
FROM enrolments
WHERE service_status IS NULL OR service_status NOT IN ('Complete', 'Quit')
"""

DROP_COLUMNS_SQL = """
SELECT service_type, credit, age, annual_income, government, market, new_customer, payment_method,
       gender, dependents, marital_status, classification1, classification2, service_status
FROM enrolments
"""

MISSING_PROFILE_SQL = "WITH p AS (" + " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR isnan({f.name})" if f.dataType.simpleString() == "double" else "")
    + ") AS n_missing, count(*) AS total FROM enrolments"
    for f in schemas.ENROLMENTS.fields) + """)
SELECT column_name, n_missing, 100.0 * n_missing / total AS pct_missing FROM p WHERE n_missing > 0
"""

_LABELLED = "lab AS (SELECT * FROM enrolments WHERE service_status IN ('Complete', 'Quit'))"

IMPUTE_MEDIAN_SQL = "WITH " + _LABELLED + ", long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS v "
    "FROM lab" for c in schemas.NUMERIC_FEATURES) + """),
ranked AS (
  SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY v) AS r,
         count(*) OVER (PARTITION BY column_name) AS n
  FROM long WHERE v IS NOT NULL),
med AS (
  SELECT column_name, avg(v) AS fill_value FROM ranked
  WHERE r IN ((n + 1) // 2, (n + 2) // 2) GROUP BY column_name),
nulls AS (SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS n_filled FROM long GROUP BY column_name)
SELECT nulls.column_name, med.fill_value, nulls.n_filled
FROM nulls LEFT JOIN med USING (column_name)
"""

IMPUTE_MODE_SQL = "WITH " + _LABELLED + ", long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS v FROM lab" for c in schemas.TEXT_FEATURES) + """),
counts AS (SELECT column_name, v, count(*) AS c FROM long WHERE v IS NOT NULL GROUP BY column_name, v),
best AS (
  SELECT column_name, v, row_number() OVER (PARTITION BY column_name ORDER BY c DESC, v ASC) AS rk FROM counts),
nulls AS (SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS n_filled FROM long GROUP BY column_name)
SELECT nulls.column_name, best.v AS fill_value, nulls.n_filled
FROM nulls LEFT JOIN best ON best.column_name = nulls.column_name AND best.rk = 1
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count(DISTINCT {f.name}) AS n_distinct FROM enrolments" for f in schemas.ENROLMENTS.fields)

ONE_HOT_FULL_SQL = "WITH " + _LABELLED + ", long AS (" + " UNION ALL ".join(
    f"SELECT enrolment_id, loaded_at, '{c}' AS feature, CAST({c} AS VARCHAR) AS level FROM lab"
    for c in schemas.CATEGORICAL_FEATURES) + """)
SELECT enrolment_id, loaded_at, feature, feature || '_' || level AS variable FROM long WHERE level IS NOT NULL
"""

READ_TABLE_SQL = "SELECT * FROM enrolments"
