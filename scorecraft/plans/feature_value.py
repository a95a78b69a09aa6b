"""Weight-of-evidence and information-value jobs over the active model's stored encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.operators.encoding import indicator_catalogue, with_full_encodings
from scorecraft.operators.evaluation import class_totals
from scorecraft.operators.woe import indicator_counts, information_value as iv_sum, top_features, with_strength
from scorecraft.operators.woe import woe_table
from scorecraft.plans import common
from scorecraft.plans.model_scoring import SCORED_ENROLMENTS
from scorecraft.sources.model_store import read_model_tables, load_model


def _woe(spark: SparkSession, data_dir: str, include_baseline: bool = False, keys: list[str] | None = None):
    keys = keys or ["segment"]
    rows, scorer = common.scored_enrolments(spark, data_dir, threshold_type=None)
    if "start_year" in keys:
        rows = rows.where(F.col("start_year").isNotNull())
    feats = scorer.rule_features
    if include_baseline:
        rows = with_full_encodings(rows, scorer.model, feats)
    counts = indicator_counts(rows, keys, feats)
    totals = class_totals(rows, keys)
    catalogue = indicator_catalogue(spark, scorer.model, include_baseline)
    return woe_table(counts, catalogue, totals, keys)


def woe_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE and IV contribution of every non-baseline indicator per segment."""
    return _woe(spark, data_dir).select("segment", "feature", "variable", "n_yes", "n_no", "p_yes", "p_no",
                                        "woe", "iv_contribution")


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """IV per (segment, feature), baseline level left out, ranked within the segment."""
    return iv_sum(_woe(spark, data_dir), ["segment"]).select("segment", "feature", "iv", "rank")


def iv_full_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """IV over every level of each feature, baseline included, as the textbook formula defines it."""
    return iv_sum(_woe(spark, data_dir, include_baseline=True), ["segment"]).select("segment", "feature", "iv", "rank")


def iv_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's IV graded Useless, Weak, Medium, Strong or Very Strong."""
    return with_strength(information_value(spark, data_dir)).select("segment", "feature", "iv", "strength")


def top_iv_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k strongest features by IV in each segment."""
    return top_features(information_value(spark, data_dir), k).select("segment", "rank", "feature", "iv")


def iv_by_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """IV per enrolment start year, segment and feature, to see which signals drift between cohorts."""
    woe = _woe(spark, data_dir, keys=["start_year", "segment"])
    return woe.groupBy("start_year", "segment", "feature").agg(F.sum("iv_contribution").alias("iv"))


def warning_indicators(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each segment's top IV features with strength and, for continuous ones, their cut points."""
    top = with_strength(top_features(information_value(spark, data_dir), k))
    tables = read_model_tables(spark, data_dir)
    model = load_model(tables)
    rules = tables["bin_rules"].where(F.col("model_id") == model.model_id).select(
        "segment", "feature",
        F.when(F.col("kind") == "bins", F.array_sort(F.col("cuts")))
         .when(F.col("kind") == "above_median", F.array(F.col("median")))
         .otherwise(F.lit(None).cast("array<double>")).alias("cut_points")).dropDuplicates(["segment", "feature"])
    return top.join(rules, ["segment", "feature"], "left").select(
        "segment", "rank", "feature", "iv", "strength", "cut_points")


# -- reference SQL (DuckDB) --------------------------------------------------------------------

WOE_DETAILS_SQL = "WITH RECURSIVE " + SCORED_ENROLMENTS + """,
lab AS (SELECT rid, segment, CASE WHEN service_status = 'Complete' THEN 1 WHEN service_status = 'Quit' THEN 0 END
               AS label FROM rows),
lab2 AS (SELECT * FROM lab WHERE label IS NOT NULL),
cat AS (
  SELECT segment, feature, 'Bin_' || CAST(i AS VARCHAR) AS level
  FROM (SELECT segment, feature, unnest(range(1, len(cuts) + 1)) AS i FROM br WHERE kind = 'bins')
  UNION ALL SELECT segment, feature, 'AboveMedian' FROM br WHERE kind = 'above_median'
  UNION ALL SELECT segment, feature, unnest(levels[2:]) FROM br WHERE kind = 'levels'),
cnt AS (
  SELECT e.segment, e.feature, e.level, count(*) FILTER (WHERE l.label = 1) AS n_yes,
         count(*) FILTER (WHERE l.label = 0) AS n_no
  FROM enc e JOIN lab2 l USING (rid) WHERE e.level IS NOT NULL GROUP BY e.segment, e.feature, e.level),
tot AS (SELECT segment, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
        FROM lab2 GROUP BY segment),
j AS (
  SELECT c.segment, c.feature, c.feature || '_' || c.level AS variable,
         coalesce(k.n_yes, 0) AS n_yes, coalesce(k.n_no, 0) AS n_no, coalesce(t.p, 0) AS p, coalesce(t.n, 0) AS n
  FROM cat c LEFT JOIN cnt k USING (segment, feature, level) LEFT JOIN tot t USING (segment)),
w AS (
  SELECT *, CASE WHEN n_yes = 0 THEN 0.0001 ELSE n_yes / p END AS py,
            CASE WHEN n_no = 0 THEN 0.0001 ELSE n_no / n END AS pn,
            p > 0 AND n > 0 AS ok
  FROM j)
SELECT segment, feature, variable,
       CASE WHEN ok THEN n_yes ELSE 0 END AS n_yes, CASE WHEN ok THEN n_no ELSE 0 END AS n_no,
       CASE WHEN ok THEN py ELSE 0 END AS p_yes, CASE WHEN ok THEN pn ELSE 0 END AS p_no,
       CASE WHEN ok THEN ln(py / pn) ELSE 0 END AS woe,
       CASE WHEN ok THEN (py - pn) * ln(py / pn) ELSE 0 END AS iv_contribution
FROM w"""

_WOE_BODY = WOE_DETAILS_SQL.rsplit("\nSELECT segment, feature, variable,", 1)[0]

INFORMATION_VALUE_SQL = _WOE_BODY + """,
ivc AS (SELECT segment, feature, CASE WHEN ok THEN (py - pn) * ln(py / pn) ELSE 0 END AS c FROM w)
SELECT segment, feature, sum(c) AS iv,
       CAST(row_number() OVER (PARTITION BY segment ORDER BY sum(c) DESC, feature) AS INTEGER) AS rank
FROM ivc GROUP BY segment, feature"""

IV_STRENGTH_SQL = "SELECT segment, feature, iv, CASE WHEN iv < 0.02 THEN 'Useless' WHEN iv < 0.1 THEN 'Weak' " \
    "WHEN iv < 0.3 THEN 'Medium' WHEN iv < 0.5 THEN 'Strong' ELSE 'Very Strong' END AS strength FROM (" \
    + INFORMATION_VALUE_SQL + ")"

TOP_IV_FEATURES_SQL = "SELECT segment, rank, feature, iv FROM (" + INFORMATION_VALUE_SQL + ") WHERE rank <= 5"
