"""Evaluation jobs: the active scorecards measured on labelled enrolments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.functions.metrics import auc_grade as grade_of, metric_columns
from scorecraft.operators import evaluation as ev
from scorecraft.plans import common
from scorecraft.plans.model_scoring import SCORED_ENROLMENTS
from scorecraft.operators.cumulative import running_totals
from scorecraft.session import fresh_path, materialize


def _scored(spark: SparkSession, data_dir: str):
    rows, scorer = common.scored_enrolments(spark, data_dir, threshold_type=None)
    return rows, scorer


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, fn, tn per segment at the segment's stored best-F1 cutoff (0.5 if absent)."""
    rows, scorer = _scored(spark, data_dir)
    rows = rows.withColumn("threshold", scorer.cutoff_expr("best_f1"))
    counts = ev.confusion_counts(rows, ["segment", "threshold"], F.col("threshold"))
    return counts.select("segment", "threshold", "tp", "fp", "fn", "tn")


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and F2 per segment at the default cutoff 0.5."""
    rows, _ = _scored(spark, data_dir)
    counts = ev.confusion_counts(rows, ["segment"], 0.5)
    return counts.withColumns(metric_columns()).select("segment", "accuracy", "precision", "recall", "f1", "f2")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per segment at each distinct score, from the origin."""
    rows, _ = _scored(spark, data_dir)
    return ev.roc_points(rows, ["segment"]).select("segment", "threshold", "fpr", "tpr")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per segment with ties counted as half."""
    rows, _ = _scored(spark, data_dir)
    return ev.roc_auc(rows, ["segment"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC per segment from scores on a fixed 100,000-cell grid: a bounded histogram at any scale."""
    rows, _ = _scored(spark, data_dir)
    return ev.approx_roc_auc(rows, ["segment"])


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, F1 and F2 per segment at the 80 cutoffs 0.10 .. 0.89."""
    rows, _ = _scored(spark, data_dir)
    return ev.threshold_sweep(rows, ["segment"]).select("segment", "threshold", "tp", "fp", "fn", "f1", "f2")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cutoffs that maximise F1 and F2 per segment; the lowest wins ties."""
    rows, _ = _scored(spark, data_dir)
    return ev.best_thresholds(ev.threshold_sweep(rows, ["segment"]), ["segment"])


def evaluation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and cutoff type: threshold, AUC, five metrics and four counts.

    The table is written to the stage folder together with the tuned cutoffs, in the shape
    of the stored cutoffs table, so that scoring can use them.
    """
    rows, scorer = _scored(spark, data_dir)
    table = ev.evaluation_table(rows, ["segment"])
    path = fresh_path(spark, "evaluation", "evaluation_table")
    table.write.parquet(path)
    table = spark.read.parquet(path)
    cutoffs = table.select(F.lit(scorer.model.model_id).cast("bigint").alias("model_id"), "segment",
                           "threshold_type", "threshold")
    cutoffs.write.parquet(fresh_path(spark, "evaluation", "cutoffs"))
    return table


def auc_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's AUC graded Excellent, Good, Fair or Poor."""
    return roc_auc(spark, data_dir).select("segment", "auc", grade_of(F.col("auc")).alias("grade"))


def threshold_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows flagged at the best-F1 cutoff and the recall reached at the best-F2 cutoff, per segment."""
    rows, _ = _scored(spark, data_dir)
    table = ev.evaluation_table(rows, ["segment"])
    f1 = table.where(F.col("threshold_type") == "best_f1").select(
        "segment", F.col("threshold").alias("best_f1_threshold"), (F.col("tp") + F.col("fp")).alias("predicted_positive"))
    f2 = table.where(F.col("threshold_type") == "best_f2").select(
        "segment", F.col("threshold").alias("best_f2_threshold"), "recall")
    return f1.join(f2, "segment", "full")


def utc_month(ts_col: str):
    """First day of the UTC month of a timestamp, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(ts_col).cast("timestamp_ntz"))
    return F.trunc(F.to_date(wall), "month")


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed completion rate against mean predicted probability, per segment and score decile.

    A row's decile is 1 + the whole part of 10 b / N, with b of the segment's N rows scoring strictly lower.
    Scores are compared after rounding to nine decimals; equal scores share a decile and empty ones have no row.
    """
    rows, _ = _scored(spark, data_dir)
    scores = rows.select("segment", F.round("lr_proba", 9).alias("score"), "lr_proba", "label")
    hist = scores.groupBy("segment", "score").agg(F.count("*").alias("n"), F.sum("lr_proba").alias("proba"),
                                                  F.sum("label").alias("completed"))
    hist = materialize(hist)
    total = hist.groupBy("segment").agg(F.sum("n").alias("all"))         # one row per segment
    ranked = running_totals(hist, ["segment"], "score", ["n"]).join(F.broadcast(total), "segment")
    decile = (1 + F.floor(10 * (F.col("cum_n") - F.col("n")) / F.col("all"))).cast("int").alias("decile")
    out = ranked.groupBy("segment", decile).agg(F.sum("n").alias("n"), F.sum("proba").alias("p"), F.sum("completed").alias("c"))
    return out.select("segment", "decile", "n", (F.col("p") / F.col("n")).alias("mean_proba"),
                      (F.col("c") / F.col("n")).alias("observed_rate"))


def auc_by_load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring: rows, positive rate and AUC per load month and segment."""
    rows, _ = _scored(spark, data_dir)
    rows = rows.withColumn("load_month", utc_month("loaded_at"))
    stats = rows.groupBy("load_month", "segment").agg(F.count(F.lit(1)).alias("n"),
                                                      F.avg("label").cast("double").alias("positive_rate"))
    auc = ev.roc_auc(rows, ["load_month", "segment"]).select("load_month", "segment", "auc")
    return stats.join(auc, ["load_month", "segment"], "left").select("load_month", "segment", "n", "positive_rate", "auc")


# -- reference SQL (DuckDB) --------------------------------------------------------------------

_LAB = SCORED_ENROLMENTS + """,
lab AS (SELECT * FROM (SELECT segment, lr_proba, best_f1,
                              CASE WHEN service_status = 'Complete' THEN 1 WHEN service_status = 'Quit' THEN 0 END
                              AS label FROM rows) WHERE label IS NOT NULL)"""

CONFUSION_MATRIX_SQL = "WITH RECURSIVE " + _LAB + """
SELECT segment, any_value(best_f1) AS threshold,
       count(*) FILTER (WHERE lr_proba >= best_f1 AND label = 1) AS tp,
       count(*) FILTER (WHERE lr_proba >= best_f1 AND label = 0) AS fp,
       count(*) FILTER (WHERE NOT lr_proba >= best_f1 AND label = 1) AS fn,
       count(*) FILTER (WHERE NOT lr_proba >= best_f1 AND label = 0) AS tn
FROM lab GROUP BY segment"""

THRESHOLD_METRICS_SQL = "WITH RECURSIVE " + _LAB + """,
c AS (SELECT segment, count(*) FILTER (WHERE lr_proba >= 0.5 AND label = 1) AS tp,
             count(*) FILTER (WHERE lr_proba >= 0.5 AND label = 0) AS fp,
             count(*) FILTER (WHERE NOT lr_proba >= 0.5 AND label = 1) AS fn,
             count(*) FILTER (WHERE NOT lr_proba >= 0.5 AND label = 0) AS tn FROM lab GROUP BY segment)
SELECT segment,
       CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) ELSE 0 END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fn + fp > 0 THEN 2 * tp / (2 * tp + fn + fp) ELSE 0 END AS f1,
       CASE WHEN 5 * tp + 4 * fn + fp > 0 THEN 5 * tp / (5 * tp + 4 * fn + fp) ELSE 0 END AS f2
FROM c"""

ROC_AUC_SQL = "WITH RECURSIVE " + _LAB + """,
h AS (SELECT segment, lr_proba AS s, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM lab GROUP BY segment, lr_proba),
c AS (SELECT *, coalesce(sum(pos) OVER (PARTITION BY segment ORDER BY s DESC
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above FROM h)
SELECT segment, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN CAST(sum(neg * (2 * above + pos)) AS DOUBLE) / (2.0 * sum(pos) * sum(neg)) END AS auc
FROM c GROUP BY segment"""

AUC_GRADE_SQL = "SELECT segment, auc, CASE WHEN auc IS NULL THEN NULL WHEN auc >= 0.8 THEN 'Excellent' " \
    "WHEN auc >= 0.7 THEN 'Good' WHEN auc >= 0.6 THEN 'Fair' ELSE 'Poor' END AS grade FROM (" + ROC_AUC_SQL + ")"

THRESHOLD_SWEEP_SQL = "WITH RECURSIVE " + _LAB + """,
grid AS (SELECT range / 100 AS threshold FROM range(10, 90)),
segs AS (SELECT DISTINCT segment FROM lab),
c AS (
  SELECT s.segment, g.threshold,
         (SELECT count(*) FROM lab l WHERE l.segment = s.segment AND l.lr_proba >= g.threshold AND l.label = 1) AS tp,
         (SELECT count(*) FROM lab l WHERE l.segment = s.segment AND l.lr_proba >= g.threshold AND l.label = 0) AS fp,
         (SELECT count(*) FROM lab l WHERE l.segment = s.segment AND NOT l.lr_proba >= g.threshold AND l.label = 1) AS fn
  FROM segs s, grid g)
SELECT segment, threshold, tp, fp, fn,
       CASE WHEN 2 * tp + fn + fp > 0 THEN 2 * tp / (2 * tp + fn + fp) ELSE 0 END AS f1,
       CASE WHEN 5 * tp + 4 * fn + fp > 0 THEN 5 * tp / (5 * tp + 4 * fn + fp) ELSE 0 END AS f2
FROM c"""

BEST_THRESHOLD_SQL = """
WITH sweep AS (""" + THRESHOLD_SWEEP_SQL + """),
long AS (SELECT segment, threshold, 'best_f1' AS threshold_type, f1 AS score FROM sweep
         UNION ALL SELECT segment, threshold, 'best_f2', f2 FROM sweep),
r AS (SELECT *, row_number() OVER (PARTITION BY segment, threshold_type ORDER BY score DESC, threshold) AS rk
      FROM long)
SELECT segment, threshold_type, threshold, score FROM r WHERE rk = 1"""
