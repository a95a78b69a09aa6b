"""Evaluation of scored rows: confusion counts, threshold sweeps, ROC curves and AUC.

All statistics start from a score histogram (group, score) -> (positives, negatives), built
with partial aggregation, so the data shuffled is at most one row per distinct score and
task. Running sums over the histogram use range-split windows (``operators.cumulative``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.functions.metrics import f_beta, metric_columns
from scorecraft.operators.cumulative import running_totals
from scorecraft.session import materialize

GRID_FIRST, GRID_LAST = 10, 89      # cutoffs k / 100 for k = 10..89
GRID_SIZE = GRID_LAST - GRID_FIRST + 1


def confusion_counts(df: DataFrame, keys: list[str], threshold, score: str = "lr_proba",
                     label: str = "label") -> DataFrame:
    """tp, fp, fn, tn per group when ``score >= threshold`` (a number or a column)."""
    t = threshold if not isinstance(threshold, (int, float)) else F.lit(float(threshold))
    pred = F.col(score) >= t
    y = F.col(label) == 1
    return df.groupBy(*keys).agg(
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))


def class_totals(df: DataFrame, keys: list[str], label: str = "label") -> DataFrame:
    return df.groupBy(*keys).agg(F.count_if(F.col(label) == 1).alias("n_pos"),
                                 F.count_if(F.col(label) == 0).alias("n_neg"))


def score_histogram(df: DataFrame, keys: list[str], score: str = "lr_proba", label: str = "label") -> DataFrame:
    """(keys, score) -> pos, neg, materialized: at most one row per distinct score and group."""
    return materialize(df.groupBy(*keys, score).agg(F.count_if(F.col(label) == 1).alias("pos"),
                                                    F.count_if(F.col(label) == 0).alias("neg")))


def _with_descending_cums(hist: DataFrame, keys: list[str], score: str) -> DataFrame:
    """cum_pos / cum_neg: rows scoring at or above each distinct score."""
    return running_totals(hist, keys, score, ["pos", "neg"], descending=True)


def roc_points(df: DataFrame, keys: list[str], score: str = "lr_proba", label: str = "label") -> DataFrame:
    """One row per distinct score (fpr, tpr at ``score >= s``) plus the origin; all points kept."""
    hist = score_histogram(df, keys, score, label)
    totals = hist.groupBy(*keys).agg(F.sum("pos").alias("_tot_p"), F.sum("neg").alias("_tot_n")) \
        .where((F.col("_tot_p") > 0) & (F.col("_tot_n") > 0))
    cums = _with_descending_cums(hist, keys, score).join(F.broadcast(totals), keys)      # one row per group
    points = cums.select(*keys, F.col(score).cast("double").alias("threshold"),
                         (F.col("cum_neg") / F.col("_tot_n")).alias("fpr"),
                         (F.col("cum_pos") / F.col("_tot_p")).alias("tpr"))
    origin = totals.select(*keys, F.lit(None).cast("double").alias("threshold"),
                           F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def auc_from_histogram(hist: DataFrame, keys: list[str], score: str = "lr_proba") -> DataFrame:
    """Exact AUC per group from a (keys, score) -> pos, neg histogram.

    The numerator sum(neg · (2 · pos_above + pos)) is kept in decimal so it is exact and
    cannot overflow; only the final division is floating point. Null when a class is absent.
    """
    cums = _with_descending_cums(hist, keys, score)
    dec = "decimal(38,0)"
    above = (F.col("cum_pos") - F.col("pos")).cast(dec)
    part = F.col("neg").cast(dec) * (above * F.lit(2).cast(dec) + F.col("pos").cast(dec))
    agg = cums.groupBy(*keys).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                  F.sum(part).alias("_num"))
    den = F.lit(2.0) * F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_num").cast("double") / den)
    return agg.select(*keys, F.col("n_pos").cast("bigint").alias("n_pos"),
                      F.col("n_neg").cast("bigint").alias("n_neg"), auc.alias("auc"))


def roc_auc(df: DataFrame, keys: list[str], score: str = "lr_proba", label: str = "label") -> DataFrame:
    """Exact AUC per group: P(pos scores above neg) + ½ P(tie); null when a class is absent."""
    return auc_from_histogram(score_histogram(df, keys, score, label), keys, score)


def approx_roc_auc(df: DataFrame, keys: list[str], score: str = "lr_proba", label: str = "label",
                   cells: int = 1000) -> DataFrame:
    """AUC from scores grouped at ``cells`` quantiles of the negatives' scores, for very large tables.

    A score that is such a quantile keeps a cell of its own, and the scores between two quantiles share one. Only
    pairs in a shared cell count as ties, and it holds about 1 / cells of the negatives. So the error stays
    below 1 / cells however the scores are distributed, and the histogram has at most 2 * cells rows per group.
    """
    fractions = [i / cells for i in range(1, cells)]
    bounds = df.where(F.col(label) == 0).groupBy(*keys).agg(
        F.array_distinct(F.percentile_approx(score, fractions, 10 * cells)).alias("_bounds"))
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(cells.bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(                # binary search
        F.get("_bounds", at + step - 1) < F.col(score), at + step).otherwise(at))
    placed = df.join(F.broadcast(bounds), keys, "left").withColumn("_below", below)  # one row of bounds per group
    own = F.coalesce(F.get("_bounds", F.col("_below")) == F.col(score), F.lit(False))
    return roc_auc(placed.withColumn("_cell", (2 * F.col("_below") + own.cast("int")).cast("double")), keys, "_cell", label)


def grid_index(score):
    """Number of grid cutoffs k/100 (k = 10..89) at or below the score, computed exactly."""
    k0 = F.floor(score * 100).cast("int")
    k = (F.when((k0 + 1).cast("double") / 100 <= score, k0 + 1)
         .when(k0.cast("double") / 100 > score, k0 - 1).otherwise(k0))
    return F.least(F.greatest(k - (GRID_FIRST - 1), F.lit(0)), F.lit(GRID_SIZE))


def _sweep(cells: DataFrame, keys: list[str]) -> DataFrame:
    """The sweep from pos and neg per group and number ``b`` of cutoffs reached: at most 81 rows per group."""
    groups = cells.groupBy(*keys).agg(F.collect_list(F.struct("b", "pos", "neg")).alias("_cells"),
                                      F.sum("pos").alias("_tot_p"), F.sum("neg").alias("_tot_n"))
    each = groups.select("*", F.explode(F.sequence(F.lit(1), F.lit(GRID_SIZE))).alias("b"))

    def reached(name: str):
        return F.aggregate(F.filter("_cells", lambda c: c["b"] >= F.col("b")), F.lit(0).cast("bigint"), lambda n, c: n + c[name])

    out = each.select(*keys, "b", "_tot_p", "_tot_n", reached("pos").alias("tp"), reached("neg").alias("fp")).select(
        *keys, ((F.col("b") + (GRID_FIRST - 1)).cast("double") / 100).alias("threshold"), "tp", "fp",
        (F.col("_tot_p") - F.col("tp")).alias("fn"), (F.col("_tot_n") - F.col("fp")).alias("tn"))
    return out.withColumns({"f1": f_beta(F.col("tp"), F.col("fp"), F.col("fn"), 1.0),
                            "f2": f_beta(F.col("tp"), F.col("fp"), F.col("fn"), 2.0)})


def sweep_from_histogram(hist: DataFrame, keys: list[str], score: str = "lr_proba") -> DataFrame:
    """The same as ``threshold_sweep`` from a (keys, score) -> pos, neg histogram."""
    return _sweep(hist.groupBy(*keys, grid_index(F.col(score)).alias("b")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")), keys)


def threshold_sweep(df: DataFrame, keys: list[str], score: str = "lr_proba", label: str = "label") -> DataFrame:
    """tp, fp, fn, tn, f1, f2 per group at each cutoff k/100, k = 10..89 (80 rows per group).

    Rows are counted per cutoff before they are shuffled: 81 numbers per task and group, whatever the data size.
    """
    return _sweep(df.groupBy(*keys, grid_index(F.col(score)).alias("b")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")), keys)


def best_thresholds(sweep: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, the cutoff with the greatest f1 and the one with the greatest f2 (lowest wins ties)."""
    long = sweep.select(*keys, "threshold", F.lit("best_f1").alias("threshold_type"), F.col("f1").alias("score")) \
        .unionByName(sweep.select(*keys, "threshold", F.lit("best_f2").alias("threshold_type"),
                                  F.col("f2").alias("score")))
    w = Window.partitionBy(*keys, "threshold_type").orderBy(F.col("score").desc(), F.col("threshold").asc())
    return long.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1) \
        .select(*keys, "threshold_type", "threshold", "score")


def evaluation_table(scored: DataFrame, keys: list[str], score: str = "lr_proba", label: str = "label") -> DataFrame:
    """Per group: rows for 'default' (0.5), 'best_f1' and 'best_f2' with AUC, metrics and counts.

    Sweep and AUC both derive from one score histogram; Spark reuses its exchange.
    """
    hist = score_histogram(scored, keys, score, label)
    sweep = sweep_from_histogram(hist, keys, score)
    best = best_thresholds(sweep, keys).select(*keys, "threshold_type", "threshold")
    default = sweep.where(F.col("threshold") == 0.5).select(*keys, F.lit("default").alias("threshold_type"),
                                                            F.col("threshold"))
    chosen = default.unionByName(best)
    rows = chosen.join(sweep.drop("f1", "f2"), keys + ["threshold"])
    rows = rows.withColumns(metric_columns())
    auc = auc_from_histogram(hist, keys, score).select(*keys, "auc")
    return rows.join(auc, keys, "left").select(
        *keys, "threshold_type", "threshold", "auc", "accuracy", "precision", "recall", "f1", "f2",
        "tp", "tn", "fp", "fn")
