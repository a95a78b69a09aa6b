"""Jobs around training: the tree, segments, bins, scorecard fits and the comparison reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.functions.metrics import auc_grade
from scorecraft.operators.binning import approx_quantile_cuts as quantile_cuts
from scorecraft.operators.binning import supervised_cuts as learn_cuts
from scorecraft.operators.binning import with_median_fallback
from scorecraft.operators.cleaning import labelled, numeric_long
from scorecraft.operators.encoding import indicators_long
from scorecraft.operators.scoring import Scorer
from scorecraft.operators.tree import tree_table
from scorecraft.plans import common
from scorecraft.plans import training as tr
from scorecraft.session import fresh_path
from scorecraft.sources import schemas
from scorecraft.sources.tables import table_path


# -- tree and segments --------------------------------------------------------------------------
def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, _, _ = tr.clean_rows(common.enrolments(spark, data_dir))
    return clean


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact Gini segmentation tree of the clean labelled rows, one row per node."""
    clean = _clean(spark, data_dir)
    return tree_table(spark, tr.grow_tree(clean))


def approx_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segmentation tree with numeric cuts limited to approximate quantile edges (32 per feature)."""
    clean = _clean(spark, data_dir)
    return tree_table(spark, tr.grow_tree(clean, approx=True))


def segment_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tree, give each clean row its leaf probability and split rows into High and Low.

    Rows are written partitioned by segment; the tree and split threshold are stored as model tables.
    """
    clean, med, mode = tr.clean_rows(common.enrolments(spark, data_dir))
    cont, _ = tr.split_roles(clean)
    tree = tr.grow_tree(clean)
    model = tr.tree_model(tree, 1, tr.fill_specs(med, mode, cont))
    router = Scorer(model, "exact")
    rows = router.with_tree(router.with_filled(clean)).select("enrolment_id", "loaded_at", "dt_proba", "segment")
    base = fresh_path(spark, "segments")
    rows.write.partitionBy("segment").parquet(base + "/rows")
    from scorecraft.operators.tree import stored_nodes
    from scorecraft.sources import schemas as sc
    spark.createDataFrame(stored_nodes(tree, 1), sc.TREE_NODES).write.parquet(base + "/tree_nodes")
    spark.createDataFrame([(1, None, sc.LABEL_COLUMN, sc.POSITIVE_VALUE, sc.NEGATIVE_VALUE, model.split_threshold,
                            "draft", tree.nodes[""].n)], sc.MODEL_VERSIONS) \
        .write.parquet(base + "/model_versions")
    return spark.read.parquet(base + "/rows").select("enrolment_id", "loaded_at", "dt_proba", "segment")


# -- bins -------------------------------------------------------------------------------------
def _segmented_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows routed by the active model's tree and split threshold."""
    clean = _clean(spark, data_dir)
    scorer = Scorer(common.active_model(spark, data_dir))
    return scorer.with_tree(scorer.with_filled(clean))


def _continuous_long(segmented: DataFrame) -> DataFrame:
    roles = tr.continuous_features(segmented, keys=["segment"])
    long = numeric_long(segmented, schemas.NUMERIC_FEATURES, ["segment", tr.LABEL]) \
        .withColumnRenamed("column_name", "feature")
    return long.join(F.broadcast(roles), ["segment", "feature"])


def _learned_cuts(spark: SparkSession, data_dir: str, max_bins: int) -> DataFrame:
    """Cuts per segment and continuous feature; rows are cleaned and routed once for all passes of the search."""
    segmented = _segmented_clean(spark, data_dir).select("segment", tr.LABEL, *schemas.NUMERIC_FEATURES)
    segmented = segmented.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        long = _continuous_long(segmented)
        return with_median_fallback(learn_cuts(long, max_bins, 50, tr.LABEL), long)      # local tables of a few rows
    finally:
        segmented.unpersist()


def supervised_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to four cuts per segment and continuous feature from a best-first one-feature Gini tree."""
    return _learned_cuts(spark, data_dir, 5).select("segment", "feature", "cuts")


def median_cut_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous features of a segment with no legal supervised split, cut once at the median."""
    one_split = _learned_cuts(spark, data_dir, 2)        # one search tells whether any split is legal
    return one_split.where("fallback").select("segment", "feature", F.col("median").alias("cut"))


def approx_quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quintile cuts per segment of credit, age and annual income (raw, non-null values)."""
    rows, _ = common.routed_enrolments(spark, data_dir, labelled_only=True)
    long = numeric_long(rows, schemas.CONTINUOUS_CANDIDATES, ["segment"]).withColumnRenamed("column_name", "feature")
    return quantile_cuts(long)


def segment_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn per-segment roles, cuts and levels; write each segment's 0/1 matrix; return the rules."""
    res = tr.trained(spark, data_dir)
    model = res.model
    scorer = Scorer(model, "exact")
    clean = _clean(spark, data_dir)
    encoded = scorer.with_encodings(scorer.with_tree(scorer.with_filled(clean)))
    base = fresh_path(spark, "design_matrix")
    # Long form (one row per row and indicator): level texts may differ only in case.
    variables = {seg: tr.segment_variables(model, seg) for seg in model.segments()}
    indicators_long(encoded, ["segment", "enrolment_id", "loaded_at", tr.LABEL], variables) \
        .write.partitionBy("segment").parquet(base)
    return res.tables["rules"]


# -- scorecard fits ---------------------------------------------------------------------------
def _active_encoded(spark: SparkSession, data_dir: str):
    rows, scorer = common.scored_enrolments(spark, data_dir, threshold_type=None)
    return rows, scorer


def segment_logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One L2 logistic scorecard per segment on the active model's stored encoding."""
    rows, scorer = _active_encoded(spark, data_dir)
    terms = tr.fit_segment_logits(rows.withColumnRenamed("label", tr.LABEL), scorer.model)
    out = spark.createDataFrame([(t.segment, t.variable, t.coefficient) for ts in terms.values() for t in ts],
                                "segment string, variable string, coefficient double")
    base = fresh_path(spark, "fits", "segment_logit")
    out.write.parquet(base + "/coefficients")
    spark.createDataFrame([(scorer.model.model_id, t.segment, t.variable, t.feature, t.level, t.coefficient)
                           for ts in terms.values() for t in ts], schemas.SCORECARD_TERMS) \
        .write.parquet(base + "/scorecard_terms")
    return spark.read.parquet(base + "/coefficients")


def pooled_logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One L2 logistic model on both segments stacked over the union of their scorecard variables."""
    rows, scorer = _active_encoded(spark, data_dir)
    model = scorer.model
    variables, owners = {}, {}
    for seg, terms in model.terms.items():
        for t in terms:
            if t.variable != "Intercept" and t.feature is not None:
                variables[t.variable] = (t.variable, t.feature, t.level)
                owners.setdefault(t.variable, []).append(seg)
    var_list = [variables[v] for v in sorted(variables)]
    fit = tr.fit_pooled_logit(rows, var_list, owners)
    if fit is None:
        return spark.createDataFrame([], "variable string, coefficient double")
    data = [("Intercept", fit.intercept)] + [(v[0], fit.coefficients[f"_x{i}"]) for i, v in enumerate(var_list)]
    return spark.createDataFrame(data, "variable string, coefficient double")


# -- whole runs and reports -------------------------------------------------------------------
def train_segmented_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training run; returns the new model's evaluation (segment × cutoff type)."""
    return tr.trained(spark, data_dir).tables["evaluation"]


def train_other_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on yearly software subscriptions that churn or renew; feature roles come from the table's own columns."""
    raw = spark.read.parquet(table_path(data_dir, "subscriptions"))
    table = schemas.describe(raw.schema, "outcome", "Churned", "Renewed", ["subscription_id", "account_id", "started_on", "months_active"])
    return segment_quality(tr.train(spark, raw, fresh_path(spark, "training", "subscriptions"), table))


def segment_quality(res: tr.TrainingResult) -> DataFrame:
    """Rows, positive rows and the scorecard's AUC per segment of a trained model (null where a segment has one label)."""
    sizes = res.tables["segments"].groupBy("segment").agg(F.count("*").alias("n"), F.sum(tr.LABEL).cast("bigint").alias("positives"))
    auc = res.tables["evaluation"].where("threshold_type = 'default'").select("segment", "auc")
    return sizes.join(F.broadcast(auc), "segment", "left")


def _comparison(res: tr.TrainingResult) -> DataFrame:
    seg = res.tables["evaluation"]
    sizes = res.tables["segments"].groupBy("segment").agg(
        F.count(F.lit(1)).alias("sample_size"), F.avg(tr.LABEL).alias("positive_rate"))
    two = seg.join(sizes, "segment").withColumnRenamed("segment", "approach")
    pooled = res.tables.get("pooled_evaluation")
    cols = ["approach", "threshold_type", "threshold", "auc", "accuracy", "precision", "recall", "f1", "f2",
            "sample_size", "positive_rate"]
    out = two.select(*cols)
    if pooled is not None:
        all_rows = res.tables["segments"].agg(F.count(F.lit(1)).alias("sample_size"),
                                              F.avg(tr.LABEL).alias("positive_rate"))
        out = out.unionByName(pooled.crossJoin(all_rows).select(*cols))
    return out


def approach_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """High, Low and pooled models at default, best-F1 and best-F2 cutoffs, with size and positive rate."""
    return _comparison(tr.trained(spark, data_dir))


def _recommendation(comparison: DataFrame) -> DataFrame:
    at = comparison.where(F.col("threshold_type") == "best_f1")
    seg = F.col("approach") != "Pooled"
    agg = at.agg(F.avg(F.when(seg, F.col("auc"))).alias("two_stage_mean_auc"),
                 F.avg(F.when(seg, F.col("f1"))).alias("two_stage_mean_f1"),
                 F.max(F.when(~seg, F.col("auc"))).alias("pooled_auc"),
                 F.max(F.when(~seg, F.col("f1"))).alias("pooled_f1"))
    wins = (F.col("two_stage_mean_auc") > F.col("pooled_auc")) & (F.col("two_stage_mean_f1") > F.col("pooled_f1"))
    return agg.withColumn("recommendation", F.when(wins, "two_stage").otherwise("pooled"))


def approach_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-stage only if its segments' mean AUC and mean F1 both beat the pooled model at best-F1.

    This compares within-segment AUC with pooled AUC, which gives the segmentation itself no
    credit; the pooled model therefore often wins even when the tree helps.
    """
    return _recommendation(_comparison(tr.trained(spark, data_dir)))


def insight_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report's result tables (summary, drivers, warnings, grades, allocation, advice,
    recommendation) for the newly trained model; returns their names, row counts and paths."""
    res = tr.trained(spark, data_dir)
    seg = res.tables["segments"]
    whole = Window.partitionBy()
    summary = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), F.avg(tr.LABEL).alias("positive_rate"),
                                         F.avg("dt_proba").alias("mean_proba"))
    summary = summary.withColumns({
        "share": F.col("n") / F.sum("n").over(whole),
        "rate_gap": F.max("positive_rate").over(whole) - F.min("positive_rate").over(whole)})
    terms = res.tables["scorecard_terms"].where(F.col("variable") != "Intercept")
    rank = Window.partitionBy("segment").orderBy(F.abs("coefficient").desc(), F.col("variable"))
    drivers = terms.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= 5).select(
        "segment", "rank", "variable", "coefficient",
        F.when(F.col("coefficient") > 0, "protective").otherwise("risk").alias("role"))
    rules = res.tables["bin_rules"].select("segment", "feature", F.when(F.col("kind") == "bins", F.col("cuts"))
                                           .when(F.col("kind") == "above_median", F.array("median")).alias("cut_points"))
    warnings = res.tables["iv"].where(F.col("rank") <= 5).join(rules, ["segment", "feature"], "left")
    evaluation = res.tables["evaluation"]
    grades = evaluation.where(F.col("threshold_type") == "default").select(
        "segment", "auc", auc_grade(F.col("auc")).alias("grade"))
    allocation = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("n"),
                                            F.count_if(F.col(tr.LABEL) == 0).cast("double").alias("at_risk"))
    allocation = allocation.withColumns({
        "resource_share": F.col("at_risk") / F.sum("at_risk").over(whole),
        "expected_recovery": F.when(F.col("segment") == "Low", F.lit(0.3) * F.col("at_risk"))})
    f1 = evaluation.where(F.col("threshold_type") == "best_f1").select(
        "segment", F.col("threshold").alias("best_f1_threshold"), (F.col("tp") + F.col("fp")).alias("predicted_positive"))
    f2 = evaluation.where(F.col("threshold_type") == "best_f2").select(
        "segment", F.col("threshold").alias("best_f2_threshold"), "recall")
    advice = f1.join(f2, "segment", "full")
    recommendation = _recommendation(_comparison(res))
    base = fresh_path(spark, "report")
    out = []
    for name, df in [("segment_summary", summary), ("top_drivers", drivers), ("warning_indicators", warnings),
                     ("auc_grades", grades), ("resource_allocation", allocation), ("threshold_advice", advice),
                     ("recommendation", recommendation)]:
        path = f"{base}/{name}"
        df.write.parquet(path)
        out.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(out, "table_name string, n_rows bigint, path string")


def retrain_after_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late outcome changes to current enrolments, retrain and return the new evaluation."""
    return tr.trained(spark, data_dir, source="corrected").tables["evaluation"]
