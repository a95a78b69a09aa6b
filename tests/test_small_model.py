"""Jobs on a model and rows small enough to work out every result by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from scorecraft.plans import evaluation_jobs, model_scoring, preparation, training_jobs
from scorecraft.sources import schemas
from scorecraft.sources.model_store import save_model_tables
from scorecraft.sources.tables import table_path

# id, credit, market, outcome. Credit above 50 leads to the High segment; a missing one counts as 40.
PEOPLE = [(1, 70, "West", "Complete"), (2, 20, "west", "Quit"), (3, None, "West", "Complete"), (4, 90, "west", "Quit")]
HIGH_YES, HIGH_NO, LOW_YES = 1 / (1 + 2.718281828459045 ** -1), 1 / (1 + 2.718281828459045), 1 / (1 + 2.718281828459045 ** -2)


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory) -> str:
    return write_tiny(spark, str(tmp_path_factory.mktemp("tiny")))


def write_tiny(spark, folder: str, split_threshold: float = 0.5) -> str:
    model = {
        "model_versions": [(1, None, "service_status", "Complete", "Quit", split_threshold, "active", 10)],
        "model_features": [(1, "credit", "continuous", 40.0, None), (1, "market", "categorical", None, "East")],
        "tree_nodes": [(1, 0, None, None, 0, "credit", 50.0, None, 10, 5, None), (1, 1, 0, "left", 1, None, None, None, 5, 1, 0.2),
                       (1, 2, 0, "right", 1, None, None, None, 5, 4, 0.8)],
        "bin_rules": [(1, "High", "credit", "bins", [60.0, 80.0], None, None), (1, "High", "market", "levels", None, ["East", "West"], None),
                      (1, "Low", "credit", "above_median", None, None, 30.0)],
        "scorecard_terms": [(1, "High", "Intercept", None, None, -1.0), (1, "High", "credit_Bin_1", "credit", "Bin_1", 1.0),
                            (1, "High", "market_West", "market", "West", 1.0), (1, "Low", "Intercept", None, None, 0.0),
                            (1, "Low", "credit_AboveMedian", "credit", "AboveMedian", 2.0)],
        "cutoffs": [(1, "High", "best_f1", 0.7), (1, "Low", "best_f1", 0.6)],
    }
    save_model_tables({name: spark.createDataFrame(rows, schemas.MODEL_TABLES[name]) for name, rows in model.items()}, folder)
    late = datetime.datetime(2024, 1, 31, 23, 30, tzinfo=datetime.timezone.utc)
    for table, schema, key in (("applicants", schemas.APPLICANTS, "applicant_id"), ("enrolments", schemas.ENROLMENTS, "enrolment_id")):
        rows = [{key: i, "credit": credit, "market": market, "service_status": status, "loaded_at": late}
                for i, credit, market, status in PEOPLE]
        spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).write.parquet(table_path(folder, table))
    return folder


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_scores_keep_the_original_columns(spark, tiny):
    out = model_scoring.score_applicant_files(spark, tiny)
    rows = {r.applicant_id: r for r in out.collect()}
    assert {i: (r.credit, r.market, r.segment, r.prediction) for i, r in rows.items()} == {
        1: (70, "West", "High", 1), 2: (20, "west", "Low", 0), 3: (None, "West", "Low", 1), 4: (90, "west", "High", 0)}
    assert [rows[i].lr_proba for i in (1, 2, 3, 4)] == pytest.approx([HIGH_YES, 0.5, LOW_YES, HIGH_NO])


def test_applicants_get_their_own_segments_variables(spark, tiny):
    assert found(model_scoring.align_features(spark, tiny), "applicant_id", "variable", "value") == [
        (1, "credit_Bin_1", 1), (1, "market_West", 1), (2, "credit_AboveMedian", 0), (3, "credit_AboveMedian", 1),
        (4, "credit_Bin_1", 0), (4, "market_West", 0)]


def test_union_has_all_variables_for_every_row(spark, tiny):
    out = found(model_scoring.union_segments(spark, tiny), "enrolment_id", "label", "variable", "value")
    assert len(out) == 12 and [x for x in out if x[3]] == [
        (1, 1, "credit_Bin_1", 1), (1, 1, "market_West", 1), (3, 1, "credit_AboveMedian", 1)]


def test_unseen_levels_go_by_exact_text(spark, tiny):
    assert found(model_scoring.unseen_levels_report(spark, tiny), "segment", "feature", "value", "n") == [("High", "market", "west", 1)]


def test_evaluation_and_advice(spark, tiny):
    out = evaluation_jobs.evaluation_table(spark, tiny)
    assert found(out, "segment", "threshold_type", "threshold", "auc", "accuracy", "tp", "tn", "fp", "fn") == [
        ("High", "best_f1", 0.27, 1.0, 1.0, 1, 1, 0, 0), ("High", "best_f2", 0.27, 1.0, 1.0, 1, 1, 0, 0),
        ("High", "default", 0.5, 1.0, 1.0, 1, 1, 0, 0), ("Low", "best_f1", 0.51, 1.0, 1.0, 1, 1, 0, 0),
        ("Low", "best_f2", 0.51, 1.0, 1.0, 1, 1, 0, 0), ("Low", "default", 0.5, 1.0, 0.5, 1, 0, 1, 0)]
    assert found(evaluation_jobs.threshold_advice(spark, tiny), "segment", "best_f1_threshold", "predicted_positive",
                 "best_f2_threshold", "recall") == [("High", 0.27, 1, 0.27, 1.0), ("Low", 0.51, 1, 0.51, 1.0)]


def test_monitoring_goes_by_utc_month(spark, tiny):
    month = datetime.date(2024, 1, 1)
    assert found(evaluation_jobs.auc_by_load_month(spark, tiny), "load_month", "segment", "n", "positive_rate", "auc") == [
        (month, "High", 2, 0.5, 1.0), (month, "Low", 2, 0.5, 1.0)]


def test_feature_types_count_filled_values(spark, tiny):
    out = preparation.feature_types(spark, tiny).where(F.col("feature").isin("credit", "market", "gender"))
    assert found(out, "segment", "feature", "role", "n_distinct") == [
        (s, f, "categorical", n) for s in ("High", "Low") for f, n in (("credit", 2), ("gender", 0), ("market", 2))]


def test_all_jobs_use_the_stored_split_threshold(spark, tmp_path):
    """No leaf reaches the threshold, though one has a higher rate than the root."""
    folder = write_tiny(spark, str(tmp_path), split_threshold=0.9)
    for job in (model_scoring.segment_split, model_scoring.segment_summary, model_scoring.resource_allocation, model_scoring.write_stage_tables,
                model_scoring.above_median_flag, training_jobs.approx_quantile_cuts):
        assert {r.segment for r in job(spark, folder).collect()} == {"Low"}, job.__name__
    assert model_scoring.apply_bins(spark, folder).collect() == [] == model_scoring.dummies_drop_first(spark, folder).collect()
    # Few distinct values make every feature categorical, so there is nothing to cut.
    assert training_jobs.supervised_cuts(spark, folder).collect() == [] == training_jobs.median_cut_fallback(spark, folder).collect()


def test_training_on_a_table_with_other_columns(spark, tmp_path):
    """Made-up subscriptions: those with many idle days churn, unless they pay automatically."""
    rows = [(i, "Churned" if (i % 40 > 25) != (i % 5 == 0) else "Renewed", i % 40 if i % 7 else None, i % 2 == 0, i % 3, 1.5) for i in range(600)]
    rows += [(-1, "Paused", 3, True, 1, 1.5), (-2, None, 3, None, None, None)]
    frame = spark.createDataFrame(rows, "subscription_id bigint, outcome string, idle_days int, autopay boolean, contract_years int, monthly_fee double")
    frame.selectExpr("*", "1L as account_id", "date'2024-01-01' as started_on", "5L as months_active").write.parquet(table_path(str(tmp_path), "subscriptions"))
    out = {r.segment: r for r in training_jobs.train_other_table(spark, str(tmp_path)).collect()}
    assert sum(r.n for r in out.values()) == 600
    assert sum(r.positives for r in out.values()) == sum(r[1] == "Churned" for r in rows)
    assert out["High"].positives / out["High"].n > out["Low"].positives / out["Low"].n
    with pytest.raises(ValueError, match="outcome"):
        schemas.describe(frame.drop("outcome").schema, "outcome", "a", "b", [])
    assert schemas.describe(frame.schema, "outcome", "a", "b", ["subscription_id"]).numeric == ("idle_days", "contract_years", "monthly_fee")
