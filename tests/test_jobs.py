"""Jobs end to end on the small tables: validated reads, upserts, streams, model storage, training."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from scorecraft.plans import model_scoring, preparation, training_jobs
from scorecraft.sources import schemas
from scorecraft.sources.model_store import ModelNotFound, load_model, read_model_tables
from scorecraft.sources.tables import SchemaMismatch, read_table, table_path
from tests.conftest import as_bag


def test_csv_read_equals_parquet_read(spark, small_dir, tmp_path):
    pq = read_table(spark, table_path(small_dir, "enrolments"), schemas.ENROLMENTS)
    out = str(tmp_path / "enrolments_csv")
    pq.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false") \
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(out)
    back = read_table(spark, out, schemas.ENROLMENTS, fmt="csv")
    # CSV cannot tell an empty text from a missing one; both read back as null.
    blank_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in pq.dtypes]
    assert as_bag(back.collect()) == as_bag(pq.select(blank_to_null).collect())


def test_csv_value_that_does_not_parse_names_the_column(spark, tmp_path):
    path = str(tmp_path / "bad.csv")
    header = ",".join(f.name for f in schemas.ENROLMENTS.fields)
    # A made-up delivery whose credit is text.
    row = ["1", "2", "2024-01-01", "3", "2024", "1", "A", "lots", "30", "1.5", "N", "Western", "N",
           "Monthly", "F", "No", "Single", "0", "1", "Quit", "2024-01-02T00:00:00Z", "/landing/x.csv"]
    with open(path, "w") as fh:
        fh.write(header + "\n" + ",".join(row) + "\n")
    with pytest.raises(SchemaMismatch, match="credit"):
        read_table(spark, path, schemas.ENROLMENTS, fmt="csv")


def test_parquet_missing_column_names_it(spark, small_dir, tmp_path):
    out = str(tmp_path / "short")
    spark.read.parquet(table_path(small_dir, "enrolments")).drop("age").write.parquet(out)
    with pytest.raises(SchemaMismatch, match="age"):
        read_table(spark, out, schemas.ENROLMENTS)


def test_training_drop_requires_identifier_columns(spark, small_dir):
    from scorecraft.operators.cleaning import drop_columns
    df = spark.read.parquet(table_path(small_dir, "enrolments")).drop("cust_id")
    with pytest.raises(ValueError, match="cust_id"):
        drop_columns(df, strict=True)
    assert "enrolment_id" not in drop_columns(df.drop("enrolment_id"), strict=False).columns


def test_model_roundtrip_scores_equal_original(spark, small_dir):
    original = model_scoring.score_applicants(spark, small_dir)
    reloaded = model_scoring.model_tables_roundtrip(spark, small_dir)
    assert as_bag(original.collect()) == as_bag(reloaded.collect())


def test_loading_without_active_model_fails(spark, small_dir):
    tables = read_model_tables(spark, small_dir)
    tables["model_versions"] = tables["model_versions"].withColumn("status", F.lit("retired"))
    with pytest.raises(ModelNotFound):
        load_model(tables)


def test_model_without_cutoffs_uses_half(spark, small_dir):
    tables = read_model_tables(spark, small_dir)
    tables["cutoffs"] = tables["cutoffs"].limit(0)
    model = load_model(tables)
    assert all(model.cutoff(s) == 0.5 for s in ("High", "Low"))


def test_quarantine_keeps_repeats_and_only_unmapped(spark, small_dir):
    q = preparation.quarantine_unlabelled_enrolments(spark, small_dir)
    statuses = {r.service_status for r in q.select("service_status").distinct().collect()}
    assert "Complete" not in statuses and "Quit" not in statuses


def test_training_run_writes_a_usable_model(spark, small_dir):
    from scorecraft.plans import training as tr
    res = tr.trained(spark, small_dir)
    ev = res.tables["evaluation"]
    assert {r.threshold_type for r in ev.collect()} == {"default", "best_f1", "best_f2"}
    model = load_model(read_model_tables(spark, res.model_dir))
    assert model.nodes and model.rules and model.terms
    for leaf in model.leaves():
        if leaf.node_id != 0:
            assert leaf.n >= 50
    comparison = training_jobs.approach_comparison(spark, small_dir)
    assert comparison.count() == 9
    assert training_jobs.approach_recommendation(spark, small_dir).first().recommendation in ("pooled", "two_stage")


def test_a_named_csv_file_is_scored_to_a_chosen_folder(spark, small_dir, tmp_path):
    rows = read_table(spark, table_path(small_dir, "applicants"), schemas.APPLICANTS).drop("channel", "arrived_at")
    path, out = str(tmp_path / "new.csv"), str(tmp_path / "scored")
    rows.withColumns({"note": F.lit("x"), "segment": F.lit("old")}) \
        .write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    scored = model_scoring.score_file(spark, small_dir, path, out, cutoff=0.0)
    assert {r.note for r in scored.collect()} == {"x"} and {r.prediction for r in scored.collect()} == {1}
    keep = ["applicant_id", "segment", "lr_proba"]
    expected = model_scoring.score_applicants(spark, small_dir).select(keep)
    assert as_bag(scored.withColumn("applicant_id", F.col("applicant_id").cast("bigint")).select(keep).collect()) == as_bag(expected.collect())
    with pytest.raises(Exception, match="already exists"):               # nothing is replaced
        model_scoring.score_file(spark, small_dir, path, out)


def test_stage_tables_hold_the_last_run_only(spark, small_dir):
    first = model_scoring.write_stage_tables(spark, small_dir).count()
    assert model_scoring.write_stage_tables(spark, small_dir).count() == first
