"""Inputs shared by the jobs: validated tables of a data folder and the active stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorecraft.operators.cleaning import labelled
from scorecraft.operators.scoring import Scorer
from scorecraft.sources.model_store import StoredModel, load_model, read_model_tables
from scorecraft.sources.tables import read_input


def enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "enrolments")


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "applicants")


def status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "status_updates")


def model_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_model_tables(spark, data_dir)


def active_model(spark: SparkSession, data_dir: str) -> StoredModel:
    return load_model(model_tables(spark, data_dir))


def scored_enrolments(spark: SparkSession, data_dir: str, segment_rule: str = "threshold",
                      labelled_only: bool = True, threshold_type: str | None = "best_f1",
                      model: StoredModel | None = None) -> tuple[DataFrame, Scorer]:
    """Enrolment rows (repeats kept) filled, routed, encoded and scored by the active model."""
    model = model or active_model(spark, data_dir)
    scorer = Scorer(model, segment_rule)
    rows = enrolments(spark, data_dir)
    rows = labelled(rows) if labelled_only else rows
    return scorer.score(rows, threshold_type), scorer


def routed_enrolments(spark: SparkSession, data_dir: str, segment_rule: str = "threshold",
                      labelled_only: bool = False, model: StoredModel | None = None) -> tuple[DataFrame, Scorer]:
    """Enrolment rows with leaf_id, dt_proba and segment only (no scorecard)."""
    model = model or active_model(spark, data_dir)
    scorer = Scorer(model, segment_rule)
    rows = enrolments(spark, data_dir)
    rows = labelled(rows) if labelled_only else rows
    return scorer.with_tree(scorer.with_filled(rows)), scorer
