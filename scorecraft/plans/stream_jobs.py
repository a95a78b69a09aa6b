"""Streaming jobs run to completion over what has arrived (trigger ``availableNow``).

Each job keeps its checkpoint and output under the shared folder, keyed by the input folder,
so running it again resumes from saved progress instead of starting over. A batch holds as many files as all
cores can share (``ingest.BATCH_BYTES``), or ``files_per_batch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorecraft.operators.merging import current_rows, with_status_columns
from scorecraft.plans import common
from scorecraft.session import input_state, stage_path
from scorecraft.sources import schemas
from scorecraft.sources.partitioned import PartitionedTable, buckets_for
from scorecraft.sources.tables import table_path
from scorecraft.sources.versioned import VersionedTable, input_key
from scorecraft.streaming import ingest


def _base(spark: SparkSession, name: str, data_dir: str) -> str:
    return stage_path(spark, "streams", name, input_key(data_dir))


def _buckets(files: tuple) -> int:
    return buckets_for(sum(size for _, size, _ in files))


def stream_enrolment_deliveries(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream enrolment deliveries into the current-enrolment table and return the table."""
    base = _base(spark, "enrolment_table", data_dir)
    table = PartitionedTable(spark, base + "/table", schemas.ENROLMENTS)
    source = ingest.read_stream(spark, data_dir, "enrolments", schemas.ENROLMENTS, files_per_batch)
    ingest.stream_current_enrolments(source, table, base + "/checkpoint",
                                     buckets=_buckets(input_state(spark, table_path(data_dir, "enrolments"))))
    return table.read()


def stream_status_updates(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream outcome changes into the enrolment table by id; changes without an enrolment go to a side table.

    The table starts from the current enrolments. After new deliveries a new one starts, and all changes are
    read again, since some of them may belong to enrolments that have only now arrived.
    """
    deliveries = input_state(spark, table_path(data_dir, "enrolments"))
    base = _base(spark, "status_table", data_dir) + "/" + input_key(repr(deliveries))
    table = PartitionedTable(spark, base + "/table", with_status_columns(
        spark.createDataFrame([], schemas.ENROLMENTS)).schema)
    source = ingest.read_stream(spark, data_dir, "status_updates", schemas.STATUS_UPDATES, files_per_batch)
    ingest.stream_status_changes(source, table, current_rows(common.enrolments(spark, data_dir)),
                                 VersionedTable(spark, base + "/orphans"), base + "/checkpoint", buckets=_buckets(deliveries))
    return table.read().select("enrolment_id", "service_status", "status_changed_at", "status_source")


def stream_score_applicants(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Score applicants as they arrive with the active model, appending to a scored folder."""
    base = _base(spark, "scored_applicants", data_dir)
    model = common.active_model(spark, data_dir)
    source = ingest.read_stream(spark, data_dir, "applicants", schemas.APPLICANTS, files_per_batch)
    ingest.stream_scores(source, model, base + "/output", base + "/checkpoint")
    return spark.read.parquet(base + "/output").select(
        "applicant_id", "batch_id", "arrived_at", "segment", "dt_proba", "lr_proba", "prediction")
