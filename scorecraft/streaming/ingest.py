"""Structured Streaming jobs: deliveries into the current table, outcome changes, and scoring.

Progress lives in a checkpoint folder, so a stopped job restarts where it left off. Each batch of an upsert is
first written to a log, as version ``batch_id``; a replayed batch writes the same version again. Version ``k`` of the
:class:`PartitionedTable` holds all batches below ``k``. A run over what has arrived merges its batches into the table
at once when it ends, so the table is rewritten once however many batches there are; a run that goes on merges after
each batch. Whatever an interrupted run left in the log is merged by the next one, so nothing is lost or applied twice.
Latest-wins merges do not depend on arrival order, so late rows are never dropped (no watermark is needed or used).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.operators.merging import (current_rows, newer_status, orphan_updates, winning_updates,
                                          with_status_columns)
from scorecraft.operators.scoring import Scorer
from scorecraft.session import is_dir
from scorecraft.sources.model_store import StoredModel
from scorecraft.sources.partitioned import PartitionedTable
from scorecraft.sources.versioned import VersionedTable


BATCH_BYTES = 1 << 30                  # input of a batch: work for many cores, and what a stopped run repeats at most


def read_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``<table>.parquet`` (a file or a folder of files) in ``folder``.

    A batch takes ``files_per_batch`` files, by default as many as make up :data:`BATCH_BYTES`.
    """
    # By default files older than a week when the stream starts would be left out; late files count here.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    reader = reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _run(writer, available_now: bool = True):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _through_log(stream: DataFrame, log: VersionedTable, merge: Callable[[], None], checkpoint: str, available_now: bool):
    """Write each batch to ``log``; ``merge`` takes over what is new there."""

    def add(batch: DataFrame, batch_id: int) -> None:
        log.commit(batch, batch_id)
        if not available_now:
            merge()

    query = _run(stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), available_now)
    if available_now:
        merge()
    return query


def stream_current_enrolments(deliveries: DataFrame, table: PartitionedTable, checkpoint: str,
                              available_now: bool = True, buckets: int = 8):
    """Upsert a stream of deliveries into ``table`` (latest ``loaded_at`` per enrolment wins)."""
    log = VersionedTable(table.spark, table.path + "/log")

    def merge() -> None:
        if new := log.read_from(table.versions.latest_version() or 0, deliveries.schema):
            batches, last = new
            table.upsert(batches, "enrolment_id", lambda rows: current_rows(batches, rows), last + 1, buckets)

    return _through_log(deliveries, log, merge, checkpoint, available_now)


def stream_status_changes(updates: DataFrame, table: PartitionedTable, current: DataFrame, orphans: VersionedTable,
                          checkpoint: str, available_now: bool = True, buckets: int = 8):
    """Upsert outcome changes from a stream into the enrolment table, which begins with the ``current`` rows.

    Each version of ``orphans`` holds the changes without an enrolment that came after the version before it.
    """
    log = VersionedTable(table.spark, table.path + "/log")

    def merge() -> None:
        version = table.versions.latest_version()
        new = log.read_from(version or 0, updates.schema)
        if new or version is None:
            batches, last = new or (table.spark.createDataFrame([], updates.schema), -1)
            table.upsert(batches, "enrolment_id", lambda rows: newer_status(
                with_status_columns(current) if version is None else rows, winning_updates(batches)), last + 1, buckets)
        if new := log.read_from(orphans.latest_version() or 0, updates.schema):
            batches, last = new
            orphans.commit(orphan_updates(batches, table.read()), last + 1)

    return _through_log(updates, log, merge, checkpoint, available_now)


def stream_scores(applicants: DataFrame, model: StoredModel, output: str, checkpoint: str,
                  available_now: bool = True):
    """Append best-F1 scores of streamed applicants to a Parquet folder (exactly once per row)."""
    scored = Scorer(model, "threshold").score(applicants)
    out = scored.select("applicant_id", "batch_id", "arrived_at", "segment", "dt_proba", "lr_proba",
                        F.col("prediction").cast("int").alias("prediction"))
    writer = out.writeStream.format("parquet").option("path", output) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    return _run(writer, available_now)
