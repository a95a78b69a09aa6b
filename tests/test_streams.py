"""Streams of many small files: the table is rewritten once for all that has arrived, and nothing is lost."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F
from scorecraft.session import list_dir
from scorecraft.sources import schemas
from scorecraft.sources.partitioned import PartitionedTable
from scorecraft.sources.versioned import VersionedTable
from scorecraft.streaming import ingest


def deliveries(spark, ids, day):
    """Made-up deliveries, empty but for their keys."""
    keys = {"enrolment_id": F.col("id"), "loaded_at": F.lit(datetime.datetime(2024, 1, day)), "source_file": F.lit(f"day {day}")}
    return spark.range(*ids).select(*[keys.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.ENROLMENTS.fields])


def changes(spark, rows):
    """Made-up outcome changes: (update_id, enrolment_id, day, status)."""
    known = spark.createDataFrame(rows, "update_id bigint, enrolment_id bigint, day int, new_status string")
    known = known.withColumn("changed_at", F.make_timestamp(F.lit(2024), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)))
    return known.select(*[(F.col(f.name) if f.name in known.columns else F.lit("test")).cast(f.dataType).alias(f.name)
                          for f in schemas.STATUS_UPDATES.fields])


def test_outcome_changes_in_many_files_write_the_table_once(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), ingest.with_status_columns(deliveries(spark, (0,), 1)).schema)
    orphans = VersionedTable(spark, str(tmp_path / "orphans"))
    source = str(tmp_path / "status_updates.parquet")

    def run():
        stream = ingest.read_stream(spark, str(tmp_path), "status_updates", schemas.STATUS_UPDATES, 1)
        ingest.stream_status_changes(stream, table, deliveries(spark, (20,), 1), orphans, str(tmp_path / "checkpoint"))
        return {r.enrolment_id: r.service_status for r in table.read().collect() if r.service_status}

    for rows in ([(1, 3, 5, "Quit")], [(2, 3, 4, "Complete"), (3, 99, 1, "Quit")], [(4, 7, 1, "Complete")]):
        changes(spark, rows).coalesce(1).write.mode("append").parquet(source)
    assert run() == {3: "Quit", 7: "Complete"} and table.read().count() == 20
    assert len(list_dir(spark, table.path + "/rows")) == 1
    assert [r.update_id for r in orphans.read().collect()] == [3]
    changes(spark, [(5, 3, 6, "Complete")]).coalesce(1).write.mode("append").parquet(source)
    assert run() == {3: "Complete", 7: "Complete"} == run()              # the last run finds nothing new
    assert len(list_dir(spark, table.path + "/rows")) == 2


def test_small_files_share_a_batch(spark, tmp_path, monkeypatch):
    for day in (1, 2, 3, 4):
        deliveries(spark, (day * 10, day * 10 + 10), day).coalesce(1).write.mode("append").parquet(str(tmp_path / "enrolments.parquet"))

    def batches(name):
        table = PartitionedTable(spark, str(tmp_path / name), schemas.ENROLMENTS)
        ingest.stream_current_enrolments(ingest.read_stream(spark, str(tmp_path), "enrolments", schemas.ENROLMENTS), table,
                                         str(tmp_path / name / "checkpoint"))
        assert table.read().count() == 40
        return len(VersionedTable(spark, table.path + "/log").versions())

    assert batches("one") == 1
    monkeypatch.setattr(ingest, "BATCH_BYTES", 1)                        # large files still come one by one
    assert batches("many") == 4
