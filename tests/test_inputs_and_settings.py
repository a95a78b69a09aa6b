"""Files with differing columns, late stream files, user cutoffs, changed inputs and deep trees."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.operators.scoring import Scorer
from scorecraft.plans import common, evaluation_jobs
from scorecraft.session import input_state
from scorecraft.sources.tables import SchemaMismatch, read_table
from scorecraft.streaming.ingest import read_stream

SCHEMA = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])


def test_parquet_file_without_a_column_fails(spark, tmp_path):
    folder = str(tmp_path / "t.parquet")
    spark.createDataFrame([(1, "x")], SCHEMA).write.parquet(folder)
    assert read_table(spark, folder, SCHEMA).collect() == [(1, "x")]
    spark.createDataFrame([(2,)], "a bigint").write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="column.*b"):
        read_table(spark, folder, SCHEMA)


def test_csv_columns_go_by_name_and_quotes_may_be_doubled(spark, tmp_path):
    folder = tmp_path / "t.csv"
    folder.mkdir()
    (folder / "1.csv").write_text('a,b\n1,"say ""hi"", now"\n')
    (folder / "2.csv").write_text("b,a\nx,2\n")
    assert sorted(read_table(spark, str(folder), SCHEMA, "csv").collect()) == [(1, 'say "hi", now'), (2, "x")]


def test_streams_read_files_of_any_age(spark, tmp_path):
    folder = tmp_path / "t.parquet"
    spark.createDataFrame([(1, "new")], SCHEMA).coalesce(1).write.parquet(str(folder))
    spark.createDataFrame([(2, "old")], SCHEMA).coalesce(1).write.parquet(str(tmp_path / "old"))
    (old,) = (tmp_path / "old").glob("part-*.parquet")
    target = folder / "part-old.parquet"
    target.write_bytes(old.read_bytes())
    os.utime(target, (time.time() - 30 * 86400,) * 2)
    query = (read_stream(spark, str(tmp_path), "t", SCHEMA).writeStream.format("memory").queryName("any_age")
             .option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(r.a for r in spark.table("any_age").collect()) == [1, 2]


def test_cutoffs_by_name_number_and_segment(spark, small_dir):
    scorer = Scorer(common.active_model(spark, small_dir), "threshold")
    rows = spark.createDataFrame([("High",), ("Low",)], "segment string")
    of = lambda cutoff: [r.c for r in rows.select(scorer.cutoff_expr(cutoff).alias("c")).collect()]
    assert of(0.3) == [0.3, 0.3]
    assert of({"High": 0.26}) == [0.26, 0.5]
    assert of("best_f1") == [scorer.model.cutoffs["High", "best_f1"], scorer.model.cutoffs["Low", "best_f1"]]
    with pytest.raises(KeyError, match="no cutoff named"):
        of("best")


def test_input_state_changes_with_new_files(spark, tmp_path):
    folder = str(tmp_path / "t.parquet")
    spark.createDataFrame([(1, "x")], SCHEMA).write.parquet(folder)
    before = input_state(spark, folder)
    assert before == input_state(spark, folder)
    spark.createDataFrame([(2, "y")], SCHEMA).write.mode("append").parquet(folder)
    assert before != input_state(spark, folder)


def test_calibration_counts_every_scored_row_once(spark, small_dir):
    out = evaluation_jobs.calibration_by_decile(spark, small_dir).collect()
    rows, _ = common.scored_enrolments(spark, small_dir, threshold_type=None)
    scores = {}
    for r in rows.select("segment", F.round("lr_proba", 9).alias("s"), "label").collect():
        scores.setdefault(r.segment, []).append((r.s, r.label))
    expected = {}
    for segment, own in scores.items():
        own.sort()
        lower = {}
        for i, (s, _) in enumerate(own):
            lower.setdefault(s, i)
        for s, label in own:
            n, c = expected.get((segment, 1 + 10 * lower[s] // len(own)), (0, 0))
            expected[segment, 1 + 10 * lower[s] // len(own)] = (n + 1, c + label)
    assert {(r.segment, r.decile): (r.n, round(r.observed_rate * r.n)) for r in out} == expected


def jobs_of(spark, name, action):
    spark.sparkContext.setJobGroup(name, name)
    try:
        action()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_many_files_are_checked_together(spark, tmp_path):
    counts = []
    for n in (5, 40):
        folder = str(tmp_path / f"{n}.parquet")
        spark.createDataFrame([(i, "x") for i in range(n)], SCHEMA).repartition(n, "a").write.option("maxRecordsPerFile", 1).parquet(folder)
        counts.append(jobs_of(spark, f"open {n}", lambda: read_table(spark, folder, SCHEMA)))
    assert counts[0] == counts[1] <= 5


def test_csv_files_are_split_unless_quotes_hold_line_breaks(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a,b\n" + "".join(f'{i},"t ""{i}"""\n' for i in range(2000)))
    (tmp_path / "breaks.csv").write_text("b,a\n" + "".join(f'"line\n{i}",{i}\n' for i in range(2000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        plain, breaks = (read_table(spark, str(tmp_path / f"{n}.csv"), SCHEMA) for n in ("plain", "breaks"))
        assert plain.rdd.getNumPartitions() > 3 and breaks.rdd.getNumPartitions() == 1
        assert {(r.a, r.b) for r in plain.collect()} == {(i, f't "{i}"') for i in range(2000)}
        assert {(r.a, r.b) for r in breaks.collect()} == {(i, f"line\n{i}") for i in range(2000)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
