"""Tables whose runs rewrite only what changed."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from scorecraft.sources.partitioned import PartitionedTable, buckets_for
from tests.conftest import as_bag


def test_unchanged_partitions_keep_their_files(spark, tmp_path):
    rows = spark.createDataFrame([(1, "High"), (2, "Low"), (2, "Low"), (3, "Low")], "id bigint, segment string")
    table = PartitionedTable(spark, str(tmp_path), rows.schema)
    table.replace(rows, "segment")
    first = table.parts()
    table.replace(rows.orderBy(F.desc("id")), "segment")
    assert table.parts() == first and as_bag(table.read().collect()) == as_bag(rows.collect())
    fewer = rows.where("id != 3")
    table.replace(fewer, "segment")
    assert table.parts()["High"] == first["High"] and table.parts()["Low"] != first["Low"]
    assert as_bag(table.read().collect()) == as_bag(fewer.collect())
    table.replace(rows.limit(0), "segment")
    assert table.parts() == {} and table.read().count() == 0


def test_buckets_grow_with_the_input():
    assert buckets_for(0) == 8 and buckets_for(1 << 40) == 4096
