"""A table in partitions of which a run rewrites only those that changed.

Rows lie in immutable folders, one for each partition and write. Each version of the table is a short list
that names the current folder of every partition, so a new version takes over the folders of partitions that
stay as they are. Nothing is ever replaced or deleted: a version is there once its list is, and writing
version k again (a replayed stream batch) starts from the version before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.session import list_dir
from scorecraft.sources.versioned import VersionedTable

PART = "stored_part"
BUCKET_BYTES = 256 << 20               # input that a bucket should hold when the table begins


def buckets_for(input_bytes: int) -> int:
    """Number of buckets for a new table fed from that much input."""
    return max(8, -(-input_bytes // BUCKET_BYTES))


class PartitionedTable:
    """``schema`` is that of the rows; partitions have plain names such as segments or bucket numbers."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.versions = VersionedTable(spark, self.path + "/versions")

    def parts(self, below: int | None = None) -> dict[str, tuple[str, str | None]]:
        """Folder and digest of each current partition (or those of the newest version under ``below``)."""
        version = self.versions.latest_version(below)
        rows = [] if version is None else self.versions.read(version).collect()
        return {r.part: (r.folder, r.digest) for r in rows}

    def read(self, below: int | None = None, only: Iterable[str] | None = None) -> DataFrame:
        """The current rows, by choice of some partitions only; no rows before the first version."""
        wanted = None if only is None else set(only)
        folders = [f"{self.path}/{folder}" for part, (folder, _) in sorted(self.parts(below).items())
                   if wanted is None or part in wanted]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def _write(self, rows: DataFrame, part: Column) -> dict[str, str]:
        """Write rows to a new folder for each partition and return these folders."""
        run = f"rows/{uuid.uuid4().hex}"
        rows.select(*self.schema.names, part.alias(PART)).write.partitionBy(PART).parquet(f"{self.path}/{run}")
        return {name.split("=", 1)[1]: f"{run}/{name}" for name in list_dir(self.spark, f"{self.path}/{run}")
                if name.startswith(PART + "=")}

    def _commit(self, parts: dict[str, tuple[str, str | None]], version: int) -> None:
        rows = [(part, folder, digest) for part, (folder, digest) in sorted(parts.items())]
        self.versions.commit(self.spark.createDataFrame(rows, "part string, folder string, digest string").coalesce(1), version)

    def replace(self, rows: DataFrame, part: str) -> None:
        """Make ``rows`` the whole table, partitioned by column ``part``; equal partitions keep their files.

        A partition's digest is its number of rows with the sum of their hashes, so the order of rows is free.
        """
        content = F.xxhash64(*self.schema.names).cast("decimal(38,0)")
        found = rows.groupBy(F.col(part).cast("string").alias("part")).agg(
            F.concat_ws(":", F.count(F.lit(1)), F.sum(content)).alias("digest")).collect()
        digests, old = {r.part: r.digest for r in found}, self.parts()
        changed = [p for p, digest in digests.items() if p not in old or old[p][1] != digest]
        new = self._write(rows.where(F.col(part).isin(changed)), F.col(part)) if changed else {}
        last = self.versions.latest_version()
        self._commit({p: (new[p], digests[p]) if p in new else old[p] for p in digests}, 0 if last is None else last + 1)

    def upsert(self, changes: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame], version: int,
               buckets: int = 8) -> None:
        """Write ``version``: the one before it, with ``merge(rows)`` in place of the rows of all touched buckets.

        Keys are spread over buckets by hash. ``changes`` tells which ones are touched, and ``merge`` gets their
        present rows. The first upsert writes all merged rows and fixes the number of buckets for good.
        """
        old = self.parts(below=version)
        buckets = int(next(iter(old)).split("_of_")[1]) if old else buckets
        bucket = F.concat(F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"), F.lit(f"_of_{buckets}"))
        touched = [r.part for r in changes.select(bucket.alias("part")).distinct().collect()] if old else []
        merged = merge(self.read(below=version, only=touched))
        new = self._write(merged.repartition(bucket), bucket) if touched or not old else {}
        self._commit(old | {part: (folder, None) for part, folder in new.items()}, version)
