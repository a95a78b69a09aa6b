"""A table kept as numbered, immutable versions in one folder.

Parquet files cannot be updated in place, so an upsert writes the merged rows as a new version
``v=<number>_<attempt>`` and readers take the highest version whose write completed (``_SUCCESS``).
Writing version k again (a replayed stream batch) adds a folder with the same rows, of which readers
take one, so upserts are idempotent per version number. Nothing is ever replaced or deleted; old versions
stay until the storage's own retention removes them.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scorecraft.session import list_dir, path_exists


def input_key(path: str) -> str:
    """A short stable key for an input location, so outputs of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _written(self) -> dict[int, str]:
        """The folder of each completed version."""
        names = [n for n in list_dir(self.spark, self.path)
                 if n.startswith("v=") and path_exists(self.spark, f"{self.path}/{n}/_SUCCESS")]
        return {int(n[2:].split("_")[0]): f"{self.path}/{n}" for n in sorted(names)}

    def versions(self) -> list[int]:
        return sorted(self._written())

    def latest_version(self, below: int | None = None) -> int | None:
        return max((v for v in self._written() if below is None or v < below), default=None)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The rows of ``version``, by default the latest; None while there is none."""
        written = self._written()
        version = max(written, default=None) if version is None else version
        return None if version is None else self.spark.read.parquet(written[version])

    def read_from(self, first: int, schema: T.StructType) -> tuple[DataFrame, int] | None:
        """The rows of all versions from ``first`` on, and the last of them; None while there is none."""
        written = {v: folder for v, folder in self._written().items() if v >= first}
        return (self.spark.read.schema(schema).parquet(*written.values()), max(written)) if written else None

    def commit(self, df: DataFrame, version: int, partition_by: tuple[str, ...] = ()) -> None:
        df.write.partitionBy(*partition_by).parquet(f"{self.path}/v={version:020d}_{uuid.uuid4().hex}")
