"""Intermediate tables of long jobs, written once to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scorecraft.session import fresh_path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the session's shared folder and read it back.

    This cuts the lineage: what led to ``df`` runs once, and a lost executor costs no more than its
    own tasks. The folders stay until the storage's own retention removes them.
    """
    path = fresh_path(df.sparkSession, "stages", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
