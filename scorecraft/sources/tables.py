"""Reading input tables with a declared schema.

Every Parquet file is checked for the declared columns from its footer (no data pass), by one Spark job for all files.
Headered CSV files may have their columns in any order; they are read as text and every value is checked to parse as its
declared type, so a bad file fails with the column named instead of silently turning into nulls. Only files with line
breaks inside quotes are read whole; all others are split between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.session import input_state, is_dir
from scorecraft.sources import schemas


class SchemaMismatch(ValueError):
    """A file's columns or values do not fit the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Widening casts that keep every value exactly; anything else in a file is a mismatch.
_SAFE_WIDENING = {
    (T.IntegerType(), T.LongType()), (T.ShortType(), T.LongType()), (T.ByteType(), T.LongType()),
    (T.ShortType(), T.IntegerType()), (T.ByteType(), T.IntegerType()),
    (T.FloatType(), T.DoubleType()), (T.IntegerType(), T.DoubleType()),
    (T.TimestampNTZType(), T.TimestampType()),
}


def _conform_parquet(df: DataFrame, declared: T.StructType, source: str) -> DataFrame:
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in actual]
    if missing:
        raise SchemaMismatch(f"{source}: missing declared column(s) {', '.join(missing)}")
    cols = []
    for field in declared.fields:
        have = actual[field.name]
        if have == field.dataType:
            cols.append(F.col(field.name))
        elif (have, field.dataType) in _SAFE_WIDENING:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            raise SchemaMismatch(
                f"{source}: column {field.name} has type {have.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    return df.select(cols)


def _conform_csv(raw: DataFrame, declared: T.StructType, source: str) -> DataFrame:
    header = set(raw.columns)
    missing = [f.name for f in declared.fields if f.name not in header]
    if missing:
        raise SchemaMismatch(f"{source}: missing declared column(s) {', '.join(missing)}")
    typed = [
        F.col(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name).try_cast(f.dataType)
        for f in declared.fields
    ]
    # One aggregate counts, per column, values present as text that do not parse.
    checks = [
        F.count_if(F.col(f.name).isNotNull() & t.isNull()).alias(f.name)
        for f, t in zip(declared.fields, typed)
        if not isinstance(f.dataType, T.StringType)
    ]
    if checks:
        bad = raw.agg(*checks).first().asDict()
        failing = [name for name, n in bad.items() if n]
        if failing:
            detail = ", ".join(f"{name} ({bad[name]} value(s))" for name in failing)
            raise SchemaMismatch(f"{source}: value(s) that do not parse as the declared type in {detail}")
    return raw.select([t.alias(f.name) for f, t in zip(declared.fields, typed)])


def _footer_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each Parquet file's columns, null where only Spark knows how to open the path."""
    for batch in batches:
        files, columns = batch.column(0).to_pylist(), []
        for name in files:
            try:
                system, path = fs.FileSystem.from_uri(name if "://" in name else name.replace(":/", ":///", 1))
                columns.append(pq.read_schema(path, filesystem=system).names)
            except (OSError, ValueError, NotImplementedError):
                columns.append(None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(columns, pa.list_(pa.string()))], ["file", "columns"])


def _parquet_files(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The Parquet files at ``path``, grouped by the columns that each of them has."""
    files = [name for name, size, _ in input_state(spark, path) if size and not name.rsplit("/", 1)[-1].startswith(("_", "."))]
    found: dict[tuple[str, ...], list[str]] = {}
    if not files:
        return found
    tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
    names = spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks)
    for r in names.mapInArrow(_footer_columns, "file string, columns array<string>").collect():      # as many rows as files
        have = r.columns if r.columns is not None else spark.read.parquet(r.file).columns
        found.setdefault(tuple(have), []).append(r.file)
    return found


def _csv_files(spark: SparkSession, path: str) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """The CSV files at ``path``, grouped by their columns and whether quotes hold line breaks.

    A line with an odd number of quotes begins or ends a text with a line break. One pass reads all files.
    """
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), F.struct(
        F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    files = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"), F.max(quotes % 2 == 1).alias("breaks")).collect()
    found: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    headers: dict[str, tuple[str, ...]] = {}
    for r in files:
        name = unquote(r.file)
        if r.header not in headers:
            headers[r.header] = tuple(_csv_reader(spark, r.breaks).csv(name).columns)
        found.setdefault((headers[r.header], r.breaks), []).append(name)
    return found


def _require(found: dict[tuple[str, ...], list[str]], declared: T.StructType) -> None:
    for have, files in found.items():
        if missing := [f.name for f in declared.fields if f.name not in have]:
            raise SchemaMismatch(f"{files[0]}: missing declared column(s) {', '.join(missing)}")


def _format(path: str) -> str:
    return "csv" if path.rstrip("/").lower().endswith(".csv") else "parquet"


def _csv_reader(spark: SparkSession, breaks: bool = True) -> DataFrameReader:
    """A reader for headered files; with ``breaks`` it allows line breaks inside quotes but cannot split a file."""
    return (spark.read.option("header", "true").option("inferSchema", "false").option("escape", '"')
            .option("multiLine", breaks).option("mode", "FAILFAST"))


def file_schema(spark: SparkSession, path: str) -> T.StructType:
    """Columns of a Parquet or headered CSV file (all text) or of a folder's first file."""
    return (_csv_reader(spark).csv(path) if _format(path) == "csv" else spark.read.parquet(path)).schema


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None) -> DataFrame:
    """Read Parquet (default) or headered CSV at ``path`` as exactly ``schema``.

    The format is taken from ``fmt`` or the path's suffix. Nulls stay null, NaN stays NaN and
    text keeps its bytes. Missing columns or unparseable values raise :class:`SchemaMismatch`.
    """
    fmt = fmt or _format(path)
    if fmt == "csv":
        found = _csv_files(spark, path)
        _require({columns: files for (columns, _), files in found.items()}, schema)
        names = [F.col(f"`{f.name}`") for f in schema.fields]
        parts = [_csv_reader(spark, breaks).csv(files).select(names) for (_, breaks), files in found.items()]
        return _conform_csv(reduce(DataFrame.unionAll, parts or [_csv_reader(spark).csv(path)]), schema, path)
    if is_dir(spark, path):
        _require(_parquet_files(spark, path), schema)
    return _conform_parquet(spark.read.parquet(path), schema, path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (``schemas.TABLES``) from a data folder, validated."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])
