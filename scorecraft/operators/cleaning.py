"""Label encoding, quarantine, column removal, missing-value profiles, fills and column profiles.

Each profile is one aggregation over the table (partial aggregation on every task, then a
tiny final merge); per-column results come back as rows via ``unpivot``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.functions.text import numeric_value
from scorecraft.operators.cumulative import exact_medians
from scorecraft.sources import schemas


def label_expr(status_col: str = schemas.LABEL_COLUMN, positive: str = schemas.POSITIVE_VALUE,
               negative: str = schemas.NEGATIVE_VALUE):
    """1 for the exact positive text, 0 for the exact negative text, otherwise null."""
    s = F.col(status_col)
    return F.when(s == F.lit(positive), F.lit(1)).when(s == F.lit(negative), F.lit(0)) \
        .otherwise(F.lit(None)).cast("int")


def with_label(df: DataFrame, status_col: str = schemas.LABEL_COLUMN, name: str = "label") -> DataFrame:
    return df.withColumn(name, label_expr(status_col))


def labelled(df: DataFrame, status_col: str = schemas.LABEL_COLUMN, name: str = "label",
             positive: str = schemas.POSITIVE_VALUE, negative: str = schemas.NEGATIVE_VALUE) -> DataFrame:
    """Rows whose outcome maps to 1 or 0, with the label column added.

    The filter is a plain IN on the status column so that it reaches the Parquet scan.
    """
    kept = df.where(F.col(status_col).isin(positive, negative))
    return kept.withColumn(name, label_expr(status_col, positive, negative))


def quarantined(df: DataFrame, table: schemas.LabelledTable = schemas.ENROLMENT_TABLE) -> DataFrame:
    """Rows whose outcome does not map, with ``reason`` = 'unmapped_label'."""
    mapped = F.col(table.label_column).isin(table.positive, table.negative)
    return df.where(~F.coalesce(mapped, F.lit(False))).withColumn("reason", F.lit("unmapped_label"))


def label_distribution(df: DataFrame, status_col: str = schemas.LABEL_COLUMN) -> DataFrame:
    counts = labelled(df, status_col).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(_whole())
    return counts.select("label", "n", (F.col("n") / total).cast("double").alias("share"))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy()


def drop_columns(df: DataFrame, names: list[str] = schemas.EXCLUDED, strict: bool = True,
                 required: list[str] = schemas.ID_AND_LEAKAGE) -> DataFrame:
    """Remove identifier and leakage columns.

    In strict (training) mode every name in ``required`` must exist; in scoring mode names
    that are absent are skipped.
    """
    if strict:
        missing = [c for c in required if c not in df.columns]
        if missing:
            raise ValueError(f"training table lacks excluded column(s): {', '.join(missing)}")
    return df.drop(*[c for c in names if c in df.columns])


def _missing_flag(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_profile(df: DataFrame) -> DataFrame:
    """Null (and NaN) count and percentage per column, for columns with at least one."""
    aggs = [F.count(F.lit(1)).alias("_total")] + [F.count_if(_missing_flag(df, c)).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    long = wide.unpivot("_total", df.columns, "column_name", "n_missing")
    return long.where(F.col("n_missing") > 0).select(
        "column_name", "n_missing", (F.lit(100.0) * F.col("n_missing") / F.col("_total")).alias("pct_missing"))


def column_profile(df: DataFrame) -> DataFrame:
    """Type name and exact distinct non-null count per column (NaN is one value)."""
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields], "feature string, data_type string")
    return distinct_counts(df, [], df.columns, nan_is_missing=False).join(F.broadcast(types), "feature").select(
        F.col("feature").alias("column_name"), "data_type", "n_distinct")


def numeric_long(df: DataFrame, columns: list[str], keys: list[str] | None = None) -> DataFrame:
    """Rows (keys..., column_name, value) with numeric values as double, NaN as null."""
    keys = keys or []
    types = {f.name: f.dataType for f in df.schema.fields}
    wide = df.select(*keys, *[numeric_value(F.col(c), types[c]).alias(c) for c in columns])
    return wide.unpivot(keys, columns, "column_name", "value")


def median_fills(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact median of each numeric column (NaN as null) and the number of values it fills."""
    long = numeric_long(df, columns)
    med = exact_medians(long, ["column_name"], "value")
    counts = long.groupBy("column_name").agg(F.count_if(F.col("value").isNull()).alias("n_filled"))
    return counts.join(med, "column_name", "left").select(
        "column_name", F.col("median").alias("fill_value"), "n_filled")


def approx_median_fills(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Median fills from ``percentile_approx`` (rank error at most 1/accuracy of the count)."""
    long = numeric_long(df, columns)
    return long.groupBy("column_name").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("fill_value"),
        F.count_if(F.col("value").isNull()).alias("n_filled"))


def mode_fills(df: DataFrame, columns: list[str]) -> DataFrame:
    """Most frequent non-null text per column; ties go to the smallest text in binary order."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]) \
        .unpivot([], columns, "column_name", "value")
    hist = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    nulls = hist.where(F.col("value").isNull()).select("column_name", F.col("_c").alias("n_filled"))
    present = hist.where(F.col("value").isNotNull())
    top = present.groupBy("column_name").agg(F.max("_c").alias("_top"))
    best = present.join(top, "column_name").where(F.col("_c") == F.col("_top")) \
        .groupBy("column_name").agg(F.min("value").alias("fill_value"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(best, "column_name", "left").join(nulls, "column_name", "left") \
        .select("column_name", "fill_value", F.coalesce("n_filled", F.lit(0)).cast("bigint").alias("n_filled"))


def apply_fills(df: DataFrame, numeric: dict[str, float | None], text: dict[str, str | None]) -> DataFrame:
    """Replace missing values: numeric columns become double, NaN counts as missing."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = {}
    for c, v in numeric.items():
        if c in types:
            cols[c] = F.coalesce(numeric_value(F.col(c), types[c]), F.lit(v).cast("double"))
    for c, v in text.items():
        if c in types:
            cols[c] = F.coalesce(F.col(c).cast("string"), F.lit(v).cast("string"))
    return df.withColumns(cols)


FEW_VALUES = 1000                      # distinct values that are gathered in one set


def distinct_counts(df: DataFrame, keys: list[str], columns: list[str], nan_is_missing: bool = True) -> DataFrame:
    """Exact distinct non-null count per key group and column: keys, ``feature`` and ``n_distinct``.

    An estimate first tells columns with few values, which are counted together in small sets. Each other column is
    counted by itself, so no row is ever copied once per column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    decimals = [c for c in columns if isinstance(types[c], (T.DoubleType, T.FloatType))]
    values = {c: numeric_value(F.col(c), types[c]) if nan_is_missing and c in decimals else F.col(c) for c in columns}
    whole = [c for c in columns if c not in decimals]
    sizes = df.agg(F.lit(0), *[F.approx_count_distinct(c) for c in whole]).first()[1:]
    few = [c for c, size in zip(whole, sizes) if size <= FEW_VALUES]
    parts = [df.groupBy(*keys).agg(F.count_distinct(values[c]).alias("n_distinct")).select(*keys, F.lit(c).alias("feature"), "n_distinct")
             for c in columns if c not in few]
    if few:
        sets = df.groupBy(*keys).agg(*[F.size(F.collect_set(c)).cast("bigint").alias(c) for c in few])
        parts.append(sets.unpivot(keys, few, "feature", "n_distinct"))
    return reduce(DataFrame.unionByName, parts)


def training_fills(rows: DataFrame, numeric: list[str], text: list[str]) -> tuple[dict, dict]:
    """Fill values learned from labelled rows: exact medians and modes (a few values per column)."""
    med = {r.column_name: r.fill_value for r in median_fills(rows, numeric).collect()} if numeric else {}
    mode = {r.column_name: r.fill_value for r in mode_fills(rows, text).collect()} if text else {}
    return med, mode


def clean_training_rows(raw: DataFrame, table: schemas.LabelledTable = schemas.ENROLMENT_TABLE,
                        keep: list[str] | None = None) -> tuple[DataFrame, dict, dict]:
    """Labelled rows with the label as 0/1 in its column, identifiers dropped and features filled.

    Numeric features become double and take their exact median; others become text and take their mode. Columns in
    ``keep`` (for example row identifiers) are carried along unchanged.
    """
    rows = labelled(raw, table.label_column, "_label", table.positive, table.negative)
    med, mode = training_fills(rows, list(table.numeric), list(table.text))
    filled = apply_fills(rows, med, mode)
    features = [c for c in raw.columns if c in table.features]
    out = filled.select(*(keep or []), F.col("_label").alias(table.label_column), *[F.col(c) for c in features])
    return out, med, mode
