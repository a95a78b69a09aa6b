"""Column expressions that turn feature values into level text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def number_text(col: Column) -> Column:
    """A double as level text: whole numbers without decimals (2.0 -> '2'), NaN as null."""
    d = col.cast("double")
    whole = (d == F.floor(d)) & (F.abs(d) < F.lit(1e15))
    return (F.when(d.isNull() | F.isnan(d), F.lit(None).cast("string"))
            .when(whole, d.cast("bigint").cast("string"))
            .otherwise(d.cast("string")))


def level_text(col: Column, dtype: T.DataType) -> Column:
    """The text of a value as used for one-hot levels: integers as plain decimals."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast("string")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return number_text(col)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        raise TypeError(f"nested type {dtype.simpleString()} cannot be a categorical feature")
    return col.cast("string")


def numeric_value(col: Column, dtype: T.DataType) -> Column:
    """A value as double with NaN turned into null (NaN and null are both missing)."""
    if isinstance(dtype, T.StringType):
        d = col.try_cast("double")
    else:
        d = col.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def two_decimals(col: Column) -> Column:
    """A number rendered with exactly two decimals, as rule tables show cut points."""
    return F.format_string("%.2f", col.cast("double"))
