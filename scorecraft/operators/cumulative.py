"""Running sums and exact order statistics that never put a whole group in one task.

A plain ``Window.partitionBy(group).orderBy(x)`` sends every row of a group to one task; for a
group that holds a third of a 100 TB table that task never finishes. Here each group is cut
into ranges at approximate quantiles of ``x``: running sums are computed per range (many
tasks), and each range adds the total of the ranges before it (a small table of
groups × ranges). The result is exact; only the range boundaries are approximate.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.operators.splits import cell_of

DEFAULT_RANGES = 64
MAX_GROUPS = 10_000                    # of exact quantiles
_ENDS = T.StructType([T.StructField("range", T.IntegerType()), T.StructField("_low", T.DoubleType()), T.StructField("_high", T.DoubleType())])


def running_totals(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str],
                   descending: bool = False, ranges: int = DEFAULT_RANGES,
                   prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same key group at or before this row.

    Rows must be unique per ``keys + [order_col]`` (aggregate first). ``order_col`` must be
    numeric; ``descending`` accumulates from the largest value down. Range bounds and totals
    have one row per group, or per group and range, so each is handed to all tasks.
    """
    o = F.col(order_col).cast("double")
    x = df.withColumn("_ord", -o if descending else o)
    if not keys:
        x, keys = x.withColumn("_all", F.lit(0)), ["_all"]
    fractions = [i / ranges for i in range(1, ranges)]
    # groups × (ranges - 1) doubles: bounded by the number of groups, not by rows.
    bounds = x.groupBy(*keys).agg(F.percentile_approx("_ord", fractions, 1000).alias("_bounds"))
    x = x.join(F.broadcast(bounds), keys, "left")
    x = x.withColumn("_rng", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col("_ord")))).drop("_bounds")

    tot = x.groupBy(*keys, "_rng").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*keys).orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tot.select(*keys, "_rng", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}")
                                          for v in value_cols])

    upto = Window.partitionBy(*keys, "_rng").orderBy("_ord").rowsBetween(Window.unboundedPreceding, 0)
    x = x.select("*", *[F.sum(v).over(upto).alias(f"_w_{v}") for v in value_cols])
    x = x.join(F.broadcast(offsets), keys + ["_rng"], "left")
    out = x.select(*[c for c in df.columns],
                   *[(F.col(f"_w_{v}") + F.coalesce(F.col(f"_o_{v}"), F.lit(0))).alias(prefix + v)
                     for v in value_cols])
    return out


def exact_quantiles(long_df: DataFrame, keys: list[str], value_col: str,
                    probabilities: tuple[float, ...] = (0.5,)) -> DataFrame:
    """Exact interpolated quantiles per key group of ``value_col`` (nulls ignored).

    For p, with n values sorted ascending, position h = (n - 1) p; the result is
    v[floor(h)] + (v[ceil(h)] - v[floor(h)]) (h - floor(h)). For p = 0.5 this is the middle value,
    or the mean of the two middle values for an even count. Returns one row per key group and
    probability: keys, ``p``, ``q`` and ``n`` (non-null count). Groups, such as columns by segment, must be few.

    Nothing is sorted: the values of each group are counted in cells of its range, and only the cells that hold a
    wanted position are cut into finer ones and counted again, until they hold a single value.
    """
    spark = long_df.sparkSession
    values = long_df.where(F.col(value_col).isNotNull()).select(*keys, F.col(value_col).cast("double").alias("_v"))
    found = values.groupBy(*keys).agg(F.count("*").alias("n"), F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    groups = found.limit(MAX_GROUPS + 1).collect()
    if len(groups) > MAX_GROUPS:
        raise ValueError(f"more than {MAX_GROUPS} groups")
    ends = spark.createDataFrame([(*r[:len(keys)], i, r._low, r._high) for i, r in enumerate(groups)],
                                 T.StructType([*found.select(*keys).schema.fields, *_ENDS.fields]))
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    joined = values.alias("a").join(F.broadcast(ends.alias("b")), reduce(Column.__and__, same, F.lit(True)))
    rest = joined.select("range", cell_of(F.col("_v"), F.col("_low"), F.col("_high")).alias("cell"), "_v")
    # Positions by group, each with the range that holds it and the number of the group's values below that range.
    open_ranks = {(i, rank): (i, 0) for i, r in enumerate(groups) for p in probabilities
                  for rank in (math.floor((r.n - 1) * p), math.ceil((r.n - 1) * p))}
    exact: dict[tuple[int, int], float] = {}
    while open_ranks:
        cells: dict[int, list] = {}
        for c in rest.groupBy("range", "cell").agg(F.count("*").alias("n"), F.min("_v").alias("low"), F.max("_v").alias("high")).collect():
            cells.setdefault(c.range, []).append(c)
        inner: dict[tuple[int, int], tuple] = {}
        for (group, rank), (number, below) in list(open_ranks.items()):
            for c in sorted(cells[number], key=lambda c: c.cell):
                if rank < below + c.n:
                    break
                below += c.n
            if c.low == c.high:
                exact[group, rank] = c.low
                del open_ranks[group, rank]
            else:
                new = inner.setdefault((number, c.cell), (number, c.cell, len(inner), c.low, c.high))
                open_ranks[group, rank] = new[2], below
        if inner:
            narrow = spark.createDataFrame(list(inner.values()), "range int, cell bigint, inner int, low double, high double")
            rest = rest.join(F.broadcast(narrow), ["range", "cell"]).select(
                F.col("inner").alias("range"), cell_of(F.col("_v"), F.col("low"), F.col("high")).alias("cell"), "_v")
    out = []
    for i, r in enumerate(groups):
        for p in map(float, probabilities):
            h = (r.n - 1) * p
            low, high, part = exact[i, math.floor(h)], exact[i, math.ceil(h)], h - math.floor(h)
            out.append((*r[:len(keys)], p, low if not part else (low + high) / 2 if part == 0.5 else low + (high - low) * part, r.n))
    return spark.createDataFrame(out, T.StructType([*found.select(*keys).schema.fields, T.StructField("p", T.DoubleType()),
                                                    T.StructField("q", T.DoubleType()), T.StructField("n", T.LongType())]))


def exact_medians(long_df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Exact median per key group: one row with keys, ``median`` and ``n``."""
    return exact_quantiles(long_df, keys, value_col, (0.5,)).select(*keys, F.col("q").alias("median"), "n")
