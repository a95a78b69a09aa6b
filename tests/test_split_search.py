"""The split search, the tree and its parts against brute force on rows with ties, skewed values and missing ones."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from scorecraft.operators.cleaning import distinct_counts
from scorecraft.operators.cumulative import exact_quantiles
from scorecraft.operators.scoring import Scorer
from scorecraft.plans.training import continuous_features
from scorecraft.sources.model_store import FeatureSpec, StoredModel, TreeNode
from scorecraft.sources.schemas import LabelledTable


def gini_mass(n, p):
    return 2.0 * p * (n - p) / n if n else 0.0


def brute_tree(rows, names, least, depth, path=""):
    """{path: (variable, threshold, n, positives)}; rows are (label, {variable: value})."""
    n, p = len(rows), sum(y for y, _ in rows)
    best = None
    if n >= 2 * least and 0 < p < n and len(path) < depth:
        for name in names:
            values = sorted({x[name] for _, x in rows if x[name] is not None})
            for low, high in zip(values, values[1:]):
                left = [y for y, x in rows if x[name] is not None and x[name] <= low]
                if least <= len(left) <= n - least:
                    score = gini_mass(n, p) - (gini_mass(len(left), sum(left)) + gini_mass(n - len(left), p - sum(left)))
                    key = (-score, name, (low + high) / 2)
                    best = min(best, key) if best else key
    if not best:
        return {path: (None, None, n, p)}
    _, name, cut = best
    left = [r for r in rows if r[1][name] is not None and r[1][name] <= cut]
    right = [r for r in rows if not (r[1][name] is not None and r[1][name] <= cut)]
    return {path: (name, cut, n, p), **brute_tree(left, names, least, depth, path + "L"), **brute_tree(right, names, least, depth, path + "R")}


def test_quantiles_of_skewed_values_and_null_groups(spark, monkeypatch):
    rng = np.random.default_rng(4)
    groups = {None: rng.lognormal(0, 4, 301), "b": np.array([1.0] * 50 + [2.0, 1e300, -1e300]), "c": np.array([7.5])}
    frame = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs] + [("b", None), ("empty", None)], "g string, v double")
    out = {(r.g, r.p): (r.q, r.n) for r in exact_quantiles(frame, ["g"], "v", (0.0, 0.3, 0.5, 1.0)).collect()}
    assert len(out) == 12
    for (g, p), (q, n) in out.items():
        assert n == len(groups[g]) and q == pytest.approx(float(np.quantile(groups[g], p)), rel=1e-12)


def test_distinct_counts_copy_no_rows(spark):
    rows = spark.createDataFrame([(i % 2, i, float(i % 3) if i % 5 else float("nan"), "a" if i % 4 else None) for i in range(3000)],
                                 "g int, many int, few double, t string")
    out = distinct_counts(rows, ["g"], ["many", "few", "t"])
    assert sorted(map(tuple, out.collect())) == [(0, "few", 3), (0, "many", 1500), (0, "t", 1), (1, "few", 3), (1, "many", 1500), (1, "t", 1)]
    assert "gid" not in out._jdf.queryExecution().toString()              # the column that Spark adds to copies of rows


def test_feature_roles_are_counted_once(spark):
    rows = spark.range(3000).select((F.col("id") % 2).cast("string").alias("segment"), F.col("id").cast("double").alias("many"),
                                    F.when(F.col("id") % 7 == 0, F.lit(float("nan"))).otherwise(F.floor(F.col("id") / 2) % 9).alias("nine"),
                                    F.when(F.col("id") % 2 == 0, F.floor(F.col("id") / 2) % 10).otherwise(1).cast("double").alias("ten"))
    table = LabelledTable("label", "1", "0", (), ("many", "nine", "ten"), (), ())
    out = continuous_features(rows, table, ["segment"])
    assert sorted(map(tuple, out.collect())) == [("0", "many"), ("0", "ten"), ("1", "many")]
    assert [r.feature for r in continuous_features(rows.where("segment = '1'"), table).collect()] == ["many"]
    assert "Aggregate" not in out._jdf.queryExecution().toString()        # jobs that join the roles do not count again


def test_rows_find_their_leaf_in_a_tree_with_many(spark):
    """The leaves' values are looked up by place: no chain of comparisons over all leaves."""
    n = 256
    model = StoredModel(1, 0.5, "label", "1", "0", features={"x": FeatureSpec("x", "continuous", 0.0, None)})

    def grow(number, parent, branch, low, high):
        """Nodes 0, 3, 6, ... over the whole numbers from ``low`` up to ``high``."""
        leaf, middle = high - low == 1, (low + high) // 2
        own = 3 * number - 3
        model.nodes[own] = TreeNode(own, parent, branch, 0, None if leaf else "x", None if leaf else middle - 0.5, None, n, low)
        if not leaf:
            grow(2 * number, own, "left", low, middle)
            grow(2 * number + 1, own, "right", middle, high)

    grow(1, None, None, 0, n)
    scorer = Scorer(model)
    rows = scorer.with_tree(scorer.with_filled(spark.range(n).select(F.col("id").cast("double").alias("x"))))
    assert sorted(map(tuple, rows.select("x", "leaf_id", "dt_proba", "segment").collect())) == [
        (float(i), 3 * (n + i) - 3, i / n, "High" if i / n >= 0.5 else "Low") for i in range(n)]
    plan = rows.select("segment")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("WHEN") == n                                        # one for each split, one for missing values
