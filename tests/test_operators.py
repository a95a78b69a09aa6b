"""Operators on small inputs built here, checked against values worked out by hand or by brute force."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorecraft.functions.metrics import metric_columns
from scorecraft.operators import evaluation as ev
from scorecraft.operators.cleaning import median_fills, mode_fills
from scorecraft.operators.cumulative import exact_quantiles, running_totals
from scorecraft.operators.encoding import indicators_long
from scorecraft.operators.scoring import Scorer
from scorecraft.sources.model_store import BinRule, FeatureSpec, StoredModel, Term, TreeNode


def test_median_fill_even_count_takes_mean_of_middle(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = median_fills(df, ["x"]).first()
    assert r.fill_value == 2.5 and r.n_filled == 1


def test_median_fill_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (5.0,)], "x double")
    r = median_fills(df, ["x"]).first()
    assert r.fill_value == 3.0 and r.n_filled == 1


def test_mode_fill_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "x string")
    r = mode_fills(df, ["x"]).first()
    assert r.fill_value == "a" and r.n_filled == 1


def test_mode_fill_is_exact_text(spark):
    df = spark.createDataFrame([("Western",), ("western",), ("western",), (" Western",)], "x string")
    assert mode_fills(df, ["x"]).first().fill_value == "western"


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(g, float(v), rnd.randint(0, 5)) for g in ("a", "b") for v in rnd.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "g string, v double, c long")
    out = running_totals(df, ["g"], "v", ["c"], ranges=8).collect()
    for r in out:
        expect = sum(c for g, v, c in rows if g == r.g and v <= r.v)
        assert r.cum_c == expect


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    vals = [rnd.gauss(0, 1) for _ in range(501)] + [None]
    df = spark.createDataFrame([("k", v) for v in vals], "k string, v double")
    got = {r.p: r.q for r in exact_quantiles(df, ["k"], "v", (0.25, 0.5, 0.9)).collect()}
    arr = np.array([v for v in vals if v is not None])
    for p in (0.25, 0.5, 0.9):
        assert got[p] == pytest.approx(float(np.quantile(arr, p)), abs=1e-12)


def _best_first_cuts(xs, ys, max_bins=5, min_leaf=50):
    """Brute-force one-feature best-first Gini tree (reference for the distributed version)."""
    def mass(y):
        n, p = len(y), sum(y)
        return 0.0 if n == 0 else 2.0 * p * (n - p) / n
    leaves, cuts = [(sorted(zip(xs, ys)))], []
    while len(leaves) < max_bins:
        best = None
        for i, leaf in enumerate(leaves):
            ys_l = [y for _, y in leaf]
            if sum(ys_l) in (0, len(ys_l)):
                continue
            for j in range(1, len(leaf)):
                if leaf[j - 1][0] == leaf[j][0] or j < min_leaf or len(leaf) - j < min_leaf:
                    continue
                left, right = [y for _, y in leaf[:j]], [y for _, y in leaf[j:]]
                d = mass(ys_l) - (mass(left) + mass(right))
                cut = (leaf[j - 1][0] + leaf[j][0]) / 2
                if best is None or d > best[0] or (d == best[0] and cut < best[1]):
                    best = (d, cut, i, j)
        if best is None:
            break
        _, cut, i, j = best
        leaf = leaves.pop(i)
        leaves += [leaf[:j], leaf[j:]]
        cuts.append(cut)
    return sorted(cuts)


def test_metrics_hand_values(spark):
    df = spark.createDataFrame([(2, 1, 2, 5)], "tp long, fp long, fn long, tn long").withColumns(metric_columns())
    r = df.first()
    assert (round(r.accuracy, 6), round(r.precision, 6), round(r.recall, 6), round(r.f1, 6), round(r.f2, 6)) == \
        (0.7, 0.666667, 0.5, 0.571429, 0.526316)


def test_metrics_zero_denominators_are_zero(spark):
    r = spark.createDataFrame([(0, 0, 0, 5)], "tp long, fp long, fn long, tn long").withColumns(metric_columns()).first()
    assert (r.precision, r.recall, r.f1, r.f2) == (0.0, 0.0, 0.0, 0.0)


def test_auc_counts_ties_as_half(spark):
    df = spark.createDataFrame([("S", 0.8, 1), ("S", 0.5, 1), ("S", 0.5, 0), ("S", 0.2, 0)],
                               "segment string, lr_proba double, label int")
    assert ev.roc_auc(df, ["segment"]).first().auc == pytest.approx(0.875)
    assert ev.approx_roc_auc(df, ["segment"]).first().auc == pytest.approx(0.875)


def test_auc_equals_pairwise_statistic_and_trapezoid(spark):
    rnd = random.Random(2)
    rows = [("S", round(rnd.random(), 2), int(rnd.random() < 0.3)) for _ in range(400)]
    df = spark.createDataFrame(rows, "segment string, lr_proba double, label int")
    pos = [s for _, s, y in rows if y == 1]
    neg = [s for _, s, y in rows if y == 0]
    pairwise = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert ev.roc_auc(df, ["segment"]).first().auc == pytest.approx(pairwise, abs=1e-12)
    pts = sorted((r.fpr, r.tpr) for r in ev.roc_points(df, ["segment"]).collect())
    trap = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert trap == pytest.approx(pairwise, abs=1e-12)


def test_approx_auc_keeps_its_bound_when_scores_lie_close_together(spark):
    rnd = random.Random(4)
    scores = [0.5 + rnd.random() * 1e-9 if rnd.random() < 0.7 else 0.25 for _ in range(20_000)]
    rows = [("S", s, int(rnd.random() < (s - 0.5) * 1e9)) for s in scores] + [("T", 0.1, 1)]
    df = spark.createDataFrame(rows, "segment string, lr_proba double, label int")
    exact, near = ({r.segment: r for r in f(df, ["segment"]).collect()} for f in (ev.roc_auc, ev.approx_roc_auc))
    assert exact["S"].auc > 0.8 and abs(exact["S"].auc - near["S"].auc) < 0.001
    assert near["T"].auc is None
    assert all((exact[s].n_pos, exact[s].n_neg) == (near[s].n_pos, near[s].n_neg) for s in "ST")


def test_auc_is_null_without_both_classes(spark):
    df = spark.createDataFrame([("S", 0.3, 1), ("S", 0.6, 1)], "segment string, lr_proba double, label int")
    assert ev.roc_auc(df, ["segment"]).first().auc is None
    assert ev.roc_points(df, ["segment"]).count() == 0


def test_sweep_has_80_rows_and_ties_pick_lowest(spark):
    rows = [("S", 0.95, 1)] * 5 + [("S", 0.05, 0)] * 5
    df = spark.createDataFrame(rows, "segment string, lr_proba double, label int")
    sweep = ev.threshold_sweep(df, ["segment"])
    assert sweep.count() == 80
    best = {r.threshold_type: r.threshold for r in ev.best_thresholds(sweep, ["segment"]).collect()}
    assert best == {"best_f1": 0.1, "best_f2": 0.1}


def test_sweep_counts_scores_equal_to_cutoff_as_positive(spark):
    df = spark.createDataFrame([("S", 0.29, 1), ("S", 0.2899999, 0)], "segment string, lr_proba double, label int")
    r = ev.threshold_sweep(df, ["segment"]).where(F.col("threshold") == 0.29).first()
    assert (r.tp, r.fp, r.fn) == (1, 0, 0)


def _newton(X, y, w, C=1.0, iters=50):
    Xb = np.hstack([np.ones((X.shape[0], 1)), X])
    beta = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1])
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ beta))
        g = C * Xb.T @ (w * (p - y)) + reg @ beta
        H = C * (Xb * (w * p * (1 - p))[:, None]).T @ Xb + reg
        beta -= np.linalg.solve(H, g)
    return beta


def _toy_model() -> StoredModel:
    m = StoredModel(1, 0.3, "service_status", "Complete", "Quit")
    m.features = {"credit": FeatureSpec("credit", "continuous", 100.0, None),
                  "kind": FeatureSpec("kind", "categorical", None, "A")}
    m.nodes = {0: TreeNode(0, None, None, 0, "credit", 50.0, None, 100, 30),
               1: TreeNode(1, 0, "left", 1, None, None, None, 60, 6),
               2: TreeNode(2, 0, "right", 1, None, None, None, 40, 24)}
    for seg in ("High", "Low"):
        m.rules[(seg, "credit")] = BinRule(seg, "credit", "bins", (10.0, 20.0), None, None)
        m.rules[(seg, "kind")] = BinRule(seg, "kind", "levels", None, ("2", "10", "A"), None)
        m.terms[seg] = [Term(seg, "Intercept", None, None, -1.0), Term(seg, "credit_Bin_1", "credit", "Bin_1", 0.5),
                        Term(seg, "kind_10", "kind", "10", 0.25)]
    return m


def test_bins_are_right_closed_and_null_stays_null(spark):
    s = Scorer(_toy_model(), "exact")
    df = spark.createDataFrame([(1, 10.0), (2, 10.5), (3, 20.0), (4, 21.0), (5, None)], "id int, credit double")
    out = s.with_encodings(s.with_tree(s.with_filled(df)), filled=False)
    got = {r.id: r["_raw__credit"] for r in out.collect()}
    assert got == {1: "Bin_0", 2: "Bin_1", 3: "Bin_1", 4: "Bin_2", 5: None}


def test_unseen_level_gives_no_indicator_and_numeric_levels_keep_order(spark):
    s = Scorer(_toy_model(), "exact")
    df = spark.createDataFrame([(1, 15.0, "Z"), (2, 15.0, "10")], "id int, credit double, kind string")
    got = {r.id: r.lr_proba for r in s.score(df).collect()}
    assert got[1] == pytest.approx(1 / (1 + math.exp(-(-1.0 + 0.5))))
    assert got[2] == pytest.approx(1 / (1 + math.exp(-(-1.0 + 0.5 + 0.25))))


def test_segment_rule_exact_compares_counts(spark):
    m = _toy_model()
    assert m.leaf_segment(m.nodes[2], "exact") == "High"     # 24/40 >= 30/100
    assert m.leaf_segment(m.nodes[1], "exact") == "Low"      # 6/60 < 30/100


def test_a_row_scores_the_same_alone_and_in_a_batch(spark):
    s = Scorer(_toy_model(), "threshold")
    one = spark.createDataFrame([(7, 55.0, "10")], "id int, credit double, kind string")
    many = spark.createDataFrame([(7, 55.0, "10")] + [(i, float(i), "A") for i in range(50)],
                                 "id int, credit double, kind string")
    a = s.score(one).select("lr_proba", "segment", "dt_proba").first()
    b = s.score(many).where("id = 7").select("lr_proba", "segment", "dt_proba").first()
    assert a == b


def test_scoring_plan_has_no_shuffle_or_python(spark):
    s = Scorer(_toy_model(), "threshold")
    df = spark.createDataFrame([(7, 55.0, "10")], "id int, credit double, kind string")
    plan = s.score(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("pooled, best", [((0.65, 0.65), "two_stage"), ((0.75, 0.75), "pooled"), ((0.65, 0.75), "pooled")])
def test_two_stage_wins_only_with_both_means_higher(spark, pooled, best):
    from scorecraft.plans.training_jobs import _recommendation
    rows = [("High", "best_f1", 0.8, 0.9), ("Low", "best_f1", 0.6, 0.5), ("Pooled", "best_f1", *pooled), ("Pooled", "default", 1.0, 1.0)]
    out = _recommendation(spark.createDataFrame(rows, "approach string, threshold_type string, auc double, f1 double")).first()
    assert (out.two_stage_mean_auc, out.two_stage_mean_f1) == pytest.approx((0.7, 0.7))
    assert (out.pooled_auc, out.pooled_f1, out.recommendation) == (*pooled, best)


def test_long_indicators_and_their_compiled_size(spark, capsys):
    rows = spark.createDataFrame([(1, "High", "a", "x"), (2, "Low", "a", None), (3, "Other", "b", "x"), (3, None, "b", "x")],
                                 "id int, segment string, _enc__f string, _enc__g string")
    variables = {"High": [("f_a", "f", "a"), ("g_y", "g", "y")], "Low": [("f_a", None, "a"), ("g_x", "g", "x")]}
    out = indicators_long(rows, ["id"], variables)
    assert sorted(map(tuple, out.collect())) == [(1, "f_a", 1), (1, "g_y", 0), (2, "f_a", 0), (2, "g_x", 0)]
    out = indicators_long(rows, ["id"], variables, [("f_b", "f", "b")])
    assert [tuple(r) for r in out.where("id = 3").collect()] == [(3, "f_b", 1)] * 2
    assert indicators_long(rows, ["id"], {"High": []}).collect() == []

    many = {"High": [(f"{f}_{i}", f, str(i)) for f in "fg" for i in range(200)]}
    capsys.readouterr()
    indicators_long(rows, ["id"], many).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000                         # the JVM compiles no longer methods
