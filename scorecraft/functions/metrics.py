"""Column expressions for classification metrics, impurity and grades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def f_beta(tp: Column, fp: Column, fn: Column, beta: float) -> Column:
    """(1 + b²) tp / ((1 + b²) tp + b² fn + fp), 0 on a zero denominator."""
    b2 = beta * beta
    num = F.lit(1 + b2) * tp
    return ratio(num, num + F.lit(b2) * fn + fp)


def metric_columns(tp: str = "tp", fp: str = "fp", fn: str = "fn", tn: str = "tn") -> dict[str, Column]:
    t, p, n, f = F.col(tp), F.col(fp), F.col(tn), F.col(fn)
    return {
        "accuracy": ratio(t + n, t + n + p + f),
        "precision": ratio(t, t + p),
        "recall": ratio(t, t + f),
        "f1": f_beta(t, p, f, 1.0),
        "f2": f_beta(t, p, f, 2.0),
    }


def gini_mass(n: Column, pos: Column) -> Column:
    """n · gini = n (1 - p² - (1 - p)²) with p = pos / n; 0 for an empty node."""
    p = F.try_divide(pos.cast("double"), n.cast("double"))
    return F.coalesce(n.cast("double") * (F.lit(1.0) - p * p - (F.lit(1.0) - p) * (F.lit(1.0) - p)), F.lit(0.0))


def iv_strength(iv: Column) -> Column:
    """Useless below 0.02, Weak below 0.1, Medium below 0.3, Strong below 0.5, else Very Strong."""
    return (F.when(iv.isNull(), F.lit(None).cast("string"))
            .when(iv < 0.02, "Useless").when(iv < 0.1, "Weak").when(iv < 0.3, "Medium")
            .when(iv < 0.5, "Strong").otherwise("Very Strong"))


def auc_grade(auc: Column) -> Column:
    """Excellent from 0.8, Good from 0.7, Fair from 0.6, else Poor; null stays null."""
    return (F.when(auc.isNull(), F.lit(None).cast("string"))
            .when(auc >= 0.8, "Excellent").when(auc >= 0.7, "Good").when(auc >= 0.6, "Fair")
            .otherwise("Poor"))


# Probabilities at exactly zero are floored here before taking a logarithm.
WOE_FLOOR = 0.0001


def woe_columns(n_yes: Column, n_no: Column, positives: Column, negatives: Column) -> dict[str, Column]:
    """p_yes, p_no (floored), woe and iv contribution; all 0 when a class is absent."""
    both = (positives > 0) & (negatives > 0)
    p_yes = n_yes.cast("double") / positives.cast("double")
    p_no = n_no.cast("double") / negatives.cast("double")
    p_yes = F.when(p_yes == 0, F.lit(WOE_FLOOR)).otherwise(p_yes)
    p_no = F.when(p_no == 0, F.lit(WOE_FLOOR)).otherwise(p_no)
    woe = F.log(p_yes / p_no)
    zero = F.lit(0.0)
    return {
        "p_yes": F.when(both, p_yes).otherwise(zero),
        "p_no": F.when(both, p_no).otherwise(zero),
        "woe": F.when(both, woe).otherwise(zero),
        "iv_contribution": F.when(both, (p_yes - p_no) * woe).otherwise(zero),
    }
