"""Shuffle-free scoring with a stored model: fill, route by tree, encode by segment, apply the scorecard.

Everything here is a projection. The model is inlined as literals (nested CASE for the tree,
comparison chains for bins, per-feature CASE for coefficients), so a scored DataFrame has
no Exchange and no Python worker, and the same projection works on a streaming DataFrame.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.functions.text import level_text, numeric_value
from scorecraft.sources.model_store import BinRule, StoredModel

FILLED = "_fill__"      # prefix of filled feature columns
ENCODED = "_enc__"      # prefix of segment-aware encoded level columns
PLACE = "_place"        # the node that a row ends in, while its leaf is looked up
RAW_ENCODED = "_raw__"  # prefix of encodings computed from unfilled values


def _typed(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


Cutoff = str | float | dict[str, float]


class Scorer:
    """Builds the column expressions of one stored model.

    ``segment_rule`` picks how a leaf is assigned to High: ``"exact"`` compares the leaf's
    positives × root rows with root positives × leaf rows in integers; ``"threshold"`` compares
    the leaf probability with the stored split threshold. Both are constants per leaf.
    """

    def __init__(self, model: StoredModel, segment_rule: str = "threshold"):
        if segment_rule not in ("exact", "threshold"):
            raise ValueError(f"unknown segment rule {segment_rule!r}")
        self.model = model
        self.segment_rule = segment_rule
        self.tree_features = sorted({n.feature for n in model.nodes.values() if n.feature})
        self.rule_features = sorted({f for _, f in model.rules})

    # -- filling --------------------------------------------------------------------------
    def features_used(self) -> list[str]:
        return sorted(set(self.model.features) | set(self.tree_features) | set(self.rule_features))

    def with_filled(self, df: DataFrame) -> DataFrame:
        """Add ``_fill__<feature>``: missing values (null or NaN) replaced by the model's fills.

        Continuous features become double, categorical ones level text.
        """
        types = _typed(df)
        cols = {}
        for feat in self.features_used():
            spec = self.model.features.get(feat)
            if feat not in types:
                cols[FILLED + feat] = F.lit(None).cast("double" if spec and spec.role == "continuous" else "string")
                continue
            raw, dtype = F.col(feat), types[feat]
            if spec is not None and spec.role == "continuous":
                cols[FILLED + feat] = F.coalesce(numeric_value(raw, dtype),
                                                 F.lit(spec.fill_number).cast("double"))
            elif spec is not None:
                cols[FILLED + feat] = F.coalesce(level_text(raw, dtype), F.lit(spec.fill_text).cast("string"))
            elif isinstance(dtype, T.StringType):
                cols[FILLED + feat] = raw
            else:
                cols[FILLED + feat] = numeric_value(raw, dtype)
        return df.withColumns(cols)

    def _filled_is_numeric(self, df: DataFrame, feat: str) -> bool:
        return not isinstance(_typed(df)[FILLED + feat], T.StringType)

    def num(self, df: DataFrame, feat: str) -> Column:
        c = F.col(FILLED + feat)
        return c if self._filled_is_numeric(df, feat) else c.try_cast("double")

    def txt(self, df: DataFrame, feat: str) -> Column:
        c = F.col(FILLED + feat)
        return level_text(c, T.DoubleType()) if self._filled_is_numeric(df, feat) else c

    # -- tree -----------------------------------------------------------------------------
    def leaf_expr(self, df: DataFrame) -> Column:
        """Which of the tree's nodes, in the order of their ids, a row ends in."""
        model = self.model
        places = {node_id: i for i, node_id in enumerate(sorted(model.nodes))}

        def route(node_id: int, above: frozenset[int]) -> Column:
            if node_id in above:
                raise ValueError(f"model {model.model_id}: tree node {node_id} is its own ancestor")
            node, above = model.nodes[node_id], above | {node_id}
            if model.is_leaf(node):
                return F.lit(places[node_id])
            kids = model.children(node_id)
            left, right = route(kids["left"].node_id, above), route(kids["right"].node_id, above)
            if node.cut is not None and not math.isnan(node.cut):
                return F.when(self.num(df, node.feature) <= F.lit(node.cut), left).otherwise(right)
            if node.level is not None:
                return F.when(self.txt(df, node.feature) == F.lit(node.level), right).otherwise(left)
            return F.lit(places[node_id])

        return route(model.root().node_id, frozenset())

    def with_tree(self, df: DataFrame) -> DataFrame:
        """Add ``leaf_id`` (int), ``dt_proba`` (the leaf's positives / n) and ``segment``."""
        # Constant arrays, so that a row's cost does not grow with the number of leaves.
        nodes = [n for _, n in sorted(self.model.nodes.items())]
        leaf = [self.model.is_leaf(n) for n in nodes]
        found = {
            "leaf_id": ("int", [n.node_id for n in nodes]),
            "dt_proba": ("double", [n.positives / n.n if is_leaf and n.n else None for n, is_leaf in zip(nodes, leaf)]),
            "segment": ("string", [self.model.leaf_segment(n, self.segment_rule) if is_leaf else None for n, is_leaf in zip(nodes, leaf)]),
        }
        out = df.withColumn(PLACE, self.leaf_expr(df))
        return out.withColumns({c: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col(PLACE))
                                for c, (kind, values) in found.items()}).drop(PLACE)

    # -- encoding -------------------------------------------------------------------------
    @staticmethod
    def _rule_encoding(rule: BinRule, num: Column, txt: Column) -> Column:
        none = F.lit(None).cast("string")
        if rule.kind == "bins":
            cuts = list(rule.cuts or ())
            expr = F.when(num.isNull(), none)
            for i, c in enumerate(cuts):
                expr = expr.when(num <= F.lit(c), F.lit(f"Bin_{i}"))
            return expr.otherwise(F.lit(f"Bin_{len(cuts)}"))
        if rule.kind == "above_median":
            if rule.median is None or math.isnan(rule.median):
                return none
            return F.when(num >= F.lit(rule.median), F.lit("AboveMedian")).otherwise(none)
        if rule.kind == "levels":
            levels = list(rule.levels or ())
            if not levels:
                return none
            return F.when(txt.isin(levels), txt).otherwise(none)
        raise ValueError(f"unknown bin rule kind {rule.kind!r}")

    def encoding_expr(self, df: DataFrame, feat: str, filled: bool = True) -> Column:
        """The level a row takes for ``feat`` under its own segment's rule (null if none)."""
        if filled:
            num, txt = self.num(df, feat), self.txt(df, feat)
        else:
            types = _typed(df)
            if feat in types:
                num = numeric_value(F.col(feat), types[feat])
                txt = level_text(F.col(feat), types[feat])
            else:
                num, txt = F.lit(None).cast("double"), F.lit(None).cast("string")
        expr = F.lit(None).cast("string")
        for seg in self.model.segments():
            rule = self.model.rules.get((seg, feat))
            if rule is not None:
                expr = F.when(F.col("segment") == F.lit(seg), self._rule_encoding(rule, num, txt)).otherwise(expr)
        return expr

    def with_encodings(self, df: DataFrame, filled: bool = True) -> DataFrame:
        prefix = ENCODED if filled else RAW_ENCODED
        return df.withColumns({prefix + f: self.encoding_expr(df, f, filled) for f in self.rule_features})

    # -- scorecard ------------------------------------------------------------------------
    def z_expr(self) -> Column:
        z = F.lit(None).cast("double")
        for seg in self.model.segments():
            terms = self.model.terms.get(seg, [])
            intercept = sum(t.coefficient for t in terms if t.variable == "Intercept")
            by_feature: dict[str, dict[str, float]] = {}
            for t in terms:
                if t.variable == "Intercept" or t.feature is None or t.level is None:
                    continue
                by_feature.setdefault(t.feature, {})
                by_feature[t.feature][t.level] = by_feature[t.feature].get(t.level, 0.0) + t.coefficient
            if not terms:
                continue
            seg_z = F.lit(float(intercept))
            for feat in sorted(by_feature):
                enc = F.col(ENCODED + feat) if feat in self.rule_features else F.lit(None).cast("string")
                contrib = None
                for level in sorted(by_feature[feat]):
                    hit, coef = enc == F.lit(level), F.lit(by_feature[feat][level])
                    contrib = F.when(hit, coef) if contrib is None else contrib.when(hit, coef)
                seg_z = seg_z + contrib.otherwise(F.lit(0.0))
            z = F.when(F.col("segment") == F.lit(seg), seg_z).otherwise(z)
        return z

    def cutoff_expr(self, cutoff: Cutoff = "best_f1") -> Column:
        """Each row's cutoff: a stored name, one number for all, or a number per segment (0.5 where left out)."""
        if isinstance(cutoff, (int, float)):
            return F.lit(float(cutoff))
        if isinstance(cutoff, str):
            cutoff = {seg: self.model.cutoff(seg, cutoff) for seg in self.model.segments()}
        expr = F.lit(0.5)
        for seg, value in cutoff.items():
            expr = F.when(F.col("segment") == F.lit(seg), F.lit(float(value))).otherwise(expr)
        return expr

    def with_logit(self, df: DataFrame, threshold_type: Cutoff | None = "best_f1") -> DataFrame:
        out = df.withColumn("lr_proba", F.lit(1.0) / (F.lit(1.0) + F.exp(-self.z_expr())))
        if threshold_type is not None:
            out = out.withColumn("prediction", (F.col("lr_proba") >= self.cutoff_expr(threshold_type)).cast("int"))
        return out

    def score(self, df: DataFrame, threshold_type: Cutoff | None = "best_f1") -> DataFrame:
        """Fill, route, encode and score: adds leaf_id, dt_proba, segment, encodings, lr_proba, prediction."""
        out = self.with_tree(self.with_filled(df))
        out = self.with_encodings(out)
        return self.with_logit(out, threshold_type)


def drop_helpers(df: DataFrame) -> DataFrame:
    """Remove the scorer's working columns."""
    return df.drop(*[c for c in df.columns if c.startswith((FILLED, ENCODED, RAW_ENCODED))])
