"""The stored segmented scorecard: six small tables, loaded once per job.

A model is a handful of rows (tree nodes, bin rules, coefficients, cutoffs) whose size does
not grow with the data, so it is brought to the driver after a size check and inlined into
column expressions. Scoring then needs no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.sources import schemas
from scorecraft.sources.tables import read_table, table_path

# Upper bound on rows of any one model table that may be brought to the driver.
MAX_MODEL_TABLE_ROWS = 200_000

SEGMENTS = ("High", "Low")


class ModelNotFound(LookupError):
    """No usable model in the given tables."""


@dataclass(frozen=True)
class FeatureSpec:
    feature: str
    role: str
    fill_number: float | None
    fill_text: str | None


@dataclass(frozen=True)
class TreeNode:
    node_id: int
    parent_id: int | None
    branch: str | None
    depth: int
    feature: str | None
    cut: float | None
    level: str | None
    n: int
    positives: int


@dataclass(frozen=True)
class BinRule:
    segment: str
    feature: str
    kind: str
    cuts: tuple[float, ...] | None
    levels: tuple[str, ...] | None
    median: float | None


@dataclass(frozen=True)
class Term:
    segment: str
    variable: str
    feature: str | None
    level: str | None
    coefficient: float


@dataclass
class StoredModel:
    model_id: int
    split_threshold: float
    label_column: str
    positive_value: str
    negative_value: str
    features: dict[str, FeatureSpec] = field(default_factory=dict)
    nodes: dict[int, TreeNode] = field(default_factory=dict)
    rules: dict[tuple[str, str], BinRule] = field(default_factory=dict)
    terms: dict[str, list[Term]] = field(default_factory=dict)
    cutoffs: dict[tuple[str, str], float] = field(default_factory=dict)

    # -- tree -----------------------------------------------------------------------------
    def children(self, node_id: int) -> dict[str, TreeNode]:
        return {c.branch: c for c in self.nodes.values() if c.parent_id == node_id and c.branch}

    def is_leaf(self, node: TreeNode) -> bool:
        kids = self.children(node.node_id)
        return node.feature is None or "left" not in kids or "right" not in kids

    def root(self) -> TreeNode:
        if 0 not in self.nodes:
            raise ModelNotFound(f"model {self.model_id} has no root tree node")
        return self.nodes[0]

    def leaves(self) -> list[TreeNode]:
        return [n for n in self.nodes.values() if self.is_leaf(n) and self._reachable(n)]

    def _reachable(self, node: TreeNode) -> bool:
        seen = set()
        while node.parent_id is not None and node.node_id not in seen:
            seen.add(node.node_id)
            parent = self.nodes.get(node.parent_id)
            if parent is None or self.is_leaf(parent):
                return False
            node = parent
        return node.node_id == 0

    def leaf_segment(self, leaf: TreeNode, rule: str = "exact") -> str:
        """High or Low for a leaf: ``exact`` compares integer counts, ``threshold`` the stored float."""
        if rule == "exact":
            root = self.root()
            return "High" if leaf.positives * root.n >= root.positives * leaf.n else "Low"
        proba = leaf.positives / leaf.n if leaf.n else None
        return "High" if proba is not None and proba >= self.split_threshold else "Low"

    # -- rules and terms ------------------------------------------------------------------
    def rules_for(self, segment: str) -> list[BinRule]:
        return [r for (s, _), r in sorted(self.rules.items()) if s == segment]

    def segments(self) -> list[str]:
        found = {s for s, _ in self.rules} | set(self.terms)
        return [s for s in SEGMENTS if s in found] + sorted(found - set(SEGMENTS))

    def cutoff(self, segment: str, threshold_type: str = "best_f1") -> float:
        """The stored cutoff; 0.5 for a model without cutoffs or a segment without this one. Unknown names raise."""
        if self.cutoffs and threshold_type not in {name for _, name in self.cutoffs}:
            raise KeyError(f"model {self.model_id} has no cutoff named {threshold_type!r}")
        return self.cutoffs.get((segment, threshold_type), 0.5)


def _bounded_rows(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_MODEL_TABLE_ROWS + 1).collect()
    if len(rows) > MAX_MODEL_TABLE_ROWS:
        raise ValueError(f"{what} holds more than {MAX_MODEL_TABLE_ROWS} rows; not a model table")
    return rows


def read_model_tables(spark: SparkSession, model_dir: str) -> dict[str, DataFrame]:
    """The six model tables from a folder holding ``<name>.parquet`` for each."""
    return {name: read_table(spark, table_path(model_dir, name), schema)
            for name, schema in schemas.MODEL_TABLES.items()}


def active_model_id(tables: dict[str, DataFrame]) -> int:
    rows = _bounded_rows(tables["model_versions"].where(F.col("status") == "active")
                         .select("model_id").distinct(), "model_versions")
    if not rows:
        raise ModelNotFound("no model version has status 'active'")
    if len(rows) > 1:
        raise ModelNotFound(f"{len(rows)} model versions are active; expected exactly one")
    return int(rows[0].model_id)


def load_model(tables: dict[str, DataFrame], model_id: int | None = None) -> StoredModel:
    """Bring one model (the active one by default) to the driver as a :class:`StoredModel`."""
    if model_id is None:
        model_id = active_model_id(tables)
    mine = {name: df.where(F.col("model_id") == F.lit(model_id)) for name, df in tables.items()}
    versions = _bounded_rows(mine["model_versions"], "model_versions")
    if not versions:
        raise ModelNotFound(f"model {model_id} is not in model_versions")
    v = versions[0]
    model = StoredModel(model_id=model_id, split_threshold=float(v.split_threshold),
                        label_column=v.label_column, positive_value=v.positive_value,
                        negative_value=v.negative_value)
    for r in _bounded_rows(mine["model_features"].distinct(), "model_features"):
        model.features[r.feature] = FeatureSpec(r.feature, r.role, r.fill_number, r.fill_text)
    for r in _bounded_rows(mine["tree_nodes"].distinct(), "tree_nodes"):
        model.nodes[int(r.node_id)] = TreeNode(int(r.node_id), r.parent_id, r.branch, int(r.depth),
                                               r.feature, r.cut, r.level, int(r.n), int(r.positives))
    for r in _bounded_rows(mine["bin_rules"].distinct(), "bin_rules"):
        model.rules[(r.segment, r.feature)] = BinRule(
            r.segment, r.feature, r.kind,
            tuple(sorted(c for c in r.cuts if c is not None)) if r.cuts is not None else None,
            tuple(r.levels) if r.levels is not None else None, r.median)
    for r in _bounded_rows(mine["scorecard_terms"].distinct(), "scorecard_terms"):
        model.terms.setdefault(r.segment, []).append(
            Term(r.segment, r.variable, r.feature, r.level, float(r.coefficient)))
    for seg in model.terms:
        model.terms[seg].sort(key=lambda t: t.variable)
    for r in _bounded_rows(mine["cutoffs"].distinct(), "cutoffs"):
        model.cutoffs[(r.segment, r.threshold_type)] = float(r.threshold)
    return model


def load_active_model(spark: SparkSession, model_dir: str) -> StoredModel:
    return load_model(read_model_tables(spark, model_dir))


def model_tables_of(tables: dict[str, DataFrame], model_id: int) -> dict[str, DataFrame]:
    """The rows of one model in each of the six tables."""
    return {name: df.where(F.col("model_id") == F.lit(model_id)) for name, df in tables.items()}


def save_model_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write model tables as ``<folder>/<name>.parquet``; fails if the folder has some already."""
    for name, df in tables.items():
        df.select([f.name for f in schemas.MODEL_TABLES[name].fields]) \
            .coalesce(1).write.parquet(table_path(folder, name))
