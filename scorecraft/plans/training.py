"""Training: raw labelled enrolments to a stored segmented scorecard, plus the jobs on its parts.

The whole run (:func:`train`) is a chain of Spark jobs over one persisted clean table:

1. quarantine unmapped labels, drop identifiers, fill with exact medians and modes;
2. grow the segmentation tree (one pass per level) and route rows to High or Low;
3. per segment: infer roles, learn supervised cuts (median fallback), gather sorted levels;
4. encode with those rules (the scorer's projection), fit one L2 logit per
   segment and one pooled logit on the union of both segments' variables;
5. evaluate in-sample, tune best-F1 / best-F2 cutoffs, rank features by IV;
6. write the six model tables (same layout as the stored model) and the report tables.

Only fill values, splits, cut lists, levels and coefficients reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.functions.metrics import auc_grade, iv_strength
from scorecraft.functions.text import level_text, numeric_value
from scorecraft.operators import evaluation as ev
from scorecraft.operators.binning import approx_quantile_cuts as quantile_cuts
from scorecraft.operators.binning import supervised_cuts as learn_cuts
from scorecraft.operators.binning import with_median_fallback
from scorecraft.operators.cleaning import (clean_training_rows, distinct_counts, drop_columns, labelled,
                                           missing_profile, numeric_long, quarantined)
from scorecraft.operators.encoding import encoding_rules, indicator_catalogue
from scorecraft.operators.evaluation import class_totals
from scorecraft.operators.levels import found_levels
from scorecraft.operators.logit import fit_l2_logit, indicator_columns
from scorecraft.operators.scoring import ENCODED, Scorer
from scorecraft.operators.tree import Tree, fit_tree, quantile_edges, stored_nodes, tree_table
from scorecraft.operators.woe import indicator_counts, information_value, woe_table
from scorecraft.plans import common
from scorecraft.session import fresh_path, input_state
from scorecraft.sources.tables import table_path
from scorecraft.sources import schemas
from scorecraft.sources.model_store import BinRule, FeatureSpec, StoredModel, Term, TreeNode

LABEL = "label"
Table = schemas.LabelledTable


# -- preparation --------------------------------------------------------------------------------
def clean_rows(raw: DataFrame, table: Table = schemas.ENROLMENT_TABLE) -> tuple[DataFrame, dict, dict]:
    """Labelled rows with ``label``, carried keys and filled features (numeric as double)."""
    keep = [c for c in table.keep if c in raw.columns]
    clean, med, mode = clean_training_rows(raw, table, keep)
    return clean.withColumnRenamed(table.label_column, LABEL), med, mode


def continuous_features(rows: DataFrame, table: Table = schemas.ENROLMENT_TABLE, keys: list[str] | None = None,
                        min_distinct: int = 10) -> DataFrame:
    """(keys..., feature) of numeric features with 10 or more distinct values; all others are categorical.

    The result is a local table of a few rows, so jobs that join it do not count again. An estimate settles features with
    many values: fewer than ``min_distinct`` values never give an estimate of ten times as many. The others are counted.
    """
    keys, types = keys or [], {f.name: f.dataType for f in rows.schema.fields}
    found: list[tuple] = []
    if table.numeric:
        sizes = rows.groupBy(*keys).agg(*[F.approx_count_distinct(numeric_value(F.col(f), types[f])).alias(f) for f in table.numeric]).collect()
        many = [f for f in table.numeric if all(r[f] >= 10 * min_distinct for r in sizes)]
        found = [(*r[:len(keys)], f) for r in sizes for f in many]
        if few := [f for f in table.numeric if f not in many]:
            counts = distinct_counts(rows, keys, few).where(F.col("n_distinct") >= min_distinct)
            found += [tuple(r) for r in counts.select(*keys, "feature").collect()]
    return rows.sparkSession.createDataFrame(found, rows.select(*keys, F.lit("").alias("feature")).schema)


def split_roles(rows: DataFrame, table: Table = schemas.ENROLMENT_TABLE) -> tuple[list[str], list[str]]:
    """The continuous and the categorical features."""
    found = {r.feature for r in continuous_features(rows, table).collect()}
    return [f for f in table.features if f in found], [f for f in table.features if f not in found]


# -- the tree -----------------------------------------------------------------------------------
def grow_tree(clean: DataFrame, approx: bool = False, table: Table = schemas.ENROLMENT_TABLE) -> Tree:
    cont, cat = split_roles(clean, table)
    edges = quantile_edges(clean, cont) if approx else None
    return fit_tree(clean, LABEL, cont, cat, edges=edges)


def tree_model(tree: Tree, model_id: int, fills: dict[str, FeatureSpec], table: Table = schemas.ENROLMENT_TABLE) -> StoredModel:
    """A StoredModel holding just the tree (for routing with the scorer)."""
    root = tree.nodes[""]
    model = StoredModel(model_id, root.positives / root.n if root.n else 0.0, table.label_column,
                        table.positive, table.negative, features=dict(fills))
    for r in stored_nodes(tree, model_id):
        model.nodes[r[1]] = TreeNode(r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9])
    return model


def fill_specs(med: dict, mode: dict, continuous: list[str]) -> dict[str, FeatureSpec]:
    specs = {}
    for f in [*med, *mode]:
        if f in continuous:
            specs[f] = FeatureSpec(f, "continuous", med.get(f), None)
        elif f in med:
            v = med.get(f)
            text = None if v is None else (str(int(v)) if float(v).is_integer() else str(v))
            specs[f] = FeatureSpec(f, "categorical", None, text)
        else:
            specs[f] = FeatureSpec(f, "categorical", None, mode.get(f))
    return specs


# -- per-segment encodings ----------------------------------------------------------------------
def learn_rules(segmented: DataFrame, table: Table = schemas.ENROLMENT_TABLE, max_bins: int = 5,
                min_leaf: int = 50) -> dict[tuple[str, str], BinRule]:
    """Supervised cuts (median fallback) or sorted levels per segment and feature, by its role in the segment."""
    continuous = continuous_features(segmented, table, ["segment"])
    rules: dict[tuple[str, str], BinRule] = {}
    if table.numeric:
        long = numeric_long(segmented, list(table.numeric), ["segment", LABEL]).withColumnRenamed("column_name", "feature")
        long = long.join(F.broadcast(continuous), ["segment", "feature"])
        for r in with_median_fallback(learn_cuts(long, max_bins, min_leaf, LABEL), long).collect():
            rules[(r.segment, r.feature)] = BinRule(r.segment, r.feature, "bins", tuple(r.cuts or ()), None, None)
    only: dict[str, list[str]] = {}
    for r in segmented.select("segment").distinct().collect():
        for feature in table.features:
            if (r.segment, feature) not in rules:
                only.setdefault(feature, []).append(r.segment)
                rules[r.segment, feature] = BinRule(r.segment, feature, "levels", None, (), None)
    levels: dict[tuple[str, str], list[str]] = {}
    for segment, feature, level in found_levels(segmented, sorted(only), only, "segment"):
        levels.setdefault((segment, feature), []).append(level)
    for (segment, feature), found in levels.items():
        # Native order: numbers by size, text in binary order.
        order = sorted(found, key=float if feature in table.numeric else None)
        rules[segment, feature] = BinRule(segment, feature, "levels", None, tuple(order), None)
    return rules


def segment_variables(model: StoredModel, segment: str) -> list[tuple[str, str, str]]:
    """Non-baseline indicators of one segment: (variable, feature, level)."""
    out = []
    for rule in model.rules_for(segment):
        if rule.kind == "bins":
            levels = [f"Bin_{i}" for i in range(1, len(rule.cuts or ()) + 1)]
        elif rule.kind == "above_median":
            levels = ["AboveMedian"]
        else:
            levels = list(rule.levels or ())[1:]
        out += [(f"{rule.feature}_{lv}", rule.feature, lv) for lv in levels]
    return out


def fit_segment_logits(encoded: DataFrame, model: StoredModel, C: float = 1.0) -> dict[str, list[Term]]:
    """One L2 logit per segment on its own indicators; a one-label segment gets no terms."""
    terms: dict[str, list[Term]] = {}
    for seg in model.segments():
        variables = segment_variables(model, seg)
        rows, names = indicator_columns(encoded.where(F.col("segment") == seg), variables, ENCODED)
        fit = fit_l2_logit(rows, names, LABEL, C=C)
        if fit is not None:
            terms[seg] = [Term(seg, "Intercept", None, None, fit.intercept),
                          *[Term(seg, *v, fit.coefficients[name]) for name, v in zip(names, variables)]]
    return terms


def pooled_variables(model: StoredModel) -> tuple[list[tuple[str, str, str]], dict[str, list[str]]]:
    variables, owners = {}, {}
    for seg in model.segments():
        for var, feat, level in segment_variables(model, seg):
            variables[var] = (var, feat, level)
            owners.setdefault(var, []).append(seg)
    return [variables[v] for v in sorted(variables)], owners


def fit_pooled_logit(encoded: DataFrame, variables, owners, C: float = 1.0):
    rows, names = indicator_columns(encoded, variables, ENCODED, owners)
    return fit_l2_logit(rows, names, LABEL, C=C)


def pooled_score(encoded: DataFrame, variables, owners, fit) -> DataFrame:
    """Rows with ``pooled_proba`` from the pooled fit (each row encoded by its own segment)."""
    z = F.lit(fit.intercept)
    for i, (var, feat, level) in enumerate(variables):
        coef = fit.coefficients[f"_x{i}"]
        hit = (F.col(ENCODED + feat) == F.lit(level)) & F.col("segment").isin(owners[var])
        z = z + F.when(hit, F.lit(coef)).otherwise(F.lit(0.0))
    return encoded.withColumn("pooled_proba", F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))


# -- the whole run ------------------------------------------------------------------------------
@dataclass
class TrainingResult:
    model: StoredModel
    tree: Tree
    model_dir: str
    tables: dict[str, DataFrame] = field(default_factory=dict)


_MEMO: dict[tuple, TrainingResult] = {}


def store_model(spark: SparkSession, model: StoredModel, train_rows: int, folder: str) -> dict[str, DataFrame]:
    from scorecraft.sources.model_store import save_model_tables
    mid = model.model_id
    versions = spark.createDataFrame(
        [(mid, None, model.label_column, model.positive_value, model.negative_value,
          float(model.split_threshold), "active", train_rows)], schemas.MODEL_VERSIONS) \
        .withColumn("trained_at", F.current_timestamp())
    features = spark.createDataFrame([(mid, s.feature, s.role, s.fill_number, s.fill_text)
                                      for s in model.features.values()], schemas.MODEL_FEATURES)
    nodes = spark.createDataFrame([(mid, n.node_id, n.parent_id, n.branch, n.depth, n.feature, n.cut, n.level,
                                    n.n, n.positives, (n.positives / n.n if n.n else None)
                                    if model.is_leaf(n) else None) for n in model.nodes.values()],
                                  schemas.TREE_NODES)
    rules = spark.createDataFrame([(mid, r.segment, r.feature, r.kind, list(r.cuts) if r.cuts is not None else None,
                                    list(r.levels) if r.levels is not None else None, r.median)
                                   for r in model.rules.values()], schemas.BIN_RULES)
    terms = spark.createDataFrame([(mid, t.segment, t.variable, t.feature, t.level, t.coefficient)
                                   for ts in model.terms.values() for t in ts], schemas.SCORECARD_TERMS)
    cutoffs = spark.createDataFrame([(mid, s, k, v) for (s, k), v in model.cutoffs.items()], schemas.CUTOFFS)
    tables = {"model_versions": versions, "model_features": features, "tree_nodes": nodes,
              "bin_rules": rules, "scorecard_terms": terms, "cutoffs": cutoffs}
    save_model_tables(tables, folder)
    return tables


def train(spark: SparkSession, raw: DataFrame, out_dir: str, table: Table = schemas.ENROLMENT_TABLE, model_id: int = 1,
          approx_tree: bool = False, C: float = 1.0) -> TrainingResult:
    """Train a segmented scorecard from the raw rows of any labelled table and write everything to ``out_dir``."""
    quarantined(raw, table).write.parquet(f"{out_dir}/quarantine")
    missing_profile(raw).write.parquet(f"{out_dir}/missing_profile")
    drop_columns(raw, strict=True, required=list(table.excluded))        # training needs the identifier columns to exist
    clean, med, mode = clean_rows(raw, table)
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_rows = clean.count()
        cont, _ = split_roles(clean, table)
        tree = grow_tree(clean, approx_tree, table)
        model = tree_model(tree, model_id, fill_specs(med, mode, cont), table)
        router = Scorer(model, "exact")
        segmented = router.with_tree(router.with_filled(clean)).persist(StorageLevel.MEMORY_AND_DISK)
        model.rules = learn_rules(segmented, table)
        scorer = Scorer(model, "exact")
        encoded = scorer.with_encodings(segmented).persist(StorageLevel.MEMORY_AND_DISK)
        model.terms = fit_segment_logits(encoded, model, C)
        scored = scorer.with_logit(encoded, None)
        evaluation = ev.evaluation_table(scored, ["segment"]).persist(StorageLevel.MEMORY_AND_DISK)
        for r in evaluation.collect():
            model.cutoffs[(r.segment, r.threshold_type)] = float(r.threshold)
        variables, owners = pooled_variables(model)
        pooled_fit = fit_pooled_logit(encoded, variables, owners, C)
        tables: dict[str, DataFrame] = {"evaluation": evaluation}
        if pooled_fit is not None:
            pooled = pooled_score(encoded, variables, owners, pooled_fit).withColumn("approach", F.lit("Pooled"))
            tables["pooled_evaluation"] = ev.evaluation_table(pooled, ["approach"], "pooled_proba")
            tables["pooled_terms"] = spark.createDataFrame(
                [("Intercept", pooled_fit.intercept)] + [(v[0], pooled_fit.coefficients[f"_x{i}"])
                                                         for i, v in enumerate(variables)],
                "variable string, coefficient double")
        model_dir = f"{out_dir}/model"
        tables.update(store_model(spark, model, n_rows, model_dir))
        # IV of the learned encodings.
        catalogue = indicator_catalogue(spark, model)
        woe = woe_table(indicator_counts(encoded, ["segment"], sorted({f for _, f in model.rules}), LABEL),
                        catalogue, class_totals(encoded, ["segment"], LABEL), ["segment"])
        tables["woe"] = woe
        tables["iv"] = information_value(woe, ["segment"]).withColumn("strength", iv_strength(F.col("iv")))
        tables["segments"] = segmented.select(*[c for c in table.keep if c in segmented.columns], "dt_proba", "segment",
                                              LABEL, "leaf_id")
        tables["tree"] = tree_table(spark, tree)
        tables["rules"] = encoding_rules(tables["bin_rules"])
        for name in ("evaluation", "pooled_evaluation", "pooled_terms", "woe", "iv", "tree", "rules", "segments"):
            if name in tables:
                tables[name].write.parquet(f"{out_dir}/{name}")
                tables[name] = spark.read.parquet(f"{out_dir}/{name}")
        evaluation.unpersist()
        encoded.unpersist()
        segmented.unpersist()
        return TrainingResult(model, tree, model_dir, tables)
    finally:
        clean.unpersist()


def trained(spark: SparkSession, data_dir: str, source: str = "enrolments", approx_tree: bool = False) -> TrainingResult:
    """Train, or reuse this process's result for the same files; new or changed input files train anew."""
    names = ("enrolments",) if source == "enrolments" else ("enrolments", "status_updates")
    state = input_state(spark, *(table_path(data_dir, name) for name in names))
    key = (spark.sparkContext.applicationId, data_dir, source, approx_tree, state)
    if key not in _MEMO:
        if source == "enrolments":
            raw = common.enrolments(spark, data_dir)
        else:
            from scorecraft.plans.merging_jobs import merged_enrolments
            merged, _ = merged_enrolments(spark, data_dir)
            raw = merged.select(*[f.name for f in schemas.ENROLMENTS.fields])
        out = fresh_path(spark, "training", source + ("_approx" if approx_tree else ""))
        _MEMO[key] = train(spark, raw, out, approx_tree=approx_tree)
    return _MEMO[key]
