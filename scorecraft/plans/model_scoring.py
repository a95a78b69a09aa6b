"""Jobs that apply the active stored model to enrolments and applicants.

Each job is one scan plus projections; the only shuffles are the final small aggregations of
the summary jobs. Model tables are read once and inlined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorecraft.operators.cleaning import apply_fills, labelled
from scorecraft.operators.encoding import encoded_long, indicators_long
from scorecraft.operators.scoring import ENCODED, RAW_ENCODED, Cutoff, Scorer, drop_helpers
from scorecraft.plans import common
from scorecraft.session import fresh_path, stage_path
from scorecraft.sources import schemas
from scorecraft.sources.model_store import (ModelNotFound, active_model_id, load_model, model_tables_of,
                                            read_model_tables, save_model_tables)
from scorecraft.sources.partitioned import PartitionedTable
from scorecraft.sources.tables import file_schema, read_table
from scorecraft.sources.versioned import input_key


# -- the tree ---------------------------------------------------------------------------------
def tree_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enrolment row with the leaf it reaches in the active tree and that leaf's probability."""
    rows, _ = common.routed_enrolments(spark, data_dir)
    return rows.select("enrolment_id", "loaded_at", "leaf_id", "dt_proba")


def segment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enrolment row routed to High (leaf rate at least the stored threshold) or Low, as in scoring."""
    rows, _ = common.routed_enrolments(spark, data_dir)
    return rows.select("enrolment_id", "loaded_at", "segment")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, share, positive rate and mean tree probability per segment, with the rate gap."""
    rows, _ = common.routed_enrolments(spark, data_dir, labelled_only=True)
    per = rows.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("positive_rate"),
                                      F.avg("dt_proba").alias("mean_proba"))
    whole = Window.partitionBy()
    gap = F.when(F.count(F.lit(1)).over(whole) > 1,
                 F.max("positive_rate").over(whole) - F.min("positive_rate").over(whole)).otherwise(F.lit(0.0))
    return per.select("segment", "n", (F.col("n") / F.sum("n").over(whole)).alias("share"),
                      F.col("positive_rate").cast("double").alias("positive_rate"),
                      F.col("mean_proba").cast("double").alias("mean_proba"), gap.alias("rate_gap"))


def resource_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at risk of quitting per segment, their share of all at-risk rows and the Low segment's recovery."""
    rows, _ = common.routed_enrolments(spark, data_dir, labelled_only=True)
    per = rows.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("positive_rate"),
                                      F.count_if(F.col("label") == 0).cast("double").alias("at_risk"))
    whole = Window.partitionBy()
    return per.select(
        "segment", "n", "positive_rate", "at_risk",
        F.coalesce(F.try_divide(F.col("at_risk"), F.sum("at_risk").over(whole)), F.lit(0.0)).alias("resource_share"),
        F.when(F.col("segment") == "Low", F.lit(0.3) * F.col("at_risk")).alias("expected_recovery"))


def write_stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each enrolment's segment to a stage table partitioned by segment.

    Every run makes a new version, which takes the place of the earlier one for readers. Segments with the
    same rows as before keep their files.
    """
    rows = common.routed_enrolments(spark, data_dir)[0].select("enrolment_id", "loaded_at", "segment")
    table = PartitionedTable(spark, stage_path(spark, "stages", "segments", input_key(data_dir)), rows.schema)
    table.replace(rows, "segment")
    return table.read()


# -- stored encodings -------------------------------------------------------------------------
def _raw_encoded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Scorer]:
    rows, scorer = common.routed_enrolments(spark, data_dir)
    return scorer.with_encodings(rows, filled=False), scorer


def _rule_rows(scorer: Scorer, kind: str) -> list[tuple[str, str]]:
    return [(seg, feat) for (seg, feat), r in sorted(scorer.model.rules.items()) if r.kind == kind]


def apply_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enrolment's unfilled continuous values assigned to its segment's stored right-closed bins."""
    rows, scorer = _raw_encoded(spark, data_dir)
    feats = sorted({f for _, f in _rule_rows(scorer, "bins")})
    pairs = _rule_rows(scorer, "bins")
    long = encoded_long(rows, ["enrolment_id", "loaded_at", "segment"], feats, RAW_ENCODED)
    keep = F.lit(False)
    for seg, feat in pairs:
        keep = keep | ((F.col("segment") == seg) & (F.col("feature") == feat))
    return long.where(keep).select("enrolment_id", "loaded_at", "segment", "feature", F.col("level").alias("bin"))


def above_median_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 where the unfilled value is at least the stored training median, for features not binned."""
    rows, scorer = _raw_encoded(spark, data_dir)
    pairs = _rule_rows(scorer, "above_median")
    feats = sorted({f for _, f in pairs})
    long = encoded_long(rows, ["enrolment_id", "loaded_at", "segment"], feats, RAW_ENCODED)
    keep = F.lit(False)
    for seg, feat in pairs:
        keep = keep | ((F.col("segment") == seg) & (F.col("feature") == feat))
    return long.where(keep).select("enrolment_id", "loaded_at", "segment", "feature",
                                   (F.col("level") == "AboveMedian").cast("int").alias("flag")) \
        .fillna(0, ["flag"])


def dummies_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 for every stored level except the baseline, from each row's unfilled text."""
    rows, scorer = _raw_encoded(spark, data_dir)
    arr = []
    for (seg, feat), rule in sorted(scorer.model.rules.items()):
        if rule.kind != "levels":
            continue
        for level in list(rule.levels or ())[1:]:
            arr.append((seg, feat, level))
    if not arr:
        return rows.select("enrolment_id", "loaded_at", F.lit(None).cast("string").alias("variable"),
                           F.lit(None).cast("int").alias("value")).limit(0)
    by_seg: dict[str, list] = {}
    for seg, feat, level in arr:
        by_seg.setdefault(seg, []).append(F.struct(
            F.lit(f"{feat}_{level}").alias("variable"),
            F.coalesce((F.col(RAW_ENCODED + feat) == F.lit(level)).cast("int"), F.lit(0)).alias("value")))
    choice = F.lit(None)
    for seg, items in by_seg.items():
        choice = F.when(F.col("segment") == seg, F.array(*items)).otherwise(choice)
    return rows.select("enrolment_id", "loaded_at", F.inline(choice))


def logit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enrolment row's completion probability from its segment's stored scorecard."""
    rows, _ = common.scored_enrolments(spark, data_dir, labelled_only=False, threshold_type=None)
    return rows.select("enrolment_id", "loaded_at", "segment", "lr_proba")


def union_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows in long form over the union of both segments' scorecard variables."""
    rows, scorer = common.scored_enrolments(spark, data_dir, threshold_type=None)
    variables = {}
    for seg, terms in scorer.model.terms.items():
        for t in terms:
            if t.variable != "Intercept" and t.feature is not None:
                variables[t.variable] = (t.feature, t.level)
    names = {seg: {t.variable for t in terms} for seg, terms in scorer.model.terms.items()}

    def design(own: set[str]) -> list[tuple[str, str | None, str]]:
        return [(var, feat if var in own and feat in scorer.rule_features else None, level)
                for var, (feat, level) in sorted(variables.items())]

    return indicators_long(rows, ["enrolment_id", "loaded_at", "label"], {seg: design(own) for seg, own in names.items()}, design(set()))


# -- applicants -------------------------------------------------------------------------------
def _scored_applicants(spark: SparkSession, data_dir: str, threshold_type: str | None = "best_f1"):
    model = common.active_model(spark, data_dir)
    scorer = Scorer(model, "threshold")
    return scorer.score(common.applicants(spark, data_dir), threshold_type), scorer


def score_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants scored by the active model: segment, tree and scorecard probabilities, best-F1 class."""
    rows, _ = _scored_applicants(spark, data_dir)
    return rows.select("applicant_id", "segment", "dt_proba", "lr_proba", "prediction")


def impute_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants with missing values replaced by the active model's stored fills."""
    model = common.active_model(spark, data_dir)
    numeric = {f: s.fill_number for f, s in model.features.items() if s.role == "continuous"}
    text = {f: s.fill_text for f, s in model.features.items() if s.role != "continuous"}
    filled = apply_fills(common.applicants(spark, data_dir), numeric, text)
    return filled.select("applicant_id", F.col("payment_method").cast("string"), F.col("gender").cast("string"),
                         F.col("credit").cast("double"), F.col("age").cast("double"),
                         F.col("annual_income").cast("double"))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants encoded into exactly their segment's scorecard variables (absent ones 0)."""
    rows, scorer = _scored_applicants(spark, data_dir, None)
    choice = F.lit(None)
    for seg, terms in scorer.model.terms.items():
        items = []
        for t in terms:
            if t.variable == "Intercept" or t.feature is None:
                continue
            enc = F.col(ENCODED + t.feature) if t.feature in scorer.rule_features else F.lit(None).cast("string")
            items.append(F.struct(F.lit(t.variable).alias("variable"),
                                  F.coalesce((enc == F.lit(t.level)).cast("int"), F.lit(0)).alias("value")))
        if items:
            choice = F.when(F.col("segment") == seg, F.array(*items)).otherwise(choice)
    return rows.select("applicant_id", "segment", F.inline(choice))


POLICIES = ("best_f2", "uniform_0.3", "high_only_0.4")


def policy_threshold(scorer: Scorer, policy: str):
    """The cutoff column of a named policy: a stored cutoff name, 'uniform_<t>' or '<segment>_only_<t>'.

    A stored name falls back to 0.5 when the model has no cutoffs at all and is an error when
    the model has cutoffs but not that name for a segment.
    """
    model = scorer.model
    if policy.startswith("uniform_"):
        return F.lit(float(policy.split("_", 1)[1]))
    if "_only_" in policy:
        seg, value = policy.split("_only_")
        seg = seg.capitalize()
        return F.when(F.col("segment") == seg, F.lit(float(value))).otherwise(F.lit(0.5))
    if not model.cutoffs:
        return F.lit(0.5)
    expr = F.lit(0.5)
    for seg in model.segments():
        if (seg, policy) not in model.cutoffs:
            raise KeyError(f"model {model.model_id} has cutoffs but no {policy!r} cutoff for segment {seg}")
        expr = F.when(F.col("segment") == seg, F.lit(model.cutoffs[(seg, policy)])).otherwise(expr)
    return expr


def threshold_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants classified under a stored best-F2, a uniform 0.3 and a High-only 0.4 policy."""
    rows, scorer = _scored_applicants(spark, data_dir, None)
    items = [F.struct(F.lit(p).alias("policy"), policy_threshold(scorer, p).cast("double").alias("threshold"))
             for p in POLICIES]
    out = rows.select("applicant_id", "lr_proba", F.inline(F.array(*items)))
    return out.select("applicant_id", "policy", "threshold",
                      (F.col("lr_proba") >= F.col("threshold")).cast("int").alias("prediction"))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored applicants per segment and predicted class, with shares of all rows."""
    rows, _ = _scored_applicants(spark, data_dir)
    per = rows.groupBy("segment", "prediction").agg(F.count(F.lit(1)).alias("n"))
    return per.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def prediction_summary_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily report: applicants per arrival batch, segment and class, with the batch's positive rate."""
    rows, _ = _scored_applicants(spark, data_dir)
    per = rows.groupBy("batch_id", "segment", "prediction").agg(F.count(F.lit(1)).alias("n"))
    batch = Window.partitionBy("batch_id")
    rate = F.sum(F.when(F.col("prediction") == 1, F.col("n")).otherwise(0)).over(batch) / F.sum("n").over(batch)
    return per.withColumn("batch_rate", rate.cast("double"))


def unseen_levels(rows: DataFrame, scorer: Scorer) -> DataFrame:
    """(segment, feature, value, n) for filled text values no stored level of the segment matches."""
    pairs = [(seg, feat, r) for (seg, feat), r in sorted(scorer.model.rules.items()) if r.kind == "levels"]
    if not pairs:
        return rows.select("segment", F.lit(None).cast("string").alias("feature"),
                           F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n")).limit(0)
    feats = sorted({f for _, f, _ in pairs})
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), scorer.txt(rows, f).alias("value")) for f in feats])
    long = rows.select("segment", F.inline(arr)).where(F.col("value").isNotNull())
    unseen = F.lit(False)
    for seg, feat, rule in pairs:
        levels = list(rule.levels or ())
        known = F.col("value").isin(levels) if levels else F.lit(False)
        unseen = unseen | ((F.col("segment") == seg) & (F.col("feature") == feat) & ~known)
    return long.where(unseen).groupBy("segment", "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def unseen_levels_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values the active model never saw, per segment and feature, written beside the scores."""
    rows, scorer = _scored_applicants(spark, data_dir)
    report = unseen_levels(rows, scorer)
    path = fresh_path(spark, "scoring", "unseen_levels")
    report.write.parquet(path)
    return spark.read.parquet(path)


def score_applicant_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read applicant files with the declared schema, score every row and write inputs plus scores."""
    model = common.active_model(spark, data_dir)     # fails when no model is active
    scorer = Scorer(model, "threshold")
    rows = common.applicants(spark, data_dir)
    scored = drop_helpers(scorer.score(rows)).drop("leaf_id")
    out = scored.select(*[f.name for f in schemas.APPLICANTS.fields], "segment", "dt_proba", "lr_proba",
                        "prediction")
    path = output_dir or fresh_path(spark, "scoring", "scored_applicants")
    out.write.parquet(path)
    return read_table(spark, path, out.schema)


def score_file(spark: SparkSession, model_dir: str, path: str, output_dir: str, cutoff: Cutoff = "best_f1") -> DataFrame:
    """Score any Parquet or headered CSV file, or a folder of them, and write the result to the new folder ``output_dir``.

    The file needs the active model's features only; a missing one raises ``SchemaMismatch``. Its other columns
    pass through (as text from CSV, unless ``applicants`` declares their type), except those named like a score, which the score replaces. ``cutoff`` is a
    stored cutoff's name, a number, or a number per segment.
    """
    scorer = Scorer(common.active_model(spark, model_dir), "threshold")
    declared = {f.name: f for f in schemas.APPLICANTS.fields}
    columns = {f.name: declared.get(f.name, f) for f in file_schema(spark, path).fields}
    for name in scorer.features_used():
        spec = scorer.model.features.get(name)
        plain = T.DoubleType() if spec and spec.role == "continuous" else T.StringType()
        columns[name] = declared.get(name) or T.StructField(name, plain)
    rows = read_table(spark, path, T.StructType(list(columns.values())))
    scores = ["segment", "dt_proba", "lr_proba", "prediction"]
    out = scorer.score(rows.drop(*scores), cutoff).select(*[c for c in columns if c not in scores], *scores)
    out.write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def model_tables_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the active model's six tables, reload them and score applicants from the copy."""
    tables = read_model_tables(spark, data_dir)
    model_id = active_model_id(tables)
    folder = folder or fresh_path(spark, "models", f"model_{model_id}")
    save_model_tables(model_tables_of(tables, model_id), folder)
    reloaded = read_model_tables(spark, folder)
    try:
        model = load_model(reloaded)
    except ModelNotFound as err:
        raise ModelNotFound(f"no active model in {folder}: {err}") from err
    scorer = Scorer(model, "threshold")
    scored = scorer.score(common.applicants(spark, data_dir))
    return scored.select("applicant_id", "segment", "dt_proba", "lr_proba", "prediction")


def labelled_segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled enrolments with their segment, for stage jobs."""
    rows, _ = common.routed_enrolments(spark, data_dir)
    return labelled(rows)


# -- reference SQL (DuckDB) --------------------------------------------------------------------
# The stored model applied in SQL: fill from model_features, walk tree_nodes with a recursive
# CTE, encode with bin_rules (list functions) and sum matching scorecard_terms.
_NUMBER_TEXT = ("CASE WHEN {c} IS NULL OR isnan(CAST({c} AS DOUBLE)) THEN NULL "
                "WHEN CAST({c} AS DOUBLE) = floor(CAST({c} AS DOUBLE)) THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) "
                "ELSE CAST({c} AS VARCHAR) END")


def _value_rows(table: str) -> str:
    parts = []
    for f in schemas.FEATURES:
        if f in schemas.NUMERIC_FEATURES:
            num = f"CASE WHEN isnan(CAST({f} AS DOUBLE)) THEN NULL ELSE CAST({f} AS DOUBLE) END"
            txt = _NUMBER_TEXT.format(c=f)
        else:
            num, txt = "CAST(NULL AS DOUBLE)", f
        parts.append(f"SELECT rid, '{f}' AS feature, {num} AS num, {txt} AS txt FROM base")
    return " UNION ALL ".join(parts)


def _scoring_ctes(table: str) -> str:
    return f"""
active AS (SELECT model_id, split_threshold FROM model_versions WHERE status = 'active'),
mf AS (SELECT f.* FROM model_features f JOIN active USING (model_id)),
tn AS (SELECT t.* FROM tree_nodes t JOIN active USING (model_id)),
br AS (SELECT b.* FROM bin_rules b JOIN active USING (model_id)),
terms AS (SELECT s.* FROM scorecard_terms s JOIN active USING (model_id)),
base AS (SELECT row_number() OVER () AS rid, * FROM {table}),
vals AS ({_value_rows(table)}),
filled AS (
  SELECT v.rid, v.feature,
         CASE WHEN mf.role = 'continuous' THEN coalesce(v.num, mf.fill_number) ELSE v.num END AS num_f,
         CASE WHEN mf.role = 'continuous' THEN v.txt ELSE coalesce(v.txt, mf.fill_text) END AS txt_f
  FROM vals v LEFT JOIN mf USING (feature)),
walk AS (
  SELECT rid, 0 AS node_id FROM base
  UNION ALL
  SELECT w.rid, c.node_id
  FROM walk w
  JOIN tn p ON p.node_id = w.node_id AND p.feature IS NOT NULL
  JOIN filled f ON f.rid = w.rid AND f.feature = p.feature
  JOIN tn c ON c.parent_id = p.node_id AND c.branch = CASE
      WHEN p.cut IS NOT NULL AND NOT isnan(p.cut) THEN CASE WHEN f.num_f <= p.cut THEN 'left' ELSE 'right' END
      ELSE CASE WHEN f.txt_f = p.level THEN 'right' ELSE 'left' END END),
leaf AS (
  SELECT w.rid, w.node_id AS leaf_id, CAST(l.positives AS DOUBLE) / l.n AS dt_proba,
         CASE WHEN CAST(l.positives AS DOUBLE) / l.n >= a.split_threshold THEN 'High' ELSE 'Low' END AS segment
  FROM walk w JOIN tn l ON l.node_id = w.node_id AND l.feature IS NULL
  CROSS JOIN (SELECT * FROM tn WHERE node_id = 0) r CROSS JOIN active a),
enc AS (
  SELECT f.rid, s.segment, b.feature,
         CASE b.kind
           WHEN 'bins' THEN CASE WHEN f.num_f IS NULL THEN NULL
                                 ELSE 'Bin_' || CAST(len(list_filter(b.cuts, lambda c: c < f.num_f)) AS VARCHAR) END
           WHEN 'above_median' THEN CASE WHEN f.num_f >= b.median THEN 'AboveMedian' END
           WHEN 'levels' THEN CASE WHEN list_contains(b.levels, f.txt_f) THEN f.txt_f END
         END AS level
  FROM leaf s JOIN filled f USING (rid) JOIN br b ON b.segment = s.segment AND b.feature = f.feature),
contrib AS (
  SELECT e.rid, list(t.coefficient ORDER BY e.feature) AS cs
  FROM enc e JOIN terms t ON t.segment = e.segment AND t.feature = e.feature AND t.level = e.level
  GROUP BY e.rid),
scored AS (
  SELECT s.*,
         1.0 / (1.0 + exp(-list_reduce(list_prepend(i.coefficient, coalesce(c.cs, [])), lambda a, b: a + b)))
           AS lr_proba,
         coalesce((SELECT k.threshold FROM cutoffs k JOIN active USING (model_id)
                   WHERE k.segment = s.segment AND k.threshold_type = 'best_f1'), 0.5) AS best_f1
  FROM leaf s
  LEFT JOIN contrib c USING (rid)
  LEFT JOIN terms i ON i.segment = s.segment AND i.variable = 'Intercept'),
rows AS (SELECT base.*, scored.* EXCLUDE (rid) FROM base JOIN scored USING (rid))"""


SCORED_ENROLMENTS = _scoring_ctes("enrolments")
SCORED_APPLICANTS = _scoring_ctes("applicants")
_LABEL = "CASE WHEN service_status = 'Complete' THEN 1 WHEN service_status = 'Quit' THEN 0 END"

TREE_SCORE_SQL = "WITH RECURSIVE " + SCORED_ENROLMENTS + """
SELECT enrolment_id, loaded_at, CAST(leaf_id AS INTEGER) AS leaf_id, dt_proba FROM rows"""

SEGMENT_SPLIT_SQL = "WITH RECURSIVE " + SCORED_ENROLMENTS + """
SELECT enrolment_id, loaded_at, segment FROM rows"""

SEGMENT_SUMMARY_SQL = "WITH RECURSIVE " + SCORED_ENROLMENTS + f""",
lab AS (SELECT segment, dt_proba, {_LABEL} AS label FROM rows),
per AS (SELECT segment, count(*) AS n, avg(label) AS positive_rate, avg(dt_proba) AS mean_proba
        FROM lab WHERE label IS NOT NULL GROUP BY segment)
SELECT segment, n, n / sum(n) OVER () AS share, positive_rate, mean_proba,
       CASE WHEN count(*) OVER () > 1 THEN max(positive_rate) OVER () - min(positive_rate) OVER () ELSE 0 END
         AS rate_gap
FROM per"""

RESOURCE_ALLOCATION_SQL = "WITH RECURSIVE " + SCORED_ENROLMENTS + f""",
lab AS (SELECT segment, {_LABEL} AS label FROM rows),
per AS (SELECT segment, count(*) AS n, avg(label) AS positive_rate,
               CAST(count(*) FILTER (WHERE label = 0) AS DOUBLE) AS at_risk
        FROM lab WHERE label IS NOT NULL GROUP BY segment)
SELECT segment, n, positive_rate, at_risk, at_risk / sum(at_risk) OVER () AS resource_share,
       CASE WHEN segment = 'Low' THEN 0.3 * at_risk END AS expected_recovery
FROM per"""

LOGIT_SCORE_SQL = "WITH RECURSIVE " + SCORED_ENROLMENTS + """
SELECT enrolment_id, loaded_at, segment, lr_proba FROM rows"""

SCORE_APPLICANTS_SQL = "WITH RECURSIVE " + SCORED_APPLICANTS + """
SELECT applicant_id, segment, dt_proba, lr_proba, CAST(lr_proba >= best_f1 AS INTEGER) AS prediction FROM rows"""

PREDICTION_SUMMARY_SQL = "WITH RECURSIVE " + SCORED_APPLICANTS + """,
p AS (SELECT segment, CAST(lr_proba >= best_f1 AS INTEGER) AS prediction FROM rows)
SELECT segment, prediction, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM p GROUP BY segment, prediction"""

PREDICTION_SUMMARY_BY_BATCH_SQL = "WITH RECURSIVE " + SCORED_APPLICANTS + """,
p AS (SELECT batch_id, segment, CAST(lr_proba >= best_f1 AS INTEGER) AS prediction FROM rows),
g AS (SELECT batch_id, segment, prediction, count(*) AS n FROM p GROUP BY batch_id, segment, prediction)
SELECT batch_id, segment, prediction, n,
       sum(CASE WHEN prediction = 1 THEN n ELSE 0 END) OVER (PARTITION BY batch_id) / sum(n) OVER (PARTITION BY batch_id)
         AS batch_rate
FROM g"""

IMPUTE_CONSTANTS_SQL = """
WITH active AS (SELECT model_id FROM model_versions WHERE status = 'active'),
mf AS (SELECT f.* FROM model_features f JOIN active USING (model_id))
SELECT applicant_id,
       coalesce(payment_method, (SELECT fill_text FROM mf WHERE feature = 'payment_method')) AS payment_method,
       coalesce(gender, (SELECT fill_text FROM mf WHERE feature = 'gender')) AS gender,
       coalesce(CAST(credit AS DOUBLE), (SELECT fill_number FROM mf WHERE feature = 'credit')) AS credit,
       coalesce(CAST(age AS DOUBLE), (SELECT fill_number FROM mf WHERE feature = 'age')) AS age,
       coalesce(CASE WHEN isnan(annual_income) THEN NULL ELSE annual_income END,
                (SELECT fill_number FROM mf WHERE feature = 'annual_income')) AS annual_income
FROM applicants
"""

APPLY_BINS_SQL = "WITH RECURSIVE " + SCORED_ENROLMENTS + """
SELECT r.enrolment_id, r.loaded_at, r.segment, b.feature,
       CASE WHEN v.num IS NULL THEN NULL
            ELSE 'Bin_' || CAST(len(list_filter(b.cuts, lambda c: c < v.num)) AS VARCHAR) END AS bin
FROM rows r JOIN br b ON b.segment = r.segment AND b.kind = 'bins'
JOIN vals v ON v.rid = r.rid AND v.feature = b.feature"""

ABOVE_MEDIAN_FLAG_SQL = "WITH RECURSIVE " + SCORED_ENROLMENTS + """
SELECT r.enrolment_id, r.loaded_at, r.segment, b.feature,
       CAST(coalesce(v.num >= b.median, false) AS INTEGER) AS flag
FROM rows r JOIN br b ON b.segment = r.segment AND b.kind = 'above_median'
JOIN vals v ON v.rid = r.rid AND v.feature = b.feature"""

DUMMIES_DROP_FIRST_SQL = "WITH RECURSIVE " + SCORED_ENROLMENTS + """,
lv AS (SELECT segment, feature, unnest(levels[2:]) AS level FROM br WHERE kind = 'levels')
SELECT r.enrolment_id, r.loaded_at, lv.feature || '_' || lv.level AS variable,
       CAST(coalesce(v.txt = lv.level, false) AS INTEGER) AS value
FROM rows r JOIN lv ON lv.segment = r.segment
JOIN vals v ON v.rid = r.rid AND v.feature = lv.feature"""

THRESHOLD_POLICY_SQL = "WITH RECURSIVE " + SCORED_APPLICANTS + """,
pol AS (
  SELECT r.applicant_id, r.lr_proba, 'best_f2' AS policy,
         coalesce((SELECT k.threshold FROM cutoffs k JOIN active USING (model_id)
                   WHERE k.segment = r.segment AND k.threshold_type = 'best_f2'), 0.5) AS threshold
  FROM rows r
  UNION ALL SELECT applicant_id, lr_proba, 'uniform_0.3', 0.3 FROM rows
  UNION ALL SELECT applicant_id, lr_proba, 'high_only_0.4', CASE WHEN segment = 'High' THEN 0.4 ELSE 0.5 END
  FROM rows)
SELECT applicant_id, policy, threshold, CAST(lr_proba >= threshold AS INTEGER) AS prediction FROM pol"""
