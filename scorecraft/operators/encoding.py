"""Indicator encodings: the catalogue of a model's 0/1 variables, long-form encodings and rule text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.functions.text import two_decimals
from scorecraft.operators.scoring import ENCODED
from scorecraft.sources.model_store import StoredModel

CATALOGUE_SCHEMA = "segment string, feature string, feature_type string, level string, variable string"


def indicator_catalogue(spark: SparkSession, model: StoredModel, include_baseline: bool = False) -> DataFrame:
    """One row per 0/1 indicator of each segment's encoding.

    Without the baseline: Bin_1..Bin_k of binned features, AboveMedian, and every stored level
    except the first. With it (the textbook IV): Bin_0..Bin_k, AboveMedian and BelowMedian, and
    every level.
    """
    rows = []
    for (segment, feature), rule in sorted(model.rules.items()):
        if rule.kind == "bins":
            k = len(rule.cuts or ())
            levels = [f"Bin_{i}" for i in range(0 if include_baseline else 1, k + 1)]
            ftype = "continuous"
        elif rule.kind == "above_median":
            levels = ["AboveMedian", "BelowMedian"] if include_baseline else ["AboveMedian"]
            ftype = "continuous"
        else:
            stored = list(rule.levels or ())
            levels = stored if include_baseline else stored[1:]
            ftype = "categorical"
        rows += [(segment, feature, ftype, lv, f"{feature}_{lv}") for lv in levels]
    return spark.createDataFrame(rows, CATALOGUE_SCHEMA)


def encoded_long(df: DataFrame, keys: list[str], features: list[str], prefix: str = ENCODED) -> DataFrame:
    """(keys..., feature, level) for each row and feature; level is null where nothing matched."""
    if not features:
        return df.select(*keys, F.lit(None).cast("string").alias("feature"), F.lit(None).cast("string").alias("level")).limit(0)
    arr = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(prefix + f).alias("level")) for f in features])
    return df.select(*keys, F.inline(arr))


def indicators_long(df: DataFrame, keys: list[str], variables: dict[str, list[tuple[str, str | None, str]]],
                    otherwise: list[tuple[str, str | None, str]] | None = None) -> DataFrame:
    """(keys..., variable, value) for each row and 0/1 variable of its segment.

    ``variables`` lists (variable, feature, level) per segment: the value is 1 if the feature is encoded as the level,
    else 0, as it is without a feature. Rows of other segments have the variables of ``otherwise``, or none.

    The variables are one constant per segment, so the work for a row doesn't grow into an expression per variable,
    which gives methods that are too long for the JVM to compile.
    """
    features = sorted({f for items in [*variables.values(), otherwise or []] for _, f, _ in items if f is not None})
    if not any([*variables.values(), otherwise]):
        return df.select(*keys, F.lit("").alias("variable"), F.lit(0).alias("value")).limit(0)

    def constant(items: list[tuple[str, str | None, str]]):
        return F.array(*[F.struct(F.lit(v).alias("variable"), F.lit(features.index(f) if f is not None else -1).alias("at"),
                                  F.lit(level).cast("string").alias("level")) for v, f, level in items])

    own = constant(otherwise) if otherwise else F.lit(None)
    for segment, items in variables.items():
        if items:
            own = F.when(F.col("segment") == segment, constant(items)).otherwise(own)
    encoded = F.array(*[F.col(ENCODED + f) for f in features]) if features else F.array(F.lit(None).cast("string"))
    long = df.select(*keys, encoded.alias("_encoded"), F.explode(own).alias("_own"))
    hit = F.get("_encoded", F.col("_own.at")) == F.col("_own.level")
    return long.select(*keys, "_own.variable", F.coalesce(hit.cast("int"), F.lit(0)).alias("value"))


def with_full_encodings(df: DataFrame, model: StoredModel, features: list[str]) -> DataFrame:
    """Re-express above-median encodings so that the complement is its own level (BelowMedian)."""
    cols = {}
    for f in features:
        kinds = {seg: r.kind for (seg, feat), r in model.rules.items() if feat == f}
        above_segments = [s for s, k in kinds.items() if k == "above_median"]
        if not above_segments:
            continue
        enc = F.col(ENCODED + f)
        is_above_rule = F.col("segment").isin(above_segments)
        cols[ENCODED + f] = F.when(is_above_rule & enc.isNull(), F.lit("BelowMedian")).otherwise(enc)
    return df.withColumns(cols) if cols else df


def encoding_rules(bin_rules: DataFrame) -> DataFrame:
    """Readable rules from stored bin rules: one row per bin and per non-baseline level."""
    r = bin_rules.withColumn("cuts", F.array_sort(F.filter("cuts", lambda c: c.isNotNull())))
    f = F.col("feature")
    cuts = r.where(F.col("kind") == "bins").select(
        "segment", "feature", "cuts", F.explode(F.sequence(F.lit(0), F.size("cuts"))).alias("i"))
    k = F.size("cuts")
    lo = two_decimals(F.element_at("cuts", F.greatest(F.col("i"), F.lit(1))))
    hi = two_decimals(F.element_at("cuts", F.least(F.col("i") + 1, F.greatest(k, F.lit(1)))))
    rule = (F.when(k == 0, F.concat_ws(" ", f, F.lit("= any")))
            .when(F.col("i") == 0, F.concat_ws(" ", f, F.lit("<="), hi))
            .when(F.col("i") == k, F.concat_ws(" ", f, F.lit(">"), lo))
            .otherwise(F.concat_ws(" ", lo, F.lit("<"), f, F.lit("<="), hi)))
    bins = cuts.select(
        "segment", "feature", F.lit("continuous").alias("feature_type"),
        F.concat(F.lit("Bin_"), F.col("i").cast("string")).alias("bin"),
        F.array_join(F.transform("cuts", lambda c: two_decimals(c)), ", ").alias("split_points"),
        rule.alias("rule"))
    above = r.where(F.col("kind") == "above_median").select(
        "segment", "feature", F.lit("continuous").alias("feature_type"), F.lit("AboveMedian").alias("bin"),
        two_decimals(F.col("median")).alias("split_points"),
        F.concat_ws(" ", f, F.lit(">="), two_decimals(F.col("median"))).alias("rule"))
    levels = r.where(F.col("kind") == "levels").select(
        "segment", "feature", F.posexplode("levels").alias("pos", "level")).where(F.col("pos") >= 1)
    levels = levels.select(
        "segment", "feature", F.lit("categorical").alias("feature_type"), F.col("level").alias("bin"),
        F.lit("N/A").alias("split_points"), F.concat_ws(" ", f, F.lit("="), F.col("level")).alias("rule"))
    return bins.unionByName(above).unionByName(levels)
