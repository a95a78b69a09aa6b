"""Declared schemas of the input tables and of the stored-model tables.

Reads use these instead of inferring types, so a file whose columns do not fit fails loudly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The thirteen model features, in table order.
FEATURES = [
    "service_type", "credit", "age", "annual_income", "government", "market", "new_customer",
    "payment_method", "gender", "dependents", "marital_status", "classification1", "classification2",
]
NUMERIC_FEATURES = ["credit", "age", "annual_income", "classification1", "classification2"]
TEXT_FEATURES = [f for f in FEATURES if f not in NUMERIC_FEATURES]
# Categorical inputs of the segmentation tree's one-hot matrix.
CATEGORICAL_FEATURES = TEXT_FEATURES + ["classification1", "classification2"]
CONTINUOUS_CANDIDATES = ["credit", "age", "annual_income"]

LABEL_COLUMN = "service_status"
POSITIVE_VALUE = "Complete"
NEGATIVE_VALUE = "Quit"

# Identifier and time-leakage columns removed before modelling; training requires the first six.
ID_AND_LEAKAGE = ["enrolment_id", "cust_id", "service_start_date", "weeks_with_service",
                  "start_year", "start_month"]
LOAD_COLUMNS = ["loaded_at", "source_file"]
EXCLUDED = ID_AND_LEAKAGE + LOAD_COLUMNS

_FEATURE_FIELDS = [
    T.StructField("service_type", T.StringType()),
    T.StructField("credit", T.LongType()),
    T.StructField("age", T.LongType()),
    T.StructField("annual_income", T.DoubleType()),
    T.StructField("government", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("new_customer", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("dependents", T.StringType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("classification1", T.LongType()),
    T.StructField("classification2", T.LongType()),
]

ENROLMENTS = T.StructType([
    T.StructField("enrolment_id", T.LongType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("service_start_date", T.DateType()),
    T.StructField("weeks_with_service", T.LongType()),
    T.StructField("start_year", T.LongType()),
    T.StructField("start_month", T.LongType()),
    *_FEATURE_FIELDS,
    T.StructField("service_status", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

APPLICANTS = T.StructType([
    T.StructField("applicant_id", T.LongType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("service_start_date", T.DateType()),
    *_FEATURE_FIELDS,
])

STATUS_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("enrolment_id", T.LongType()),
    T.StructField("new_status", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("note", T.StringType()),
])

MODEL_VERSIONS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("label_column", T.StringType()),
    T.StructField("positive_value", T.StringType()),
    T.StructField("negative_value", T.StringType()),
    T.StructField("split_threshold", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("train_rows", T.LongType()),
])

MODEL_FEATURES = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("feature", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("fill_number", T.DoubleType()),
    T.StructField("fill_text", T.StringType()),
])

TREE_NODES = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("parent_id", T.IntegerType()),
    T.StructField("branch", T.StringType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("cut", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("positives", T.LongType()),
    T.StructField("leaf_proba", T.DoubleType()),
])

BIN_RULES = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("segment", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("cuts", T.ArrayType(T.DoubleType())),
    T.StructField("levels", T.ArrayType(T.StringType())),
    T.StructField("median", T.DoubleType()),
])

SCORECARD_TERMS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("segment", T.StringType()),
    T.StructField("variable", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
])

CUTOFFS = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("segment", T.StringType()),
    T.StructField("threshold_type", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
])

MODEL_TABLES = {
    "model_versions": MODEL_VERSIONS,
    "model_features": MODEL_FEATURES,
    "tree_nodes": TREE_NODES,
    "bin_rules": BIN_RULES,
    "scorecard_terms": SCORECARD_TERMS,
    "cutoffs": CUTOFFS,
}

TABLES = {"enrolments": ENROLMENTS, "applicants": APPLICANTS, "status_updates": STATUS_UPDATES,
          **MODEL_TABLES}


@dataclass(frozen=True)
class LabelledTable:
    """What training needs to know of a table: its outcome and which columns are features.

    Numeric features become numbers, all others text. ``keep`` names columns that results carry along.
    """

    label_column: str
    positive: str
    negative: str
    excluded: tuple[str, ...]
    numeric: tuple[str, ...]
    text: tuple[str, ...]
    keep: tuple[str, ...] = ()

    @property
    def features(self) -> list[str]:
        return [*self.numeric, *self.text]


#: Names that training gives to columns of its own.
WORKING_COLUMNS = ("label", "segment", "leaf_id", "dt_proba", "lr_proba", "prediction", "pooled_proba", "approach")


def describe(schema: T.StructType, label_column: str, positive: str, negative: str, excluded: list[str]) -> LabelledTable:
    """Every column that is neither the label nor excluded is a feature, whatever its name.

    Missing columns, nested features and names that training needs itself are errors.
    """
    names = [f.name for f in schema.fields]
    if missing := [c for c in [label_column, *excluded] if c not in names]:
        raise ValueError(f"the table lacks {', '.join(missing)}")
    features = [f for f in schema.fields if f.name != label_column and f.name not in excluded]
    nested = [f.name for f in features if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType, T.BinaryType))]
    if bad := nested + [f.name for f in features if f.name in WORKING_COLUMNS]:
        raise ValueError(f"leave out or rename {', '.join(bad)}: nested, or a name that training uses itself")
    numeric = tuple(f.name for f in features if isinstance(f.dataType, T.NumericType))
    return LabelledTable(label_column, positive, negative, tuple(excluded), numeric,
                         tuple(f.name for f in features if f.name not in numeric))


ENROLMENT_TABLE = LabelledTable(LABEL_COLUMN, POSITIVE_VALUE, NEGATIVE_VALUE, tuple(ID_AND_LEAKAGE), tuple(NUMERIC_FEATURES),
                                tuple(TEXT_FEATURES), ("enrolment_id", "loaded_at", "start_year"))
