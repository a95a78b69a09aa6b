"""Prepare documents for training, stage by stage.

Toxic documents go, one document of each group of near copies stays, documents with benchmark passages go,
personal data gives way to pseudonyms, and what is left becomes token ids. Each stage's result is written
to the shared folder and read back as the next one's input, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm import jobs
from scorecraft.llm.decontamination import find_benchmark_passages
from scorecraft.llm.near_duplicates import near_duplicates
from scorecraft.llm.pieces import encode_texts
from scorecraft.llm.pseudonyms import with_pseudonyms
from scorecraft.llm.stages import stage
from scorecraft.llm.toxicity import without_toxic
from scorecraft.sources.tables import table_path


ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """Rows of a stored table with numbers of their own. Every read of its unchanged files gives the same ones."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    return without_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the first in the table. Repeated and null ids don't matter."""
    rows = numbered(docs)
    copies = near_duplicates(rows, ROW).where("not kept").select(ROW)
    return rows.join(copies, ROW, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages. Each row goes by its own text, whatever its id."""
    rows = numbered(docs)
    found = find_benchmark_passages(rows, spark.read.parquet(table_path(sf_dir, "benchmark")), ROW)
    return rows.join(found.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data; ``n_chars`` follows the text."""
    return with_pseudonyms(docs, jobs.pseudonym_key(spark), keep=True).select(
        *[F.length("text").cast("bigint").alias(c) if c == "n_chars" else c for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    return encode_texts(docs, jobs.piece_model()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
