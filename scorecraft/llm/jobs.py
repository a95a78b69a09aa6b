"""Jobs over the tables of a data folder: each applies one corpus operator to a whole table.

``data_dir`` holds ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels`` as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.llm import decontamination, fingerprints, html_text, importance, licenses, near_duplicates, passages
from scorecraft.llm import pieces, pseudonyms, toxicity, url_filter, warc, whitening
from scorecraft.session import fresh_path
from scorecraft.sources.tables import table_path

TOKENIZER_DIR = "TOKENIZER_DIR"        # environment variable: folder with the SentencePiece model file
MODEL_FILE = "piece_bpe_32k.model"
KEY_CONF = "spark.scorecraft.pseudonymKey"
URL_RULES = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/"),
             url_filter.Rule("block", "example.com", "/de/"), url_filter.Rule("allow", "org", "/fr/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model from ``folder``, or from the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ[TOKENIZER_DIR], MODEL_FILE), "rb") as file:
        return file.read()


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret from ``spark.scorecraft.pseudonymKey``; without it, a public default that protects nothing."""
    return spark.conf.get(KEY_CONF, "set spark.scorecraft.pseudonymKey to a secret").encode()


def toxicity_model(spark: SparkSession, data_dir: str) -> bytes:
    """Fitted on labelled documents, without the fifth of them that is held out for evaluation."""
    labels = _table(spark, data_dir, "labels").where(~held_out())
    return toxicity.fit(_table(spark, data_dir, "documents"), labels)


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets have a resemblance of 0.85 or more."""
    how = near_duplicates.Resemblance(percent=85, words=3)
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), how=how)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back through the index."""
    folder = fresh_path(spark, "warc")
    index = warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(index, folder, payloads=False).drop("payload", "url")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    found = pseudonyms.with_pseudonyms(_table(spark, data_dir, "documents"), pseudonym_key(spark))
    return found.withColumn("n_replaced", F.size("kinds"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents' ids, and of the texts decoded from them."""
    out = pieces.encode_texts(_table(spark, data_dir, "documents"), piece_model(), decode=True)
    return out.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def scored_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score, decision and toxic spans of all documents."""
    out = toxicity.score_toxicity(_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return out.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                      "expected_toxic", "spans")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.shared_passages(_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with verbatim or edited benchmark items."""
    return decontamination.find_benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their estimated likeness."""
    return fingerprints.compare_with_edits(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names, notices and texts in all documents."""
    return licenses.license_summary(licenses.find_licenses(_table(spark, data_dir, "documents")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings on their first 32 principal components, each scaled to unit variance."""
    out = whitening.whitened_vectors(_table(spark, data_dir, "embeddings"), wanted=32)
    return out.select("vec_id", "component", "n", F.col("deviation").cast("bigint").alias("deviation"), "whitened", "explained",
                      "identity_error")


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their URL: by rule, else by trust and distrust of their hosts."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance weights of all documents towards the benchmark's texts, and the tenth that is drawn by them."""
    out = importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return out.select("doc_id", "n_features", "weight", "score", "rank")
