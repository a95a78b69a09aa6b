"""Bottom-k fingerprints of documents: the smallest hashes of a text's distinct word shingles.

A fingerprint holds the number of hashes that were to be kept and the hashes themselves, in ascending
order. The k smallest hashes of a union can be found from the k smallest of its parts, so fingerprints
of parts merge into exactly the fingerprint of the whole. Two fingerprints estimate how much two texts
resemble each other, how much of one is contained in the other, and how many distinct shingles each has.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.words import SPACED, shingles, slices, split_words

KEPT = 128                             # hashes in a fingerprint
WORDS = 3                              # words in a shingle
_RANGE = 1 << 32


def sketch(hashes: np.ndarray, k: int = KEPT) -> np.ndarray:
    """The k smallest distinct 32-bit hashes."""
    return np.unique((hashes >> np.uint64(32)).astype(np.uint32))[:k]


def sketches(texts: pa.Array, k: int = KEPT, words: int = WORDS) -> Iterator[np.ndarray]:
    """Fingerprint hashes of each text; a text with fewer words than a shingle counts as one shingle."""
    for _, part in slices(texts):
        split = split_words(part, SPACED)
        runs, bounds = shingles(split.hashes, split.bounds, words)
        for i in range(len(split)):
            yield sketch(runs[bounds[i]:bounds[i + 1]], k)


def to_text(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), dtype="<u4")


def merge(a: np.ndarray, b: np.ndarray, k: int = KEPT) -> np.ndarray:
    """Fingerprint of two parts together."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = KEPT) -> float:
    """Estimated Jaccard similarity of the shingle sets; exact if both have fewer than k shingles. Both empty: 1."""
    union = merge(a, b, k)
    if not len(union):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True)) / len(union)


def distinct_shingles(a: np.ndarray, k: int = KEPT) -> float:
    """Estimated number of distinct shingles; exact below k."""
    return float(len(a)) if len(a) < k else (k - 1) * _RANGE / float(a[k - 1])


def containment(a: np.ndarray, b: np.ndarray, k: int = KEPT) -> float:
    """Estimated share of a's shingles that b has too. An empty a is contained in anything."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k) / distinct_shingles(a, k))


def _fingerprint(batches: Iterator[pa.RecordBatch], k: int, words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(sketches(batch.column(1), k, words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(to_text, found), pa.string()),
             pa.array([distinct_shingles(x, k) for x in found], pa.float64())], ["id", "fingerprint", "distinct_shingles"])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = KEPT,
                 words: int = WORDS) -> DataFrame:
    """``id_col``, ``fingerprint`` and estimated ``distinct_shingles`` of every text.

    One row per input row, repeated and null ids included. Null or blank text has the empty fingerprint.
    Equal texts have equal fingerprints. Other columns are ignored, and no rows move between tasks.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text"))
    out = rows.mapInArrow(partial(_fingerprint, k=k, words=words),
                          "id bigint, fingerprint string, distinct_shingles double")
    return out.withColumnRenamed("id", id_col)


def in_order_with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Deal texts into parts by ascending id, each part sorted and followed by the first row of the next part.

    Columns: ``part``, ``last`` (True for that extra row), ``id``, ``text``. The last part is followed by
    the first row of all. The ids that begin the parts are ids of the table (one per shuffle partition), so
    no part is empty and only these few numbers pass through the driver. Null ids come last.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / parts for i in range(1, parts)] or [0.5]
    found = rows.agg(F.min("id").alias("low"), F.percentile_approx("id", cuts, 100 * parts).alias("cuts")).first()
    heads = sorted({x for x in found["cuts"] or [] if x > found["low"]})
    begins = F.array(*map(F.lit, heads)).cast("array<bigint>")
    part = F.when(F.col("id").isNull(), len(heads)).otherwise(
        F.size(F.filter(begins, lambda x: x <= F.col("id")))).cast("int")
    before = F.when(F.col("id") == F.lit(found["low"]), F.lit(len(heads))).when(
        F.array_contains(begins, F.col("id")), part - 1)
    if found["low"] is None:           # nothing but null ids
        before = F.lit(None).cast("int")
    places = F.array_compact(F.array(F.struct(part.alias("part"), F.lit(False).alias("last")),
                                     F.when(before.isNotNull(), F.struct(before.alias("part"), F.lit(True).alias("last")))))
    return (rows.select("id", "text", F.explode(places).alias("at")).select("at.part", "at.last", "id", "text")
            .repartition(parts, "part").sortWithinPartitions("part", "last", F.col("id").asc_nulls_last(), "text"))


EDITED = ("id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compare(rows: list[tuple[int | None, str]], following: str, k: int, words: int) -> pa.RecordBatch:
    texts = [text for _, text in rows] + [following]
    edited = [a[:len(a) - len(a) // 4] + b[:len(a) // 4] for a, b in zip(texts, texts[1:])]
    own = list(sketches(pa.array(texts, pa.string()), k, words))
    changed = list(sketches(pa.array(edited, pa.string()), k, words))
    columns = [[i for i, _ in rows], list(map(len, texts[:-1])), [hashlib.sha256(x.encode()).hexdigest() for x in edited],
               list(map(to_text, own[:-1])), list(map(to_text, changed)),
               [resemblance(a, b, k) for a, b in zip(own, changed)], [resemblance(a, b, k) for a, b in zip(own, own[1:])]]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds)],
                                      [c.split()[0] for c in EDITED.split(", ")])


def _with_next(batches: Iterator[pa.RecordBatch], k: int, words: int) -> Iterator[pa.RecordBatch]:
    part, rows, size = None, [], 0
    for batch in batches:
        for at, last, i, text in zip(*(column.to_pylist() for column in batch.columns)):
            text = text or ""
            if at != part:
                if rows:               # the only row of a table has no other to follow it
                    yield _compare(rows, rows[0][1], k, words)
                part, rows, size, over = at, [], 0, False
            if over:
                continue               # further rows that repeat the id of the next part's first
            if rows and (last or size > 1 << 22):
                yield _compare(rows, text, k, words)
                rows, size = [], 0
            over = last
            if not last:
                rows.append((i, text))
                size += len(text)
    if rows:
        yield _compare(rows, rows[0][1], k, words)


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = KEPT,
                       words: int = WORDS) -> DataFrame:
    """How far fingerprints tell a text from an edited copy of it and from the next document.

    The edited copy has the last quarter of the text's code points replaced by the beginning of the next
    document, in the order of ``id_col``; the first document follows the last. Returns ``id_col``,
    ``n_chars``, ``edited_sha256``, both fingerprints, and the resemblance of the text's fingerprint to the
    edited copy's (``near_edited``) and the next document's (``near_next``). Null text counts as empty;
    rows with equal ids are ordered by text. Texts are shuffled once.
    """
    out = in_order_with_next(docs, id_col, text_col).mapInArrow(partial(_with_next, k=k, words=words), EDITED)
    return out.withColumnRenamed("id", id_col)
