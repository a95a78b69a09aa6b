"""Draw the documents that resemble a target collection most, by importance weights of hashed word features.

Every run of words is a feature, counted in one of a fixed number of buckets. A bucket's gain is the log ratio of its
frequency in the target texts to that in all documents; a document's weight is the mean gain of its features. Gumbel
noise from a hash of the document's id makes the draw random but repeatable: taking the k highest noisy weights
equals drawing k documents without replacement with chances in proportion to exp(weight).

The k highest are found by a quickselect on Spark: random keys split the documents that can still hold the k-th one,
and counts of the rows before, at and after each key narrow them until a key is the k-th itself. Only documents up
to it are sorted and ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.memory import lean
from scorecraft.llm.stages import stage
from scorecraft.llm.words import PLAIN, slices, text_bytes

LONGEST = 64                           # bytes of a feature that the CRC tables cover; longer ones go one by one
PIVOTS = 32                            # keys compared in one pass of the selection
LAST_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Draw:
    """Which documents to draw: ``percent`` of those with at least ``least_words`` words."""

    percent: int = 10
    least_words: int = 20
    max_run: int = 1                   # words in the longest feature
    buckets: int = 10_000
    seed: str = "2024"


def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to a CRC-32 (by XOR) with k bytes after it, and the CRC-32 of n zero bytes."""
    step = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)
    rows = [step]
    for _ in range(LONGEST - 1):
        rows.append((rows[-1] >> np.uint32(8)) ^ step[rows[-1] & np.uint32(255)])
    return np.concatenate(rows), np.array([zlib.crc32(bytes(n)) for n in range(LONGEST + 1)], dtype=np.uint32)


_ADDS, _ZEROS = _crc_tables()


def _crc32_of_runs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of each ``data[start:start + size]``, all runs at once."""
    out = np.zeros(len(starts), dtype=np.uint32)
    short = np.flatnonzero(sizes <= LONGEST)
    if len(short):
        n = sizes[short]
        begins = np.cumsum(n) - n
        inner = np.arange(n.sum()) - np.repeat(begins, n)
        after = np.repeat(n, n) - 1 - inner
        out[short] = np.bitwise_xor.reduceat(_ADDS[after * 256 + data[np.repeat(starts[short], n) + inner]], begins) ^ _ZEROS[n]
    for i in np.flatnonzero(sizes > LONGEST):
        out[i] = zlib.crc32(data[starts[i]:starts[i] + sizes[i]].tobytes())
    return out


def feature_buckets(texts: pa.Array, how: Draw) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all features of a batch, text by text, with the number of features and of words per text.

    Words are runs of digits, letters A-Z (lower-cased) and characters beyond ASCII; a feature's bytes are its words in
    UTF-8 with one space between them.
    """
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = PLAIN.admits[data]
    first, after = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    joints = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    joints = joints[inside[joints] & inside[joints + 1]]                 # a word never runs on into the next text
    first[joints] = after[joints] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(after)
    # Words with one space between them, so that every feature is a run of bytes.
    sizes = ends - starts
    places = np.cumsum(sizes + 1) - sizes - 1
    plain = np.full(int((sizes + 1).sum()), 32, dtype=np.uint8)
    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    letters = data[np.repeat(starts, sizes) + inner]
    plain[np.repeat(places, sizes) + inner] = np.where((letters > 64) & (letters < 91), letters + 32, letters)
    bounds = np.searchsorted(starts, offsets)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    owners, found = [], []
    for run in range(1, how.max_run + 1):
        whole = np.flatnonzero(text_of[run - 1:] == text_of[:len(text_of) - run + 1]) if len(text_of) >= run else np.zeros(0, int)
        last = whole + run - 1
        found.append(_crc32_of_runs(plain, places[whole], places[last] + sizes[last] - places[whole]) % np.uint32(how.buckets))
        owners.append(text_of[whole])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable") if how.max_run > 1 else slice(None)
    return np.concatenate(found)[order].astype(np.int64), np.bincount(owner, minlength=len(texts)), np.diff(bounds)


def feature_counts(texts: DataFrame, text_col: str, how: Draw) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    @lean
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(how.buckets, dtype=np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                total += np.bincount(feature_buckets(part, how)[0], minlength=how.buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = texts.select(F.col(f"`{text_col}`").cast("string")).mapInArrow(count, "bucket bigint, n bigint")
    out = np.zeros(how.buckets, dtype=np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():      # at most one row per bucket
        out[row.bucket] = row.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's frequency (plus one) in the target to that in the documents."""
    n, s, t = len(documents), int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((int(b) + 1) * (s + n) / ((int(a) + 1) * (t + n))))
                     for a, b in zip(documents, target)], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, how: Draw, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and the noisy ``score`` of every document."""
    @lean
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(1)):
                buckets, features, words = feature_buckets(part, how)
                sums = np.concatenate([[0], np.cumsum(gains[buckets])])
                ends = np.cumsum(features)
                weight = (sums[ends] - sums[ends - features]) // np.maximum(features, 1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), pa.array(words), pa.array(features),
                                                  pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    out = rows.mapInArrow(apply, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    digits = F.substring(F.sha2(F.concat(F.lit(how.seed + ":"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(4294967296.0)
    return out.withColumn("score", F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(chance))))


def _key() -> Column:
    """Sorts documents from first drawn to last: by score, then id (missing ones last), then number of features."""
    return F.struct((-F.col("score")).alias("s"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("i"), F.col("n_features").alias("f"))


def _literal(key: tuple) -> Column:
    return F.struct(*[F.lit(v).cast("bigint").alias(n) for v, n in zip(key, "sif")])


def _between(low: tuple | None, high: tuple | None) -> Column:
    """Rows with a key after ``low`` and before ``high``. The scores alone are also compared, so that the scan can skip rows."""
    fits = F.lit(True)
    if low is not None:
        fits = (F.col("score") <= -low[0]) & (_key() > _literal(low))
    if high is not None:
        fits = fits & (F.col("score") >= -high[0]) & (_key() < _literal(high))
    return fits


def kth_key(rows: DataFrame, k: int) -> tuple:
    """Key of the k-th row (from 1) in drawing order; ``rows`` must have that many."""
    low = high = None
    before, turn = 0, 0                                                   # rows known to come before the range
    while True:
        turn += 1
        inner = rows.where(_between(low, high)).select(_key().alias("key"))
        picked = inner.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(PIVOTS).collect()
        pivots = sorted({tuple(r.key) for r in picked})
        marks = F.array(*[_literal(p) for p in pivots])
        counts = {(r.lower, r.same): r.n for r in inner.select(
            F.size(F.filter(marks, lambda p: p < F.col("key"))).alias("lower"), F.array_contains(marks, F.col("key")).alias("same"))
            .groupBy("lower", "same").agg(F.count("*").alias("n")).collect()}
        for i, pivot in enumerate(pivots):
            before_pivot = before + counts.get((i, False), 0)
            if k <= before_pivot:
                high = pivot
                break
            before = before_pivot + counts[(i, True)]
            if k <= before:
                return pivot
            low = pivot


def _ranked(winners: DataFrame) -> DataFrame:
    """``winners`` with their ``rank`` from 1 in drawing order. Each task ranks one range of keys."""
    runs = winners.withColumn("key", _key()).repartitionByRange("key").sortWithinPartitions("key")
    # The id that Spark gives a row is its task's number, shifted by 33 bits, plus its place in the task.
    runs = stage(runs.withColumn("at", F.monotonically_increasing_id()).drop("key"), "drawn")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = sorted((r.part, r.n) for r in runs.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect())
    starts, total = [], 0
    for number, n in sizes:                                               # one row per task of the sort
        starts.append((number, total))
        total += n
    offsets = winners.sparkSession.createDataFrame(starts, "part bigint, start bigint")
    return (runs.withColumns({"part": part.cast("bigint"), "place": place}).join(F.broadcast(offsets), "part")
            .withColumn("rank", F.col("start") + F.col("place") + 1).drop("at", "part", "place", "start"))


def resample(docs: DataFrame, target: DataFrame, how: Draw = Draw(), id_col: str = "doc_id", text_col: str = "text",
             target_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Drawn documents have ranks 1, 2, 3 and so on, by falling score and rising id; others have none. One row per input
    row: repeated ids are drawn row by row and null ids come last among equal scores. Null and empty texts have no
    features and weight 0, and are too short to be drawn. An empty target makes rare words count more. Other columns
    are ignored.
    """
    gains = bucket_gains(feature_counts(docs, text_col, how), feature_counts(target, target_col, how))
    rows = stage(weigh(docs, gains, how, id_col, text_col), "weights")
    long_enough = rows.where(F.col("n_words") >= how.least_words)
    wanted = how.percent * long_enough.count() // 100
    none = F.lit(None).cast("bigint").alias("rank")
    if not wanted:
        out = rows.select("*", none)
    else:
        last = kth_key(long_enough, wanted)
        drawn = (F.col("n_words") >= how.least_words) & (F.col("score") >= -last[0]) & (_key() <= _literal(last))
        # Rows that equal the last one in every column may go beyond the wanted number.
        ranked = _ranked(rows.where(drawn)).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
        out = ranked.unionByName(rows.where(~drawn).select("*", none))
    return out.withColumnRenamed("doc_id", id_col)
