"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact confirmation.

Two documents are linked when the resemblance (Jaccard similarity) of their word-shingle sets
reaches a threshold; duplicates are the connected components of these links.

1. Every document gets a MinHash signature, cut into bands. Documents with equal shingle sets
   collapse into one representative, so exact copies cost nothing from here on.
2. Representatives that share a band are candidates. Their signatures are compared in batches; a
   pair is dropped as soon as the posterior probability that it reaches the threshold falls below
   ``miss``. What survives is kept as *loose* groups: spanning edges, never all pairs.
3. Each member's full shingle set is compared with that of its group's first member. Only where some
   member is not linked that way, full sets are compared block by block within the group, members
   that are already linked to the first one not among themselves.

A band shared by very many representatives and a very large loose group are cut into blocks; every
pair of blocks is a unit of bounded size, and no pair is left out. The only approximation is the
chance to miss a link, which ``miss`` bounds for the bands and for each pruning step.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.components import connected, smallest_reachable
from scorecraft.llm.filters import only_with_ids
from scorecraft.llm.groups import group_starts, whole_groups
from scorecraft.llm.hot_keys import look_up
from scorecraft.llm.memory import lean
from scorecraft.llm.stages import stage
from scorecraft.llm.words import SPACED, mix, shingles, slices, split_words

BLOCK_ROWS = 2048                      # signatures compared with each other in one unit
SET_ROWS = 512                         # full sets compared with each other in one unit
SET_SHINGLES = 1 << 21                 # shingles in one block of full sets, on average


@dataclass(frozen=True)
class Resemblance:
    """When two documents are near copies.

    ``percent``: least resemblance times 100; ``words``: words in a shingle; ``rows``: MinHash values
    in a band; ``miss``: chance to lose a pair that just reaches the threshold.
    """

    percent: int = 80
    words: int = 5
    rows: int = 6
    miss: float = 1e-6

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log(1 - (self.percent / 100) ** self.rows))

    def least_matches(self, compared: int) -> int:
        """Fewest equal values among ``compared`` with which a pair may still reach the threshold.

        Under a uniform prior the resemblance has posterior Beta(m + 1, n - m + 1) after m matches
        in n; its tail above t equals the chance of at most m successes in n + 1 trials at rate t.
        """
        t, tail = self.percent / 100, 0.0
        for m in range(compared + 1):
            tail += math.comb(compared + 1, m) * t ** m * (1 - t) ** (compared + 1 - m)
            if tail >= self.miss:
                return m
        return compared


def _distinct_shingles(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for _, part in slices(texts):
        split = split_words(part, SPACED)
        runs, bounds = shingles(split.hashes, split.bounds, words)
        for i in range(len(split)):
            yield np.unique(runs[bounds[i]:bounds[i + 1]])


@lean
def _sketch(batches: Iterator[pa.RecordBatch], how: Resemblance) -> Iterator[pa.RecordBatch]:
    """Size, identity, signature and band keys of each document's shingle set."""
    n = how.bands * how.rows
    seeds = mix(np.arange(1, 2 * n + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)).astype(np.uint32)
    times, flip = (seeds[:n] | np.uint32(1))[:, None], seeds[n:][:, None]
    place = mix(np.arange(1, n + 1, dtype=np.uint64)).reshape(how.bands, how.rows) | np.uint64(1)
    for batch in batches:
        sizes, keys, signatures, bands = [], [], [], []
        for found in _distinct_shingles(batch.column(1), how.words):
            sizes.append(len(found))
            if not len(found):
                keys.append(None), signatures.append(None), bands.append(None)
                continue
            keys.append(np.array([found.sum(), mix(found).sum()], dtype=np.uint64).tobytes())
            low = np.full(n, 0xFFFFFFFF, dtype=np.uint32)
            for at in range(0, len(found), 4096):
                some = found[at:at + 4096].astype(np.uint32)
                np.minimum(low, ((some ^ flip) * times).min(axis=1), out=low)
            signatures.append(low.astype(np.uint16).tobytes())
            bands.append(mix((low.reshape(place.shape) * place).sum(axis=1, dtype=np.uint64)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["id", "n_shingles", "same", "signature", "bands"])


@lean
def _prune(batches: Iterator[pa.RecordBatch], how: Resemblance) -> Iterator[pa.RecordBatch]:
    """Connect the members of each unit (sorted: band, unit) that the signatures do not rule out."""
    n = how.bands * how.rows
    steps = [*range(min(32, n), n, 32), n]
    least = [how.least_matches(k) for k in steps]
    for table in whole_groups(batches, 2):
        ids = table.column("id").to_numpy()
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, n)
        group = np.cumsum(group_starts(table, 2))
        labels = np.arange(len(ids))
        left = np.arange(len(ids))
        for apart in range(1, len(ids)):
            left = left[left < len(ids) - apart]
            left = left[group[left] == group[left + apart]]
            if not len(left):
                break
            a = left[labels[left] != labels[left + apart]]
            matches, done = np.zeros(len(a), dtype=np.int64), 0
            for upto, enough in zip(steps, least):
                matches += (signatures[a, done:upto] == signatures[a + apart, done:upto]).sum(axis=1)
                stay, done = matches >= enough, upto
                a, matches = a[stay], matches[stay]
            if len(a):
                labels = smallest_reachable(len(ids), a, a + apart, labels)
        moved = labels != np.arange(len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[labels[moved]])], ["a", "b"])


@lean
def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x.tobytes() for x in _distinct_shingles(batch.column("text"), words)]
        yield pa.RecordBatch.from_arrays([batch.column("loose"), batch.column("id"), pa.array(found, pa.binary())],
                                         ["loose", "id", "found"])


@lean
def _against_first(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Is the member linked with the first member of its loose group?"""
    for batch in batches:
        linked = []
        for x, y in zip(batch.column("found"), batch.column("first_found")):
            a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * both >= percent * (len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays([batch.column("loose"), batch.column("id"), pa.array(linked, pa.bool_())],
                                         ["loose", "id", "linked"])


def _links_within(rows: pa.Table, percent: int) -> pa.Table:
    """Spanning edges of the confirmed links in one unit of full sets.

    Intersection sizes of all pairs come from products of 0/1 matrices, some shingles at a time.
    """
    ids, linked = rows.column("id").to_numpy(), rows.column("linked").to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in rows.column("found").to_pylist()]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    names, at = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, len(names), 4096):
        i, j = np.searchsorted(at, (low, low + 4096))
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[owner[i:j], at[i:j] - low] = 1
        both += has @ has.T
    a, b = np.nonzero(np.triu(100 * both >= percent * (sizes[:, None] + sizes[None, :] - both), 1))
    fresh = ~(linked[a] & linked[b])
    labels = smallest_reachable(len(ids), a[fresh], b[fresh])
    moved = labels != np.arange(len(ids))
    return pa.table({"a": ids[moved], "b": ids[labels[moved]]})


def _pairs_of_blocks(block, blocks):
    """Units of a row in ``block`` of ``blocks``: one for each block, itself included, named by both."""
    return F.transform(F.sequence(F.lit(0), blocks - 1),
                       lambda j: (F.least(block, j) * blocks + F.greatest(block, j)).cast("bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    how: Resemblance = Resemblance()) -> DataFrame:
    """Group documents whose shingle sets resemble each other.

    Words are runs of non-blank characters with A-Z lower-cased. Returns one row per input row:
    ``id_col`` (bigint), ``n_shingles`` (distinct shingles), ``component_id`` (the smallest id that
    links reach, itself included) and ``kept`` (the row is that smallest one). Null or blank texts have
    no shingles and no links. Rows with a null id keep a null component and are kept. Rows that repeat
    an id count as one document in links. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text"))
    drawn = stage(docs.mapInArrow(partial(_sketch, how=how), "id bigint, n_shingles bigint, same binary, "
                                  "signature binary, bands array<bigint>"), "signatures")
    classes = drawn.where("same is not null and id is not null").groupBy("same").agg(F.min("id").alias("lead"), F.count("*").alias("size"))
    heads = (drawn.join(classes, (drawn.id == classes.lead) & (drawn.same == classes.same), "left_semi")
             .select("id", "signature", "bands"))

    rows = heads.select("id", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("bigint")
    units = (look_up(rows, shared.withColumn("size", F.col("n")), "band", "size")
             .select("band", "id", F.explode(_pairs_of_blocks(F.pmod(F.xxhash64("id"), blocks), blocks)).alias("unit")))
    near = (units.join(heads.select("id", "signature"), "id").select("band", "unit", "id", "signature")
            .repartition("band", "unit").sortWithinPartitions("band", "unit", "id")
            .mapInArrow(partial(_prune, how=how), "a bigint, b bigint"))
    loose = connected(near)

    members = loose.select(F.col("node").alias("id"), F.col("component").alias("loose"))
    members = members.unionAll(members.select(F.col("loose").alias("id"), "loose").distinct())
    sets = stage(only_with_ids(docs, members).join(members, "id").dropDuplicates(["id"])
                 .mapInArrow(partial(_sets, words=how.words), "loose bigint, id bigint, found binary"), "sets")
    sizes = sets.groupBy("loose").agg(F.count("*").alias("size"))
    first = sets.where("id = loose").select("loose", F.col("found").alias("first_found")).join(sizes, "loose")
    checked = stage(look_up(sets, first, "loose", "size").mapInArrow(partial(_against_first, percent=how.percent),
                                                         "loose bigint, id bigint, linked boolean"), "checked")

    open_groups = (checked.join(sets.select("id", (F.octet_length("found") / 8).alias("size")), "id").groupBy("loose")
                   .agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("rest"),
                        F.sum("size").alias("size"))
                   .where("rest > 0 and n > 2")
                   .select("loose", F.ceil(F.greatest(F.col("n") / SET_ROWS, F.col("size") / SET_SHINGLES))
                           .cast("bigint").alias("blocks")))
    # Blocks 0.. hold the members that are linked with the first one, later blocks the rest; pairs of the former are settled.
    block = F.pmod(F.xxhash64("id"), F.col("blocks")) + F.when(F.col("linked"), 0).otherwise(F.col("blocks"))
    placed = checked.join(open_groups, "loose").withColumn("block", block)
    pairs = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("bigint"))).otherwise(
        F.filter(_pairs_of_blocks(F.col("block"), 2 * F.col("blocks")),
                 lambda unit: F.pmod(unit, 2 * F.col("blocks")) >= F.col("blocks")))

    def links_within(rows: pa.Table) -> pa.Table:
        return _links_within(rows, how.percent)

    units = placed.select("loose", "id", "linked", F.explode(pairs).alias("unit"))
    more = (units.join(sets.select("id", "found"), "id").groupBy("loose", "unit")
            .applyInArrow(links_within, "a bigint, b bigint"))
    links = checked.where("linked and id != loose").select(F.col("id").alias("a"), F.col("loose").alias("b"))
    final = connected(links.unionAll(more))

    named = classes.join(final, classes.lead == final.node, "left").select(
        "same", "size", F.coalesce("component", "lead").alias("component_id"))
    out = look_up(drawn.select("id", "n_shingles", "same"), stage(named, "classes"), "same", "size", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      (F.col("id").isNull() | (F.col("id") == component)).alias("kept"))
