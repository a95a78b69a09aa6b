"""Training documents that contain benchmark items, word for word or edited.

1. All n-grams of a benchmark item are its seeds, frequent ones too: edits may leave no other intact.
2. Each place where a document has a seed marks a window around the item's expected position.
3. Windows that hold too few of the item's words to reach the least score are passed over. This loses nothing,
   and frequent wording seldom gets further.
4. Smith-Waterman alignment scores window and item word by word: 1 for a match, -0.5 for a change, an extra
   or a missing word. The sum over the item's words gives a score of 1 for a copy, less for an edited one.

Benchmark items are small beside the corpus, yet unbounded: they are handed to the tasks in portions of a
fixed size, with one pass over the documents for each.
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

from scorecraft.llm.memory import lean
from scorecraft.llm.words import PLAIN, Words, shingles, slices, split_words

SEED_WORDS = 3
LEAST_SCORE = 0.5
PORTION_BYTES = 8 << 20                # benchmark text that a task holds at a time
PAIRS = 1 << 20                        # places of seeds, once for each item, that a task holds at a time
HIT = "doc_id bigint, item_id bigint, score double, first_word bigint, last_word bigint"


@dataclass
class Items:
    """Benchmark items as word hashes, with the items and positions of each seed."""

    ids: list[int | None]
    words: np.ndarray
    bounds: np.ndarray
    grams: np.ndarray                  # sorted
    item: np.ndarray
    place: np.ndarray

    @staticmethod
    def of(rows: list[tuple[int | None, str | None]], size: int) -> Items:
        split = split_words(pa.array([text for _, text in rows], pa.string()), PLAIN)
        grams, bounds = shingles(split.hashes, split.bounds, size)
        item = np.repeat(np.arange(len(rows)), np.diff(bounds))
        place = np.arange(len(grams)) - bounds[item]
        order = np.argsort(grams, kind="stable")
        return Items([i for i, _ in rows], split.hashes, split.bounds, grams[order], item[order], place[order])

    def part(self, i: int, parts: int) -> Items:
        """Every ``parts``-th item's seeds, from item ``i`` on."""
        own = self.item % parts == i
        return Items(self.ids, self.words, self.bounds, self.grams[own], self.item[own], self.place[own])


class _Lookup:
    """Finds the few values of a large array that occur in a small sorted one."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.near = np.zeros(1 << 20, dtype=bool)
        self.near[values >> np.uint64(44)] = True

    def hits(self, x: np.ndarray) -> np.ndarray:
        maybe = np.flatnonzero(self.near[x >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.values, x[maybe]), len(self.values) - 1)
        return maybe[self.values[at] == x[maybe]] if len(self.values) else maybe[:0]


def align(windows: np.ndarray, items: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``windows`` with the same row of ``items`` (padded; 0 matches nothing).

    Returns score per item word, first and last aligned column. Cells hold twice the score in their upper
    bits and the column where their alignment begins in the lower ones, so that maxima carry both.
    """
    n, width = windows.shape
    one = 1 << 20
    begin = np.arange(width, dtype=np.int64)
    slope = one * begin
    above = np.broadcast_to(begin + 1, (n, width))                       # score 0: an alignment may begin in the next column
    best, last = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    for i in range(items.shape[1]):
        same = (windows == items[:, i, None]) & (i < lengths)[:, None]
        corner = np.hstack([np.zeros((n, 1), dtype=np.int64), above[:, :-1]])
        corner = np.where(corner < one, begin, corner)
        row = np.maximum(corner + np.where(same, 2 * one, -one), above - one)
        row = np.maximum.accumulate(np.where(row < one, 0, row) + slope, axis=1) - slope
        row = np.where(row < one, begin + 1, row)
        at = row.argmax(axis=1)
        top = row[np.arange(n), at]
        better = top >> 20 > best >> 20
        best, last = np.where(better, top, best), np.where(better, at, last)
        above = row
    return (best >> 20) / (2 * lengths), best & one - 1, last


def most_matches(windows: np.ndarray, items: np.ndarray) -> np.ndarray:
    """How many words of each row of ``items`` the same row of ``windows`` has; never too few (padded with 0)."""
    size = 1 << min(max(12, (16 * windows.shape[1]).bit_length()), 16)
    seen = np.zeros((len(windows), size), dtype=bool)
    rows, keep = np.arange(len(windows))[:, None], np.uint64(size - 1)
    seen[rows, windows & keep] = True
    return (seen[rows, items & keep] & (items != 0)).sum(axis=1)


def _windows(split: Words, bounds: np.ndarray, runs: np.ndarray, hits: np.ndarray, items: Items,
             least: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, item, score, first and last word of each passage that the seeds at ``hits`` lead to."""
    sizes = np.diff(items.bounds)
    low, high = (np.searchsorted(items.grams, runs[hits], side) for side in ("left", "right"))
    each = np.repeat(np.arange(len(hits)), high - low)                   # a seed may belong to several items
    if not len(each):
        return
    seed = np.arange(len(each)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[each]
    doc = np.searchsorted(bounds, hits, "right")[each] - 1
    item = items.item[seed]
    begins = hits[each] - bounds[doc] - items.place[seed]                # where the item would begin in the document
    order = np.lexsort((begins, item, doc))
    doc, item, begins = doc[order], item[order], begins[order]
    slack = sizes[item] // 4 + 2
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (begins[1:] - begins[:-1] > slack[1:])
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(doc)) - 1
    doc, item, slack = doc[first], item[first], slack[first]
    own = split.bounds[doc]
    start = np.maximum(begins[first] - slack, 0)
    stop = np.minimum(begins[end] + sizes[item] + slack, split.bounds[doc + 1] - own)

    def words(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width, length = (np.arange(int(n[some].max())) for n in (stop - start, sizes[item]))
        windows = split.hashes[np.minimum((own + start)[some, None] + width, len(split.hashes) - 1)]
        wanted = items.words[np.minimum(items.bounds[item[some], None] + length, len(items.words) - 1)]
        return np.where(width < (stop - start)[some, None], windows, 0), np.where(length < sizes[item[some], None], wanted, 0)

    def portions(some: np.ndarray) -> list[np.ndarray]:
        return np.array_split(some, math.ceil(len(some) / 512)) if len(some) else []

    by_width = np.argsort(stop - start, kind="stable")
    promising = [some[most_matches(*words(some)) >= least * sizes[item[some]]] for some in portions(by_width)]
    for some in portions(np.concatenate(promising)):
        score, a, b = align(*words(some), sizes[item[some]])
        good = score >= least
        chosen = some[good]
        yield doc[chosen], item[chosen], score[good], start[chosen] + a[good], start[chosen] + b[good]


@lean
def _search(batches: Iterator[pa.RecordBatch], items: Items, size: int, least: float) -> Iterator[pa.RecordBatch]:
    lookup = _Lookup(items.grams)
    for batch in batches:
        for offset, texts in slices(batch.column(1)):
            split = split_words(texts, PLAIN)
            runs, bounds = shingles(split.hashes, split.bounds, size)
            hits = lookup.hits(runs)
            pairs = sum(np.searchsorted(items.grams, runs[hits], side).sum() * sign for side, sign in (("right", 1), ("left", -1)))
            parts = max(1, math.ceil(pairs / PAIRS))
            for part in range(parts):
                own = items if parts == 1 else items.part(part, parts)
                for doc, item, score, first, last in _windows(split, bounds, runs, hits, own, least):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(offset + doc)), pa.array([items.ids[i] for i in item], pa.int64()),
                         pa.array(score), pa.array(first), pa.array(last)],
                        [c.split()[0] for c in HIT.split(", ")])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            item_id_col: str = "item_id", item_text_col: str = "text", seed_words: int = SEED_WORDS,
                            least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents with a passage that matches a benchmark item.

    Returns one row per document and item: ``doc_id``, ``item_id``, the best ``score`` (1: verbatim) and the
    passage's ``first_word`` and ``last_word`` in the document, counted from 0. Words are runs of letters,
    digits and non-ASCII characters, A-Z lower-cased. Null or empty texts and items match nothing; rows with
    a null id are searched too. Repeated ids give one row. Items of fewer words than a seed are found only as whole
    texts. Other columns are ignored.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    tests = (benchmark.select(F.col(f"`{item_id_col}`").cast("bigint").alias("item_id"),
                              F.col(f"`{item_text_col}`").alias("text")).where("length(text) > 0"))
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = max(1, math.ceil(total / PORTION_BYTES))
    found = None
    for portion in range(portions):
        own = tests.where(F.pmod(F.xxhash64("text"), F.lit(portions)) == portion).collect()
        items = Items.of([(r.item_id, r.text) for r in own], seed_words)
        hits = rows.mapInArrow(partial(_search, items=items, size=seed_words, least=least_score), HIT)
        found = hits if found is None else found.unionAll(hits)
    best = F.max(F.struct("score", "first_word", "last_word")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
