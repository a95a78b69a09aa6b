"""Passages that documents share, word for word or slightly edited, by chaining common seeds.

1. Each document gives k-word seeds, of which a fixed share is kept by their hashes. What is kept depends on the
   seed's own words alone, so two documents that share a passage keep the same ones, whatever was edited beside them.
2. Each seed links all its documents with the first document that has it, so a passage in n documents makes n
   links for each seed, not n squared. So does each run of seeds about as long as the shortest passage: the parts
   of a passage may each stand in another earlier document. Runs begin and end at the smallest seeds of their
   surroundings, so every verbatim passage has some.
3. The matches of two documents are chained: a chain runs forward in both, and pays for gaps. A tree over
   the positions in the second document gives the best chain within reach to append to.
4. The words around each chain are aligned between and beyond its seeds, which gives the passage's exact ends and
   the number of equal words.
5. All seeds of a passage may stand in earlier documents of which none has the whole passage. Where a stretch has only
   such seeds and was not found word for word, each run of words as long as the shortest passage is compared whole,
   and linked with the first document that has it there.

So documents that share a passage word for word are linked with each other or through documents that have it too.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.llm.filters import only_with_ids
from scorecraft.llm.groups import group_starts, whole_groups
from scorecraft.llm.stages import stage
from scorecraft.llm.words import PLAIN, mix, shingles, slices, split_words


@dataclass(frozen=True)
class Sharing:
    """What counts as a shared passage.

    ``least_words``: shortest passage; ``least_equal``: least share of equal words; ``seed_words`` and
    ``every``: length of a seed, and of how many one is kept; ``reach``: longest stretch
    without a common seed inside a passage.
    """

    least_words: int = 50
    least_equal: float = 0.7
    seed_words: int = 5
    every: int = 4
    reach: int = 64


RUN_WINDOW = 16                        # of this many consecutive seeds, one takes part in runs of seeds
HOT_SHARE, HOT_LEAST = 1000, 64        # a seed is hot with more than one row in 1000 (and 64 rows) of a sample:
HOT_SAMPLE = 64                        # one document in 64


def margin(how: Sharing) -> int:
    """Words before the first and after the last seed of a chain that may belong to the passage."""
    return how.least_words


def _sampled(values: np.ndarray, every: int) -> np.ndarray:
    """Positions of the values that are kept: one of ``every`` by its hash, so by the words alone."""
    return np.flatnonzero(mix(values) < np.uint64(((1 << 64) - 1) // every))


def _smallest_in_windows(values: np.ndarray, bounds: np.ndarray, every: int) -> np.ndarray:
    """Positions of the smallest value (the last of equals) in each run of ``every`` values inside a text."""
    if not len(values):
        return np.zeros(0, dtype=np.int64)
    padded = np.concatenate([values, np.full(every - 1, 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)])
    best, at = padded[:len(values)].copy(), np.arange(len(values))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    end = bounds[1:][text]
    for j in range(1, every):
        next_one = padded[j:j + len(values)]
        better = (next_one <= best) & (np.arange(len(values)) + j < end)
        best[better] = next_one[better]
        at[better] = np.flatnonzero(better) + j
    whole = np.arange(len(values)) + every <= end                       # windows that do not run past their text
    whole[bounds[:-1][np.diff(bounds) > 0]] = True                       # a short text has one window
    return np.unique(at[whole])


def _runs(seeds: np.ndarray, at: np.ndarray, text: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of seeds that begin within ``words`` words: hash, index of the first seed, words from first to last."""
    place = at + text * (words + 1)                                     # so no run goes on into the next text
    last = np.searchsorted(place, place + words, "right") - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(seeds), dtype=np.uint64)])
    first = np.flatnonzero(last > np.arange(len(at)))
    length = at[last[first]] - at[first]
    return mix(sums[last[first] + 1] - sums[first] + length.astype(np.uint64)), first, length


FAR = (1 << 15) - 1
SEED = "seed bigint, id bigint, at int, length int"
SEED_NAMES = [c.split()[0] for c in SEED.split(", ")]


def _steps(at: np.ndarray, bounds: np.ndarray, of: np.ndarray) -> np.ndarray:
    """For each place its distances to the ones before and after it in its text, as one negative number.

    The ends of the text count as places.
    """
    start, end = bounds[of[at]] - 1, bounds[of[at] + 1]
    before = at - np.maximum(np.concatenate([[-1], at[:-1]]), start) if len(at) else at
    after = np.minimum(np.append(at[1:], np.iinfo(np.int64).max), end) - at if len(at) else at
    return -1 - (np.minimum(before, FAR) << 15 | np.minimum(after, FAR))


def _seeds(batches: Iterator[pa.RecordBatch], how: Sharing) -> Iterator[pa.RecordBatch]:
    """Seeds and runs of seeds with their places; ``length`` is a run's from its first to its last seed, or a seed's steps."""
    for batch in batches:
        for offset, texts in slices(batch.column(1), 2 << 20):
            split = split_words(texts, PLAIN)
            runs, bounds = shingles(split.hashes, split.bounds, how.seed_words)
            long = np.diff(split.bounds) >= how.least_words              # shorter texts hold no passage
            of = np.repeat(np.arange(len(split)), np.diff(bounds))
            at, ends = (x[long[of[x]]] for x in (_sampled(runs, how.every), _smallest_in_windows(runs, bounds, RUN_WINDOW)))
            joint, first, length = _runs(runs[ends], ends, of[ends], how.least_words - how.seed_words)
            each = np.concatenate([at, ends[first]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([runs[at], joint]).view(np.int64)), batch.column(0).take(pa.array(offset + of[each])),
                 pa.array((each - bounds[of[each]]).astype(np.int32)),
                 pa.array(np.concatenate([_steps(at, bounds, of), length]).astype(np.int32))], SEED_NAMES)


class _Best:
    """Largest value, with its owner, in any range of places; values can be taken out again."""

    NONE = (-float("inf"), -1)

    def __init__(self, size: int):
        self.size, self.best = size, [self.NONE] * (2 * size)

    def put(self, at: int, value: tuple[float, int] = NONE) -> None:
        at += self.size
        self.best[at] = value
        while at > 1:
            at //= 2
            self.best[at] = max(self.best[2 * at], self.best[2 * at + 1])

    def between(self, start: int, stop: int) -> tuple[float, int]:
        found, start, stop = self.NONE, start + self.size, stop + self.size
        while start < stop:
            if start & 1:
                found, start = max(found, self.best[start]), start + 1
            if stop & 1:
                stop -= 1
                found = max(found, self.best[stop])
            start, stop = start // 2, stop // 2
        return found


def chains(x: list[int], y: list[int], size: int, reach: int) -> list[list[int]]:
    """Best chains of matches ``(x[i], y[i])``: both positions grow from match to match.

    A match is worth ``size``. A step costs a tenth of a word for each word it passes in either text. Steps
    over more than ``reach`` words separate chains. Every match belongs to one chain at most.
    """
    order = sorted(range(len(x)), key=lambda i: (x[i], -y[i]))
    by_y = sorted(range(len(y)), key=lambda i: y[i])
    heights, place = [y[i] for i in by_y], {i: r for r, i in enumerate(by_y)}
    tree, score, back = _Best(len(y)), [0.0] * len(x), [-1] * len(x)
    cost, old = 0.1, 0
    for i in order:
        while x[order[old]] < x[i] - reach:                             # out of reach for all that follow
            tree.put(place[order[old]])
            old += 1
        value, j = tree.between(bisect_left(heights, y[i] - reach), bisect_left(heights, y[i]))
        gained = value - cost * (x[i] + y[i])
        if j >= 0 and gained > 0 and x[j] < x[i]:
            score[i], back[i] = gained + size, j
        else:
            score[i] = float(size)
        tree.put(place[i], (score[i] + cost * (x[i] + y[i]), i))
    used, out = [False] * len(x), []
    for i in sorted(range(len(x)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = back[i]
        if chain:
            out.append(chain[::-1])
    return out


def _known_stretches(ids: np.ndarray, x: np.ndarray, length: np.ndarray, how: Sharing) -> list[tuple]:
    """Stretches (id, None, [start], [stop]) as long as a passage in which no whole seed is new: all are among ``x``."""
    order = np.lexsort((x, ids))
    order = order[length[order] < 0]
    if not len(order):
        return []
    ids, x, steps = ids[order], x[order].astype(np.int64), -1 - length[order]
    before, after = steps >> 15, steps & FAR
    new = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (x[:-1] + after[:-1] != x[1:])]))
    last = np.append(new[1:], len(x)) - 1
    start, stop = x[new] - before[new] + 1, x[last] + after[last] + how.seed_words - 1
    return [(ids[new[i]], None, [start[i]], [stop[i]]) for i in np.flatnonzero(stop - start >= how.least_words)]


CHAIN = "id bigint, other bigint, xs array<int>, ys array<int>"


def _chain(batches: Iterator[pa.RecordBatch], how: Sharing) -> Iterator[pa.RecordBatch]:
    """Chains of each two documents, and the known stretches of each document, without ``other``."""
    for table in whole_groups(batches, 1):
        ids, others, x, y, length = (table.column(c).to_numpy() for c in ("id", "other", "x", "y", "length"))
        length = length.astype(np.int64)
        starts = np.append(np.flatnonzero(group_starts(table, 2)), len(ids)).tolist()
        rows = _known_stretches(ids, x, length, how)
        length = np.maximum(length, 0)
        for a, b in zip(starts, starts[1:]):
            both = x[a:b].astype(np.int64) << 32 | y[a:b]
            both = np.unique(np.concatenate([both, both + length[a:b] * ((1 << 32) + 1)]))  # first and last seed of each run
            px, py = both >> 32, both & 0xFFFFFFFF
            xs, ys = px.tolist(), py.tolist()
            if (np.diff(px) > 0).all() and (np.diff(py) > 0).all() and \
                    max(np.diff(px).max(initial=0), np.diff(py).max(initial=0)) <= how.reach:
                found = [list(range(len(xs)))]                           # all matches follow each other
            else:
                found = chains(xs, ys, how.seed_words, how.reach)
            rows += [(ids[a], others[a], [xs[i] for i in c], [ys[i] for i in c]) for c in found]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))],
                ["id", "other", "xs", "ys"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes (32 bits each) of the wanted spans of each text."""
    for batch in batches:
        for offset, texts in slices(batch.column("text")):
            split = split_words(texts, PLAIN)
            short = (split.hashes >> np.uint64(32)).astype("<u4")
            rows = [(i, s["start"], s["stop"], short[split.bounds[k] + s["start"]:min(split.bounds[k] + s["stop"], split.bounds[k + 1])].tobytes())
                    for k, (i, spans) in enumerate(zip(batch.column("id").slice(offset, len(split)).to_pylist(),
                                                       batch.column("spans").slice(offset, len(split)).to_pylist())) for s in spans]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                                             ["id", "start", "stop", "words"])


def equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """Most words that two short stretches have in common, in order."""
    if len(a) == len(b) and (a == b).all():
        return len(a)
    best = np.zeros(len(b) + 1, dtype=np.int64)
    for word in a:
        best[1:] = np.maximum(best[1:], best[:-1] + (b == word))
        best = np.maximum.accumulate(best)
    return int(best[-1])


#: How many words of each text an edit may take, in the order in which they are tried.
STEPS = ((1, 1), (1, 0), (0, 1), (2, 2), (2, 1), (1, 2), (3, 3), (2, 0), (0, 2), (4, 4))


def _extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Go on from the beginning of both stretches as long as it pays: words taken of each, and equal ones.

    Each equal word counts 1, each changed, extra or missing one -1; the best point along the way is the end.
    """
    if not len(a) or not len(b):
        return 0, 0, 0
    same = a[:min(len(a), len(b))] == b[:min(len(a), len(b))]
    first = len(same) if same.all() else int(same.argmin())
    i, j, equal, score, best = first, first, first, first, (first, first, first, first)
    while i < len(a) and j < len(b) and score > best[0] - 8:
        step = next(((p, q) for p, q in STEPS if i + p < len(a) and j + q < len(b)
                     and a[i + p] == b[j + q]), None)
        if step is None:
            break
        i, j, score = i + step[0], j + step[1], score - max(step)
        while i < len(a) and j < len(b) and a[i] == b[j]:
            i, j, equal, score = i + 1, j + 1, equal + 1, score + 1
        if score > best[0]:
            best = (score, i, j, equal)
    return best[1:] if len(best) == 4 and best[0] != first else (first, first, first)


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """Equal words at the beginning of both stretches."""
    n = min(len(a), len(b))
    other = a[:n] != b[:n]
    return int(other.argmax()) if other.any() else n


PASSAGE = ("id bigint, first_word int, last_word int, other_id bigint, other_first_word int, other_last_word int, "
           "equal_words int")
VERBATIM = ", verbatim array<int>"      # first word and end of each part that is equal word for word, in turns


def _align(batches: Iterator[pa.RecordBatch], how: Sharing) -> Iterator[pa.RecordBatch]:
    k = how.seed_words
    for batch in batches:
        rows = []
        for r in zip(*(batch.column(c).to_pylist() for c in ("id", "other", "xs", "ys", "start", "other_start", "words", "other_words"))):
            i, other, xs, ys, x0, y0, a, b = r
            a, b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
            xs, ys = [x - x0 for x in xs], [y - y0 for y in ys]
            before = _extend(a[:xs[0]][::-1], b[:ys[0]][::-1])
            after = _extend(a[xs[-1] + k:], b[ys[-1] + k:])
            equal = k + before[2] + after[2]
            ends = [xs[0] - _same(a[:xs[0]][::-1], b[:ys[0]][::-1])]
            for p, q, s, t in zip(xs, xs[1:], ys, ys[1:]):
                more = equal_words(a[p + k:q + k], b[s + k:t + k]) if min(q - p, t - s) >= k else min(q - p, t - s)
                if not more == q - p == t - s:
                    ends += [p + k + _same(a[p + k:q + k], b[s + k:t + k]), q - _same(a[p:q][::-1], b[s:t][::-1])]
                equal += more
            ends.append(xs[-1] + k + _same(a[xs[-1] + k:], b[ys[-1] + k:]))
            x1, x2 = xs[0] - before[0], xs[-1] + k + after[0]
            y1, y2 = ys[0] - before[1], ys[-1] + k + after[1]
            if x2 - x1 >= how.least_words and equal >= how.least_equal * max(x2 - x1, y2 - y1):
                verbatim = [x0 + e for s, t in zip(ends[::2], ends[1::2]) if t - s >= how.least_words for e in (s, t)]
                rows.append((i, x0 + x1, x0 + x2 - 1, other, y0 + y1, y0 + y2 - 1, equal, verbatim))
        if rows:
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), kinds)],
                                             [c.split()[0] for c in (PASSAGE + VERBATIM).split(", ")])


def _left_over(batches: Iterator[pa.RecordBatch], how: Sharing) -> Iterator[pa.RecordBatch]:
    """Where runs of ``least_words`` words begin that lie in a known stretch, but in no verbatim part of a passage."""
    for batch in batches:
        rows = []
        for i, starts, stops, verbatim in zip(*(c.to_pylist() for c in batch.columns)):
            base = min(starts)
            open_ = np.zeros(max(stops) - base, dtype=bool)
            for start, stop in zip(starts, stops):
                open_[start - base:stop - how.least_words + 1 - base] = True
            for start, stop in zip(verbatim[::2], verbatim[1::2]):
                open_[max(start - base, 0):max(stop - how.least_words + 1 - base, 0)] = False
            if open_.any():
                rows.append((i, (np.flatnonzero(open_) + base).tolist()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), (pa.int64(), pa.list_(pa.int32())))], ["id", "begins"])


def _hashes_of_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, each from those of two shorter runs."""
    runs, length = words, 1
    while length < size:
        step = min(length, size - length)
        runs, length = mix(runs[:-step] * np.uint64(3) + runs[step:]), length + step
    return runs


def _whole_runs(batches: Iterator[pa.RecordBatch], how: Sharing) -> Iterator[pa.RecordBatch]:
    """Hashes of the wanted runs of ``least_words`` words of each text, as seeds."""
    for batch in batches:
        for offset, texts in slices(batch.column("text")):
            split = split_words(texts, PLAIN)
            runs = _hashes_of_runs(split.hashes, how.least_words)
            begins = [np.array(b, dtype=np.int64) for b in batch.column("begins").slice(offset, len(split)).to_pylist()]
            begins = [b[b + how.least_words <= n] for b, n in zip(begins, np.diff(split.bounds))]
            at, of = np.concatenate(begins), np.repeat(np.arange(len(split)), [len(b) for b in begins])
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs[split.bounds[of] + at].view(np.int64)), batch.column("id").take(pa.array(offset + of)),
                 pa.array(at.astype(np.int32)), pa.array(np.zeros(len(at), dtype=np.int32))], SEED_NAMES)


def hot_seeds(some: DataFrame) -> list[int]:
    """Seeds that hold more than a thousandth of the rows of ``some``, the seeds of a sample of documents."""
    least = max(some.count() // HOT_SHARE, HOT_LEAST)
    return [r.seed for r in some.groupBy("seed").count().where(F.col("count") > least).collect()]


def with_first(seeds: DataFrame, hot: list[int]) -> DataFrame:
    """Each place of a seed (``id``, ``at``) beside the first document that has it (``other``, ``y``).

    Rows move once, to the task of their seed. Those of hot seeds spread over many tasks and look their seed's first
    document up in a constant of under a thousand entries. Which seeds are hot decides the way only: both ways give the
    same rows.
    """
    spread, other, y = F.lit(0), F.first("id"), F.first("at")
    if hot:
        heads = seeds.where(F.col("seed").isin(hot)).groupBy("seed").agg(F.min(F.struct("id", "at")).alias("head")).collect()
        spread = F.when(F.col("seed").isin(hot), F.pmod(F.xxhash64("id"), F.lit(HOT_SHARE))).otherwise(0)
    so_far = Window.partitionBy("seed", "spread").orderBy("id", "at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    other, y = other.over(so_far), y.over(so_far)
    if hot and heads:
        head = F.expr("map(" + ", ".join(f"{r.seed}L, struct({r.head.id}L AS id, {r.head['at']} AS at)" for r in heads) + ")")[F.col("seed")]
        other, y = F.coalesce(head["id"], other), F.coalesce(head["at"], y)
    return (seeds.withColumn("spread", spread).withColumns({"other": other, "y": y})
            .where("id != other").select("id", "other", F.col("at").alias("x"), "y", "length"))


def _by_whole_runs(docs: DataFrame, stretches: DataFrame, passages: DataFrame, how: Sharing) -> DataFrame:
    """Verbatim passages in the known ``stretches`` of documents, as far as ``passages`` have no verbatim part there."""
    known = stretches.groupBy("id").agg(F.flatten(F.collect_list("xs")).alias("starts"), F.flatten(F.collect_list("ys")).alias("stops"))
    parts = passages.where(F.size("verbatim") > 0).groupBy("id").agg(F.flatten(F.collect_list("verbatim")).alias("verbatim"))
    wanted = stage(known.join(parts, "id", "left").select("id", "starts", "stops", F.coalesce("verbatim", F.array().cast("array<int>")))
                   .mapInArrow(partial(_left_over, how=how), "id bigint, begins array<int>"), "left_over")
    runs = stage(only_with_ids(docs, wanted).join(wanted, "id").select("id", "text", "begins")
                 .mapInArrow(partial(_whole_runs, how=how), SEED), "whole_runs")
    matches = with_first(runs, hot_seeds(runs.where(F.pmod(F.xxhash64("id"), F.lit(HOT_SAMPLE)) == 0)))
    # Runs that follow each other in both documents are one passage.
    same = Window.partitionBy("id", "other", F.col("x") - F.col("y")).orderBy("x")
    ends = [F.min("x").alias("x"), F.min("y").alias("y"), (F.max("x") - F.min("x") + how.least_words).cast("int").alias("n")]
    found = matches.withColumn("passage", F.col("x") - F.row_number().over(same)).groupBy("id", "other", F.col("x") - F.col("y"), "passage").agg(*ends)
    return found.select("id", F.col("x").alias("first_word"), F.expr("x + n - 1").alias("last_word"), F.col("other").alias("other_id"),
                        F.col("y").alias("other_first_word"), F.expr("y + n - 1").alias("other_last_word"), F.col("n").alias("equal_words"))


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", how: Sharing = Sharing()) -> DataFrame:
    """Passages that a document shares with an earlier one (of smaller id).

    Columns: ``doc_id``, ``first_word`` and ``last_word`` of the passage (counted from 0), ``other_id`` with
    ``other_first_word`` and ``other_last_word``, and ``equal_words``. Words are runs of letters, digits and
    non-ASCII characters, A-Z lower-cased. Rows with a null id, null text or fewer words than a passage have
    none; of rows with equal ids the longest text counts. Repeats inside one document are not reported.
    """
    docs = (docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text"))
            .where("id is not null and text is not null"))
    seeds, some = (d.mapInArrow(partial(_seeds, how=how), SEED)
                   for d in (docs, docs.where(F.pmod(F.xxhash64("id"), F.lit(HOT_SAMPLE)) == 0)))
    matches = with_first(seeds, hot_seeds(some))
    chained = stage(matches.repartition("id").sortWithinPartitions("id", "other", "x", "y")
                    .mapInArrow(partial(_chain, how=how), CHAIN), "chains")

    # Spans are widened to steps of 32 words, so that documents with the same passage ask for the same span.
    around = margin(how)
    start = lambda c: (F.floor(F.greatest(F.element_at(c, 1) - around, F.lit(0)) / 32) * 32).cast("int")
    stop = lambda c: (F.ceil((F.element_at(c, -1) + around) / 32) * 32).cast("int")
    found = chained.where("other is not null").select("*", start("xs").alias("start"), stop("xs").alias("stop"), start("ys").alias("other_start"),
                         stop("ys").alias("other_stop")).where(f"stop - start >= {how.least_words}")
    spans = found.select("id", "start", "stop").unionAll(found.select("other", "other_start", "other_stop")).distinct()
    wanted = spans.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    texts = stage(only_with_ids(docs, wanted).join(wanted, "id").select("id", "spans", "text")
                  .mapInArrow(_cut_out, "id bigint, start int, stop int, words binary"), "spans")
    others = texts.select(F.col("id").alias("other"), F.col("start").alias("other_start"), F.col("stop").alias("other_stop"),
                          F.col("words").alias("other_words"))
    out = stage(found.join(texts, ["id", "start", "stop"]).join(others, ["other", "other_start", "other_stop"])
                .mapInArrow(partial(_align, how=how), PASSAGE + VERBATIM), "passages")
    more = _by_whole_runs(docs, chained.where("other is null"), out, how)
    return out.drop("verbatim").unionByName(more).withColumnRenamed("id", id_col)
