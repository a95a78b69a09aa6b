"""Toxic spans and document scores from a linear-chain conditional random field.

Every token is *plain* or *toxic*. A token's features are its word and the word's beginnings; the chain adds how
readily one state follows the other. Forward-backward gives each token's probability of being toxic; a
document's score is a logistic function of the expected number of toxic tokens, their density and the surest one.

Training needs labelled documents only. Features that occur far more often in toxic than in clean documents of
the sample label the tokens, the field is fitted on these, and the document score on documents kept aside.
The sample has a fixed size, whatever the corpus (``train_documents``); everything else covers all rows. Both
classes are counted over all labels, and the document score is corrected from the sample's mix to theirs.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.memory import give_back, lean
from scorecraft.llm.words import PLAIN, Words, mix, slices, split_words

BITS = 18
BEGINNINGS = (4, 5, 6, 7, 8)           # bytes of a word's beginning that serve as features
TRAIN_DOCUMENTS = 4000                 # at most half of them toxic
_SALT = mix(np.arange(1, 10, dtype=np.uint64))


def token_features(split: Words) -> np.ndarray:
    """Feature numbers of each token: the word, and its beginnings (0 where the word is shorter)."""
    out = np.zeros((len(split.hashes), 1 + len(BEGINNINGS)), dtype=np.int32)
    keep = np.uint64((1 << BITS) - 1)
    out[:, 0] = np.maximum(split.hashes & keep, 1)
    data, n = split.data, len(split.data)
    if not n:
        return out
    run, alive = np.zeros(len(out), dtype=np.uint64), np.ones(len(out), dtype=bool)
    word_of = split.starts
    text_end = split.offsets[np.searchsorted(split.offsets, word_of, "right")]
    for length in range(1, max(BEGINNINGS) + 1):
        at = word_of + length - 1
        code = PLAIN.codes[data[np.minimum(at, n - 1)]]
        alive &= (at < text_end) & (code != 0)
        run = run * np.uint64(0x9E3779B97F4A7C15) + code
        if length in BEGINNINGS:
            j = 1 + BEGINNINGS.index(length)
            out[alive, j] = np.maximum(mix(run[alive] + _SALT[j]) & keep, 1)
    return out


def emissions(features: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    """Each token's log-odds of being toxic by itself; one feature at a time, to keep memory low."""
    out = np.full(len(features), float(bias))
    for column in features.T:
        out += weights[column]
    return out


def marginals(emission: np.ndarray, bounds: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward for all texts at once, one position at a time.

    ``emission`` is each token's log-odds of being toxic, ``step`` the 2 x 2 weights of one state following
    another. Returns each token's probability of being toxic, and summed expected transitions (2 x 2).
    """
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    starts, sizes = bounds[:-1][order], counts[order]
    odds = np.exp(np.clip(emission, -30, 30))
    (w00, w01), (w10, w11) = np.exp(step)
    ahead, behind = np.empty(len(odds)), np.ones(len(odds))             # toxic-to-plain ratios up to and after a token
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(1, longest + 1), "right")
    for t in range(longest):
        at = starts[:active[t]] + t
        if t:
            r = ahead[at - 1]
            ahead[at] = odds[at] * (w01 + w11 * r) / (w00 + w10 * r)
        else:
            ahead[at] = odds[at]
    for t in range(longest - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        r = behind[at + 1] * odds[at + 1]
        behind[at] = (w10 + w11 * r) / (w00 + w01 * r)
    ratio = ahead * behind
    toxic = ratio / (1 + ratio)
    follows = np.ones(len(odds), dtype=bool)
    follows[bounds[:-1][counts > 0]] = False
    i = np.flatnonzero(follows)
    a, b = ahead[i - 1], odds[i] * behind[i]
    cells = np.stack([np.full(len(i), w00), w01 * b, w10 * a, w11 * a * b])
    return toxic, (cells / cells.sum(axis=0)).sum(axis=1).reshape(2, 2) if len(i) else np.zeros((2, 2))


def _summary(toxic: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text: expected toxic tokens (log), their share, and the surest token."""
    counts = np.diff(bounds)
    sums = np.concatenate([[0], np.cumsum(toxic)])
    expected = sums[bounds[1:]] - sums[bounds[:-1]]
    surest = np.zeros(len(counts))
    some = np.flatnonzero(counts)
    if len(some):
        surest[some] = np.maximum.reduceat(toxic, bounds[:-1][some])
    return np.column_stack([np.ones(len(counts)), np.log1p(expected), np.sqrt(expected / np.maximum(counts, 1)), surest])


def _logistic(x: np.ndarray, y: np.ndarray, weight: float = 1e-2) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + weight * w
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + weight * np.eye(len(w)), slope)
    return w


def token_labels(features: np.ndarray, bounds: np.ndarray, toxic_text: np.ndarray) -> np.ndarray:
    """Tokens of toxic texts with a feature that toxic texts have far more often than chance explains.

    The feature must be ten times as common in them, and the log-likelihood ratio of its texts being toxic at
    their own rate against the sample's must reach 12 (about one false mark in 160,000 features).
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    seen = np.zeros((2, 1 << BITS))
    for j in range(features.shape[1]):
        pairs = np.unique(text.astype(np.int64) << BITS | features[:, j])
        np.add.at(seen, (toxic_text[pairs >> BITS].astype(int), pairs & (1 << BITS) - 1), 1)
    share = seen / np.maximum([[np.sum(~toxic_text)], [np.sum(toxic_text)]], 1)
    rate, all_texts = toxic_text.mean(), np.maximum(seen.sum(axis=0), 1)
    gain = sum(n * np.log(np.maximum(n / all_texts, 1e-12) / r) for n, r in ((seen[1], rate), (seen[0], 1 - rate)))
    marks = (share[1] > 10 * share[0]) & (gain >= 12)
    marks[0] = False
    return marks[features].any(axis=1) & toxic_text[text]


def _all_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all tokens, and where each text's tokens begin and end. Texts are split a few at a time."""
    features, counts = [], []
    for _, some in slices(texts):
        split = split_words(some, PLAIN)
        features.append(token_features(split))
        counts.append(np.diff(split.bounds))
    return np.concatenate(features), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def train(texts: pa.Array, toxic_text: np.ndarray, epochs: int = 12, rate: float = 0.3) -> dict[str, np.ndarray]:
    """Fit field and document score. Every fourth text serves the latter only."""
    features, bounds = _all_features(texts)
    labels = token_labels(features, bounds, toxic_text)
    weights, step, bias = np.zeros(1 << BITS), np.zeros((2, 2)), -4.0
    squares, step_squares, bias_squares = np.full(1 << BITS, 1e-6), np.full((2, 2), 1e-6), 1e-6
    chosen = np.flatnonzero((np.arange(len(toxic_text)) % 4 != 3) & (np.diff(bounds) > 0))
    chosen = chosen[np.argsort(np.diff(bounds)[chosen], kind="stable")]  # texts of like length go together
    parts = np.array_split(chosen, max(1, len(chosen) // 256))
    turns = np.random.default_rng(7)
    for _ in range(epochs):
        for k in turns.permutation(len(parts)):
            own = parts[k]
            if not len(own):
                continue
            counts = np.diff(bounds)[own]
            limits = np.concatenate([[0], np.cumsum(counts)])
            tokens = np.arange(limits[-1]) - np.repeat(limits[:-1] - bounds[own], counts)
            f, y = features[tokens], labels[tokens].astype(float)
            p, expected = marginals(emissions(f, weights, bias), limits, step)
            error = (p - y) / len(own)
            slope = np.bincount(f.ravel(), np.repeat(error, f.shape[1]), 1 << BITS) + 1e-5 * weights
            slope[0] = 0
            squares += slope ** 2                                        # AdaGrad
            weights -= rate * slope / np.sqrt(squares)
            inner = np.ones(len(y), dtype=bool)
            inner[limits[:-1]] = False
            i, z = np.flatnonzero(inner), y.astype(int)
            seen = np.bincount(2 * z[i - 1] + z[i], minlength=4).reshape(2, 2)
            slope = (expected - seen) / len(own)
            step_squares += slope ** 2
            step -= rate * slope / np.sqrt(step_squares)
            bias_squares += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_squares)
    p = np.empty(len(features))
    for i in range(0, len(toxic_text), 256):                             # some texts at a time, to keep memory low
        own = bounds[i:i + 257]
        p[own[0]:own[-1]], _ = marginals(emissions(features[own[0]:own[-1]], weights, bias), own - own[0], step)
    aside = np.arange(len(toxic_text)) % 4 == 3
    score = _logistic(_summary(p, bounds)[aside], toxic_text[aside].astype(float))
    return {"weights": weights.astype(np.float32), "step": step, "bias": np.array(bias), "score": score}


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        train_documents: int = TRAIN_DOCUMENTS) -> bytes:
    """Train on at most ``train_documents`` labelled rows, at most half of each class, in one task.

    A score of 0.5 means even odds among all labelled documents, whatever share of each class the sample has.

    The sample is picked by a hash of the id, so it is the same in every run. Rows with a null label, id or
    text are not used. Raises ``ValueError`` if a class has fewer than two documents.
    """
    known = (labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("toxic"))
             .where("id is not null and toxic in (0, 1)"))
    of_class = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    thinned = [max(1.0, of_class.get(value, 0) / (train_documents // 2)) for value in (0, 1)]
    sample = None
    for value in (0, 1):
        some = known.where(F.col("toxic") == value).orderBy(F.xxhash64("id"), "id").limit(train_documents // 2)
        sample = some if sample is None else sample.unionAll(some)
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(sample), "id")                         # no more than train_documents rows

    def fitted(table: pa.Table) -> pa.Table:
        table = table.sort_by("order").combine_chunks()
        toxic = table.column("toxic").to_numpy().astype(bool)
        if min(toxic.sum(), (~toxic).sum()) < 2:
            return pa.table({"model": pa.array([], pa.binary())})
        held, parts = io.BytesIO(), train(table.column("text").combine_chunks(), toxic)
        parts["score"][0] += np.log(thinned[1] / thinned[0])
        np.savez_compressed(held, **parts)
        give_back()
        return pa.table({"model": pa.array([held.getvalue()], pa.binary())})

    one = rows.select(F.lit(1).alias("all"), F.xxhash64("id", F.lit(1)).alias("order"), "toxic", "text")
    model = one.groupBy("all").applyInArrow(fitted, "model binary").first()
    if model is None:
        raise ValueError("toxicity training needs labelled texts of both classes")
    return bytes(model.model)


SCORED = "id bigint, score double, expected_toxic double, spans array<struct<start:int,stop:int,probability:double>>"


def _word_size(rest: np.ndarray) -> int:
    """Bytes of the word that ``rest`` begins with, however long it is."""
    size = 256
    while True:
        ends = np.flatnonzero(~PLAIN.admits[rest[:size]])
        if len(ends) or size >= len(rest):
            return int(ends[0]) if len(ends) else len(rest)
        size *= 2


def _load(model: bytes) -> list[np.ndarray]:
    held = np.load(io.BytesIO(model))
    return [held[k] for k in ("weights", "step", "bias", "score")]


def _judge(texts: pa.Array, fitted: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, list[list[dict]]]]:
    """Scores, expected toxic tokens and spans of all texts, some texts at a time."""
    weights, step, bias, score = fitted
    for _, some in slices(texts, 4 << 20):
        split = split_words(some, PLAIN)
        emission = np.empty(len(split.hashes))
        for i in range(0, len(emission), 1 << 18):
            part = Words(split.hashes[i:i + (1 << 18)], split.bounds, split.starts[i:i + (1 << 18)], split.data, split.offsets)
            emission[i:i + (1 << 18)] = emissions(token_features(part), weights, bias)
        toxic, _ = marginals(emission, split.bounds, step)
        x = _summary(toxic, split.bounds)
        spans: list[list[dict]] = [[] for _ in range(len(split))]
        for k in np.flatnonzero(toxic >= 0.5).tolist():                  # toxic words in a row are one span
            i = int(np.searchsorted(split.bounds, k, "right")) - 1
            start = int(split.starts[k] - split.offsets[i])
            stop = start + _word_size(split.data[split.starts[k]:split.offsets[i + 1]])
            own = spans[i]
            if own and k and toxic[k - 1] >= 0.5 and k > split.bounds[i]:
                own[-1] |= {"stop": stop, "probability": max(own[-1]["probability"], float(toxic[k]))}
            else:
                own.append({"start": start, "stop": stop, "probability": float(toxic[k])})
        yield 1 / (1 + np.exp(-np.clip(x @ score, -30, 30))), np.expm1(x[:, 1]), spans


@lean
def _score(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    fitted = _load(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("probability", pa.float64())]))
    for batch in batches:
        at = 0
        for scores, expected, spans in _judge(batch.column(1), fitted):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, len(scores)), pa.array(scores), pa.array(expected), pa.array(spans, kind)],
                ["id", "score", "expected_toxic", "spans"])
            at += len(scores)


@lean
def _keep_below(batches: Iterator[pa.RecordBatch], model: bytes, at: int, limit: float) -> Iterator[pa.RecordBatch]:
    fitted = _load(model)
    for batch in batches:
        if batch.num_rows:
            scores = np.concatenate([scores for scores, _, _ in _judge(batch.column(at), fitted)])
            yield batch.filter(pa.array(scores < limit))


def score_toxicity(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text: ``id_col``, ``score`` (0 to 1), ``expected_toxic`` tokens and toxic ``spans``.

    Spans are byte offsets into the UTF-8 text, with the surest token's probability. Only the text counts.
    One row per input row, repeated and null ids included; null text is scored as empty. Other columns are
    ignored, and no rows move between tasks.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(partial(_score, model=model), SCORED).withColumnRenamed("id", id_col)


def without_toxic(docs: DataFrame, model: bytes, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """Rows of ``docs``, with all their columns, whose text scores below ``limit``.

    Each row is judged by its own text, so repeated and null ids make no difference; null text is scored as
    empty. No rows move between tasks.
    """
    return docs.mapInArrow(partial(_keep_below, model=model, at=docs.columns.index(text_col), limit=limit), docs.schema)
