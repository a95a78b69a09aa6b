"""Importance resampling against a plain Python version on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from scorecraft.llm.importance import Draw, kth_key, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [(-1, None), (-2, ""), (-3, " \n;"), (-4, "one"), (None, "No id but enough Words é" * 5), (-5, "x" * 200 + " Ünï É1 " * 30)]


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(rows, target, how):
    found = [(i, *features(text, how.max_run)) for i, text in rows]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text, how.max_run)[1])
    n, m = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (n + 50) / ((s[b] + 1) * (m + 50)))) for b in range(50)]
    out = []
    for i, words, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    long_enough = sorted((r for r in out if r[1] >= how.least_words), key=lambda r: (-r[4], 1 << 63 if r[0] is None else r[0], r[2]))
    for rank, row in enumerate(long_enough[:how.percent * len(long_enough) // 100]):
        row[5] = rank + 1
    return Counter(map(tuple, out))


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_python(spark, longest):
    rng = random.Random(longest)
    words = [f"W{i}" for i in range(60)] + ["é", "naïve"]
    rows = ODD + [(i, " ".join(rng.choices(words, k=rng.randint(5, 60)))) for i in range(300)]
    rows += rows[50:90] + [(7, rows[60][1])] * 3                           # repeated rows and ids
    target = [" ".join(rng.choices(words[:10], k=30)) for _ in range(5)] + [None, ""]
    how = Draw(percent=40, buckets=50, max_run=longest)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id bigint, text string, score int, weight string").repartition(3)
    out = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), how)
    assert Counter(map(tuple, out.collect())) == expected(rows, target, how)


def test_the_kth_key_is_found_among_many_ties(spark):
    rows = [(i, (i * 7) % 3, 1) for i in range(500)] + [(None, 2, 1), (3, 0, 1)]
    frame = spark.createDataFrame(rows, "doc_id bigint, score bigint, n_features bigint").repartition(4)
    keys = sorted((-s, (1 << 63) - 1 if i is None else i, f) for i, s, f in rows)
    assert [kth_key(frame, k) for k in (1, 167, 168, 300, 502)] == [keys[k - 1] for k in (1, 167, 168, 300, 502)]


def test_nothing_to_draw(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert resample(none, none).collect() == []
    few = spark.createDataFrame([(1, "a few words")], "doc_id bigint, text string")
    assert [(r.doc_id, r.n_features, r["rank"]) for r in resample(few, none).collect()] == [(1, 3, None)]
