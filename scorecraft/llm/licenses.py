"""License texts and notices found by matching templates with optional and replaceable regions.

A template is plain wording in which ``[[...]]`` may be left out and ``{{n}}`` stands for up to n words of any
kind, such as a copyright holder. It compiles to an automaton over words: all mandatory wording must follow
in order, word by word, or the text is not accepted. Case, punctuation and white space do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.words import PLAIN, hash_phrase, slices, split_words


@dataclass(frozen=True)
class Template:
    """``label`` for texts that contain ``wording``; ``name_only`` marks a bare license name."""

    label: str
    wording: str
    name_only: bool = False


NAMES = (
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
)

_LICENSED = "[[this]] [[work]] [[project]] [[software]] [[program]] [[code]] [[is]] [[are]]"
NOTICES = (
    Template("mit", f"{_LICENSED} released under [[the]] [[terms of the]] mit license"),
    Template("mit", f"{_LICENSED} licensed under [[the]] [[terms of the]] mit license"),
    Template("apache-2.0", f"{_LICENSED} licensed under the apache license version 2 0"),
    Template("gpl-2.0", f"{_LICENSED} licensed under the [[terms of the]] gnu general public license version 2"),
    Template("gpl-3.0", f"{_LICENSED} licensed under the [[terms of the]] gnu general public license version 3"),
    Template("gpl-notice", """
        this program is free software you can redistribute it and or modify it under the terms of the gnu general
        public license as published by the free software foundation either version {{1}} of the license or at your
        option any later version"""),
    *(Template(f"cc-by{kind}-{version}.0", f"{_LICENSED} licensed under [[a]] [[the]] [[creative commons]] {name} {version} 0 "
               "[[international]] [[license]]")
      for version in (3, 4) for kind, name in (
          ("", "cc by"), ("-sa", "cc by sa"), ("-nc", "cc by nc"), ("-nd", "cc by nd"), ("-nc-sa", "cc by nc sa"))),
    Template("mit-text", """
        [[the]] [[mit license]] [[copyright {{20}}]] permission is hereby granted free of charge to any person obtaining a
        copy of this software and associated documentation files the software to deal in the software without
        restriction including without limitation the rights to use copy modify merge publish distribute sublicense
        and or sell copies of the software and to permit persons to whom the software is furnished to do so subject
        to the following conditions the above copyright notice and this permission notice [[including the next
        paragraph]] shall be included in all copies or substantial portions of the software the software is provided
        as is without warranty of any kind"""),
    Template("isc-text", """
        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies"""),
    Template("bsd-text", """
        redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met [[1]] redistributions of source code must retain the above copyright notice this
        list of conditions and the following disclaimer"""),
)
TEMPLATES = NAMES + NOTICES


class Automaton:
    """States are places between a template's words, kept as bits; state 0 is the beginning."""

    def __init__(self, template: Template):
        self.template = template
        words: list[int | None] = []                                     # hash, or None for any word
        skips: list[tuple[int, int]] = []                                # places that may be passed over
        opened, mandatory = [], []
        for token in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+", template.wording):
            if token == "[[":
                opened.append(len(words))
            elif token == "]]":
                skips.append((opened.pop(), len(words)))
            elif token.startswith("{{"):
                for _ in range(int(token[2:-2])):
                    skips.append((len(words), len(words) + 1))
                    words.append(None)
            else:
                (value,) = hash_phrase(token, PLAIN).tolist()
                words.append(value)
                if not opened:
                    mandatory.append((len(token), value))
        self.length, self.end = len(words), 1 << len(words)
        self.anchor = max(mandatory)[1]                                  # every accepted text has this (long, so rare) word
        self.any = sum(1 << i for i, w in enumerate(words) if w is None)
        self.by_word: dict[int, int] = {}
        for i, w in enumerate(words):
            if w is not None:
                self.by_word[w] = self.by_word.get(w, 0) | 1 << i
        self.reach = [1 << i for i in range(len(words) + 1)]             # what each state reaches without a word
        for i in reversed(range(len(words) + 1)):
            for a, b in skips:
                if a == i:
                    self.reach[i] |= self.reach[b]
        self.first = {w for w, states in self.by_word.items() if states & self.reach[0]}

    def match(self, words: Sequence[int], start: int) -> int:
        """End of the longest accepted run of words from ``start``, or 0."""
        states, found = self.reach[0], 0
        for i in range(start, min(start + self.length, len(words))):
            states = (states & (self.by_word.get(words[i], 0) | self.any)) << 1
            if not states:
                break
            closed, left = 0, states
            while left:
                low = left & -left
                closed |= self.reach[low.bit_length() - 1]
                left &= ~closed & ~low
            states = closed
            if states & self.end:
                found = i + 1
        return found


FOUND = "id bigint, n_words bigint, places array<struct<label:string,name_only:boolean,first:bigint,words:bigint>>"


def _scan(batches: Iterator[pa.RecordBatch], templates: Sequence[Template]) -> Iterator[pa.RecordBatch]:
    automata = [Automaton(t) for t in templates]
    anchors = np.array(sorted({a.anchor for a in automata}), dtype=np.uint64)
    kind = pa.list_(pa.struct([("label", pa.string()), ("name_only", pa.bool_()), ("first", pa.int64()), ("words", pa.int64())]))
    for batch in batches:
        for at, texts in slices(batch.column(1)):
            split = split_words(texts, PLAIN)
            near = np.minimum(np.searchsorted(anchors, split.hashes), len(anchors) - 1)
            hits = np.flatnonzero(anchors[near] == split.hashes)
            places: list[list[dict]] = [[] for _ in range(len(split))]
            for i in np.unique(np.searchsorted(split.bounds, hits, "right") - 1).tolist():
                words = split.of(i).tolist()
                where: dict[int, list[int]] = {}
                for k, word in enumerate(words):
                    where.setdefault(word, []).append(k)
                for a in automata:
                    if a.anchor not in where:
                        continue
                    for k in sorted(k for word in a.first for k in where.get(word, ())):
                        if end := a.match(words, k):
                            places[i].append({"label": a.template.label, "name_only": a.template.name_only, "first": k,
                                              "words": end - k})
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(split)), pa.array(np.diff(split.bounds)),
                                              pa.array(places, kind)], ["id", "n_words", "places"])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Every place where a template accepts the text: ``id_col``, ``n_words`` and ``places``.

    A place has the template's ``label``, whether it is a bare name, its first word (counted from 0) and its
    number of words (the longest accepted run). One row per input row, repeated and null ids included; null
    text counts as empty. Other columns are ignored, and no rows move between tasks.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(partial(_scan, templates=tuple(templates)), FOUND).withColumnRenamed("id", id_col)


def license_summary(found: DataFrame) -> DataFrame:
    """One line per document from :func:`find_licenses`.

    Counts and first and last start of bare names; their labels and all labels; and a score that grows with
    the longest accepted wording: 0 for none, 0.5 for two words, near 1 for a whole notice.
    """
    names = F.filter("places", lambda p: p["name_only"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(names, lambda p: p["first"])
    longest = F.coalesce(F.array_max(F.transform("places", lambda p: p["words"])), F.lit(0))
    kept = [c for c in found.columns if c != "places"]
    return found.select(*kept, F.size(names).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(names).alias("base_labels"),
                        labels(F.col("places")).alias("labels"), (1 - F.pow(F.lit(0.5), longest / 2)).alias("score"))
