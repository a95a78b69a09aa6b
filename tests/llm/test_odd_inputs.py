"""Deep pages, telling class names, repeated ids and very long words. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from scorecraft.llm import html_text, toxicity, warc
from scorecraft.llm.stages import stage

PROSE = "Plain words about the matter, and more of them, in one sentence after another. " * 5


def test_pages_may_nest_thousands_of_elements():
    assert html_text.main_text("<div>" * 20_000 + f"<p>{PROSE}</p>") == PROSE.strip()
    assert html_text.main_text("<article>" + "".join(f"<div><p>{i}" for i in range(5000))).count("\n") == 4999


def test_parts_of_an_article_may_be_named_after_their_subject():
    kept = f'<section id="search"><p>{PROSE}</p></section><p class="social">A note on society.</p>'
    links = '<div class="social"><a href=x>Tweet</a> <a href=y>Post</a></div><div class="notice">Our terms changed.</div>'
    page = f'<article><h1>Title</h1>{kept}{links}<p>Before <span class="ad"><b>Buy</b> now</span> and after.</p></article>'
    assert html_text.main_text(page).split("\n") == ["Title", PROSE.strip(), "A note on society.", "Before and after."]
    assert html_text.main_text(f'<article><p>{PROSE}</p></article><div id="search"><p>Find things</p></div>') == PROSE.strip()


def test_archives_keep_both_payloads_of_a_repeated_id(spark, tmp_path):
    shared, own = "s" * 200, "o" * 200
    pages = spark.createDataFrame([(1, "u", shared), (5, "v", shared), (5, "w", own)], "page_id bigint, url string, html string")
    index = warc.write_archives(pages, str(tmp_path / "w"))
    out = {(r.page_id, r.url): r for r in warc.read_archives(index, str(tmp_path / "w"), task_bytes=100).collect()}
    assert (out[5, "v"].record_type, out[5, "v"].refers_to) == ("revisit", 1)
    assert bytes(out[5, "w"].payload) == own.encode() and bytes(out[1, "u"].payload) == shared.encode()


def test_spans_end_with_their_last_word():
    assert [toxicity._word_size(np.frombuffer(w, np.uint8)) for w in (b"a b", b"a" * 1000 + b" b", b"a" * 700)] == [1, 1000, 700]


def test_pipeline_stages_go_by_row_not_by_id(spark, tmp_path):
    rng = random.Random(2)
    copy, other, third = (" ".join(f"w{rng.randrange(9999)}" for _ in range(60)) for _ in range(3))
    item = " ".join(f"b{rng.randrange(9999)}" for _ in range(30))
    rows = [(1, copy), (1, copy), (None, copy), (None, copy), (2, other), (2, f"{third} {item} {other[:50]}"), (None, item), (None, None), (3, "")]
    docs = stage(spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id bigint, text string, lang string").repartition(3), "documents")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    once = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert once.columns == docs.columns and sorted(map(str, (r.text for r in once.collect()))) == sorted(map(str, [copy, *(t for _, t in rows[4:])]))
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(map(str, (r.text for r in clean.collect()))) == sorted(map(str, [copy] * 4 + [other, None, ""]))
