"""Corpus operators against brute force, the tokenizer library and planted cases, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from scorecraft.llm import decontamination, fingerprints, html_text, licenses, near_duplicates, passages, pieces
from scorecraft.llm import pseudonyms, toxicity, warc
from scorecraft.llm.components import connected

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = [f"w{i}" for i in range(2000)]
ODD = [(-1, None), (-2, ""), (-3, " \n\t "), (-4, "one"), (-5, "one"), (-6, "Ünï cödé 😀"), (None, "no id here"), (-7, "x" * 300_000)]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(rng, n):
    return [rng.choice(WORDS) for _ in range(n)]


def frame(spark, rows):
    """Documents with an extra column whose name clashes with the operators' own."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, id string, n bigint").repartition(3)


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SET_ROWS", 16)                 # several blocks even for a small group
    rng, rows = random.Random(1), list(ODD)
    for base in range(12):
        text = prose(rng, rng.randint(5, 120))
        rows += [(base * 100 + k, " ".join(edited(rng, text, rng.randint(0, 6)))) for k in range(rng.choice((1, 3, 60)))]
    sets = {}
    for i, text in rows:
        w = SPACED.findall(lower(text))
        sets[i] = {tuple(w[j:j + 3]) for j in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}
    parent = {i: i for i in sets if i is not None}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in parent:
        for b in parent:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    out = near_duplicates.near_duplicates(frame(spark, rows), how=near_duplicates.Resemblance(percent=85, words=3)).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out if r.doc_id is not None} == {
        i: (len(sets[i]), root(i)) for i in parent}
    assert all(r.kept == (r.doc_id == r.component_id) for r in out if r.doc_id is not None)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(edges, "a bigint, b bigint").repartition(5)).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 30)}}


def test_archives_round_trip(spark, tmp_path):
    long = "<p>" + "é" * 80
    rows = [(1, "http://a/ü?x=1", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "u", None),
            (None, "http://n", long), (-6, "http://s", long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = warc.write_archives(pages, str(tmp_path / "w"))
    out = warc.read_archives(index, str(tmp_path / "w"), gap_bytes=0, read_bytes=300).collect()
    assert len(out) == len(rows)
    found = {r.page_id: r for r in out}
    for i, url, html in rows:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        repeat = i in (1, 2)
        assert (found[i].record_type, found[i].refers_to) == (("revisit", -6) if repeat else ("response", None))
        assert found[i].payload == (None if repeat else data) and found[i].url == url
    some = warc.read_archives(index.where("page_id = 4"), str(tmp_path / "w")).collect()
    assert [(r.page_id, bytes(r.payload)) for r in some] == [(4, b"short")]


def test_pseudonyms_keep_formats_and_links():
    # All values are made up for this test.
    text = ("Pay 4111 1111 1111 1111 on 2020-02-29 or 31/12/1999, call +1 (212) 555-0123 or write to jo.doe9@example.org "
            "from 10.1.2.3; id 123-45-6789.")
    new, kinds = pseudonyms.pseudonymise(text, b"k")
    assert kinds == ["card", "date", "date", "phone", "email", "address", "identity"]
    assert pseudonyms.pseudonymise(new, b"k", reverse=True)[0] == text
    assert re.sub(r"\d+", "0", re.sub("[a-z]", "a", new)) == re.sub(r"\d+", "0", re.sub("[a-z]", "a", text))
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", new)[0].replace(" ", "")
    assert pseudonyms.luhn(card[:-1]) == int(card[-1])
    assert pseudonyms.pseudonymise("10.1.2.3", b"k")[0] in new != pseudonyms.pseudonymise(text, b"other")[0]
    for clean in ("", "no data", "4111111111111112", "999.1.1.1", "2021-02-30", "v1.2.3"):
        assert pseudonyms.pseudonymise(clean, b"k") == (clean, [])


def test_pseudonyms_of_numbers_side_by_side():
    # All values are made up for this test.
    card, phone = "4111-1111-1111-1111", "212-555-0123"
    for text, kinds, left in ((f"{card} 12/25", ["card"], " 12/25"), ("4111 1111 1111 1111 123", ["card"], " 123"),
                              (f"{phone} 212-555-0199", ["phone", "phone"], ""), (f"{card} {phone}", ["card", "phone"], ""),
                              (f"12 {card}", ["card"], ""), ("4111111111111111-4111111111111111", ["card", "card"], ""),
                              (f"{phone} {card} 123-45-6789", ["phone", "card", "identity"], "")):
        for key in (b"a", b"b", b"c", b"d"):
            new, found = pseudonyms.pseudonymise(text, key)
            assert found == kinds and new.endswith(left) and len(new) == len(text)
            assert not any(value in new for value in (card, card.replace("-", " "), card.replace("-", ""), phone, "212-555-0199"))
            assert pseudonyms.pseudonymise(new, key, reverse=True)[0] == text


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_pieces_equal_the_library(spark, model):
    rng = random.Random(2)
    rows = ODD + [(i, "".join(rng.choice(" \n\t▁abthe.é日😀") for _ in range(rng.randint(1, 60)))) for i in range(300)]
    library = pieces.Vocabulary(model).library
    out = {r.doc_id: r for r in pieces.encode_texts(frame(spark, rows), model, decode=True).collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(out[i].ids, "<u4").tolist() == ids and out[i].n_tokens == len(ids)
        assert out[i].decoded == library.decode(ids)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    bad = ["vileword", "nastyterm", "meanthing"]                         # made-up insults
    rows = [(i, " ".join(prose(rng, 40) + (rng.sample(bad, 2) if i % 3 == 0 else []))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows if i % 5], "doc_id bigint, toxic int")
    fitted = toxicity.fit(frame(spark, rows), labels)
    out = toxicity.score_toxicity(frame(spark, rows + ODD), fitted).collect()
    docs = frame(spark, rows + ODD)
    clean = toxicity.without_toxic(docs, fitted)
    assert clean.schema == docs.schema and toxicity.without_toxic(docs.limit(0), fitted).count() == 0
    assert sorted(r.doc_id or 0 for r in clean.collect()) == sorted(r.doc_id or 0 for r in out if r.score < 0.5)
    assert len(out) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in out)
    texts = dict(rows)
    for r in out:
        if r.doc_id is not None and r.doc_id >= 0 and r.doc_id % 5 == 0:
            assert (r.score >= 0.5) == (r.doc_id % 3 == 0)
            assert {w for s in r.spans for w in texts[r.doc_id][s.start:s.stop].split()} == set(texts[r.doc_id].split()) & set(bad)


def test_toxicity_scores_follow_the_share_of_all_labels(spark):
    rng = random.Random(10)
    rows = [(i, " ".join(prose(rng, 20))) for i in range(1000)]          # the texts tell nothing about their labels
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i, _ in rows], "doc_id bigint, toxic int")
    fitted = toxicity.fit(frame(spark, rows), labels, train_documents=200)
    scores = [r.score for r in toxicity.score_toxicity(frame(spark, rows), fitted).collect()]
    assert 0.03 < sum(scores) / len(scores) < 0.25


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    emission, step = rng.normal(size=7), rng.normal(size=(2, 2))
    bounds = np.array([0, 4, 4, 7])
    found, pairs = toxicity.marginals(emission, bounds, step)
    expected, transitions = np.zeros(7), np.zeros((2, 2))
    for a, b in ((0, 4), (4, 7)):
        weights = {}
        for states in np.ndindex(*(2,) * (b - a)):
            weights[states] = np.exp(sum(emission[a + i] * s for i, s in enumerate(states)) + sum(step[x, y] for x, y in zip(states, states[1:])))
        for states, w in weights.items():
            expected[a:b] += np.array(states) * w / sum(weights.values())
            for x, y in zip(states, states[1:]):
                transitions[x, y] += w / sum(weights.values())
    assert np.allclose(found, expected) and np.allclose(pairs, transitions)


def test_toxicity_training_needs_little_memory_for_each_token():
    rng = random.Random(4)
    texts = pa.array([" ".join(prose(rng, 300) + ["vile"] * (i % 2)) for i in range(2400)])      # made up for the test
    tracemalloc.start()
    try:
        toxicity.train(texts, np.arange(2400) % 2 == 1, epochs=1)
        assert tracemalloc.get_traced_memory()[1] < 120 * 2400 * 300      # bytes
    finally:
        tracemalloc.stop()


def test_encoding_leaves_no_segments_in_an_idle_worker():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    batch = pa.RecordBatch.from_pydict({"id": [1, 2, 3], "text": ["some words", None, "and a few more"]})
    out = [row for part in pieces._encode(iter([batch]), model=model, decode=True) for row in part.to_pylist()]
    assert [(r["id"], r["decoded"]) for r in out] == [(1, "some words"), (2, ""), (3, "and a few more")]
    assert not pieces.vocabulary(model).known


def test_shared_passages_find_planted_ones(spark):
    rng = random.Random(5)
    exact, fuzzy, docs = prose(rng, 60), prose(rng, 120), {}
    for i in range(150):
        text = prose(rng, rng.randint(20, 200))
        for every, passage in ((7, exact), (11, edited(rng, fuzzy, 6))):
            if i % every == 0:
                at = rng.randint(0, len(text))
                text[at:at] = passage
        docs[i] = " ".join(text)
    out = passages.shared_passages(frame(spark, [*docs.items(), *ODD])).collect()
    assert {r.doc_id for r in out} | {r.other_id for r in out} == {i for i in docs if i % 7 == 0 or i % 11 == 0}
    assert all(r.last_word - r.first_word + 1 >= 50 and r.other_id < r.doc_id for r in out)


def test_shared_passages_whose_parts_stand_in_earlier_documents(spark):
    rng, rows = random.Random(11), []
    for i in range(0, 400, 10):
        passage = prose(rng, 80)
        for k, part in enumerate((passage[:40], passage[40:], passage, passage)):
            rows.append((i + k, " ".join(prose(rng, 40) + part + prose(rng, 40))))
    out = passages.shared_passages(frame(spark, rows)).collect()
    whole = {(r.doc_id, r.other_id) for r in out if r.first_word <= 40 and r.last_word >= 119}
    assert whole == {(i + 3, i + 2) for i in range(0, 400, 10)}


def test_a_shortest_passage_of_which_every_seed_stands_in_earlier_documents(spark):
    rng, rows = random.Random(14), []
    for i in range(0, 400, 10):
        passage = prose(rng, 50)
        for k, part in enumerate((passage[:30], passage[20:], passage, passage, passage)):
            rows.append((i + k, " ".join(prose(rng, 40) + part + prose(rng, 40))))
    out = passages.shared_passages(frame(spark, rows)).collect()
    assert {(r.first_word, r.last_word, r.other_first_word, r.other_last_word, r.equal_words) for r in out} == {(40, 89, 40, 89, 50)}
    links = {(r.doc_id, r.other_id) for r in out}
    assert {(i + 3, i + 2) for i in range(0, 400, 10)} < links and all(a // 10 == b // 10 for a, b in links)
    assert all((i + 4, i + 2) in links or (i + 4, i + 3) in links for i in range(0, 400, 10))


def test_edited_passages_are_found_down_to_the_least_share_of_equal_words(spark):
    rng, rows, kinds = random.Random(12), [], ((60, 0.2), (80, 0.25), (150, 0.28))
    for i in range(300):
        n, share = kinds[i % 3]
        passage = prose(rng, n)
        changed = set(rng.sample(range(n), int(n * share)))
        copy = [rng.choice(WORDS) if k in changed else w for k, w in enumerate(passage)]
        rows += [(2 * i + k, " ".join(prose(rng, 50) + p + prose(rng, 50))) for k, p in enumerate((passage, copy))]
    found = {(r.doc_id, r.other_id) for r in passages.shared_passages(frame(spark, rows)).collect()}
    assert all(sum((2 * i + 1, 2 * i) in found for i in range(kind, 300, 3)) >= 90 for kind in range(3))
    assert all(a // 2 == b // 2 for a, b in found)


def test_hot_seeds_give_the_same_links(spark, monkeypatch):
    rng = random.Random(13)
    seeds = spark.createDataFrame([(rng.randrange(20) ** 2 // 40, i, rng.randrange(9), 0) for i in range(500)],
                                  "seed bigint, id bigint, at int, length int")
    monkeypatch.setattr(passages, "HOT_LEAST", 20)
    hot = passages.hot_seeds(seeds)
    plain, split = (sorted(map(tuple, passages.with_first(seeds, h).collect())) for h in ([], hot))
    assert hot and len(hot) < 10 and split == plain and len(plain) > 400


def test_a_chain_after_a_long_one_stays_whole():
    first = [(i, i) for i in range(0, 300, 8)]
    second = [(i + 100, i + 400) for i in range(300, 380, 8)]           # elsewhere in the second text, out of reach
    found = passages.chains(*map(list, zip(*first, *second)), 6, 64)
    assert sorted(map(len, found)) == [len(second), len(first)]


def test_benchmark_passages_verbatim_and_edited(spark):
    rng = random.Random(6)
    items = [(k, " ".join(prose(rng, 30))) for k in range(5)] + [(5, None), (6, "")]
    rows = [(i, " ".join(prose(rng, 80))) for i in range(60)]
    rows += [(100 + k, rows[k][1] + " " + items[k][1].upper() + ". " + rows[k + 9][1]) for k in range(5)]
    rows += [(200 + k, " ".join(prose(rng, 30) + edited(rng, items[k][1].split(), 4))) for k in range(5)]
    tests = spark.createDataFrame(items, "item_id bigint, text string")
    out = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_passages(frame(spark, rows + ODD), tests).collect()}
    assert set(out) == {(100 + k, k) for k in range(5)} | {(200 + k, k) for k in range(5)}
    assert all((out[100 + k, k].score, out[100 + k, k].first_word, out[100 + k, k].last_word) == (1, 80, 109) for k in range(5))


def test_benchmark_copies_with_half_of_their_seeds_broken(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PAIRS", 8)                     # several parts even for few seeds
    rng = random.Random(9)
    item = prose(rng, 30)
    copy = [f"new{i}" if i in (4, 9, 14, 19, 24) else w for i, w in enumerate(item)]
    rows = [(1, " ".join(prose(rng, 50) + copy + prose(rng, 50))), (2, " ".join(item)), (3, " ".join(item[:3] + prose(rng, 60)))]
    tests = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(prose(rng, 30)))], "item_id bigint, text string")
    for docs in (rows, rows[:1]):                                        # with and without an exact copy elsewhere
        out = {r.doc_id: r.score for r in decontamination.find_benchmark_passages(frame(spark, docs), tests).collect()}
        assert out == {i: s for i, s in ((1, 0.75), (2, 1.0)) if i in dict(docs)}


def test_fingerprints_merge_and_estimate():
    import pyarrow as pa

    rng = random.Random(7)
    a, b = prose(rng, 3000), prose(rng, 1000)
    first, second, whole = fingerprints.sketches(pa.array([" ".join(a), " ".join(a[-2:] + b), " ".join(a + b)]))
    assert (fingerprints.merge(first, second) == whole).all()
    assert abs(fingerprints.distinct_shingles(whole) / 4000 - 1) < 0.3
    assert abs(fingerprints.resemblance(first, whole) - 0.75) < 0.15 and fingerprints.containment(first, whole) > 0.85
    assert (fingerprints.from_text(fingerprints.to_text(whole)) == whole).all()


def test_edited_copies_use_the_next_document(spark):
    rng = random.Random(8)
    rows = sorted([r for r in ODD if r[0] is not None] + [(i * 3, " ".join(prose(rng, i % 40))) for i in range(200)])
    out = {r.doc_id: r for r in fingerprints.compare_with_edits(frame(spark, rows)).collect()}
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, quarter = text or "", len(text or "") // 4
        new = text[:len(text) - quarter] + (following or "")[:quarter]
        assert (out[i].n_chars, out[i].edited_sha256) == (len(text), hashlib.sha256(new.encode()).hexdigest())
    assert not fingerprints.compare_with_edits(frame(spark, rows).where("false")).collect()


def test_main_text_leaves_the_frame_out():
    page = """<html><head><title>T</title><script>var x = "<p>no</p>";</script></head><body><nav><ul><li><a href=x>Home</a></ul></nav>
      <div class="cookie-notice">We use cookies, really</div><article><header><h1>Title &amp; more</h1></header><p>First, long   paragraph
      with <a href=y>a link</a>.<br>Same block<p>Second</article><div id=comments><p>I, too, have, an, opinion</div><footer>&copy;</footer>"""
    assert html_text.main_text(page) == "Title & more\nFirst, long paragraph with a link. Same block\nSecond"
    assert [html_text.main_text(x) for x in (None, "", "<div>", "plain", "</p></div>a<b>c")] == ["", "", "", "plain", "ac"]


def test_main_text_keeps_all_parts_of_an_article():
    long, short = "Words, and more words, " * 12, "A sentence, of middling length. " + "plain words " * 18
    paragraphs = lambda text, n: "".join(f"<p>{text}{i}</p>" for i in range(n))
    links = "<div><a href=x>Another page</a> <a href=y>One more page</a></div>"
    article = (f"<article><header><h1>Title</h1></header><section>{paragraphs(long, 9)}</section>"
               f"<section>{paragraphs(short, 2)}</section>{links}</article>")
    whole = ["Title", *(f"{long}{i}" for i in range(9)), *(f"{short}{i}" for i in range(2))]
    assert html_text.main_text(f"<body>{article}</body>").split("\n") == whole
    for name in ("content has-sidebar", "page sidebar right", "menu-open"):
        page = f"<body><div class='{name}'>{article}<div class=sidebar><p>Beside it</div></div><p>Imprint</body>"
        assert html_text.main_text(page).split("\n")[:len(whole)] == whole and "Beside" not in html_text.main_text(page)
    comments = f"<div id=comments>{paragraphs(long, 200)}</div>"         # longer than the article, yet not part of it
    assert html_text.main_text(f"<body>{article}{comments}</body>").split("\n") == whole


def test_license_places_and_labels(spark):
    mit = licenses.NOTICES[[t.label for t in licenses.NOTICES].index("mit-text")].wording
    full = re.sub(r"\[\[copyright \{\{20\}\}\]\]", "Copyright (c) 2020 A. Person.", mit).replace("[[", "").replace("]]", "")
    rows = [(1, "x MIT License, apache\nlicense"), (2, "This work is licensed under the GNU General Public License, version 3."),
            (3, full), (4, full.replace("free of charge", "for a fee")), *ODD]
    out = {r.doc_id: r for r in licenses.license_summary(licenses.find_licenses(frame(spark, rows))).collect()}
    assert (out[1].n_words, out[1].n_base, out[1].first_word, out[1].last_word, out[1].labels) == (5, 2, 1, 3, "apache,mit")
    assert (out[2].base_labels, out[2].labels) == ("gpl", "gpl,gpl-3.0")
    assert "mit-text" in out[3].labels and "mit-text" not in out[4].labels
    assert (out[-1].n_words, out[-1].n_base, out[-1].first_word, out[-1].labels, out[-1].score) == (0, 0, None, "", 0)
