"""URL rules by hand, and trust over links against a matrix version on a made-up web."""

from __future__ import annotations

import random

import numpy as np
import pytest

from scorecraft.llm.hot_keys import look_up
from scorecraft.llm.url_filter import Rule, host_links, judge_hosts, judge_urls

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/")]
SCHEMA = "page_id bigint, url string, html string, host int, verdict string"


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, 1, "x") for i, url, html in rows], SCHEMA)


def test_the_longest_rule_wins(spark):
    urls = ["http://A.example.NET/en/x?q=1", "https://example.net/de/", "http://notexample.com/de/", "http://example.com/de", "http://a.example.com/de/#x",
            "http://a.net", "no scheme", None, "", "http://b.net/x://c.com/", "http://x.org?u=/de/"]
    out = {r.page_id: r for r in judge_urls(pages(spark, [(i, u, None) for i, u in enumerate(urls)]), RULES).collect()}
    assert [out[i].rule for i in range(len(urls))] == ["example.net/en/", "net/", None, None, "example.com/de/", None, None, None, None, "net/", None]
    assert [out[i].host for i in (0, 6, 7, 9, 10)] == ["a.example.net", "", "", "b.net", "x.org"]
    assert [out[i].path for i in (0, 3, 5, 9, 10)] == ["/en/x", "/de", "", "/x://c.com/", ""]
    assert [out[i].verdict for i in (0, 1, 2, 4, 6, 7)] == ["allow", "block", "allow", "block", "allow", "allow"]


def test_links_between_hosts(spark):
    html = """<a href="/in">x</a> <A class=b HREF='HTTPS://B.com/x'>y</A><a href=//c.com>z</a><a href="mailto:a@d.com">m</a>
              <a href="http://b.com/x">again</a><link href="http://e.com"><a title="href">no</a><a href="http://b.com/x">again</a>"""
    out = host_links(pages(spark, [(1, "http://a.com/", html), (2, None, html), (3, "http://a.com/2", None)]))
    assert sorted(map(tuple, out.collect())) == [("a.com", "a.com", 1), ("a.com", "b.com", 2), ("a.com", "c.com", 1)]


def test_who_links_to_blocked_hosts_is_blocked(spark):
    rows = [(1, "http://farm.com/", '<a href="http://bad.net/">x</a><a href="http://worse.net/">x</a>'), (2, "http://fine.com/", '<a href="/home">x</a>'),
            (3, "http://far.com/", '<a href="http://farm.com/">x</a>'), (None, "http://farm.com/more", None)]
    out = {(r.page_id, r.host): r.verdict for r in judge_urls(pages(spark, rows), RULES).collect()}
    assert out == {(1, "farm.com"): "block", (2, "fine.com"): "allow", (3, "far.com"): "block", (None, "farm.com"): "block"}


def test_trust_and_distrust_equal_a_matrix_version(spark):
    rng = random.Random(5)
    hosts = [f"h{i}.{rng.choice(('net', 'com', 'org'))}" for i in range(30)]
    edges = {(rng.choice(hosts[:20]), rng.choice(hosts)): rng.randint(1, 5) for _ in range(80)}
    edges |= {(hosts[0], h): 1 for h in hosts}                            # one host links to all
    links = spark.createDataFrame([(a, b, n) for (a, b), n in edges.items()], "src string, dst string, n bigint")
    paths = spark.createDataFrame([(h, {"org": "allow", "net": "block"}.get(h[-3:])) for h in hosts], "host string, ruled string")
    out = {r.host: r for r in judge_hosts(paths, links, RULES).collect()}
    share = np.array([[edges.get((a, b), 0) for b in hosts] for a in hosts], dtype=float)
    share += np.diag(share.sum(axis=1) == 0)
    share /= share.sum(axis=1, keepdims=True)
    good, bad = (np.array([h.endswith(end) for h in hosts], dtype=float) for end in ("org", "net"))
    trust = np.linalg.solve(np.eye(30) - 0.85 * share.T, 0.15 * good)
    distrust = np.linalg.solve(np.eye(30) - 0.85 * share, 0.15 * bad)
    assert [out[h].trust for h in hosts] == pytest.approx(trust, abs=1e-3)
    assert [out[h].distrust for h in hosts] == pytest.approx(distrust, abs=1e-3)


def test_no_pages(spark):
    assert judge_urls(pages(spark, []), RULES).collect() == []


def test_look_up_keeps_all_rows_of_hot_keys(spark):
    rows = spark.createDataFrame([(k,) for k in [1] * 3000 + list(range(2, 1500)) + [None]], "k bigint")
    sizes = rows.where("k is not null").groupBy("k").count().withColumnRenamed("count", "size").selectExpr("k", "size", "k * 2 as twice")
    assert look_up(rows, sizes, "k", "size").where("twice = 2 * k").count() == 4498
    assert look_up(rows, sizes, "k", "size", "left").count() == 4499
