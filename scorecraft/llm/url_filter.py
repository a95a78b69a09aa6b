"""Allow or block URLs: by a rule where one fits, else by what the host's links say about it.

Rules make some hosts trusted or blocked, in proportion to their pages that a rule allows or blocks. Trust then
flows forward over the links between hosts (personalised PageRank with the trusted hosts as seeds): who is linked
from trusted hosts gains some. Distrust flows backward: a host's distrust is how likely a visitor who starts there
and keeps following links stops at a blocked page. A host is blocked if that is likelier than not and outweighs
its trust.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.hot_keys import SHARE, look_up
from scorecraft.llm.stages import stage

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Value of each link's ``href`` in a page's markup, wherever it stands.
HREF = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*([^"'\s<>]+)"""
MAX_RULES = 1000


@dataclass(frozen=True)
class Rule:
    """``verdict`` ("allow" or "block") for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Propagation:
    """How far trust and distrust travel, and when a host is blocked."""

    follow: float = 0.85               # chance that a visitor follows another link
    least_distrust: float = 0.5
    tolerance: float = 1e-4            # stop once no host's trust or distrust changes by more


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(rules: list[Rule], host: Column, path: Column) -> Column:
    """Struct of the longest fitting rule's ``name`` and ``verdict`` (blocking ones first if equally long), else null."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit into one expression")
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.verdict == "block")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links between hosts: ``src``, ``dst`` and ``n``. Links without a host lead to the page's own.

    A page counts each of its links once. Other schemes than http and https are no links between hosts.
    """
    links = pages.select(host_of(F.col(f"`{url_col}`")).alias("src"),
                         F.explode(F.array_distinct(F.regexp_extract_all(f"`{html_col}`", F.lit(HREF), 1))).alias("href"))
    outside = F.translate(F.regexp_extract("href", r"(?i)^(?:https?:)?//([^/?#]*)", 1), CAPITALS, SMALL)
    dst = F.when(outside != "", outside).when(~F.col("href").rlike(r"^(?:[A-Za-z][A-Za-z0-9+.-]*:|//)"), F.col("src"))
    return (links.select("src", dst.alias("dst")).where("src != '' and dst is not null")
            .groupBy("src", "dst").agg(F.count("*").alias("n")))


def _hosts(paths: DataFrame, links: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every host with its number of pages and the share of them that rules trust and block.

    A host that is only linked to counts as one page at its root.
    """
    linked = links.select(F.col("dst").alias("host"), rule_for(rules, F.col("dst"), F.lit("/"))["verdict"].alias("ruled"),
                          F.lit(0).alias("own"))
    both = paths.where("host != ''").select("host", "ruled", F.lit(1).alias("own")).unionByName(linked)

    def share(verdict: str) -> Column:
        hit = F.when(F.col("ruled") == verdict, 1.0).otherwise(0.0)
        return F.coalesce(F.avg(F.when(F.col("own") == 1, hit)), F.max(hit))

    return both.groupBy("host").agg(F.sum("own").alias("pages"), share("allow").alias("trusted"), share("block").alias("blocked"))


def _steps(links: DataFrame) -> DataFrame:
    """Both directions of every link, ``here`` -> ``there``, with the share of its source's links that it makes up.

    ``hot`` marks hosts with more than a thousandth of all steps.
    """
    totals = links.groupBy("src").agg(F.sum("n").alias("total"), F.count("*").alias("size"))
    shares = look_up(links, totals, "src", "size").withColumn("share", F.col("n") / F.col("total"))
    both = (shares.select(F.col("src").alias("here"), F.col("dst").alias("there"), "share", F.lit(True).alias("forward"))
            .unionByName(shares.select(F.col("dst").alias("here"), F.col("src").alias("there"), "share", F.lit(False).alias("forward"))))
    both = stage(both, "link_steps")
    hot = both.groupBy("here").agg(F.count("*").alias("size")).where(F.col("size") * SHARE > both.count())
    return stage(both.join(F.broadcast(hot.select("here", F.lit(True).alias("hot"))), "here", "left")
                 .withColumn("hot", F.col("hot").isNotNull()), "link_steps")


def _sweep(ranks: DataFrame, steps: DataFrame, hot: DataFrame, follow: float) -> DataFrame:
    """Pass trust along all links and distrust back, once."""
    now = ranks.select(F.col("host").alias("here"), "trust", "distrust")
    few = now.join(F.broadcast(hot), "here", "left_semi")
    sent = (steps.where("hot").join(F.broadcast(few), "here")
            .unionByName(steps.where("not hot").join(now, "here")))
    got = sent.groupBy(F.col("there").alias("host")).agg(
        F.sum(F.when(F.col("forward"), F.col("share") * F.col("trust"))).alias("t"),
        F.sum(F.when(~F.col("forward"), F.col("share") * F.col("distrust"))).alias("d"),
        F.max(~F.col("forward")).alias("links"))

    def mix(seed: str, value: Column) -> Column:
        return (1 - follow) * F.col(seed) + follow * value

    # A visitor stays where no link leads on.
    stay = F.col("links").isNull() | ~F.col("links")
    trust = F.coalesce("t", F.lit(0.0)) + F.when(stay, F.col("trust")).otherwise(0.0)
    distrust = F.when(stay, F.col("distrust")).otherwise(F.col("d"))
    return ranks.join(got, "host", "left").select(
        "host", "pages", "trusted", "blocked", mix("trusted", trust).alias("trust"), mix("blocked", distrust).alias("distrust"),
        F.greatest("change", F.abs(mix("trusted", trust) - F.col("trust")),
                   F.abs(mix("blocked", distrust) - F.col("distrust"))).alias("change"))


def judge_hosts(paths: DataFrame, links: DataFrame, rules: list[Rule], how: Propagation = Propagation()) -> DataFrame:
    """Every host of ``paths`` (``host``, ``ruled``) and ``links`` with ``pages``, ``trust``, ``distrust`` and ``verdict``."""
    links = stage(links, "host_links")
    ranks = stage(_hosts(paths, links, rules).withColumns({"trust": F.col("trusted"), "distrust": F.col("blocked")}), "host_ranks")
    steps = _steps(links)
    hot = steps.where("hot").select("here").distinct()
    while True:
        ranks = _sweep(ranks.withColumn("change", F.lit(0.0)), steps, hot, how.follow)
        ranks = stage(ranks, "host_ranks")
        if (ranks.agg(F.max("change")).first()[0] or 0) <= how.tolerance:
            break
    bad = (F.col("distrust") >= how.least_distrust) & (F.col("distrust") > F.col("trust"))
    return ranks.select("host", "pages", "trust", "distrust", F.when(bad, "block").otherwise("allow").alias("verdict"))


def judge_urls(pages: DataFrame, rules: list[Rule], how: Propagation = Propagation(), id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of every page.

    One row per input row, repeated and null ids included. A null URL, or one without ``://``, has an empty host and
    path, which no rule fits and no link reaches: it is allowed, with null trust. Null HTML has no links. Other
    columns are ignored.
    """
    url = F.col(f"`{url_col}`")
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("found", rule_for(rules, F.col("host"), F.col("path")))
    hosts = judge_hosts(rows.select("host", F.col("found.verdict").alias("ruled")), host_links(pages, url_col, html_col), rules, how)
    out = look_up(rows, hosts.withColumnRenamed("verdict", "judged"), "host", "pages", "left")
    return out.select(F.col("id").alias(id_col), "host", "path", F.col("found.name").alias("rule"),
                      F.coalesce("found.verdict", "judged", F.lit("allow")).alias("verdict"), "trust", "distrust")
