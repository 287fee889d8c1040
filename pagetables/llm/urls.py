"""URL rules, and trust that spreads over links where no rule fits.

A page's host is judged by two personalised PageRanks over the host graph:
trust flows along links from trusted hosts, and distrust flows against them
from blocked hosts, so a host is distrusted for what it links to.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.session import spark_checkpoint

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# An absolute or protocol-relative address in a link's href.
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """Lower-cased text after the first ``://`` up to ``/``, ``?`` or ``#``, else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``, else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Struct of the longest rule that fits the host or a parent and the path's start."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``src``, ``dst`` and ``share``: how a host's links to other hosts are spread."""
    links = (
        pages.select(host_of(F.col(url)).alias("src"), F.explode(F.regexp_extract_all(html, F.lit(LINK), F.lit(1))).alias("to"))
        .select("src", host_of(F.regexp_replace("to", "^//", "://")).alias("dst"))
        .where("src <> '' and dst <> '' and src <> dst")
        .groupBy("src", "dst").agg(F.count("*").alias("n"))
    )
    links = spark_checkpoint(links)
    out = links.groupBy("src").agg(F.sum("n").alias("total"))
    return links.join(out, "src").select("src", "dst", (F.col("n") / F.col("total")).alias("share"))


def personalised_pagerank(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """``host`` and ``rank``: where walks that start at ``seeds`` are found.

    Each round passes the walkers that are still moving one link on, so what
    moves shrinks by ``damping`` a round.  It ends once less than ``tolerance``
    of all walkers move.  A walk ends at a host without links.
    """
    count = seeds.count()
    moving = seeds.select("host", F.lit(1 / max(count, 1)).alias("rank"))
    ranks, left = moving, float(count > 0)
    while left >= tolerance:
        moving = spark_checkpoint(
            moving.join(links, F.col("host") == F.col("src"))
            .groupBy(F.col("dst").alias("host"))
            .agg((F.sum(F.col("rank") * F.col("share")) * damping).alias("rank"))
        )
        left = moving.agg(F.sum("rank")).first()[0] or 0.0
        ranks = ranks.union(moving)
    return ranks.groupBy("host").agg((F.sum("rank") * (1 - damping)).alias("rank"))


def judge_hosts(links: DataFrame, trusted: DataFrame, blocked: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Hosts that trust or distrust reaches, blocked from a distrust share of ``threshold``."""
    trust = personalised_pagerank(links, trusted)
    against = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "share")
    total = against.groupBy("src").agg(F.sum("share").alias("total"))
    against = against.join(total, "src").select("src", "dst", (F.col("share") / F.col("total")).alias("share"))
    distrust = personalised_pagerank(against, blocked)
    both = trust.withColumn("bad", F.lit(0.0)).union(
        distrust.select("host", F.lit(0.0), "rank")
    ).toDF("host", "trust", "distrust").groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
    return both.withColumn("blocked", F.col("distrust") >= threshold * (F.col("trust") + F.col("distrust")))


def filter_urls(
    pages: DataFrame, rules: list[Rule], threshold: float = 0.5,
    page_id: str = "page_id", url: str = "url", html: str = "html",
) -> DataFrame:
    """Per row: id, ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides.  Without one, the host's trust decides;
    a host that neither trust nor distrust reaches is allowed.  Seeds are the
    hosts of which rules allow, or block, more than half the pages.  A null or
    malformed address has an empty host and path and is allowed.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    judged = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path")).withColumn(
        "_rule", longest_rule(rules, F.col("host"), F.col("path"))
    )
    verdict = F.col("_rule.verdict")
    hosts = spark_checkpoint(
        judged.where("host <> ''").groupBy("host").agg(
            F.avg((F.coalesce(verdict, F.lit("")) == "allow").cast("double")).alias("allowed"),
            F.avg((F.coalesce(verdict, F.lit("")) == "block").cast("double")).alias("refused"),
        )
    )
    links = spark_checkpoint(host_links(pages, url, html))
    scores = judge_hosts(links, hosts.where("allowed > 0.5"), hosts.where("refused > 0.5"), threshold)
    bad = scores.where("blocked").select("host", F.lit("block").alias("_spread"))
    return judged.join(bad, "host", "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(verdict, F.col("_spread"), F.lit("allow")).alias("verdict"),
    )
