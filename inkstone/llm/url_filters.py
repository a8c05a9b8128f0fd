"""Allow or block web pages by rules for hosts and paths, and judge all other hosts by the links between hosts.

Trust flows from hosts with allowed pages to those they link to; distrust flows from hosts with blocked pages back to
those that link to them. A host with far more distrust than trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstone.llm.storage import Workspace

#: Part of a host's trust or distrust that it hands on.
DAMPING = 0.85
#: After 25 rounds less than 2% of the weight is still on its way.
ROUNDS = 25
#: Rounds that are planned together before their result is written.
ROUNDS_PER_STEP = 5
#: Share of distrust from which a host is blocked: three times as much distrust as trust.
BLOCKED_FROM = 0.75
#: Absolute links of anchor elements; a scan never runs past the next tag.
LINK = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*((?:https?:)?//[^\s"'<>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty where it is null or has no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def own_and_parent_hosts(host: Column) -> Column:
    """The host and every domain it lies in: ``a.b.com``, ``b.com``, ``com``."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def apply_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, verdict`` of the ``places`` that a rule fits.

    A rule ``host, path, verdict`` fits its host and all hosts below it where the path starts with its own. The
    longest rule wins, of equally long ones that with the longer host, then the last by name.
    """
    named = rules.select(F.translate("host", _UPPER, _LOWER).alias("domain"), F.col("path").alias("start"), F.col("verdict"))
    fitting = places.withColumn("domain", F.explode(own_and_parent_hosts(F.col("host")))).join(named, "domain").where(
        F.startswith("path", "start"))
    rule = F.concat("domain", "start")
    best = F.max(F.struct(F.length(rule), F.length("domain"), rule.alias("rule"), "verdict")).alias("best")
    return fitting.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, links``: how many links the ``url, html`` pages of one host have to another host."""
    source, _ = host_and_path(F.col("url"))
    link = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link")
    target, _ = host_and_path(F.concat(F.lit("http:"), F.regexp_replace("link", "(?i)^https?:", "")))
    found = pages.select(source.alias("source"), link).select("source", target.alias("target"))
    return found.where("source <> '' and target <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))


def propagate(links: DataFrame, seeds: DataFrame, workspace: Workspace, rounds: int = ROUNDS) -> DataFrame:
    """``kind, host, weight`` by personalised PageRank, for several kinds of weight at once.

    ``links`` has ``kind, source, target, share``, the shares of a source adding up to 1; ``seeds`` has ``kind, host,
    start``. Every round, each host has its start and what the hosts that link to it hand on. In PageRank what hosts
    without links hold returns to the seeds; that only scales all weights of a kind, which add up to 1 in the end.
    Weights for one host are summed inside tasks before they are shuffled.
    """
    started = seeds.select("kind", "host", F.col("start").alias("weight"))
    weights = started
    for number in range(1, rounds + 1):
        handed = weights.withColumnRenamed("host", "source").join(links, ["kind", "source"]).select(
            "kind", F.col("target").alias("host"), F.col("weight") * F.col("share") * DAMPING)
        weights = handed.union(started).toDF("kind", "host", "weight").groupBy("kind", "host").agg(F.sum("weight").alias("weight"))
        if number % ROUNDS_PER_STEP == 0:
            weights = workspace.store(weights)
    sums = weights.groupBy("kind").agg(F.sum("weight").alias("all"))
    return weights.join(F.broadcast(sums), "kind").select("kind", "host", (F.col("weight") / F.col("all")).alias("weight"))


def host_verdicts(links: DataFrame, seeds: DataFrame, workspace: Workspace, rounds: int = ROUNDS) -> DataFrame:
    """``host, block_share``: the share of distrust in what reaches each host over ``source, target, links``.

    ``seeds`` has ``host, verdict, pages``; hosts with ``allow`` pages start with trust and those with ``block`` pages
    with distrust, in proportion to their pages. Hosts that neither reaches have no row.
    """
    forth = links.select(F.lit("allow").alias("kind"), "source", "target", "links")
    back = links.select(F.lit("block").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links")
    both = forth.union(back)
    sums = both.groupBy("kind", "source").agg(F.sum("links").alias("all links"))
    shares = workspace.store(both.join(sums, ["kind", "source"]).select(
        "kind", "source", "target", (F.col("links") / F.col("all links")).alias("share")))
    per_kind = seeds.groupBy("verdict").agg(F.sum("pages").alias("all pages"))
    starts = workspace.store(seeds.join(F.broadcast(per_kind), "verdict").select(
        F.col("verdict").alias("kind"), "host", (F.col("pages") / F.col("all pages")).alias("start")))
    weight = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("weight")).otherwise(0.0))
    return propagate(shares, starts, workspace, rounds).groupBy("host").agg(
        (weight("block") / F.sum("weight")).alias("block_share")).where("block_share is not null")


def judge_pages(pages: DataFrame, rules: DataFrame, linking: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_share`` of every page.

    ``rules`` has ``host, path, verdict`` with the verdicts ``allow`` and ``block``; ``rule`` is the one that decided,
    written ``host`` then ``path``. Where none fits, the host's links decide, and hosts that no trust or distrust
    reaches are allowed. Links are read from the ``url, html`` of ``linking``, by default the pages themselves. A URL
    that is null or has no ``://`` has an empty host and path. Each row gives one row, also if a ``page_id`` or URL
    repeats; other columns are ignored; an empty table gives an empty result.
    """
    workspace = Workspace(pages.sparkSession, "url-filters")
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    places = placed.groupBy("host", "path").agg(F.count("*").alias("pages"))
    ruled = workspace.store(places.join(apply_rules(places.drop("pages"), rules), ["host", "path"], "left"))
    seeds = ruled.where("verdict is not null and host <> ''").groupBy("host", "verdict").agg(F.sum("pages").alias("pages"))
    hosts = host_verdicts(host_links(pages if linking is None else linking), seeds, workspace)
    judged = ruled.join(hosts, "host", "left").select("host", "path", "rule", F.coalesce(
        "verdict", F.when(F.col("block_share") >= BLOCKED_FROM, "block").otherwise("allow")).alias("verdict"), "block_share")
    return placed.join(judged, ["host", "path"]).select("page_id", "host", "path", "rule", "verdict", "block_share")
