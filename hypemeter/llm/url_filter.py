"""Allow and block rules for urls, carried over to their aliases.

Urls linked by redirects or canonical links are aliases of one page: the
connected components of the link graph.  A url's own longest rule decides.  A
url without one is blocked when an alias is blocked by rule, unless another
alias is explicitly allowed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypemeter.operators.components import connected_components


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """From behind the host to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*+([^?#]*)", 1), F.lit(""))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) for each url that a rule (host, path, verdict) fits.

    A rule fits its host and all hosts below it where the path starts with the
    rule's; the longest fitting rule wins, of two equal ones the allowing.
    """
    parts = F.split("host", r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), ".")
    )
    listed = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
    rule = F.concat("rule_host", "rule_path")
    return (
        urls.select("url", url_path(F.col("url")).alias("path"), url_host(F.col("url")).alias("host"))
        .select("url", "path", F.explode(above).alias("rule_host"))
        .join(listed, "rule_host")
        .where(F.startswith("path", "rule_path"))
        .groupBy("url")
        .agg(F.max(F.struct(F.length(rule).alias("size"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule"), "verdict")).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict, by_alias) for every row of ``pages`` (page_id, url).

    ``links`` (src, dst) holds redirects and canonical links between urls.
    Null urls, and urls without ``://``, have an empty host and path and are
    allowed.  Repeated pages, rules and links change nothing; other columns
    are ignored.
    """
    groups = connected_components(links).select(F.col("node").alias("url"), "component")
    urls = pages.select("url").where("url IS NOT NULL").unionByName(groups.select("url")).distinct()
    own = match_rules(urls, rules)
    decided = (
        groups.join(own, "url")
        .groupBy("component")
        .agg(
            F.max((F.col("verdict") == "block").cast("int")).alias("blocked"),
            F.max((F.col("verdict") == "allow").cast("int")).alias("allowed"),
        )
        .where("blocked = 1 AND allowed = 0")
        .select("component")
    )
    inherited = groups.join(decided, "component").select("url", F.lit(True).alias("alias_blocked"))
    known = own.join(inherited, "url", "full").select("url", "rule", "verdict", "alias_blocked")
    by_alias = F.col("verdict").isNull() & F.col("alias_blocked").isNotNull()
    return pages.select("page_id", "url").join(known, "url", "left").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.when(by_alias, "block").otherwise(F.coalesce("verdict", F.lit("allow"))).alias("verdict"),
        by_alias.alias("by_alias"),
    )
