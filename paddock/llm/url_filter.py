"""Which web pages to keep, by rules on hosts and paths that also hold for aliases.

The longest fitting rule decides a page.  A page without a rule follows the pages
that it redirects to, that redirect to it, or that one of them names as its
canonical address: all addresses joined by such links form a component, and a rule
that fits any of them counts for the rest, an allowing rule before a blocking one.

Everything is built from DataFrame functions; no step runs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected
from paddock.llm.tables import keep

ALLOW, BLOCK = "allow", "block"
_PARTS = "(?s)://([^/?#]*)([^?#]*)([^#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Text that a browser does not read as tags.  What is left open ends with the page.
_NO_TAGS = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|<style\b.*?(?:</style|\z)"
_VALUE = r"""\s*=\s*("[^"<>]*"|'[^'<>]*'|[^\s"'<>]+)"""
_CANONICAL = r"""(?i)<link\b(?=[^<>]*[\s"']rel\s*=\s*["']?\s*canonical\b)[^<>]*?[\s"']href""" + _VALUE
_REFRESH = r"""(?i)<meta\b(?=[^<>]*[\s"']http-equiv\s*=\s*["']?\s*refresh\b)[^<>]*?[\s"']content\s*=\s*["']?[\s\d.]*[;,]\s*url\s*=\s*["']?([^"'<>]+)"""


def url_host(url: Column) -> Column:
    """The host in lower case; empty for null or text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path as written, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _address(url: Column) -> Column:
    """What tells two pages apart: host, path and query; null without a host."""
    path = url_path(url)
    return F.when(url_host(url) != "", F.concat(url_host(url), F.when(path == "", "/").otherwise(path), F.regexp_extract(url, _PARTS, 3)))


def _declared(html: Column, url: Column) -> Column:
    """The address that a page names as its canonical one or sends its readers to, or null."""
    tags = F.regexp_replace(html, _NO_TAGS, " ")
    named = F.regexp_extract(tags, _CANONICAL, 1)
    named = F.when(named != "", named).otherwise(F.regexp_extract(tags, _REFRESH, 1))
    link = F.replace(F.trim(F.regexp_replace(named, "^[\"']|[\"']$", "")), F.lit("&amp;"), F.lit("&"))
    site = F.concat(F.lit("http://"), url_host(url))
    whole = (F.when(link.rlike("(?i)^https?://"), link)
             .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | (link == "") | link.startswith("#"), None)
             .when(link.startswith("//"), F.concat(F.lit("http:"), link))
             .when(link.startswith("/"), F.concat(site, link))
             .when(link.startswith("?"), F.concat(site, url_path(url), link))
             .otherwise(F.concat(site, F.regexp_replace(url_path(url), "[^/]*$", ""), link)))
    return F.when(html.rlike("(?i)canonical|refresh"), _address(whole))


def match_rules(frame: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rule``, the longest rule that fits ``host`` and ``path``, and its ``decision``.

    ``rules`` has ``decision`` (``allow`` or ``block``), ``host`` and ``path``.  A
    rule fits its host and all hosts below it, where the path starts with the
    rule's.  Of rules of equal length an allowing one wins.  Rules are looked up
    once for each distinct host, so a page meets only those that fit its host.
    """
    rules = rules.dropna(subset=["decision", "host", "path"])
    levels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    labels = F.least(F.size(F.split("host", r"\.")), F.lit(levels))
    ending = F.call_function("substring_index", F.col("host"), F.lit("."), -F.col("label"))
    hosts = (frame.select("host").distinct().where(labels > 0)
             .select("host", F.explode(F.sequence(F.lit(1), labels)).alias("label")).select("host", ending.alias("ending")))
    text = F.concat("host", "path")
    fitting = hosts.join(rules.select(
        F.col("host").alias("ending"),
        F.struct(F.length(text).alias("length"), (F.col("decision") == ALLOW).alias("allowed"), text.alias("rule"), "path", "decision").alias("found")),
        "ending").groupBy("host").agg(F.collect_list("found").alias("found"))
    longest = F.array_max(F.filter("found", lambda r: F.startswith(F.col("path"), r["path"])))
    return (frame.join(fitting, "host", "left").withColumn("longest", longest)
            .select(*frame.columns, F.col("longest.rule").alias("rule"), F.col("longest.decision").alias("decision")))


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block every page.

    ``pages`` needs ``page_id, url, html``; other columns are ignored.  ``rules`` is
    described at :func:`match_rules`.  ``redirects`` may hold redirects that a crawler
    recorded, as ``source, target`` urls.  Addresses that differ only in scheme or
    fragment are the same.  Returns ``page_id, host, path, rule, verdict``, one row for
    each row of ``pages``; ``rule`` is null where only an alias, or nothing, decides.
    Without any rule the verdict is ``allow``, also for a null or broken url.
    """
    url = F.col("url")
    seen = keep(pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"),
                             _address(url).alias("address"), _declared(F.col("html"), url).alias("target")))
    links = seen.select("address", "target")
    if redirects is not None:
        links = links.unionByName(redirects.select(_address(F.col("source")).alias("address"), _address(F.col("target")).alias("target")))
    nodes = connected(links.dropna(), "address", "target")
    site = F.concat(F.lit("http://"), "node")
    ruled = match_rules(nodes.select("node", "root", url_host(site).alias("host"), url_path(site).alias("path")), rules)
    # "allow" is the smaller of the two words, so an allowing rule goes first.
    shared = ruled.groupBy("root").agg(F.min("decision").alias("shared")).dropna()
    aliases = nodes.join(shared, "root").select(F.col("node").alias("address"), "shared")
    return match_rules(seen, rules).join(aliases, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("decision", "shared", F.lit(ALLOW)).alias("verdict"))
