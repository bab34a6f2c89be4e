"""Rules on addresses and their aliases, on made-up pages."""

from __future__ import annotations

import random
import re

import pytest

from paddock.llm.url_filter import judge_pages, match_rules

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
PAGES = "page_id long, url string, html string, host string, rule string"


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame(RULES, "decision string, host string, path string")


def judged(spark, rules, pages, redirects=None):
    rows = [(i, u, h, "x", "y") for i, (u, h) in enumerate(pages)]
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(spark.createDataFrame(rows, PAGES), rules, redirects).collect()}


def test_rules_equal_a_plain_loop(spark, rules):
    draw = random.Random(8)
    urls = [None, "", "no scheme.net/", "http://", "http://net", "http://net/", "HTTP://A.Example.NET/en/x?q=http://b.com/", "x://badexample.net/en/",
            "http://example.com\n/de/", "http://ÉXAMPLE.ORG/fr/", "http://" + "a." * 20000 + "net/x", "http://example.com/de/" + "z" * 50000]
    parts = (["http://", "https://", "ftp://"], ["", "a.", "www.a."], ["example.", "xexample.", ""], ["net", "com", "org", "NET"],
             ["", "/", "/en/", "/en", "/de/1", "/fr/x", "?a/en/", "#/fr/"])
    urls += ["".join(draw.choice(p) for p in parts) for _ in range(300)]
    got = judged(spark, rules, [(u, None) for u in urls])
    for i, url in enumerate(urls):
        found = re.search("://([^/?#]*)([^?#]*)", url or "")
        host, path = found.groups() if found else ("", "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fit = [(len(h + p), h + p, d) for d, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fit, default=(0, None, "allow"))
        assert got[i] == (host, path, rule, verdict), url


def test_equal_length_lets_the_allowing_rule_win(spark):
    rules = spark.createDataFrame([("block", "b.com", "/a"), ("allow", "a.b.com", ""), ("block", "com", None)], "decision string, host string, path string")
    page = spark.createDataFrame([("a.b.com", "/ab")], "host string, path string")
    rules = rules.unionByName(spark.createDataFrame([("allow", "com", "/ab.")], rules.schema))
    assert match_rules(page, rules).collect()[0].decision == "allow"


CANONICAL = [
    '<link rel="canonical" href="http://bad.net/x">', "<LINK href='//bad.net/x' data-href='http://fine.com/' REL=canonical>",
    '<link rel=canonical href=http://bad.net/x#top>', '<meta http-equiv="refresh" content="0; url=https://bad.net/x">',
    "<meta content='5;URL=http://bad.net/x' http-equiv=Refresh>"]
NOT_LINKS = [
    '<!-- <link rel="canonical" href="http://bad.net/x"> -->', '<script>"<link rel=canonical href=http://bad.net/x>"</script>',
    '<link rel="alternate" href="http://bad.net/x"><a>canonical</a>', '<link rel=canonical href="mailto:x@bad.net">',
    '<link rel=canonical href="">', '<meta http-equiv=refresh content=30>', "<link " * 40000 + "canonical", "<!--" * 40000 + "canonical", None]


def test_aliases_share_a_block(spark, rules):
    pages = [(f"http://site{i}.com/", html) for i, html in enumerate(CANONICAL + NOT_LINKS)]
    got = judged(spark, rules, pages)
    assert [got[i][2:] for i in range(len(pages))] == [(None, "block")] * len(CANONICAL) + [(None, "allow")] * len(NOT_LINKS)


def test_links_chain_and_an_allow_goes_first(spark, rules):
    link = '<link rel="canonical" href="{}">'.format
    pages = [("http://a.com/1/x?p=1", link("/2")), ("https://a.com/2#top", link("3?a=1&amp;b=2")), ("http://a.com/3?a=1&b=2", link("http://x.net/")),
             ("http://b.com/1", link("http://x.org/fr/")), ("http://b.com/1", None), ("http://y.net/", link("http://b.com/1")), ("http://b.com/2", None)]
    redirects = spark.createDataFrame([("http://c.com/", "http://y.net/"), ("http://c.com/old", None), ("http://b.com/2", "http://bad.net/z")],
                                      "source string, target string")
    got = judged(spark, rules, [*pages, ("http://c.com", None)], redirects)
    assert [got[i][2:] for i in range(8)] == [
        (None, "block"), (None, "block"), (None, "block"), (None, "allow"), (None, "allow"), ("net/", "block"), (None, "block"), (None, "allow")]


def test_no_pages_and_no_rules(spark, rules):
    assert judged(spark, rules, []) == {}
    assert judged(spark, rules.where("host = ''"), [("http://x.net/", None)]) == {0: ("x.net", "/", None, "allow")}
