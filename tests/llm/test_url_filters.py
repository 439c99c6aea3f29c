"""URL verdicts against a plain search over aliases, with odd rows."""

import re
from collections import Counter

import pytest

from ruleweave.llm import url_filters

RULES = [("allow", "com/"), ("block", "bad.com/"), ("allow", "ok.bad.com/x"), ("block", "net/es/"), ("allow", "net/es/"), ("block", "org")]

# Made up for the test.
PAGES = [
    (1, "http://a.com/1", ""), (2, "https://BAD.com/2?q#f", ""), (3, "http://m.ok.bad.com/xyz", ""), (4, "http://xbad.com/", ""),
    (5, "http://n.net/1", '<LINK href="https://w.net/home" REL=canonical>'),
    (6, "http://w.net/home#top", "<meta content='0; URL=http://bad.com/gone' http-equiv='Refresh'>"),
    (7, "http://c.net/1", "<link rel='canonical' href='/2'>"), (8, "http://c.net/2", '<link rel="canonical" href="http://bad.com/3"><link rel="canonical" href="http://a.com/9">'),
    (9, "http://c.net", '<link rel="stylesheet" href="http://bad.com/3">'), (10, None, '<link rel=canonical href="http://bad.com/">'),
    (11, "", None), (12, "bad.com/1", ""), (13, "http://x.net/es/1", '<link rel=canonical href="http://bad.com/">'),
    (5, "http://n.net/1", None), (None, "http://n.net/1", None), (14, "http://e.info/1", '<link rel=canonical href="http://[bad">'),
    (15, "http://r.info/1", ""), (16, "http://shop.org", ""),
]
REDIRECTS = [("http://r.info/1", "http://r.info/2"), ("http://r.info/2", "http://n.net/1"), (None, "http://n.net/1"), ("x", "y")]


def longest_rule(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = [(len(place), verdict == "allow", place, verdict) for verdict, place in RULES
            for h, p in [re.match("([^/]*)(.*)", place).groups()]
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, None))


def plain_verdicts(links):
    key = lambda u: re.sub("#.*", "", u.split("://", 1)[1]).lower() if u and "://" in u else None
    groups = []
    for a, b in [(key(a), key(b)) for a, b in links]:
        if a and b:
            near = [g for g in groups if g & {a, b}]
            groups = [g for g in groups if g not in near] + [set().union({a, b}, *near)]
    out = []
    for i, url, _ in PAGES:
        host, path, rule, verdict = longest_rule(url)
        if not rule:
            seen = {longest_rule("://" + u)[3] for g in groups if key(url) in g for u in g}
            verdict = "block" if "block" in seen and "allow" not in seen else "allow"
        out.append((i, host, path, rule, verdict))
    return Counter(out)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(*p, "old", 3) for p in PAGES]
    return spark.createDataFrame(rows, "page_id long, url string, html string, verdict string, least int").repartition(3)


def test_links_are_read_from_pages(pages):
    found = sorted(map(tuple, url_filters.page_links(pages).collect()))
    assert found == sorted([
        ("http://n.net/1", "https://w.net/home"), ("http://w.net/home#top", "http://bad.com/gone"), ("http://c.net/1", "http://c.net/2"),
        ("http://c.net/2", "http://bad.com/3"), ("http://c.net/2", "http://a.com/9"), ("http://x.net/es/1", "http://bad.com/")])


@pytest.mark.parametrize("broadcast_rows", [url_filters.ALIAS_BROADCAST_ROWS, 0])
def test_verdicts_equal_plain_search(spark, pages, monkeypatch, broadcast_rows):
    monkeypatch.setattr(url_filters, "ALIAS_BROADCAST_ROWS", broadcast_rows)
    links = url_filters.page_links(pages)
    both = links.union(spark.createDataFrame(REDIRECTS, links.schema))
    found = url_filters.judge_urls(pages, both, RULES)
    assert found.columns == ["page_id", "url", "html", "least", "host", "path", "rule", "verdict"]
    expected = plain_verdicts([tuple(r) for r in both.collect()])
    assert Counter((r.page_id, r.host, r.path, r.rule, r.verdict) for r in found.collect()) == expected
    assert {i for (i, *_, v) in expected if v == "block"} == {2, 5, 6, None, 15, 16}


def test_empty_tables(pages):
    links = url_filters.page_links(pages.limit(0))
    assert url_filters.judge_urls(pages, links, RULES).count() == len(PAGES)
    assert url_filters.judge_urls(pages.limit(0), links, []).count() == 0
    assert {r.verdict for r in url_filters.judge_urls(pages, rules=[]).collect()} == {"allow"}
