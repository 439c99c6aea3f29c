"""Judges URLs by allow and block rules, and their aliases by redirects and canonical links.

The longest rule that fits a URL decides.  URLs that redirect to each other, or name each other as
canonical, form groups of aliases, which are found as connected components.  A URL without a rule takes
its group's verdict: allow if a rule allows any alias, else block if a rule blocks one, else allow.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ruleweave.llm.frames import add_columns, saved, slices, without
from ruleweave.llm.simhash import smallest_reachable
from ruleweave.operators.skew import lookup_join

ALIAS_BROADCAST_ROWS = 50_000   # blocked URLs that are sent to every task at most

# Verdict and the host and path that a URL must have; subdomains and longer paths fit as well.
RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
         ("block", "net/fr/")]

ADDED = ["host", "path", "rule", "verdict"]

TAG = re.compile(r"<(?:link|meta)\b[^<>]*", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE)
REFRESH_URL = re.compile(r"""^[\s\d.]*[;,]\s*url\s*=\s*["']?([^"']+)""", re.IGNORECASE)
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def parts_of(url: str) -> tuple[str, str]:
    """Host, with A-Z lowered, and path of a URL; both are empty without ``://``."""
    _, found, rest = url.partition("://")
    if not found:
        return "", ""
    rest = re.split("[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(LOWER), slash + path


class RuleBook:
    """Finds the rule for a URL; its work depends on the URL's labels, not on the number of rules."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.paths: dict[str, dict[str, str]] = defaultdict(dict)
        for verdict, place in rules:
            host, slash, path = place.partition("/")
            if self.paths[host.translate(LOWER)].get(slash + path) != "allow":
                self.paths[host.translate(LOWER)][slash + path] = verdict
        self.lengths = {h: sorted({len(p) for p in paths}, reverse=True) for h, paths in self.paths.items()}
        self.labels = max([h.count(".") + 1 for h in self.paths], default=0)

    def rule_for(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits, of equally long ones that with the longer host, and its verdict."""
        best: tuple[int, int, str | None, str | None] = (-1, -1, None, None)
        labels = host.rsplit(".", self.labels)
        for k in range(1, min(len(labels), self.labels) + 1):
            name = ".".join(labels[-k:])
            for n in self.lengths.get(name, ()):
                verdict = self.paths[name].get(path[:n]) if n <= len(path) else None
                if verdict:
                    best = max(best, (len(name) + n, len(name), name + path[:n], verdict), key=lambda x: x[:2])
                    break
        return best[2:]


def with_rules(urls: DataFrame, rules: Iterable[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``, both null where no rule fits."""
    sent = urls.sparkSession.sparkContext.broadcast(list(rules))    # written by people, so a list is small

    def prepare():
        book = RuleBook(sent.value)

        def compute(texts: list[str]) -> list[pa.Array]:
            rows = [(*place, *book.rule_for(*place)) for place in map(parts_of, texts)]
            return [pa.array(c, pa.string()) for c in (zip(*rows) if rows else [()] * 4)]
        return compute
    return add_columns(urls, "host string, path string, rule string, verdict string", prepare, url_col)


def address(url: Column) -> Column:
    """What tells URLs apart: all but the scheme and what follows ``#``, the host in lower case."""
    rest = F.regexp_replace(url, r"^[^:/?#]*://|#(?s:.*)$", "")
    host = F.regexp_extract(rest, r"^[^/?]*", 0)
    return F.when(url.contains("://"), F.concat(F.lower(host), F.substring(rest, F.length(host) + 1, 2 ** 31 - 1)))


def targets_of(url: str, html: str) -> Iterator[str]:
    """Absolute URLs that a page names as canonical or sends its readers on to."""
    for tag in TAG.findall(html):
        found = {k.lower(): unescape(a or b or c) for k, a, b, c in ATTRIBUTE.findall(tag)}
        to = None
        if "canonical" in found.get("rel", "").lower().split():
            to = found.get("href")
        elif found.get("http-equiv", "").lower() == "refresh":
            to = m[1].strip() if (m := REFRESH_URL.match(found.get("content", ""))) else None
        if to:
            try:
                yield urljoin(url, to)
            except ValueError:      # not a URL
                pass


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``url`` and ``target`` of the canonical links and refreshing redirects in pages."""
    def read(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                links = [(u, t) for u, h in zip(*[c.to_pylist() for c in part.columns]) for t in targets_of(u, h)]
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.string()) for i in (0, 1)],
                                                 names=["url", "target"])
    html = F.col(f"`{html_col}`")
    rows = pages.select(F.col(f"`{url_col}`").alias("url"), html.alias("html"))
    return rows.where(F.col("url").isNotNull() & html.rlike("(?i)canonical|refresh")).mapInArrow(read, "url string, target string")


def blocked_aliases(links: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Addresses (``alias``) without a rule in groups that a rule blocks and none allows; ``links`` has ``url`` and ``target``."""
    edges = links.select(address(F.col("url")).alias("u"), address(F.col("target")).alias("v")).where("u <> v")
    linked = smallest_reachable(edges)
    groups = linked.union(linked.select("least", "least").distinct())
    judged = saved(with_rules(groups.withColumn("url", F.concat(F.lit("://"), "id")), rules))
    blocked = (judged.groupBy("least").agg(F.max((F.col("verdict") == "block").cast("int")).alias("block"),
                                           F.max((F.col("verdict") == "allow").cast("int")).alias("allow"))
               .where("block = 1 and allow = 0"))
    return judged.where("verdict is null").join(blocked, "least").select(F.col("id").alias("alias"))


def judge_urls(pages: DataFrame, links: DataFrame | None = None, rules: Iterable[tuple[str, str]] = RULES,
               url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    ``links`` has the ``url`` and ``target`` of redirects and canonical links: those in pages, which
    ``page_links`` finds, those that a crawler recorded, or both.  Aliases that no row holds are judged too,
    so that a page is blocked if it redirects to a blocked place outside the table.  ``rules`` are pairs of
    a verdict and a place such as ``example.com/en/``; of two rules for one place, allow wins.

    A null URL, or one without ``://``, has an empty host and path, fits no rule, has no aliases and is
    allowed.  Repeated rows stay.  Columns of the added names are replaced, all others stay.
    """
    rules = list(rules)
    rows = pages.select(F.struct(*[f"`{c}`" for c in without(pages, ADDED)]).alias("row"),
                        F.coalesce(F.col(f"`{url_col}`"), F.lit("")).alias("url"))
    rows = with_rules(rows, rules)
    if links is not None:
        aliases = saved(blocked_aliases(links, rules))
        rows = rows.withColumn("address", F.when(F.col("rule").isNull(), address(F.col("url"))))
        rows = lookup_join(rows, aliases, "address", "alias", right_rows=aliases.count(), broadcast_rows=ALIAS_BROADCAST_ROWS)
        rows = rows.withColumn("verdict", F.coalesce("verdict", F.when(F.col("alias").isNotNull(), F.lit("block"))))
    return rows.select("row.*", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Judge every page by the links in all pages and the given redirects."""
    found = judge_urls(pages.select("page_id", "url"), page_links(pages).union(redirects.select("url", "target")))
    return found.select("page_id", "host", "path", "rule", "verdict")
