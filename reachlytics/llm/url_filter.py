"""Allow or block pages by URL rules, and pass decisions on to other addresses of the same page.

A page may be reachable under many addresses: some redirect, others name a canonical address.
Connected components over these links join the addresses of a page.  A page that no rule fits takes
its component's decision; there an allowed address outweighs any blocked one.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlytics.llm.components import connected_components
from reachlytics.sources.workspace import cut_lineage

_CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_REFRESH_URL = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Fits a host with all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """Lower-case host with its port; empty for null or without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty for null or without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    url = F.coalesce(url.cast("string"), F.lit(""))
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def address(url: Column) -> Column:
    """What names a page in a URL: host, path without a last slash, and query without tracking marks.

    Null for a URL without a host.
    """
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    told = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_")), "&")
    host = url_host(url)
    return F.when(host != "", F.concat_ws("?", F.concat(host, F.regexp_replace(url_path(url), "/+$", "")), F.when(told != "", told)))


#: Signs that HTML may write as entities in a link, the ampersand last as others begin with it.
_ENTITIES = (('"', "&(quot|#34|#x22);"), ("'", "&(apos|#39|#x27);"), ("/", "&(sol|#47|#x2[fF]);"), ("&", "&(amp|#38|#x26);"))


def _decoded(link: Column) -> Column:
    for sign, coded in _ENTITIES:
        link = F.regexp_replace(link, coded, sign)
    return link


def page_links(url: Column, html: Column) -> Column:
    """Full URLs that a page names as its canonical address or redirects to at once."""
    found = F.array(
        F.regexp_extract(F.regexp_extract(html, _CANONICAL, 0), _HREF, 1),
        F.regexp_extract(F.regexp_extract(html, _REFRESH, 0), _REFRESH_URL, 1),
    )
    site = F.concat(F.lit("http://"), url_host(url))
    folder = F.regexp_extract(url_path(url), r"^.*/", 0)
    return F.transform(
        F.transform(F.filter(found, lambda link: link != ""), _decoded),
        lambda link: F.when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link)),
    )


def judge_pages(
    pages: DataFrame, rules: Sequence[Rule], page_id: str = "page_id", url: str = "url", html: str = "html",
    default: str = "allow",
) -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` and ``root``.

    The longest fitting rule decides, allow before block among equals.  Without a rule the page takes
    the decision of its other addresses, or else ``default``.  ``root`` is the smallest address of the
    component; pages without a host have none and no aliases.  A null page text has no links.
    """
    address_, host, path = address(F.col(url)), url_host(F.col(url)), url_path(F.col(url))
    facts = cut_lineage(
        pages.select(
            F.col(page_id).alias("id"), host.alias("host"), path.alias("path"), address_.alias("address"),
            F.transform(page_links(F.col(url), F.col(html)), address).alias("links"),
        )
    )
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.verdict != "allow"))
    fits = [(r, r.fits(F.col("host"), F.col("path"))) for r in ranked]
    first = F.coalesce(*(F.when(fit, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r, fit in fits),
                       F.lit(None).cast("struct<rule:string,verdict:string>"))
    edges = facts.select(F.col("address").alias("a"), F.explode("links").alias("b"))
    roots = connected_components(edges).withColumnRenamed("node", "address")
    judged = facts.join(roots, "address", "left").select(
        "id", "host", "path", F.coalesce("root", "address").alias("root"), first.alias("first")
    )
    decided = judged.where("root is not null and first is not null").groupBy("root").agg(
        F.min("first.verdict").alias("passed_on")  # "allow" sorts before "block"
    )
    return judged.join(decided, "root", "left").select(
        F.col("id").alias(page_id), "host", "path", F.col("first.rule").alias("rule"),
        F.coalesce("first.verdict", "passed_on", F.lit(default)).alias("verdict"), "root",
    )
