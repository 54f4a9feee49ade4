"""URL block and allow rules, carried over to pages that redirects and canonical links make equal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import checkpoint_root
from .text import lower_ascii

#: Targets in a page's HTML that name the same page: canonical links and refresh redirects.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """Lower-case host of a URL; empty for null and where there is no ``://``."""
    return lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty for null and where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_key(url: Column) -> Column:
    """Name shared by the usual redirects of one page: any scheme, with or without ``www``, closing slash, fragment or campaign tags."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), r"(^|&)(utm_[^&=]*|gclid|fbclid)=[^&]*", "")
    return F.concat(F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", ""), F.regexp_replace(url_path(url), r"/+$", ""),
                    F.when(query != "", F.concat(F.lit("?"), F.regexp_replace(query, "^&", ""))).otherwise(""))


def _without_dots(path: Column) -> Column:
    """Path with its ``.`` and ``..`` segments applied; none leads above the root."""
    def step(done: Column, name: Column) -> Column:
        return (F.when(name == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
                .when(name == ".", done).otherwise(F.concat(done, F.array(name))))

    names = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(F.aggregate(names, F.array().cast("array<string>"), step), "/")).otherwise(path)


def resolve_url(target: Column, page: Column) -> Column:
    """Full URL of a link's target on a page, whose own URL holds ``://``."""
    site, path = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0), url_path(page)
    folder = F.when(path == "", "/").otherwise(F.regexp_replace(path, r"[^/]*$", ""))
    whole = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), target)
             .when(target.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^.*?:(?=//)", 0), target))
             .when(target.startswith("/"), F.concat(site, target))
             .when(target.startswith("?"), F.concat(site, path, target))
             .when(target.startswith("#"), F.concat(F.regexp_extract(page, r"^[^#]*", 0), target))
             .otherwise(F.concat(site, folder, target)))
    part = lambda i: F.regexp_extract(whole, r"(?s)^(.*?://[^/?#]*)([^?#]*)(.*)$", i)
    return F.concat(part(1), _without_dots(part(2)), part(3))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Redirect and canonical links ``src, dst`` found in the pages' HTML, as full URLs; targets such as ``mailto:`` are no pages."""
    found = pages.select(F.col(url_col).alias("src"), F.explode(F.array(
        F.regexp_extract(html_col, CANONICAL, 1), F.regexp_extract(html_col, REFRESH, 1))).alias("dst"))
    target = F.regexp_replace("dst", r"(?i)&(amp|#0*38|#x0*26);", "&")
    return (found.where("dst <> '' and instr(src, '://') > 0").where(~F.col("dst").rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:(?!//)"))
            .select("src", resolve_url(target, F.col("src")).alias("dst")))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct ``url``, an allow rule before a block rule of equal length.

    A rule fits its host and all subdomains where the path starts with its own. Each URL
    looks its hosts and path starts up by equality, so the list may be long.
    """
    lengths = [row["n"] for row in rules.select(F.length("path").alias("n")).distinct().collect()]
    parts = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    starts = F.array_distinct(F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]),
                                       lambda p: p.isNotNull()))
    tries = (urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).where("host <> ''")
             .select("url", F.explode(hosts).alias("host"), starts.alias("starts"))
             .select("url", "host", F.explode("starts").alias("path")))
    rank = F.struct((F.length("host") + F.length("path")).alias("n"), (F.col("action") == "allow").alias("allow"), F.concat("host", "path").alias("rule"))
    return (tries.join(rules.select("host", "path", "action"), ["host", "path"])
            .groupBy("url").agg(F.max(rank).alias("best"))
            .select("url", F.col("best.rule").alias("rule"), F.when(F.col("best.allow"), "allow").otherwise("block").alias("action")))


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every page.

    ``rules(host, path, action)`` decide where one fits. Any other page follows the pages
    that redirects and canonical ``links(src, dst)`` make equal to it, directly or in steps:
    allow if a rule allows one of them, else block if a rule blocks one, else allow. Null
    and malformed URLs match nothing and are allowed; repeated rows are judged alike; an
    empty table gives an empty result. Returns ``page_id, host, path, rule, verdict``.
    """
    checkpoint_root(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    urls = rows.where("url is not null").select("url").distinct()
    if links is not None:
        urls = urls.union(links.select("src")).union(links.select("dst")).distinct()
    judged = (urls.join(match_rules(urls, rules), "url", "left")
              .withColumn("site", F.when(url_host(F.col("url")) != "", site_key(F.col("url")))).checkpoint())
    # Pages under one site key are equal at once; only links between sites need the graph.
    sites = judged.where("site is not null").groupBy("site").agg(
        F.max(F.col("action") == "allow").alias("allow"), F.max(F.col("action") == "block").alias("block"))
    if links is not None:
        edges = links.select(site_key(F.col("src")).alias("src"), site_key(F.col("dst")).alias("dst"))
        groups = connected_components(sites.select(F.col("site").alias("node")), edges).toDF("site", "component")
        named = sites.join(groups, "site").checkpoint()
        whole = named.groupBy("component").agg(F.max("allow").alias("allow"), F.max("block").alias("block"))
        sites = named.select("site", "component").join(whole, "component")
    inherited = F.when(F.coalesce("allow", F.lit(False)) | ~F.coalesce("block", F.lit(False)), "allow").otherwise("block")
    verdicts = judged.join(sites, "site", "left").select("url", "rule", F.coalesce("action", inherited).alias("verdict"))
    return rows.join(verdicts, "url", "left").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))
