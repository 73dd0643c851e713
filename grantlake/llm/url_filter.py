"""URL filtering with decisions that follow redirects and canonical links.

A rule names a host and the start of a path and says ``allow`` or ``block``.
It fits the urls of that host and all its subdomains whose path starts with
the rule's; of several fitting rules the longest wins.  Urls that no rule
fits take the decision of their aliases: pages that redirect to one another
or share a canonical address form one connected component, and

* an explicitly allowed alias allows the component,
* else a blocked alias blocks it,
* else the page is allowed.

Links come from the pages themselves: ``<link rel="canonical">``, refresh
redirects, and the canonical spelling of each page's own url (without
protocol, ``www.``/``m.`` host prefix, fragment, index file, ``.html`` or
closing slash; the query counts).  The rules also judge link targets that are
not pages of the table.  All of it is built-in column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.llm.common import checkpointed
from grantlake.llm.components import connected_components

# (verdict, rule): host, then the start of the path.
Rule = tuple[str, str]

LINK_TAG = r"(?is)<link\b[^>]*>"
META_TAG = r"(?is)<meta\b[^>]*>"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of a url; both empty without ``://``."""
    known = F.coalesce(url.contains("://"), F.lit(False))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    ascii_lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(known, ascii_lower).otherwise(F.lit("")), F.when(known, path).otherwise(F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"/\.{1,2}$", "$0/"), "/")
    taken = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))
    ))
    return F.when(path.rlike(r"/\.{1,2}(/|$)"), F.concat(F.lit("/"), F.array_join(taken, "/"))).otherwise(path)


def canonical(url: Column) -> Column:
    """The address that a url's spellings have in common; NULL for no url."""
    host, path = url_parts(url)
    host = F.regexp_replace(host, r"^(www|m)\.(?=[^.]+\.)|:(80|443)$", "")
    path = F.regexp_replace(_without_dots(path), r"(/index)?\.html?$|/+$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]+)", 1)
    return F.when(host != "", F.concat(host, path, query))


def resolved(target: Column, url: Column) -> Column:
    """The whole url of a link as it is written on the page at ``url``."""
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    page = F.regexp_extract(url, r"(?s)^(.*?://[^?#]*)", 1)
    folder = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(/(?:[^?#]*/)?)", 1)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(page, target))
        .when(target.startswith("#") | (target == ""), url)
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    )


def _linked(html: Column, url: Column) -> Column:
    """Array of the urls that a page declares as its canonical or next one."""
    links = F.filter(F.regexp_extract_all(html, F.lit(LINK_TAG), F.lit(0)), lambda t: t.rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"))
    moves = F.filter(F.regexp_extract_all(html, F.lit(META_TAG), F.lit(0)), lambda t: t.rlike(r"(?i)\bhttp-equiv\s*=\s*[\"']?refresh\b"))
    to = F.concat(
        F.transform(links, lambda t: F.regexp_extract(t, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)),
        F.transform(moves, lambda t: F.regexp_extract(t, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)),
    )
    whole = F.transform(to, lambda t: resolved(F.replace(t, F.lit("&amp;"), F.lit("&")), url))
    return F.when(html.rlike(r"(?i)canonical|refresh"), whole)


def filter_urls(pages: DataFrame, rules: Sequence[Rule], html_col: str | None = "html") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages``.

    ``rule`` is the fitting rule or NULL; ``verdict`` is its verdict, else
    that of the page's aliases.  A missing or malformed url has an empty host
    and path, fits no rule and has only the aliases its page declares none
    of, so it is allowed.  Repeated rows stay; an empty table gives an empty
    result.  Without ``html_col`` only the urls' spellings make links.
    """
    host, path = url_parts(F.col("url"))
    html = F.col(html_col).cast("string") if html_col else F.lit(None).cast("string")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), html.alias("html"))
    judged = rows.select("page_id", host.alias("host"), path.alias("path"), canonical(F.col("url")).alias("address")).withColumn(
        "fit", fitting_rule(F.col("host"), F.col("path"), rules)
    )
    declared = checkpointed(
        rows.select(canonical(F.col("url")).alias("a"), F.explode(_linked(F.col("html"), F.col("url"))).alias("to"))
        .select("a", canonical(F.col("to")).alias("b"), fitting_rule(*url_parts(F.col("to")), rules).alias("fit"))
        .filter("a <> b")
    )
    groups = connected_components(declared)
    fits = judged.select("address", "fit").unionByName(declared.select(F.col("b").alias("address"), "fit"))
    # Per address first, then per component: a hot address is combined before it is shuffled.
    votes = fits.filter("address IS NOT NULL AND fit IS NOT NULL").groupBy("address").agg(F.min("fit.verdict").alias("vote"))
    known = votes.join(groups.withColumnRenamed("node", "address"), "address", "left")
    by_component = known.filter("component IS NOT NULL").groupBy("component").agg(F.min("vote").alias("spread"))
    spread = groups.join(by_component, "component").select(F.col("node").alias("address"), "spread")
    # 'allow' sorts before 'block', so min() gives explicit allows precedence.
    alone = known.filter("component IS NULL").select("address", F.col("vote").alias("spread"))
    undecided = judged.filter("fit IS NULL").join(spread.unionByName(alone), "address", "left")
    return judged.filter("fit IS NOT NULL").select("page_id", "host", "path", "fit.rule", "fit.verdict").unionByName(
        undecided.select(
            "page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
            F.coalesce("spread", F.lit("allow")).alias("verdict"),
        )
    )
