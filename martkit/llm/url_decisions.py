"""Allow and block decisions for page addresses and their aliases.

An address that fits a rule takes that rule's verdict. Pages also name other
addresses of themselves: a canonical link, or a redirect by refresh. These
links join addresses into groups of aliases, and a block reaches every alias
that has no rule of its own, unless some alias is explicitly allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.components import connected_components
from martkit.llm.text import ascii_lower, stored


def url_host(url: Column) -> Column:
    """After the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased;
    empty without `://`."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (of equals the last by name) that fits, as a struct of
    `rule` and `verdict`, or null. A rule `host/path` fits its host and all
    subdomains where the path starts with the rule's."""
    fit = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fit = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(fit)
    return fit


def _address(url: Column) -> Column:
    """What identifies an address: no scheme, no fragment; null without a host."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.concat(F.nullif(url_host(url), F.lit("")), rest)


def _resolved(target: Column, url: Column) -> Column:
    """`target` as an absolute address, seen from the page at `url`."""
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.concat(site, F.regexp_extract(url_path(url), r"(?s)^(.*)/", 1))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("/"), F.concat(site, target))
            .otherwise(F.concat(folder, F.lit("/"), target)))


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """`(a, b)`: each page's address with the one that its canonical link or
    refresh redirect names."""
    tags = F.filter(F.regexp_extract_all(html_col, F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), 0),
                    lambda tag: tag.rlike(r"(?i)\b(?:rel\s*=\s*[\"']?canonical|http-equiv\s*=\s*[\"']?refresh)\b"))
    named = pages.select(F.col(url_col).alias("_url"), F.explode(tags).alias("_tag"))
    target = F.coalesce(
        F.nullif(F.regexp_extract("_tag", r"(?i)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)", 1), F.lit("")),
        F.nullif(F.regexp_extract("_tag", r"(?i)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)", 1), F.lit("")))
    found = named.select("_url", F.replace(target, F.lit("&amp;"), F.lit("&")).alias("_target"))
    absolute = found.select("_url", _resolved(F.col("_target"), F.col("_url")).alias("_target"))
    return stored(absolute).select(_address(F.col("_url")).alias("a"), _address(F.col("_target")).alias("b")).where(
        "a is not null and b is not null and a <> b")


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """Per row of `pages`: `id_col`, `host`, `path`, `rule` and `verdict`.

    `rules` maps `host/path` to allow or block. Without a fitting rule the
    verdict comes from the aliases (allow before block), else it is allow.
    Null addresses, and those without `://`, have empty parts, no aliases and
    are allowed. Repeated rows each give a row.
    """
    url = F.col(url_col)
    links = alias_links(pages, url_col, html_col)
    groups = connected_components(links)
    parted = stored(groups.select("node", "component", F.regexp_extract("node", r"(?s)^([^/?]*)", 1).alias("host"),
                                  F.regexp_extract("node", r"(?s)^[^/?]*([^?]*)", 1).alias("path")))
    judged = parted.select("node", "component", fitting_rule(F.col("host"), F.col("path"), rules)["verdict"].alias("own"))
    by_group = stored(judged.groupBy("component").agg(F.min("own").alias("inherited")))
    aliases = stored(judged.join(by_group, "component").where("inherited is not null").select("node", "inherited"))
    parts = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"),
                         _address(url).alias("_address"))
    fit = parts.withColumn("_fit", fitting_rule(F.col("host"), F.col("path"), rules))
    return fit.join(aliases, F.col("_address") == F.col("node"), "left").select(
        id_col, "host", "path", F.col("_fit.rule").alias("rule"),
        F.coalesce("_fit.verdict", "inherited", F.lit("allow")).alias("verdict"))
