"""Allow and block rules for urls, carried over to a page's other addresses.

A blocked page often has more than one address: urls that redirect to it, or
that name it as their canonical address. Those links join urls into components,
and a block of one url holds for its whole component. A rule that allows a url
itself goes before a block that it would inherit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from errorscope.llm.common import look_up, lower_ascii
from errorscope.llm.components import connected_components

RULE_TYPE = "verdict string, host string, path string"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; empty if there is none."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to a ? or #; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """The url that a server sees: without its fragment."""
    return F.substring_index(url, "#", 1)


def canonical_links(pages: DataFrame) -> DataFrame:
    """(a, b): the address of a page and the one that its html names as canonical or refreshes to.

    Addresses without a host are completed from the page's own.
    """
    found = pages.where("url IS NOT NULL AND html IS NOT NULL").select("url", F.explode(F.expr(
        r"""regexp_extract_all(html, r'(?i)(<(?:link|meta)\b[^>]*\b(?:canonical|refresh)\b[^>]*>)')""")).alias("tag"))
    named = found.select("url", F.regexp_replace(F.coalesce(
        *[F.nullif(F.regexp_extract("tag", pattern, 1), F.lit("")) for pattern in
          (r"""(?i)\b(?:href|url)\s*=\s*["']([^"']+)""", r"""(?i)\b(?:href|url)\s*=\s*([^"'\s>]+)""")]), "&amp;", "&").alias("to"))
    scheme = F.substring_index("url", "://", 1)
    site = F.concat(scheme, F.lit("://"), F.regexp_extract("url", "://([^/?#]*)", 1))
    whole = (F.when(F.col("to").contains("://"), F.col("to"))
             .when(F.col("to").startswith("//"), F.concat(scheme, F.lit(":"), "to"))
             .when(F.col("to").startswith("/"), F.concat(site, "to"))
             .otherwise(F.concat(site, F.regexp_extract(F.concat(path_of(F.col("url")), F.lit("/")), "^(/(?:.*/(?=[^/]*/$))?)", 1), "to")))
    return named.where("to IS NOT NULL").select(address(F.col("url")).alias("a"), address(whole).alias("b"))


def with_rules(urls: DataFrame, rules: DataFrame, spread_by: str) -> DataFrame:
    """Adds `host`, `path`, `rule` and `ruled` (the rule's verdict) to rows with a column `url`.

    A rule fits its host and all subdomains, if the url's path starts with the
    rule's. The longest rule wins, and of equally long ones one that allows.
    Rules are matched with the distinct hosts first, so that a row only meets
    those of its own host.
    """
    rows = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = rows.select("host").distinct().select("host", F.explode(domains).alias("domain"))
    rule = F.concat(rules["host"], rules["path"])
    fitting = (hosts.join(rules, hosts["domain"] == rules["host"])
               .groupBy(hosts["host"].alias("of_host"))
               .agg(F.collect_set(F.struct(F.char_length(rule).alias("length"), (rules["verdict"] == "allow").alias("allows"),
                                           rule.alias("rule"), rules["path"].alias("start"), rules["verdict"].alias("verdict"))).alias("rules")))
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])))
    return (look_up(rows, "host", fitting, "of_host", spread_by).withColumn("best", best)
            .select(*rows.columns, F.col("best.rule").alias("rule"), F.col("best.verdict").alias("ruled")))


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of `pages` (page_id, url, html).

    `rules` has the columns of `RULE_TYPE`, verdicts being allow and block.
    `redirects` (a, b) holds urls with the urls that they redirect to; links that
    the pages' html names are added. Without a rule of its own, a page is blocked
    if any url of its component is blocked by a rule, and allowed otherwise. Null
    urls and those without :// have no host, path or rule, and are allowed unless
    a link joins them to a blocked url. Repeated rows are each judged.
    """
    links = canonical_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(address(F.col("a")), address(F.col("b"))))
    members = connected_components(links.where("a <> b"))
    judged = with_rules(members.withColumnRenamed("id", "url"), rules, "url")
    blocked = judged.where("ruled = 'block'").select(F.col("component").alias("blocked"), F.lit("block").alias("inherits")).distinct()
    aliases = look_up(members, "component", blocked, "blocked", "id").where("inherits IS NOT NULL")
    rows = with_rules(pages.select("page_id", "url"), rules, "page_id").withColumn("address", address(F.col("url")))
    return look_up(rows, "address", aliases.select("id", "inherits"), "id", "page_id").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "inherits", F.lit("allow")).alias("verdict"))
