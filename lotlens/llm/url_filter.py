"""URL allow/block rules that propagate blocks to a page's aliases, using only DataFrame functions.

Redirects and canonical links indicate that two normalized URLs refer to the same page. The connected
components of those links form alias groups, and blocking one URL blocks its whole component. A URL
that matches a rule directly always follows it, so an explicit allow overrides any inherited block.

The entry point is ``filter_urls``, at the end of the module.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.scale.components import connected_components
from lotlens.scale.scratch import stage
from lotlens.sources.literals import literal_table

# Default URL rules, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Comments and scripts are matched outside the capture group so that tags inside them are skipped.
_TAG_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta|base)\s[^>]*+))"
_REFRESH_TARGET_PATTERN = (
    r"""(?is)\A\s*+[\d.]++\s*+[;,]\s*+(?:url\s*+=\s*+)?+['"]?+([^'"]*+)"""
)

RULE_SCHEMA = "verdict string, host string, path string"


def host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), ASCII-lowercased; empty if absent."""
    return F.translate(_extract_url_part(url, 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def address(url: Column) -> Column:
    """Normalize a URL: keep it from ``://`` on, lowercase the host and drop the fragment; null if it has no host."""
    return F.when(
        host(url) != "",
        F.concat(F.lit("://"), host(url), path(url), _extract_url_part(url, 3)),
    )


def domain_suffixes(hostname: Column) -> Column:
    """Return the host and all its parent domains, e.g. ``c``, ``b.c`` and ``a.b.c``."""
    label_counts = F.sequence(F.lit(1), F.regexp_count(hostname, F.lit(r"\.")) + 1)
    return F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", hostname, F.lit("."), -count),
    )


def extract_head_tags(html: Column) -> Column:
    """Extract ``link``, ``meta`` and ``base`` tags from anywhere in the HTML, without their angle brackets."""
    return F.array_remove(
        F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(_TAG_PATTERN), 1), ""
    )


def extract_alias_urls(url: Column, tags: Column) -> Column:
    """Return the normalized canonical link and meta refresh targets in the output of ``extract_head_tags``."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
            "refresh"
        )
        redirect_url = F.trim(
            F.regexp_extract(
                _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
            )
        )
        return (
            F.when(is_canonical, _extract_attribute(tag, "href"))
            .when(is_refresh, redirect_url)
            .otherwise("")
        )

    base_hrefs = F.transform(
        F.filter(tags, lambda tag: tag.ilike("base%")),
        lambda tag: _extract_attribute(tag, "href"),
    )
    base_url = F.coalesce(
        F.get(F.transform(base_hrefs, lambda link: resolved(url, link)), 0), url
    )
    links = F.array_distinct(F.array_remove(F.transform(tags, extract_target), ""))
    absolute_urls = F.zip_with(F.array_repeat(base_url, F.size(links)), links, resolved)
    return F.array_distinct(F.array_compact(F.transform(absolute_urls, address)))


def resolved(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base``. The result may omit the scheme, and is null for a target with no host."""
    link_path, suffix = F.regexp_extract(link, r"\A[^?#]*+", 0), F.regexp_extract(
        link, r"(?s)[?#].*", 0
    )
    base_dir = F.coalesce(F.regexp_substr(path(base), F.lit(r"(?s)\A.*/")), F.lit("/"))
    full_path = (
        F.when(link_path == "", path(base))
        .when(link.startswith("/"), link_path)
        .otherwise(F.concat(base_dir, link_path))
    )
    query = F.when(link.rlike(r"\A(#|\z)"), _extract_url_part(base, 3)).otherwise(
        suffix
    )
    return (
        F.when(
            link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*+:"),
            F.when(link.rlike(r"\A[^:]++://"), link),
        )
        .when(link.startswith("//"), F.concat(F.lit(":"), link))
        .when(
            host(base) != "",
            F.concat(F.lit("://"), host(base), _remove_dot_segments(full_path), query),
        )
    )


def _remove_dot_segments(absolute_path: Column) -> Column:
    def append_to_parent(acc: Column, subpath: Column) -> Column:
        parent = F.left(
            acc, F.length(acc) - F.length(F.substring_index(acc, "/", -1)) - 1
        )
        return F.concat(parent, subpath)

    terminated_path = F.regexp_replace(absolute_path, r"/\.\.?\z", "$0/")
    subpaths = F.split(
        F.regexp_replace(terminated_path, r"/\.(?=/)", ""), r"/\.\.(?=/)"
    )
    return F.aggregate(subpaths, F.lit(""), append_to_parent)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def _extract_attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(
        tag, rf"""(?i)(?<=[\s"']){name}\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+)""", 1
    )
    return F.replace(F.btrim(value, F.lit("\"' \t\r\n")), F.lit("&amp;"), F.lit("&"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``inherited_rule`` for each row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``. ``rules`` follows ``RULE_SCHEMA``, with a verdict of
    ``allow`` or ``block``. A rule matches its host and all subdomains if its path is a prefix of the
    URL's. The longest match takes precedence, and ties resolve to allow. ``redirects`` optionally adds a
    crawler's ``url`` and ``location`` pairs to the links found in the pages; chains and cycles may be of
    any length and include URLs that were never fetched. Schemes and fragments are ignored when comparing
    URLs. A page with no matching rule is blocked if one of its aliases is, with the rule recorded in
    ``inherited_rule``, and is otherwise allowed.

    A null URL or one without ``://`` has an empty host and path, no aliases, and is allowed. Null or
    empty HTML has no links, and long HTML is not truncated. Rules without a host or a known verdict
    are ignored; a null rule path matches every path. Duplicate rows are preserved, IDs may be null, extra
    columns are ignored, and empty input produces empty output.
    """
    url = F.col("url")
    page_tags = pages.select(
        "page_id", "url", extract_head_tags(F.col("html")).alias("tags")
    )
    aliases = extract_alias_urls(url, F.col("tags")).alias("aliases")
    parsed = stage(
        page_tags.select("page_id", "url", address(url).alias("address"), aliases)
    )

    edges = parsed.select("address", F.explode("aliases").alias("alias"))
    if redirects is not None:
        resolved_redirects = redirects.select(
            url, resolved(url, F.col("location")).alias("location")
        )
        edges = edges.union(
            resolved_redirects.select(address(url), address(F.col("location")))
        )
    components = stage(connected_components(edges).toDF("address", "component"))

    matches = stage(
        _match_best_rules(
            parsed.select("address").union(components.select("address")), rules
        )
    )
    blocked = components.join(matches.filter(F.col("verdict") == "block"), "address")
    # Stage both tables so that Spark can split joins skewed by a large component or a frequent address.
    inherited_rules = stage(
        blocked.groupBy("component").agg(F.min("rule").alias("inherited_rule"))
    )
    decisions = stage(
        matches.join(
            components.join(inherited_rules, "component").drop("component"),
            "address",
            "full",
        )
    )

    inherited_rule = F.when(F.col("rule").isNull(), F.col("inherited_rule"))
    return parsed.join(decisions, "address", "left").select(
        "page_id",
        host(url).alias("host"),
        path(url).alias("path"),
        "rule",
        F.coalesce(
            "verdict", F.when(inherited_rule.isNull(), "allow").otherwise("block")
        ).alias("verdict"),
        inherited_rule.alias("inherited_rule"),
    )


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``verdict`` for each ``address`` that matches a rule.

    Rules are matched with an equi-join on domain suffixes, so millions of rules cost no more
    per address than a few. They are staged so that Spark can tell whether they are small enough to broadcast.
    """
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin("allow", "block")
    )
    domain = host(F.concat(F.lit("://"), "host"))
    prefix = F.coalesce("path", F.lit(""))
    staged_rules = stage(
        valid_rules.select(
            "verdict", domain.alias("domain"), prefix.alias("prefix")
        ).distinct()
    )
    (max_domain_length,) = staged_rules.agg(F.max(F.length("domain"))).first()

    # A host suffix one character longer than the longest rule domain is enough to determine all matches.
    host_suffix = F.right(host(F.col("address")), F.lit((max_domain_length or 0) + 1))
    candidates = addresses.select(
        "address", host_suffix.alias("ending"), path(F.col("address")).alias("path")
    )
    candidates = candidates.withColumn(
        "domain", F.explode(domain_suffixes(F.col("ending")))
    )
    matches = candidates.join(staged_rules, "domain").filter(
        F.col("path").startswith(F.col("prefix"))
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        (-F.length(rule)).alias("shortness"), "verdict", rule.alias("rule")
    )
    return (
        matches.groupBy("address")
        .agg(F.min(priority).alias("best"))
        .select("address", "best.rule", "best.verdict")
    )


def filter_urls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules_path: str | None = None,
    redirects_path: str | None = None,
) -> DataFrame:
    """Allow or block each page according to the URL rules, and block the aliases of blocked pages.

    ``rules_path`` points to a Parquet table that replaces ``URL_RULES``, and ``redirects_path`` to a table of
    crawler redirects. If ``out_dir`` is set, the result is written to a new ``verdicts`` subdirectory.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    rules = (
        spark.read.parquet(rules_path)
        if rules_path
        else literal_table(spark, URL_RULES, RULE_SCHEMA)
    )
    redirects = spark.read.parquet(redirects_path) if redirects_path else None
    verdicts = apply_url_rules(pages, rules, redirects)
    if out_dir:
        verdicts.write.parquet(f"{out_dir}/verdicts")
        return spark.read.parquet(f"{out_dir}/verdicts")
    return verdicts
