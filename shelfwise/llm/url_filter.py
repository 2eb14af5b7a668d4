"""Block pages by URL rules and propagate each block to the page's aliases.

URLs connected by redirects or canonical links are treated as one resource. Connected components
over these edges find every alias of a blocked URL, regardless of chain length. Only built-in
Spark functions are used.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.components import connected_components
from shelfwise.plans.scratch import stage_lookup_table, stage

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Query parameters used only for tracking, and host prefixes that only select a site layout.
_TRACKING_PARAMETER_PATTERN = r"(?<=[?&])(?:utm_\w*+|gclid|fbclid)=[^&]*+&?"
_HOST_PREFIX_PATTERN = r"^(?:www|m)\.(?=[^.]*+\.)"

_ATTRIBUTE_ASSIGNMENT_PATTERN = r"""\s*+=\s*+["']?\s*+"""
_CANONICAL_LINK_PATTERN = rf"""(?i)<link(?=[^<>]*?\srel{_ATTRIBUTE_ASSIGNMENT_PATTERN}canonical\b)[^<>]*?\shref{_ATTRIBUTE_ASSIGNMENT_PATTERN}([^"'\s<>]++)"""
_META_REFRESH_PATTERN = (
    rf"""(?i)<meta(?=[^<>]*?\shttp-equiv{_ATTRIBUTE_ASSIGNMENT_PATTERN}refresh\b)[^<>]*?"""
    rf"""\scontent{_ATTRIBUTE_ASSIGNMENT_PATTERN}[\d.]*+\s*+[;,]\s*+url{_ATTRIBUTE_ASSIGNMENT_PATTERN}([^"'\s<>]++)"""
)
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"


def build_rule_table(
    spark: SparkSession, block: Iterable[str] = (), allow: Iterable[str] = ()
) -> DataFrame:
    """A few rules written like ``example.net/en/``, as a table for ``judge_urls``."""
    raw_rules = [
        *[(BLOCK, pattern) for pattern in block],
        *[(ALLOW, pattern) for pattern in allow],
    ]
    parsed_rules = [(action, *pattern.partition("/")) for action, pattern in raw_rules]
    rules = [
        F.struct(F.lit(host), F.lit(slash + path), F.lit(action))
        for action, host, slash, path in parsed_rules
    ]
    rule_array = F.array(*rules).cast(
        "array<struct<host string, path string, action string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rule_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, blocked_alias, url)`` for each ``(page_id, url, html)`` row.

    A ``(host, path, action)`` rule matches URLs on its host or any subdomain whose path starts with the
    rule's path. The longest matching rule determines the verdict, and ``allow`` wins ties. A page with no
    matching rule is blocked if a rule blocks any of its aliases; ``blocked_alias`` is the first such alias
    in sort order. An explicit allow overrides a propagated block but does not propagate itself: linking
    to an allowed page does not unblock an alias of a blocked one.

    Aliases come from canonical links and meta refresh tags in the HTML, from the crawler's ``(url, target)``
    pairs in ``redirects``, and from URLs with the same canonical form (see ``canonicalize_url``). They need
    not appear in ``pages``.

    A null URL, or one without ``://``, has an empty host and path and no aliases, and is allowed. Null
    HTML contributes no aliases. Duplicate rows are preserved, and other columns are ignored. A rule
    with a null path matches every path; rules with a null host or an unknown action are ignored.
    """
    cleaned_pages = pages.select(
        "page_id",
        "url",
        F.regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, "").alias("markup"),
    )
    targets = F.array(
        F.regexp_extract("markup", _CANONICAL_LINK_PATTERN, 1),
        F.regexp_extract("markup", _META_REFRESH_PATTERN, 1),
    )
    parsed_pages = stage(
        cleaned_pages.select("page_id", "url", targets.alias("targets"))
    ).rows
    links = parsed_pages.select("url", F.explode("targets").alias("target"))
    links = links.withColumn("target", F.replace("target", F.lit("&amp;"), F.lit("&")))
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    url, target = F.col("url"), F.col("target")
    resolved_links = links.filter(
        (target != "") & (extract_host(url) != "")
    ).withColumn("target", _resolve_url(url, target))
    edges = stage(resolved_links.filter(extract_host(target) != "")).rows

    # Canonicalize both endpoints so that variants of the same URL map to a single node.
    canonical_edges = edges.select(
        canonicalize_url(url).alias("a"), canonicalize_url(target).alias("b")
    )
    components = stage_lookup_table(connected_components(canonical_edges))
    all_urls = (
        parsed_pages.select("url")
        .union(edges.select(F.explode(F.array(url, target))))
        .filter(extract_host(url) != "")
    )
    rule_matches = (
        _match_rules(all_urls, rules)
        .withColumn("node", canonicalize_url(url))
        .join(components, "node", "left")
    )
    url_resources = stage(
        rule_matches.select(
            "url", "rule", "action", F.coalesce("component", "node").alias("resource")
        )
    ).rows
    blocked_resources = (
        url_resources.filter(F.col("action") == BLOCK)
        .groupBy("resource")
        .agg(F.min("url").alias("first_blocked"))
    )
    decisions = url_resources.join(
        stage_lookup_table(blocked_resources), "resource", "left"
    ).dropna("all", subset=["rule", "first_blocked"])

    blocked_alias = F.when(F.isnull("rule"), F.col("first_blocked"))
    return parsed_pages.join(
        stage_lookup_table(decisions.drop("resource")), "url", "left"
    ).select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        F.coalesce(
            "action", F.when(blocked_alias.isNotNull(), BLOCK), F.lit(ALLOW)
        ).alias("verdict"),
        blocked_alias.alias("blocked_alias"),
        "url",
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, after the first ``://`` and up to ``/``, ``?`` or ``#``. Empty if absent."""
    return _lowercase_ascii(_extract_url_part(url, "://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Extract the path, after the host and up to ``?`` or ``#``. Empty if absent."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def canonicalize_url(url: Column) -> Column:
    """Normalise a URL so that equivalent variants compare equal.

    Strips the scheme, default port, ``www.`` or ``m.``, index page, trailing slash, tracking parameters and fragment.
    """
    host = F.regexp_replace(
        extract_host(url), rf"{_HOST_PREFIX_PATTERN}|:(?:80|443)\z", ""
    )
    path = F.regexp_replace(extract_path(url), r"/(?:index\.html?)?\z", "")
    query = F.regexp_replace(
        _extract_url_part(url, r"://[^?#]*(\?[^#]*)?"), _TRACKING_PARAMETER_PATTERN, ""
    )
    return F.concat(host, path, F.regexp_replace(query, r"[?&]\z", ""))


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def _lowercase_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _resolve_url(base: Column, target: Column) -> Column:
    """Resolve ``target`` against ``base`` to an absolute URL. Parent segments (``..``) are not collapsed."""
    origin = _extract_url_part(base, "(?s)^(.*?://[^/?#]*)")
    base_dir = F.regexp_replace(extract_path(base), r"/[^/]*+\z", "")
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(
            target.startswith("//"), F.concat(F.substring_index(base, "//", 1), target)
        )
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.startswith("?"), F.concat(origin, extract_path(base), target))
        .when(target.startswith("#"), base)
        .otherwise(
            F.concat(
                origin, base_dir, F.lit("/"), F.regexp_replace(target, r"^\./", "")
            )
        )
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with its best matching ``rule`` and ``action``, using host suffixes as join keys."""
    valid_rules = rules.filter(F.col("action").isin(ALLOW, BLOCK)).select(
        _lowercase_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "action",
    )
    staged_rules = stage(
        valid_rules.distinct(), depth=F.max(F.array_size(F.split("domain", r"\.")))
    )
    parsed_urls = urls.select(
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    suffixes = [
        F.substring_index("host", ".", -n_labels)
        for n_labels in range(1, (staged_rules.figures["depth"] or 1) + 1)
    ]
    url_suffixes = parsed_urls.withColumn(
        "suffix", F.explode(F.array_distinct(F.array(*suffixes)))
    )
    matches = url_suffixes.join(
        staged_rules.for_join(),
        F.expr("suffix = domain AND startswith(path, prefix)"),
        "left",
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.col("action") == ALLOW, rule.alias("rule"), "action"
    )
    return (
        matches.groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.action")
    )
