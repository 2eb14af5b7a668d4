"""Tests for URL rule matching and block propagation through aliases. The sites are synthetic."""

from pyspark.sql import functions as F

from shelfwise.llm import queries
from shelfwise.llm.sql import URL_RULES_SQL
from shelfwise.llm.url_filter import apply_url_rules, build_rule_table
from tests.llm.corpus import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    assert_no_python_in_plan,
    table,
)
from tests.support.results import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
SPAM_URL = "http://spam.test/a?x=1&y=2"


def make_canonical_link_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.NET/en/1?q#f": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://net/?u=http://a.org/fr/": ("net", "/", "net/", "block"),
        "http://a.net#/x": ("a.net", "", None, "allow"),
        "http://a.net:8080/x": ("a.net:8080", "/x", None, "allow"),
        "http://É.org/fr/\n"
        + "a" * 100_000: ("É.org", "/fr/\n" + "a" * 100_000, "org/fr/", "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(None, url, None) for url in [*cases, "https://example.net/EN/1"]]
    rules_df = build_rule_table(
        spark, [*queries.URL_BLOCKLIST, "org/fr/"], queries.URL_ALLOWLIST
    )
    verdicts_df = apply_url_rules(table(spark, rows, PAGES_SCHEMA), rules_df)
    assert_same_rows(
        verdicts_df.select("host", "path", "rule", "verdict"),
        [cases[url] for _, url, _ in rows],
    )


def test_blocks_propagate_through_aliases_unless_explicitly_allowed(spark, settings):
    blocked = {
        "http://mirror.test/one": make_canonical_link_html(
            SPAM_URL.replace("&", "&amp;")
        ),
        "https://www.mirror.test/one/?utm_source=x#top": None,
        "http://mirror.test/dir/two": "<META content='0; URL=/one' HTTP-EQUIV=Refresh>",
        "http://mirror.test/dir/three": "x" * 300_000 + "<link href=two rel=canonical>",
        "http://other.test/": make_canonical_link_html("//mirror.test/dir/three"),
        "http://hop.test/0": "",
        "http://beyond.test/": make_canonical_link_html("http://trusted.test/page"),
    }
    allowed = {
        "http://trusted.test/page": make_canonical_link_html(SPAM_URL),
        "http://commented.test/": f"<!-- {make_canonical_link_html(SPAM_URL)} --><script>'{make_canonical_link_html(SPAM_URL)}'</script>",
        "http://linking.test/": f'<a href="{SPAM_URL}"><link rel="stylesheet" href="{SPAM_URL}">',
        "http://mirror.test/one?page=2": make_canonical_link_html("#top"),
        None: make_canonical_link_html(SPAM_URL),
    }
    hops = [(f"http://hop.test/{n}", f"http://hop.test/{n + 1}") for n in range(12)]
    redirects_df = table(
        spark,
        [*hops, (hops[-1][1], SPAM_URL), (None, SPAM_URL), (SPAM_URL, None)],
        "url string, target string",
    )
    pages_df = table(
        spark,
        [(1, url, html) for url, html in (blocked | allowed).items()],
        PAGES_SCHEMA,
    )
    with settings(NO_BROADCAST_SETTINGS):
        verdicts_df = apply_url_rules(
            pages_df,
            build_rule_table(spark, ["spam.test"], ["trusted.test/"]),
            redirects_df,
        )
        expected = [(url, "block", SPAM_URL) for url in blocked] + [
            (url, "allow", None) for url in allowed
        ]
        assert_same_rows(
            verdicts_df.select("url", "verdict", "blocked_alias"), expected
        )


def test_url_verdicts_match_sql_on_sample_data(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert_no_python_in_plan(verdicts_df)
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_matches_sql(rule_verdicts_df, URL_RULES_SQL, sample_dir)
