import random
import re
from urllib.parse import urljoin

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lotlens.llm.url_filter import (
    RULE_SCHEMA,
    URL_RULES,
    address,
    filter_urls,
    apply_url_rules,
    resolved,
)
from tests.helpers import evaluate, make_df, collect_sorted_tuples
from tests.llm.corpora import sorted_tuples, with_conflicting_columns
from tests.llm.test_simhash import connected_components

BLOCKED_URL = "http://a.example.com/en/1"


def judged(spark, pages, rules=URL_RULES, redirects=None):
    pages_df = with_conflicting_columns(
        make_df(spark, pages, "page_id long, url string, html string")
    )
    redirects_df = redirects and make_df(
        spark, redirects, "url string, location string"
    )
    return apply_url_rules(pages_df, make_df(spark, rules, RULE_SCHEMA), redirects_df)


def canonical(link: str) -> str:
    return f'<html><head><link rel="canonical" href="{link}"></head></html>'


def reference_url_decision(page_id, url):
    host, path = (re.findall(r"://([^/?#]*)([^?#]*)", url or "") or [("", "")])[0]
    host = host.encode().lower().decode()
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
        None,
    )


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        *[
            "HTTP://WWW.Example.COM/en/x",
            "http://example.com/en/",
            "http://example.com/en",
            "http://example.com/EN/",
        ],
        *[
            "https://notexample.com/en/",
            "https://awww.example.com/en/",
            "https://a.b.www.example.com/en/?q#f",
        ],
        *[
            "http://x.net/es/a?b=/fr/",
            "ftp://x.net?/es/",
            "ftp://x.net#/es/",
            "ftp://x.net:80/es/",
            "ftp://net/fr/",
        ],
        *[
            "http://ÄX.com/Ä",
            "http://a.com",
            "x://y://z.com/",
            "://",
            "example.com/en/",
            "",
            None,
            None,
        ],
        "http://" + "a." * 100_000 + "net/fr/",
    ]
    pages = [(page_id or None, url, None) for page_id, url in enumerate(urls)] * 2
    assert sorted_tuples(judged(spark, pages).collect()) == sorted_tuples(
        reference_url_decision(*page[:2]) for page in pages
    )


def test_allow_wins_ties_and_invalid_rules_are_ignored(spark):
    invalid_rules = [("block", None, "/"), ("block", "", "/"), ("?", "org", "/")]
    rules = [("block", "A.org", None), ("allow", "a.org", ""), *invalid_rules]
    pages = [(1, "http://a.org", ""), (2, "http://b.org/", "")]
    actual = collect_sorted_tuples(
        judged(spark, pages, rules), "page_id", "rule", "verdict"
    )
    assert actual == [(1, "a.org", "allow"), (2, None, "allow")]


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    inherited_block = ("block", "example.com/en/")
    allowed = ("allow", None)
    cases = [
        (BLOCKED_URL, canonical("//target.org/"), ("block", None)),
        ("https://TARGET.org/#top", None, inherited_block),
        (
            "http://m.org/a/b",
            f"<META content='0; URL={BLOCKED_URL}#x' HTTP-EQUIV=Refresh>",
            inherited_block,
        ),
        (
            "http://m.org/a/c/d",
            "<p>" * 300_000 + "<link href=../b rel='alternate canonical'>",
            inherited_block,
        ),
        ("http://www.example.com/en/copy", canonical(BLOCKED_URL), allowed),
        (
            "http://m.org/comment",
            f"<!-- {canonical(BLOCKED_URL)} --><script>'{canonical(BLOCKED_URL)}'</script>",
            allowed,
        ),
        (
            "http://m.org/style",
            f'<link rel="stylesheet" data-rel="canonical" href="{BLOCKED_URL}">',
            allowed,
        ),
        ("http://m.org/one", canonical("two"), allowed),
        ("http://m.org/two", canonical("/one"), allowed),
        (
            "http://m.org/based",
            '<base href="http://a.example.com/en/">' + canonical("1"),
            inherited_block,
        ),
        (
            "http://m.org/unfetched",
            canonical("http://x.net/fr/gone"),
            ("block", "net/fr/"),
        ),
        ("http://hop.org/0", "", inherited_block),
        (None, canonical(BLOCKED_URL), allowed),
    ]
    redirect_chain = [(f"http://hop.org/{hop}", f"/{hop + 1}") for hop in range(12)]
    redirects = [
        *redirect_chain,
        ("http://hop.org/12", BLOCKED_URL),
        (None, BLOCKED_URL),
        (BLOCKED_URL, None),
    ]
    result_df = judged(
        spark,
        [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
        redirects=redirects,
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            result_df, "page_id", "verdict", "inherited_rule"
        )
    ] == [case[2] for case in cases]


def test_block_propagation_matches_connected_components_on_random_graph(spark):
    rng = random.Random(0)
    sites = ["free.org/"] * 12 + [
        "fine.com/",
        "example.com/en/",
        "x.net/es/",
        "x.net/fr/",
    ]
    urls = [f"http://{rng.choice(sites)}{i}" for i in range(600)]
    canonical_urls = {url: rng.choice(urls) for url in rng.sample(urls[:500], 150)}
    redirects = [tuple(rng.choices(urls, k=2)) for _ in range(150)]
    aliases = connected_components(urls, [*canonical_urls.items(), *redirects])

    def build_expected_row(page_id, url):
        *page_fields, rule, verdict, _ = reference_url_decision(page_id, url)
        alias_decisions = [
            reference_url_decision(page_id, alias)[3:5]
            for alias in aliases[url]
            if not rule
        ]
        inherited_rule = min(
            (
                alias_rule
                for alias_rule, alias_verdict in alias_decisions
                if alias_verdict == "block"
            ),
            default=None,
        )
        return (
            *page_fields,
            rule,
            "block" if inherited_rule else verdict,
            inherited_rule,
        )

    pages = [
        (page_id, url, canonical(canonical_urls.get(url, url)))
        for page_id, url in enumerate(urls[:500])
    ]
    actual = sorted_tuples(judged(spark, pages, redirects=redirects).collect())
    assert actual == sorted_tuples(build_expected_row(*page[:2]) for page in pages)
    assert 50 < sum(row[-1] is not None for row in actual) < 300


def test_link_resolution_matches_urljoin(spark):
    base_url = "http://a.org/b/c/d?q"
    links = "g ./g g/ /g //g/h ?y g?y/../z#s #s . .. ../g ../../../g /./g/../h x://y/".split() + [
        "a/" * 300_000
    ]
    expected = [re.sub(r"^\w+|#.*", "", urljoin(base_url, link)) for link in links]
    resolved_url = address(resolved(F.lit(base_url), F.col("value")))
    assert evaluate(spark, resolved_url, [*links, "mailto:x@a.org", None]) == [
        *expected,
        None,
        None,
    ]


def test_empty_pages_and_rules_return_no_rows(spark):
    assert judged(spark, [], []).isEmpty()


def test_job_matches_reference_decisions(spark, test_data):
    pages = pq.read_table(
        test_data / "sf0.01" / "pages.parquet", columns=["page_id", "url"]
    ).to_pylist()
    actual = filter_urls(spark, str(test_data / "sf0.01")).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        reference_url_decision(**page) for page in pages
    )
