"""All URLs in these tests are synthetic."""

import random

from tests.llm.support import collect_by_id, reference_components, table
from tests.support import data_dir, sorted_rows
from tickwarden.llm.queries import URL_RULES, url_verdicts
from tickwarden.llm.url_filter import (
    find_alias_groups,
    apply_url_rules,
    create_rules_df,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
BAD_SITE_RULES = [
    ("block", "bad.test/"),
    ("allow", "bad.test/help/"),
    ("block", "mixed.test/ads/"),
]


def run_url_filter(
    spark, pages: list[tuple], rules=URL_RULES, redirects=None
) -> list[dict]:
    pages_df = table(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    result = collect_by_id(
        apply_url_rules(pages_df, create_rules_df(spark, rules), redirects)
    )
    return [result[page_id] for page_id in range(len(pages))]


def make_canonical_html(href: str) -> str:
    return f'<html><head><link rel="canonical" href="{href}"></head></html>'


def test_parses_urls_and_applies_longest_matching_rule(either_spark):
    cases = {
        "https://Blog.EXAMPLE.com/en/A?x=/1#y": (
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        "http://"
        + "a." * 50_000
        + "net/es/\n": ("a." * 50_000 + "net", "/es/\n", "net/es/", "block"),
        "file:///es/": ("", "/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = run_url_filter(either_spark, [(url, None) for url in cases])
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in result
    ] == list(cases.values())


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(either_spark):
    cases = [
        (
            "http://mirror.test/1",
            make_canonical_html("https://BAD.test/1#top"),
            "block",
        ),
        (
            "http://hop.test/",
            "<META content='0; URL=//mirror.test/1' HTTP-EQUIV=Refresh>",
            "block",
        ),
        ("https://short.test/z", "", "block"),
        ("http://bad.test/help/1", make_canonical_html("/1"), "allow"),
        (
            "http://bad.test/2",
            "x" * 2_000_000 + make_canonical_html("http://front.test/?a=1&amp;b=2"),
            "block",
        ),
        ("http://front.test?a=1&b=2", None, "block"),
        ("http://front.test/?a=2", None, "allow"),
        ("http://www.front.test/index.html?a=1&utm_source=feed&b=2", None, "block"),
        ("http://m.mirror.test/1/?utm_medium=mail", None, "block"),
        ("http://m.mirror.test/1/2", None, "allow"),
        ("http://mixed.test/news/a/b", make_canonical_html("./../../ads/1"), "block"),
        ("http://mixed.test/news/c", make_canonical_html("ads/1"), "allow"),
        (
            "http://clean.test/1",
            f"<!-- {make_canonical_html('http://bad.test/1')} -->",
            "allow",
        ),
        (
            "http://clean.test/2",
            f"<script>'{make_canonical_html('http://bad.test/1')}'</script>",
            "allow",
        ),
        (
            "http://clean.test/3",
            '<link rel="stylesheet" href="http://bad.test/1">' + "<link <!--" * 50_000,
            "allow",
        ),
        (None, make_canonical_html("http://bad.test/1"), "allow"),
    ]
    hops = [
        ("http://short.test/z", "http://unseen.test/"),
        ("http://unseen.test/", "http://hop.test"),
        (None, "x://y"),
    ]
    redirects = table(either_spark, hops, "url string, target string")
    result = run_url_filter(
        either_spark, [case[:2] for case in cases], BAD_SITE_RULES, redirects
    )
    assert [row["verdict"] for row in result] == [case[2] for case in cases]
    assert [row["blocked_alias"] for row in result[:4]] == [
        "bad.test/1",
        "bad.test/1",
        "bad.test/1",
        None,
    ]


def test_handles_rule_ties_duplicate_rows_and_empty_tables(spark):
    pages = table(spark, [(1, "http://a.b.test/xy", None)] * 2, PAGES_SCHEMA)
    rules = [
        ("block", "b.test/xy"),
        ("allow", "a.b.test/"),
        ("block", "a.b.test/"),
        ("maybe", "a.b.test/xy"),
    ]
    assert (
        sorted_rows(
            apply_url_rules(pages, create_rules_df(spark, rules)), "rule", "verdict"
        )
        == [("a.b.test/", "allow")] * 2
    )
    assert (
        sorted_rows(
            apply_url_rules(pages, create_rules_df(spark, [])), "rule", "verdict"
        )
        == [(None, "allow")] * 2
    )
    assert run_url_filter(spark, []) == []


def test_groups_aliases_in_chain_cycle_and_star_graphs(spark):
    nodes = [f"site{i}" for i in random.Random(1).sample(range(300), 300)]
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *zip(nodes[100:120], [*nodes[101:120], nodes[100]]),
    ]
    edges += [(node, nodes[120]) for node in nodes[120:]]
    actual = dict(
        sorted_rows(
            find_alias_groups(
                table(spark, edges, "one string, other string").select("one", "other")
            )
        )
    )
    assert actual == {
        node: root
        for node, root in reference_components(nodes, edges).items()
        if node != root
    }


def test_sample_pages_use_longest_matching_rule(spark):
    rules = sorted(
        ((*rule.split("/", 1), rule, action) for action, rule in URL_RULES),
        key=lambda rule: -len(rule[2]),
    )
    result = sorted_rows(
        url_verdicts(spark, data_dir("sf0.01")), "host", "path", "rule", "verdict"
    )
    for host, path, *decision in result:
        matches = (
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(f"/{rule[1]}")
        )
        assert tuple(decision) == next(matches, (None, "allow"))[-2:]
    assert {row[3] for row in result} == {"allow", "block"}
