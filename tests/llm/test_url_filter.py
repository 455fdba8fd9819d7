"""Test URL filtering by site rules and blocklisted terms. All URLs are synthetic."""

import random
import re

from tests.llm.made_up import PAGE_SCHEMA, table, with_conflicting_columns
from theragraph.llm.queries import SITE_RULES, url_verdicts
from theragraph.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    TermBlocklist,
    classify_urls,
)


def collect_url_verdicts(spark, urls, columns, *args) -> list[tuple]:
    pages = with_conflicting_columns(table(spark, list(enumerate(urls)), PAGE_SCHEMA))
    return [
        tuple(row)
        for row in classify_urls(pages, *args)
        .orderBy("page_id")
        .select(*columns)
        .collect()
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://M.Example.ORG/es/1?q=/x#y": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "https://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/EN/12/porn": ("example.org", "/EN/12/porn", "org/", ALLOW),
        "https://anexample.org/es/": ("anexample.org", "/es/", "org/", ALLOW),
        "https://example.org?to=http://a.com/de/": ("example.org", "", None, ALLOW),
        "x://com/de/\nÄ": ("com", "/de/\nÄ", "com/de/", BLOCK),
        "http://Ä.example.com:80/de/": ("Ä.example.com:80", "/de/", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert collect_url_verdicts(
        spark, expected, ("host", "path", "rule", "verdict"), SITE_RULES
    ) == list(expected.values())


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/ab")]
    assert (
        collect_url_verdicts(spark, ["http://a.test/ab"] * 2, ["verdict"], rules)
        == [(BLOCK,)] * 2
    )


def test_blocks_on_one_strict_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://example.net/WAREZ": (1, 0, BLOCK),
        "http://example.net/%77arez": (1, 0, BLOCK),
        "http://casino777.example.net/bonus": (0, 2, BLOCK),
        "http://casino.example.net/casino/casino": (0, 1, ALLOW),
        "http://example.net/free-download": (0, 2, ALLOW),
        "http://essex.example.net/alphabet/adulthood/sexé": (0, 0, ALLOW),
        "http://example.net/" + "a/" * 500_000 + "keygen": (1, 0, BLOCK),
    }
    assert collect_url_verdicts(
        spark, expected, ("strict_hits", "soft_hits", "verdict")
    ) == list(expected.values())


def test_overlapping_terms_match_per_term_regex_search(spark):
    rng = random.Random(1)
    blocklist = TermBlocklist(["bab"], {"a": 1.0, "ab": 2.0, "a-b": 4.0, "b-a-b": 8.0})
    urls = ["".join(rng.choices("ab-1", k=rng.randrange(12))) for _ in range(500)]

    def has_term(url: str, term: str) -> bool:
        return bool(re.search(f"(?<![ab]){term}(?![ab])", url))

    expected = [
        (
            has_term(url, "bab"),
            sum(w for term, w in blocklist.soft.items() if has_term(url, term)),
        )
        for url in urls
    ]
    assert (
        collect_url_verdicts(spark, urls, ("strict_hits", "soft_weight"), (), blocklist)
        == expected
    )


def test_empty_input_and_empty_blocklist(spark):
    assert collect_url_verdicts(spark, [], ["verdict"]) == []
    assert collect_url_verdicts(
        spark, ["http://example.net/warez"], ["verdict"], (), TermBlocklist((), {})
    ) == [(ALLOW,)]


def test_query_prunes_html_avoids_shuffle_and_evaluates_udf_once(spark, medium_dir):
    verdicts = url_verdicts(spark, medium_dir)
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert (
        "html" not in plan and "Exchange" not in plan and plan.count("evaluate(") == 1
    )
    assert {row.verdict for row in verdicts.collect()} == {ALLOW, BLOCK}
