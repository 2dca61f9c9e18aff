"""Tests for URL filtering, using synthetic URLs and a brute-force reference implementation."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.errors import SizeLimitError
from shelfcast.llm import queries, queries_sql, url_filter
from shelfcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_trie,
    classify_urls,
    longest_match,
)
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

CASES = [
    (None, "", "", None, ALLOW),
    ("example.com/en/", "", "", None, ALLOW),
    ("https://example.com", "example.com", "", None, ALLOW),
    ("https://example.com/en", "example.com", "/en", "com/", ALLOW),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    (
        "https://a.b.EXAMPLE.com/en/x?y#z",
        "a.b.example.com",
        "/en/x",
        "example.com/en/",
        BLOCK,
    ),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://É.net/fr/a\nb", "É.net", "/fr/a\nb", "net/fr/", BLOCK),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, ALLOW),
    ("http://a.org?to=http://b.net/es/", "a.org", "", None, ALLOW),
    ("://net/es/" + "x/" * 50_000, "net", "/es/" + "x/" * 50_000, "net/es/", BLOCK),
]

HOST_STRATEGY = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATH_STRATEGY = st.just("") | st.text("/ab", max_size=4).map("/".__add__)
RULE_STRATEGY = st.builds(
    UrlRule, st.sampled_from([ALLOW, BLOCK]), HOST_STRATEGY, PATH_STRATEGY
)


def test_classifies_urls_without_shuffle(frame):
    pages_df = frame("url string, host int", [(case[0], 1) for case in CASES * 2])
    classified_df = classify_urls(pages_df, queries.URL_RULES)
    assert [tuple(row) for row in classified_df.collect()] == CASES * 2
    assert "Exchange" not in get_physical_plan(classified_df)
    assert classify_urls(pages_df.limit(0), queries.URL_RULES).collect() == []


@given(st.lists(RULE_STRATEGY, max_size=20), HOST_STRATEGY, PATH_STRATEGY)
def test_trie_lookup_matches_brute_force(rules, host, path):
    matches = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    matches.sort(key=lambda r: (len(r.host + r.path), r.verdict == BLOCK, len(r.host)))
    expected = (
        (matches[-1].host + matches[-1].path, matches[-1].verdict) if matches else None
    )
    assert longest_match(build_trie(rules), host, path) == expected


def test_uses_default_verdict_without_rules(frame):
    classified_df = classify_urls(
        frame("url string", [("http://a.org/",)]), [], default=BLOCK
    )
    assert collect_sorted_rows(classified_df.select("rule", "verdict")) == [
        (None, BLOCK)
    ]


def test_rejects_invalid_rules_and_oversized_rule_sets(monkeypatch):
    for rule in (UrlRule("maybe", "a"), UrlRule(ALLOW, ""), UrlRule(ALLOW, "a", "b")):
        with pytest.raises(ValueError):
            build_trie([rule])
    monkeypatch.setattr(url_filter, "MAX_RULE_CHARACTERS", 10)
    with pytest.raises(SizeLimitError):
        build_trie(queries.URL_RULES)


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.URL_VERDICTS_SQL, sample_dir)
    assert_same_rows(queries.url_verdicts(spark, sample_dir), expected)
