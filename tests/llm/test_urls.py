"""Test the URL rule trie against a linear scan of all rules. URLs are fictitious."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm.queries import URL_RULES
from tapeline.llm.urls import ALLOW, BLOCK, RuleTrie, UrlRule

HOSTS = st.text("ab.", max_size=4)
PATHS = st.just("") | st.text("ab/", max_size=4).map("/".__add__)
RULES = st.lists(
    st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS), min_size=1
)


@settings(deadline=None, max_examples=300)
@given(RULES, HOSTS, PATHS)
def test_selects_longest_match_and_prefers_block_on_ties(rules, subdomain, path_suffix):
    host = subdomain + rules[0].host
    path = rules[-1].path + path_suffix
    matches = [
        (
            len(rule.host + rule.path),
            rule.verdict == BLOCK,
            rule.host + rule.path,
            rule.verdict,
        )
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    assert RuleTrie(rules).longest_match(host, path) == (
        max(matches)[2:] if matches else None
    )


@pytest.mark.parametrize(
    ("url", "rule", "verdict"),
    [
        ("https://m.example.com/en/1?x#y", "example.com/en/", BLOCK),
        ("https://a.WWW.example.com/en/", "www.example.com/en/", ALLOW),
        ("https://myexample.com/en/", "com/", ALLOW),
        ("https://example.com/english", "com/", ALLOW),
        ("https://example.com?next=/en/", None, "default"),
        ("https://example.net/ES/", None, "default"),
        (None, None, "default"),
    ],
)
def test_rules_match_whole_host_labels_and_path_prefix(url, rule, verdict):
    assert RuleTrie(URL_RULES).judge(url, "default")[2:] == (rule, verdict)


def test_rejects_rules_too_large_to_broadcast():
    with pytest.raises(ValueError, match="more than 20 bytes"):
        RuleTrie(URL_RULES, max_bytes=20)
