"""The pattern join against every pattern tried on every title."""

import re

import pytest
from trendlens.operators.pattern_join import compile_pattern, required_texts
from trendlens.plans import queries


@pytest.mark.parametrize("pattern,texts", [
    ("news", ["news"]), ("vel. news", [" news"]), ("a.b", None), (r"a\.bcd", ["a.bcd"]), ("nel 1.9", ["nel 1"]),
    ("(", None), ("a|bcd", None), ("kitchen$", ["kitchen"]), (r"\d{3}", None), ("ab", None), ("", None),
    ("x" * 2 + ".yyyy", ["yyyy"]), (r"c\+\+ dev", ["c++ dev"]), ("^daily (news|mix)$", ["daily "]),
    ("(news|mixes)[0-9]*", ["mixes", "news"]), ("live [hu]d", ["live hd", "live ud"]), ("(?i)news", None),
    ("(abc)?de", None), ("(abc)+d*", ["abc"]), ("[a-z]{5}", None), ("(?!abc)x", None),
])
def test_required_texts(pattern, texts):
    assert required_texts(pattern) == texts


def test_dollar_is_the_end_of_the_text():
    assert not compile_pattern("kitchen$").search("my kitchen\n")
    assert compile_pattern("kitchen$").search("my kitchen")
    assert compile_pattern(r"[$]5\$").search("a $5$ b") and compile_pattern("[") is None
