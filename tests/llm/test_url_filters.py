"""The automaton against regular expressions, and the rules by hand."""

from __future__ import annotations

import random
import re

from chargeguard.llm.url_filters import GlobAutomaton, judge_urls


def as_regex(glob: str) -> str:
    return "".join({"**": "(?s:.*)", "*": "[^/]*"}.get(p, re.escape(p)) for p in re.split(r"(\*\*|\*)", glob))


def test_globs_match_like_regular_expressions():
    random.seed(3)
    globs = ["".join(random.choices(["a", "b", "/", "*", "**", "é"], k=random.randint(0, 9))) for _ in range(60)]
    globs = [g for g in globs if "***" not in g]
    texts = ["".join(random.choices("ab/é", k=random.randint(0, 12))) for _ in range(300)] + ["", "a" * 3000]
    found = GlobAutomaton(globs).match(texts)
    assert GlobAutomaton(globs).match([]).shape == (0, len(globs))
    for row, text in zip(found, texts):
        assert row.tolist() == [bool(re.fullmatch(as_regex(g), text)) for g in globs], text


def test_rules_and_globs(spark):
    cases = [
        ("https://a.example.ORG/es/x", "a.example.org", "/es/x", "example.org/es/", "block"),
        ("https://example.org/en/12?q=/es/", "example.org", "/en/12", "example.org/en/1", "block"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://x.com/de/a#b", "x.com", "/de/a", "com/de/", "block"),
        ("http://x.com/a.org/es/", "x.com", "/a.org/es/", None, "allow"),
        ("http://m.casino-win.example.com/en/", "m.casino-win.example.com", "/en/", None, "block"),
        ("http://free.example.net/casino", "free.example.net", "/casino", None, "allow"),
        ("http://a.org", "a.org", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("ftp://h://x" + "/y" * 20_000, "h:", "//x" + "/y" * 20_000, None, "allow"),
    ]
    rows = spark.createDataFrame([(c[0], "clash") for c in cases], "url string, rule string")
    got = [tuple(r) for r in judge_urls(rows.coalesce(1)).collect()]
    assert got == cases
    assert judge_urls(rows.limit(0)).count() == 0
