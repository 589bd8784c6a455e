"""Tests for URL parsing, allow/block rules and the n-gram classifier. All URLs are synthetic."""

import re

import numpy as np
import pytest

from playstrata.llm.urls import ALLOW, BLOCK, Rule, fit_url_classifier, classify_urls
from playstrata.sources.workspace import small_table, stage
from tests.helpers import physical_plan
from tests.llm.corpora import make_text, with_clashing_columns

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule(BLOCK, "test", "/"),
    Rule(ALLOW, "shop.test", "/en/"),
    Rule(ALLOW, "a.invalid", "/"),
    Rule(BLOCK, "invalid", "/x/"),
]
LONG_PATH = "/" + "é/" * 30_000

# Each case is a URL followed by its expected host, path, matching rule and verdict.
CASES = [
    (None, "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    ("shop.test/en/", "", "", None, ALLOW),
    ("http://shop.test", "shop.test", "", None, ALLOW),
    ("http://shop.test?to=/en/", "shop.test", "", None, ALLOW),
    ("HTTP://WWW.Shop.TEST/en/A#b/c", "www.shop.test", "/en/A", "shop.test/en/", ALLOW),
    ("http://shop.test/EN/", "shop.test", "/EN/", "test/", BLOCK),
    ("http://shop.test/EN/", "shop.test", "/EN/", "test/", BLOCK),
    ("http://workshop.test/en/", "workshop.test", "/en/", "test/", BLOCK),
    ("http://latest/", "latest", "/", None, ALLOW),
    ("://test/?next=http://b.example/", "test", "/", "test/", BLOCK),
    ("x://U@É.test:80/a\nb", "u@É.test:80", "/a\nb", None, ALLOW),
    ("http://a.invalid/x/", "a.invalid", "/x/", "a.invalid/", ALLOW),
    ("http://test" + LONG_PATH, "test", LONG_PATH, "test/", BLOCK),
]


def labelled(n):
    site, page = make_text(n, 2).split()
    host = f"{site}casino{n % 7}" if n % 8 == 0 else site
    path = f"{page}/free-pills" if n % 8 == 1 else page
    return f"https://www.{host}.example/{path}/{n}", n % 8 < 2


def test_parses_urls_and_applies_rules(spark):
    untrained_classifier = fit_url_classifier(
        small_table(spark, [], LABELLED_SCHEMA), steps=1
    )
    pages = with_clashing_columns(
        small_table(spark, [case[:1] for case in CASES], "url string")
    )
    classified = classify_urls(pages, untrained_classifier, RULES)
    assert classified.columns == pages.columns
    assert (
        classified.select("url", "host", "path", "rule", "verdict").collect() == CASES
    )
    assert {
        row.score for row in classify_urls(pages, untrained_classifier).collect()
    } == {0.5}
    assert classify_urls(pages.limit(0), untrained_classifier, RULES).collect() == []


def test_classifies_held_out_urls_by_host_and_path_without_python_udf_or_shuffle(spark):
    examples = [
        *map(labelled, range(400)),
        labelled(0),
        (None, False),
        ("http://a.example", None),
    ]
    classifier = fit_url_classifier(small_table(spark, examples, LABELLED_SCHEMA))
    held_out = stage(
        small_table(spark, map(labelled, range(400, 800)), LABELLED_SCHEMA)
    )

    classified = classify_urls(held_out, classifier)
    assert (
        np.mean([(row.verdict == BLOCK) == row.blocked for row in classified.collect()])
        > 0.97
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(classified))
    allowlisted = classify_urls(held_out, classifier, [Rule(ALLOW, "example")])
    assert {row.verdict for row in allowlisted.collect()} == {ALLOW}
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(held_out, classifier, [Rule("maybe", "example")])
