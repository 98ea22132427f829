"""Test URL parsing and rules on hand-written cases, and the tree model on held-out URLs. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest

from doorstep.llm import jobs
from doorstep.llm.url_filter import (
    fit_url_model,
    classify_urls,
    labels_from_lists,
    lexical_features,
)
from doorstep.workspace import create_small_df
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def made_up(number):
    """Generate a (url, blocked) pair. Blocked URLs have a random host, many query parameters or just a bad domain."""
    rng = random.Random(number)
    word = rng.choice(["news", "docs", "shop", "wiki"])
    noise = "".join(rng.choices("0123456789xzq", k=14))
    return [
        (f"https://{word}.good.example/{word}/{number}", False),
        (f"https://{word}.fine.example/{number}?page=2", False),
        (f"https://{word}.evil.example/{word}/{number}", True),
        (f"https://{noise}.good.example/{word}/{number}", True),
        (f"https://{word}.fine.example/{number}?a=1&b=2&c=3&d={noise}", True),
    ][number % 5]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(made_up, range(1000)),
        (None, True),
        ("https://unlabelled.example", None),
    ]
    return fit_url_model(
        create_small_df(spark, rows, LABELLED_URLS_SCHEMA), max_rows=500, trees=5
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://Blog.Example.NET/en/a?x=/y#z": (
            "blog.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?en/": ("example.net", "", None, "allow"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://É.example.com/de/\n://b.org": (
            "É.example.com",
            "/de/\n://b.org",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "://a.org/fr/#/": ("a.org", "/fr/", "org/fr/", "allow"),
        "example.net/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    untrained_model = fit_url_model(create_small_df(spark, [], LABELLED_URLS_SCHEMA))
    verdicts = classify_urls(
        create_small_df(spark, enumerate(cases), PAGES_SCHEMA),
        untrained_model,
        jobs.URL_RULES,
    )
    assert_same_rows(
        verdicts, [(page_id, *case, 0.0) for page_id, case in enumerate(cases.values())]
    )


def test_lexical_features(spark):
    url = "http://a-1.b.example/x/y%20z.html?k=1&l=😀#top"
    features = lexical_features("url")
    row = create_small_df(spark, [(1, url)], PAGES_SCHEMA).withColumns(features).first()
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    assert (
        row.length,
        row.host_depth,
        row.path_depth,
        row.n_parameters,
        row.extension_length,
    ) == (45, 3, 2, 2, 4)
    assert (row.digit_ratio, row.entropy) == pytest.approx((4 / 45, entropy))


def test_model_classifies_unseen_urls(spark, model):
    pages = create_small_df(
        spark,
        [(page_id, made_up(page_id)[0]) for page_id in range(5000, 5300)],
        PAGES_SCHEMA,
    )
    assert all(
        (row.verdict == "block") == made_up(row.page_id)[1]
        for row in classify_urls(pages, model).collect()
    )


def test_all_edge_case_rows_are_classified(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, "http://a.example/" + "é/1" * 100_000),
        *[(3, made_up(2)[0])] * 2,
    ]
    verdicts = classify_urls(
        with_conflicting_columns(create_small_df(spark, rows, PAGES_SCHEMA)), model
    ).collect()
    assert Counter(row.page_id for row in verdicts) == Counter(
        page_id for page_id, _ in rows
    )
    assert all(
        0 <= row.block_score <= 1 and row.verdict in ("allow", "block")
        for row in verdicts
    )


def test_labelling_applies_rules_before_whole_word_matches(spark):
    expected = {
        "http://casino.example.net/en/": False,
        "http://my-casino7.example/": True,
        "http://roads.example/casino": False,
        "http://a.net/": True,
    }
    actual = labels_from_lists(
        create_small_df(spark, enumerate(expected), PAGES_SCHEMA),
        jobs.URL_RULES,
        jobs.WATCH_WORDS,
    )
    assert_same_rows(actual, expected.items())


def test_job_classifies_every_page_and_uses_model_when_no_rule_matches(
    spark, medium_dir
):
    verdicts = jobs.url_verdicts(spark, medium_dir).collect()
    assert len(verdicts) == len(read_rows(medium_dir, "pages"))
    unmatched_rows = [row for row in verdicts if row.rule is None]
    assert {row.verdict for row in unmatched_rows if "casino" in row.host} == {"block"}
    assert sum(row.verdict == "allow" for row in unmatched_rows) > 0.8 * len(
        unmatched_rows
    )
