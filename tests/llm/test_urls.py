"""Tests for URL parsing, rule precedence, and the tree model's held-out accuracy. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support import row_multiset, executed_plan, collect_tuples
from tillbook.llm import urls
from tillbook.llm.urls import classify_urls, train_url_model
from tillbook.session import overridden

PAGES_SCHEMA = "page_id long, url string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = "host string, path string, verdict string"


def generate_labelled_url(seed):
    """Return (url, blocked). Blocked URLs have a random hex host, many query parameters, or just a bad suffix."""
    rng = random.Random(seed)
    word = generate_text(seed, 1).lower()
    kind = rng.choice(["plain"] * 5 + ["host", "parameters", "suffix"])
    host = f"{rng.getrandbits(48):x}" if kind == "host" else word
    query = "&".join(
        f"{name}=x"
        for name in "abcdefg"[: 7 if kind == "parameters" else rng.randint(0, 2)]
    )
    suffix = "bad" if kind == "suffix" else rng.choice(("com", "org", "net"))
    return (
        f"https://{host}.{suffix}/{word}/{rng.randint(1, 999)}?{query}",
        kind != "plain",
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled = [generate_labelled_url(seed) for seed in range(1500)] + [
        (None, True),
        ("http://x.com", None),
    ]
    return train_url_model(
        with_conflicting_columns(table(spark, labelled, LABELLED_URLS_SCHEMA)),
        max_examples=1000,
    )


def test_model_classifies_held_out_urls_accurately(spark, model):
    held_out = table(
        spark,
        [generate_labelled_url(seed) for seed in range(2000, 2500)],
        LABELLED_URLS_SCHEMA,
    )
    outcomes = collect_tuples(
        classify_urls(held_out, table(spark, [], RULES_SCHEMA), model),
        "blocked",
        "verdict",
    )
    assert sum(
        blocked == (verdict == "block") for blocked, verdict in outcomes
    ) >= 0.98 * len(outcomes)


def reference_lexical_features(url):
    match = re.search(r"(?s)://([^/?#]*)([^?#]*)\??([^#]*)", url)
    host, path, query = (
        (match[1].encode().lower().decode(), match[2], match[3])
        if match
        else ("", "", "")
    )
    segment_counts = [
        len(list(filter(None, re.split(sep, text))))
        for sep, text in (("/", path), (r"\.", host))
    ]
    counts = [
        host.count("-"),
        len(list(filter(None, re.split("[&;]", query)))),
        url.count("%") + url.count("@"),
    ]
    digit_ratios = [
        sum(map(text.count, "0123456789")) / max(len(text), 1) for text in (url, host)
    ]
    entropies = [
        -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
        for text in (url, host)
    ]
    return [
        len(url),
        len(host),
        len(path),
        *segment_counts,
        *counts,
        *digit_ratios,
        *entropies,
    ]


def test_lexical_features_match_reference(spark):
    input_urls = [generate_labelled_url(seed)[0] for seed in range(40)] + [
        "",
        "x",
        "A://É-1..b/%20//c?d;e&&f#g?h",
        "u://@\n/😀",
    ]
    rows = (
        table(spark, enumerate(input_urls), PAGES_SCHEMA)
        .select("url", *urls._lexical_features())
        .collect()
    )
    assert all(
        features == pytest.approx(reference_lexical_features(url))
        for url, *features in rows
    )


def test_pages_are_not_shuffled_on_low_cardinality_suffixes(spark, model):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = executed_plan(
            classify_urls(
                table(spark, [(1, "http://a.com/b")], PAGES_SCHEMA),
                table(spark, [], RULES_SCHEMA),
                model,
            )
        )
    assert not re.search("hashpartitioning.*(top_level|extension)", plan)


def test_url_parsing_and_longest_rule_match_on_edge_cases(spark, model):
    rules = [
        ("net", "/", "block"),
        ("Example.net", "/en/", "allow"),
        ("example.net", "/en/", "allow"),
        ("org", "/a/b/", "allow"),
        ("a.org", "/a/", "block"),
        ("x.org", "", "allow"),
        ("x.org", "", "block"),
        (None, "/", "block"),
        ("com", "/", None),
    ]
    long_path = "/en/" + "x" * 100_000
    expected = {
        "HTTP://Blog.EXAMPLE.net/en/A?q=/de/#x": (
            "blog.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        f"a://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        "http://a.org/a/b/c": ("a.org", "/a/b/c", "a.org/a/", "block"),
        "http://x.org#/": ("x.org", "", "x.org", "block"),
        "x?u=ftp://É.net/\n://b": ("É.net", "/\n://b", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None),
        "http://example.net:80/en/": ("example.net:80", "/en/", None),
        "http://a.com/": ("a.com", "/", None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = with_conflicting_columns(
        table(spark, [(None, url) for url in expected] * 2, PAGES_SCHEMA)
    )
    classified = classify_urls(pages, table(spark, rules, RULES_SCHEMA), model)
    assert row_multiset(
        classified.drop("host", "path", "rule", "risk", "verdict")
    ) == row_multiset(pages.drop("host", "rule"))
    for url, *actual in collect_tuples(
        classified, "url", "host", "path", "rule", "verdict"
    ):
        assert tuple(actual[: len(expected[url])]) == expected[url] and actual[-1] in (
            "allow",
            "block",
        )


@pytest.mark.parametrize(
    "labelled, verdict", [([], "allow"), ([("http://a.com", True)], "block")]
)
def test_missing_or_single_class_labels_produce_constant_model(
    spark, labelled, verdict
):
    constant_model = train_url_model(table(spark, labelled, LABELLED_URLS_SCHEMA))
    pages = table(spark, [(1, "http://b.com")], PAGES_SCHEMA)
    assert collect_tuples(
        classify_urls(pages, table(spark, [], RULES_SCHEMA), constant_model), "verdict"
    ) == [(verdict,)]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        classify_urls(
            table(spark, [], PAGES_SCHEMA),
            table(spark, [("net", "/", "block")], RULES_SCHEMA),
            model,
        ).collect()
        == []
    )
