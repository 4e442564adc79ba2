"""Tests for URL classification. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from lumavec.llm.url_templates import TemplateSettings
from lumavec.llm.urls import ALLOW, BLOCK, classify_urls, contains_keyword
from tests.llm.support import generate_words
from tests.support.compare import collect_dicts

RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/es/open": ALLOW}
PAGE_SCHEMA = "page_id long, url string, label boolean"


def classify_labelled_urls(spark, labelled_urls, rules=None, **settings):
    pages_df = spark.createDataFrame(
        [(page_id, *pair) for page_id, pair in enumerate(labelled_urls)], PAGE_SCHEMA
    )
    pages_df = pages_df.withColumns({"host": F.lit("clash"), "verdict": F.lit(0)})
    rows = collect_dicts(
        classify_urls(
            pages_df, rules or {}, F.col("label"), TemplateSettings(**settings)
        )
    )
    assert sorted(row["page_id"] for row in rows) == list(range(len(labelled_urls)))
    return {labelled_urls[row["page_id"]][0]: row for row in rows}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 50_000
    expected = {
        "https://WWW.Example.ORG/es/A?x=/y#z": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/es/opening": (
            "example.org",
            "/es/opening",
            "example.org/es/open",
            ALLOW,
        ),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", ALLOW),
        "http://other.org?next=http://example.org/es/": ("other.org", "", None, ALLOW),
        "ftp://É.example.org:21/es/\nx": ("É.example.org:21", "/es/\nx", None, ALLOW),
        f"http://cyborg{deep_path}": ("cyborg", deep_path, None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    actual = classify_labelled_urls(
        spark, [(url, None) for url in [*expected, *expected]], RULES, depth=2
    )
    assert {
        url: (row["host"], row["path"], row["rule"], row["verdict"])
        for url, row in actual.items()
    } == expected


def test_rule_table_lookup_matches_brute_force_scan(spark, either_size):
    rules = RULES | {
        "ads.example": BLOCK,
        "a.example.org/e": ALLOW,
        "example.org/é😀": BLOCK,
    }
    rules |= {f"example.org/en/{i}": BLOCK if i % 3 else ALLOW for i in range(5000)}
    extra_rules = [("example.org/es/", ALLOW), ("org/", ALLOW), (None, BLOCK)]
    rules_df = spark.createDataFrame(
        [*rules.items(), *extra_rules], "rule string, verdict string"
    )
    hosts = [
        "example.org",
        "b.a.example.org",
        "notexample.org",
        "x.ads.example",
        "org",
        "",
    ]
    paths = ["", "/", "/es/", "/es/opening", "/en/7", "/en/49999", "/en/x", "/é😀!"]
    urls = [(f"http://{host}{path}", None) for host in hosts for path in paths] * 2 + [
        (None, None)
    ]
    for row in classify_labelled_urls(
        spark, urls, rules_df.withColumn("domain", F.lit("clash")), depth=1
    ).values():
        matching_rules = [
            (len(rule), len(host), rule)
            for rule, (host, slash, path) in (
                (rule, rule.partition("/")) for rule in rules
            )
            if f".{row['host']}".endswith(f".{host}")
            and row["path"].startswith(slash + path)
        ]
        assert row["rule"] == max(matching_rules, default=[None])[-1]
        assert row["rule"] is None or row["verdict"] == rules[row["rule"]]


def test_templates_are_generalized_merged_and_blocked_by_purity(spark, either_size):
    names = sorted(set(generate_words(0, 90)))[:60]
    base_url = "http://shop.example"
    urls = [
        (f"{base_url}/go/{name}/offer", True if i % 2 else None)
        for i, name in enumerate(names)
    ]
    urls += [(f"{base_url}/go/help/{i}", False) for i in range(30)]
    urls += [
        (f"{base_url}/{lang}/item-{i}.html", i == 0)
        for lang in ("de", "fr")
        for i in range(20)
    ]
    urls += [(f"{base_url}/spam/item-{i}.html", True) for i in range(20)]
    urls += [(f"{base_url}/new/item-{i}.html", None) for i in range(20)]
    urls += [
        ("http://one.example/go/x/offer", True),
        ("http://ids.example/0a1b2c3d4e5f6a7b8c9d/", None),
    ]
    actual = classify_labelled_urls(spark, urls)

    def get_template_and_verdict(url):
        return actual[url]["template"], actual[url]["verdict"]

    assert get_template_and_verdict(f"{base_url}/go/{names[0]}/offer") == (
        "/go/*/offer",
        BLOCK,
    )
    assert get_template_and_verdict(f"{base_url}/go/help/3") == ("/go/help/*", ALLOW)
    assert get_template_and_verdict(f"{base_url}/de/item-0.html") == (
        "/{de|fr}/item-*.html",
        ALLOW,
    )
    assert get_template_and_verdict(f"{base_url}/spam/item-0.html") == (
        "/spam/item-*.html",
        BLOCK,
    )
    assert get_template_and_verdict(f"{base_url}/new/item-0.html") == (
        "/new/item-*.html",
        ALLOW,
    )
    assert get_template_and_verdict("http://ids.example/0a1b2c3d4e5f6a7b8c9d/") == (
        "/*",
        ALLOW,
    )
    # A single URL labelled as bad is not enough evidence to block a template.
    assert get_template_and_verdict("http://one.example/go/x/offer") == (
        "/go/x/offer",
        ALLOW,
    )
    assert actual["http://one.example/go/x/offer"]["purity"] == pytest.approx(
        (1 + 2 * (1 + 2 * 0.5) / 3) / 3
    )


def test_contains_keyword_matches_whole_words(spark):
    urls_df = spark.createDataFrame(
        [("http://Free-BETS.example/",), ("http://alphabets.example/",), (None,)],
        ["url"],
    )
    assert [
        row[0] for row in urls_df.select(contains_keyword("url", ["bets"])).collect()
    ] == [True, False, None]


def test_handles_empty_input_and_rejects_invalid_verdicts(spark):
    empty_df = spark.createDataFrame([], PAGE_SCHEMA)
    assert classify_urls(empty_df, RULES).count() == 0
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(empty_df, {"org/": "maybe"})
    invalid_rules_df = spark.createDataFrame(
        [("org/", None)], "rule string, verdict string"
    )
    assert classify_urls(empty_df, invalid_rules_df.limit(0)).count() == 0
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(empty_df, invalid_rules_df)
