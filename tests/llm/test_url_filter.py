"""Tests for rule-based URL filtering with a boosted-tree fallback for unmatched URLs. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_query_plan, rows
from tillhouse.llm import boosting
from tillhouse.llm.settings import URL_RULES
from tillhouse.llm.url_filter import (
    UrlModel,
    apply_rules,
    character_entropy,
    classify_urls,
)

PAGE_SCHEMA = "page_id long, url string"
URL_RULE_CASES = {
    None: ("", "", None, None),
    "example.com/en/": ("", "", None, None),
    "http://example.com": ("example.com", "", None, None),
    "http://example.com?to=/en/": ("example.com", "", None, None),
    "http://com/": ("com", "/", "com/", "allow"),
    "HTTP://A.Example.COM/en/X?q#f": (
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://É.net/fr/a\nb#://x.com/": ("É.net", "/fr/a\nb", "net/fr/", "block"),
    "http://example.net:80/fr/": ("example.net:80", "/fr/", None, None),
    "http://internet/es/": ("internet", "/es/", None, None),
}


def generate_url(rng, blocked):
    """Generate a URL. Blocked URLs get one of three anomalies, so no single feature separates the classes."""
    name, page = generate_text(rng.random(), 2).split()
    host = name
    suffix = rng.choice(["com", "org", "de"])
    query = rng.choice(["", "?page=2"])
    anomaly = rng.choice(["host", "suffix", "query"]) if blocked else None
    if anomaly == "host":
        host = f"{rng.getrandbits(48):x}-{name}"
    elif anomaly == "suffix":
        suffix = rng.choice(["zzq", "qqz"])
    elif anomaly == "query":
        query = "?" + "&".join(f"{key}=1" for key in "abcde")
    return f"https://{host}.example.{suffix}/{page}/{rng.randrange(9999)}{query}"


def test_longest_matching_rule_takes_precedence():
    result_df = apply_rules(make_df(PAGE_SCHEMA, *enumerate(URL_RULE_CASES)), URL_RULES)
    assert collect_sorted_by_id(result_df, "host", "path", "rule", "verdict") == list(
        URL_RULE_CASES.values()
    )


def test_holdout_accuracy_is_high_despite_label_noise():
    rng = random.Random(0)
    true_labels = [rng.random() < 0.4 for _ in range(1600)]
    urls = [generate_url(rng, blocked) for blocked in true_labels]
    noisy_examples = [
        (url, blocked != (rng.random() < 0.05))
        for url, blocked in zip(urls[400:], true_labels[400:])
    ]
    model = UrlModel.fit(
        make_df(
            "url string, blocked boolean",
            *noisy_examples,
            (None, True),
            (urls[0], None),
        )
    )
    classified_df = classify_urls(
        make_df(PAGE_SCHEMA, *enumerate(urls[:400])), {}, model
    )
    assert not re.search("Python|UDF", get_query_plan(classified_df))
    correct = [
        (verdict == "block") == blocked
        for verdict, blocked in zip(
            collect_sorted_by_id(classified_df, "verdict"), true_labels
        )
    ]
    assert sum(correct) / len(correct) > 0.97


def test_boosted_stumps_learn_majority_function():
    truth_table = [
        ([a, b, c], a + b + c >= 2) for a in (0, 1) for b in (0, 1) for c in (0, 1)
    ]
    train_df = make_df("features array<long>, label boolean", *truth_table * 50)
    model = boosting.fit(train_df, boosting.BoostingParams(trees=6, depth=1))
    assert train_df.filter(
        (model.probability(col("features")) > 0.5) != col("label")
    ).isEmpty()


def test_entropy_is_in_bits_per_character():
    texts_df = make_df(
        "id long, text string", *enumerate(["", "aaaa", "abab", "aab😀"])
    )
    assert collect_sorted_by_id(
        texts_df.withColumn("bits", character_entropy(col("text"))), "bits"
    ) == pytest.approx([0, 0, 1, 1.5])


def test_edge_case_urls_are_classified_and_rules_override_model():
    urls = [*URL_RULE_CASES, *URL_RULE_CASES, "", "http://example.org/" + "x" * 100_000]
    actual = collect_sorted_by_id(
        classify_urls(
            with_conflicting_columns(make_df(PAGE_SCHEMA, *enumerate(urls))), URL_RULES
        ),
        "verdict",
        "features",
    )
    for url, (verdict, passthrough_value) in zip(urls, actual, strict=True):
        rule_verdict = URL_RULE_CASES.get(url, [None])[-1]
        assert (
            verdict in ([rule_verdict] if rule_verdict else ["allow", "block"])
            and passthrough_value == "mine"
        )


def test_defaults_to_allow_without_training_examples():
    assert rows(
        classify_urls(
            make_df(PAGE_SCHEMA, (None, "http://example.org/")), URL_RULES
        ).select("verdict")
    ) == [("allow",)]
    assert classify_urls(make_df(PAGE_SCHEMA), URL_RULES).collect() == []
