"""Tests for the quality rules and their evaluation order in the cascade."""

import random
import re
from collections import Counter

from pyspark.sql.functions import (
    array_repeat,
    isnull,
    length,
    raise_error,
    sha2,
    size,
    transform,
    when,
)

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, get_query_plan, rows
from tillhouse.llm.cascade import Cascade, Formula, Profile
from tillhouse.llm.quality_rules import (
    PROSE_CASCADE,
    RULES,
    evaluate_quality,
    filter_by_quality,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Synthetic low-quality texts, each designed to violate one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 10)} {generate_text(3, 40)} {generate_text(2, 10)}",
    "repeated_lines": "".join(
        f"{generate_text(seed, 9)}\nshare\nshare\nshare\n" for seed in range(5)
    ),
    "many_symbols": generate_text(4).replace(" ", " | "),
    "mostly_capitals": generate_text(5).upper(),
    "few_letters": " ".join(str(number**3) for number in range(20, 80)),
    "odd_word_length": " ".join(
        generate_text(seed, 6).replace(" ", "") for seed in range(30)
    ),
}


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_without_python_udf_or_shuffle():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#😀 ", "\n"], [9, 9, 4, 1, 2], k=n))
        for n in range(6, 90)
    ]
    texts = [*EDGE_CASE_TEXTS, *LOW_QUALITY_TEXTS.values(), *random_texts]
    evaluated_df = evaluate_quality(
        with_conflicting_columns(documents(*texts)),
        report=METRIC_COLUMNS,
        sample_rows=20,
    )
    assert collect_sorted_by_id(evaluated_df, *METRIC_COLUMNS) == [
        compute_expected_metrics(text) for text in texts
    ]
    assert not re.search("Python|Exchange", get_query_plan(evaluated_df))


def test_each_rule_rejects_its_low_quality_text_regardless_of_order():
    docs_df = documents(generate_text(0, 20), *LOW_QUALITY_TEXTS.values())
    for rule_order in (list(RULES), list(RULES)[::-1]):
        assert collect_sorted_by_id(
            PROSE_CASCADE.apply(docs_df, rule_order), "rejected_by"
        ) == [None, *LOW_QUALITY_TEXTS]


def test_cascade_short_circuits_on_rejected_rows():
    raising_signal = Formula(
        ("text",),
        lambda text: when(text == "bad", raise_error("reached")).otherwise(
            length(text)
        ),
    )
    rules = {
        "is_bad": Formula(("text",), lambda text: text == "bad"),
        "is_long": Formula(("trap",), lambda n: n > 4),
    }
    evaluated_df = Cascade({"trap": raising_signal}, rules).apply(
        documents("bad", "good", "lengthy"), ["is_bad", "is_long"]
    )
    assert collect_sorted_by_id(evaluated_df, "rejected_by", "kept") == [
        ("is_bad", False),
        (None, True),
        ("is_long", False),
    ]


def test_rules_are_ordered_by_marginal_rejections_and_cost():
    signal = Formula(("text",), length)
    dependencies = {
        "a": "cheap",
        "twin_of_a": "cheap",
        "b": "dear",
        "c": "dear",
        "d": "middling",
    }
    rules = {
        rule: Formula((dependency,), isnull)
        for rule, dependency in dependencies.items()
    }
    cascade = Cascade(dict.fromkeys(dependencies.values(), signal), rules)
    profile = Profile(
        costs={
            "cheap": 10,
            "middling": 500,
            "dear": 1000,
            **dict.fromkeys(dependencies, 1),
        },
        rejections={
            frozenset({"a", "twin_of_a"}): 10,
            frozenset("b"): 50,
            frozenset("c"): 1,
            frozenset("d"): 20,
        },
    )
    assert cascade.order(profile) == ["a", "b", "c", "d", "twin_of_a"]
    assert cascade.order(profile, free=["dear"])[0] == "b"


def test_profile_measures_costs_and_rejections():
    rules = {
        "dear": Formula(("digests",), lambda digests: size(digests) > 0),
        "cheap": Formula(("text",), lambda text: length(text) > 0),
    }
    digests = Formula(
        ("text",),
        lambda text: transform(array_repeat(text, 3000), lambda x: sha2(x, 512)),
    )
    cascade = Cascade({"digests": digests}, rules)
    profile = cascade.profile(documents(*[generate_text(seed) for seed in range(30)]))
    assert profile.rejections == {frozenset(rules): 30}
    assert cascade.order(profile) == ["cheap", "dear"]


def test_filter_preserves_columns_and_duplicate_rows():
    docs_df = with_conflicting_columns(
        make_df(
            DOCUMENT_SCHEMA,
            (None, generate_text(1)),
            (None, generate_text(1)),
            (2, None),
            (3, ""),
        )
    )
    assert rows(filter_by_quality(docs_df)) == rows(docs_df.filter(isnull("doc_id")))


def test_empty_input_returns_no_rows():
    assert evaluate_quality(documents()).collect() == []
