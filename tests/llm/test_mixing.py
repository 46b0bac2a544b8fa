"""Test that source mixing meets per-source targets using exponentially tilted sampling rates."""

import math
import random
from itertools import cycle

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, rows
from tillhouse.llm.mixing import weights_from_table, mix, plan_mix, cyclic_weights

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = cyclic_weights([5, 2, 1])


def compute_water_filling_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        level = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_targets = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if level * uncapped_weights[source] > 3 * sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: level * weight for source, weight in uncapped_weights.items()
            }
        targets |= capped_targets


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    doc_counts = {
        "B": 3,
        "a": 600,
        "b": 200,
        "c": 150,
        "d": 40,
        "～": 90,
        "😀": 130,
        None: 70,
    }
    texts = [
        ("w " * int(rng.lognormvariate(4, 1)), source)
        for source, n in doc_counts.items()
        for _ in range(n)
    ]
    texts += [
        *[(text, "a") for text in EDGE_CASE_TEXTS],
        (None, "only nulls"),
        *[("w " * 50, "ties")] * 80,
    ]
    return [(doc_id, text, source) for doc_id, (text, source) in enumerate(texts)]


@pytest.fixture(scope="module")
def plan(corpus):
    return plan_mix(
        with_conflicting_columns(make_df(SOURCE_DOCUMENT_SCHEMA, *corpus)), WEIGHTS
    ).collect()


@pytest.fixture(scope="module")
def sources(plan):
    return {
        source: [row for row in plan if row.source == source]
        for source in {row.source for row in plan}
    }


def test_sizes_and_targets_match_brute_force(corpus, plan, sources):
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(split_words(text)) for doc_id, text, _ in corpus
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in sources.items()
    }
    targets = compute_water_filling_targets(sizes)
    assert all(
        (row.source_size, row.target)
        == (sizes[row.source], pytest.approx(targets[row.source]))
        for row in plan
    )


def test_sampling_rates_share_one_tilt_per_source_and_meet_target(sources):
    for source_rows in sources.values():
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=1e-4
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and 1e-200 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_copy_counts_round_rates_with_error_within_half_the_largest_document(sources):
    for source_rows in sources.values():
        assert all(
            abs(row.copies - row.rate) < 1
            and row.taken == row.copies * row.size <= 3 * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_sources_with_varied_document_sizes_are_within_ten_words_of_target(sources):
    for source_rows in map(sources.get, ["a", "b", "c", "😀"]):
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=10
        )


def test_mix_is_deterministic_across_row_order_and_partitioning(corpus, plan):
    docs = with_conflicting_columns(
        make_df(SOURCE_DOCUMENT_SCHEMA, *corpus[::-1]).repartition(5)
    )
    mixed_df = mix(docs, WEIGHTS)
    assert mixed_df.columns == docs.columns
    assert collect_sorted_by_id(mixed_df, "doc_id") == sorted(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_counts_duplicate_rows_and_excludes_sources_without_weights():
    docs = make_df(
        SOURCE_DOCUMENT_SCHEMA,
        (None, "a b", "x"),
        (None, "a b", "x"),
        (1, "a b c d", "y"),
    )
    plan_df = plan_mix(
        docs, weights_from_table(make_df("source string, weight int", ("x", 1)))
    )
    assert rows(plan_df.select("doc_id", "size", "source_size", "target", "taken")) == [
        (None, 2, 4, 8.0, 4),
        (None, 2, 4, 8.0, 4),
        (1, 4, 4, 0.0, 0),
    ]


def test_empty_input_returns_no_rows():
    assert plan_mix(make_df(SOURCE_DOCUMENT_SCHEMA), WEIGHTS).collect() == []
