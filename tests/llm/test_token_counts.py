"""Test that token attribution matches a join of the reference tokenizer's offsets to the sections."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import make_df
from tillhouse.llm.settings import tokenizer_path
from tillhouse.llm.token_counts import (
    BoundaryPolicy,
    count_by_field,
    count_by_section,
    count_by_span,
)

SPAN_DOCUMENT_SCHEMA = (
    "doc_id long, text string, spans array<struct<name string, start long, end long>>"
)


def count_spans(spark, rows, policy=BoundaryPolicy.LARGEST_OVERLAP):
    docs_df = spark.createDataFrame(rows, SPAN_DOCUMENT_SCHEMA)
    return count_by_span(docs_df, tokenizer_path(), col("text"), col("spans"), policy)


def brute_force_span_counts(offsets, spans, policy):
    counts = [0.0] * len(spans)
    n_crossing = 0
    n_unattributed = 0
    for start, end in offsets:
        overlaps = {
            index: min(end, span_end) - max(start, span_start)
            for index, (_, span_start, span_end) in enumerate(spans)
        }
        overlaps = {index: length for index, length in overlaps.items() if length > 0}
        if not overlaps:
            n_unattributed += 1
            continue
        n_crossing += end - start not in overlaps.values()
        weights_by_policy = {
            BoundaryPolicy.FIRST: {min(overlaps): 1},
            BoundaryPolicy.LAST: {max(overlaps): 1},
            BoundaryPolicy.LARGEST_OVERLAP: {max(overlaps, key=overlaps.get): 1},
            BoundaryPolicy.PROPORTIONAL: {
                index: length / sum(overlaps.values())
                for index, length in overlaps.items()
            },
        }
        for index, weight in weights_by_policy[policy].items():
            counts[index] += weight
    return len(offsets), n_crossing, n_unattributed, pytest.approx(counts)


@pytest.mark.parametrize("crossing", BoundaryPolicy)
def test_random_spans_match_brute_force(spark, tokenizer, crossing):
    rng, rows = random.Random(1), []
    for doc_id in range(40):
        text = "".join(
            rng.choices(
                [" international", " é", "😀", "漢字", "\n\n", "<|endoftext|>", "a"],
                k=20,
            )
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=16))
        rows.append(
            (
                doc_id,
                text,
                [
                    ("part", start, end)
                    for start, end in zip(boundaries, boundaries[1:])
                    if rng.random() < 0.8
                ],
            )
        )
    actual = collect_sorted_by_id(
        count_spans(spark, rows, crossing),
        "n_tokens",
        "n_crossing",
        "n_unattributed",
        "sections",
    )
    for (_, text, spans), (*totals, sections) in zip(rows, actual, strict=True):
        offsets = tokenizer.encode(text, add_special_tokens=False).offsets
        assert (
            *totals,
            [section.n_tokens for section in sections],
        ) == brute_force_span_counts(offsets, spans, crossing)


def test_section_counts_sum_to_total_for_edge_case_texts(tokenizer):
    counts_df = count_by_section(
        with_conflicting_columns(documents(*EDGE_CASE_TEXTS, "A title\nIts text")),
        tokenizer_path(),
    )
    actual = collect_sorted_by_id(
        counts_df, "text", "n_tokens", "n_unattributed", "sections"
    )
    for text, n_tokens, n_unattributed, sections in actual:
        assert n_tokens == len(
            tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert n_tokens == n_unattributed + sum(
            section.n_tokens for section in sections
        )
    assert list(map(tuple, actual[-1][-1])) == [
        ("lead", 0, 8, 3.0),
        ("paragraph", 8, 16, 2.0),
    ]


def test_token_spanning_two_fields_is_counted_once():
    records_df = make_df(
        "id long, head string, tail string",
        (0, "inter", "national"),
        (1, None, "national"),
    )
    actual = collect_sorted_by_id(
        count_by_field(records_df, tokenizer_path(), ["head", "tail"], separator=""),
        "n_crossing",
        "sections",
    )
    assert [
        (n_crossing, [section.n_tokens for section in sections])
        for n_crossing, sections in actual
    ] == [(1, [0, 1]), (0, [0, 1])]


def test_null_unordered_and_overlapping_spans_are_made_disjoint(spark):
    spans = [
        ("b", 3, 99),
        None,
        ("open", 1, None),
        ("a", 0, 7),
        ("backwards", 200, 100),
    ]
    actual = collect_sorted_by_id(
        count_spans(spark, [(0, "one two", spans), (1, None, None)]), "sections"
    )
    assert [list(map(tuple, sections)) for sections in actual] == [
        [("a", 0, 3, 1), ("b", 3, 99, 1), ("backwards", 200, 200, 0)],
        [],
    ]


def test_preserves_duplicate_rows_and_handles_empty_input():
    assert (
        count_by_section(
            make_df(DOCUMENT_SCHEMA, (None, "a"), (None, "a")), tokenizer_path()
        ).count()
        == 2
    )
    assert count_by_section(documents(), tokenizer_path()).collect() == []
