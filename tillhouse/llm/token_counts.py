"""Token counts per document section or field.

Encoding sections separately produces different tokens from those a model sees. Instead, each document is encoded
once and its token spans are joined to its section spans. Both are sorted and stored in the same row, so the interval
join runs as a merge within the task and no tokens are shuffled.

Each `count_by_*` function preserves all rows, including duplicates, and adds or replaces these columns:

- `n_tokens`: number of tokens in the full text; 0 for null or empty text.
- `n_crossing`: number of tokens that overlap a section without being contained in it.
- `n_unattributed`: number of tokens that overlap no section.
- `sections`: each section's `name`, `start` and `end` in code points, and its `n_tokens`. The section counts and
  `n_unattributed` sum to the document's `n_tokens` under every boundary policy.
"""

import re
from collections.abc import Sequence
from enum import Enum
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, length, lit, struct

from tillhouse.llm.bpe import broadcast_vocabulary
from tillhouse.llm.columns import text_or_empty, with_struct_fields
from tillhouse.llm.tasks import make_scalar_udf
from tillhouse.llm.vocabulary import Vocabulary

COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_unattributed long, "
    "sections array<struct<name string, start long, end long, n_tokens double>>"
)
# Matches the lead line and each subsequent line, including the trailing newline.
LEAD_AND_PARAGRAPHS_PATTERN = r"(?P<lead>\A[^\n]+\n?)|(?P<paragraph>[^\n]+\n?)"

Section = tuple[str | None, int, int]


class BoundaryPolicy(Enum):
    """How to attribute a token that overlaps multiple sections."""

    FIRST = "the first"
    LAST = "the last"
    LARGEST_OVERLAP = "the one with most of its characters, the first of equals"
    PROPORTIONAL = "each a fraction, by its characters"


def count_by_section(
    docs: DataFrame,
    tokenizer_path: str,
    pattern: str = LEAD_AND_PARAGRAPHS_PATTERN,
    policy: BoundaryPolicy = BoundaryPolicy.LARGEST_OVERLAP,
) -> DataFrame:
    """Count tokens in each match of `pattern` in `text`. Sections are named after the last matched group."""
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    section_regex = re.compile(pattern)

    def count(text: str) -> tuple:
        sections = [
            (match.lastgroup, *match.span()) for match in section_regex.finditer(text)
        ]
        return _count_tokens(vocabulary.value, text, sections, policy)

    return with_struct_fields(
        docs, make_scalar_udf(docs.sparkSession, count, COUNTS_SCHEMA)(text_or_empty())
    )


def count_by_field(
    df: DataFrame,
    tokenizer_path: str,
    fields: Sequence[str],
    separator: str = "\n",
    policy: BoundaryPolicy = BoundaryPolicy.LARGEST_OVERLAP,
) -> DataFrame:
    """Concatenate `fields` with `separator` and count tokens per field. Null fields are treated as empty."""
    spans, start = [], lit(0)
    for field in fields:
        end = start + length(text_or_empty(field))
        spans.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = concat_ws(separator, *map(text_or_empty, fields))
    return count_by_span(df, tokenizer_path, text, array(*spans), policy)


def count_by_span(
    df: DataFrame,
    tokenizer_path: str,
    text: Column,
    spans: Column,
    policy: BoundaryPolicy = BoundaryPolicy.LARGEST_OVERLAP,
) -> DataFrame:
    """Count tokens of `text` per span, where `spans` is an array of structs with `name`, `start` and `end`.

    Spans need not be sorted. Spans with a null bound are dropped, and a span that overlaps the next one is
    truncated at that span's start.
    """
    vocabulary = broadcast_vocabulary(df.sparkSession, tokenizer_path)

    def count(row: dict) -> tuple:
        return _count_tokens(
            vocabulary.value,
            row["text"] or "",
            _to_disjoint_sections(row["spans"] or []),
            policy,
        )

    udf_input = struct(text.alias("text"), spans.alias("spans"))
    return with_struct_fields(
        df, make_scalar_udf(df.sparkSession, count, COUNTS_SCHEMA)(udf_input)
    )


def token_spans(vocabulary: Vocabulary, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return token start and end offsets in code points. A character split across tokens is included in each."""
    lengths = vocabulary.byte_lengths[vocabulary.encode(text)]
    ends = np.cumsum(lengths)
    starts = ends - lengths
    continuations = np.flatnonzero(
        np.frombuffer(text.encode(), np.uint8) & 0xC0 == 0x80
    )
    return starts - continuations.searchsorted(
        starts, "right"
    ), ends - continuations.searchsorted(ends)


def _to_disjoint_sections(spans: list[dict | None]) -> list[Section]:
    valid_spans = [
        span for span in spans if span and None not in (span["start"], span["end"])
    ]
    sorted_spans = sorted(valid_spans, key=lambda span: (span["start"], span["end"]))
    return [
        (
            span["name"],
            span["start"],
            max(
                span["start"],
                min(span["end"], next_span["start"]) if next_span else span["end"],
            ),
        )
        for span, next_span in pairwise([*sorted_spans, None])
    ]


def _count_tokens(
    vocabulary: Vocabulary, text: str, sections: list[Section], policy: BoundaryPolicy
) -> tuple:
    starts, ends = token_spans(vocabulary, text)
    bounds = np.array([section[1:] for section in sections], np.int64).reshape(-1, 2)
    nonempty = np.flatnonzero(bounds[:, 0] < bounds[:, 1])
    section_starts, section_ends = bounds[nonempty].T

    # Each token overlaps the sections in the half-open range [first, stop).
    first = section_ends.searchsorted(starts, "right")
    stop = section_starts.searchsorted(ends)
    n_overlaps = stop - first
    counts = np.zeros(len(sections))
    counts[nonempty] = np.bincount(first[n_overlaps == 1], minlength=len(nonempty))
    for token in np.flatnonzero(n_overlaps > 1):
        overlapping = slice(first[token], stop[token])
        overlaps = np.minimum(section_ends[overlapping], ends[token]) - np.maximum(
            section_starts[overlapping], starts[token]
        )
        counts[nonempty[overlapping]] += _attribution_weights(overlaps, policy)

    n_contained = np.maximum(
        ends.searchsorted(section_ends, "right") - starts.searchsorted(section_starts),
        0,
    ).sum()
    n_attributed = np.count_nonzero(n_overlaps)
    section_counts = [
        (*section, count)
        for section, count in zip(sections, counts.tolist(), strict=True)
    ]
    return (
        len(starts),
        n_attributed - n_contained,
        len(starts) - n_attributed,
        section_counts,
    )


def _attribution_weights(overlaps: np.ndarray, policy: BoundaryPolicy) -> np.ndarray:
    if policy is BoundaryPolicy.PROPORTIONAL:
        return overlaps / overlaps.sum()
    idx_by_policy = {
        BoundaryPolicy.FIRST: 0,
        BoundaryPolicy.LAST: len(overlaps) - 1,
        BoundaryPolicy.LARGEST_OVERLAP: overlaps.argmax(),
    }
    return np.arange(len(overlaps)) == idx_by_policy[policy]
