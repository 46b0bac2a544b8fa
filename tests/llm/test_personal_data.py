"""Test detection and redaction of plain and obfuscated PII. All addresses and numbers are synthetic."""

import random
import re
import time

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import make_df
from tillhouse.llm.personal_data import detect_pii, find_pii_spans
from tillhouse.llm.spans import redact

OBFUSCATED_CASES = [
    ("email", "jane [at] example [dot] com"),
    ("email", "jane(AT)example[.]museum"),
    ("email", "jane dot doe at mail dot example dot org"),
    ("email", "jane AT example.com"),
    ("email", "jane.doe at example.com"),
    ("email", "jane @ example . com"),
    ("email", "jаne＠exаmple.cоm"),
    ("email", "ja\u200bne@exam\u200dple.com"),
    ("email", "ﬁona@example.com"),
    ("ip", "192[.]0[.]2[.]1"),
    ("ip", "192 dot 0 dot 2 dot 1"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("card", "four one one one 1111 1111 1111"),
    ("phone", "plus one two zero two five five five zero one four three"),
    ("phone", "+49 drei null eins zwei drei vier fünf sechs"),
    ("phone", "Two Zero Two, five five five, zero one four three"),
    ("phone", "+١ ٢٠٢ ٥٥٥ ٠١٤٣"),
]


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def test_unobfuscated_spans_match_reference_detectors():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"..@@+- _(é",
        "a",
        "b.c",
        "1",
        "1.",
        "0255.",
        "256",
        "4111",
        "1111",
        "411111111111",
        " at ",
        "one ",
        "１",
    ]
    for _ in range(6000):
        text = "".join(rng.choices(fragments, k=25))
        expected = [
            (kind, *match.span(), False)
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        spans = find_pii_spans(text)
        assert [span for span in spans if not span[3]] == expected
        assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)
        seen_kinds.update(kind for kind, *_ in expected)
    assert seen_kinds == set(REFERENCE_DETECTORS)


@pytest.mark.parametrize(("kind", "disguised"), OBFUSCATED_CASES)
def test_obfuscated_pii_spans_map_to_original_offsets(kind, disguised):
    prefix = "😀 ﬂy\u200b [dot] Write: "
    spans = [span for span in find_pii_spans(f"{prefix}{disguised}; thanks") if span[3]]
    assert spans == [(kind, len(prefix), len(prefix) + len(disguised), True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com today.",
        "One or two, three at most.",
        "un " * 11,
        "the dot com years",
        "Order 2025550143 …",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_pii_spans(text) == []


def test_french_article_after_phone_number_is_not_parsed_as_digit():
    assert find_pii_spans("Appelez +1 (202) 555-0143 un jour") == [
        ("phone", 8, 25, False)
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a.", "a@", "one ", " at a dot", "+1", "[", " ", "+1((("]
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(unit * 50_000 + "@")
    assert time.process_time() - start_time < 10


def test_redacts_pii_and_preserves_input_columns():
    texts = ["Ask jane [at] example [dot] com or 192.0.2.1.", *EDGE_CASE_TEXTS]
    redacted_df = redact(detect_pii(with_conflicting_columns(documents(*texts))))
    assert collect_sorted_by_id(redacted_df, "text", "kept") == [
        (text, "mine") for text in ["Ask [email] or [ip].", *EDGE_CASE_TEXTS]
    ]


def test_invalid_utf8_decodes_to_replacement_character():
    invalid_utf8_df = documents("").withColumn(
        "text", lit(b"\xff 192.0.2.1").cast("string")
    )
    assert collect_sorted_by_id(redact(detect_pii(invalid_utf8_df)), "text") == [
        "\ufffd [ip]"
    ]


def test_detect_pii_preserves_duplicate_rows_and_handles_empty_input():
    assert detect_pii(make_df(DOCUMENT_SCHEMA, (None, "a"), (None, "a"))).count() == 2
    assert detect_pii(documents()).collect() == []
