"""Detect PII (email addresses, IP addresses, card numbers and phone numbers), including obfuscated forms."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.llm.columns import text_or_empty, with_struct_fields
from tillhouse.llm.deobfuscation import TRANSDUCERS, DeobfuscatedText, Transducer
from tillhouse.llm.tasks import make_scalar_udf

PII_SPANS_SCHEMA = (
    "spans array<struct<kind string, start long, end long, disguised boolean>>"
)
_NON_DIGIT_PATTERN = re.compile("[^0-9]")


class Detector(NamedTuple):
    """Finds the leftmost non-overlapping matches of `pattern` that pass `is_valid`.

    Every valid match contains the substring `sign`, so texts without it are skipped.
    """

    pattern: re.Pattern
    is_valid: Callable[[str], bool]
    sign: str = ""

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = self.pattern.finditer(text) if self.sign in text else ()
        return (match.span() for match in matches if self.is_valid(match[0]))


def _is_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(found: str) -> bool:
    """Return whether the match has 13 to 19 digits and passes the Luhn check."""
    digits = _NON_DIGIT_PATTERN.sub("", found)
    weighted = (
        int(digit) * (1 + idx % 2) for idx, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _is_phone_number(found: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", found)) <= 15


# The email and IP patterns also match their leading character run alone, which validation then rejects. This finds
# the same identifiers without rescanning a long run from every start position.
DETECTORS = {
    "email": Detector(
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"),
        lambda found: "@" in found,
        "@",
    ),
    "ip": Detector(re.compile(r"[0-9][0-9]*+(?:(?:\.[0-9]++){3})?"), _is_ip_address),
    "card": Detector(re.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_card_number),
    "phone": Detector(re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone_number, "+"),
}
# Without a leading "+", a digit sequence is ambiguous. Spelling it out indicates an attempt to evade a filter.
SPELLED_PHONE_DETECTOR = Detector(
    re.compile(r"[0-9](?:[()-]{0,2}[0-9])++"), _is_phone_number
)


def detect_pii(
    docs: DataFrame, transducers: Sequence[Transducer] = TRANSDUCERS
) -> DataFrame:
    """Scan each `text` in full and add its PII `spans`, sorted by kind (in `DETECTORS` order), then by start offset.

    Offsets refer to the original text. A span is flagged `disguised` if it was only detected after deobfuscation.
    A null text has no spans. All rows, including duplicates, and all columns are preserved, except that an existing
    `spans` column is overwritten.
    """
    scan_udf = make_scalar_udf(
        docs.sparkSession,
        lambda text: (find_pii_spans(text, transducers),),
        PII_SPANS_SCHEMA,
    )
    return with_struct_fields(docs, scan_udf(text_or_empty()))


def find_pii_spans(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> list[tuple[str, int, int, bool]]:
    plain_spans = _detect_identifiers(text)
    all_spans = plain_spans | set(
        _detect_obfuscated_identifiers(text, DeobfuscatedText(text, transducers))
    )
    kinds = list(DETECTORS)
    return [
        (*span, span not in plain_spans)
        for span in sorted(all_spans, key=lambda span: (kinds.index(span[0]), span))
    ]


def _detect_identifiers(text: str) -> set[tuple[str, int, int]]:
    return {
        (kind, *span)
        for kind, detector in DETECTORS.items()
        for span in detector.spans(text)
    }


def _detect_obfuscated_identifiers(
    text: str, deobfuscated: DeobfuscatedText
) -> Iterator[tuple[str, int, int]]:
    if deobfuscated.text == text:
        return
    identifiers = _detect_identifiers(deobfuscated.text)
    yield from (
        (kind, *deobfuscated.source_span(start, end))
        for kind, start, end in identifiers
    )
    detected_ends = {end for _, _, end in identifiers}
    for match_start, match_end in SPELLED_PHONE_DETECTOR.spans(deobfuscated.text):
        start, end = deobfuscated.source_span(match_start, match_end)
        if match_end not in detected_ends and any(map(str.isalpha, text[start:end])):
            yield "phone", start, end
