"""Deobfuscate text while tracking the source offset of each character.

A transducer reads a text and yields edits: a span and its replacement. `DeobfuscatedText` applies several in sequence
and records their edits, so a span of the final text can be mapped back to the source.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence

Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Maps Cyrillic and Greek letters, dashes and full stops to their ASCII look-alikes.
HOMOGLYPH_TABLE = str.maketrans(
    "аеорсухѕіјһԁАВЕКМНОРСТХЅІЈαινορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‒–−。",
    "aeopcyxsijhdABEKMHOPCTXSIJaivopuABEZHIKMNOPTYX----.",
)
# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Digit names that are also articles or pronouns, so on their own they do not indicate a spelled-out number.
AMBIGUOUS_DIGIT_NAMES = ("one", "un", "uno")
# Top-level domains that identify the words after a bare "at" as a domain name.
COMMON_TLDS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "info",
    "io",
    "co",
    "uk",
    "de",
    "fr",
    "es",
    "eu",
)
MIN_SPELLED_DIGITS = 4

DIGIT_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
NUMBER_WORDS = DIGIT_BY_NAME | {"plus": "+", "dot": ".", "point": ".", "dash": "-"}


class DeobfuscatedText:
    """The `text` produced by the transducers, with an offset mapping back to the source."""

    def __init__(self, source: str, transducers: Sequence[Transducer]):
        self.text = source
        self._passes: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            self._apply(transducer(self.text))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the span from `start` to `end` back to source offsets. The span must not be empty."""
        for changes in reversed(self._passes):
            start = _find_source_span(changes, start)[0]
            end = _find_source_span(changes, end - 1)[1]
        return start, end

    def _apply(self, edits: Iterable[Edit]) -> None:
        parts = []
        changes = []
        read_offset = 0
        write_offset = 0
        for start, end, replacement in edits:
            parts += [self.text[read_offset:start], replacement]
            write_offset += start - read_offset
            changes.append((write_offset, write_offset + len(replacement), start, end))
            read_offset = end
            write_offset = write_offset + len(replacement)
        if changes:
            self.text = "".join([*parts, self.text[read_offset:]])
            self._passes.append(changes)


def _find_source_span(
    changes: list[tuple[int, int, int, int]], offset: int
) -> tuple[int, int]:
    """Return the source span of the character at `offset`, given each change's new and old span."""
    index = bisect_right(changes, offset, key=lambda change: change[0])
    _, new_end, old_start, old_end = changes[index - 1] if index else (0, 0, 0, 0)
    if offset < new_end:
        return old_start, old_end
    return old_end + offset - new_end, old_end + offset - new_end + 1


_UNUSUAL_CHAR_PATTERN = re.compile(r"[^\x00-\x7f\xc0-\xff]")


def homoglyphs(text: str) -> Iterator[Edit]:
    """Normalize full-width, styled and look-alike characters and Unicode digits to ASCII, and drop invisible ones."""
    for match in _UNUSUAL_CHAR_PATTERN.finditer(text):
        character = match[0]
        if unicodedata.category(character) == "Cf":
            replacement = ""
        elif character.isdecimal():
            replacement = str(int(character))
        else:
            replacement = unicodedata.normalize("NFKC", character).translate(
                HOMOGLYPH_TABLE
            )
        if replacement.isascii():
            yield *match.span(), replacement


def _lower_preserving_offsets(text: str) -> str:
    """Lowercase `text` without shifting offsets. Only the dotted capital I would expand to two characters."""
    return text.replace("İ", "i").lower()


_DIGIT_PATTERN = rf"(?:{'|'.join(DIGIT_BY_NAME)}|[0-9]++)\b"
_NUMBER_PATTERN = re.compile(
    rf"\b(?:plus )?{_DIGIT_PATTERN}(?:(?: (?:dot|point|dash) |[ ,.()-]{{1,3}}){_DIGIT_PATTERN})++"
)
_NUMBER_PART_PATTERN = re.compile(r"\w+|[ ,]+")


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert sequences like "plus four nine 30 one two" to contiguous digits. Short sequences are left unchanged."""
    for match in _NUMBER_PATTERN.finditer(_lower_preserving_offsets(text)):
        parts = list(_NUMBER_PART_PATTERN.finditer(match.string, *match.span()))
        digit_words = [part[0] for part in parts if part[0] in DIGIT_BY_NAME]
        num_digits = len(digit_words) + sum(map(str.isdigit, match[0]))
        if num_digits >= MIN_SPELLED_DIGITS and set(digit_words).difference(
            AMBIGUOUS_DIGIT_NAMES
        ):
            yield from (
                (*part.span(), NUMBER_WORDS.get(part[0], ""))
                for part in parts
                if not part[0].isdigit()
            )


_SYMBOLS = {"at": "@", "@": "@", "dot": ".", ".": "."}
_BRACKETED_SYMBOL_PATTERN = re.compile(
    r"[\[({<] ?(at|@|dot|\.) ?[\])}>] ?", re.IGNORECASE
)


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Replace "[at]", "(dot)", "[.]" and similar, plus an optional space on either side, with the symbol."""
    last_end = 0
    for match in _BRACKETED_SYMBOL_PATTERN.finditer(text):
        has_leading_space = match.start() > last_end and text[match.start() - 1] == " "
        yield match.start() - has_leading_space, match.end(), _SYMBOLS[match[1].lower()]
        last_end = match.end()


_DOT_PATTERN = r"(?: dot | \. |\.)"
_DOMAIN_PATTERN = re.compile(
    rf"(?P<at> at | @ |@)(?:[a-z0-9-]++{_DOT_PATTERN}){{1,5}}(?:{'|'.join(COMMON_TLDS)})\b"
)
_LOCAL_PART_PATTERN = re.compile(
    rf"(?<![\w%+-])(?:[a-z0-9_%+-]++{_DOT_PATTERN})*[a-z0-9_%+-]++\Z"
)
_SPELLED_SYMBOL_PATTERN = re.compile(r" (at|@|dot|\.) ")
_MAX_LOCAL_PART_LENGTH = 100


def spoken_addresses(text: str) -> Iterator[Edit]:
    """Replace a bare "at" and "dot" with symbols where the surrounding words form an email address.

    To avoid false positives like "Look at example.com", a lowercase "at" counts only if a dot is also obfuscated
    or the local part contains non-letter characters.
    """
    lowered = _lower_preserving_offsets(text)
    last_end = 0
    for domain in _DOMAIN_PATTERN.finditer(lowered):
        if local_part := _LOCAL_PART_PATTERN.search(
            lowered,
            max(last_end, domain.start() - _MAX_LOCAL_PART_LENGTH),
            domain.start(),
        ):
            symbols = list(
                _SPELLED_SYMBOL_PATTERN.finditer(
                    lowered, local_part.start(), domain.end()
                )
            )
            if (
                len(symbols) > 1
                or not local_part[0].isalpha()
                or text[domain.start() : domain.end("at")] != " at "
            ):
                yield from ((*symbol.span(), _SYMBOLS[symbol[1]]) for symbol in symbols)
                last_end = domain.end()


_SPELLED_DOT_PATTERN = re.compile(r" (?<=[0-9] )(?:dot|DOT|\.) (?=[0-9])")


def spoken_points(text: str) -> Iterator[Edit]:
    """Replace a bare "dot" between digits with the symbol."""
    return ((*match.span(), ".") for match in _SPELLED_DOT_PATTERN.finditer(text))


TRANSDUCERS = (
    homoglyphs,
    bracketed_signs,
    spelled_digits,
    spoken_addresses,
    spoken_points,
)
