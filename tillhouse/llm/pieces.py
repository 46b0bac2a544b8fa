"""Pre-tokenization for byte-level BPE. Text is split into pieces before merging, and no token spans two pieces."""

import re
import sys
from functools import cache
from typing import NamedTuple

import numpy as np
from tokenizers import Regex, normalizers

MAX_BMP_CODE_POINT = 0xFFFF
SURROGATE_RANGE = (0xD800, 0xDFFF)
# Byte-level pre-tokenization pattern, with placeholders for Unicode letters, numbers and whitespace.
PRETOKENIZE_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]++| ?[{N}]++| ?[^{S}{L}{N}]++|[{S}]+(?![^{S}])|[{S}]+"
CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}


class PreTokenizer(NamedTuple):
    """Splits text into pieces, using a faster pattern for text within the Basic Multilingual Plane (BMP).

    `re` matches BMP characters with a lookup table, but checks higher ranges one at a time.
    """

    basic_plane: re.Pattern
    all_planes: re.Pattern

    def split(self, text: str) -> list[str]:
        is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self.basic_plane if is_bmp_only else self.all_planes).findall(text)


@cache
def piece_splitter() -> PreTokenizer:
    """Build the pre-tokenizer. Character classes come from `tokenizers` because each Unicode version adds letters."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = (
        code_points[
            (code_points < SURROGATE_RANGE[0]) | (code_points > SURROGATE_RANGE[1])
        ]
        .tobytes()
        .decode("utf-32-le")
    )
    class_chars = _filter_characters("".join(CHARACTER_CLASSES.values()), all_chars)
    class_code_points = {
        name: np.frombuffer(
            _filter_characters(pattern, class_chars).encode("utf-32-le"), "<u4"
        )
        for name, pattern in CHARACTER_CLASSES.items()
    }

    def compile_pattern(max_code_point: int) -> re.Pattern:
        return re.compile(
            PRETOKENIZE_PATTERN.format(
                **{
                    name: _format_code_point_ranges(codes[codes <= max_code_point])
                    for name, codes in class_code_points.items()
                }
            )
        )

    return PreTokenizer(
        compile_pattern(MAX_BMP_CODE_POINT), compile_pattern(sys.maxunicode)
    )


def _filter_characters(character_class: str, text: str) -> str:
    return normalizers.Replace(Regex(f"[^{character_class}]+"), "").normalize_str(text)


def _format_code_point_ranges(code_points: np.ndarray) -> str:
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)
