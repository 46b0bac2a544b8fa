"""Heuristic text quality filters for any language with whitespace-delimited words."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.cascade import SAMPLE_ROWS, Cascade, Formula
from tillhouse.llm.columns import WORD_PATTERN, let, words

REPEAT_WINDOW = 8


def _size(values: Column) -> Column:
    return size(values).cast("long")


def _count_chars(character_class: str) -> Formula:
    """Build a formula that counts characters in a regex class. The class must exclude a-z and the space."""

    def count(text: Column) -> Column:
        return (
            length(text) - length(regexp_replace(text, f"{character_class}+", ""))
        ).cast("long")

    return Formula(("uncommon_characters",), count)


def _lines_with_words(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _window_hashes(all_words: Column) -> Column:
    """Hash the window starting at each word, with null for incomplete windows. Each pass doubles the width."""

    def double_window(hashes: Column, width: int) -> Column:
        shifted = F.slice(hashes, width + 1, size(hashes))
        return zip_with(
            hashes,
            shifted,
            lambda left, right: left.bitwiseXOR(shiftrightunsigned(right, width)),
        )

    hashes, width = transform(all_words, lambda word: xxhash64(word)), 1
    while 2 * width <= REPEAT_WINDOW:
        hashes, width = let(hashes, partial(double_window, width=width)), 2 * width
    return hashes


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    A hash check rules out duplicates for most texts. Window strings are built and sorted only for the rest.
    """
    n_windows = size(all_words) - REPEAT_WINDOW + 1
    starts = sequence(lit(1), n_windows)
    hashes = F.slice(_window_hashes(all_words), 1, n_windows)

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(all_words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        )

    repeated_starts = let(
        sort_array(transform(starts, build_window)), _repeated_window_starts
    )
    no_repeats = (n_windows < 2) | (size(array_distinct(hashes)) == n_windows)
    return (
        when(no_repeats, 0)
        .otherwise(let(repeated_starts, _count_covered_words))
        .cast("long")
    )


def _repeated_window_starts(windows: Column) -> Column:
    def is_repeated(window: Column, idx: Column) -> Column:
        return (window.words == get(windows, idx - 1).words) | (
            window.words == get(windows, idx + 1).words
        )

    return sort_array(
        transform(F.filter(windows, is_repeated), lambda window: window.start)
    )


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts,
        lambda start, idx: least(start - get(starts, idx - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _ratio_exceeds(percent: int, numerator: str, denominator: str) -> Formula:
    return Formula(
        (numerator, denominator), lambda count, total: 100 * count > percent * total
    )


SIGNALS = {
    "words": Formula(("text",), words),
    "n_words": Formula(("words",), _size),
    "word_chars": Formula(
        ("words",), lambda all_words: length(concat_ws("", all_words)).cast("long")
    ),
    "n_repeat_words": Formula(("words",), _count_repeated_words),
    "lines": Formula(("text",), _lines_with_words),
    "n_lines": Formula(("lines",), _size),
    "n_dup_lines": Formula(
        ("lines",), lambda lines: _size(lines) - _size(array_distinct(lines))
    ),
    "uncommon_characters": Formula(
        ("text",), lambda text: regexp_replace(text, r"[a-z\x20]+", "")
    ),
    "n_symbols": _count_chars("[#*$%&|<>]"),
    "n_capitals": _count_chars(r"\p{Lu}"),
    "n_non_letters": _count_chars(r"[^\p{L}\p{M}\x09-\x0D]"),
}

# The thresholds are lenient: ordinary prose stays well within them, even in short documents.
RULES = {
    "too_short": Formula(("n_words",), lambda n_words: n_words < 20),
    "repeated_passages": _ratio_exceeds(30, "n_repeat_words", "n_words"),
    "repeated_lines": _ratio_exceeds(60, "n_dup_lines", "n_lines"),
    "many_symbols": _ratio_exceeds(20, "n_symbols", "n_words"),
    "mostly_capitals": _ratio_exceeds(50, "n_capitals", "word_chars"),
    "few_letters": _ratio_exceeds(60, "n_non_letters", "word_chars"),
    "odd_word_length": Formula(
        ("word_chars", "n_words"), lambda chars, n: ~chars.between(2 * n, 20 * n)
    ),
}

PROSE_CASCADE = Cascade(SIGNALS, RULES)


def evaluate_quality(
    docs: DataFrame,
    cascade: Cascade = PROSE_CASCADE,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Evaluate the rules on each full `text`, adding `kept`, `rejected_by` and the signals listed in `report`.

    Rules are ordered by profiling about `sample_rows` documents. The order affects cost and which failing rule is
    reported in `rejected_by`, but never `kept`. Null text is treated as empty and therefore too short. Rows are
    evaluated independently, including duplicates. Existing columns are preserved unless a new one has the same name.
    """
    rule_order = cascade.order(cascade.profile(docs, sample_rows), free=report)
    return cascade.apply(docs, rule_order, report)


def filter_by_quality(
    docs: DataFrame, cascade: Cascade = PROSE_CASCADE, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass every rule, with all columns unchanged."""
    evaluated_df = evaluate_quality(
        docs.select("text", struct("*").alias("row")), cascade, sample_rows=sample_rows
    )
    return evaluated_df.filter("kept").select("row.*")
