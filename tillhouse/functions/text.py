"""String parsing for raw feed values. Invalid input becomes null regardless of the session's ANSI and parser settings."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat,
    lit,
    nullif,
    replace,
    rlike,
    split,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

from tillhouse.schemas import PRICE_TYPE

# Accepted input formats; leading and trailing spaces are ignored.
NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
TIMESTAMP_PATTERN = r"^ *[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{2} *\z"


def empty_as_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def parse_quantity(text: Column | str) -> Column:
    """Parse a 32-bit integer, truncating any fractional part; null if invalid or out of range."""
    return when(
        rlike(text, lit(NUMBER_PATTERN)), substring_index(text, ".", 1).try_cast("int")
    )


def parse_price(text: Column | str) -> Column:
    """Parse a price rounded to three decimal places; null if invalid or out of range for `PRICE_TYPE`."""
    return when(rlike(text, lit(NUMBER_PATTERN)), trim(text).try_cast(PRICE_TYPE))


def parse_timestamp(text: Column | str) -> Column:
    """Parse a month-first string like `3/7/2024 9:05` as `timestamp_ntz`, with or without leading zeros."""
    month_day = replace(substring_index(trim(text), "/", 2), lit("/"), lit("-"))
    year_time = substring_index(trim(text), "/", -1)
    iso_text = concat(
        substring(year_time, 1, 4), lit("-"), month_day, substring(year_time, 5, 6)
    )
    return when(rlike(text, lit(TIMESTAMP_PATTERN)), iso_text.try_cast("timestamp_ntz"))


def words(text: Column | str) -> Column:
    """Split on spaces and drop empty tokens."""
    return array_remove(split(text, " "), "")


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words in order of first occurrence."""
    return array_distinct(words(text))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters and leave all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)
