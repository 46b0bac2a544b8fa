"""Validation and normalization rules for stock codes and descriptions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    left,
    length,
    lit,
    replace,
    rlike,
    trim,
    when,
)

# Stock code patterns: the format accepted by the loads, the supplier-documented format, and product variant codes.
FIVE_DIGITS_PATTERN = "[0-9]{5}"
DOCUMENTED_CODE_PATTERN = r"^[0-9]{5}[A-Za-z]?\z"
VARIANT_CODE_PATTERN = "[0-9A-Za-z]{6}"


def is_goods_code(stockcode: Column | str) -> Column:
    """Return true for merchandise codes, and false for null and service codes such as POST."""
    return coalesce(rlike(stockcode, lit(FIVE_DIGITS_PATTERN)), lit(False))


def is_catalogue_text(description: Column | str) -> Column:
    """Return true for uppercase descriptions, and false for null, punctuation-only text and lowercase staff notes."""
    is_uppercase = rlike(description, lit("[A-Z0-9]")) & ~rlike(
        description, lit("[a-z]")
    )
    return coalesce(is_uppercase, lit(False))


def clean_description(description: Column | str) -> Column:
    """Trim spaces, then remove double quotes."""
    return replace(trim(description), lit('"'))


def product_code(stockcode: Column | str) -> Column:
    """Return the base code shared by related products: `85123A` maps to `85123`, and `15036` to `1503`."""
    is_variant = rlike(stockcode, lit(VARIANT_CODE_PATTERN))
    return left(stockcode, when(is_variant, 5).otherwise(length(stockcode) - 1))
