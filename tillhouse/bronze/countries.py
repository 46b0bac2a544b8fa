"""Country reference data: names, three-letter codes and regions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    replace,
    schema_of_variant,
    size,
    when,
)

from tillhouse.functions.text import empty_as_null
from tillhouse.operators.grouping import min_row_per_key

# Leaf fields use the variant type because a string field would silently coerce numbers and objects to text.
COUNTRY_DOCUMENT_SCHEMA = (
    "struct<name: struct<common: variant>, cca3: variant, continents: array<variant>>"
)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_country_reference(documents: DataFrame) -> DataFrame:
    """Return one row per country name, keeping the lowest (code, region) pair. Invalid documents are skipped."""
    # The JSON parser ignores trailing content, so wrap each document in an array with a sentinel and check its size.
    json_array = concat(lit("["), "doc", lit(", {}]"))
    parsed = documents.select(
        from_json(
            json_array, f"array<{COUNTRY_DOCUMENT_SCHEMA}>", STRICT_JSON_OPTIONS
        ).alias("listed")
    )
    document = when(size("listed") == 2, get("listed", 0))
    countries = parsed.select(
        _variant_to_string(document["name"]["common"]).alias("country"),
        _variant_to_string(document["cca3"]).alias("country_code"),
        _variant_to_string(get(document["continents"], 0)).alias("region"),
    )
    return min_row_per_key(countries.dropna(), ["country"])


def _variant_to_string(value: Column) -> Column:
    text = when(schema_of_variant(value) == "STRING", value.cast("string"))
    return empty_as_null(replace(text, lit('"')))
