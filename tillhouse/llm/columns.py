"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Ids may be null or duplicated, so documents are identified by a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")


def text_or_empty(column: str = "text") -> Column:
    """Return `column` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> dict[str, Column]:
    return dict(zip(DOCUMENT_KEY, (col("doc_id"), xxhash64("text")), strict=True))


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select only the `DOCUMENT_KEY` columns and the text."""
    return docs_df.select("doc_id", "text").withColumns(document_key())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a loop over an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while any(name in existing for existing in existing_names):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of `struct_column` as top-level columns, replacing columns of the same names.

    The struct goes through `explode` to stop the optimizer from inlining and re-evaluating it for every reference.
    """
    name = unique_column_name(df, "record")
    exploded_df = df.select("*", explode(array(struct_column)).alias(name))
    fields = exploded_df.schema[name].dataType.names
    return exploded_df.withColumns({field: col(name)[field] for field in fields}).drop(
        name
    )


def join_as_struct(
    df: DataFrame, lookup_df: DataFrame, join_keys: dict[str, Column], how: str
) -> tuple[DataFrame, str]:
    """Null-safe join `df` to `lookup_df`, where `join_keys` maps lookup columns to expressions over `df`.

    The non-key lookup columns are packed into one struct to avoid name collisions with `df`. Returns the joined
    DataFrame and the name of that struct column.
    """
    aliases = {key: unique_column_name(df, key) for key in join_keys}
    struct_name = unique_column_name(df, "match")
    values = struct(
        *[column for column in lookup_df.columns if column not in join_keys]
    )
    packed_df = lookup_df.select(
        *[col(key).alias(alias) for key, alias in aliases.items()],
        values.alias(struct_name),
    )
    keyed_df = df.withColumns({aliases[key]: value for key, value in join_keys.items()})
    return (
        lookup_join(
            keyed_df, packed_df, list(aliases.values()), how, match_nulls=True
        ).drop(*aliases.values()),
        struct_name,
    )
