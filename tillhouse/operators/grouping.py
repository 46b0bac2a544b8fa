"""Deduplication to one row per key.

These operators use aggregations rather than ranking windows. With partial aggregation, a hot key shuffles only
one row per task, and exact ties still produce a single row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the minimum row per key by `order_by`, breaking ties on the remaining columns from left to right."""
    return _select_row_per_key(F.min, df, keys, order_by)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the maximum row per key by `order_by`, breaking ties on the remaining columns from left to right."""
    return _select_row_per_key(F.max, df, keys, order_by)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    order_cols = {column for column in order_by if isinstance(column, str)}
    other_cols = [
        column
        for column in df.columns
        if column not in keys and column not in order_cols
    ]
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_cols)).alias("_row")
    )
    return selected.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with each row's occurrence count in `copies`."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))
