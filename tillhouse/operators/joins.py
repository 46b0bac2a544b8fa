"""Skew-tolerant lookup and as-of joins."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, equal_null, greatest, isnull, last, struct


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` table with one or a few rows per join key.

    No broadcast hint is set. Spark broadcasts the lookup table if it is below the session's broadcast threshold,
    and otherwise shuffles both sides and splits skewed partitions. AQE skew handling requires both sides to read
    directly from a shuffle, which Spark would skip for a table just grouped by the join key. Wrapping the key in
    `greatest` preserves its value but hides its partitioning from the planner.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    aliased = lookup.withColumns(
        {alias: greatest(key, key) for key, alias in aliases.items()}
    ).drop(*aliases)
    conditions = [
        equal_null(key, alias) if match_nulls else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return df.join(aliased, reduce(and_, conditions), how).drop(*aliases.values())


def as_of_join(
    df: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_time_col: str,
) -> DataFrame:
    """Join each row to its key's latest state at or before the row's time. Unmatched rows get nulls."""
    return lookup_join(
        df,
        get_states_as_of(df, states, keys, time_col, state_time_col),
        [*keys, time_col],
        "left",
    )


def get_states_as_of(
    df: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_time_col: str,
) -> DataFrame:
    """Return each distinct key and time in `df` with the key's latest state at or before that time.

    `states` must have one row per key and time. States are unioned with the distinct lookup times, sorted and
    forward-filled, so each row matches at most one state. Even for a hot key, the sort has at most two rows per
    distinct time.
    """
    value_cols = [column for column in states.columns if column not in keys]
    changes = states.select(
        *keys, col(state_time_col).alias(time_col), struct(*value_cols).alias("_state")
    )
    lookup_times = df.select(*keys, time_col).distinct()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, isnull("_state"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        changes.unionByName(lookup_times, allowMissingColumns=True)
        .withColumn("_latest", last("_state", ignorenulls=True).over(running_window))
        .filter(isnull("_state"))
        .select(*keys, time_col, "_latest.*")
    )
