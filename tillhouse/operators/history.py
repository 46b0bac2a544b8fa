"""Type 2 slowly changing dimensions (SCD2).

A version is effective from `eff_start_date` (inclusive) to `eff_end_date` (exclusive). Windows here process at most
one row per key and day, so their size is bounded by the date range however often a key is delivered or duplicated.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    equal_null,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import OPEN_END_DATE

START_COL = "eff_start_date"
END_COL = "eff_end_date"


def is_open() -> Column:
    return col(END_COL) == lit(OPEN_END_DATE)


def is_effective_on(day: Column) -> Column:
    """Return whether a version is effective on `day`. On a change date, only the new version is effective."""
    return (col(START_COL) <= day) & (day < col(END_COL))


def _tracked_columns(states: DataFrame, key: str) -> list[str]:
    return [
        column for column in states.columns if column not in (key, START_COL, END_COL)
    ]


def build_versions(states: DataFrame, key: str) -> DataFrame:
    """Build SCD2 versions from one state per key and `eff_start_date`, dropping consecutive duplicates.

    Each version ends where the next starts. The last is open, or keeps its `eff_end_date` if it has one.
    """
    state = struct(*_tracked_columns(states, key))
    window = Window.partitionBy(key).orderBy(START_COL)
    last_end = col(END_COL) if END_COL in states.columns else lit(OPEN_END_DATE)
    return (
        states.withColumn("_repeats", state.eqNullSafe(lag(state).over(window)))
        .filter(~col("_repeats"))
        .drop("_repeats")
        .withColumn(END_COL, coalesce(lead(START_COL).over(window), last_end))
    )


def new_versions(history: DataFrame, states: DataFrame, key: str) -> DataFrame:
    """Return the versions that `states` would add to `history` if applied day by day.

    All columns of `states` are tracked; those missing from `history` are treated as null there. A key's states are
    skipped until one matches none of its open versions. A corrupt history may have several open versions per key.
    """
    state = struct(*_tracked_columns(states, key)).alias("_state")
    aligned_history = history.unionByName(states.limit(0), allowMissingColumns=True)
    open_states = (
        aligned_history.filter(is_open())
        .select(key, state, lit(True).alias("_held"))
        .distinct()
    )
    running_window = Window.partitionBy(key).orderBy(START_COL)
    since_first_change = (
        states.select("*", state)
        .join(open_states, [key, "_state"], "left")
        .withColumn("_changed", bool_or(isnull("_held")).over(running_window))
        .filter("_changed")
    )
    return build_versions(since_first_change.select(*states.columns), key)


def add_versions(
    history: DataFrame, added: DataFrame, key: str, may_repeat: bool = True
) -> DataFrame:
    """Merge the `added` versions into `history`, closing the open versions of their keys and removing duplicates.

    Columns are matched by name, and those missing from either side are filled with null. If `may_repeat` is false,
    `history` is assumed to have no duplicates and only the changed keys are deduplicated.
    """
    first_changes = added.groupBy(key).agg(F.min(START_COL).alias("_closed_on"))
    end_date = when(is_open() & isnotnull("_closed_on"), col("_closed_on")).otherwise(
        col(END_COL)
    )
    joined = lookup_join(history, first_changes, key, "left" if may_repeat else "inner")
    merged = (
        joined.withColumn(END_COL, end_date)
        .drop("_closed_on")
        .unionByName(added, allowMissingColumns=True)
        .distinct()
    )
    if not may_repeat:
        merged = merged.unionByName(
            lookup_join(history, first_changes, key, "left_anti"),
            allowMissingColumns=True,
        )
    return merged.select(key, *_tracked_columns(merged, key), START_COL, END_COL)


def drop_replaced_versions(history: DataFrame, added: DataFrame, key: str) -> DataFrame:
    """Drop versions that `added` closed on their start date, and merge identical versions adjacent to that date."""
    joined = lookup_join(
        history, added.groupBy(key).agg(F.min(START_COL).alias("_day")), key, "left"
    )
    is_adjacent = equal_null(START_COL, "_day") | equal_null(END_COL, "_day")
    by_state = joined.filter(is_adjacent & (col(START_COL) < col(END_COL))).groupBy(
        key, *_tracked_columns(history, key)
    )
    merged = by_state.agg(
        F.min(START_COL).alias(START_COL), F.max(END_COL).alias(END_COL)
    )
    return joined.filter(~is_adjacent).drop("_day").unionByName(merged)


def restate_versions(history: DataFrame, states: DataFrame, key: str) -> DataFrame:
    """Upsert `states` into a gapless `history`, replacing any version with the same key and start date.

    If a replacement restores the previous version's values, the two versions are merged.
    """
    retained = history.join(states, key, "left_semi").join(
        states, [key, START_COL], "left_anti"
    )
    restated = build_versions(retained.select(*states.columns).unionByName(states), key)
    return history.join(states, key, "left_anti").unionByName(restated)


def roll_back(history: DataFrame, key: str, last_good_day: date) -> DataFrame:
    """Remove the versions that started after `last_good_day` and reopen those that they closed."""
    retained = history.filter(col(START_COL) <= lit(last_good_day))
    ends_after_cutoff = col(END_COL) > lit(last_good_day)
    latest_starts = (
        retained.filter(ends_after_cutoff)
        .groupBy(key)
        .agg(F.max(START_COL).alias("_latest_start"))
    )
    end_date = (
        when(~ends_after_cutoff, col(END_COL))
        .when(col(START_COL) == col("_latest_start"), lit(OPEN_END_DATE))
        .otherwise(col("_latest_start"))
    )
    return (
        lookup_join(retained, latest_starts, key, "left")
        .withColumn(END_COL, end_date)
        .drop("_latest_start")
        .distinct()
    )


def resolve_effective_periods(
    history: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Split possibly overlapping versions into non-overlapping periods (`from_day`, `to_day`).

    Each period takes `eff_start_date` and `value_col` from its effective version: the covering version with the
    latest start, with ties broken by the lowest value. Days not covered by any version are omitted.
    """
    versions = history.filter(col(START_COL) < col(END_COL))
    from_day = col("from_day")
    max_end = col("reach")
    window = Window.partitionBy(key).orderBy(from_day)
    boundaries = (
        versions.withColumn("from_day", explode(array(START_COL, END_COL)))
        .groupBy(key, from_day)
        .agg(F.max(END_COL).alias("reach"))
        .withColumn("to_day", lead(from_day).over(window))
    )
    # Where a version ends and none starts, an older one may still be effective. A valid history has no such versions.
    spanning_versions = collect_list(
        when(max_end > col("to_day"), struct(from_day, max_end))
    ).over(window)
    fallback_start = array_max(
        F.filter("outlasting", lambda version: version.reach > from_day).from_day
    )
    periods = boundaries.withColumn("outlasting", spanning_versions).select(
        key,
        from_day,
        "to_day",
        when(max_end > from_day, from_day).otherwise(fallback_start).alias(START_COL),
    )
    candidates = versions.groupBy(key, START_COL, END_COL).agg(
        F.min(value_col).alias(value_col)
    )
    effective = periods.join(candidates, [key, START_COL]).filter(
        from_day < col(END_COL)
    )
    return effective.groupBy(*periods.columns).agg(F.min(value_col).alias(value_col))


def audit_history(history: DataFrame, key: str) -> DataFrame:
    """Count duplicate rows, open versions, overlapping versions and gap days per key."""
    has_duration = col(START_COL) < col(END_COL)
    by_start = (
        history.groupBy(*history.columns)
        .count()
        .groupBy(key, START_COL)
        .agg(
            count("*").alias("versions"),
            F.sum(col("count") - 1).alias("repeated_rows"),
            count_if(is_open()).alias("open_versions"),
            count_if(has_duration).alias("covering"),
            F.max(when(has_duration, col(END_COL))).alias("reach"),
        )
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(START_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following_window = (
        Window.partitionBy(key)
        .orderBy(desc(START_COL))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_end = F.max("reach").over(preceding_window)
    next_start = F.min(when(col("covering") > 0, col(START_COL))).over(following_window)
    overlaps = (
        (col("covering") > 1)
        | (prev_max_end > col(START_COL))
        | (next_start < col("reach"))
    )
    gap = when(col("covering") > 0, datediff(START_COL, prev_max_end))
    metrics = by_start.withColumns(
        {
            "overlapping_versions": when(overlaps, col("covering")).otherwise(0),
            "gap_days": greatest(gap, lit(0)),
        }
    )
    count_cols = [
        "versions",
        "repeated_rows",
        "open_versions",
        "overlapping_versions",
        "gap_days",
    ]
    violation_count = (
        col("repeated_rows") + col("overlapping_versions") + col("gap_days")
    )
    totals = metrics.groupBy(key).agg(
        *[F.sum(column).alias(column) for column in count_cols]
    )
    return totals.withColumn(
        "sound", (col("open_versions") == 1) & (violation_count == 0)
    )
