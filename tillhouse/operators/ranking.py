"""Ranks and running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize


def filter_top_ranks(
    df: DataFrame, by: str, top_n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with the `top_n` highest distinct values of `by` per group, adding their dense `rank`.

    Only distinct values are ranked, and each task emits just its `top_n` values per group. The result is
    joined back to the input, so any number of rows may tie.
    """
    values = df.select(*within, by).distinct()
    if within:
        ranked = values.withColumn(
            "rank", row_number().over(Window.partitionBy(*within).orderBy(desc(by)))
        )
        top_values = ranked.filter(col("rank") <= top_n)
    else:
        highest = (
            values.orderBy(desc(by))
            .limit(top_n)
            .agg(collect_list(by).alias("_highest"))
        )
        indexed = highest.select(
            posexplode(sort_array("_highest", asc=False)).alias("_place", by)
        )
        top_values = indexed.select(by, (col("_place") + 1).alias("rank"))
    return lookup_join(df, top_values, [*within, by], match_nulls=True)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add a running total (`<name>`) and a group total (`<name>_total`) for each amount.

    A plain window would sort a whole group in one task. Instead, the input is range-partitioned, and each partition's
    running totals are offset by the subtotals of preceding partitions. `order_by` must be unique within a group.
    """
    group_cols = list(within) or ["_whole"]
    # Range boundaries are sampled, so materialize once to give both consumers the same partition ids.
    repartitioned = df.repartitionByRange(*within, *order_by)
    materialized = materialize(
        repartitioned.withColumns({"_slice": spark_partition_id(), "_whole": lit(True)})
    )

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = materialized.groupBy(*group_cols, "_slice").agg(
        *[F.sum(amount).alias(n) for n, amount in amounts.items()]
    )
    offsets = subtotals.select(
        *group_cols,
        "_slice",
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"_{name}")
            for name in amounts
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts],
    )

    local_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col(f"_{name}") + F.sum(amount).over(local_window)
        for name, amount in amounts.items()
    }
    with_totals = lookup_join(
        materialized, offsets, [*group_cols, "_slice"], match_nulls=True
    ).withColumns(totals)
    return with_totals.select(
        *df.columns, *amounts, *[f"{name}_total" for name in amounts]
    )


def with_rank_counts(df: DataFrame, *measures: str) -> DataFrame:
    """For each exact numeric measure, add counts of rows with a lower (`<name>_below`) or equal (`<name>_equal`) value.

    `population` is the total row count. Each measure is aggregated to a histogram first, so ties add no cost.
    """
    decimal_cols = {measure: col(measure).cast("decimal(38,3)") for measure in measures}
    values = df.withColumns(decimal_cols).unpivot(
        [], list(measures), "measure", "value"
    )
    histogram = values.groupBy("measure", "value").agg(count("*").alias("equal"))
    ranked = materialize(
        with_running_totals(histogram, ["value"], ["measure"], through=col("equal"))
    )
    for measure in measures:
        rank_counts = ranked.filter(col("measure") == measure).select(
            col("value").cast(df.schema[measure].dataType).alias(measure),
            (col("through") - col("equal")).alias(f"{measure}_below"),
            col("equal").alias(f"{measure}_equal"),
            col("through_total").alias("population"),
        )
        df = lookup_join(df.drop("population"), rank_counts, measure)
    return df
