"""Per-product demand forecasting.

As in Croston's method, demand is split into order frequency and order size, and both are exponentially smoothed.
Order size uses a geometric mean, so that a single bulk order does not dominate the level.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    exp,
    explode,
    floor,
    lit,
    log,
    sequence,
    try_divide,
    when,
)

from tillhouse.functions.money import ratio
from tillhouse.learning.holdout import aged_lines
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

# Hyperparameter grid for the backtests. The first value of each is the default when there is no history.
DECAYS = (0.6, 0.2, 0.4, 0.8)
SHRINKAGES = (0.9, 0.7, 0.8, 0.85, 0.95, 1.0)
NUM_BACKTESTS = 3


def forecast_demand(order_fact: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast each product's units for the last `horizon_days` from earlier order lines, alongside the actuals.

    Each product's share of smoothed demand is applied to the latest period's total. The result is shrunk towards
    the median, which minimizes absolute error, so the forecasts sum to less than the expected total.
    Decay and shrinkage are selected by backtesting the share forecasts on previous periods.
    """
    features_df = materialize(_build_rolling_origin_features(order_fact, horizon_days))
    measure_cols = ["actual_units", "previous_units", *map(_demand_column_name, DECAYS)]
    totals_df = features_df.groupBy("origin").agg(
        *[F.sum(name).alias(f"all_{name}") for name in measure_cols]
    )
    history_df = lookup_join(features_df, totals_df, "origin")

    decay, shrinkage = _select_best_hyperparameters(
        history_df.filter(col("origin") > 0)
    )
    forecast = (
        shrinkage
        * _share_of_total(_demand_column_name(decay))
        * col("all_previous_units")
    )
    return history_df.filter(col("origin") == 0).select(
        "stockcode",
        coalesce(forecast, lit(0.0)).alias("forecast_units"),
        "actual_units",
        "previous_units",
    )


def _build_rolling_origin_features(
    order_fact: DataFrame, horizon_days: int
) -> DataFrame:
    """Build one row per product and `origin`. Origin 0 is the final forecast, and n a backtest n periods earlier."""
    periods_df = (
        aged_lines(order_fact)
        .groupBy("stockcode", floor(col("age") / horizon_days).alias("period"))
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(log("quantity")).alias("logs"),
        )
    )
    lag = col("period") - col("origin")

    def decayed_sum(column: str, decay: float) -> Column:
        return F.sum(when(lag > 0, col(column) * F.pow(lit(decay), lag)))

    def estimate_demand(decay: float) -> Column:
        geomean_quantity = exp(
            try_divide(decayed_sum("logs", decay), decayed_sum("lines", decay))
        )
        return (decayed_sum("lines", decay) * geomean_quantity).alias(
            _demand_column_name(decay)
        )

    return (
        periods_df.withColumn("origin", explode(sequence(lit(0), lit(NUM_BACKTESTS))))
        .groupBy("stockcode", "origin")
        .agg(
            bool_or(lag > 0).alias("sold_before"),
            F.sum(when(lag == 0, col("units")).otherwise(0)).alias("actual_units"),
            F.sum(when(lag == 1, col("units")).otherwise(0)).alias("previous_units"),
            *map(estimate_demand, DECAYS),
        )
        .filter("sold_before")
    )


def _demand_column_name(decay: float) -> str:
    return f"demand_{DECAYS.index(decay)}"


def _share_of_total(name: str) -> Column:
    return ratio(col(name), col(f"all_{name}"))


def _select_best_hyperparameters(backtests_df: DataFrame) -> tuple[float, float]:
    param_grid = list(product(DECAYS, SHRINKAGES))
    abs_errors = [
        F.abs(
            _share_of_total("actual_units")
            - shrinkage * _share_of_total(_demand_column_name(decay))
        )
        for decay, shrinkage in param_grid
    ]
    total_errors = [
        error or 0.0 for error in backtests_df.agg(*map(F.sum, abs_errors)).first()
    ]
    return param_grid[total_errors.index(min(total_errors))]
