"""Point-in-time product price lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from tillhouse.operators.history import START_COL, resolve_effective_periods
from tillhouse.operators.joins import lookup_join, get_states_as_of
from tillhouse.sources.scratch import materialize


class PriceLookup:
    """As-of price lookup over non-overlapping effective periods per stock code.

    Each distinct (stock code, date) pair is priced once, then equi-joined back to the input rows. This avoids join
    fan-out on hot keys: each line matches at most one price, and a long history adds only its own periods to the cost.
    """

    def __init__(self, product_dim: DataFrame):
        self._periods = resolve_effective_periods(product_dim, "stockcode", "unitprice")

    def priced_on(
        self, df: DataFrame, date_col: Column, how: str = "inner"
    ) -> DataFrame:
        """Add the `eff_start_date` and `unitprice` of the version effective on each row's `date_col`."""
        return _with_price(df, date_col, self.quotes(df, date_col), how)

    def with_old_and_new_price(
        self, df: DataFrame, old_date_col: Column, new_date_col: Column
    ) -> DataFrame:
        """Add `old_price` and `new_price`, keeping only rows whose stock code has a price on both dates."""
        prices_df = materialize(
            self.quotes(df, explode(array(old_date_col, new_date_col))).drop(START_COL)
        )
        for name, date_col in {
            "old_price": old_date_col,
            "new_price": new_date_col,
        }.items():
            df = _with_price(
                df, date_col, prices_df.withColumnRenamed("unitprice", name), "inner"
            )
        return df

    def quotes(self, df: DataFrame, date_col: Column) -> DataFrame:
        """Return one price per stock code and `price_day` in `df`, omitting pairs with no effective version."""
        keys_df = df.select("stockcode", date_col.alias("price_day"))
        as_of_df = get_states_as_of(
            keys_df, self._periods, ["stockcode"], "price_day", "from_day"
        )
        return as_of_df.filter(col("price_day") < col("to_day")).select(
            "stockcode", "price_day", START_COL, "unitprice"
        )


def _with_price(
    df: DataFrame, date_col: Column, prices_df: DataFrame, how: str
) -> DataFrame:
    return lookup_join(
        df.withColumn("price_day", date_col), prices_df, ["stockcode", "price_day"], how
    ).drop("price_day")
