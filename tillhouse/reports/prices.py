"""Reports on price changes and their effect on sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    date_add,
    date_sub,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillhouse.functions.dates import month_sequence, month_start
from tillhouse.functions.money import ratio, rounded_ratio
from tillhouse.functions.products import product_code
from tillhouse.gold.prices import PriceLookup
from tillhouse.gold.products import (
    get_current_prices,
    current_products,
    get_latest_versions,
)
from tillhouse.operators.history import END_COL, START_COL, is_open
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import filter_top_ranks, with_rank_counts
from tillhouse.reports.sales import (
    cast_to_double,
    filter_dated_lines,
    get_invoice_date_range,
    filter_last_months,
    sum_units_by,
)
from tillhouse.sources.scratch import materialize

# Price band labels that report consumers expect.
ABOVE_AVERAGE = "Above avg value product"
AVERAGE = "Avg value product"
BELOW_AVERAGE = "Below avg value product"


def assign_price_bands(product_dim: DataFrame) -> DataFrame:
    """Assign each current product a price band relative to the mean price, rounded to whole cents."""
    prices = get_current_prices(product_dim)
    mean = prices.select(rounded_ratio(F.sum("current_price"), count("*"), 2)).scalar()
    band = (
        when(col("current_price") > col("avg_unit_price"), ABOVE_AVERAGE)
        .when(col("current_price") < col("avg_unit_price"), BELOW_AVERAGE)
        .otherwise(AVERAGE)
    )
    return cast_to_double(
        prices.withColumn("avg_unit_price", mean).withColumn("product_group", band),
        "avg_unit_price",
    )


def price_band_sales(order_fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Return units sold per price band, with null for bands that have no sales."""
    bands = (
        assign_price_bands(product_dim)
        .join(sum_units_by(order_fact, "stockcode"), "stockcode", "left")
        .groupBy("product_group", "avg_unit_price")
        .agg(F.sum("quantity").alias("sales_by_product_group"))
    )
    all_bands_window = Window.partitionBy("avg_unit_price")
    return bands.select(
        "product_group",
        "avg_unit_price",
        F.sum("sales_by_product_group").over(all_bands_window).alias("total_sales"),
        "sales_by_product_group",
    ).orderBy(desc("sales_by_product_group"), "product_group")


def get_last_month_versions(order_fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Return the versions of products sold in the latest month that are open or were valid on the latest sale date."""
    versions = product_dim.select(
        "stockcode", "description", "unitprice", START_COL, END_COL
    )
    sold_products = (
        filter_last_months(order_fact, 1).select("stockcode", "max_date").distinct()
    )
    is_open_or_effective = is_open() | col("max_date").between(
        col(START_COL), col(END_COL)
    )
    return lookup_join(
        versions, sold_products, "stockcode", "left_semi", where=is_open_or_effective
    ).distinct()


def price_change_rank(
    order_fact: DataFrame, product_dim: DataFrame, ranks: int = 3
) -> DataFrame:
    """Return the products sold in the latest month with the largest price increases.

    Old prices come only from closed versions with the latest end date overall and an unchanged description.
    A missing old price is treated as zero. See `price_drop_rank` for actual price drops.
    """
    versions = materialize(get_last_month_versions(order_fact, product_dim))
    closed = versions.filter(~is_open())
    latest_closed = closed.filter(
        col(END_COL) == closed.select(F.max(END_COL)).scalar()
    )
    old_prices = latest_closed.groupBy("stockcode", "description").agg(
        F.min("unitprice").alias("old_price")
    )
    price_pairs = current_products(versions).join(
        old_prices, ["stockcode", "description"], "left"
    )
    price_diff = col("unitprice") - coalesce("old_price", lit(0))
    return _rank_price_drops(
        price_pairs.select("stockcode", "description", price_diff.alias("drop_diff")),
        ranks,
    )


def price_drop_rank(
    order_fact: DataFrame, product_dim: DataFrame, ranks: int = 3
) -> DataFrame:
    """Return the products sold in the latest month with the largest price drops since the latest sale date."""
    versions = materialize(get_last_month_versions(order_fact, product_dim))
    old_prices = get_latest_versions(versions.filter(~is_open())).select(
        "stockcode", col("unitprice").alias("old_price")
    )
    price_pairs = current_products(versions).join(old_prices, "stockcode")
    drops = price_pairs.select(
        "stockcode",
        "description",
        "old_price",
        col("unitprice").alias("current_price"),
        (col("old_price") - col("unitprice")).alias("drop_diff"),
    )
    return _rank_price_drops(drops.filter(col("drop_diff") > 0), ranks)


def _rank_price_drops(price_diffs: DataFrame, ranks: int) -> DataFrame:
    ranked = filter_top_ranks(price_diffs, "drop_diff", ranks).select(
        "rank", *price_diffs.columns
    )
    return cast_to_double(ranked, "drop_diff").orderBy("rank", "stockcode")


def compute_monthly_price_drops(product_dim: DataFrame, ranks: int = 3) -> DataFrame:
    """Return each month's largest price drops, comparing month-end prices with the previous month-end."""
    months = product_dim.select(
        month_start(START_COL).alias("price_month"), "stockcode"
    ).distinct()
    prev_month_end = date_sub("price_month", 1)
    month_end = F.last_day("price_month")
    price_pairs = PriceLookup(product_dim).with_old_and_new_price(
        months, prev_month_end, month_end
    )
    drops = price_pairs.withColumn(
        "drop_diff", col("old_price") - col("new_price")
    ).filter("drop_diff > 0")
    return filter_top_ranks(drops, "drop_diff", ranks, within=["price_month"]).select(
        "price_month",
        "rank",
        "stockcode",
        "old_price",
        "new_price",
        col("drop_diff").cast("double"),
    )


def sum_units_by_price(order_fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Sum `lines`, `quantity` and `log_quantity` by stock code and unit price on the sale date."""
    daily_sales = (
        filter_dated_lines(order_fact)
        .groupBy("stockcode", "invoice_day")
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("quantity"),
            F.sum(log("quantity")).alias("log_quantity"),
        )
    )
    priced_sales = PriceLookup(product_dim).priced_on(daily_sales, col("invoice_day"))
    sums = [F.sum(name).alias(name) for name in ("lines", "quantity", "log_quantity")]
    return priced_sales.groupBy("stockcode", "unitprice").agg(*sums)


def compute_price_volume_correlation(
    order_fact: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Compute the Pearson and Spearman correlations between average selling price and volume across products."""
    average_price = rounded_ratio(
        F.sum(col("quantity") * col("unitprice")), F.sum("quantity"), 3
    )
    by_product = sum_units_by_price(order_fact, product_dim).groupBy("stockcode")
    measures = materialize(
        by_product.agg(average_price.alias("price"), F.sum("quantity").alias("volume"))
    )

    def mean_rank(measure: str) -> Column:
        return col(f"{measure}_below") + (col(f"{measure}_equal") + 1) / 2

    return with_rank_counts(measures, "price", "volume").agg(
        count("*").alias("products"),
        _safe_corr(col("price"), col("volume")).alias("pearson"),
        _safe_corr(mean_rank("price"), mean_rank("volume")).alias("spearman"),
    )


def _safe_corr(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null for a constant column, where Spark's `corr` would divide by zero."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def compute_price_elasticity(
    order_fact: DataFrame, product_dim: DataFrame, min_lines: int = 30
) -> DataFrame:
    """Estimate elasticity per product code by regressing log quantity on log price with stock code fixed effects."""
    line_count = col("lines")
    window = Window.partitionBy("stockcode")
    mean_log_price = F.sum(line_count * log("unitprice")).over(window) / F.sum(
        line_count
    ).over(window)
    mean_log_quantity = F.sum("log_quantity").over(window) / F.sum(line_count).over(
        window
    )
    demeaned = sum_units_by_price(order_fact, product_dim).select(
        product_code("stockcode").alias("product_code"),
        "lines",
        count("*").over(window).alias("prices"),
        (log("unitprice") - mean_log_price).alias("x"),
        (col("log_quantity") - line_count * mean_log_quantity).alias("summed_y"),
    )
    slope = try_divide(
        F.sum(col("x") * col("summed_y")), F.sum(line_count * col("x") * col("x"))
    )
    estimates = demeaned.groupBy("product_code").agg(
        F.sum(line_count).alias("line_count"),
        slope.alias("elasticity"),
        F.max("prices").alias("prices"),
    )
    return estimates.filter(
        (col("line_count") >= min_lines) & (col("prices") > 1)
    ).drop("prices")


def compute_price_change_sales_lift(
    order_fact: DataFrame, product_dim: DataFrame, days: int = 28
) -> DataFrame:
    """Sum units sold in the `days` before and after each price change, and flag whether the fact table covers both."""
    change_date = col("change_date")
    version_starts = product_dim.select(
        "stockcode", col(START_COL).alias("change_date")
    ).distinct()
    price_pairs = PriceLookup(product_dim).with_old_and_new_price(
        version_starts, date_sub(change_date, 1), change_date
    )
    changes = price_pairs.filter(col("old_price") != col("new_price"))

    # Union price changes with daily sales so that both periods can be computed as window frames per stock code.
    sales = sum_units_by(
        filter_dated_lines(order_fact), "stockcode", "invoice_day"
    ).withColumnRenamed("invoice_day", "change_date")
    window = Window.partitionBy("stockcode").orderBy(unix_date(change_date))
    frames = {
        "units_before": window.rangeBetween(-days, -1),
        "units_after": window.rangeBetween(0, days - 1),
    }
    with_totals = changes.unionByName(sales, allowMissingColumns=True).withColumns(
        {
            name: coalesce(F.sum("quantity").over(frame), lit(0))
            for name, frame in frames.items()
        }
    )
    first_day, last_day = get_invoice_date_range(order_fact)
    is_complete = (date_sub(change_date, days) >= first_day) & (
        date_add(change_date, days - 1) <= last_day
    )
    sales_lift = with_totals.filter(isnotnull("new_price")).drop("quantity")
    return sales_lift.withColumn("complete", coalesce(is_complete, lit(False)))


def compute_monthly_price_index(
    order_fact: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Compute a chained Laspeyres index. Each link values the previous month's quantities at both months' prices."""
    monthly_sales = sum_units_by(
        filter_dated_lines(order_fact), "stockcode", "invoice_month"
    )
    baskets = PriceLookup(product_dim).with_old_and_new_price(
        monthly_sales.withColumn("price_month", add_months("invoice_month", 1)),
        F.last_day("invoice_month"),
        F.last_day("price_month"),
    )
    link = ratio(
        F.sum(col("quantity") * col("new_price")),
        F.sum(col("quantity") * col("old_price")),
    )
    links = baskets.groupBy("price_month").agg(
        count("*").alias("products"), link.alias("link")
    )

    month_range = month_sequence(F.min("invoicedate"), F.max("invoicedate"))
    month_spine = order_fact.select(month_range.alias("span")).select(
        explode("span").alias("price_month")
    )
    monthly_links = month_spine.join(links, "price_month", "left").fillna(
        {"products": 0, "link": 1.0}
    )
    chain = monthly_links.agg(
        sort_array(collect_list(struct(*monthly_links.columns))).alias("chain")
    )
    links_to_date = F.slice(col("chain.link"), 1, col("place") + 1)
    price_index = aggregate(links_to_date, lit(100.0), lambda acc, x: acc * x)
    return chain.select("chain", posexplode("chain").alias("place", "month")).select(
        "month.*", price_index.alias("price_index")
    )
