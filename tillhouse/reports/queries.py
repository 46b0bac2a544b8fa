"""Report queries that run against an extract."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.countries import build_country_reference
from tillhouse.reports import customers, jobs, prices, products, returns, revenue
from tillhouse.schemas import CUSTOMER_FEED, ORDER_FEED
from tillhouse.silver.customers import cleanse_customers
from tillhouse.silver.orders import deduplicate_lines, is_sale
from tillhouse.sources.extract import GOLD_TABLES, open_extract


def top_countries(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report the top ten countries by customer count, including ties.

    Returns one row per country among the ten highest counts. Also writes the result as CSV.
    """
    return jobs.write_top_countries(
        open_extract(spark, extract_dir).warehouse(gold=["customer_dim"])
    )


def revenue_by_country(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report each country's revenue at current prices and its share of the total.

    Returns one row per country with sales. Lines without a current price or a known customer are excluded. Also writes
    the result as CSV, sorted by share descending.
    """
    return jobs.write_revenue_by_country(
        open_extract(spark, extract_dir).warehouse(gold=GOLD_TABLES)
    )


def price_band_sales(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report units sold for products priced above, at and below the average.

    Returns one row per non-empty band. The average covers all current products, sold or not, in whole cents. Also
    writes the result as CSV, sorted by units sold descending.
    """
    return jobs.write_price_band_sales(
        open_extract(spark, extract_dir).warehouse(gold=["product_dim", "order_fact"])
    )


def price_change_rank(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report the three largest price differences (current minus old) among last month's products.

    Returns one row per product in the top three ranks, including ties. Despite its name, `drop_diff` is positive for a
    price increase, and equals the current price when there is no old price. Also writes the result as CSV.
    """
    return jobs.write_price_change_rank(
        open_extract(spark, extract_dir).warehouse(gold=["product_dim", "order_fact"])
    )


def price_drop_rank(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report the three largest actual price drops among last month's products.

    Returns one row per product in the top three ranks, including ties. `old_price` is the price in effect on the latest
    invoice date. Also writes the result as CSV.
    """
    return jobs.write_price_drop_rank(
        open_extract(spark, extract_dir).warehouse(gold=["product_dim", "order_fact"])
    )


def customers_per_country(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Count customers per country, including countries outside the top ten.

    A customer with multiple dimension rows is counted once, under its maximum `country` value.
    """
    return customers.customers_per_country(
        open_extract(spark, extract_dir).customer_dim
    )


def product_price_bands(spark: SparkSession, extract_dir: str) -> DataFrame:
    """List the products priced above, at and below the average, as detail for the price band report.

    Returns one row per current product.
    """
    return prices.assign_price_bands(open_extract(spark, extract_dir).product_dim)


def last_month_price_versions(spark: SparkSession, extract_dir: str) -> DataFrame:
    """List the current and old versions of last month's products, which the two price rankings compare.

    Returns one row per version that is open, or that started on or before the latest invoice date and ended on or
    after it.
    """
    extract = open_extract(spark, extract_dir)
    return prices.get_last_month_versions(extract.order_fact, extract.product_dim)


def customer_rfm_scores(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    Returns one row per buyer of a current product. Scores are quintiles over all buyers; 5 is best, and ties get the
    same score.
    """
    extract = open_extract(spark, extract_dir)
    return customers.compute_rfm_scores(extract.order_fact, extract.product_dim)


def customer_cohort_retention(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report retention for each monthly cohort of first-time buyers.

    Returns one row per cohort and month since first purchase through the end of the data, including months with no
    returning buyers.
    """
    return customers.compute_cohort_retention(
        open_extract(spark, extract_dir).order_fact
    )


def revenue_by_customer(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report each customer's revenue and rank within their country.

    Returns one row per known customer with sales. Revenue is at current prices and rounded to cents, so it reconciles
    with the country report.
    """
    extract = open_extract(spark, extract_dir)
    return revenue.compute_revenue_by_customer(
        extract.order_fact, extract.product_dim, extract.customer_dim
    )


def revenue_rollup(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Sum revenue and count buyers by country, region and month, with subtotals.

    `level` is country, region or total, and a null `invoice_month` means all months. Buyers and invoices are exact
    distinct counts at every level.
    """
    extract = open_extract(spark, extract_dir)
    return revenue.compute_revenue_rollup(
        extract.order_fact, extract.product_dim, extract.customer_dim
    )


def daily_revenue_trend(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report each country's daily revenue with rolling and year-to-date totals.

    Returns one row per country and calendar day. Days without sales are zero-filled so that charts and rolling totals
    have no gaps.
    """
    extract = open_extract(spark, extract_dir)
    return revenue.compute_daily_revenue_trend(
        extract.order_fact, extract.product_dim, extract.customer_dim
    )


def order_lines_priced_as_of(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Price each stored order line using the product version in effect on its invoice date.

    Returns one row per line, even if versions overlap. Price and revenue are null if the line has no date or no version
    covers that date.
    """
    extract = open_extract(spark, extract_dir)
    return revenue.price_lines_as_of(extract.order_fact, extract.product_dim)


def revenue_restatement(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compare revenue at current prices with revenue at invoice-date prices.

    Returns one row per month and country, covering the lines that have both prices. A positive `difference` means that
    current prices overstate historical revenue.
    """
    extract = open_extract(spark, extract_dir)
    return revenue.compute_revenue_restatement(
        extract.order_fact, extract.product_dim, extract.customer_dim
    )


def approx_invoice_value_quantiles(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of invoice value per country.

    Returns one row per country, with an exact invoice count. The quantiles are actual invoice values at current prices.
    """
    extract = open_extract(spark, extract_dir)
    return revenue.compute_invoice_value_quantiles(
        extract.order_fact, extract.product_dim, extract.customer_dim
    )


def monthly_price_drops(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Rank the three largest price drops in each month.

    Returns one row per month and product in the top three ranks, including ties. Drops reversed within the same month
    are excluded.
    """
    return prices.compute_monthly_price_drops(
        open_extract(spark, extract_dir).product_dim
    )


def price_volume_correlation(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute the correlation between products' average selling price and sales volume.

    Returns a single row with the Pearson and Spearman coefficients, which are null if price or volume is constant.
    """
    extract = open_extract(spark, extract_dir)
    return prices.compute_price_volume_correlation(
        extract.order_fact, extract.product_dim
    )


def price_elasticity(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product code.

    Returns one row per product code with at least 30 lines and a price change. An `elasticity` of -2 means 2% more
    units per line for a 1% price decrease.
    """
    extract = open_extract(spark, extract_dir)
    return prices.compute_price_elasticity(extract.order_fact, extract.product_dim)


def price_change_sales_lift(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compare units sold in the four weeks before and after each price change.

    Returns one row per product and change. Only `complete` rows are comparable; the others have less than eight weeks
    of data.
    """
    extract = open_extract(spark, extract_dir)
    return prices.compute_price_change_sales_lift(
        extract.order_fact, extract.product_dim
    )


def monthly_price_index(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compute a monthly chained price index for the catalogue.

    Returns one row per month, starting at 100. A month's `link` is the cost of the previous month's sales at this
    month's prices, divided by their cost at the previous month's prices.
    """
    extract = open_extract(spark, extract_dir)
    return prices.compute_monthly_price_index(extract.order_fact, extract.product_dim)


def category_revenue(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Categorize the stored catalogue and aggregate sales by category.

    Returns one row per product code and category, with revenue at current prices. Unsold products are included with 0.
    """
    extract = open_extract(spark, extract_dir)
    return products.compute_category_revenue(extract.order_fact, extract.product_dim)


def top_products_per_country(spark: SparkSession, extract_dir: str) -> DataFrame:
    """List the top three products by revenue for each country and month.

    Returns one row per country, month and product in the top three ranks, including ties. Revenue is at current prices.
    """
    extract = open_extract(spark, extract_dir)
    return products.rank_top_products_per_country(
        extract.order_fact, extract.product_dim, extract.customer_dim
    )


def last_month_product_sales(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Compare each product's sales in the last month with the same days of the previous month.

    Returns one row per product sold in either period. The last month is usually incomplete, so the previous month is
    truncated to the same day. `growth` is null if there were no sales in the earlier period.
    """
    return products.compute_last_month_product_sales(
        open_extract(spark, extract_dir).order_fact
    )


def product_abc_classes(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Classify all current products as A, B or C by cumulative revenue share.

    Returns one row per product, ranked by revenue at current prices. Class A covers the first 80% of revenue, and
    class B the next 15%.
    """
    extract = open_extract(spark, extract_dir)
    return products.assign_abc_classes(extract.order_fact, extract.product_dim)


def approx_active_customers(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Publish monthly buyer sketches per product and use them to estimate one- and three-month distinct buyers.

    Returns one row per product and month with sales. Distinct counts are not additive, but sketches can be merged, so
    longer ranges do not require rescanning the fact table.
    """
    summary_table = jobs.publish_buyer_summaries(
        open_extract(spark, extract_dir).warehouse(gold=["order_fact"])
    )
    return products.active_customers(summary_table.read())


def returns_matched_to_sales(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Match each return to the customer's most recent prior purchase of that product.

    The result has one row per return, with units as a positive number. The sale columns are null if the feed has no
    matching sale.
    """
    return returns.match_returns(open_extract(spark, extract_dir).feed(ORDER_FEED))


def net_sales_after_returns(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Report each product's monthly sales net of returns.

    The result has one row per current product and month. A return is attributed to the month in which it was made, so
    `net_revenue` can be negative.
    """
    extract = open_extract(spark, extract_dir)
    return returns.compute_net_sales(
        extract.feed(ORDER_FEED), extract.customer_dim, extract.product_dim
    )
