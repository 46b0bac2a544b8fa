"""Batch job registry and runner. The nightly run consists of six loads and four scheduled reports."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.bronze import jobs as bronze
from tillhouse.gold import jobs as gold
from tillhouse.gold.incremental import load_orders_incrementally
from tillhouse.reports import jobs as reports
from tillhouse.schemas import CUSTOMER_FEED, FEEDS, ORDER_FEED, PRODUCT_FEED, Feed
from tillhouse.session import run_concurrently
from tillhouse.silver import jobs as silver
from tillhouse.silver.parking import park_and_release
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """A job's callable and its upstream dependencies, which must succeed first if they are part of the same run."""

    run: Callable[[Warehouse], object]
    needs: tuple[str, ...] = ()


def _bronze_job(
    job: Callable[[Warehouse, DataFrame], object], feed: Feed
) -> Callable[[Warehouse], object]:
    return lambda warehouse: job(warehouse, warehouse.bronze(feed).read())


def _silver_job(
    job: Callable[[Warehouse, DataFrame], object], feed: Feed
) -> Callable[[Warehouse], object]:
    return lambda warehouse: job(warehouse, warehouse.read_silver(feed))


def _quarantine_all_malformed(warehouse: Warehouse) -> dict:
    """Quarantine malformed rows from all feeds. Batch loads do this for their own files; streams only skip such rows."""
    return {
        feed.name: silver.quarantine_malformed(
            warehouse, feed, warehouse.bronze(feed).scan()
        )
        for feed in FEEDS
    }


ORDER_DEPENDENCIES = ("customer_gold_load", "product_gold_load", "order_parking")
LOAD_JOBS = {
    "customer_silver_load": Job(silver.load_customers),
    "customer_gold_load": Job(gold.load_customers, ("customer_silver_load",)),
    "product_silver_load": Job(silver.load_products),
    "product_gold_load": Job(gold.load_products, ("product_silver_load",)),
    "order_silver_load": Job(silver.load_orders, ORDER_DEPENDENCIES),
    "order_gold_load": Job(gold.load_orders, ("order_silver_load",)),
}
FACT_LOAD_NAMES = ("order_gold_load", "order_incremental_load")
REPORT_JOBS = {
    "top_countries": Job(reports.write_top_countries, ("customer_gold_load",)),
    "revenue_by_country": Job(
        reports.write_revenue_by_country, (*LOAD_JOBS, *FACT_LOAD_NAMES)
    ),
    "price_band_sales": Job(
        reports.write_price_band_sales, ("product_gold_load", *FACT_LOAD_NAMES)
    ),
    "price_change_rank": Job(
        reports.write_price_change_rank, ("product_gold_load", *FACT_LOAD_NAMES)
    ),
}
ON_DEMAND_JOBS = {
    "order_parking": Job(park_and_release, ("customer_gold_load", "product_gold_load")),
    "order_incremental_load": Job(load_orders_incrementally, ORDER_DEPENDENCIES),
    "malformed_row_quarantine": Job(_quarantine_all_malformed),
    "price_drop_rank": Job(
        reports.write_price_drop_rank, ("product_gold_load", *FACT_LOAD_NAMES)
    ),
    "buyer_summaries": Job(reports.publish_buyer_summaries, FACT_LOAD_NAMES),
    "country_reference_load": Job(bronze.load_countries),
    "customer_quarantine": Job(_bronze_job(silver.quarantine_customers, CUSTOMER_FEED)),
    "product_quarantine": Job(_bronze_job(silver.quarantine_products, PRODUCT_FEED)),
    "order_quarantine": Job(
        _bronze_job(silver.quarantine_orders, ORDER_FEED),
        ("customer_gold_load", "product_gold_load"),
    ),
    "customer_country_history": Job(
        _silver_job(gold.publish_country_history, CUSTOMER_FEED),
        ("customer_silver_load",),
    ),
    "product_history_repair": Job(gold.repair_products, ("product_gold_load",)),
}
JOBS = LOAD_JOBS | REPORT_JOBS | ON_DEMAND_JOBS
NIGHTLY_JOB_NAMES = (*LOAD_JOBS, *REPORT_JOBS)


def select_nightly_jobs(
    park_orders: bool = False, incremental_orders: bool = False
) -> list[str]:
    """Return the nightly job names, optionally adding parking or replacing both order loads with the incremental load."""
    excluded = ("order_silver_load", "order_gold_load") if incremental_orders else ()
    optional_jobs = {
        "order_parking": park_orders,
        "order_incremental_load": incremental_orders,
    }
    return [
        *(name for name in NIGHTLY_JOB_NAMES if name not in excluded),
        *filter(optional_jobs.get, optional_jobs),
    ]


def run_jobs(
    warehouse: Warehouse, job_names: Collection[str] = NIGHTLY_JOB_NAMES
) -> dict[str, object]:
    """Run only the named jobs, in dependency order, and return their results by name.

    If a job fails, its downstream jobs are skipped. All other jobs still run, and then the first error is raised.
    """
    pending = {
        name: set(JOBS[name].needs).intersection(job_names) for name in job_names
    }
    results: dict[str, object] = {}
    errors: list[Exception] = []

    def run_job(name: str) -> None:
        try:
            results[name] = JOBS[name].run(warehouse)
            log.info(
                "%s %s",
                name,
                "found nothing new" if results[name] is None else "finished",
            )
        except Exception as error:
            log.error("%s failed: %s", name, error)
            errors.append(error)

    while ready := [
        name for name, dependencies in pending.items() if dependencies <= results.keys()
    ]:
        run_concurrently(warehouse.spark, [partial(run_job, name) for name in ready])
        pending = {
            name: dependencies
            for name, dependencies in pending.items()
            if name not in ready
        }
    if errors:
        errors[0].add_note(f"Jobs not run: {', '.join(pending) or 'none'}")
        raise errors[0]
    return results
