"""Run the warehouse's jobs, streams and queries from the command line."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse import catalog
from tillhouse.bronze.jobs import deliver_lines, ingest_lines
from tillhouse.bronze.landing import parse_date_from_file_name, read_landing_lines
from tillhouse.gold.jobs import import_table, refresh_customers, roll_back_products
from tillhouse.plans.nightly import JOBS, select_nightly_jobs, run_jobs
from tillhouse.plans.streams import STREAMS
from tillhouse.session import build_session
from tillhouse.sources.extract import GOLD_TABLES
from tillhouse.sources.warehouse import Layers, ValidationRules, Warehouse
from tillhouse.streaming.batches import catch_up

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.command(options)


def _run(options: Namespace) -> None:
    """Run the nightly loads and reports, or only the named jobs."""
    job_names = options.job or select_nightly_jobs(
        options.park_orders, options.incremental_orders
    )
    for name, result in run_jobs(_build_warehouse(options), job_names).items():
        if isinstance(result, DataFrame):
            print(name)
            _show(result)


def _stream(options: Namespace) -> None:
    """Run a stream until all available bronze data is processed, or keep it running."""
    writer = STREAMS[options.name](_build_warehouse(options))
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        catch_up(writer)


def _ingest(options: Namespace) -> None:
    """Parse landed CSV files by their own headers, and quarantine malformed lines."""
    warehouse = _build_warehouse(options)
    lines = read_landing_lines(warehouse.spark, options.folder)
    if options.deliver or options.deliver_as:
        deliver_lines(
            warehouse,
            lines,
            (
                lit(options.deliver_as)
                if options.deliver_as
                else parse_date_from_file_name()
            ),
        )
    else:
        ingest_lines(warehouse, lines)


def _import(options: Namespace) -> None:
    """Initialize a gold table from existing Parquet files."""
    import_table(_build_warehouse(options).gold_tables()[options.table], options.folder)


def _refresh(options: Namespace) -> None:
    """Refresh stored country codes and regions from the country reference."""
    _show(
        refresh_customers(_build_warehouse(options), options.run_date)
        .groupBy("status")
        .count()
    )


def _rollback(options: Namespace) -> None:
    """Roll back the product loads after a given date."""
    roll_back_products(_build_warehouse(options), options.last_good_day, options.replay)


def _superseded(options: Namespace) -> None:
    """List the gold folders that recent versions no longer reference, for a retention job to remove."""
    for table in _build_warehouse(options).gold_tables().values():
        for folder in table.superseded_folders(options.keep):
            print(folder)


def _sql(options: Namespace) -> None:
    """Query customer_dim, product_dim and order_fact with Spark SQL."""
    warehouse = _build_warehouse(options)
    warehouse.create_views()
    _show(warehouse.spark.sql(options.statement))


def _query(options: Namespace) -> None:
    """Run a query on an extract or a warehouse, and show or save its result."""
    result = catalog.get_all_queries()[options.name](_get_session(), options.extract)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _list(_options: Namespace) -> None:
    """List all queries with their summaries."""
    for name, query in catalog.get_all_queries().items():
        print(f"{name}: {catalog.get_query_summary(query)}")


def _describe(options: Namespace) -> None:
    """Describe what a query does and returns."""
    print(inspect.getdoc(catalog.get_all_queries()[options.name]))


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_warehouse(options: Namespace) -> Warehouse:
    args = vars(options)
    path_overrides = {
        layer.name: args[layer.name] for layer in fields(Layers) if args[layer.name]
    }
    rules = ValidationRules(
        **{
            rule.name: args[rule.name]
            for rule in fields(ValidationRules)
            if rule.name in args
        }
    )
    layers = Layers.under(options.root, **path_overrides)
    return Warehouse(
        _get_session(), layers, rules, args.get("delivered"), options.quoted_line_breaks
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument("root", help="the folder that holds the layers")
    for layer in fields(Layers):
        warehouse_parser.add_argument(
            f"--{layer.name}", metavar="PATH", help="if it lies elsewhere"
        )
    warehouse_parser.add_argument(
        "--quoted-line-breaks",
        action="store_true",
        help="bronze rows may span several lines",
    )

    run_parser = add_command("run", _run, warehouse_parser)
    run_parser.add_argument(
        "--job",
        action="append",
        choices=JOBS,
        metavar="NAME",
        help="repeatable; one of %(choices)s",
    )
    run_parser.add_argument(
        "--delivered", metavar="DAY", help="the delivery date of files that carry none"
    )
    run_parser.add_argument(
        "--customer-id-pattern",
        metavar="REGEX",
        help="drop customers whose id does not match",
    )
    run_parser.add_argument(
        "--strict-products",
        action="store_true",
        help="drop odd codes and bad prices first",
    )
    run_parser.add_argument(
        "--drop-invoice-conflicts",
        action="store_true",
        help="quarantine invoices of several customers",
    )
    run_parser.add_argument(
        "--stamp-changes-only",
        action="store_true",
        help="update dates follow real changes",
    )
    run_parser.add_argument(
        "--replace-same-day",
        action="store_true",
        help="a product's last change of a day counts",
    )
    run_parser.add_argument(
        "--park-orders",
        action="store_true",
        help="keep early orders until they can be loaded",
    )
    run_parser.add_argument(
        "--incremental-orders",
        action="store_true",
        help="a line counts once, however late it returns",
    )
    run_parser.add_argument(
        "--replace-orders", action="store_true", help="orders replace their stored rows"
    )

    stream_parser = add_command("stream", _stream, warehouse_parser)
    stream_parser.add_argument(
        "name", choices=STREAMS, metavar="name", help="one of %(choices)s"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes', say",
    )

    ingest_parser = add_command("ingest", _ingest, warehouse_parser)
    ingest_parser.add_argument("folder", help="with one subfolder per feed")
    ingest_parser.add_argument(
        "--deliver", action="store_true", help="hand FEED/DAY/ files to the next load"
    )
    ingest_parser.add_argument(
        "--deliver-as",
        metavar="DAY",
        type=date.fromisoformat,
        help="the same, for one given day",
    )

    import_parser = add_command("import", _import, warehouse_parser)
    import_parser.add_argument("table", choices=GOLD_TABLES)
    import_parser.add_argument("folder")
    add_command("refresh", _refresh, warehouse_parser).add_argument(
        "run_date", type=date.fromisoformat
    )
    rollback_parser = add_command("rollback", _rollback, warehouse_parser)
    rollback_parser.add_argument("last_good_day", type=date.fromisoformat)
    rollback_parser.add_argument(
        "--replay",
        action="store_true",
        help="let the next load apply the undone days again",
    )
    add_command("superseded", _superseded, warehouse_parser).add_argument(
        "--keep", type=int, default=24, metavar="VERSIONS"
    )
    add_command("sql", _sql, warehouse_parser).add_argument("statement")

    query_name_parser = ArgumentParser(add_help=False)
    query_name_parser.add_argument(
        "name",
        choices=catalog.get_all_queries(),
        metavar="name",
        help="see the list command",
    )
    query_parser = add_command("query", _query, query_name_parser)
    query_parser.add_argument(
        "extract", help="the folder of an extract, or the root of a warehouse"
    )
    query_parser.add_argument(
        "--output",
        metavar="PATH",
        help="a new folder to write the result to, as Parquet",
    )
    add_command("list", _list)
    add_command("describe", _describe, query_name_parser)
    return parser
