"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import COUNTRY_DOCS, LANDING_LINES, Feed
from tillhouse.sources.extract import FEED_TABLES, GOLD_TABLES
from tillhouse.sources.warehouse import Warehouse

TABLES = {
    **{table: feed.schema for feed, table in FEED_TABLES.items()},
    **GOLD_TABLES,
    "landing_lines": LANDING_LINES,
    "country_docs": COUNTRY_DOCS,
}
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def make_arrow_table(schema: str, values: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from row tuples. Dates, timestamps and decimals may be passed as strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*values, strict=True)) or [()] * len(arrow_schema)
    return pa.table(
        [
            pa.array(column).cast(field.type)
            for column, field in zip(columns, arrow_schema, strict=True)
        ],
        arrow_schema,
    )


def make_df(schema: str, *values: tuple) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, values), schema
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with dates, timestamps and decimals cast to strings."""
    columns_to_cast = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("date", "timestamp", "decimal"))
    ]
    cast_df = df.withColumns(
        {name: df[name].cast("string") for name in columns_to_cast}
    )
    return sorted(map(tuple, cast_df.collect()), key=_nulls_first_key)


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted `explain` plan. Capturing stdout would interleave the plans of concurrent queries."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffles_with_column(column: str, *plans: str) -> int:
    """Count the shuffles in `plans` whose input includes `column`."""
    shuffles = [section for plan in plans for section in plan.split(") Exchange\n")[1:]]
    return sum(f"{column}#" in shuffle.splitlines()[0] for shuffle in shuffles)


@contextmanager
def watching_plans(inspect: Callable[[str], None]) -> Iterator[None]:
    """Call `inspect` with the plan of each DataFrame written, collected or counted inside the block, in any thread."""

    def wrap_action(action: Callable) -> Callable:
        def wrapper(df_or_writer: DataFrame | DataFrameWriter, *args, **kwargs):
            inspect(
                get_query_plan(
                    df_or_writer._df
                    if isinstance(df_or_writer, DataFrameWriter)
                    else df_or_writer
                )
            )
            return action(df_or_writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in {
            DataFrameWriter: ["save", "parquet"],
            ClassicDataFrame: ["collect", "count"],
        }.items():
            for name in method_names:
                patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def deliver(
    warehouse: Warehouse,
    feed: Feed,
    partition_value: str,
    *lines: str,
    name: str = "part",
) -> Path:
    """Write a CSV file with the feed's header to the given bronze delivery partition."""
    path = Path(
        warehouse.bronze(feed).path,
        f"{feed.stamp}={partition_value.replace(':', '%3A')}",
        f"{name}.csv",
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(feed.fields), *lines, ""]), encoding="utf-8")
    return path


@contextmanager
def side_by_side(
    actions: Mapping[Hashable, Callable],
) -> Iterator[dict[Hashable, Future]]:
    """Run the actions concurrently in a thread pool. On small data a single query leaves most cores idle."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {key: pool.submit(action) for key, action in actions.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def connect_duckdb(extract_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the extract's tables registered as views."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{extract_dir}/{table}.parquet'"
        )
    return connection


class Result(NamedTuple):
    dtypes: list[tuple[str, str]]
    rows: list[tuple]

    @classmethod
    def of(cls, df: DataFrame) -> "Result":
        return cls(df.dtypes, df.collect())

    @classmethod
    def of_sql(cls, connection: duckdb.DuckDBPyConnection, sql: str) -> "Result":
        relation = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in relation.types
        ]
        return cls(list(zip(relation.columns, types, strict=True)), relation.fetchall())


def assert_same_result(found: Result, expected: Result) -> None:
    """Assert that both results have the same column names, types and rows."""
    assert found.dtypes == expected.dtypes
    assert_same_rows(found.rows, expected.rows)


def assert_same_rows(found: list[tuple], expected: list[tuple]) -> None:
    for found_row, expected_row in zip(
        sorted(found, key=_floats_last_key), sorted(expected, key=_floats_last_key)
    ):
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{tuple(found_row)} != {expected_row}"
    assert len(found) == len(expected)


def _nulls_first_key(row: Iterable) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _floats_last_key(row: tuple) -> list[tuple]:
    return _nulls_first_key(
        None if isinstance(value, float) else value for value in row
    ) + _nulls_first_key(row)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
