"""Helpers for running Python functions on Arrow batches inside Spark tasks, with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.sources.files import create_file
from tillhouse.sources.scratch import create_scratch_folder

PACKAGE_DIR = Path(__file__).resolve().parents[1]
ARCHIVE_NAME = f"{PACKAGE_DIR.name}-tasks.zip"
MAX_SLICE_BYTES = 1 << 19
OUTPUT_ROWS = 4096

_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    with _ship_lock:
        # If the package was imported from an archive, the executors already have that archive.
        if not PACKAGE_DIR.is_dir() or any(
            file.endswith(ARCHIVE_NAME) for file in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = f"{create_scratch_folder(spark, 'code').path}/{ARCHIVE_NAME}"
        create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def iter_slices(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield consecutive slices of at most `MAX_SLICE_BYTES`. An oversized row is yielded as its own slice."""
    if len(batch) > 1 and batch.nbytes > MAX_SLICE_BYTES:
        middle = len(batch) // 2
        yield from iter_slices(batch.slice(0, middle))
        yield from iter_slices(batch.slice(middle))
    elif len(batch):
        yield batch


def make_batch_udf(
    spark: SparkSession, function: Callable[[list], list], returns: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps a list of values to one result each, of DDL type `returns`."""
    ship_package(spark)
    spark_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch):
                yield pa.array(function(chunk.to_pylist()), arrow_type)

    return arrow_udf(apply, spark_type)


def make_scalar_udf(
    spark: SparkSession, function: Callable, returns: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `function` to each value."""
    return make_batch_udf(
        spark, lambda values: [function(value) for value in values], returns
    )


def per_group(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[list[dict]], Iterable[dict]],
    returns: str,
) -> DataFrame:
    """Apply `function` to the rows of each group. The caller must bound the group size.

    Unlike `applyInArrow`, this sends multiple groups per batch, which reduces overhead when most groups are small.
    """
    ship_package(rows.sparkSession)
    schema = to_arrow_schema(DataType.fromDDL(returns))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for chunk in iter_slices(batch)
            for record in chunk.to_pylist()
        )
        results = (
            result
            for _, group in groupby(records, itemgetter(*keys))
            for result in function(list(group))
        )
        while output := list(islice(results, OUTPUT_ROWS)):
            yield pa.RecordBatch.from_pylist(output, schema)

    return (
        rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(apply, returns)
    )
