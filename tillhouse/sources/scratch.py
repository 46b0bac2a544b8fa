"""Intermediate results, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.sources.files import TempFolder
from tillhouse.sources.metering import ObservedDataFrame

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(
        TempFolder(spark, Path(tempfile.gettempdir()).as_uri(), "tillhouse").path
    )
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> TempFolder:
    """Create a temporary folder under the scratch root. It lasts until it is removed or the application ends."""
    return TempFolder(spark, get_scratch_root(spark), purpose)


def _write_and_read(
    spark: SparkSession, rows: DataFrame, folder: TempFolder
) -> DataFrame:
    rows.write.parquet(f"{folder.path}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, so that they are computed only once.

    Besides truncating the lineage, this gives Spark accurate size statistics for deciding whether to broadcast.
    """
    spark = rows.sparkSession
    return _write_and_read(spark, rows, create_scratch_folder(spark, "rows"))


def materialize_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return the values of `aggregates` computed over them."""
    return IterationCheckpointer().advance(rows, **aggregates)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of the `with` block, then delete the files."""
    folder = create_scratch_folder(spark, "staged")
    try:
        yield _write_and_read(spark, rows, folder)
    finally:
        folder.remove()


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, collects its metrics, and then deletes the previous checkpoint."""

    def __init__(self):
        self._folder: TempFolder | None = None

    def advance(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, dict]:
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, "rows"
        )
        observed = ObservedDataFrame(rows, **aggregates)
        checkpoint_df = _write_and_read(rows.sparkSession, observed.rows, self._folder)
        metrics = observed.figures()
        if previous_folder:
            previous_folder.remove()
        return checkpoint_df, metrics
