"""Production settings and input table loading for the corpus operators."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.url_filter import ALLOW, BLOCK
from tillhouse.session import apply_job_defaults

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
# Spark's default batch sizes assume narrow rows. Full documents need smaller batches in both the JVM and Python.
BATCH_DEFAULTS = {
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def tokenizer_path(folder: str | None = None) -> str:
    """Return the path to the production tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def prepare_session(spark: SparkSession) -> None:
    """Apply the job defaults and `BATCH_DEFAULTS` without overriding existing session settings."""
    apply_job_defaults(spark)
    for key, value in BATCH_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Apply the session defaults and read `{name}.parquet` from a corpus folder."""
    prepare_session(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")
