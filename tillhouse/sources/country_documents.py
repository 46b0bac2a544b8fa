"""Read the saved country service response. Jobs never call the service, so loads do not depend on its availability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json

from tillhouse.schemas import COUNTRY_DOCS


def read_country_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one `doc` per row from a Parquet table or a `.json` file containing an array of documents."""
    if not path.endswith(".json"):
        return spark.read.schema(COUNTRY_DOCS).parquet(path)
    documents = from_json("value", "array<string>", {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=True).select(explode(documents).alias("doc"))
