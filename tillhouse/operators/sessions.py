"""Event sessionization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, when

from tillhouse.functions.dates import epoch_minutes
from tillhouse.operators.joins import lookup_join


def with_session_start(
    events: DataFrame, key: str, time_col: str, gap_minutes: int
) -> DataFrame:
    """Add `session_start`. A key's session ends after more than `gap_minutes` of inactivity.

    Events in the same `gap_minutes`-wide time bucket always share a session, so only buckets are sorted per key.
    This keeps a hot key's events distributed across tasks, whereas `session_window` would sort them in one task.
    """
    bucketed = events.withColumn("_slot", floor(epoch_minutes(time_col) / gap_minutes))
    buckets = bucketed.groupBy(key, "_slot").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    is_same_session = (
        epoch_minutes("first") - lag(epoch_minutes("last")).over(window) <= gap_minutes
    )
    boundaries = buckets.withColumn(
        "opened", when(is_same_session, None).otherwise(col("first"))
    )
    session_starts = boundaries.select(
        key, "_slot", F.max("opened").over(window).alias("session_start")
    )
    return lookup_join(bucketed, session_starts, [key, "_slot"]).drop("_slot")
