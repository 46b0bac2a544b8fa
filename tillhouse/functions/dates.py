"""Date arithmetic on timestamps without a time zone.

Spark's `date_trunc`, `unix_timestamp` and `timestampdiff` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These functions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    make_dt_interval,
    minute,
    month,
    sequence,
    to_date,
    trunc,
    unix_date,
    year,
)

MINUTES_PER_DAY = 24 * 60


def month_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return the first day of each month from the month of `start` to the month of `end`, inclusive."""
    return sequence(month_start(start), month_start(end), expr("interval 1 month"))


def month_index(timestamp: Column | str) -> Column:
    """Return the number of calendar months since January of year 0."""
    return year(timestamp) * 12 + month(timestamp) - 1


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return month_index(end) - month_index(start)


def at_hour(day: Column | str, hour: Column | str) -> Column:
    return to_date(day).cast("timestamp_ntz") + make_dt_interval(hours=hour)


def hour_start(timestamp: Column | str) -> Column:
    return at_hour(timestamp, F.hour(timestamp))


def epoch_minutes(timestamp: Column | str) -> Column:
    """Return whole minutes since the Unix epoch, for time differences and window range frames."""
    return (
        unix_date(to_date(timestamp)).cast("bigint") * MINUTES_PER_DAY
        + F.hour(timestamp) * 60
        + minute(timestamp)
    )
