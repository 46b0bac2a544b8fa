"""Collect metrics while a DataFrame is written to a sink, without an extra pass over the data."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation


class ObservedDataFrame:
    """Collects aggregate metrics on a DataFrame. Run an action that consumes all of `rows`, then call `figures`."""

    def __init__(self, source: DataFrame, /, **aggregates: Column):
        self._source = source
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self._observation = Observation()
        self.rows = source.observe(self._observation, *self._aggregates)

    def figures(self) -> dict:
        # Spark prunes empty plan branches along with their observations, so fall back to aggregating the source.
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            metrics = None
        return metrics or self._source.agg(*self._aggregates).first().asDict()
