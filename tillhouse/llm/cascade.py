"""A cascade of filter rules in pure Spark SQL, ordered to reject the most rows at the lowest cost.

Rules depend on *signals*, which are computed from the text or from other signals. Signals are evaluated lazily:
at most once per row, and only when the row reaches a rule that needs them.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    isnull,
    lit,
    reflect,
    struct,
    when,
)

from tillhouse.llm.columns import text_or_empty, unique_column_name, with_struct_fields

TEXT_COLUMN = "text"
SAMPLE_ROWS = 2000

SignalColumns = dict[str, Column]


@dataclass(frozen=True)
class Formula:
    """A signal or rule definition. `compute` is called with the signals listed in `needs`."""

    needs: tuple[str, ...]
    compute: Callable[..., Column]

    def of(self, computed: SignalColumns) -> Column:
        return self.compute(*[computed[name] for name in self.needs])


@dataclass(frozen=True)
class Profile:
    """Statistics from a sample: nanoseconds spent per formula, and row counts per set of rejecting rules."""

    costs: dict[str, int]
    rejections: dict[frozenset[str], int]


@dataclass(frozen=True)
class Cascade:
    """Signals and rules keyed by name; their names must not overlap. A rule rejects the rows where it is true."""

    signals: Mapping[str, Formula]
    rules: Mapping[str, Formula]

    def profile(self, docs_df: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Profile:
        """Evaluate and time every rule and its signals on a random sample of about `sample_rows` documents."""
        sample_df = docs_df.select(TEXT_COLUMN).sample(
            min(1.0, sample_rows / max(docs_df.count(), 1)), seed=0
        )
        required = self._missing(
            [signal for rule in self.rules.values() for signal in rule.needs],
            [TEXT_COLUMN],
        )
        steps = [*required, *self.rules]
        computed = {TEXT_COLUMN: text_or_empty()}
        for step in steps:
            value = {**self.signals, **self.rules}[step].of(computed).alias("value")
            sample_df = sample_df.withColumn(
                step,
                struct(
                    _executor_clock().alias("before"),
                    value,
                    _executor_clock().alias("after"),
                ),
            )
            computed[step] = col(step).value
        rejected_by = array_compact(
            array(*[when(computed[rule], rule) for rule in self.rules])
        ).alias("rejecting")
        nanos = array(
            *[F.sum(col(step).after - col(step).before) for step in steps]
        ).alias("nanos")
        groups = (
            sample_df.groupBy(rejected_by)
            .agg(F.count("*").alias("rows"), nanos)
            .collect()
        )
        return Profile(
            costs={
                step: sum(group.nanos[index] for group in groups)
                for index, step in enumerate(steps)
            },
            rejections={frozenset(group.rejecting): group.rows for group in groups},
        )

    def order(self, profile: Profile, free: Sequence[str] = ()) -> list[str]:
        """Order the rules greedily by rejections per unit cost. `free` signals are computed for all rows anyway.

        Each step counts only rows that passed the earlier rules, and only signals that are not yet computed.
        """
        computed, remaining, order = (
            [TEXT_COLUMN, *self._missing(free, [TEXT_COLUMN])],
            dict(profile.rejections),
            [],
        )

        def score_rule(rule: str) -> tuple[float, int]:
            cost = 1 + sum(
                profile.costs[step]
                for step in [*self._missing(self.rules[rule].needs, computed), rule]
            )
            return (
                sum(
                    count
                    for rejected_by, count in remaining.items()
                    if rule in rejected_by
                )
                / cost,
                -cost,
            )

        while pending_rules := [rule for rule in self.rules if rule not in order]:
            best_rule = max(pending_rules, key=score_rule)
            order.append(best_rule)
            computed += self._missing(self.rules[best_rule].needs, computed)
            remaining = {
                rejected_by: count
                for rejected_by, count in remaining.items()
                if best_rule not in rejected_by
            }
        return order

    def apply(
        self,
        docs_df: DataFrame,
        order: Sequence[str],
        output_signals: Sequence[str] = (),
    ) -> DataFrame:
        """Add the `output_signals`, `rejected_by` (the first rule in `order` to reject the row) and a `kept` flag."""
        prefix = unique_column_name(docs_df, "cascade")
        rejected_by = col(prefix)
        computed = {TEXT_COLUMN: text_or_empty()}
        df = docs_df.withColumn(prefix, lit(None).cast("string"))

        def with_signals(df: DataFrame, required: Sequence[str]) -> DataFrame:
            for signal in self._missing(required, computed):
                df = df.withColumn(
                    f"{prefix}_{signal}",
                    when(isnull(rejected_by), self.signals[signal].of(computed)),
                )
                computed[signal] = col(f"{prefix}_{signal}")
            return df

        df = with_signals(df, output_signals)
        for rule in order:
            df = with_signals(df, self.rules[rule].needs)
            df = df.withColumn(
                prefix, coalesce(rejected_by, when(self.rules[rule].of(computed), rule))
            )
        output_columns = [computed[signal].alias(signal) for signal in output_signals]
        result_df = with_struct_fields(
            df, struct(*output_columns, rejected_by.alias("rejected_by"))
        )
        return result_df.withColumn("kept", isnull("rejected_by")).drop(
            *set(df.columns) - set(docs_df.columns)
        )

    def _missing(self, required: Iterable[str], computed: Iterable[str]) -> list[str]:
        """Return the `required` signals and their dependencies that are not yet computed, in topological order."""
        missing: list[str] = []
        for signal in required:
            if signal not in computed and signal not in missing:
                missing += [
                    *self._missing(self.signals[signal].needs, [*computed, *missing]),
                    signal,
                ]
        return missing


def _executor_clock() -> Column:
    """Read the executor's nanosecond clock. Each occurrence is evaluated separately, in struct field order."""
    return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
