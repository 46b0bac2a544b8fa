"""Mix sources to target weights by entropy balancing (Hainmueller, "Entropy Balancing for Causal Effects", 2012).

Among all per-document sampling rates that meet each source's target word count and repeat no document more than
`max_copies` times, those closest in entropy to sampling every document once are

    rate = min(max_copies, exp(tilt * size))

with one tilt per source. Upsampling a source therefore repeats its long documents first, downsampling drops them
first, and as many documents as possible keep a rate near 1. The tilts minimize the convex dual. Sources are
disjoint, so the Hessian is diagonal and a single aggregation computes the Newton step for all of them. Per-source
state stays in a DataFrame throughout, regardless of the number of sources.
"""

import math
import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    get,
    least,
    lit,
    log,
    sequence,
    shiftright,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    unique_column_name,
    join_as_struct,
)
from tillhouse.llm.tasks import make_scalar_udf
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_totals
from tillhouse.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_and_measure,
)

MAX_COPIES = 3
TOLERANCE = 1e-5
MAX_ITERATIONS = 60
# Maximum number of documents per source whose rounding may be flipped to get closer to the target.
MAX_ROUNDING_ADJUSTMENTS = 2
# Rates are summed as integers and Newton terms as decimals, so results do not depend on row order.
RATE_SCALE = 1 << 20
EXACT_DECIMAL_TYPE = "decimal(38,6)"

WeightFunction = Callable[[DataFrame], DataFrame]


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(sources, [asc_nulls_last("source")], place=lit(1))
        weight_idx = ((col("place") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            get(lit([float(w) for w in weights]), weight_idx).alias("weight"),
        )

    return assign_weights


def weights_from_table(table: DataFrame) -> WeightFunction:
    """Look up each `source`'s `weight` in a table with one row per source. Unlisted sources are excluded."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        source_weights = table.select("source", col("weight").cast("double"))
        return lookup_join(
            sources, source_weights, "source", "left", match_nulls=True
        ).fillna({"weight": 0.0})

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Return the number of copies of each row of `docs` in a mix sized at `fraction` of the total word count.

    The output columns are `doc_id`, `size` (in words), the source's `source_size` and `target`, `taken` (words
    sampled), `source`, `rate` and `copies`. Targets are proportional to the weights but capped at `max_copies` times
    the source size, with the excess redistributed to other sources. A source's sampled word count differs from its
    target by at most half its longest document, and by only a few words if it has documents of many sizes. The
    result is deterministic.

    Null is treated as a regular source. A null or blank text has size 0 and is sampled once, unless its source's
    target is zero. Rows with the same id, source and text are rounded as one document.
    """
    plan = _build_plan(docs, weight_fn, fraction, max_copies)
    exploded = plan.withColumn("row", explode(sequence(lit(1), "rows")))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return exploded.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    fraction: float = 1.0,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Resample the rows of `docs` using the copy counts from `plan_mix`. All columns are preserved."""
    plan = _build_plan(docs, weight_fn, fraction, max_copies).select(
        *DOCUMENT_KEY, "source", "copies"
    )
    join_keys = document_key() | {"source": col("source")}
    sampled, match_col = join_as_struct(
        docs, materialize(plan.filter(col("copies") > 0)), join_keys, "inner"
    )
    copy_col = unique_column_name(sampled, "copy")
    return sampled.withColumn(
        copy_col, explode(sequence(lit(1), col(match_col)["copies"]))
    ).drop(copy_col, match_col)


def _count_words(docs: DataFrame) -> Column:
    """Count the words in `text`, splitting on ASCII whitespace as `bytes.split` does."""
    return make_scalar_udf(
        docs.sparkSession, lambda text: len((text or b"").split()), "long"
    )(col("text").cast("binary"))


def _build_plan(
    docs: DataFrame, weight_fn: WeightFunction, fraction: float, max_copies: int
) -> DataFrame:
    doc_sizes = docs.withColumns(document_key()).select(
        *DOCUMENT_KEY, "source", _count_words(docs).alias("size")
    )
    distinct_docs = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows"))
    )
    histogram = materialize(
        distinct_docs.groupBy("source", "size").agg(F.sum("rows").alias("rows"))
    )
    word_count = col("size") * col("rows")
    sources = histogram.groupBy("source").agg(F.sum(word_count).alias("source_size"))
    targets = _compute_targets(weight_fn(sources), fraction, max_copies)
    with_tilts = lookup_join(
        distinct_docs,
        _solve_tilts(histogram, targets, max_copies),
        "source",
        match_nulls=True,
    )
    return _adjust_rounding(
        _round_rates(with_tilts.withColumn("rate", _sampling_rate(max_copies)))
    )


def _compute_targets(sources: DataFrame, fraction: float, max_copies: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    weight = col("weight")
    cap = max_copies * col("source_size")
    sources, totals = materialize_and_measure(
        sources, words=F.sum("source_size"), weight=F.sum(weight)
    )
    word_budget = fraction * (totals["words"] or 0)
    words_per_weight = word_budget / totals["weight"] if totals["weight"] else 0.0
    prev_n_capped = 0
    while True:
        is_capped = weight * words_per_weight > cap
        aggregates = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, capped_words, uncapped_weight = sources.agg(*aggregates).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = (word_budget - capped_words) / uncapped_weight
        prev_n_capped = n_capped


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("target") > 0, capped_rate).otherwise(0.0)


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's `tilt` using Newton's method with a bisection fallback.

    The gradient of the dual is the sampled word count minus the target. It saturates near zero and near the cap, so
    the step is taken on the log-odds of the word count between these bounds, which is nearly linear.
    """
    size, target, tilt, low, high = map(col, ["size", "target", "tilt", "low", "high"])
    cap = max_copies * col("source_size")
    rate = _sampling_rate(max_copies)
    # Below `low`, fewer than TOLERANCE * target words are sampled. Above `high`, even a one-word document is capped.
    bounds = {
        "low": log(try_divide(TOLERANCE * target, cap)),
        "high": lit(math.log(max_copies) + 1),
    }
    state = targets.withColumns(bounds).withColumn(
        "tilt", when(target >= cap, high).otherwise(0.0)
    )

    expected_words = col("rows") * size * rate
    sampled_words = col("taken").cast("double")
    curvature = col("curvature").cast("double")
    is_unconverged = F.abs(sampled_words - target) > TOLERANCE * target
    logit_residual = log(
        try_divide(target * (cap - sampled_words), sampled_words * (cap - target))
    )
    newton_tilt = tilt + logit_residual * try_divide(
        sampled_words * (cap - sampled_words), cap * curvature
    )
    next_tilt = when((newton_tilt > low) & (newton_tilt < high), newton_tilt).otherwise(
        (low + high) / 2
    )
    next_bounds = {
        "low": when(sampled_words < target, tilt).otherwise(low),
        "high": when(sampled_words > target, tilt).otherwise(high),
    }

    checkpointer = IterationCheckpointer()
    columns = state.columns
    for _ in range(MAX_ITERATIONS):
        sums = (
            lookup_join(histogram, state.select(*columns), "source", match_nulls=True)
            .groupBy(*columns)
            .agg(
                F.sum(expected_words.cast(EXACT_DECIMAL_TYPE)).alias("taken"),
                F.sum(
                    when(rate < max_copies, expected_words * size).cast(
                        EXACT_DECIMAL_TYPE
                    )
                ).alias("curvature"),
            )
        )
        next_state = sums.withColumns(next_bounds).withColumn(
            "tilt", when(is_unconverged, next_tilt).otherwise(tilt)
        )
        state, metrics = checkpointer.advance(next_state, open=count_if(is_unconverged))
        if not metrics["open"]:
            break
    else:
        warnings.warn(
            f"{metrics['open']} sources still miss their targets after {MAX_ITERATIONS} steps",
            stacklevel=2,
        )
    return state.select(*targets.columns, "tilt")


def _fixed_point_rate() -> Column:
    return F.round(col("rate") * RATE_SCALE).cast("long")


def _round_rates(doc_rates: DataFrame) -> DataFrame:
    """Round each rate to an integer `copies`, carrying the rounding error from longer to shorter documents.

    Each error is therefore offset by a document of similar size. Running totals are computed over ordered
    partitions, so no source has to be processed by a single task.
    """
    order = [desc(col("size") * col("rows")), xxhash64("doc_id"), *DOCUMENT_KEY]
    cumulative = with_running_totals(
        doc_rates, order, ["source"], through=_fixed_point_rate()
    )

    def round_fixed_point(value: Column) -> Column:
        return shiftright(value + RATE_SCALE // 2, RATE_SCALE.bit_length() - 1)

    copies = round_fixed_point(col("through")) - round_fixed_point(
        col("through") - _fixed_point_rate()
    )
    return cumulative.select(*doc_rates.columns, copies.alias("copies"))


def _adjust_rounding(rounded: DataFrame) -> DataFrame:
    """Greedily flip the rounding direction of a few documents per source, one at a time.

    Carrying the rounding error preserves the total number of copies, but can leave the word count off by a fraction
    of a long document.
    """
    plan = materialize(rounded)
    for _ in range(MAX_ROUNDING_ADJUSTMENTS):
        with_adjustments = lookup_join(
            plan,
            materialize(_find_best_adjustments(plan)),
            ["source", *DOCUMENT_KEY],
            "left",
            match_nulls=True,
        )
        plan = with_adjustments.withColumn(
            "copies", col("copies") + coalesce("turn", lit(0))
        ).drop("turn")
    return plan


def _find_best_adjustments(plan: DataFrame) -> DataFrame:
    """Find the document per source, if any, whose one-copy adjustment (`turn`) most reduces the word count error."""
    word_count = col("size") * col("rows")
    residual = col("missed")
    adjustment = signum(_fixed_point_rate() - col("copies") * RATE_SCALE).cast("long")
    remaining_error = F.abs(residual - adjustment * word_count)

    source_residuals = plan.groupBy("source").agg(
        (F.max("target") - F.sum(col("copies") * word_count)).alias("missed")
    )
    candidates = lookup_join(
        plan, materialize(source_residuals), "source", match_nulls=True
    ).filter(remaining_error < F.abs(residual))
    best = F.min(
        struct(remaining_error.alias("left"), *DOCUMENT_KEY, adjustment.alias("turn"))
    )
    return (
        candidates.groupBy("source")
        .agg(best.alias("best"))
        .select("source", "best.*")
        .drop("left")
    )
