"""Customer segmentation and repeat purchase prediction."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_or,
    col,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    when,
)

from tillhouse.learning.convergence import warn_if_max_iterations_reached
from tillhouse.learning.holdout import aged_lines
from tillhouse.learning.scaling import standardized
from tillhouse.sources.scratch import materialize, materialize_and_measure

# Sample weight of a customer's expected outcome (the prior), relative to a weight of 1 for an observed outcome.
EXPECTATION_WEIGHT = 0.01


def segment_customers(
    rfm_df: DataFrame,
    num_segments: int = 5,
    num_runs: int = 2,
    max_iterations: int = 40,
) -> DataFrame:
    """Cluster customers by k-means on standardized log recency, frequency and revenue, keeping the best of `num_runs`.

    Segments are numbered from 1 by ascending revenue. Logs a warning if the selected fit reaches `max_iterations`.
    """
    log_features = {
        name: log1p(name) for name in ("recency_days", "invoices", "revenue")
    }
    scaled_df = standardized(rfm_df.withColumns(log_features), list(log_features))
    features_df = scaled_df.withColumn(
        "features", array_to_vector(array(*log_features))
    )
    if features_df.isEmpty():
        return features_df.select("customerid", lit(1).alias("segment"))
    models = [
        KMeans(k=num_segments, seed=seed, maxIter=max_iterations, tol=0.01).fit(
            features_df
        )
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    warn_if_max_iterations_reached(
        "the customer segments", best_model.summary.numIter, max_iterations
    )
    clustered_df = best_model.transform(features_df)
    cluster_revenue_df = (
        clustered_df.groupBy("prediction")
        .agg(avg("revenue").alias("revenue"))
        .orderBy("revenue", "prediction")
    )
    ids_by_revenue = lit(
        [cluster.prediction for cluster in cluster_revenue_df.take(num_segments)]
    )
    return clustered_df.select(
        "customerid",
        array_position(ids_by_revenue, col("prediction")).cast("int").alias("segment"),
    )


def predict_repeat_purchases(
    order_fact: DataFrame, horizon_days: int = 90, max_iterations: int = 50
) -> DataFrame:
    """Predict each existing customer's `probability` of buying in the last `horizon_days`, with the label `bought`.

    Trains a logistic regression on a label window at the end of the pre-holdout history. The window is `horizon_days`
    or half that history, whichever is shorter, and the odds are rescaled from the window to `horizon_days`. Low-weight
    synthetic examples based on each customer's purchase rate act as a prior, so a model can be fitted even if the
    history is short or has only one class. Logs a warning if the fit reaches `max_iterations`.
    """
    daily_counts_df = aged_lines(order_fact).groupBy("customerid", "age").count()
    visits_df, stats = materialize_and_measure(daily_counts_df, age=F.max("age"))
    history_days = (stats["age"] or 0) + 1 - horizon_days
    window_days = max(min(horizon_days, history_days // 2), 1)
    features_df = materialize(
        _build_customer_features(visits_df, horizon_days, window_days)
    )
    scoring_df = features_df.filter(col("cut") == horizon_days)
    train_df = features_df.filter(col("cut") > horizon_days)
    if scoring_df.isEmpty():
        return scoring_df.select("customerid", lit(0.0).alias("probability"), "bought")

    # Normalize time features by history length, which is shorter for the training set than for the scoring set.
    span_days = history_days + horizon_days - col("cut")
    recency = col("recency")
    visit_count = col("visits")
    avg_interval = (col("tenure") - recency + span_days / 2) / visit_count
    raw_features = [
        horizon_days * recency / span_days,
        recency / avg_interval,
        visit_count,
        "recent_visits",
        col("lines") / visit_count,
    ]
    log_features = [log1p(feature) for feature in raw_features]

    prior = window_days * visit_count / (window_days * visit_count + span_days)
    label = col("label")
    weight = EXPECTATION_WEIGHT * when(label == 1, prior).otherwise(1 - prior)
    synthetic_df = scoring_df.withColumn("label", explode(lit([0.0, 1.0]))).withColumn(
        "weight", weight
    )
    observed_df = train_df.withColumns(
        {"label": col("bought").cast("double"), "weight": lit(1.0)}
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.005, maxIter=max_iterations
    )
    model = regression.fit(
        observed_df.union(synthetic_df).withColumn(
            "features", array_to_vector(array(*log_features))
        )
    )
    warn_if_max_iterations_reached(
        "repeat purchases", model.summary.totalIterations, max_iterations
    )

    log_odds = sum(
        float(coef) * feature
        for coef, feature in zip(model.coefficients, log_features, strict=True)
    )
    probability = 1 / (
        1 + exp(-log_odds - model.intercept - math.log(horizon_days / window_days))
    )
    return scoring_df.select("customerid", probability.alias("probability"), "bought")


def _build_customer_features(
    visits_df: DataFrame, horizon_days: int, window_days: int
) -> DataFrame:
    """Build customer features and labels at two cutoffs (`cut`): the start of the holdout and `window_days` earlier."""
    cutoff = col("cut")
    age_at_cutoff = col("age") - cutoff
    exploded_df = visits_df.withColumn(
        "cut", explode(lit([horizon_days, horizon_days + window_days]))
    )
    features_df = exploded_df.groupBy("customerid", cutoff).agg(
        F.min(when(age_at_cutoff >= 0, age_at_cutoff)).alias("recency"),
        F.max(age_at_cutoff).alias("tenure"),
        count_if(age_at_cutoff >= 0).alias("visits"),
        count_if(age_at_cutoff.between(0, horizon_days - 1)).alias("recent_visits"),
        F.sum(when(age_at_cutoff >= 0, col("count"))).alias("lines"),
        bool_or(
            (age_at_cutoff < 0)
            & ((cutoff == horizon_days) | (col("age") >= horizon_days))
        ).alias("bought"),
    )
    return features_df.filter(col("visits") > 0)
