"""Price estimation and category inference from product descriptions."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    posexplode,
    size,
    split,
    stddev_pop,
)

from tillhouse.functions.text import distinct_words, words
from tillhouse.learning.convergence import warn_if_max_iterations_reached
from tillhouse.operators.grouping import max_row_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.silver.categories import categorize
from tillhouse.sources.scratch import materialize, materialize_and_measure

# Regularization strength: a word found in this many products has its observed price effect shrunk by half.
MIN_PRODUCTS_PER_WORD = 3


def estimate_prices(
    priced_df: DataFrame,
    unpriced_df: DataFrame,
    num_features: int = 2**16,
    max_iterations: int = 100,
) -> DataFrame:
    """Add `predicted_price` to `unpriced_df`, using ridge regression of log price on the words in `priced_df`.

    Words are hashed into `num_features` buckets to bound the model size. Logs a warning if the fit reaches
    `max_iterations`.
    """
    train_df, stats = materialize_and_measure(
        priced_df.select(
            distinct_words("description").alias("words"),
            log("unitprice").alias("label"),
        ),
        count=count("*"),
        spread=stddev_pop("label"),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if stats["lowest"] == stats["highest"]:
        return unpriced_df.withColumn(
            "predicted_price", exp(lit(stats["lowest"] or 0.0))
        )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    # Spark divides the penalty by the labels' standard deviation and weighs it against the mean error.
    reg_param = MIN_PRODUCTS_PER_WORD * stats["spread"] / stats["count"]
    regression = LinearRegression(
        regParam=reg_param, standardization=False, maxIter=max_iterations, tol=1e-4
    )
    model = regression.fit(hashing_tf.transform(train_df))
    warn_if_max_iterations_reached(
        "prices from descriptions", model.summary.totalIterations, max_iterations
    )
    predictions_df = model.transform(
        hashing_tf.transform(
            unpriced_df.withColumn("words", distinct_words("description"))
        )
    )
    # Clip to the training range, since the word effects of a very long description could sum to an extreme price.
    clipped_log_price = least(
        greatest("prediction", lit(stats["lowest"])), lit(stats["highest"])
    )
    return predictions_df.select(
        *unpriced_df.columns, exp(clipped_log_price).alias("predicted_price")
    )


def learn_categories(products_df: DataFrame) -> DataFrame:
    """Assign each product a `learned_category`: the head noun of its description, e.g. PAPERWEIGHT or NAPKIN RING.

    Head nouns are learned from the whole catalog, so similar products are grouped regardless of code and the number
    of categories need not be known. The common-word rule's `product_category` is included for comparison.
    """
    catalog_df = materialize(categorize(products_df.select("stockcode", "description")))
    tokens_df = _extract_word_occurrences(catalog_df)
    scored_df = lookup_join(tokens_df, _score_nouns(tokens_df, catalog_df), "word")
    nouns_df = max_row_per_key(
        scored_df.select("stockcode", "score", "word", "before"),
        ["stockcode"],
        "score",
        "word",
    )
    categories_df = lookup_join(
        nouns_df, _find_compound_nouns(tokens_df), ["before", "word"], "left"
    ).select(
        "stockcode",
        coalesce("compound", "word").alias("learned_category"),
        col("score").alias("confidence"),
    )
    labelled_df = materialize(catalog_df.join(categories_df, "stockcode"))
    category_sizes_df = labelled_df.groupBy("learned_category").agg(
        count("*").alias("category_products"),
        count_distinct("product_code").alias("category_codes"),
    )
    return lookup_join(labelled_df, category_sizes_df, "learned_category")


def _extract_word_occurrences(catalog_df: DataFrame) -> DataFrame:
    """Return one row per description word, with the previous word (`before`) and an end-of-clause flag (`ends`)."""
    clauses_df = catalog_df.withColumn("clause", explode(split("description", ",")))
    tokens_df = clauses_df.withColumn("words", words("clause")).select(
        "*", posexplode("words").alias("place", "word")
    )
    return tokens_df.select(
        "stockcode",
        "product_code",
        "word",
        get("words", col("place") - 1).alias("before"),
        (col("place") == size("words") - 1).alias("ends"),
    )


def _score_nouns(tokens_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compute a `score` from 0 to 1 per word by multiplying three signals that it names a product type.

    Such a word ends clauses (unlike a material), is shared by the variants of a product code (unlike a colour), and
    occurs under many product codes (unlike a collection name).
    """
    variant_counts_df = catalog_df.groupBy("product_code").agg(
        count("*").alias("members")
    )
    word_stats_df = tokens_df.groupBy("product_code", "word").agg(
        count_distinct("stockcode").alias("holders"),
        avg(col("ends").cast("int")).alias("ends"),
    )
    variants_with_word = col("holders")
    code_count = count("*")
    clause_end_rate = (F.sum("ends") + 0.1) / (code_count + 1)
    variant_overlap = (F.sum(variants_with_word * (variants_with_word - 1)) + 1) / (
        F.sum(variants_with_word * (col("members") - 1)) + 2
    )
    frequency_score = code_count / (code_count + 1)
    grouped_by_word = lookup_join(
        word_stats_df, variant_counts_df, "product_code"
    ).groupBy("word")
    return grouped_by_word.agg(
        F.round(clause_end_rate * variant_overlap * frequency_score, 6).alias("score")
    )


def _find_compound_nouns(tokens_df: DataFrame) -> DataFrame:
    """Find bigrams whose first word is nearly always followed by the second, across multiple product codes."""
    bigrams_df = tokens_df.groupBy("before", "word").agg(
        count_distinct("product_code").alias("together")
    )
    unigrams_df = tokens_df.groupBy(col("word").alias("before")).agg(
        count_distinct("product_code").alias("anywhere")
    )
    collocations_df = lookup_join(bigrams_df, unigrams_df, "before").filter(
        col("together") >= greatest(0.8 * col("anywhere"), lit(2))
    )
    return collocations_df.select(
        "before", "word", concat_ws(" ", "before", "word").alias("compound")
    )
