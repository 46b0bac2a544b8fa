"""URL filtering with allow/block rules, falling back to boosted trees trained on lexical features.

Implemented entirely with DataFrame operations. Scoring takes one projection and a lookup of the suffix statistics.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    when,
)

from tillhouse.functions.text import ascii_lower
from tillhouse.llm import boosting
from tillhouse.llm.boosting import BoostedTrees, BoostingParams
from tillhouse.llm.columns import let, text_or_empty, with_struct_fields, join_as_struct
from tillhouse.sources.scratch import materialize_and_measure

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Pseudocount used to smooth each suffix's block rate toward the global rate.
SUFFIX_SMOOTHING = 20


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the path. Empty if there is no `://`."""
    return ascii_lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    return regexp_extract(url, HOST_AND_PATH_PATTERN, 2)


def _extract_tld(url: Column) -> Column:
    return substring_index(extract_host(url), ".", -1)


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add each `url`'s `host` and `path`, plus the longest matching `rule` and its `verdict` (null if none matches).

    A rule such as `example.com/en/` matches that host and its subdomains when the path starts with the rule's
    path. Ties are broken by the longer host. A null URL is treated as empty.
    """
    host, path = col("host"), col("path")
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        rule_host, slash, rule_path = rule.partition("/")
        is_match = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(slash + rule_path)
        match_exprs.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    best_match = coalesce(
        *match_exprs, lit(None).cast("struct<rule string, verdict string>")
    )
    url = text_or_empty("url")
    return with_struct_fields(
        pages.withColumns({"host": extract_host(url), "path": extract_path(url)}),
        best_match,
    )


def _log_bucket(value: Column) -> Column:
    """Bucket a value on a log scale, with four buckets per doubling, to keep cardinality low."""
    return floor(4 * log2(value + 1))


def _count_occurrences(text: Column, character: Column | str) -> Column:
    return length(text) - length(replace(text, lit(character)))


def character_entropy(text: Column) -> Column:
    """Return the Shannon entropy in bits per character, or 0 for empty text."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        return acc - let(
            _count_occurrences(text, character) / length(text), lambda p: p * log2(p)
        )

    return when(text == "", 0.0).otherwise(
        aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)
    )


def lexical_features(url: Column) -> dict[str, Column]:
    host, path = extract_host(url), extract_path(url)
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def digit_percent(text: Column) -> Column:
        return floor(
            100 * regexp_count(text, lit("[0-9]")) / greatest(length(text), lit(1))
        )

    return {
        "length": _log_bucket(length(url)),
        "host_length": _log_bucket(length(host)),
        "host_depth": _log_bucket(_count_occurrences(host, ".")),
        "host_hyphens": _log_bucket(_count_occurrences(host, "-")),
        "path_depth": _log_bucket(regexp_count(path, lit("[^/]+"))),
        "digit_ratio": digit_percent(url),
        "host_digit_ratio": digit_percent(host),
        "entropy": floor(8 * character_entropy(url)),
        "parameters": _log_bucket(regexp_count(query, lit("[^&;]+"))),
        "query_length": _log_bucket(length(query)),
        "suffix_length": _log_bucket(length(_extract_tld(url))),
        "extension_length": length(regexp_extract(path, r"\.([A-Za-z0-9]{1,5})\z", 1)),
    }


@dataclass(frozen=True)
class SuffixStatistics:
    """Total (`urls`) and `blocked` URL counts per top-level domain in the labelled data."""

    table: DataFrame
    blocked_share: float

    @classmethod
    def of(cls, labelled_df: DataFrame) -> "SuffixStatistics":
        by_suffix = labelled_df.groupBy(
            _extract_tld(text_or_empty("url")).alias("suffix")
        )
        counts_df = by_suffix.agg(
            count("*").alias("urls"), count_if("blocked").alias("blocked")
        )
        table, totals = materialize_and_measure(
            counts_df, urls=F.sum("urls"), blocked=F.sum("blocked")
        )
        return cls(table, totals["blocked"] / totals["urls"] if totals["urls"] else 0.0)

    def with_features(self, pages: DataFrame) -> tuple[DataFrame, str]:
        """Add an array column of all features, and return the DataFrame and that column's name."""
        url = text_or_empty("url")
        joined_df, col_name = join_as_struct(
            pages, self.table, {"suffix": _extract_tld(url)}, "left"
        )
        n_urls, n_blocked = (
            coalesce(col(col_name)[field], lit(0)) for field in ("urls", "blocked")
        )
        smoothed_rate = (n_blocked + SUFFIX_SMOOTHING * self.blocked_share) / (
            n_urls + SUFFIX_SMOOTHING
        )
        features = array(
            *lexical_features(url).values(),
            _log_bucket(n_urls),
            floor(32 * smoothed_rate),
        )
        return with_struct_fields(joined_df, struct(features.alias(col_name))), col_name


@dataclass(frozen=True)
class UrlModel:
    suffixes: SuffixStatistics
    trees: BoostedTrees

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, params: BoostingParams = BoostingParams()
    ) -> "UrlModel":
        """Train on every `url` with a non-null `blocked` label."""
        train_df = labelled_df.select("url", "blocked").dropna(subset="blocked")
        suffix_stats = SuffixStatistics.of(train_df)
        features_df, features_col = suffix_stats.with_features(train_df)
        examples_df = features_df.select(
            col(features_col).alias("features"), col("blocked").alias("label")
        )
        return cls(suffix_stats, boosting.fit(examples_df, params))

    def score(self, pages: DataFrame) -> DataFrame:
        """Add the predicted `block_probability` for each `url`."""
        features_df, features_col = self.suffixes.with_features(pages)
        return features_df.withColumn(
            "block_probability", self.trees.probability(col(features_col))
        ).drop(features_col)


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the `apply_rules` columns and `block_probability`, using the model's `verdict` where no rule matches.

    If `model` is omitted, one is trained on the URLs that match a rule. The model blocks URLs scoring above
    `threshold`, so one with no training examples allows everything. All rows are preserved, including duplicates,
    as are existing columns unless a new one has the same name.
    """
    verdicts_df = apply_rules(pages, rules)
    model = model or UrlModel.fit(
        verdicts_df.select("url", (col("verdict") == BLOCK).alias("blocked"))
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return model.score(verdicts_df).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )
