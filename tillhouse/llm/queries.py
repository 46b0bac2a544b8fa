"""Queries that run each corpus operator on its full table with production settings. Long outputs are hashed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, size

from tillhouse.llm import bpe
from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.minhash import find_near_duplicates
from tillhouse.llm.mixing import plan_mix, cyclic_weights
from tillhouse.llm.personal_data import DETECTORS, detect_pii
from tillhouse.llm.quality_rules import RULES, evaluate_quality
from tillhouse.llm.secret_scan import GENERAL_RULES, find_secrets
from tillhouse.llm.settings import SOURCE_WEIGHTS, URL_RULES, read_table, tokenizer_path
from tillhouse.llm.spans import listed, filter_by_kind
from tillhouse.llm.token_counts import count_by_section
from tillhouse.llm.url_filter import classify_urls


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document, broken down by its lead line and each subsequent line."""
    counts_df = count_by_section(
        read_table(spark, folder, "documents"), tokenizer_path()
    )
    return counts_df.select(
        "doc_id", "n_tokens", "n_crossing", "n_unattributed", "sections"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many times to sample each document so that word counts per source follow the source weights."""
    return plan_mix(
        read_table(spark, folder, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents with Jaccard similarity of at least 0.75 on five-word shingles, keeping one per cluster."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def quality_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's word, symbol and repetition signals, and flag whether it passes the quality rules."""
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = evaluate_quality(
        read_table(spark, folder, "documents"), report=signals
    )
    signal_cols = {signal: col(signal) for signal in signals}
    base_failed = RULES["too_short"].of(signal_cols) | RULES["repeated_passages"].of(
        signal_cols
    )
    return evaluated_df.select(
        "doc_id", *signals, base_failed.alias("base_failed"), "kept"
    )


def shared_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in ten or more documents."""
    deduped_df = dedup_lines(read_table(spark, folder, "documents"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors with the same label and cosine similarity of at least 0.93, keeping one per cluster."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Locate passwords, keys and tokens in every document."""
    spans = col("spans")
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in GENERAL_RULES
        ],
        sha2(listed(filter_by_kind(spans, list(GENERAL_RULES))), 256).alias(
            "base_sha256"
        ),
        listed(spans).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Locate addresses, card numbers and phone numbers in every document, and count the unobfuscated matches."""
    unobfuscated_spans = F.filter("spans", lambda span: ~span.disguised)
    return detect_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(unobfuscated_spans, [kind]))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in DETECTORS
        ],
        sha2(listed(unobfuscated_spans), 256).alias("base_sha256"),
        listed(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on the rule verdicts."""
    classified_df = classify_urls(read_table(spark, folder, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document as token IDs and decode them back to text."""
    encoded_df = bpe.encode(
        read_table(spark, folder, "documents"), tokenizer_path(), packed=True
    )
    return bpe.decode(encoded_df, tokenizer_path()).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
