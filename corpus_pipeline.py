"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, length

from tillhouse.llm import bpe
from tillhouse.llm.line_dedup import LineIndex
from tillhouse.llm.minhash import drop_near_duplicates
from tillhouse.llm.mixing import mix, cyclic_weights
from tillhouse.llm.quality_rules import filter_by_quality
from tillhouse.llm.settings import (
    SOURCE_WEIGHTS,
    prepare_session,
    read_table,
    tokenizer_path,
)
from tillhouse.sources.scratch import IterationCheckpointer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    prepare_session(spark)
    return filter_by_quality(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute `n_chars`. Rows left with empty text are kept."""
    prepare_session(spark)
    return (
        LineIndex.empty(spark)
        .insert(docs)
        .clean(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Texts with no words are never grouped."""
    prepare_session(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each appears up to three times, with its original id."""
    prepare_session(spark)
    return mix(docs, cyclic_weights(SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, `source`, `token_ids` and `n_tokens`. Null text yields no tokens."""
    prepare_session(spark)
    return bpe.encode(docs, tokenizer_path()).select(
        "doc_id", "source", "token_ids", "n_tokens"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_shared_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs, _ = checkpointer.advance(stage(spark, docs, sf_dir), rows=count("*"))
    return docs
