"""Test the corpus pipeline stages individually and end to end."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, make_df
from tillhouse.sources.scratch import materialize

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_filters_and_deduplicates_before_mixing_and_encoding(
    spark, tmp_path, tokenizer
):
    footer = generate_text(99, 30)
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(14)}
    texts = {doc_id: f"{text}\n{footer}" for doc_id, text in clean_texts.items()}
    # Document 20 is a near duplicate only after the footer is removed; 21-23 are synthetic low-quality documents.
    texts |= {
        20: apply_random_edits(clean_texts[3], 0, 1),
        21: generate_text(21).upper(),
        22: None,
        23: "too short",
    }
    input_rows = [
        (doc_id, text, None, "a" if doc_id < 5 else "b", None)
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        make_arrow_table(CORPUS_SCHEMA, input_rows), tmp_path / "documents.parquet"
    )

    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(
        tokenizer.decode(row.token_ids) == clean_texts[row.doc_id]
        for row in encoded_rows
    )
    assert Counter(row.source for row in encoded_rows) == {"a": 10, "b": 4}


def test_stages_handle_edge_cases_and_preserve_schema_until_encoding(spark):
    edge_case_rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = materialize(
        with_conflicting_columns(
            make_df(
                CORPUS_SCHEMA,
                *edge_case_rows,
                *[(None, generate_text(1), "en", "a", 1)] * 2,
            )
        )
    )
    results = [stage(spark, docs, "") for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    n_filtered, n_line_deduped, n_near_deduped, n_mixed, n_encoded = (
        len(result.collect()) for result in results
    )
    assert (n_filtered, n_line_deduped, n_near_deduped, n_encoded) == (
        2,
        10,
        9,
        10,
    ) and n_mixed >= 6


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(make_arrow_table(CORPUS_SCHEMA, []), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
