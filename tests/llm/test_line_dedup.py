"""Test that the line index matches a full recomputation after incremental inserts and deletes."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import make_df, rows, settings
from tillhouse.llm.cuckoo import CuckooFilter, FilterFullError, ShardedFilters
from tillhouse.llm.line_dedup import MIN_SHARDS, LineIndex, dedup_lines

RESULT_COLUMNS = ("text", "n_lines", "n_dropped")


def key(line):
    return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))


def brute_force_line_dedup(texts, indexed_texts, min_docs):
    doc_freq = Counter(
        line_key
        for text in indexed_texts
        for line_key in set(map(key, (text or "").split("\n")))
        if line_key
    )
    results = []
    for lines in ((text or "").split("\n") for text in texts):
        retained_lines = [line for line in lines if doc_freq[key(line)] < min_docs]
        results.append(
            ("\n".join(retained_lines), len(lines), len(lines) - len(retained_lines))
        )
    return results


def generate_random_texts(count):
    rng = random.Random(0)
    templates = [
        "line {}",
        "LINE {}",
        " line {}\r",
        "líne {}",
        "LÍNE {}",
        "\xa0line {}",
        "",
        " ",
    ]
    return [
        "\n".join(
            rng.choice(templates).format(rng.randrange(150))
            for _ in range(rng.randint(1, 30))
        )
        for _ in range(count)
    ]


def holds(cuckoo_filter, keys):
    return ShardedFilters(1, {0: cuckoo_filter.to_bytes()}).may_hold(
        np.zeros(len(keys), int), np.array(keys)
    )


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 26_000).tolist()
    retained_keys = keys[:3000]
    deleted_keys = keys[3000:6000]
    absent_keys = keys[6000:]
    cuckoo_filter = CuckooFilter.of(retained_keys + deleted_keys)
    assert holds(cuckoo_filter, retained_keys + deleted_keys).all()
    assert holds(cuckoo_filter, absent_keys).mean() < 0.001
    for deleted_key in deleted_keys:
        cuckoo_filter.delete(deleted_key)
    assert holds(cuckoo_filter, retained_keys).all()
    assert holds(cuckoo_filter, deleted_keys).mean() < 0.001


def test_insert_into_full_cuckoo_filter_raises():
    cuckoo_filter = CuckooFilter.of([])
    with pytest.raises(FilterFullError):
        for i in range(5):
            cuckoo_filter.insert(i << 40)


def test_drops_only_lines_in_at_least_ten_documents():
    texts = [
        *["ten\nnine\nnine\n\n"] * 9,
        " TEN ",
        *EDGE_CASE_TEXTS,
        "ten\n" * 30_000,
        *generate_random_texts(100),
    ]
    assert collect_sorted_by_id(
        dedup_lines(with_conflicting_columns(documents(*texts))), *RESULT_COLUMNS
    ) == brute_force_line_dedup(texts, texts, 10)


def test_incremental_inserts_and_deletes_match_full_recomputation(spark, tmp_path):
    texts = generate_random_texts(90)
    docs, doc_id = documents(*texts), col("doc_id")
    initial_index = LineIndex.empty(spark, min_docs=3, shards=2).insert(
        docs.filter(doc_id < 20)
    )
    # The second batch overlaps the first and adds enough frequent lines to exceed the filters' capacity.
    initial_index.insert(docs.filter(doc_id >= 10)).save(str(tmp_path))
    full_index = LineIndex.load(spark, str(tmp_path))
    assert collect_sorted_by_id(
        full_index.dedup(docs), *RESULT_COLUMNS
    ) == brute_force_line_dedup(texts, texts, 3)

    reverted_index = full_index.delete(docs.filter(doc_id >= 50)).delete(
        docs.filter(doc_id >= 20)
    )
    assert rows(reverted_index.reference_counts()) == rows(
        initial_index.reference_counts()
    )
    assert collect_sorted_by_id(
        reverted_index.dedup(docs), *RESULT_COLUMNS
    ) == brute_force_line_dedup(texts, texts[:20], 3)
    fingerprints = np.frombuffer(
        b"".join(row.content for row in reverted_index.filters.collect()), "<u2"
    )
    assert np.count_nonzero(fingerprints) == initial_index.frequent.count()


def test_results_are_unchanged_when_filters_exceed_broadcast_limit(spark):
    texts = generate_random_texts(60)
    index = LineIndex.empty(spark, min_docs=3, shards=4).insert(documents(*texts))
    for limit in (0, 200):
        assert collect_sorted_by_id(
            index.dedup(documents(*texts), broadcast_bytes=limit), *RESULT_COLUMNS
        ) == brute_force_line_dedup(texts, texts, 3)


def test_shard_count_scales_with_shuffle_partitions(spark):
    assert LineIndex.empty(spark).shards == MIN_SHARDS
    with settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        index = LineIndex.empty(spark, min_docs=3)
    texts = generate_random_texts(60)
    assert index.shards == 20_000
    assert collect_sorted_by_id(
        index.insert(documents(*texts)).dedup(documents(*texts)), *RESULT_COLUMNS
    ) == brute_force_line_dedup(texts, texts, 3)


def test_duplicate_rows_count_as_one_document_and_clean_preserves_columns(spark):
    docs = with_conflicting_columns(
        make_df(DOCUMENT_SCHEMA, (1, "a\nb"), (1, "a\nb"), (None, "b\nc"), (2, None))
    )
    cleaned_df = LineIndex.empty(spark, min_docs=2).insert(docs).clean(docs)
    assert cleaned_df.columns == docs.columns
    assert rows(cleaned_df.select("doc_id", "text")) == [
        (None, "c"),
        (1, "a"),
        (1, "a"),
        (2, None),
    ]


def test_empty_input_returns_no_rows():
    assert dedup_lines(documents()).collect() == []
