"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    brute_force_components,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import make_df, rows
from tillhouse.llm import minhash
from tillhouse.llm.signatures import (
    SIGNATURE_DTYPE,
    ShingleSets,
    SimilarityConfig,
    filter_candidate_pairs,
    sketch,
)


def shingles(text):
    words = split_words(ascii_lower(text or ""))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(texts):
    shingle_sets = [shingles(text) for text in texts]
    pairs = combinations(
        [i for i, shingle_set in enumerate(shingle_sets) if shingle_set], 2
    )
    component_ids = brute_force_components(
        range(len(texts)),
        [
            (a, b)
            for a, b in pairs
            if 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 75 * len(shingle_sets[a] | shingle_sets[b])
        ],
    )
    return [
        (len(shingle_set), component_ids[i], component_ids[i] == i)
        for i, shingle_set in enumerate(shingle_sets)
    ]


def compute_signatures(texts):
    sketches = sketch(SimilarityConfig(), [text.encode() for text in texts])
    return np.array(
        [np.frombuffer(signature, SIGNATURE_DTYPE) for _, _, signature in sketches]
    )


@pytest.mark.parametrize("block_nodes", [1000, 4])
def test_groups_chains_and_edge_case_texts_match_brute_force(block_nodes):
    edit_chain = [generate_text(1, 80)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    near_threshold_texts = [
        apply_random_edits(generate_text(2, 90), seed, 1 + seed % 4)
        for seed in range(150)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 80)} {generate_text(100 + seed, 8 + seed % 14)}"
        for seed in range(60)
    ]
    short_texts = [
        "Two words",
        "two\tWORDS\n",
        "two words more",
        "É",
        "é",
        "a a a a a",
        "a a a a a a",
        "a a a a",
    ]
    texts = [
        *edit_chain,
        *near_threshold_texts,
        *shared_prefix_texts,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    result_df = minhash.find_near_duplicates(documents(*texts), block_nodes=block_nodes)
    assert collect_sorted_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts)


def test_jaccard_threshold_is_inclusive():
    words = generate_text(4, 104).encode().split()
    shingle_sets = ShingleSets(
        SimilarityConfig(), [b" ".join(words[:length]) for length in (104, 79, 78)]
    )
    assert shingle_sets.similar(0, np.array([1, 2])).tolist() == [1]


def test_signature_filter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    def count_candidate_pairs(n_shared_words):
        texts = [
            " ".join(generate_text(seed, 104).split()[:length])
            for seed in range(300)
            for length in (104, n_shared_words)
        ]
        return len(
            filter_candidate_pairs(
                SimilarityConfig(),
                compute_signatures(texts),
                np.arange(600).reshape(-1, 2),
                band=0,
            )
        )

    assert (count_candidate_pairs(79), count_candidate_pairs(44)) == (300, 0)


def test_signature_match_counts_have_binomial_mean_and_variance():
    texts = [
        " ".join(generate_text(seed, 104).split()[:length])
        for seed in range(400)
        for length in (104, 79)
    ]
    signatures = compute_signatures(texts)
    match_counts = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(240 * 0.75, rel=0.01)
    assert match_counts.var() == pytest.approx(240 * 0.75 * 0.25, rel=0.25)


def test_higher_miss_probability_requires_more_matches():
    default_cutoffs = SimilarityConfig().least_matches
    high_miss_cutoffs = SimilarityConfig(miss_probability=0.05).least_matches
    assert all(
        default_cutoffs[n_compared] < high_miss_cutoffs[n_compared] < 0.75 * n_compared
        for n_compared in default_cutoffs
    )


def test_large_near_duplicate_group_requires_linear_work(monkeypatch):
    tile_row_counts = []
    original_per_group = minhash.per_group

    def per_group_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_per_group(tiles, *args)

    monkeypatch.setattr(minhash, "per_group", per_group_spy)
    base_text = generate_text(5, 200)
    result_df = minhash.find_near_duplicates(
        documents(*[apply_random_edits(base_text, seed, 1) for seed in range(1500)]),
        block_nodes=50,
    )
    assert result_df.filter("kept").count() == 1
    assert max(tile_row_counts) < 10 * 1500


def test_preserves_rows_with_null_and_duplicate_ids():
    docs = make_df(
        DOCUMENT_SCHEMA,
        (None, generate_text(1)),
        (5, generate_text(1)),
        (5, generate_text(1)),
        (5, generate_text(2)),
        (3, generate_text(2)),
        (None, None),
    )
    assert rows(minhash.find_near_duplicates(docs)) == [
        (None, 0, None, True),
        (None, 56, 5, False),
        (3, 56, 3, True),
        (5, 56, 3, False),
        (5, 56, 5, True),
        (5, 56, 5, True),
    ]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns():
    input_rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, generate_text(1)),
        (7, generate_text(2)),
        (7, generate_text(2).upper()),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(make_df(DOCUMENT_SCHEMA, *input_rows))
    deduplicated_df = minhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_by_id(
        deduplicated_df.filter(col("node") == "mine"), "doc_id"
    ) == [1, 7, 8, 9]


def test_empty_input_returns_no_rows():
    assert minhash.find_near_duplicates(documents()).collect() == []
