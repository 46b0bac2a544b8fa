"""Test that tiled cosine similarity search finds exactly the same pairs as a brute-force comparison."""

import math

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_sorted_by_id,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import make_df, rows
from tillhouse.llm.cosine_tiles import Tile, unit
from tillhouse.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    compute_principal_axes,
)

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("block_vectors", [4096, 20])
def test_clusters_near_threshold_match_brute_force(block_vectors):
    rng = np.random.default_rng(0)
    centres = unit(rng.normal(size=(25, 18)) * np.geomspace(3, 0.2, 18))
    samples = (
        centres[rng.integers(0, 25, 500)] + rng.normal(0, 0.065, (500, 18))
    ) * rng.uniform(1, 9, (500, 1))
    vectors = np.vstack([samples, samples[:30], np.tile(samples[0], (100, 1))]).astype(
        np.float32
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)

    unit_vectors = unit(vectors.astype(np.float64))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_ids = brute_force_components(
        range(len(vectors)), zip(*adjacency.nonzero())
    )
    embeddings_df = make_df(
        EMBEDDING_SCHEMA, *zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    assert collect_sorted_by_id(
        find_near_duplicate_vectors(embeddings_df, block_vectors=block_vectors),
        "n_links",
        "component_id",
        "kept",
    ) == [
        (degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in enumerate(adjacency.sum(axis=1))
    ]


def test_invalid_vectors_match_nothing_and_duplicate_rows_match_each_other():
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unmatched_rows = [
        *[(vector, 1) for vector in invalid_vectors * 2],
        ([1.0, 1.0], None),
        ([1.0, 1.0], None),
        ([1.0, 1.0, 0.0], 1),
    ]
    matched_rows = [
        (None, [1e38, 1e38], 1),
        (1, [1e-40, 1e-40], 1),
        (2, [1.0, 1.0], 1),
        (2, [1.0, 1.0], 1),
    ]
    embeddings_df = make_df(
        EMBEDDING_SCHEMA,
        *matched_rows,
        *[(vec_id, *row) for vec_id, row in enumerate(unmatched_rows, 10)]
    )
    assert rows(
        find_near_duplicate_vectors(with_conflicting_columns(embeddings_df))
    ) == [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(unmatched_rows))],
    ]


def test_first_principal_axis_is_dominant_and_bounds_prune_dissimilar_pairs():
    vectors = np.random.default_rng(1).normal(size=(300, 8)) * [1, 1, 1, 1, 1, 1, 1, 4]
    axes = compute_principal_axes(
        make_df("embedding array<double>", *[(vector,) for vector in vectors.tolist()])
    )
    assert abs(axes[7, 0]) > 0.95
    left_idx, right_idx = Tile(vectors, axes, 0.93).within_reach(
        slice(0, 300), slice(0, 300)
    )
    cosines = np.triu(unit(vectors) @ unit(vectors).T, 1)
    assert (
        np.count_nonzero(cosines[left_idx, right_idx] >= 0.93)
        == np.count_nonzero(cosines >= 0.93)
        > 0
    )
    assert cosines[left_idx, right_idx].min() > 0.929


def test_empty_input_returns_no_rows():
    assert find_near_duplicate_vectors(make_df(EMBEDDING_SCHEMA)).collect() == []
