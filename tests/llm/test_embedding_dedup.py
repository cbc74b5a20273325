"""Tests for binary quantisation and near-duplicate search against exact cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from seafret.llm.embedding_dedup import (
    VectorSearchConfig,
    binary_quantise,
    build_cosine_estimators,
    find_near_duplicate_vectors,
)
from seafret.session import create_local_dataframe
from tests.llm.corpus import connected_components

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.fixture(scope="module")
def clustered():
    """Return clustered vector rows and their exact near-duplicate adjacency matrix.

    Cosine similarities fall on both sides of the threshold, one cluster holds a third of the rows,
    and some vectors are exact duplicates.
    """
    rng = np.random.default_rng(2)
    cluster = np.concatenate([np.zeros(300, int), rng.integers(1, 200, 600)])
    vectors = unit(
        unit(rng.normal(size=(200, 48)))[cluster] + rng.normal(0, 0.021, (900, 48))
    )
    vectors = np.vstack([vectors, vectors[280:330]])
    cluster = np.append(cluster, cluster[280:330])
    labels = cluster % 2
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(950, dtype=bool)
    )
    return list(zip(range(950), (3 * vectors).tolist(), labels.tolist())), adjacency


def test_cosine_estimate_is_unbiased_and_within_error_bound():
    vector, orthogonal = np.eye(64)[:2]
    query = 0.98 * vector + math.sqrt(1 - 0.98**2) * orthogonal
    errors = []
    for config in (VectorSearchConfig(seed=seed) for seed in range(300)):
        codes, factors = binary_quantise(vector[None] @ config.rotation(64))
        errors.append(
            build_cosine_estimators(codes, factors)[0] @ (query @ config.rotation(64))
            - 0.98
        )
        assert abs(errors[-1]) <= config.error_bounds(factors, 64)[0]
    assert abs(np.mean(errors)) < 3 * np.std(errors) / math.sqrt(len(errors))


def test_counts_each_pair_once_across_cells_and_tiles(spark, clustered):
    rows, adjacency = clustered
    config = VectorSearchConfig(reach=8, cell_rows=64, tile_rows=100)
    result = find_near_duplicate_vectors(
        create_local_dataframe(spark, rows, SCHEMA), config
    )
    roots = connected_components(range(len(rows)), np.argwhere(adjacency).tolist())
    assert sorted(result.collect()) == [
        (n, adjacency[n].sum(), r, n == r) for n, r in roots.items()
    ]


def test_recall_stays_high_when_label_spans_many_cells(spark, clustered):
    rows, adjacency = clustered
    result = find_near_duplicate_vectors(
        create_local_dataframe(spark, rows, SCHEMA), VectorSearchConfig(cell_rows=1)
    )
    n_links = np.array([row.n_links for row in sorted(result.collect())])
    assert (
        n_links <= adjacency.sum(1)
    ).all() and n_links.sum() >= 0.97 * adjacency.sum()


def test_most_pairs_at_threshold_share_a_cell_with_a_million_cells():
    rng = np.random.default_rng(3)
    vectors, noise = unit(rng.normal(size=(2, 1000, 64)))
    orthogonal = unit(noise - (noise * vectors).sum(1, keepdims=True) * vectors)
    neighbours = 0.98 * vectors + math.sqrt(1 - 0.98**2) * orthogonal
    cells = (
        VectorSearchConfig().cells(rotated, 20).to_pylist()
        for rotated in (vectors, neighbours)
    )
    assert (
        np.mean([left[0] in right or right[0] in left for left, right in zip(*cells)])
        > 0.95
    )


def test_invalid_vectors_match_nothing_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    rows += [(23, [1.0, 2.0, 0.0], 1), (24, [-1.0, -2.0], 1)]
    duplicates = [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (None, [1e-300, 2e-300], 1),
        (31, [1e300, 2e300], 1),
    ]
    vectors = create_local_dataframe(spark, rows + duplicates, SCHEMA).withColumn(
        "n_links", lit("x")
    )
    expected = [(n, 0, n, True) for n, _, _ in rows] + [
        (n, 3, 30, n == 30) for n, _, _ in duplicates
    ]
    actual = map(tuple, find_near_duplicate_vectors(vectors).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)
