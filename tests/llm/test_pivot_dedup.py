"""Tests for near-duplicate embedding detection against all-pairs cosine similarity."""

import numpy as np
import pytest

from shelfspark.kernels.arrays import normalize_rows
from shelfspark.llm import pivot_dedup, queries
from shelfspark.llm.pivot_dedup import PivotSettings, find_near_duplicate_vectors
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    INVALID_VECTORS,
    make_embeddings_df,
    find_connected_components,
)


def brute_force_dedup(matrix, labels):
    unit_vectors = normalize_rows(matrix)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(range(len(matrix)), zip(*np.nonzero(adjacency)))
    return [
        (i, adjacency[i].sum(), roots[i], roots[i] == i) for i in range(len(matrix))
    ]


def matrix_to_df(spark, matrix, labels):
    return make_embeddings_df(spark, zip(range(len(matrix)), matrix, labels.tolist()))


def test_finds_pairs_just_above_threshold_and_none_below(spark, tmp_path):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(1500, 64)))
    orthogonal = rng.normal(size=(1500, 64))
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    cosines = np.where(np.arange(1500) % 3, 0.9301, 0.9299)[:, None]
    matrix = np.vstack(
        [base, 7 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    labels = np.arange(3000) % 2
    matrix_to_df(spark, matrix, labels).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = np.array(
        sorted(queries.embedding_duplicates(spark, str(tmp_path)).collect())
    )
    expected = np.array(brute_force_dedup(matrix, labels))
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.97 * expected[:, 1].sum() == 0.97 * 2000


@pytest.mark.parametrize(("min_cosine", "pivots_per_root"), [(0.93, 20), (0.8, 1)])
def test_recall_stays_high_with_many_pivots_or_low_threshold(
    spark, min_cosine, pivots_per_root
):
    rng = np.random.default_rng(4)
    cosine = min_cosine + 1e-4
    base = normalize_rows(rng.normal(size=(4000, 64)))
    orthogonal = rng.normal(size=(4000, 64))
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * base).sum(axis=1, keepdims=True) * base
    )
    matrix = np.vstack([base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal])
    df = matrix_to_df(spark, matrix, np.zeros(8000, int))
    result_df = find_near_duplicate_vectors(
        df, min_cosine, PivotSettings(pivots_per_root)
    )
    assert result_df.filter("n_links = 1").count() >= 0.995 * 8000


@pytest.mark.parametrize("block_vectors", [2048, 40])
def test_large_duplicate_groups_match_brute_force(spark, block_vectors):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1200, 32))
    matrix[::3] = matrix[0] + 0.03 * rng.normal(size=(400, 32))
    matrix[1::6], matrix[4::12] = matrix[3], matrix[2]
    labels = (rng.random(1200) < 0.2).astype(int)
    settings = PivotSettings(block_vectors=block_vectors)
    result_df = find_near_duplicate_vectors(
        matrix_to_df(spark, matrix, labels), 0.93, settings
    )
    assert sorted(result_df.collect()) == brute_force_dedup(matrix, labels)


def test_core_to_core_and_core_to_border_edges_match_brute_force(spark, any_limits):
    rng = np.random.default_rng(2)
    angles = np.radians(28) * (np.arange(600) % 3) + rng.normal(0, 0.04, 600)
    matrix = rng.normal(size=(600, 8)) * rng.choice([0.01, 0.08], (600, 1))
    matrix[:, :2] = np.column_stack([np.cos(angles), np.sin(angles)])
    labels = (rng.random(600) < 0.2).astype(int)
    settings = PivotSettings(block_vectors=40)
    result_df = find_near_duplicate_vectors(
        matrix_to_df(spark, matrix, labels), 0.93, settings
    )
    assert sorted(result_df.collect()) == brute_force_dedup(matrix, labels)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*args):
        raise AssertionError("a tile was searched")

    monkeypatch.setattr(pivot_dedup, "_search_tile", fail_if_called)
    matrix = 1 + 0.1 * np.random.default_rng(3).normal(size=(900, 64))
    result_df = find_near_duplicate_vectors(
        matrix_to_df(spark, matrix, np.zeros(900, int)), 0.93
    )
    assert sorted(result_df.collect()) == [
        (key, 899, 0, key == 0) for key in range(900)
    ]


def test_invalid_vectors_and_null_keys_have_no_matches(spark):
    ones = np.ones(16)
    rows = [
        (1, ones, 0),
        (2, ones * 1e300, 0),
        (2, ones * 1e300, 0),
        (3, ones * 1e-300, 0),
    ]
    rows += [(4, ones, None), (5, ones, None), (6, ones, 1), (None, ones, 0)]
    rows += [
        (key, vector, 0) for key, vector in enumerate(INVALID_VECTORS * 2, start=70)
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows), 0.93)
    )
    assert actual[:4] == [(1, 2, 1, True), *[(2, 2, 1, False)] * 2, (3, 2, 1, False)]
    assert actual[4:] == [
        (key, 0, key, True) for key in (4, 5, 6, *range(70, 82), None)
    ]


@pytest.mark.parametrize("rows", [[], [(0, None, 0)]])
def test_preserves_rows_when_no_vectors_are_valid(spark, rows):
    result_df = find_near_duplicate_vectors(make_embeddings_df(spark, rows), 0.93)
    assert result_df.collect() == [(0, 0, 0, True)] * len(rows)
