"""Tests for least-squares fitting against a NumPy reference, and for factor model scoring."""

from collections import defaultdict

import numpy as np
import pytest
from shelfspark.operators.factor_model import FactorModel
from shelfspark.operators.least_squares import RatingBlocks, fit_side
from shelfspark.operators.ratings import filter_valid_ratings
from shelfspark.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    make_table_df,
    ridge_fit,
    collect_sorted_rows,
    settings,
    get_shuffle_file_sizes,
    get_shuffled_columns,
    make_vector_df,
    collect_vectors,
)


@pytest.fixture(scope="module")
def ratings(spark, awkward_dir):
    return filter_valid_ratings(read_table(spark, awkward_dir, "ratings"))


@pytest.fixture(scope="module")
def saved(spark, awkward_dir):
    model = FactorModel.read(spark, awkward_dir)
    return collect_vectors(model.users, "user_id"), collect_vectors(
        model.books, "book_id"
    )


def swap_user_and_book(rows):
    return [(book, user, rating) for user, book, rating in rows]


def split_user_book_vectors(stacked_df):
    vectors_by_side = defaultdict(dict)
    for row in stacked_df.collect():
        assert row.id not in vectors_by_side[row.side]
        vectors_by_side[row.side][row.id] = np.array(row.features)
    return vectors_by_side["user"], vectors_by_side["book"]


def assert_same_vectors(actual, expected, tolerance=1e-8):
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        np.testing.assert_allclose(actual[key], vector, atol=tolerance)


def test_non_broadcast_scoring_does_not_shuffle_vectors_with_ratings(
    spark, awkward_dir, ratings, capsys
):
    model = FactorModel.read(spark, awkward_dir)
    expected = collect_sorted_rows(model.predict(ratings))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scored_df = model.predict(ratings)
        (shuffled_columns,) = [
            columns
            for columns in get_shuffled_columns(scored_df, capsys)
            if "rating" in columns
        ]
        assert not any("features" in name for name in shuffled_columns)
        assert collect_sorted_rows(scored_df) == expected


def test_multi_pass_fit_matches_numpy_reference(spark):
    rng = np.random.default_rng(0)
    rows = [
        (u, b, float(rng.integers(1, 6))) for u in range(40) for b in range(u % 3, 60)
    ]
    book_vectors = rng.normal(size=(60, 4))
    ratings = make_table_df(spark, "ratings", rows)
    fixed_df = make_vector_df(spark, "book_id", range(60), book_vectors)
    limits = {"broadcastBytes": 0, "blockRows": 200, "keyRows": 59}
    with settings(
        spark, {f"spark.shelfspark.{name}": value for name, value in limits.items()}
    ):
        fitted_df = fit_side(ratings, "user_id", fixed_df, 0.1)
    assert_same_vectors(
        collect_vectors(fitted_df, "user_id"), ridge_fit(rows, book_vectors, 0.1)
    )


def test_sparse_fit_sends_only_referenced_fixed_vectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [
        (u, 7 * b, float(rng.integers(1, 6)))
        for u in range(70)
        for b in range(u % 3, 6)
    ]
    book_vectors = rng.normal(size=(900, 4))
    ratings = make_table_df(spark, "ratings", rows)
    fixed_df = make_vector_df(spark, "book_id", range(900), book_vectors)
    monkeypatch.setattr(RatingBlocks, "_reading_lanes", None)
    limits = {"broadcastBytes": 0, "blockRows": 7, "keyRows": 5}
    with settings(
        spark, {f"spark.shelfspark.{name}": value for name, value in limits.items()}
    ):
        fitted_df = fit_side(ratings, "user_id", fixed_df, 0.1)
    assert fitted_df.columns == ["user_id", "n_ratings", "features"]
    assert_same_vectors(
        collect_vectors(fitted_df, "user_id"), ridge_fit(rows, book_vectors, 0.1)
    )
