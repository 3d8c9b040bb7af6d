"""Test reports against hand-computed results on a dataset of five books and three users.

Predicted scores for books 1 to 5 are 1, 3, 2, 2, 5 for user 10 and 0, 0, 0, 4, 4 for user 20.
User 30 has no factor vector. Books 1 to 3 form cluster 0. Only the (user, book) pair (30, 4) is
in the test split.
"""

from math import log2, sqrt

import pytest
from pytest import approx

from shelfspark.plans import (
    catalogue,
    classifier,
    clusters,
    ratings,
    recommendations,
    scoring,
)
from tests.helpers import book, collect_sorted_rows, write_tables

TABLES = {
    "books": [
        book(1, 101, "A"),
        book(2, 102, "B"),
        book(3, 103, None),
        book(4, 104, "D"),
        *[book(5, 105, "E")] * 2,
    ],
    "tag_names": [(1, "fantasy"), (2, "classic"), (2, "Classic")],
    "book_tags": [
        (101, 1, 1),
        (101, 2, 1),
        (101, 2, 9),
        (103, 1, 1),
        (104, 2, 1),
        (109, 7, 1),
    ],
    "ratings": [
        *[(10, 1, 2.0), (10, 1, 4.0), (10, 1, 4.0), (10, 5, 3.5)],
        *[(20, 4, 5.0), (20, 9, 1.0), (20, 2, None), (30, 4, 3.0)],
    ],
    "to_read": [(10, 1), (10, 4), (10, 4), (10, 2), (20, 3), (20, 2), (30, 1)],
    "user_vectors": [(10, [1, 0.5]), (20, [0, 1])],
    "book_vectors": [(1, [1, 0]), (2, [3, 0]), (3, [2, 0]), (4, [0, 4]), (5, [3, 4])],
    "cluster_centres": [(0, [2, 0]), (1, [1.5, 4])],
    "network_weights": [
        (0, unit, [0, 0], float(unit == 4), "softmax") for unit in range(6)
    ],
}
EXPECTED_RESULTS = [
    (
        recommendations.because_you_liked,
        {"k": 1},
        [(10, 1, 1, 2, "B", 1.0), (20, 1, 4, 5, "E", 0.8), (30, 1, 4, 5, "E", 0.8)],
    ),
    # User 10 is recommended books 2 and 3 and has 2 and 4 on their to-read list.
    # User 20 is recommended books 5 and 1, neither of which is on their list.
    (
        recommendations.ranking_quality,
        {"k": 2},
        [(2, 1, 0.5, 0.25, 0.25, approx(1 / (1 + 1 / log2(3)) / 2))],
    ),
    (
        recommendations.rank_to_read,
        {},
        [
            (10, 2, 1, "B", 3.0),
            (10, 4, 2, "D", 2.0),
            (20, 2, 1, "B", 0.0),
            (20, 3, 2, None, 0.0),
        ],
    ),
    (
        recommendations.recommendation_exposure,
        {"k": 2},
        [(1, 0, 0, 3), (2, 1, 0, 0), (3, 0, 0, 0), (4, 1, 1, 2), (5, 2, 1, 1)],
    ),
    (
        clusters.cluster_picks_for_users,
        {},
        [
            (10, 1, 1, 0, 2, "B", 1.0),
            (20, 1, 4, 1, 5, "E", 2.25),
            (30, 1, 4, 1, 5, "E", 2.25),
        ],
    ),
    # Each tag is on two of the five books.
    (
        clusters.cluster_tag_profile,
        {},
        [
            (0, 1, 1, "fantasy", 2, approx(2 / 3), approx(5 / 3)),
            (0, 2, 2, "classic", 1, approx(1 / 3), approx(5 / 6)),
            (1, 1, 2, "classic", 1, 0.5, 1.25),
        ],
    ),
    (
        catalogue.broken_references,
        {},
        [
            ("book_without_tags", 2, 1),
            ("book_without_tags", 5, 2),
            ("rated_book_unknown", 9, 1),
            ("repeated_book_id", 5, 2),
            ("repeated_tag_id", 2, 2),
            ("tag_without_name", 7, 1),
            ("tagged_book_unknown", 109, 1),
        ],
    ),
    (
        ratings.split_counts,
        {},
        [("all", 7, 3, 4, 1), ("test", 1, 1, 1, 1), ("train", 6, 2, 4, 0)],
    ),
    # The seven valid ratings sum to 22.5, and their squares sum to 83.25.
    (
        ratings.rating_matrix_profile,
        {},
        [approx((8, 7, 3, 4, 5, 5 / 12, 22.5 / 7, (83.25 - 22.5**2 / 7) / 6, 4, 3))],
    ),
    (
        classifier.classifier_confusion,
        {},
        [
            (
                (3, predicted, predicted == 4, predicted == 4)
                if actual == 3
                else (actual, predicted, 0, None)
            )
            for actual in range(6)
            for predicted in range(6)
        ],
    ),
    (
        catalogue.book_rating_summary,
        {},
        [
            (1, "A", 0, 1, 0, 2, 0, 3, approx(10 / 3)),
            (2, "B", 0, 0, 0, 0, 0, 0, None),
            (3, None, 0, 0, 0, 0, 0, 0, None),
            (4, "D", 0, 0, 1, 0, 1, 2, 4.0),
            (5, "E", 0, 0, 0, 0, 0, 0, None),
        ],
    ),
    (
        scoring.model_error_by_book,
        {},
        [
            (1, "A", 3, approx(10 / 3), 1.0, approx(sqrt(19 / 3))),
            (4, "D", 1, 5.0, 4.0, 1.0),
            (5, "E", 1, 3.5, 5.0, 1.5),
        ],
    ),
    (ratings.repeated_rating_pairs, {}, [(10, 1, 3, 2, 2.0, 4.0)]),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shelf"), TABLES)


@pytest.mark.parametrize(("query", "options", "expected"), EXPECTED_RESULTS)
def test_report_matches_expected_results(spark, data_dir, query, options, expected):
    assert collect_sorted_rows(query(spark, data_dir, **options)) == expected


def test_factor_outliers_detects_single_outlier(spark, tmp_path):
    # One value differs from 24 identical values by d. It lies 24d/25 from the mean and the
    # standard deviation is d/5, so its z-score is 4.8.
    vectors = [(book_id, [1.0, 7.0 * (book_id == 3)]) for book_id in range(25)]
    data_dir = write_tables(
        tmp_path, {"book_vectors": vectors, "user_vectors": vectors[:10]}
    )
    assert collect_sorted_rows(scoring.factor_outliers(spark, data_dir)) == [
        ("book", 3, 1, 1, approx(4.8))
    ]
