"""Tests on a dataset of five books and two users, with hand-computed expected results."""

import pytest

from shelfspark.plans import catalogue, clusters, ratings, recommendations, scoring
from tests.helpers import book, collect_sorted_rows, write_tables

TABLES = {
    "books": [
        book(1, 101, "Alpha"),
        book(2, 102, "Beta, Again"),
        book(3, 103, None),
        book(4, 1, " Delta"),
        book(5, 105, "Alpha"),
        book(None, 106, "Orphan"),
    ],
    "tag_names": [(1, "fantasy"), (2, "classic"), (3, "poetry")],
    "book_tags": [
        (101, 2, 9),
        (101, 1, 1),
        (101, 2, 1),
        (102, 3, 1),
        (103, 1, 1),
        (1, 3, 1),
    ],
    "ratings": [(10, 1, 2.0), (10, 2, 3.0), (10, 5, 4.0), (20, 4, 5.0), (20, 5, 2.0)],
    "user_vectors": [(10, [1, 0.5]), (20, [0, 1])],
    "book_vectors": [(1, [1, 0]), (2, [3, 0]), (3, [2, 0]), (4, [0, 4]), (5, [3, 4])],
    "cluster_centres": [(0, [2, 0]), (1, [1.5, 4])],
    "score_requests": [(1, 10, 2)],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), TABLES)


def test_tags_are_joined_on_external_id(spark, data_dir):
    assert collect_sorted_rows(catalogue.tagged_books(spark, data_dir)) == [
        (1, "Alpha", ["fantasy", "classic", "classic"]),
        (2, "Beta, Again", ["poetry"]),
        (4, " Delta", ["poetry"]),
        (5, "Alpha", []),
    ]


def test_recommendation_report_includes_all_sections(spark, data_dir):
    report_df = recommendations.recommendation_report(spark, data_dir, k=2)
    assert collect_sorted_rows(report_df.drop("request_id")) == [
        ("prediction", 1, 2, "Beta, Again", 3.0),
        ("rating_count", 1, None, None, 3.0),
        ("recommended", 1, 5, "Alpha", 5.0),
        ("recommended", 2, 2, "Beta, Again", 3.0),
        ("similar", 1, 1, "Alpha", 1.0),
        ("similar", 2, 2, "Beta, Again", 1.0),
        ("title", 1, 2, "Beta, Again", None),
    ]


def test_rated_books_are_excluded_before_ranking(spark, data_dir):
    unread_df = recommendations.recommend_unread(spark, data_dir).filter("user_id = 10")
    assert collect_sorted_rows(unread_df) == [
        (10, 1, 3, None, 2.0),
        (10, 2, 4, " Delta", 2.0),
    ]


def test_error_and_vector_statistics(spark, data_dir):
    assert scoring.model_error(spark, data_dir).first() == (5, 0, 1.4, 1.4**0.5)
    first, second = collect_sorted_rows(
        scoring.factor_stats(spark, data_dir).filter("side = 'book'")
    )
    assert first[2:] + second[2:] == pytest.approx((5, 1.8, 1.7, 5, 1.6, 4.8))


def test_untitled_book_counts_in_cluster_cost_but_is_excluded_from_report(
    spark, data_dir
):
    assert collect_sorted_rows(clusters.cluster_cost(spark, data_dir)) == [
        (0, 3, 2.0, 6.5),
        (1, 2, 4.5, 6.5),
    ]
    report_df = clusters.cluster_report(spark, data_dir).select(
        "rank", "book_id", "sq_dist"
    )
    assert collect_sorted_rows(report_df) == [(1, 1, 1.0), (2, 2, 1.0)]


def test_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    ratings.user_top_rated(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<book_id:bigint,original_title:string>" in plan
    assert "GreaterThan(rating,-Infinity)" in plan
