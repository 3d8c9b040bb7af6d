"""Sketch-based estimates stay within tolerance of the exact results."""

import pytest

from shelfspark.operators.catalogue import compute_tag_reach
from shelfspark.plans import catalogue, catalogue_sql, scoring, scoring_sql
from tests.helpers import book, make_table_df, collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_tag_reach(spark, data_dir):
    estimated = collect_sorted_rows(catalogue.tag_reach_approx(spark, data_dir))
    exact = collect_sorted_rows(run_sql(data_dir, catalogue_sql.EXACT_TAG_REACH))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3] == pytest.approx(exact_row[3], rel=0.05, abs=2)


def test_error_quantiles(spark, data_dir):
    exact = dict(collect_sorted_rows(run_sql(data_dir, scoring_sql.ERRORS_BY_STARS)))
    rows = scoring.error_quantiles_approx(spark, data_dir).collect()
    assert {row.stars: row.n_scored for row in rows} == {
        s: len(e) for s, e in exact.items()
    }
    for stars, n_scored, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                i for i, error in enumerate(exact[stars], start=1) if error == estimate
            ]
            assert (
                min(abs(rank - quantile * n_scored) for rank in ranks)
                <= n_scored / 1000 + 1
            )


def test_tag_sketches_merge_in_memory_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr("shelfspark.operators.catalogue.TAGS_PER_TASK", 8)
    ratings = make_table_df(
        spark, "ratings", [(u, b, 3.0) for b in range(10) for u in range(b, b + 5)]
    )
    books = make_table_df(
        spark, "books", [book(b, 100 + b, "title") for b in range(10)]
    )
    book_tags = [(100 + b, tag, 1) for tag in range(40) for b in range(tag % 10 + 1)]
    reach_df = compute_tag_reach(
        ratings, books, make_table_df(spark, "book_tags", book_tags * 2)
    )
    assert sorted(collect_sorted_rows(reach_df)) == [
        (tag, tag % 10 + 1, tag % 10 + 5) for tag in range(40)
    ]
