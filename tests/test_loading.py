"""Tests for CSV ingestion and its output tables. All input lines are synthetic."""

import csv
import io
import os
import random

import pytest
from shelfspark.operators.ratings import apply_events, get_latest_events
from shelfspark.plans import loading, ratings, ratings_sql
from shelfspark.sources.folders import materialise
from shelfspark.sources.outputs import OutputFolder
from shelfspark.sources.schemas import TABLE_COLUMNS
from shelfspark.sources.tables import read_tables
from tests.awkward_data import make_edge_case_tables, make_book_csv_line
from tests.helpers import (
    assert_matches_sql,
    collect_sorted_rows,
    settings,
    get_shuffled_columns,
    write_tables,
)


def write_input_files(directory, *contents):
    """Write CSV files whose names sort in reverse order of modification time."""
    directory.mkdir()
    for index, text in enumerate(contents):
        path = directory / f"{9 - index} part.csv"
        path.write_bytes(text.encode())
        os.utime(path, (1000 + index, 1000 + index))
    return str(directory)


def test_ratings_file_with_malformed_line_is_rejected_and_reported(spark, tmp_path):
    path = write_input_files(tmp_path / "in", "1,2,3\n4,5,1.5\n", "1,2,3\n1,x,3\n1,2\n")
    loaded_df = loading.load_ratings_csv(
        spark, "", csv_path=path, out_dir=tmp_path / "out"
    )
    output = OutputFolder(spark, tmp_path / "out")
    assert collect_sorted_rows(loaded_df) == [(1, 1, 1, 2, 3.0), (1, 2, 4, 5, 1.5)]
    assert collect_sorted_rows(output["ratings"].read()) == collect_sorted_rows(
        loaded_df
    )
    assert collect_sorted_rows(output["ratings_refused_files"].read()) == [
        (2, 2, "book_id", "1,x,3", 2)
    ]
    assert dict(output["ratings_files"].read().collect())[2].endswith("8%20part.csv")


def test_loaded_tables_are_queryable_from_output_dir(spark, tmp_path):
    out_dir = tmp_path / "out"
    with pytest.raises(FileNotFoundError, match="no table named ratings"):
        ratings.rating_pairs(spark, out_dir)
    loading.load_ratings_csv(
        spark, "", csv_path=write_input_files(tmp_path / "in", "7,8,3"), out_dir=out_dir
    )
    assert collect_sorted_rows(ratings.rating_pairs(spark, out_dir)) == [(7, 8)]


def test_incremental_load_appends_only_new_files(spark, tmp_path):
    out_dir = tmp_path / "out"
    headerless_dir = write_input_files(tmp_path / "plain", "1,1,3\n2,2,3")
    header_dir = write_input_files(tmp_path / "headed", "user_id,book_id,rating\n3,3,3")
    loading.load_ratings_csv(spark, "", csv_path=headerless_dir, out_dir=out_dir)
    loading.load_ratings_with_header(spark, "", csv_path=header_dir, out_dir=out_dir)
    (tmp_path / "plain" / "later.csv").write_text("4,4,3")
    for _ in range(2):
        assert (
            loading.load_ratings_csv(
                spark, "", csv_path=headerless_dir, out_dir=out_dir
            ).count()
            == 3
        )
    assert collect_sorted_rows(ratings.rating_pairs(spark, out_dir)) == [
        (key, key) for key in (1, 2, 3, 4)
    ]

    loading.load_ratings_with_header(
        spark, "", csv_path=header_dir, out_dir=out_dir, replace=True
    )
    assert collect_sorted_rows(ratings.rating_pairs(spark, out_dir)) == [(3, 3)]


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    path = write_input_files(
        tmp_path / "in",
        "Rating,x,BOOK_ID,user_id\n4,a,2,1\n4,a\n",
        "user_id,book_id,rating\n7,,5\n",
        "a,b\n1,2\n",
    )
    loaded_df = loading.load_ratings_with_header(
        spark, "", csv_path=path, out_dir=tmp_path / "out"
    )
    output = OutputFolder(spark, tmp_path / "out")
    assert collect_sorted_rows(loaded_df) == [(1, 2, 1, 2, 4.0), (2, 2, 7, None, 5.0)]
    assert collect_sorted_rows(output["ratings_with_header_quarantine"].read()) == [
        (1, 3, "field_count", "4,a")
    ]
    rejected_df = output["ratings_headers"].read().filter("refusal IS NOT NULL")
    assert collect_sorted_rows(rejected_df) == [
        (3, "a,b", "user_id is not named exactly once")
    ]


def test_books_load_writes_all_columns_and_quarantines_malformed_lines(spark, tmp_path):
    lines = [
        make_book_csv_line("1", "", '"A, ""b"""'),
        make_book_csv_line("x", "1", "B"),
        make_book_csv_line("2", "1", '"C'),
    ]
    path = write_input_files(tmp_path / "in", "\n".join([*lines, "3,4"]))
    loading.load_books_csv(spark, "", csv_path=path, out_dir=tmp_path / "out")
    output = OutputFolder(spark, tmp_path / "out")
    books = output["books"].read()
    assert dict(books.dtypes[2:]) == TABLE_COLUMNS["books"]
    (row,) = books.collect()
    assert row[2:12] == (
        1,
        None,
        3,
        None,
        None,
        "007",
        None,
        "Ash, Birch",
        -50,
        'A, "b"',
    )
    assert row.average_rating == 4.25
    reasons_df = output["books_quarantine"].read().select("line_no", "reason")
    assert collect_sorted_rows(reasons_df) == [
        (2, "book_id"),
        (3, "quoting"),
        (4, "field_count"),
    ]


@pytest.mark.parametrize(
    ("load", "kind", "text", "expected"),
    [
        (loading.load_tags_csv, "tags", '1,"a,b"\nx,y\n', (1, 1, 1, "a,b")),
        (
            loading.load_book_tags_csv,
            "book_tags",
            "1,2,many\nx,y\n",
            (1, 1, 1, 2, None),
        ),
    ],
)
def test_tag_files_load_from_directory(spark, tmp_path, load, kind, text, expected):
    loaded_df = load(
        spark,
        "",
        csv_path=write_input_files(tmp_path / "in", text),
        out_dir=tmp_path / "out",
    )
    assert collect_sorted_rows(loaded_df) == [expected]
    quarantine_df = OutputFolder(spark, tmp_path / "out")[f"{kind}_quarantine"].read()
    assert collect_sorted_rows(quarantine_df.select("line")) == [("x,y",)]


def test_title_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = loading.upsert_book_titles(spark, awkward_dir, out_dir=tmp_path)
    second_df = loading.upsert_book_titles(spark, awkward_dir, out_dir=tmp_path)
    assert collect_sorted_rows(second_df.drop("outcome")) == collect_sorted_rows(
        first_df.drop("outcome")
    )
    assert collect_sorted_rows(second_df.select("outcome").distinct()) == [
        ("unchanged",)
    ]


def test_feed_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = ratings.merge_feed_into_ratings(spark, awkward_dir, out_dir=tmp_path)
    second_df = ratings.merge_feed_into_ratings(spark, awkward_dir, out_dir=tmp_path)
    assert collect_sorted_rows(second_df) == collect_sorted_rows(first_df)


def test_merge_reflects_changes_to_ratings_table(spark, tmp_path):
    for n_rows in (1, 2):
        inputs = {"ratings": [(1, 1, 3.0)] * n_rows, "rating_feed": []}
        data_dir = write_tables(tmp_path / f"day-{n_rows}", inputs)
        merged_df = ratings.merge_feed_into_ratings(
            spark, data_dir, out_dir=tmp_path / "out"
        )
        assert merged_df.count() == n_rows


def test_large_merge_shuffles_ratings_once(spark, small_dir, tight_limits, capsys):
    existing_df, feed_df = read_tables(spark, small_dir, "ratings", "rating_feed")
    merged_df = apply_events(existing_df, materialise(get_latest_events(feed_df)))
    assert [
        "rating" in columns for columns in get_shuffled_columns(merged_df, capsys)
    ] == [True, False]


def test_late_events_do_not_overwrite_newer_events(spark, awkward_dir, tmp_path):
    tables = make_edge_case_tables()
    for day in range(2):
        inputs = {
            "ratings": tables["ratings"],
            "rating_feed": tables["rating_feed"][day::2],
        }
        data_dir = write_tables(tmp_path / f"day-{day}", inputs)
        merged_df = ratings.merge_feed_into_ratings(
            spark, data_dir, out_dir=tmp_path / "out"
        )
    assert_matches_sql(merged_df, awkward_dir, ratings_sql.MERGE_FEED_INTO_RATINGS)


def test_train_and_test_are_written_to_separate_partitions(
    spark, awkward_dir, tmp_path
):
    split_df = ratings.ratings_split(spark, awkward_dir, out_dir=tmp_path)
    table_path = OutputFolder(spark, tmp_path)["ratings_split"].latest_path()
    for name in ("train", "test"):
        expected_df = split_df.filter(split_df.split == name).drop("split")
        assert collect_sorted_rows(
            spark.read.parquet(f"{table_path}/split={name}")
        ) == collect_sorted_rows(expected_df)
