"""End-to-end job tests, from input files to output tables."""

from pathlib import Path

import duckdb
import numpy as np
import pytest

from shelfspark.jobs import rating_classifier
from shelfspark.plans.shared_sql import VALID_RATINGS
from shelfspark.sources.outputs import OutputFolder
from shelfspark.sources.schemas import TABLE_COLUMNS
from tests.helpers import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def csv_dir(small_dir, tmp_path_factory):
    """Export the sample data as CSV files and return their directory."""
    directory = tmp_path_factory.mktemp("csv")
    queries = {
        "ratings": f"SELECT * FROM {VALID_RATINGS}",
        "ratings_with_header": "SELECT rating AS Rating, 7 AS via, book_id, user_id FROM ratings",
        "books": "SELECT * FROM books",
        "tags": "SELECT * FROM tag_names",
        "book_tags": "SELECT * FROM book_tags",
    }
    for name, sql in queries.items():
        relation = duckdb.from_arrow(run_sql(small_dir, sql))
        relation.write_csv(
            str(directory / f"{name}.csv"), header=name.endswith("header")
        )
    return str(directory)


def link_trained_tables(link_dir, data_dir, output):
    """Symlink the input tables into `link_dir`, replacing saved models with the job's outputs."""
    targets = {name: Path(data_dir, f"{name}.parquet") for name in TABLE_COLUMNS}
    for name in ("user_vectors", "book_vectors"):
        targets[name] = Path(output["factor_model"].latest_path(), f"{name}.parquet")
    if output["cluster_centres"].latest():
        targets["cluster_centres"] = output["cluster_centres"].latest_path()
    for name, target in targets.items():
        Path(link_dir, f"{name}.parquet").symlink_to(target)
    return str(link_dir)


def test_classifier_is_not_retrained_on_rerun(
    spark, small_dir, csv_dir, tmp_path, monkeypatch
):
    first_df = rating_classifier.run_classifier(
        spark, csv_dir, csv=True, out_dir=tmp_path
    )
    output = OutputFolder(spark, tmp_path)
    (summary,), (result,) = (
        output["classifier_summary"].read().collect(),
        first_df.collect(),
    )
    assert summary.column_names == ["Rating", "book_id", "user_id", "via"]
    assert summary.n_all == result.n_train + result.n_test
    assert (result.user_id, result.book_id) == (
        100,
        3753,
    ) and 1 <= result.predicted_rating <= 5
    assert output["training_history"].read().count() == 20

    monkeypatch.setattr(rating_classifier, "fit_network", None)
    assert_same_rows(
        rating_classifier.run_classifier(spark, small_dir, out_dir=tmp_path), first_df
    )
