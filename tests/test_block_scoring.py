"""Tests for scoring with vector tables that are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from shelfspark.operators.factor_model import FactorModel
from shelfspark.plans import scoring
from tests.helpers import assert_same_rows, settings, write_tables

BLOCK_SCORING_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.shelfspark.broadcastBytes": "0",
    "spark.shelfspark.blockRows": "500",
    "spark.shelfspark.tileVectors": "60",
}


@pytest.fixture
def model(spark):
    vectors = spark.range(100).selectExpr("id", "array(double(id), 1D) AS features")
    factor_dfs = (
        vectors.withColumnRenamed("id", key) for key in ("user_id", "book_id")
    )
    with settings(spark, BLOCK_SCORING_CONF):
        yield FactorModel(*factor_dfs)


@pytest.fixture
def pairs(spark):
    return spark.range(10_000).selectExpr(
        "id DIV 100 AS user_id", "id % 100 AS book_id"
    )


def test_vectors_are_replicated_once_per_shard_of_other_table(model, pairs):
    joined_pdf = (
        model.with_vectors(pairs).withColumn("task", F.spark_partition_id()).toPandas()
    )
    assert len(joined_pdf) == 10_000
    for key in ("user_id", "book_id"):
        assert joined_pdf.groupby(key).task.nunique().max() == 2
        assert joined_pdf.groupby("task")[key].nunique().max() <= 60


def test_scoring_does_not_use_arrow_udfs(model, pairs, capsys):
    scored = model.predict(pairs)
    scored.explain()
    assert "Arrow" not in capsys.readouterr().out
    assert scored.where("prediction = user_id * book_id + 1").count() == 10_000


@pytest.mark.parametrize("cheap_rows", [False, True])
@pytest.mark.parametrize("per_shard", [60, 20])
def test_skewed_null_and_unknown_ids_keep_each_row_once(
    spark, model, cheap_rows, per_shard
):
    user_expr = (
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 103 END AS user_id"
    )
    df = spark.range(6000).selectExpr("id", user_expr, "nullif(id % 107, 3) AS book_id")
    prediction_expr = (
        "IF(user_id < 100 AND book_id < 100, user_id * book_id + 1D, NULL)"
    )
    limits = {
        "spark.shelfspark.keyRows": 100,
        "spark.shelfspark.tileVectors": per_shard,
    }
    with settings(spark, limits):
        scored = model.predict(df, keep_unknown=True, cheap_rows=cheap_rows)
        assert_same_rows(scored, df.selectExpr("*", prediction_expr))


def test_blocks_reuse_user_vector_exchange(model, pairs, capsys):
    scored = model.predict(pairs)
    assert len(scored.collect()) == 10_000
    scored.explain()
    assert re.search(
        r"ReusedExchange \[user_id#\w+, user_features", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.error_quantiles_approx,
        scoring.model_error,
        scoring.score_ratings,
        scoring.ratings_with_predictions,
    ],
)
def test_scoring_does_not_materialise_file_backed_input(
    spark, tmp_path, monkeypatch, query
):
    vectors = [(key, [key / 8, 1.0]) for key in range(20)]
    ratings = [(user, book, 1.0 + user % 5) for user in range(21) for book in range(21)]
    tables = {"ratings": ratings, "user_vectors": vectors, "book_vectors": vectors}
    data_dir = write_tables(tmp_path, tables)
    expected = query(spark, data_dir).toArrow()
    monkeypatch.setattr("shelfspark.operators.block_scoring.materialise", None)
    with settings(spark, BLOCK_SCORING_CONF):
        assert_same_rows(query(spark, data_dir), expected)


def test_blocks_reuse_book_vector_exchange(spark, model, pairs, capsys):
    with settings(spark, {"spark.shelfspark.tileVectors": 30}):
        scored = model.predict(pairs)
        rows = scored.collect()
    assert sorted(rows) == [(u, b, u * b + 1.0) for u in range(100) for b in range(100)]
    scored.explain()
    assert re.search(
        r"ReusedExchange \[book_id#\w+, book_features", capsys.readouterr().out
    )
