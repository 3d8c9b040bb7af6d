"""Predict ratings with a saved factor model, and inspect its errors and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import evaluation
from shelfspark.operators.catalogue import build_title_lookup
from shelfspark.operators.factor_model import load_serving_model
from shelfspark.operators.ratings import get_distinct_pairs, filter_valid_ratings
from shelfspark.operators.vector_stats import (
    OUTLIER_Z_THRESHOLD,
    compute_dimension_stats,
    find_outliers,
)
from shelfspark.sources.folders import materialise, scratch_scope
from shelfspark.sources.outputs import OutputFolder
from shelfspark.sources.tables import read_table


def _load_and_score_ratings(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    model = load_serving_model(spark, data_dir, model_dir)
    return evaluation.score(
        read_table(spark, data_dir, "ratings"), model, cheap_rows=True
    )


def predict_requests(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Predict a rating for each request whose user and book are both in the model."""
    model = load_serving_model(spark, data_dir, model_dir)
    return model.predict(read_table(spark, data_dir, "score_requests"))


def score_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each rating the model can score, with its prediction and squared error.

    Writes `scored_ratings`.
    """
    scored = _load_and_score_ratings(spark, data_dir, model_dir)
    return OutputFolder(spark, out_dir)["scored_ratings"].publish(scored)


def ratings_with_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one prediction per rated user-book pair, then join the predictions to the ratings.

    Writes `pair_predictions`.
    """
    ratings = filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    model = load_serving_model(spark, data_dir, model_dir)
    with scratch_scope(spark):
        predictions = model.predict(
            materialise(get_distinct_pairs(ratings)), cheap_rows=True
        )
        saved_predictions = OutputFolder(spark, out_dir)["pair_predictions"].publish(
            predictions
        )
    return evaluation.with_predictions(ratings, saved_predictions)


def model_error(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the model's MSE and RMSE, and count the rows it cannot score."""
    model = load_serving_model(spark, data_dir, model_dir)
    ratings = read_table(spark, data_dir, "ratings")
    return evaluation.error_summary(
        model.predict(ratings, keep_unknown=True, cheap_rows=True)
    )


def model_error_by_book(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute RMSE per book, along with the mean rating and mean prediction to show bias."""
    book_metrics = (
        _load_and_score_ratings(spark, data_dir, model_dir)
        .groupBy("book_id")
        .agg(
            F.expr("count(*) AS n_scored"),
            F.expr("avg(rating) AS mean_rating"),
            F.expr("avg(prediction) AS mean_prediction"),
            F.expr("sqrt(avg(squared_error)) AS rmse"),
        )
    )
    return build_title_lookup(read_table(spark, data_dir, "books")).join(
        book_metrics, "book_id", "right"
    )


def error_quantiles_approx(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Estimate the median and upper quantiles of the absolute error for each star rating."""
    return evaluation.error_quantiles(
        _load_and_score_ratings(spark, data_dir, model_dir)
    )


def factor_stats(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the per-dimension mean and sample variance of the user and book vectors."""
    return compute_dimension_stats(
        load_serving_model(spark, data_dir, model_dir).stacked(), "side"
    )


def factor_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    threshold: float = OUTLIER_Z_THRESHOLD,
) -> DataFrame:
    """Use z-scores to find outlier vectors that would distort clusters and recommendations."""
    return find_outliers(
        load_serving_model(spark, data_dir, model_dir).stacked(), threshold
    )
