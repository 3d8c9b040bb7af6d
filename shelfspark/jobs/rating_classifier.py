"""Job that trains, saves and evaluates the neural rating classifier and writes its predictions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.defaults import BATCH_SIZE, EPOCHS, HIDDEN_LAYERS, SEED, SPLIT_SEED
from shelfspark.ingest.csv_files import read_ratings_with_header
from shelfspark.jobs.requests import requests_for
from shelfspark.operators.classifier import (
    Network,
    classification_metrics,
    counted_examples,
    with_id_features,
)
from shelfspark.operators.network_training import fit_network
from shelfspark.operators.ratings import PAIR, split_train_test
from shelfspark.sources.folders import join_path, materialise, scratch_scope
from shelfspark.sources.outputs import OutputFolder, VersionedFolder
from shelfspark.sources.tables import collect_parameter_rows, read_table

log = logging.getLogger(__name__)

REPORTED_FIGURES = ("n_train", "n_test", "accuracy_pct", "log_loss")


def run_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DataFrame | None = None,
    model_dir: str | None = None,
    hidden: tuple[int, ...] = HIDDEN_LAYERS,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
    split_seed: int = SPLIT_SEED,
    csv: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Train and save the rating classifier, then reload it for evaluation and prediction.

    If `model_dir` (by default the output's `network_weights`) contains a complete model, training
    is skipped. Writes `training_history`, `classifier_summary` and the returned
    `predicted_ratings`. With `csv`, the input is `ratings_with_header.csv`.
    """
    out = OutputFolder(spark, out_dir)
    model_store = (
        VersionedFolder(spark, model_dir) if model_dir else out["network_weights"]
    )
    requests = requests_for(spark) if requests is None else requests
    with scratch_scope(spark):
        ratings, column_names = _read_ratings(spark, data_dir, csv)
        train, test = split_train_test(
            materialise(counted_examples(ratings, split_seed))
        )

        if model_store.latest():
            log.info("Using the network saved in %s", model_store.path)
        else:
            fit_result = fit_network(
                train, hidden=hidden, epochs=epochs, batch_size=batch_size, seed=seed
            )
            out["training_history"].publish(fit_result.history)
            fit_result.network.save(model_store)
        network = Network.load(model_store)

        n_train = train.selectExpr("coalesce(sum(n_examples), 0)").first()[0]
        summary = (
            classification_metrics(network.classify(test))
            .selectExpr(f"{n_train}L + n_test AS n_all", f"{n_train}L AS n_train", "*")
            .withColumn("column_names", F.lit(column_names))
        )
        metrics = out["classifier_summary"].publish(summary).first()
        log.info("Classifier summary: %s", metrics.asDict())

        dtypes = dict(summary.dtypes)
        metric_cols = [
            F.lit(metrics[name]).cast(dtypes[name]).alias(name)
            for name in REPORTED_FIGURES
        ]
        predictions = network.classify(with_id_features(requests))
        report = predictions.select(
            "request_id", *PAIR, "predicted_rating", *metric_cols
        )
        return out["predicted_ratings"].publish(report)


def rating_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the classifier on the `score_requests` table in `data_dir`."""
    return run_classifier(
        spark, data_dir, requests=read_table(spark, data_dir, "score_requests")
    )


def _read_ratings(
    spark: SparkSession, data_dir: str, csv: bool
) -> tuple[DataFrame, list[str]]:
    """Return the ratings and their source column names."""
    if not csv:
        ratings = read_table(spark, data_dir, "ratings")
        return ratings, ratings.columns
    ratings, names = read_ratings_with_header(
        spark, join_path(data_dir, "ratings_with_header.csv")
    )
    return ratings, sorted(row.column_name for row in collect_parameter_rows(names))
