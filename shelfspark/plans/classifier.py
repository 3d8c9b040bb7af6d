"""Train and run the rating classifier. Examples are the integer ratings from 0 to 5."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.defaults import EPOCHS, SEED
from shelfspark.operators import classifier
from shelfspark.operators.book_features import with_book_features
from shelfspark.operators.classifier import Network, serving_network
from shelfspark.operators.network_training import fit_network, fit_sigmoid_network
from shelfspark.operators.ratings import PAIR, split_train_test
from shelfspark.sources.folders import materialise, scratch_scope
from shelfspark.sources.outputs import OutputFolder
from shelfspark.sources.tables import read_table, read_tables


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifier.counted_examples(read_table(spark, data_dir, "ratings"))


def _classify_test_set(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    _, test = split_train_test(_load_examples(spark, data_dir))
    return serving_network(spark, data_dir, model_dir).classify(test)


def _train_and_classify(examples: DataFrame, epochs: int, seed: int) -> DataFrame:
    train, test = split_train_test(examples)
    network = fit_network(train, epochs=epochs, seed=seed, allow_empty=True).network
    return classifier.classify_if_trained(network, test)


def classifier_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ratings to features and one-hot labels, sized consistently across both splits."""
    examples = classifier.examples(read_table(spark, data_dir, "ratings"))
    return classifier.with_one_hot_labels(examples).select(
        *PAIR, "split", "features", "label", "label_onehot"
    )


def classifier_train_relu(
    spark: SparkSession,
    data_dir: str,
    *,
    epochs: int = EPOCHS,
    seed: int = SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Train the ReLU network on the training set and return its weights, one row per unit.

    Writes `network_weights`, which serving queries load via `model_dir`.
    """
    with scratch_scope(spark):
        train, _ = split_train_test(materialise(_load_examples(spark, data_dir)))
        network = fit_network(train, epochs=epochs, seed=seed).network
    return network.save(OutputFolder(spark, out_dir)["network_weights"])


def classifier_train_sigmoid(
    spark: SparkSession, data_dir: str, *, seed: int = SEED, out_dir: str | None = None
) -> DataFrame:
    """Train the network with Spark's built-in sigmoid perceptron and return its weights.

    Writes `network_weights`, which serving queries load via `model_dir`.
    """
    train, _ = split_train_test(
        classifier.examples(read_table(spark, data_dir, "ratings"))
    )
    with scratch_scope(spark):
        network = fit_sigmoid_network(materialise(train), seed=seed).network
    return network.save(OutputFolder(spark, out_dir)["network_weights"])


def classifier_history(
    spark: SparkSession, data_dir: str, *, epochs: int = EPOCHS, seed: int = SEED
) -> DataFrame:
    """Return the ReLU network's training loss and accuracy per epoch."""
    with scratch_scope(spark):
        train, _ = split_train_test(materialise(_load_examples(spark, data_dir)))
        return fit_network(train, epochs=epochs, seed=seed, allow_empty=True).history


def classifier_test_predictions(
    spark: SparkSession, data_dir: str, *, epochs: int = EPOCHS, seed: int = SEED
) -> DataFrame:
    """Train the ReLU network and return its class probabilities for each test example."""
    predictions = _train_and_classify(
        materialise(_load_examples(spark, data_dir)), epochs, seed
    )
    return predictions.select(
        *PAIR, "label", "n_examples", "probability", "predicted_rating"
    )


def classifier_with_book_features(
    spark: SparkSession, data_dir: str, *, epochs: int = EPOCHS, seed: int = SEED
) -> DataFrame:
    """Compare the network's test metrics with and without book tag and author features."""
    id_examples = materialise(_load_examples(spark, data_dir))
    books, book_tags = read_tables(spark, data_dir, "books", "book_tags")
    train_counts, test_counts = map(
        classifier.class_counts, split_train_test(id_examples)
    )
    baseline_log_loss = classifier.class_share_log_loss(train_counts, test_counts)

    def evaluate(feature_set: str, examples: DataFrame) -> DataFrame:
        predictions = _train_and_classify(examples, epochs, seed)
        return classifier.classification_metrics(predictions).select(
            F.lit(feature_set).alias("feature_set"),
            F.lit(int(train_counts.sum())).cast("bigint").alias("n_train"),
            "n_test",
            F.lit(baseline_log_loss).cast("double").alias("baseline_log_loss"),
            "log_loss",
            F.try_divide("n_correct", "n_test").alias("accuracy"),
        )

    enriched_examples = materialise(with_book_features(id_examples, books, book_tags))
    return evaluate("ids", id_examples).unionByName(
        evaluate("ids_tags_authors", enriched_examples)
    )


def classifier_probabilities(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return the saved network's class probabilities for each rated user-book pair."""
    pairs = read_table(spark, data_dir, "ratings").select(*PAIR).distinct()
    network = serving_network(spark, data_dir, model_dir)
    return network.classify(classifier.with_id_features(pairs)).select(
        *PAIR, "probability"
    )


def classifier_predict_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Copy the saved network to a model directory and score each request using the copy.

    Writes `network_weights`. A network with incompatible layer shapes is rejected.
    """
    weights_table = OutputFolder(spark, out_dir)["network_weights"]
    serving_network(spark, data_dir, model_dir).save(weights_table)
    requests = classifier.with_id_features(
        read_table(spark, data_dir, "score_requests")
    )
    predictions = Network.load(weights_table).classify(requests)
    return predictions.selectExpr(
        "request_id", *PAIR, "predicted_rating", "array_max(probability) AS confidence"
    )


def classifier_metrics(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved network's accuracy and cross-entropy on the test set."""
    return classifier.classification_metrics(
        _classify_test_set(spark, data_dir, model_dir)
    )


def classifier_confusion(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved network's confusion matrix on the test set."""
    return classifier.confusion_matrix(_classify_test_set(spark, data_dir, model_dir))
