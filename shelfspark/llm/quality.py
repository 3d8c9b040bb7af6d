"""Document quality classifier using gradient-boosted trees on document-level text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.kernels.arrays import flatten_lists, to_lists
from shelfspark.llm.boosted_trees import BoostedTrees, BoostingSettings, fit_trees
from shelfspark.llm.text_statistics import STATISTICS, document_statistics
from shelfspark.llm.texts import text_or_empty


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add or replace `statistics`, the `STATISTICS` values of `text`, treating null as empty."""

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return to_lists(document_statistics(texts))

    return documents.withColumn("statistics", compute_statistics(text_or_empty("text")))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train a model to predict `labels.quality` (0 or 1) from `text`, joining on `doc_id`.

    At most `max_examples` labelled documents are sampled by a hash of the id, so the model does
    not depend on row order. Labels that are not 0 or 1, or that match no document, are ignored.
    Rows are deduplicated, and an id with conflicting labels contributes to both classes.
    With no training examples, the model always predicts 0.5. Other columns are ignored.
    """
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "quality"]
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .filter(F.col("quality").isin(0, 1))
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = (
        with_statistics(labelled)
        .drop("text")
        .distinct()
        .orderBy(*sort_keys, "statistics")
        .limit(max_examples)
        .toArrow()
    )
    features = flatten_lists(examples["statistics"]).reshape(-1, len(STATISTICS))
    return fit_trees(features, np.asarray(examples["quality"]), settings)


def with_quality(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add or replace `quality_score`, the predicted probability that `text` has label 1.

    The score depends only on the full text, so identical texts get identical scores. Null is
    treated as empty. All rows and other columns are preserved, and empty input returns no rows.
    """

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(document_statistics(texts)))

    return documents.withColumn("quality_score", predict_quality(text_or_empty("text")))
