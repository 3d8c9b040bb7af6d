"""Build tag and author features for the rating network.

Both have too high a cardinality for one-hot encoding, so they are target-encoded: each tag or
author is encoded as how far its books are rated above the global mean, and a book gets the average
encoding of its tags and of its authors. To prevent target leakage, examples are hashed into folds
and each uses only statistics from the training examples in other folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.classifier import mean_label
from shelfspark.operators.joins import lookup
from shelfspark.operators.ratings import split_train_test
from shelfspark.sources.folders import materialise

FOLDS = range(5)

# Smoothing prior: this many pseudo-ratings at the mean regularise rare tags and authors.
PRIOR_RATINGS = 20


def with_book_features(
    examples: DataFrame, books: DataFrame, book_tags: DataFrame
) -> DataFrame:
    """Append the book's tag and author target encodings to `features`, using 0 when missing."""
    catalogue = (
        books.filter("book_id IS NOT NULL")
        .groupBy("book_id")
        .agg(F.expr("max(ext_id) AS ext_id"), F.expr("max(authors) AS authors"))
    )
    train, _ = split_train_test(examples)
    book_stats = materialise(
        catalogue.join(_out_of_fold_sums(train), "book_id", "left")
    )

    tags = (
        book_tags.filter("ext_id IS NOT NULL AND tag_id IS NOT NULL")
        .groupBy("ext_id", F.expr("tag_id AS trait"))
        .agg(F.expr("greatest(max(tag_count), 1) AS weight"))
    )
    authors = book_stats.selectExpr(
        "book_id",
        "explode(array_distinct(split(authors, ', '))) AS trait",
        "1 AS weight",
    )
    tag_encodings = _mean_target_encoding(book_stats, tags, "ext_id", "tag_worth")
    author_encodings = _mean_target_encoding(
        book_stats, authors, "book_id", "author_worth"
    )
    encodings = lookup(
        book_stats.select("book_id", "ext_id"), tag_encodings, "ext_id", "left"
    ).drop("ext_id")
    encodings = materialise(encodings.join(author_encodings, "book_id", "left"))

    extra_features = (
        "array(coalesce(tag_worth[fold], 0D), coalesce(author_worth[fold], 0D))"
    )
    return (
        lookup(_with_fold(examples), encodings, "book_id", "left")
        .withColumn("features", F.expr(f"concat(features, {extra_features})"))
        .select(*examples.columns)
    )


def _with_fold(examples: DataFrame) -> DataFrame:
    return examples.selectExpr(
        "*", f"int(pmod(xxhash64(user_id, book_id), {len(FOLDS)})) AS fold"
    )


def _out_of_fold_sums(train: DataFrame) -> DataFrame:
    """Return each book's out-of-fold count `n_f` and mean-centred label sum `excess_f` per fold."""
    global_mean = mean_label(train)
    sums = [
        F.expr(f"sum(IF(fold = {fold}, 0D, n_examples * {value})) AS {name}_{fold}")
        for name, value in [("n", "1D"), ("excess", f"(label - {global_mean}D)")]
        for fold in FOLDS
    ]
    return _with_fold(train).groupBy("book_id").agg(*sums)


def _mean_target_encoding(
    book_stats: DataFrame, categories: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Return the weighted mean target encoding of each key's categories, as an array by fold."""
    columns = [f"{stat}_{fold}" for stat in ("n", "excess") for fold in FOLDS]
    sums = [F.expr(f"sum({column}) AS {column}") for column in columns]
    encoding_exprs = [
        f"nvl(excess_{fold} / (n_{fold} + {PRIOR_RATINGS}), 0D)" for fold in FOLDS
    ]
    categories = materialise(categories)
    encodings = (
        lookup(categories, book_stats.groupBy(key).agg(*sums), key)
        .groupBy("trait")
        .agg(*sums)
        .selectExpr("trait", f"array({', '.join(encoding_exprs)}) AS worth")
    )
    means = [f"sum(worth[{fold}] * weight) / sum(double(weight))" for fold in FOLDS]
    encoded = lookup(categories, materialise(encodings), "trait")
    return encoded.groupBy(key).agg(
        F.expr(f"array({', '.join(means)}) AS {output_col}")
    )
