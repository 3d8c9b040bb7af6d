"""Tests for vector and rating column expressions."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from shelfspark.functions import ratings, vectors
from shelfspark.kernels.arrays import row_sums
from shelfspark.sources.tables import create_small_df


def evaluate_on_vectors(spark, a, b, column):
    df = create_small_df(spark, [(a, b)], "a array<double>, b array<double>")
    return df.select(column).first()[0]


@pytest.mark.parametrize("length", [1, 3, 50, 51])
def test_vector_sums_match_numpy_kernels_exactly(spark, length):
    a, b = np.random.default_rng(length).normal(size=(2, 1, length))
    operands = a[0].tolist(), b[0].tolist()
    assert (
        evaluate_on_vectors(spark, *operands, vectors.dot("a", "b"))
        == row_sums(a * b)[0]
    )
    distance = evaluate_on_vectors(spark, *operands, vectors.squared_distance("a", "b"))
    assert distance == row_sums((a - b) ** 2)[0]


@pytest.mark.parametrize(
    ("a", "b", "expected"),
    [
        ([1.0, 0.0], [3.0, 4.0], 0.6),
        ([30.0, 40.0], [2.0, 0.0], 0.6),
        ([3.0, 4.0], [-3.0, -4.0], -1.0),
        ([1e90, 0.0], [1e90, 0.0], pytest.approx(1)),
        ([1e-90, 0.0], [1e-90, 0.0], pytest.approx(1)),
        ([0.0, 0.0], [3.0, 4.0], None),
        ([1.0], [3.0, 4.0], None),
        (None, [3.0, 4.0], None),
    ],
)
def test_cosine_similarity(spark, a, b, expected):
    assert (
        evaluate_on_vectors(spark, a, b, vectors.cosine_similarity("a", "b"))
        == expected
    )


def test_ml_vector_conversion_round_trips(spark):
    round_trip = vector_to_array(vectors.to_ml_vector("a"))
    assert evaluate_on_vectors(spark, [1.5, 0.0, -2.0], None, round_trip) == [
        1.5,
        0.0,
        -2.0,
    ]


def test_is_finite_excludes_nan_infinity_and_null(spark):
    values = [(value,) for value in (0.0, -1e308, math.nan, math.inf, -math.inf, None)]
    finite_df = create_small_df(spark, values, "rating double").filter(
        ratings.is_finite()
    )
    assert [row.rating for row in finite_df.collect()] == [0.0, -1e308]


def test_split_is_determined_by_hash_of_seed_and_key(spark):
    split_df = (
        spark.range(-500, 500)
        .repartition(3)
        .select("id", ratings.assign_split("id", seed=9))
    )
    for key, split in split_df.collect():
        is_train = hashlib.md5(f"9:{key}".encode()).hexdigest() < "cccd"
        assert split == ("train" if is_train else "test")


def test_train_share_is_configurable(spark):
    split_df = spark.range(10_000).select(
        ratings.assign_split("id", train_share=0.3).alias("split")
    )
    assert split_df.filter("split = 'train'").count() == pytest.approx(3000, abs=150)
    with pytest.raises(ValueError, match="train_share"):
        ratings.assign_split("id", train_share=1.0)


def test_one_hot_and_argmax(spark):
    df = create_small_df(
        spark, [(3, [0.1, 0.4, 0.4, 0.1])], "label int, probability array<double>"
    )
    one_hot, predicted_label = df.select(
        ratings.one_hot("label", 6), ratings.argmax()
    ).first()
    assert one_hot == [0, 0, 0, 1, 0, 0]
    assert predicted_label == 1
