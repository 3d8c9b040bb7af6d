"""Tests for k-means against NumPy and `pyspark.ml` reference implementations."""

import hashlib

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator

from shelfspark.functions.vectors import to_ml_vector
from shelfspark.kernels.centres import find_nearest_centres
from shelfspark.operators import kmeans
from shelfspark.operators.kmeans import Centres
from shelfspark.plans import clusters
from shelfspark.sources.outputs import OutputFolder
from shelfspark.sources.tables import read_table, create_small_df
from tests.helpers import (
    LOW_MEMORY_CONF,
    settings,
    make_vector_df,
    collect_vectors,
    write_tables,
)


def squared_distances(matrix, centres):
    return ((matrix[:, None] - centres) ** 2).sum(axis=2)


def run_lloyd_kmeans(matrix, centres):
    for _ in range(50):
        nearest = squared_distances(matrix, centres).argmin(axis=1)
        members = [matrix[nearest == index] for index in range(len(centres))]
        centres = np.array(
            [m.mean(axis=0) if len(m) else c for m, c in zip(members, centres)]
        )
    return centres


def load_saved_vectors(spark, data_dir, entity="book"):
    vectors = collect_vectors(
        read_table(spark, data_dir, f"{entity}_vectors"), f"{entity}_id"
    )
    return sorted(vectors), np.array([vectors[key] for key in sorted(vectors)])


def test_ties_resolve_to_first_centre_with_large_coordinates():
    centres = 1e9 + np.array([[0.0, 2.0], [2.0, 0.0], [2.0, 0.0]])
    vectors = 1e9 + np.array([[1.0, 1.0], [1.25, 1.0], [1.0, 1.25]])
    assert find_nearest_centres(vectors, centres).tolist() == [0, 1, 0]


def test_refined_centres_match_reference_kmeans(
    spark, awkward_dir, any_limits, tmp_path
):
    _, matrix = load_saved_vectors(spark, awkward_dir)
    initial_centres = Centres.from_table(
        read_table(spark, awkward_dir, "cluster_centres")
    )
    expected = run_lloyd_kmeans(matrix, initial_centres.points)
    sq_dists = squared_distances(matrix, expected)

    rows = sorted(
        clusters.kmeans_refine_centres(spark, awkward_dir, out_dir=tmp_path).collect()
    )
    assert [row.cluster_id for row in rows] == initial_centres.ids.tolist()
    for index, row in enumerate(rows):
        member_costs = sq_dists[sq_dists.argmin(axis=1) == index, index]
        assert row.centroid == pytest.approx(expected[index])
        assert (row.n_books, row.cost) == (
            len(member_costs),
            pytest.approx(member_costs.sum()),
        )

    out = OutputFolder(spark, tmp_path)
    np.testing.assert_allclose(
        Centres.from_table(out["cluster_centres"].read()).points, expected
    )
    shifts = [row.sq_shift for row in sorted(out["centre_shifts"].read().collect())]
    assert shifts == pytest.approx(
        ((expected - initial_centres.points) ** 2).sum(axis=1)
    )


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_sweep_matches_reference_kmeans_for_each_k(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ids, matrix = load_saved_vectors(spark, data_dir)
    is_train = np.array(
        [hashlib.md5(f"12345:{key}".encode()).hexdigest() < "cccd" for key in ids]
    )
    train, test = matrix[is_train], matrix[~is_train]
    expected = {
        k: squared_distances(test, run_lloyd_kmeans(train, train[:k])).min(axis=1).sum()
        for k in (2, 3, 5, 10, 20)
    }
    rows = clusters.kmeans_sweep_elbow(spark, data_dir).collect()
    assert {row.k: row.wcss for row in rows} == pytest.approx(expected)


@pytest.mark.parametrize("book_ids", [[], [1], [3]])
def test_sweep_returns_no_rows_when_train_or_test_split_is_empty(
    spark, tmp_path, book_ids
):
    write_tables(tmp_path, {"book_vectors": [(key, [1.0, 2.0]) for key in book_ids]})
    assert clusters.kmeans_sweep_elbow(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("costs", "scores", "elbow"),
    [
        ([90.0, 30.0, 20.0, 10.0], [0.0, 0.625, 0.375, 0.0], 3),
        ([90.0, 89.0, 88.0, 10.0], [0.0, -0.1125, -0.475, 0.0], 2),
        ([5.0, 5.0, 5.0, 5.0], [1.0, 0.875, 0.5, 0.0], 2),
    ],
)
def test_elbow_is_point_farthest_below_diagonal(spark, costs, scores, elbow):
    curve = create_small_df(spark, zip([2, 3, 6, 10], costs), "k int, wcss double")
    rows = sorted(kmeans.mark_elbow(curve).collect())
    assert [row.elbow_score for row in rows] == pytest.approx(scores)
    assert [row.k for row in rows if row.is_elbow] == [elbow]


def test_recovers_well_separated_clusters(spark):
    matrix = 20 * np.eye(8)[np.arange(150) % 3] + np.random.default_rng(0).normal(
        size=(150, 8)
    )
    vectors = make_vector_df(spark, "id", range(150), matrix)
    assigned = kmeans.assign_clusters(
        vectors, kmeans.fit_centres(vectors, "id", 3)
    ).collect()
    label_pairs = {(row.id % 3, row.cluster_id) for row in assigned}
    assert len(label_pairs) == len({cluster for _, cluster in label_pairs}) == 3


def test_centre_count_is_capped_at_distinct_vector_count(spark):
    vectors = make_vector_df(spark, "id", range(6), [[1, 2], [3, 4]] * 3)
    for compute_centres in (kmeans.fit_centres, kmeans.seed_centres):
        assert sorted(compute_centres(vectors, "id", 10).points.tolist()) == [
            [1, 2],
            [3, 4],
        ]
    assert len(kmeans.fit_centres(vectors.limit(0), "id").ids) == 0


def test_centres_are_deterministic_for_given_seed(spark, small_dir):
    vectors = read_table(spark, small_dir, "book_vectors")
    baseline = kmeans.fit_centres(vectors, "book_id").points
    with settings(spark, LOW_MEMORY_CONF):
        refitted = kmeans.fit_centres(vectors.repartition(3), "book_id").points
    np.testing.assert_allclose(refitted, baseline, atol=1e-12)
    assert not np.allclose(
        kmeans.fit_centres(vectors, "book_id", seed=1).points, baseline
    )


def test_seeding_finds_distinct_vectors_among_many_duplicates(spark):
    vectors = spark.range(60_000).selectExpr(
        "id", "array(double(least(id, 9))) AS features"
    )
    assert sorted(kmeans.seed_centres(vectors, "id", 10).points.ravel()) == list(
        range(10)
    )


def test_fitted_book_centres_equal_cluster_means(spark, small_dir, tmp_path):
    _, matrix = load_saved_vectors(spark, small_dir)
    rows = sorted(clusters.kmeans_books(spark, small_dir, out_dir=tmp_path).collect())
    centres = Centres.from_table(
        OutputFolder(spark, tmp_path)["cluster_centres"].read()
    )
    assert centres.points.tolist() == [row.centroid for row in rows]
    np.testing.assert_allclose(
        run_lloyd_kmeans(matrix, centres.points), centres.points, atol=1e-12
    )
    assert (len(rows), sum(row.n_books for row in rows)) == (10, len(matrix))
    assert sum(row.cost for row in rows) < 0.8 * matrix.var(axis=0).sum() * len(matrix)
    cost_df = clusters.cluster_cost(
        spark, small_dir, centres_dir=tmp_path / "cluster_centres"
    )
    assert cost_df.first().wssse == pytest.approx(sum(row.cost for row in rows))


def test_user_distances_are_measured_from_cluster_mean(spark, small_dir):
    ids, matrix = load_saved_vectors(spark, small_dir, "user")
    rows = sorted(clusters.kmeans_users(spark, small_dir).collect())
    cluster_ids = np.array([row.cluster_id for row in rows])
    means = np.array(
        [matrix[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(10)]
    )
    assert [row.user_id for row in rows] == ids
    assert [row.sq_dist for row in rows] == pytest.approx(
        squared_distances(matrix, means).min(axis=1)
    )


def test_mean_silhouette_matches_spark_ml(spark, small_dir):
    vectors = read_table(spark, small_dir, "book_vectors")
    centres = Centres.from_table(read_table(spark, small_dir, "cluster_centres"))
    assigned = kmeans.assign_clusters(vectors, centres, keep_features=True)
    evaluator = ClusteringEvaluator(predictionCol="cluster_id")
    expected = evaluator.evaluate(
        assigned.withColumn("features", to_ml_vector("features"))
    )
    actual = kmeans.cluster_silhouettes(vectors, centres).toPandas()
    assert np.average(actual.silhouette, weights=actual.n_vectors) == pytest.approx(
        expected
    )


def test_cluster_members_output_is_partitioned_by_cluster_id(
    spark, small_dir, tmp_path
):
    member = clusters.cluster_members(spark, small_dir, out_dir=tmp_path).first()
    output_dir = OutputFolder(spark, tmp_path)["cluster_members"].latest_path()
    partition_df = spark.read.parquet(f"{output_dir}/cluster_id={member.cluster_id}")
    assert partition_df.count() == member.n_members
