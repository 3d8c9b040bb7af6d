"""Apply, evaluate and retrain k-means clustering on a saved model's vectors.

Saved centroids are read from the latest version in `centres_dir`, falling back to `data_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.defaults import CLUSTER_COUNTS, N_CLUSTERS, SEED, TOP_K
from shelfspark.functions.ratings import assign_split
from shelfspark.functions.vectors import squared_distance
from shelfspark.operators import cluster_shelves, kmeans
from shelfspark.operators.factor_model import load_book_vectors, load_user_vectors
from shelfspark.operators.joins import filter_by_keys
from shelfspark.operators.kmeans import Centres, assign_clusters
from shelfspark.operators.ratings import split_train_test
from shelfspark.operators.totals import add_totals
from shelfspark.sources.outputs import OutputFolder
from shelfspark.sources.tables import read_latest_version, read_table, read_tables


def _saved(
    spark: SparkSession, data_dir: str, model_dir: str | None, centres_dir: str | None
) -> tuple[DataFrame, Centres]:
    centres = Centres.from_table(
        read_latest_version(spark, data_dir, "cluster_centres", centres_dir)
    )
    return load_book_vectors(spark, data_dir, model_dir), centres


def _compute_book_cluster_costs(vectors: DataFrame, centres: Centres) -> DataFrame:
    return kmeans.cluster_costs(vectors, centres).withColumnRenamed(
        "n_vectors", "n_books"
    )


def assign_book_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    centres_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Assign each book to its nearest saved centroid and include the squared distance.

    Writes `book_clusters`.
    """
    assignments = assign_clusters(*_saved(spark, data_dir, model_dir, centres_dir))
    return OutputFolder(spark, out_dir)["book_clusters"].publish(assignments)


def requested_book_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    centres_dir: str | None = None,
) -> DataFrame:
    """Return the cluster assignment of each requested book that has a vector."""
    vectors, centres = _saved(spark, data_dir, model_dir, centres_dir)
    requests = read_table(spark, data_dir, "score_requests")
    return assign_clusters(filter_by_keys(vectors, requests, "book_id"), centres)


def cluster_cost(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    centres_dir: str | None = None,
) -> DataFrame:
    """Sum the books' squared distances to their saved centroids, per cluster and overall."""
    costs = _compute_book_cluster_costs(
        *_saved(spark, data_dir, model_dir, centres_dir)
    )
    return add_totals(costs.drop("centroid"), wssse="sum(cost)")


def cluster_members(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    centres_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank each cluster's books by ascending distance to the centroid, excluding untitled books.

    Writes `cluster_members`, partitioned by `cluster_id`.
    """
    assignments = assign_clusters(*_saved(spark, data_dir, model_dir, centres_dir))
    members = cluster_shelves.ranked_members(
        assignments, read_table(spark, data_dir, "books")
    )
    table = OutputFolder(spark, out_dir)["cluster_members"]
    return table.publish(members, partition_by=["cluster_id"])


def cluster_report(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    model_dir: str | None = None,
    centres_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """For each request, list the `k` most central books in its book's cluster, with their tags.

    Writes `cluster_report`.
    """
    requests, books, book_tags, tag_names = read_tables(
        spark, data_dir, "score_requests", "books", "book_tags", "tag_names"
    )
    vectors, centres = _saved(spark, data_dir, model_dir, centres_dir)
    assignments = assign_clusters(vectors, centres)
    central_books = cluster_shelves.central_books(
        assignments, books, book_tags, tag_names, k
    )
    requested_assignments = assign_clusters(
        filter_by_keys(vectors, requests, "book_id"), centres
    )
    report = cluster_shelves.answer_requests(
        requests, requested_assignments, central_books, books
    )
    return OutputFolder(spark, out_dir)["cluster_report"].publish(report)


def cluster_picks_for_users(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    model_dir: str | None = None,
    centres_dir: str | None = None,
) -> DataFrame:
    """Recommend the `k` most central unrated books in the cluster of each user's top-rated book."""
    ratings, books = read_tables(spark, data_dir, "ratings", "books")
    assignments = assign_clusters(*_saved(spark, data_dir, model_dir, centres_dir))
    return cluster_shelves.picks_for_users(ratings, assignments, books, k)


def cluster_tag_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = TOP_K,
    model_dir: str | None = None,
    centres_dir: str | None = None,
) -> DataFrame:
    """Return each cluster's `k` most frequent tags with their share and lift."""
    tables = read_tables(spark, data_dir, "books", "book_tags", "tag_names")
    assignments = assign_clusters(*_saved(spark, data_dir, model_dir, centres_dir))
    return cluster_shelves.tag_profiles(assignments, *tables, k)


def cluster_silhouette(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    centres_dir: str | None = None,
) -> DataFrame:
    """Compute each cluster's mean silhouette score, from -1 to 1."""
    silhouettes = kmeans.cluster_silhouettes(
        *_saved(spark, data_dir, model_dir, centres_dir)
    )
    return silhouettes.withColumnRenamed("n_vectors", "n_books")


def kmeans_refine_centres(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    centres_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Refit the saved centroids to the book vectors, preserving cluster ids.

    The result is deterministic. Writes `cluster_centres`, and `centre_shifts` with the squared
    distance each centroid moved.
    """
    vectors, saved_centres = _saved(spark, data_dir, model_dir, centres_dir)
    (centres,) = kmeans.refine_centres(vectors, [saved_centres])
    out = OutputFolder(spark, out_dir)
    previous = saved_centres.to_table(spark).withColumnRenamed("centroid", "before")
    joined = (
        out["cluster_centres"]
        .publish(centres.to_table(spark))
        .join(previous, "cluster_id")
    )
    shift = squared_distance("centroid", "before").alias("sq_shift")
    out["centre_shifts"].publish(joined.select("cluster_id", shift))
    return _compute_book_cluster_costs(vectors, centres)


def kmeans_books(
    spark: SparkSession,
    data_dir: str,
    *,
    n_clusters: int = N_CLUSTERS,
    seed: int = SEED,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit k-means on the book vectors from scratch and return each cluster's size and cost.

    Writes `cluster_centres`, which other queries load via `centres_dir`.
    """
    vectors = load_book_vectors(spark, data_dir, model_dir)
    centres = kmeans.fit_centres(vectors, "book_id", n_clusters, seed)
    OutputFolder(spark, out_dir)["cluster_centres"].publish(centres.to_table(spark))
    return _compute_book_cluster_costs(vectors, centres)


def kmeans_users(
    spark: SparkSession,
    data_dir: str,
    *,
    n_clusters: int = N_CLUSTERS,
    seed: int = SEED,
    model_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit k-means on the user vectors and return each user's cluster assignment.

    Writes `user_cluster_centres`.
    """
    vectors = load_user_vectors(spark, data_dir, model_dir)
    centres = kmeans.fit_centres(vectors, "user_id", n_clusters, seed)
    OutputFolder(spark, out_dir)["user_cluster_centres"].publish(
        centres.to_table(spark)
    )
    return assign_clusters(vectors, centres)


def kmeans_sweep_elbow(
    spark: SparkSession,
    data_dir: str,
    *,
    cluster_counts: tuple[int, ...] = CLUSTER_COUNTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the held-out cost of the saved book vectors per cluster count and flag the elbow.

    Centroids are initialised from the training vectors with the lowest ids, so no seed is needed.
    """
    vectors = load_book_vectors(spark, data_dir, model_dir)
    train, test = split_train_test(vectors.withColumn("split", assign_split("book_id")))
    init_vectors = train.orderBy("book_id").limit(max(cluster_counts))
    init_centres = Centres.from_table(
        init_vectors.selectExpr("book_id AS cluster_id", "features AS centroid")
    )
    costs = kmeans.held_out_costs(
        train, test, {k: init_centres.first(k) for k in cluster_counts}
    )
    return kmeans.mark_elbow(costs)
