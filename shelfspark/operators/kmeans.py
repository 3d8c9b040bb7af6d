"""Fit k-means centres, assign vectors to clusters and evaluate the fit.

Distances are squared Euclidean on unnormalised vectors, and ties go to the lowest cluster id.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.defaults import KMEANS_ITERATIONS, N_CLUSTERS, SEED
from shelfspark.kernels.arrays import to_lists, to_matrix, normalize_rows
from shelfspark.kernels.centres import (
    draw_exponentials,
    sum_by_cluster,
    find_nearest_centres,
    compute_silhouettes,
    sample_kmeans_plus_plus,
    squared_distances,
)
from shelfspark.operators.totals import sum_task_results, add_totals
from shelfspark.operators.vector_stats import compute_dimension_stats
from shelfspark.sizing import repartition_if_small
from shelfspark.sources.folders import cached
from shelfspark.sources.schemas import to_ddl, get_table_schema
from shelfspark.sources.tables import collect_parameter_rows, create_small_df

# Each k-means|| initialisation round samples this many candidates per requested centre.
OVERSAMPLING = 2
SEEDING_ROUNDS = 3


@dataclass(frozen=True)
class Centres:
    """Cluster ids in ascending order, and one row of `points` for each."""

    ids: np.ndarray
    points: np.ndarray

    @classmethod
    def numbered(cls, points: np.ndarray) -> Centres:
        """Create centres with sequential ids starting at 0."""
        return cls(np.arange(len(points)), points)

    @classmethod
    def from_table(cls, df: DataFrame) -> Centres:
        """Collect centres from a DataFrame of `cluster_id` and `centroid`."""
        rows = sorted(collect_parameter_rows(df.select("cluster_id", "centroid")))
        ids = np.array([row.cluster_id for row in rows], dtype=np.int64)
        return cls(ids, np.array([row.centroid for row in rows], dtype=np.float64))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centres as a DataFrame with the `cluster_centres` schema."""
        rows = zip(self.ids.tolist(), self.points.tolist())
        return create_small_df(spark, rows, get_table_schema("cluster_centres"))

    def first(self, k: int) -> Centres:
        """Return the k centres with the lowest ids."""
        return Centres(self.ids[:k], self.points[:k])


def fit_centres(
    vectors: DataFrame,
    key: str,
    k: int = N_CLUSTERS,
    seed: int = SEED,
    max_iterations: int = KMEANS_ITERATIONS,
    *,
    by_direction: bool = False,
) -> Centres:
    """Fit k centres to `features`, or fewer if there are not that many distinct vectors.

    The result is deterministic given the seed and each vector's unique `key`, regardless of
    partitioning. With `by_direction`, vectors are normalised to unit length first.
    """
    with cached(
        _pack_vectors(vectors, F.xxhash64(F.lit(seed), key), by_direction)
    ) as blocks:
        n_blocks = blocks.count()
        return _run_lloyd_iterations(
            blocks, n_blocks, [_init_centres(blocks, n_blocks, k, seed)], max_iterations
        )[0]


def seed_centres(vectors: DataFrame, key: str, k: int, seed: int = SEED) -> Centres:
    """Select up to k distinct, well-spread initial centres; any prefix is also well spread."""
    return fit_centres(vectors, key, k, seed, max_iterations=0)


def refine_centres(
    vectors: DataFrame,
    initial_centres: Sequence[Centres],
    max_iterations: int = KMEANS_ITERATIONS,
) -> list[Centres]:
    """Run Lloyd's algorithm to convergence or `max_iterations`; empty clusters keep their centre.

    Unlike `pyspark.ml`, this starts from given centres and preserves their ids. Each pass over
    the vectors updates all the sets in `initial_centres` at once.
    """
    with cached(_pack_vectors(vectors, F.lit(0))) as blocks:
        return _run_lloyd_iterations(
            blocks, blocks.count(), initial_centres, max_iterations
        )


def _pack_vectors(
    vectors: DataFrame, row_seed: Column, by_direction: bool = False
) -> DataFrame:
    """Pack vectors into binary blocks, so each pass loads them into NumPy with a single copy."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["features"])
            row_seeds = np.asarray(batch["ticket"])
            matrix = normalize_rows(matrix) if by_direction else matrix
            yield pa.record_batch(
                {"block": [matrix.tobytes()], "tickets": [row_seeds.tobytes()]}
            )

    df = repartition_if_small(
        vectors.select("features", row_seed.cast("long").alias("ticket"))
    )
    return df.mapInArrow(pack, "block binary, tickets binary")


def _init_centres(blocks: DataFrame, n_blocks: int, k: int, seed: int) -> Centres:
    """Initialise centres with k-means|| (Bahmani et al., 2012), sampling from all vectors."""
    if not n_blocks:
        return Centres.numbered(np.empty((0, 0)))
    candidates = _sample_by_distance(blocks, None, OVERSAMPLING * k, 0)
    for round_no in itertools.count(1):
        sampled = _sample_by_distance(blocks, candidates, OVERSAMPLING * k, round_no)
        candidates = np.vstack([candidates, *sampled])
        if not len(sampled) or (
            round_no + 1 >= SEEDING_ROUNDS and len(candidates) >= k
        ):
            break
    sizes = _aggregate_cluster_sums(blocks, n_blocks, [candidates])[:, -1]
    return Centres.numbered(sample_kmeans_plus_plus(candidates, sizes, k, seed))


def _sample_by_distance(
    blocks: DataFrame, centres: np.ndarray | None, n_samples: int, round_no: int
) -> np.ndarray:
    """Sample vectors weighted by squared distance to the nearest centre, or uniformly if none."""

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, row_seeds in zip(batch["block"], batch["tickets"]):
                draws = draw_exponentials(
                    np.frombuffer(row_seeds.as_py(), np.uint64), round_no
                )
                vectors = np.frombuffer(block.as_py()).reshape(len(draws), -1)
                priorities = 1 / draws
                if centres is not None:
                    priorities *= squared_distances(
                        vectors, centres[find_nearest_centres(vectors, centres)]
                    )
                top_idx = np.argsort(-priorities)[:n_samples]
                yield pa.record_batch(
                    {"bid": priorities[top_idx], "features": to_lists(vectors[top_idx])}
                )

    candidates = blocks.mapInArrow(
        sample_blocks, "bid double, features array<double>"
    ).filter("bid > 0")
    sampled = candidates.orderBy(F.desc("bid")).limit(n_samples).toArrow()
    return np.unique(to_matrix(sampled["features"]), axis=0)


def _run_lloyd_iterations(
    blocks: DataFrame,
    n_blocks: int,
    initial_centres: Sequence[Centres],
    max_iterations: int,
) -> list[Centres]:
    points = [initial.points for initial in initial_centres]
    active = list(range(len(initial_centres))) if n_blocks else []
    for _ in range(max_iterations):
        if not active:
            break
        means = dict(
            zip(
                active,
                _compute_cluster_means(blocks, n_blocks, [points[i] for i in active]),
            )
        )
        active = [i for i in active if not np.array_equal(means[i], points[i])]
        points = [means.get(i, previous) for i, previous in enumerate(points)]
    return [
        Centres(initial.ids, final) for initial, final in zip(initial_centres, points)
    ]


def _compute_cluster_means(
    blocks: DataFrame, n_blocks: int, centre_sets: list[np.ndarray]
) -> list[np.ndarray]:
    """Run one k-means iteration for each set of centres."""
    sums = _aggregate_cluster_sums(blocks, n_blocks, centre_sets)
    sizes = sums[:, -1:]
    means = np.divide(sums[:, :-1], sizes, out=np.vstack(centre_sets), where=sizes > 0)
    return np.split(means, np.cumsum([len(centres) for centres in centre_sets])[:-1])


def _aggregate_cluster_sums(
    blocks: DataFrame, n_blocks: int, centre_sets: list[np.ndarray]
) -> np.ndarray:
    """Aggregate `sum_by_cluster` over all blocks, stacking each centre set's results vertically."""
    rank = centre_sets[0].shape[1]
    n_centres = sum(map(len, centre_sets))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_centres, rank + 1))
        for batch in batches:
            for block in batch["block"]:
                vectors = np.frombuffer(block.as_py()).reshape(-1, rank)
                sums += np.vstack(
                    [sum_by_cluster(vectors, centres) for centres in centre_sets]
                )
        if sums.any():
            yield pa.record_batch({"values": [sums.ravel()]})

    partial_sums = blocks.select("block").mapInArrow(
        sum_partition, "values array<double>"
    )
    return sum_task_results(partial_sums, n_blocks, n_centres * (rank + 1)).reshape(
        -1, rank + 1
    )


def assign_clusters(
    vectors: DataFrame, centres: Centres, *, keep_features: bool = False
) -> DataFrame:
    """Add the nearest centre's `cluster_id` and `sq_dist`, dropping `features` by default."""
    ids, points = centres.ids, centres.points
    passthrough_columns = {
        name: dtype
        for name, dtype in vectors.dtypes
        if keep_features or name != "features"
    }

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["features"])
            nearest = find_nearest_centres(matrix, points)
            assignments = {
                "cluster_id": ids[nearest],
                "sq_dist": squared_distances(matrix, points[nearest]),
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_columns} | assignments
            )

    return vectors.mapInArrow(
        assign,
        to_ddl(passthrough_columns | {"cluster_id": "bigint", "sq_dist": "double"}),
    )


def cluster_costs(vectors: DataFrame, centres: Centres) -> DataFrame:
    """Return each cluster's `centroid`, `n_vectors` and sum of squared distances (`cost`)."""
    sums = (
        assign_clusters(vectors.select("features"), centres)
        .groupBy("cluster_id")
        .agg(F.expr("count(*) AS n_vectors"), F.expr("sum(sq_dist) AS cost"))
    )
    joined = centres.to_table(vectors.sparkSession).join(sums, "cluster_id", "left")
    return joined.fillna({"n_vectors": 0, "cost": 0.0})


def cluster_silhouettes(vectors: DataFrame, centres: Centres) -> DataFrame:
    """Compute `n_vectors` and the mean `silhouette` of each non-empty cluster in two passes."""
    assigned = assign_clusters(vectors.select("features"), centres, keep_features=True)
    cluster_stats = compute_dimension_stats(assigned, "cluster_id").groupBy(
        "cluster_id"
    )
    cluster_stats = cluster_stats.agg(
        F.expr("max(n_vectors)"),
        F.expr("sort_array(collect_list(struct(dim, mean))).mean"),
        F.expr("sum(variance * (n_vectors - 1) / n_vectors)"),
    )
    rows = sorted(collect_parameter_rows(cluster_stats))
    non_empty_ids, sizes, means, variances = (
        np.array([row[i] for row in rows]) for i in range(4)
    )
    ids, points = centres.ids, centres.points

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["features"])
            cluster_ids = ids[find_nearest_centres(matrix, points)]
            scores = compute_silhouettes(
                matrix,
                np.searchsorted(non_empty_ids, cluster_ids),
                sizes,
                means,
                variances,
            )
            yield pa.record_batch({"cluster_id": cluster_ids, "silhouette": scores})

    return (
        vectors.select("features")
        .mapInArrow(score_batches, "cluster_id bigint, silhouette double")
        .groupBy("cluster_id")
        .agg(F.expr("count(*) AS n_vectors"), F.expr("avg(silhouette) AS silhouette"))
    )


def held_out_costs(
    train: DataFrame, test: DataFrame, initial_centres: Mapping[int, Centres]
) -> DataFrame:
    """Fit each `k` on `train` from its initial centres and evaluate it on `test`.

    `wcss` is the within-cluster sum of squared distances of the test vectors.
    """
    k_values = np.array(list(initial_centres), dtype=np.int32)
    fitted = [
        centres.points
        for centres in refine_centres(train, list(initial_centres.values()))
    ]

    def compute_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["features"])
            nearest = [
                points[find_nearest_centres(matrix, points)] for points in fitted
            ]
            costs = [squared_distances(matrix, centres).sum() for centres in nearest]
            yield pa.record_batch({"k": k_values, "cost": costs})

    has_centres = all(len(points) for points in fitted)
    return (
        test.select("features")
        .filter(F.lit(has_centres))
        .mapInArrow(compute_costs, "k int, cost double")
        .groupBy("k")
        .agg(F.expr("sum(cost) AS wcss"))
    )


def mark_elbow(costs: DataFrame) -> DataFrame:
    """Add `elbow_score` and `is_elbow` to a curve of `k` and `wcss`.

    With both axes min-max scaled, the elbow is the point farthest below the diagonal (based on
    Kneedle, Satopaa et al., 2011); ties go to the lowest k.
    """
    with_bounds = add_totals(
        costs, k_0="min(k)", k_1="max(k)", cost_0="min(wcss)", cost_1="max(wcss)"
    )
    scaled_k = "coalesce(try_divide(k - k_0, k_1 - k_0), 0)"
    scaled_cost = "coalesce(try_divide(wcss - cost_0, cost_1 - cost_0), 0)"
    scored = with_bounds.selectExpr(
        *costs.columns, f"1 - {scaled_k} - {scaled_cost} AS elbow_score"
    )
    with_elbow = add_totals(scored, elbow="min_by(k, struct(-elbow_score, k))")
    return with_elbow.selectExpr(*scored.columns, "k = elbow AS is_elbow")
