"""Per-dimension statistics and outlier detection for vector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.defaults import RANK

OUTLIER_Z_THRESHOLD = 4.0


def get_count_and_rank(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and rank (dimension), using `RANK` if the table is empty."""
    return tuple(
        vectors.selectExpr("count(*)", f"coalesce(max(size(features)), {RANK})").first()
    )


def compute_dimension_stats(vectors: DataFrame, *group_columns: str) -> DataFrame:
    """Return `n_vectors`, `mean` and sample `variance` per group and 0-based `dim`.

    A dimension whose values are all equal, as with a single vector, has a variance of exactly 0.
    """
    exploded = vectors.selectExpr(
        *group_columns, "posexplode(features) AS (dim, value)"
    )
    return exploded.groupBy(*group_columns, "dim").agg(
        F.expr("count(*) AS n_vectors"),
        F.expr("avg(value) AS mean"),
        F.expr("IF(min(value) = max(value), 0D, var_samp(value)) AS variance"),
    )


def find_outliers(
    vectors: DataFrame, threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Find vectors with an absolute z-score above `threshold`, computed per side and dimension.

    Expects `side`, `id` and `features`. Returns the number of outlying dimensions as `n_dims`, and
    the index and value of the largest absolute z-score as `dim` and `max_z`.
    """
    scales = (
        compute_dimension_stats(vectors, "side")
        .groupBy("side")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(dim, mean, sqrt(variance) AS sd))) AS scales"
            )
        )
    )
    z_scores = "zip_with(features, scales, (v, s) -> try_divide(abs(v - s.mean), s.sd))"
    # `explode` prevents the filter from recomputing the z-scores. `scales` has one row per side.
    return (
        vectors.join(F.broadcast(scales), "side")
        .selectExpr("side", "id", f"explode(array({z_scores})) AS z")
        .filter(f"array_max(z) > {threshold}")
        .selectExpr(
            "side",
            "id",
            f"size(filter(z, value -> value > {threshold})) AS n_dims",
            "int(array_position(z, array_max(z)) - 1) AS dim",
            "array_max(z) AS max_z",
        )
    )
