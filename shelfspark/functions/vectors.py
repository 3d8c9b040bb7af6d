"""Column expressions on `array<double>` vectors. Arguments are column names.

Sums are evaluated left to right, as in `shelfspark.kernels`, so scores are bit-for-bit identical
wherever they are computed. Vectors of unequal length return null.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.defaults import RANK


def _sum_of_terms(left: str, right: str, template: str) -> Column:
    """Apply a SQL template in `{a}` and `{b}` element-wise to two vectors and sum the results.

    Spark interprets array lambdas, so vectors of length `RANK` use an unrolled sum, which
    supports codegen and runs several times faster.
    """
    # Spark unpacks a repeated expression once per row, but a bare column once per reference.
    a = f"coalesce({left}, array(0D))"
    b = f"coalesce({right}, array(0D))"
    sizes = f"size({a}), size({b})"
    unrolled_sum = " + ".join(
        template.format(a=f"{a}[{i}]", b=f"{b}[{i}]") for i in range(RANK)
    )
    terms = f"zip_with({left}, {right}, (a, b) -> {template.format(a='a', b='b')})"
    return F.expr(
        f"IF(least({sizes}) = {RANK} AND greatest({sizes}) = {RANK},"
        f" 0D + {unrolled_sum}, aggregate({terms}, 0D, (total, term) -> total + term))"
    )


def dot(left: str, right: str) -> Column:
    """Dot product."""
    return _sum_of_terms(left, right, "{a} * {b}")


def squared_distance(left: str, right: str) -> Column:
    """Squared Euclidean distance."""
    return _sum_of_terms(left, right, "pow({a} - {b}, 2)")


def norm(vector: str) -> Column:
    """Euclidean (L2) norm."""
    return F.sqrt(dot(vector, vector))


def cosine_similarity(left: str, right: str) -> Column:
    """Cosine similarity of two vectors, or null if either is all zeros."""
    return F.try_divide(dot(left, right), norm(left) * norm(right))


def is_nonzero(vector: str) -> Column:
    """True if the vector has a nonzero norm, so its direction is defined."""
    return F.expr(f"pow(greatest(array_max({vector}), -array_min({vector})), 2) > 0")


def seeded_vector(key: str, rank: int, seed: int) -> Column:
    """Pseudo-random positive vector of roughly unit norm, deterministic per key and seed."""
    uniform = f"(shiftrightunsigned(xxhash64({seed:d}L, {key}, i), 11) / pow(2, 53))"
    return F.expr(
        f"transform(sequence(1, {rank:d}), i -> {uniform} * sqrt(3D / {rank:d}))"
    )


def to_ml_vector(vector: str) -> Column:
    """Convert an array column to a dense vector for `pyspark.ml` estimators."""
    return array_to_vector(F.col(vector))
