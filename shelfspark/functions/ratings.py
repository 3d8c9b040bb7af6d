"""Column expressions for ratings, labels and train/test splits."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.defaults import SPLIT_SEED, TRAIN_FRACTION

STARS = (1, 2, 3, 4, 5)


def is_finite(column: str = "rating") -> Column:
    """True unless the value is null, NaN or infinite; Spark orders NaN above infinity."""
    return F.expr(f"{column} > double('-inf') AND {column} < double('inf')")


def has_both_ids() -> Column:
    """True if both `user_id` and `book_id` are non-null."""
    return F.expr("user_id IS NOT NULL AND book_id IS NOT NULL")


def is_valid_rating() -> Column:
    """True if the row is valid for training: it has both ids and a finite rating."""
    return has_both_ids() & is_finite()


def assign_split(
    *keys: str, seed: int = SPLIT_SEED, train_share: float = TRAIN_FRACTION
) -> Column:
    """Assign a row to 'train' or 'test' by the MD5 hash of '<seed>:<key>:...'.

    The split is deterministic per key, so it is stable across repartitioning, retries and new
    data, and all rows with the same key land in the same split.
    """
    if not 0 < train_share < 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    hash_threshold = format(min(math.ceil(train_share * 0x10000), 0xFFFF), "04x")
    digest = f"md5(concat_ws(':', '{seed:d}', {', '.join(keys)}))"
    return F.expr(f"IF({digest} < '{hash_threshold}', 'train', 'test')")


def squared_error(actual: str = "rating", predicted: str = "prediction") -> Column:
    """Squared difference between the predicted and actual values."""
    return F.expr(f"({predicted} - {actual}) * ({predicted} - {actual})")


def one_hot(label: str, n_classes: int) -> Column:
    """One-hot encoding of the label, as an array of `n_classes` doubles."""
    return F.array(
        *(F.expr(f"IF({label} = {index}, 1D, 0D)") for index in range(n_classes))
    )


def argmax(probability: str = "probability") -> Column:
    """Zero-based index of the highest probability; ties go to the lowest index."""
    return F.expr(f"int(array_position({probability}, array_max({probability})) - 1)")
