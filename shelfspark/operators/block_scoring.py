"""Join rows to their user and book vectors when neither table can be broadcast.

Two regular joins would carry a user vector on every row through the second shuffle. Instead, users
and books are each hashed into shards that fit in memory, and rows are partitioned into (user shard,
book shard) blocks. Rows are shuffled once, without vectors, and a block receives each vector it
needs once, so a vector is replicated at most once per shard of the other side. Hot users are salted
across several shards.

When rows outnumber those replicas, a block references most of the vectors in its shards. It then
receives whole shards, which avoids computing the referenced keys and lets blocks that share a user
or book shard read the same copy of it.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.joins import find_hot_keys, replicate_per_salt, with_salt
from shelfspark.sizing import MemoryLimits
from shelfspark.sources.folders import materialise

MIN_PAIRS_PER_TASK = 10_000

# Maximum blocks that read one copy of a shard. Each (user, book) pair of rounds scans the rows.
MAX_PASSES = 4

# Minimum rows per vector replica required to replicate whole shards.
ROWS_PER_COPY = 2


class ShardGrid(NamedTuple):
    """The shards per round (`*_shards`) and number of rounds (`*_turns`) for each side."""

    user_shards: int
    user_turns: int
    book_shards: int
    book_turns: int


def join_in_blocks(
    pairs: DataFrame,
    users: DataFrame,
    books: DataFrame,
    width: int,
    how: str = "inner",
    *,
    cheap_rows: bool = False,
) -> DataFrame:
    """Join `pairs` to `users` on `user_id` and `books` on `book_id`, shuffling `pairs` once.

    Args:
        width: Vector dimension, which determines how many vectors fit in a block.
        how: 'inner' or 'left'.
        cheap_rows: Whether `pairs` is a direct file scan, cheaper to re-read than to materialise.
    """
    hot_keys = find_hot_keys(pairs, ["user_id"])
    salted = with_salt(pairs, ["user_id"], hot_keys)
    df = salted if cheap_rows else materialise(salted)
    if grid := _plan_shard_grid(df, users, books, width):
        return _join_whole_shards(
            df, replicate_per_salt(users, ["user_id"], hot_keys), books, grid, how
        )
    return _join_referenced_vectors(
        materialise(df) if cheap_rows else df, users, books, width, how
    )


def _plan_shard_grid(
    pairs: DataFrame, users: DataFrame, books: DataFrame, width: int
) -> ShardGrid | None:
    """Return the shard grid, or None if there are too few rows to justify replicating shards."""
    n_rows = pairs.count()
    n_users = users.count()
    n_books = books.count()
    shard_size = _vectors_per_shard(pairs, width)

    def plan_rounds(n_vectors: int, min_shards: int) -> tuple[int, int]:
        total_shards = max(math.ceil(n_vectors / shard_size), 1)
        n_shards = max(math.ceil(total_shards / MAX_PASSES), min_shards)
        return n_shards, math.ceil(total_shards / n_shards)

    user_shards, user_rounds = plan_rounds(n_users, 2)
    book_shards, book_rounds = plan_rounds(n_books, 1)
    min_user_shards = math.ceil(
        _estimate_parallelism(pairs, n_rows) / (user_rounds * book_shards * book_rounds)
    )
    grid = ShardGrid(
        max(user_shards, min_user_shards), user_rounds, book_shards, book_rounds
    )
    n_replicas = n_users * grid.book_shards + n_books * grid.user_shards
    return grid if ROWS_PER_COPY * n_replicas <= n_rows else None


def _join_whole_shards(
    salted: DataFrame, users: DataFrame, books: DataFrame, grid: ShardGrid, how: str
) -> DataFrame:
    def partition_by_block(
        df: DataFrame, user_shard: Column, book_shard: Column
    ) -> DataFrame:
        sharded = df.withColumn("_users", user_shard).withColumn("_books", book_shard)
        block_id = F.expr(f"int(_users * {grid.book_shards} + _books) AS _block")
        with_block_id = sharded.select(*df.columns, block_id).drop("_salt")
        return with_block_id.repartitionById(
            grid.user_shards * grid.book_shards, "_block"
        )

    def explode_shards(n_shards: int) -> Column:
        return F.expr(f"explode(sequence(0, {n_shards - 1}))")

    def assign_shard_and_round(
        key: str, n_shards: int, n_rounds: int
    ) -> tuple[Column, Column]:
        # Cast to bigint so both sides of the join hash alike; the hash depends on the input type.
        bucket = f"pmod(xxhash64(bigint({key})), {n_shards * n_rounds})"
        return F.expr(f"{bucket} DIV {n_rounds}"), F.expr(f"{bucket} % {n_rounds}")

    base_shard_id, user_round = assign_shard_and_round(
        "user_id", grid.user_shards, grid.user_turns
    )
    book_shard_id, book_round = assign_shard_and_round(
        "book_id", grid.book_shards, grid.book_turns
    )
    user_shard_id = (base_shard_id + F.col("_salt")) % grid.user_shards
    # Higher salts wrap around to shards that already contain the user.
    users = users.filter(f"_salt < {grid.user_shards}")

    def build_join_pass(rounds: tuple[int, int]) -> DataFrame:
        user_filter = user_round == rounds[0]
        book_filter = book_round == rounds[1]
        # Spark writes each of these shuffles once and reuses it in every pass of the same round.
        user_blocks = partition_by_block(
            users.filter(user_filter), user_shard_id, explode_shards(grid.book_shards)
        )
        book_blocks = partition_by_block(
            books.filter(book_filter), explode_shards(grid.user_shards), book_shard_id
        )
        return (
            partition_by_block(
                salted.filter(user_filter & book_filter), user_shard_id, book_shard_id
            )
            .join(user_blocks.hint("shuffle_hash"), ["_block", "user_id"], how)
            .join(book_blocks.hint("shuffle_hash"), ["_block", "book_id"], how)
            .drop("_block")
        )

    passes = product(range(grid.user_turns), range(grid.book_turns))
    return reduce(DataFrame.unionByName, map(build_join_pass, passes))


def _join_referenced_vectors(
    salted: DataFrame, users: DataFrame, books: DataFrame, width: int, how: str
) -> DataFrame:
    user_shards, book_shards = _count_shards(salted, width)
    n_blocks = user_shards * book_shards
    user_shard_id = F.pmod(F.xxhash64("user_id", "_salt"), F.lit(user_shards))
    book_shard_id = F.pmod(F.xxhash64("book_id"), F.lit(book_shards))
    block_id = (user_shard_id * book_shards + book_shard_id).cast("int")

    joined = (
        salted.withColumn("_block", block_id)
        .drop("_salt")
        .repartitionById(n_blocks, "_block")
    )
    for table, key in ((users, "user_id"), (books, "book_id")):
        block_keys = salted.select(key, block_id.alias("_block")).distinct()
        vectors = block_keys.join(table.hint("merge"), key).repartitionById(
            n_blocks, "_block"
        )
        # Vectors per block are bounded, so they form the build side; rows are streamed unsorted.
        joined = joined.join(vectors.hint("shuffle_hash"), ["_block", key], how)
    return joined.drop("_block")


def _count_shards(pairs: DataFrame, width: int) -> tuple[int, int]:
    """Return the fewest user and book shards that bound vectors per block and use all cores."""
    n_rows, n_users, n_books = pairs.selectExpr(
        "count(*)", "approx_count_distinct(user_id)", "approx_count_distinct(book_id)"
    ).first()
    shard_size = _vectors_per_shard(pairs, width)
    user_shards = max(math.ceil(n_users / shard_size), 1)
    # A user shard cannot reference more books than it has rows.
    book_shards = max(math.ceil(min(n_books, n_rows / user_shards) / shard_size), 1)
    parallelism = _estimate_parallelism(pairs, n_rows)
    # Use at least two partitions, since Spark would reshuffle a single partition for each join.
    return max(user_shards, math.ceil(max(parallelism, 2) / book_shards)), book_shards


def _vectors_per_shard(pairs: DataFrame, width: int) -> int:
    limits = MemoryLimits.of(pairs.sparkSession)
    return max(limits.broadcast_bytes // (8 * (width + 1)), limits.tile_vectors)


def _estimate_parallelism(pairs: DataFrame, n_rows: int) -> int:
    return min(
        pairs.sparkSession.sparkContext.defaultParallelism, n_rows // MIN_PAIRS_PER_TASK
    )
