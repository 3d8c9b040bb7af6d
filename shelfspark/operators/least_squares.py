"""Solve for user vectors given fixed book vectors, or for book vectors given fixed user vectors.

This step implements an alternating least squares half-iteration, a fold-in, and the online
training update. `pyspark.ml` ALS is not used because it has 32-bit ids and single precision,
cannot warm-start from existing vectors, and sends all ratings for an id to a single task.

Duplicate ratings are first aggregated per pair. Skewed ids are then split into segments that are
reduced independently and summed. Segments are hash-partitioned into blocks of bounded size. The
fixed vectors are broadcast if they are small enough. Otherwise blocks are assigned to lanes (one
task each), which run in waves of one lane per core. When each lane needs a large fraction of the
fixed vectors, all lanes scan one stored copy, so neither vectors nor blocks are shuffled.
Otherwise only the required vectors are shuffled to each lane, and each wave's shuffle files are
removed before the next wave starts.

Lanes are sized so that their vectors fit in memory, provided that total reads stay proportional
to the number of pairs. A lane spills to a temporary file only if its vectors do not fit.
"""

from __future__ import annotations

import math
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.defaults import RANK
from shelfspark.kernels.arrays import flatten_lists, mark_run_starts, vectors_by_id
from shelfspark.kernels.parcels import (
    PARCEL_SCHEMA,
    SOLVED_PARCEL_SCHEMA,
    ReceivedParcels,
    from_parcels,
    pack_parcel,
    to_parcels,
)
from shelfspark.kernels.ridge import (
    BLOCK_COLUMNS,
    ID_LISTS,
    Block,
    Ridge,
    normal_equations,
    pack_block,
    solve_normal_equations,
    solve_segments,
    unpack_blocks,
)
from shelfspark.operators.joins import lookup
from shelfspark.operators.vector_stats import get_count_and_rank
from shelfspark.settings import preferring
from shelfspark.sizing import MemoryLimits, plan_layout
from shelfspark.sources.folders import cached, materialise, stored
from shelfspark.sources.schemas import to_ddl

OTHER_SIDE = {"user_id": "book_id", "book_id": "user_id"}
SOLVED_SCHEMA = "id bigint, n_ratings bigint, features array<double>"
LANE_SCHEMA = f"{SOLVED_PARCEL_SCHEMA}, is_split boolean"
MIN_PAIRS_PER_TASK = 10_000

# Maximum blocks per lane at the default rank. Bounds a wave's disk usage per core.
BLOCKS_PER_LANE = 12

# In-memory capacity of a lane, in default-rank vectors per pair of a full block.
CAPACITY_PER_BLOCK_ROW = 2

# Lanes scan all fixed vectors only if that takes at most this many reads per pair, which bounds
# task input size. Reading a stored vector is much cheaper than shuffling it.
READS_PER_PAIR = 4

# Each lane row holds an entire parcel or block, so Spark's default batches would be very large.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Ids are sharded modulo this prime, which gives the same result in Spark and NumPy.
SHARD_PRIME = 1_000_003

Kernel = Callable[[Block, np.ndarray, np.ndarray], pa.RecordBatch]
# Maps each value of `is_split` to the kernel for those packed rows.
Kernels = dict[bool, Kernel]


def aggregate_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Aggregate valid ratings into one row per user-book pair, with count `n` and sum `total`.

    If a `repeats` column is present, each row counts as that many identical ratings.
    """
    repeats = "repeats" if "repeats" in ratings.columns else "1L"
    return ratings.groupBy("user_id", "book_id").agg(
        F.expr(f"sum({repeats}) AS n"), F.expr(f"sum({repeats} * rating) AS total")
    )


class RatingBlocks(ExitStack):
    """Context manager that partitions rating pairs into cached blocks for fitting one side.

    Args:
        pairs: Output of `aggregate_rating_pairs`, ideally persisted, as it is read more than once.
        key: The side to fit, 'user_id' or 'book_id'.

    Attributes:
        parcels: The latest result as stored parcels (packed batches of vectors), or None if it
            was not computed in lanes.
    """

    def __init__(self, pairs: DataFrame, key: str):
        super().__init__()
        self._spark = pairs.sparkSession
        self._limits = MemoryLimits.of(self._spark)
        df = pairs.selectExpr(
            f"{key} AS id", f"{OTHER_SIDE[key]} AS other", "n", "total"
        )
        with cached(df.groupBy("id").agg(F.expr("count(*) AS size"))) as pair_counts:
            self.n_ids, self._n_pairs, max_pairs_per_id = pair_counts.selectExpr(
                "count(*)", "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
            ).first()
            self._has_split_ids = max_pairs_per_id > self._limits.key_rows
            df = self._with_parts(df, pair_counts)
        self._layout = plan_layout(self._spark, self._n_pairs, MIN_PAIRS_PER_TASK)
        self._known_routes: dict[tuple[int, int], DataFrame] = {}
        self._last_step = self.enter_context(ExitStack())
        self._blocks = self.enter_context(ExitStack())
        self.packed = self._blocks.enter_context(cached(self._pack(df)))
        self.parcels: DataFrame | None = None
        self._is_stored = False

    def store(self) -> None:
        """Write `packed` to disk partitioned by block, so the input pairs are no longer read."""
        if not self._is_stored:
            # A cached DataFrame keeps its shuffle files on disk; writing it out releases them.
            uncached = self.packed.unpersist().select("*")
            self.packed = self._blocks.enter_context(
                stored(uncached, "block", compact=True)
            )
            self._is_stored = True

    def drop_blocks(self) -> None:
        """Release the blocks after the final `solve`; any result in `parcels` stays readable."""
        self._blocks.close()

    def ids(self) -> DataFrame:
        """Return the distinct ids of the side being fitted, in column `id`."""
        ids = self.packed.selectExpr("explode(ids) AS id")
        return ids.distinct() if self._has_split_ids else ids

    def solve(
        self,
        fixed_vectors: DataFrame,
        n_fixed: int,
        models: Sequence[Ridge],
        parcels: DataFrame | None = None,
    ) -> DataFrame:
        """Return each `id` with its `n_ratings` and fitted `features`.

        Consume the result inside the context and before the next call, which releases its inputs.

        Args:
            fixed_vectors: `id` and `features` of the other side. Must include every rated id.
            n_fixed: Row count of `fixed_vectors`, used to decide whether to broadcast it.
            models: One ridge problem per vector slice, so a single pass can fit several models.
            parcels: The other side's `parcels`, if `fixed_vectors` is its latest result. Avoids
                a copy.
        """
        kernels = {
            False: partial(solve_segments, models=models),
            True: normal_equations,
        }
        width = sum(model.rank for model in models)
        if self._limits.can_broadcast(n_fixed, width):
            solved, terms = self._apply_with_broadcast(fixed_vectors, kernels)
            self.parcels = None
            if not self._has_split_ids:
                return solved
            return solved.unionByName(_solve_split_ids(terms, models))

        self.parcels, terms = self._apply_in_lanes(
            fixed_vectors, parcels, n_fixed, width, kernels
        )
        if self._has_split_ids:
            split_parcels = _pack_parcels(
                _solve_split_ids(_unpack_parcels(terms), models), SOLVED_PARCEL_SCHEMA
            )
            self.parcels = self.parcels.unionByName(
                self._last_step.enter_context(stored(split_parcels))
            )
        return _unpack_parcels(self.parcels)

    def _with_parts(self, df: DataFrame, pair_counts: DataFrame) -> DataFrame:
        """Add salt `part`, splitting skewed ids into about `key_rows` pairs each; others get -1."""
        if not self._has_split_ids:
            return df.selectExpr("*", "-1L AS part")
        key_rows = self._limits.key_rows
        skewed_ids = pair_counts.filter(f"size > {key_rows}")
        part_counts = materialise(
            skewed_ids.selectExpr("id", f"ceil(size / {key_rows}) AS parts")
        )
        return lookup(df, part_counts, "id", "left").selectExpr(
            *df.columns, "coalesce(pmod(xxhash64(other), parts), -1) AS part"
        )

    def _pack(self, df: DataFrame) -> DataFrame:
        """Pack each block into one row for unsplit ids and another for segments of split ids."""

        def pack_group(key: tuple[pa.Scalar, ...], pairs: pa.Table) -> pa.Table:
            return pa.table(
                {"block": [key[0]], "is_split": [key[1]]} | pack_block(pairs)
            )

        block_expr = f"int(pmod(xxhash64(id, part), {self._layout.blocks})) AS block"
        return (
            df.selectExpr("*", block_expr, "part >= 0 AS is_split")
            .repartitionById(self._layout.tasks, "block")
            .groupBy("block", "is_split")
            .applyInArrow(
                pack_group, f"block int, is_split boolean, {to_ddl(BLOCK_COLUMNS)}"
            )
        )

    def _routes(self, n_lanes: int, n_shards: int) -> DataFrame:
        """Return the routing table of fixed vector ids (`wanted`) for each lane and shard.

        The table is reused across iterations. Even a hot id has at most one route per lane.
        """

        def group_ids_by_shard(blocks: pa.Table) -> pa.Table:
            sorted_ids = np.sort(flatten_lists(blocks["needs"]))
            ids = sorted_ids[mark_run_starts(sorted_ids)]
            shard_ids = ids % SHARD_PRIME % n_shards
            shards, counts = np.unique(shard_ids, return_counts=True)
            id_groups = np.split(
                ids[np.argsort(shard_ids, kind="stable")], np.cumsum(counts)[:-1]
            )
            return pa.table(
                {
                    "lane": pa.repeat(blocks["lane"][0], len(shards)),
                    "shard": shards.astype(np.int32),
                    "wanted": [required_ids.tobytes() for required_ids in id_groups],
                }
            )

        if (n_lanes, n_shards) not in self._known_routes:
            routes = (
                self.packed.selectExpr(f"block % {n_lanes} AS lane", "needs")
                .repartitionById(n_lanes, "lane")
                .groupBy("lane")
                .applyInArrow(group_ids_by_shard, "lane int, shard int, wanted binary")
            )
            self._known_routes[n_lanes, n_shards] = self._blocks.enter_context(
                stored(routes)
            )
        return self._known_routes[n_lanes, n_shards]

    def _apply_with_broadcast(
        self, fixed_vectors: DataFrame, kernels: Kernels
    ) -> list[DataFrame]:
        broadcast = self._spark.sparkContext.broadcast(
            vectors_by_id(fixed_vectors.toArrow())
        )
        self._last_step.close()
        self._last_step.callback(broadcast.destroy)

        def apply_kernel(is_split: bool, kernel: Kernel) -> DataFrame:
            def process_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for block in unpack_blocks(batch):
                        yield kernel(block, *broadcast.value)

            return self.packed.filter(f"is_split = {is_split}").mapInArrow(
                process_batches, SOLVED_SCHEMA
            )

        return [apply_kernel(*entry) for entry in kernels.items()]

    def _apply_in_lanes(
        self,
        fixed_vectors: DataFrame,
        parcels: DataFrame | None,
        n_fixed: int,
        width: int,
        kernels: Kernels,
    ) -> list[DataFrame]:
        self._last_step.close()
        wave_size = min(
            self._spark.sparkContext.defaultParallelism, self._layout.blocks
        )
        capacity = min(
            CAPACITY_PER_BLOCK_ROW * self._limits.block_rows * RANK // max(width, RANK),
            n_fixed,
        )
        n_lanes = self._count_lanes(wave_size, n_fixed, width, capacity)

        run_lane = partial(_run_lane, kernels=kernels, width=width, room=capacity)
        waves = []
        with ExitStack() as stack, preferring(self._spark, SMALL_BATCH_CONF):
            if n_lanes * n_fixed <= READS_PER_PAIR * self._n_pairs:
                if parcels is None:
                    packed = _pack_parcels(
                        fixed_vectors.select("id", "features"), PARCEL_SCHEMA
                    )
                    parcels = stack.enter_context(stored(packed))
                build_lane_inputs = partial(
                    self._reading_lanes, parcels.drop("parcel_counts")
                )
            else:
                build_lane_inputs = partial(self._routed_lanes, fixed_vectors, n_fixed)
            for first_lane in range(0, n_lanes, wave_size):
                lanes = range(first_lane, min(first_lane + wave_size, n_lanes))
                wave = build_lane_inputs(lanes, n_lanes).mapInArrow(
                    run_lane, LANE_SCHEMA
                )
                waves.append(self._last_step.enter_context(stored(wave)))
        results = reduce(DataFrame.unionByName, waves)
        return [
            results.filter(f"is_split = {is_split}").drop("is_split")
            for is_split in kernels
        ]

    def _count_lanes(self, wave_size: int, n_fixed: int, width: int, room: int) -> int:
        """Return enough lanes for each to need at most `room` vectors, if the read limit allows."""

        def get_lane_count(blocks_per_lane: int) -> int:
            n_waves = math.ceil(
                self._layout.blocks / (wave_size * max(blocks_per_lane, 1))
            )
            return min(wave_size * n_waves, self._layout.blocks)

        min_lanes = get_lane_count(BLOCKS_PER_LANE * RANK // max(width, RANK))
        max_lanes = READS_PER_PAIR * self._n_pairs / max(n_fixed, 1)
        if not 0 < room < n_fixed or min_lanes >= max_lanes:
            return min_lanes
        vectors_per_block = Counter()
        for block, n_required in self._stored_blocks:
            vectors_per_block[block] += n_required
        # Blocks are hash-partitioned, so each adds the same fraction of the vectors a lane lacks.
        fraction = min(max(vectors_per_block.values()), room) / n_fixed
        required_lanes = get_lane_count(
            int(math.log1p(-room / n_fixed) / math.log1p(-fraction))
        )
        return required_lanes if min_lanes < required_lanes <= max_lanes else min_lanes

    def _reading_lanes(
        self, parcels: DataFrame, lanes: range, n_lanes: int
    ) -> DataFrame:
        """Build one partition per lane with its `n_packed` block rows and all stored parcels."""
        n_packed = Counter(block % n_lanes for block, _ in self._stored_blocks)
        # Use empty lists: Spark takes quadratic time to convert consecutive null lists to Arrow.
        fixed_parcels = parcels.withColumns(
            dict.fromkeys(ID_LISTS, F.array().cast("array<bigint>"))
        )

        def build_lane_input(lane: int) -> DataFrame:
            blocks = self.packed.filter(f"block % {n_lanes} = {lane}")
            blocks = blocks.withColumn("n_packed", F.lit(n_packed[lane]))
            return blocks.unionByName(fixed_parcels, allowMissingColumns=True).coalesce(
                1
            )

        # Add an empty scan, since Spark runs a union of only single-partition inputs as one task.
        empty_df = self.packed.filter("block < 0")
        lane_inputs = reduce(DataFrame.union, map(build_lane_input, lanes))
        return lane_inputs.unionByName(empty_df, allowMissingColumns=True)

    @cached_property
    def _stored_blocks(self) -> list[tuple[int, int]]:
        """Store `packed` and collect each row's block id and number of required vectors."""
        self.store()
        return self.packed.selectExpr("block", "size(needs)").collect()

    def _routed_lanes(
        self, fixed_vectors: DataFrame, n_fixed: int, lanes: range, n_lanes: int
    ) -> DataFrame:
        """Shuffle blocks and parcels of their required vectors into one partition per lane."""
        wave_size = len(lanes)
        in_wave = F.col("lane").between(lanes[0], lanes[-1])
        # Limit each shard to the maximum number of vectors that a block can require.
        n_shards = wave_size * max(
            math.ceil(n_fixed / (wave_size * self._limits.block_rows)), 1
        )
        shard_expr = f"int(pmod(id, {SHARD_PRIME}) % {n_shards}) AS shard"
        shards = fixed_vectors.selectExpr("id", "features", shard_expr)
        routes = self._routes(n_lanes, n_shards).filter(in_wave)
        shards_with_routes = _union_and_partition(shards, routes, "shard", n_shards)
        parcels = shards_with_routes.mapInArrow(
            _route_shard_vectors, f"lane int, {PARCEL_SCHEMA}"
        )
        blocks = self.packed.selectExpr("*", f"block % {n_lanes} AS lane")
        return _union_and_partition(parcels, blocks.filter(in_wave), "lane", wave_size)


def _pack_parcels(vectors: DataFrame, schema: str) -> DataFrame:
    return vectors.mapInArrow(
        lambda batches: map(to_parcels, filter(len, batches)), schema
    )


def _unpack_parcels(parcels: DataFrame) -> DataFrame:
    return parcels.mapInArrow(
        lambda batches: map(from_parcels, filter(len, batches)), SOLVED_SCHEMA
    )


def _union_and_partition(
    left: DataFrame, right: DataFrame, partition_column: str, n_tasks: int
) -> DataFrame:
    """Union two DataFrames and assign each of `n_tasks` consecutive ids its own partition."""
    return left.unionByName(right, allowMissingColumns=True).repartitionById(
        n_tasks, partition_column
    )


def _route_shard_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read one shard's vectors and routes, and yield one parcel per destination lane."""
    vector_batches, routes = [], []
    for batch in batches:
        vector_batches.append(batch.select(["id", "features"]).drop_null())
        routes += batch.select(["lane", "wanted"]).drop_null().to_pylist()
    if routes:
        ids, vectors = vectors_by_id(pa.Table.from_batches(vector_batches))
        vector_batches.clear()
        for route in routes:
            parcel = pack_parcel(ids, vectors, np.frombuffer(route["wanted"], np.int64))
            yield pa.record_batch(
                {"lane": pa.array([route["lane"]], pa.int32())} | parcel
            )


def _run_lane(
    batches: Iterator[pa.RecordBatch], kernels: Kernels, width: int, room: int
) -> Iterator[pa.RecordBatch]:
    """Read one lane's blocks and fixed vectors, and apply the matching kernel to each block.

    Keeps up to `room` vectors in memory, or one block's vectors after spilling to disk. Rows may
    arrive in any order. Once all blocks have arrived, vectors that no block requires are skipped.
    """
    with tempfile.TemporaryFile() as spill_file:
        parcels, blocks, required_ids = (
            ReceivedParcels(spill_file, width, room),
            [],
            None,
        )
        for batch in batches:
            packed = batch.select(["is_split", *BLOCK_COLUMNS]).drop_null()
            blocks += zip(
                packed["is_split"].to_pylist(), unpack_blocks(packed), strict=True
            )
            if len(packed) and "n_packed" in batch.column_names:
                if len(blocks) == batch["n_packed"].drop_null()[0].as_py():
                    sorted_ids = np.sort(
                        np.concatenate([block.needs for _, block in blocks])
                    )
                    required_ids = sorted_ids[mark_run_starts(sorted_ids)]
            parcels.add(batch, required_ids)
        for is_split, block in blocks:
            result = to_parcels(kernels[is_split](block, *parcels.fetch(block.needs)))
            yield result.append_column("is_split", pa.repeat(is_split, len(result)))


def _solve_split_ids(terms: DataFrame, models: Sequence[Ridge]) -> DataFrame:
    """Sum the normal equations of each id's segments element-wise, then solve them."""

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield solve_normal_equations(batch, models)

    return (
        terms.selectExpr("id", "n_ratings", "posexplode(features) AS (position, term)")
        .groupBy("id", "position")
        .agg(F.expr("sum(n_ratings) AS n_ratings"), F.expr("sum(term) AS term"))
        .groupBy("id")
        .agg(
            F.expr("max(n_ratings) AS n_ratings"),
            F.expr("sort_array(collect_list(struct(position, term))).term AS features"),
        )
        .mapInArrow(solve_batches, SOLVED_SCHEMA)
    )


def fit_side(
    ratings: DataFrame,
    key: str,
    fixed_vectors: DataFrame,
    reg: float,
    prior: float = 0.0,
) -> DataFrame:
    """Fit one side's vectors in a single least-squares step, holding the other side fixed.

    Ratings with no match in `fixed_vectors` are dropped. Returns `key`, `n_ratings` and the
    `features` that minimise the squared errors plus (reg * n_ratings + prior) * squared L2 norm.
    """
    other_key = OTHER_SIDE[key]
    n_fixed, rank = get_count_and_rank(fixed_vectors)
    matched = lookup(
        ratings.select(key, other_key, "rating"),
        fixed_vectors.select(other_key),
        other_key,
        "semi",
    )
    with stored(aggregate_rating_pairs(matched)) as pairs, RatingBlocks(
        pairs, key
    ) as blocks:
        vectors = fixed_vectors.withColumnRenamed(other_key, "id")
        solved = blocks.solve(vectors, n_fixed, [Ridge(rank, reg, prior)])
        return materialise(solved.withColumnRenamed("id", key))
