"""Pack tokenized documents into training sequences without unnecessary splits.

Only a histogram of piece lengths is needed to plan the sequences (see `packing_plan`). The plan
has exactly one slot for each piece, so the k-th piece in length order takes the k-th slot in length
order. Executors compute that slot arithmetically; no table of sequences is built.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.kernels.arrays import to_ragged_lists, ragged_range
from shelfspark.llm.packing_plan import Configuration, plan_sequences
from shelfspark.llm.texts import text_or_empty
from shelfspark.llm.tokens import (
    compute_checksums,
    broadcast_tokenizer,
    get_worker_encoder,
)
from shelfspark.sizing import get_max_tasks
from shelfspark.sources.folders import materialise
from shelfspark.sources.tables import create_small_df

SEQUENCE_LENGTH = 2048
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split only if it exceeds `sequence_length`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`,
    `ids_crc32` and, with `keep_ids`, `token_ids`. Only a document's first piece can be short.
    A null or empty text gives one piece containing `end_id`. Every row is encoded, even if its id
    is null or duplicated; an empty table gives no rows, and other columns are ignored.
    """
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids, sizes in get_worker_encoder(
            tokenizer_bc, end_id
        ).encode_batches(batches):
            doc_idx, piece_idx = ragged_range(-(-sizes // sequence_length))
            ends = (
                (sizes[doc_idx] - 1) % sequence_length + 1 + piece_idx * sequence_length
            )
            lengths = np.minimum(ends, sequence_length)
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids_crc32": compute_checksums(ids, lengths),
            }
            if keep_ids:
                columns["token_ids"] = to_ragged_lists(ids, lengths)
            yield pa.record_batch(columns)

    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    schema = f"{PIECES_SCHEMA}, token_ids array<int>" if keep_ids else PIECES_SCHEMA
    return texts.mapInArrow(tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add `sequence_id` and `offset`, both gapless from 0, to the output of `tokenize_into_pieces`.

    Pieces of equal length are assigned to slots in hash order, so the packing does not depend on
    partitioning. Duplicate rows each get their own slot, and an empty table gives no rows.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset"))
    counts = _length_histogram(pieces, sequence_length)
    runs_bc = pieces.sparkSession.sparkContext.broadcast(
        _build_slot_runs(plan_sequences(counts))
    )

    @F.arrow_udf("sequence_id long, offset long")
    def assign_slot(ranks: pa.Array) -> pa.Array:
        runs, ranks = runs_bc.value, np.asarray(ranks)
        matched_runs = runs[np.searchsorted(runs[:, 0], ranks, side="right") - 1]
        first_rank, length, slots_per_sequence, first_sequence, first_offset = (
            matched_runs.T
        )
        sequence_idx, slot_idx = np.divmod(ranks - first_rank, slots_per_sequence)
        slots = [first_sequence + sequence_idx, first_offset + slot_idx * length]
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    assigned = _rank_by_length(pieces, counts).select(
        "row", assign_slot("rank").alias("slot")
    )
    return assigned.select("row.*", "slot.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's `token_ids`, with the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.token_ids").alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _length_histogram(pieces: DataFrame, sequence_length: int) -> np.ndarray:
    valid_length = F.when(F.col("length").between(1, sequence_length), F.col("length"))
    counts = np.zeros(sequence_length + 1, dtype=np.int64)
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"every piece must have a length from 1 to {sequence_length}"
            )
        counts[length] = count
    return counts


def _rank_by_length(pieces: DataFrame, counts: np.ndarray) -> DataFrame:
    """Return each piece as `row` with a zero-based `rank`, salting common lengths to avoid skew."""
    spark = pieces.sparkSession
    rows_per_part = int(counts.sum()) // (4 * get_max_tasks(spark)) + 1
    n_parts = [
        (length, count // rows_per_part + 1)
        for length, count in enumerate(counts.tolist())
    ]
    piece_hash = F.xxhash64("doc_id", "piece", "ids_crc32")
    salted = (
        pieces.select("length", piece_hash.alias("draw"), F.struct("*").alias("row"))
        .join(
            F.broadcast(create_small_df(spark, n_parts, "length long, n_parts long")),
            "length",
        )
        .withColumn("part", F.pmod("draw", "n_parts"))
    )
    rows_before = F.sum("count").over(Window.orderBy("length", "part")) - F.col("count")
    offsets = materialise(
        salted.groupBy("length", "part").count().withColumn("before", rows_before)
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "part").orderBy("draw")) - 1
    )
    with_offsets = salted.join(F.broadcast(offsets), ["length", "part"])
    return with_offsets.select("row", (F.col("before") + local_rank).alias("rank"))


def _build_slot_runs(plan: dict[Configuration, int]) -> np.ndarray:
    """Return one row for each distinct length of each configuration, sorted by length.

    A row holds the rank of its first slot, the length, the slots per sequence, the first sequence
    and the offset of the first slot in a sequence.
    """
    runs, first_sequence = [], 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, n_slots in Counter(configuration).items():
            runs.append(
                (length, n_slots, first_sequence, offset, n_slots * n_sequences)
            )
            offset += length * n_slots
        first_sequence += n_sequences
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
    return np.column_stack([np.cumsum(table[:, -1]) - table[:, -1], table[:, :-1]])
