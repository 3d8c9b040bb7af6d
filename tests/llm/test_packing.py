"""Tests for sequence packing: plan quality against known optima, and token round trips."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfspark.llm import queries
from shelfspark.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from shelfspark.llm.packing_plan import solve_unbounded_knapsack, plan_sequences
from shelfspark.llm.tokens import get_tokenizer_path
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import generate_text, make_texts_df


def assert_contiguous(packed, sequence_length):
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        assert (pieces.length.cumsum() - pieces.length == pieces.offset).all()
        assert pieces.length.sum() <= sequence_length


def test_knapsack_table_matches_naive_recurrence():
    weights = np.random.default_rng(0).choice([0, 0.5, 1, 1.1], 200) * np.arange(200)
    expected = [0.0]
    for capacity in range(1, 200):
        expected.append(
            max(weights[n] + expected[capacity - n] for n in range(1, capacity + 1))
        )
    np.testing.assert_allclose(solve_unbounded_knapsack(weights), expected)


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.sampled_from([1, 2, 3, 7, 40, 10**12])))
def test_plan_has_exactly_one_slot_per_piece(piece_counts):
    plan = plan_sequences(
        np.array([piece_counts.get(length, 0) for length in range(25)])
    )
    slot_counts = Counter()
    for configuration, n_sequences in plan.items():
        assert 0 < sum(configuration) <= 24 and n_sequences > 0
        for length in configuration:
            slot_counts[length] += n_sequences
    assert slot_counts == piece_counts


def test_plan_beats_best_fit_decreasing_worst_case():
    # Best-fit decreasing needs 1,100 sequences for this input; the optimum is 900.
    counts = np.bincount(
        [1040] * 600 + [544] * 600 + [528] * 600 + [480] * 1200, minlength=2049
    )
    assert sum(plan_sequences(counts).values()) < 1000


def test_realistic_lengths_pack_with_minimal_waste():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 50_000).astype(int) % 2048 + 1
    plan = plan_sequences(np.bincount(lengths, minlength=2049))
    assert sum(plan.values()) <= 1.0005 * lengths.sum() / 2048


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(key, generate_text(key, key % 60)) for key in range(200)] + [
        (7, "again and again")
    ] * 100
    rows += [(None, "no id"), (300, None), (301, generate_text(1, 20_000))]
    rows += [(302, " a" * 63), (303, " a" * 64)]
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    documents = make_texts_df(spark, rows, length="x", offset="x", row="x")
    packed = pack_pieces(tokenize_into_pieces(documents, tokenizer_path, 0, 64), 64)
    sequences = {
        row.sequence_id: row.token_ids for row in assemble_sequences(packed).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert_contiguous(packed.toPandas(), 64)

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    actual = Counter()
    for key, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -64))):
            expected[
                key, piece_index, max(end - 64, 0), *ids[max(end - 64, 0) : end]
            ] += 1
    for row in packed.collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        actual[row.doc_id, row.piece, row.start, *ids] += 1
    assert actual == expected

    repacked = pack_pieces(
        tokenize_into_pieces(documents.repartition(3), tokenizer_path, 0, 64), 64
    )
    assert collect_sorted_rows(repacked) == collect_sorted_rows(packed)
    with pytest.raises(ValueError, match="from 1 to 32"):
        pack_pieces(packed, 32)


def test_empty_input_returns_no_rows(spark):
    assert queries.build_packing_layout(make_texts_df(spark, [])).collect() == []


def test_sample_corpus_sequence_count_is_near_lower_bound(spark, medium_dir):
    packed = queries.packed_pieces(spark, medium_dir).toPandas()
    assert_contiguous(packed, 2048)
    assert packed.sequence_id.nunique() < packed.length.sum() / 2048 + 2
