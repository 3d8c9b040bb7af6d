"""Tests for the parity-sketch Jaccard join and connected components against brute force."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfspark.llm import queries, queries_sql
from shelfspark.llm.components import connected_components
from shelfspark.llm.jaccard_join import drop_near_duplicates, find_similar_components
from shelfspark.llm.parity_sketch import Similarity, build_parity_sketches
from shelfspark.sources.tables import create_small_df
from tests import helpers
from tests.llm.corpus import generate_text, find_connected_components, make_texts_df


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_jaccard(rows):
    sets = [(key, shingles(text)) for key, text in rows]
    valid_sets = [(key, ngrams) for key, ngrams in sets if ngrams and key is not None]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid_sets, 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    ]
    component_ids = find_connected_components([key for key, _ in sets], edges)
    return sorted(
        ((key, len(ngrams), component_ids[key]) for key, ngrams in sets), key=repr
    )


def assert_matches_brute_force(spark, rows, **extra_columns):
    actual = find_similar_components(
        make_texts_df(spark, rows, **extra_columns)
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == brute_force_jaccard(rows)


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [str(rng.random())] * rng.randint(
            0, 1
        )
    return " ".join(words)


def numbered(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 600),
    st.floats(0, 1),
    st.sampled_from([50, 80, 95]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_pass_all_filters(n_common, split_ratio, percent, seed):
    similarity = Similarity(percent=percent)
    max_difference = similarity.max_difference(n_common)
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_common + max_difference, np.uint64
    )
    n_left_only = round(split_ratio * max_difference)
    pair = [np.sort(hashes[: n_left_only + n_common]), np.sort(hashes[n_left_only:])]
    assert (
        np.bitwise_count(np.bitwise_xor(*build_parity_sketches(pair))).sum()
        <= max_difference
    )
    assert list(similarity.spanning_links(pair, np.arange(2), 2, 0)) == [(0, 1)]
    band = min(map(len, pair)).bit_length()
    for left, right in (pair, pair[::-1]):
        assert band in similarity.bands(len(left))
        for get_keys in (similarity.leading_keys, similarity.posting_keys):
            keys = get_keys(left, band)
            unmatched_keys = np.setdiff1d(keys, get_keys(right, band))
            assert (
                len(unmatched_keys) <= similarity.max_difference(len(left)) < len(keys)
            )


@pytest.mark.parametrize("block_rows", ["500000", "2500"])
def test_clusters_chains_and_boilerplate_match_brute_force(spark, block_rows):
    rng = random.Random(0)
    clusters = [(seed, rng.randint(8, 300)) for seed in range(40)] * 4
    texts = [
        apply_random_edits(generate_text(seed, n), rng.randint(0, n // 25), rng)
        for seed, n in clusters
    ]
    texts += [
        apply_random_edits(generate_text(99, 130), rng.randint(0, 7), rng)
        for _ in range(150)
    ]
    texts += [numbered(start, start + 100) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text(98, 60)} {generate_text(seed, seed % 30)}"
        for seed in range(100, 170)
    ]
    rng.shuffle(texts)
    with helpers.settings(spark, {"spark.shelfspark.blockRows": block_rows}):
        assert_matches_brute_force(spark, list(enumerate(texts, start=-50)))


def test_edge_cases_and_exact_threshold_match_brute_force(spark):
    long_text = numbered(1000, 151_000)
    rows = [
        *enumerate(
            [None, "", " \t\n", "One  two", "one\x0btwo", "É", "é", "one\xa0two"]
        ),
        *enumerate(
            [numbered(0, 44), numbered(0, 54), numbered(100, 144), numbered(100, 155)],
            10,
        ),
        *enumerate([long_text, f"{long_text} more", "a " * 50, "A " * 5], 20),
        *[(None, "one two"), (30, "twice"), (30, "twice"), (31, "twice")],
        *[(31, "else"), (32, "else")],
    ]
    assert_matches_brute_force(spark, rows, key="x", n_shingles="x", component_id="x")


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [])


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b"),
        (2, "A B"),
        (2, "A B"),
        (4, None),
        (5, None),
        (None, "a b"),
        (6, "c"),
    ]
    deduped_df = drop_near_duplicates(make_texts_df(spark, rows, row="mine"))
    assert helpers.collect_sorted_rows(deduped_df.drop("text")) == [
        (key, "mine") for key in (2, 4, 5, 6, None)
    ]


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries_sql.NEAR_DUPLICATE_GROUPS).to_arrow_table()
    helpers.assert_same_rows(queries.near_copy_groups(spark, small_dir), expected)


def test_components_too_large_for_one_task_are_contracted_iteratively(spark):
    path = random.Random(1).sample(range(120), 120)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (600, 601),
        (7, 7),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with helpers.settings(spark, {"spark.shelfspark.blockRows": "30"}):
        roots = connected_components(
            create_small_df(spark, [*edges, (None, 1)], "a long, b long")
        )
    assert sorted(roots.collect()) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
