"""Tests for per-word encoding and the token store against full-text tokenization."""

import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from shelfspark.llm import queries, tokens
from shelfspark.llm.token_store import (
    FileLayout,
    read_token_range,
    read_token_store,
    write_token_store,
)
from shelfspark.llm.tokens import DocumentEncoder, get_tokenizer_path
from tests import helpers
from tests.llm.corpus import get_query_plan, generate_text, make_texts_df

FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x1c\x85\xa0aZ7.,!'%<|éΣİ語😀",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]
FRAGMENTS += [
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{COMBINING ACUTE ACCENT}",
    "</w>",
    "Ġ",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return DocumentEncoder(
        Path(get_tokenizer_path(request.param)).read_text(), end_id=1
    )


def encode_unchunked(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def assert_matches_unchunked_encoding(encoder, texts):
    ids, sizes = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert actual == encode_unchunked(encoder.tokenizer, texts)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.by_word
    assert_matches_unchunked_encoding(encoder, texts)


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    for seed in range(5):
        assert_matches_unchunked_encoding(
            encoder, [generate_text(seed, 300), generate_text(seed, 40, "de")]
        )


def test_falls_back_to_full_text_encoding_when_tokens_span_words():
    vocabulary = {"f": 0, " ": 2, "t": 3, "f ": 4}
    tokenizer = Tokenizer(models.BPE(vocabulary, [("f", " ")]))
    encoder = DocumentEncoder(tokenizer.to_str(), end_id=1)
    assert not encoder.by_word
    assert_matches_unchunked_encoding(encoder, ["f t", ""])


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_round_trips_token_ids_in_sorted_indexed_files(
    spark, tmp_path, capsys, encoding, stored_as
):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    rows = [(-key, generate_text(key, 150)) for key in range(900)]
    layout = FileLayout(encoding, row_group_bytes=30_000, page_bytes=4000, page_rows=16)
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            make_texts_df(spark, rows), str(tmp_path), tokenizer_path, 1, layout
        )

    expected = encode_unchunked(
        Tokenizer.from_file(tokenizer_path), [text for _, text in sorted(rows)]
    )
    store = read_token_store(spark, str(tmp_path))
    actual = sorted(store.collect())
    assert [row.token_ids for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [*map(len, expected)]
    ).tolist()

    files = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert len(files) > 1 and all(file.num_row_groups > 1 for file in files)
    assert [key for f in files for key in f.read()["doc_id"].to_pylist()] == list(
        range(-899, 1)
    )
    doc_ids, token_ids = (
        files[0].metadata.row_group(0).column(index) for index in (0, 4)
    )
    assert doc_ids.has_column_index and token_ids.has_offset_index
    assert stored_as in token_ids.encodings
    plan = get_query_plan(store.filter("doc_id = -5").select("n_tokens"), capsys)
    assert "EqualTo(doc_id,-5)" in plan and "token_ids" not in plan


def test_read_token_range_matches_slice_of_all_token_ids(spark, tmp_path, capsys):
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    store_dir = str(tmp_path)
    rows = [
        (key, generate_text(key, 3000 if key == 100 else key % 40))
        for key in range(200)
    ]
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            make_texts_df(spark, rows),
            store_dir,
            tokenizer_path,
            1,
            FileLayout(page_rows=8),
        )
    encoded = encode_unchunked(
        Tokenizer.from_file(tokenizer_path), [text for _, text in rows]
    )
    ids = sum(encoded, [])
    long_start = sum(map(len, encoded[:100]))
    within_doc = (
        long_start + len(encoded[100]) - 9,
        long_start + len(encoded[100]) - 2,
    )
    past_end = (len(ids), 2**40)
    for start, end in [
        (-5, 2**40),
        (3, long_start),
        within_doc,
        (50, 50),
        (60, 50),
        past_end,
    ]:
        actual = sorted(read_token_range(spark, store_dir, start, end).collect())
        assert sum((row.token_ids for row in actual), []) == ids[max(start, 0) : end]
        assert all(
            row.token_ids == ids[row.start :][: row.n_tokens] != [] for row in actual
        )
    with helpers.settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "LessThan(shard_offset,7)" in get_query_plan(
            read_token_range(spark, store_dir, 2, 7), capsys
        )


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_metadata_read_prunes_token_ids_column(spark, tmp_path, capsys, rows):
    documents = make_texts_df(spark, rows, source="web", shard="mine")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    write_token_store(
        documents, str(tmp_path), tokenizer_path, 1, metadata=["source", "shard"]
    )
    metadata_df = read_token_store(spark, str(tmp_path)).select("doc_id", "metadata.*")
    assert helpers.collect_sorted_rows(metadata_df) == [
        (key, "web", "mine") for key, _ in rows
    ]
    assert "token_ids" not in get_query_plan(metadata_df, capsys)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (None, "a"),
            (1, None),
            (2, ""),
            (3, "b c"),
            (3, "b c"),
            (4, generate_text(0, 100_000)),
        ],
    ],
)
def test_query_round_trips_edge_case_rows(spark, tmp_path, rows):
    documents = make_texts_df(spark, rows, shard="x", start="x", token_ids="x")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected, start = [], 0
    for (key, _), ids in zip(
        rows, encode_unchunked(tokenizer, [text for _, text in rows])
    ):
        expected.append(
            (key, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert (
        queries.stored_tokens(spark, str(tmp_path)).orderBy("start").collect()
        == expected
    )


def test_worker_reuses_encoder_across_tasks(spark):
    broadcast = tokens.broadcast_tokenizer(
        spark, get_tokenizer_path("word_bpe_49k.json")
    )
    tokens.get_worker_encoder(broadcast, 1).encode(pa.array(["a lighthouse"]))
    assert (
        " lighthouse" in tokens.get_worker_encoder(broadcast, 1).known_words.to_pylist()
    )
    assert tokens.get_worker_encoder(broadcast, 0).end_id == 0


def test_full_cache_evicts_rare_words_and_keeps_frequent_words(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 4000)
    encoder = DocumentEncoder(
        Path(get_tokenizer_path("word_bpe_49k.json")).read_text(), end_id=1
    )
    numbers = " ".join(map(str, range(1000, 1300)))
    for text in ["a lighthouse", "the lighthouse", numbers, "1000 1299"]:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == [
            *encoder.tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]
    cached_words = encoder.known_words.to_pylist()
    assert " lighthouse" in cached_words and len(cached_words) < 200
