"""Streaming results match batch results across micro-batch boundaries, crashes and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from itertools import pairwise

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from shelfspark.operators.factor_model import FactorModel
from shelfspark.operators.ratings import filter_valid_ratings
from shelfspark.plans import streams, streams_sql
from shelfspark.sources import outputs
from shelfspark.sources.outputs import OutputFolder, VersionedFolder
from shelfspark.sources.tables import read_table, create_small_df
from shelfspark.streaming import online_training, sinks
from shelfspark.streaming.current_ratings import BookRatingStats, IncrementalUserVectors
from shelfspark.streaming.online_training import OnlineFactorModel
from tests.awkward_data import make_edge_case_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_table_df,
    ridge_fit,
    collect_sorted_rows,
    run_sql,
    settings,
    get_shuffled_columns,
    make_vector_df,
    collect_vectors,
    write_rows,
    write_tables,
)


def run_with_restarts(spark, tmp_path, monkeypatch, query, source):
    """Write the source as three files, restarting the query for each and crashing on the second.

    The crash is injected right after the batch's first table is committed, so the retry replays
    a partially committed batch. No crash is injected for `stream_load_ratings`.
    """
    tables = make_edge_case_tables()
    rows = tables.pop(source)
    data_dir = write_tables(tmp_path / "data", tables)
    out_dir = tmp_path / "out"
    commit = outputs.create_marker

    def commit_and_crash(*args):
        commit(*args)
        raise InterruptedError("crash for the test")

    for part in range(3):
        write_rows(
            f"{data_dir}/{source}.parquet/part-{part}.parquet", source, rows[part::3]
        )
        if part == 1 and query is not streams.stream_load_ratings:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(outputs, "create_marker", commit_and_crash)
                query(spark, data_dir, out_dir=out_dir)
        result_df = query(spark, data_dir, out_dir=out_dir)
    return result_df, data_dir


def make_events_df(spark, *rows):
    """Build a rating feed DataFrame from (event id, user, book, rating, minute) tuples."""
    timestamped_rows = [
        (*row[:4], *[datetime(2024, 1, 1, 0, row[4])] * 2) for row in rows
    ]
    return make_table_df(spark, "rating_feed", timestamped_rows)


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (streams.stream_load_ratings, "csv_lines"),
        (streams.stream_current_ratings, "rating_feed"),
        (streams.stream_book_rating_totals, "rating_feed"),
        (streams.stream_score_feed, "rating_feed"),
        (streams.stream_hourly_model_error, "rating_feed"),
        (streams.stream_recommend_requests, "score_requests"),
    ],
)
def test_exactly_once_across_restarts(spark, tmp_path, monkeypatch, query, source):
    result_df, data_dir = run_with_restarts(spark, tmp_path, monkeypatch, query, source)
    assert_matches_sql(
        result_df, data_dir, getattr(streams_sql, query.__name__.upper())
    )


def test_fold_in_fits_user_vectors_to_current_ratings(spark, tmp_path, monkeypatch):
    query = streams.stream_fold_in_users
    result_df, data_dir = run_with_restarts(
        spark, tmp_path, monkeypatch, query, "rating_feed"
    )
    book_vectors = collect_vectors(
        read_table(spark, data_dir, "book_vectors"), "book_id"
    )
    current_ratings = collect_sorted_rows(
        run_sql(data_dir, streams_sql.STREAM_CURRENT_RATINGS)
    )
    current_ratings = [row for row in current_ratings if row[1] in book_vectors]
    expected = ridge_fit(current_ratings, book_vectors, 0.1)
    rows = result_df.collect()
    assert sorted(row.user_id for row in rows) == sorted(expected)
    assert sum(row.n_ratings for row in rows) == len(current_ratings)
    for row in rows:
        np.testing.assert_allclose(row.features, expected[row.user_id], atol=1e-9)


def test_online_training_applies_each_event_exactly_once(spark, tmp_path, monkeypatch):
    query = streams.stream_online_factor_training
    result_df, data_dir = run_with_restarts(
        spark, tmp_path, monkeypatch, query, "rating_feed"
    )
    feed_df = filter_valid_ratings(
        read_table(spark, data_dir, "rating_feed")
    ).distinct()
    for side in ("user", "book"):
        event_counts_df = result_df.filter(f"side = '{side}' AND n_events > 0").select(
            "id", "n_events"
        )
        assert collect_sorted_rows(event_counts_df) == collect_sorted_rows(
            feed_df.groupBy(f"{side}_id").count()
        )


def test_running_stream_ingests_new_files_until_stopped(spark, tmp_path):
    feed = make_edge_case_tables()["rating_feed"]
    out_dir = tmp_path / "out"
    (tmp_path / "rating_feed.parquet").mkdir()
    store = OutputFolder(spark, out_dir)["current_ratings"]
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streams.stream_current_ratings,
            spark,
            tmp_path,
            out_dir=out_dir,
            every="1 second",
        )
        deadline = time.monotonic() + 120
        for part in range(2):
            write_rows(tmp_path / "arriving", "rating_feed", feed[part::2])
            (tmp_path / "arriving").rename(
                tmp_path / f"rating_feed.parquet/{part}.parquet"
            )
            while len(store.versions()) <= part and time.monotonic() < deadline:
                time.sleep(0.2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        assert_matches_sql(
            future.result(), tmp_path, streams_sql.STREAM_CURRENT_RATINGS
        )


def test_malformed_lines_are_quarantined_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        valid_df = streams.stream_load_ratings(spark, awkward_dir, out_dir=tmp_path)
    quarantine_df = spark.read.parquet(str(tmp_path / "streamed_quarantine"))
    lines_df = read_table(spark, awkward_dir, "csv_lines").filter("kind = 'ratings'")
    key = ["file_id", "line_no"]
    assert collect_sorted_rows(
        valid_df.select(key).union(quarantine_df.select(key))
    ) == collect_sorted_rows(lines_df.select(key))


def test_deleted_rating_is_fully_retracted_and_not_restored_by_late_events(
    spark, tmp_path
):
    stats = BookRatingStats(
        OutputFolder(spark, tmp_path), make_table_df(spark, "books", [])
    )
    stats.update(
        make_events_df(
            spark, (1, 1, 7, 1e300, 0), (2, 2, 7, 0.1, 0), (3, 1, 8, 5.0, 0)
        ),
        0,
    )
    stats.update(make_events_df(spark, (5, 1, 7, None, 9), (6, 1, 8, None, 9)), 1)
    stats.update(make_events_df(spark, (7, 1, 7, 4.0, 8), (4, 1, 8, 4.0, 9)), 2)
    assert collect_sorted_rows(stats.read()) == [(7, None, 1, 0.1)]


def test_user_vector_is_removed_when_all_ratings_are_deleted(spark, tmp_path):
    books = make_vector_df(spark, "book_id", [7], [[1.0, 0.0]])
    vectors = IncrementalUserVectors(OutputFolder(spark, tmp_path), books)
    vectors.update(make_events_df(spark, (1, 1, 7, 5.5, 0)), 0)
    assert collect_sorted_rows(vectors.read()) == [(1, 1, pytest.approx([5.0, 0.0]))]
    vectors.update(make_events_df(spark, (2, 1, 7, None, 1)), 1)
    assert collect_sorted_rows(vectors.read()) == []


def test_online_step_updates_user_vector_before_book_vector(spark, tmp_path):
    users = make_vector_df(spark, "user_id", [1, 2], [[0.5], [1.5]])
    initial_model = FactorModel(users, make_vector_df(spark, "book_id", [7], [[2.0]]))
    online_model = OnlineFactorModel(
        OutputFolder(spark, tmp_path), initial_model, inertia=4.0
    )
    online_model.update(make_events_df(spark, (1, 3, 7, 6.0, 0)), 0)
    # New user 3 is initialised to the mean, 1, and increases by 2 * 4 / (4 + 4).
    # The book factor then increases by 2 * 2 / (4 + 4).
    assert collect_sorted_rows(online_model.read().stacked()) == [
        ("book", 7, 1, [2.5]),
        ("user", 1, 0, [0.5]),
        ("user", 2, 0, [1.5]),
        ("user", 3, 1, [2.0]),
    ]


@pytest.mark.parametrize(
    ("ratings", "expected"), [((1.0, 5.0), (0.5, 2.5)), ((5.0, 1.0), (2, 1))]
)
def test_initial_vectors_change_only_when_ratings_contradict_predictions(
    spark, tmp_path, ratings, expected
):
    users = make_vector_df(spark, "user_id", [1, 2], [[0.5], [2.5]])
    initial_model = FactorModel(users, make_vector_df(spark, "book_id", [7], [[2.0]]))
    online_model = OnlineFactorModel(
        OutputFolder(spark, tmp_path), initial_model, inertia=4.0
    )
    online_model.update(
        make_events_df(spark, (1, 1, 7, ratings[0], 0), (2, 2, 7, ratings[1], 0)), 0
    )
    assert [
        row[2][0] for row in collect_sorted_rows(online_model.read().users)
    ] == pytest.approx(expected)


def test_online_training_is_independent_of_batch_boundaries(spark, tmp_path):
    users = make_vector_df(spark, "user_id", [0, 1], [[0.5], [1.5]])
    initial_model = FactorModel(users, make_vector_df(spark, "book_id", [0], [[2.0]]))
    timestamps = [datetime(2024, 1, 1, event // 3, event) for event in range(9)]
    feed = [(i, i % 3, i % 2, 1.0 + i % 5, ts, ts) for i, ts in enumerate(timestamps)]

    def train_in_batches(name, boundaries):
        online_model = OnlineFactorModel(
            OutputFolder(spark, tmp_path / name), initial_model, window_hours=1
        )
        for batch_id, (start, end) in enumerate(pairwise([0, *boundaries, len(feed)])):
            online_model.update(
                make_table_df(spark, "rating_feed", feed[start:end]), batch_id
            )
        return online_model.read().stacked()

    assert_same_rows(
        train_in_batches("cut", [0, 2, 4, 4, 5]), train_in_batches("whole", [])
    )


def test_small_upserts_avoid_full_table_rewrite_and_scan(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(sinks, "VERSIONS_BEFORE_MERGING", 4)
    schema = "key bigint, value bigint"
    store = VersionedFolder(spark, tmp_path)
    table = sinks.UpsertTable(store, schema, key=["key"])
    table.upsert(0, lambda: spark.range(100_000).selectExpr("id AS key", "0L AS value"))
    for batch_id in range(1, 9):
        updates_df = create_small_df(
            spark, [(batch_id, batch_id), (9, batch_id)], schema
        )
        table.upsert(batch_id, lambda updates_df=updates_df: updates_df)

    version_dirs = {uri.rsplit("/", 2)[1] for uri in table.read().inputFiles()}
    assert len(version_dirs) <= 4 and store.versions()[0].path.endswith(
        min(version_dirs)
    )
    assert table.read().count() == 100_000
    keys_df = spark.range(10).toDF("key")
    assert collect_sorted_rows(table.read(keys=keys_df)) == [
        *((key, key) for key in range(9)),
        (9, 8),
    ]
    assert collect_sorted_rows(
        table.read(as_of=1, keys=keys_df).filter("value > 0")
    ) == [(1, 1), (9, 1)]
    table.read(keys=keys_df).explain()
    assert "PushedFilters: [In(key" in capsys.readouterr().out


def test_appended_batches_are_compacted_across_restarts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "VERSIONS_BEFORE_MERGING", 3)
    for batch_ids in (range(5), range(4, 9)):
        table = sinks.AppendTable(VersionedFolder(spark, tmp_path), "id bigint")
        for batch_id in batch_ids:
            table.append(batch_id, partial(spark.range, batch_id, batch_id + 2))
    assert collect_sorted_rows(table.read()) == sorted(
        (n,) for b in range(9) for n in (b, b + 1)
    )
    assert len({uri.split("/")[-2] for uri in table.read().inputFiles()}) <= 4


def test_active_writer_does_not_relist_commits(spark, tmp_path, monkeypatch):
    store = VersionedFolder(spark, tmp_path)
    table = sinks.UpsertTable(store, "id bigint", key=["id"])
    table.upsert(0, partial(spark.range, 1))
    monkeypatch.setattr(sinks, "VERSIONS_BEFORE_MERGING", 2)
    monkeypatch.setattr(store, "versions", lambda: pytest.fail("listed again"))
    for batch_id in range(1, 5):
        table.upsert(batch_id, partial(spark.range, batch_id, batch_id + 1))
        assert [table.read(as_of=n).count() for n in (batch_id - 1, batch_id)] == [
            batch_id,
            batch_id + 1,
        ]
    reader = sinks.UpsertTable(
        VersionedFolder(spark, tmp_path), "id bigint", key=["id"]
    )
    assert collect_sorted_rows(reader.read()) == [(n,) for n in range(5)]


def test_sink_rejects_batch_id_reset(spark, tmp_path):
    table = sinks.AppendTable(VersionedFolder(spark, tmp_path), "id bigint")
    for batch_id in (0, 1, 1):
        table.append(batch_id, lambda: spark.range(1))
    assert table.read().count() == 2
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        table.append(0, lambda: spark.range(1))


def test_online_training_does_not_shuffle_vectors_with_events(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    original_materialise = online_training.materialise
    shuffled_columns = []

    def materialise_spy(df):
        shuffled_columns.extend(
            columns
            for columns in get_shuffled_columns(df, capsys)
            if "rating" in columns
        )
        return original_materialise(df)

    monkeypatch.setattr(online_training, "materialise", materialise_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        streams.stream_online_factor_training(
            spark, awkward_dir, window_hours=10**8, out_dir=tmp_path
        )
    assert shuffled_columns and not any(
        name.endswith(("features", "fixed")) for name in set().union(*shuffled_columns)
    )
