"""Tests for source mixing against iterative target redistribution and a full per-source sort."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfspark.llm import mixing, queries
from shelfspark.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    repeat_rows,
)
from shelfspark.sources.tables import create_small_df
from tests.helpers import LOW_MEMORY_CONF, collect_sorted_rows, settings
from tests.llm.corpus import get_query_plan, make_texts_df

SCHEMA = "doc_id long, source string, size long, quality double"


def mix(df, weights=cyclic_weights([5, 2, 1]), **options):
    return mix_sources(df, weights, F.col("size"), F.col("quality"), **options)


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(0)
    counts = {"B": 3, "a": 2000, "b": 40, "z": 150, "～": 300, "😀": 25, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(i, s, rng.randint(0, 200), rng.random()) for i, s in enumerate(sources)]
    return create_small_df(spark, [*rows, (-1, "empty", 0, 1.0)], SCHEMA)


@pytest.mark.parametrize("slices_per_doubling", [1, 1024])
def test_mix_matches_full_sort_per_source(uneven, monkeypatch, slices_per_doubling):
    monkeypatch.setattr(mixing, "SLICES_PER_DOUBLING", slices_per_doubling)
    rows = mix(uneven).orderBy(mixing.exponential_key(F.col("quality"), 0)).collect()
    sizes = dict(uneven.groupBy("source").sum("size").collect())
    assert len(rows) == uneven.count()
    for source, target in compute_expected_targets(sizes).items():
        epochs, budget = divmod(target, sizes[source] or 1)
        for row in (row for row in rows if row.source == source):
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.copies == epochs + (row.size / 2 < budget) <= 3
            budget -= row.size


def test_mix_depends_on_seed_but_not_partitioning(uneven):
    baseline = collect_sorted_rows(mix(uneven))
    assert (
        baseline
        == collect_sorted_rows(mix(uneven.repartition(7)))
        != collect_sorted_rows(mix(uneven, seed=1))
    )


def test_large_source_is_split_across_partitions_without_broadcast(spark, uneven):
    expected = collect_sorted_rows(mix(uneven))
    with settings(spark, LOW_MEMORY_CONF):
        mixed = mix(uneven.withColumn("odd.name", F.create_map("doc_id", "size")))
        assert collect_sorted_rows(mixed.drop("odd.name")) == expected
        assignments = mixed.select(
            "source", F.spark_partition_id().alias("task")
        ).collect()
    for source, n_rows in (("a", 2000), (None, 200)):
        partition_sizes = Counter(
            row.task for row in assignments if row.source == source
        )
        assert (
            partition_sizes.total() == n_rows
            and max(partition_sizes.values()) < 0.6 * n_rows
        )


def test_sampling_is_proportional_to_quality(spark):
    columns = [
        "IF(id < 99, 'spam', 'web') AS source",
        "1 AS size",
        "id % 2 * 3 + 1 AS quality",
    ]
    df = spark.range(40_000).selectExpr("id AS doc_id", *columns)
    sample = repeat_rows(mix(df, named_weights({"web": 1}), total_share=0.04))
    low_quality, high_quality = sorted(
        sample.groupBy("source", "quality").count().collect()
    )
    assert low_quality["count"] + high_quality["count"] == 1600
    assert high_quality["count"] / low_quality["count"] == pytest.approx(4, rel=0.2)


def test_duplicate_and_null_rows_are_sampled_individually(spark):
    edge_cases = [
        (None, "b", 10, quality) for quality in (None, -1.0, float("nan"), float("inf"))
    ]
    df = create_small_df(
        spark,
        [(1, "a", 10, 1.0)] * 30 + edge_cases * 10 + [(2, "b", None, 1.0)],
        SCHEMA,
    )
    mixed = mix(
        df.selectExpr("*", "'mine' AS slice", "'old' AS target", "'mine' AS epochs")
    )
    by_source = mixed.groupBy("source", "slice", "epochs")
    totals_df = by_source.agg(F.expr("sum(size * copies)"), F.count("*"))
    assert collect_sorted_rows(totals_df) == [
        ("a", "mine", "mine", 500, 30),
        ("b", "mine", "mine", 200, 41),
    ]
    assert mix(df.limit(0)).collect() == []


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = [None, "", " a\tb\x0bc\xa0d ", "word " * 300_000, "$$$ a"]
    metrics = mixing.word_count("text"), mixing.prose_weight("text")
    counts, weights = zip(
        *make_texts_df(spark, enumerate(texts)).select(*metrics).collect()
    )
    assert counts == (0, 0, 3, 300_000, 2)
    assert weights[:4] == (1, 1, 1, 1) and weights[4] < 0.01


def test_query_meets_targets_without_python_udfs(spark, medium_dir, capsys):
    result = queries.source_mix(spark, medium_dir)
    assert not re.search("Python|Arrow", get_query_plan(result, capsys))
    for _, group in result.toPandas().groupby("source"):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2
