"""Tests for correctness and partition balance of joins and rankings under key skew."""

import re

import pytest
from pyspark.sql import functions as F

from shelfspark.operators.joins import lookup
from shelfspark.operators.ranking import rank_within, top_per_group
from shelfspark.sizing import estimate_size_bytes
from shelfspark.sources.folders import materialise
from tests.helpers import assert_same_rows, settings


@pytest.fixture
def skewed(spark):
    """A third of the rows have key 1, a third a null key, and the rest are evenly distributed."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 200 END AS key"
    return spark.range(0, 6000, 1, 8).selectExpr(key_expr, "id % 7 AS value", "id")


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(spark, skewed, any_limits, how):
    lookup_df = spark.range(150).selectExpr("id % 100 AS key", "id AS payload")
    assert_same_rows(
        lookup(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_distributes_hot_and_null_keys_across_partitions(
    spark, skewed, tight_limits
):
    lookup_df = spark.range(200).selectExpr("id AS key", "id AS payload")
    assert max_partition_rows(skewed.join(lookup_df, "key", "left")) > 2000
    assert max_partition_rows(lookup(skewed, lookup_df, "key", "left")) < 2000


def test_lookup_distributes_duplicate_rows_across_partitions(spark, tight_limits):
    duplicates_df = spark.range(0, 4000, 1, 40).selectExpr("least(id + 1, 1) AS key")
    assert (
        max_partition_rows(lookup(duplicates_df, spark.range(5).toDF("key"), "key"))
        < 2000
    )


def uses_salted_join(spark, df, lookup_df, broadcast_threshold, capsys):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_threshold,
        "spark.shelfspark.keyRows": 500,
    }
    with settings(spark, conf):
        joined_df = lookup(df, lookup_df, "key", "left")
        joined_df.explain()
        checksum_expr = "bit_xor(xxhash64(to_json(struct(*))))"
        results = joined_df, df.join(lookup_df, "key", "left")
        assert (
            len({result.selectExpr(checksum_expr).first() for result in results}) == 1
        )
    return bool(re.search("SortMergeJoin.*_salt", capsys.readouterr().out))


def test_overestimated_id_table_is_broadcast_based_on_row_count(spark, skewed, capsys):
    ids_df = spark.range(100_000).filter("id < 1000").toDF("key")
    assert not uses_salted_join(spark, skewed, ids_df, 3000, capsys)
    assert uses_salted_join(spark, skewed, ids_df, 2999, capsys)


def test_vectors_are_not_broadcast_based_on_compressed_size(spark, skewed, capsys):
    zeros_df = materialise(
        spark.range(1000).selectExpr("id AS key", "array_repeat(0D, 500) AS v")
    )
    assert uses_salted_join(
        spark, skewed, zeros_df, 2 * estimate_size_bytes(zeros_df), capsys
    )
    assert not uses_salted_join(spark, skewed, zeros_df, 1_000_000, capsys)


@pytest.mark.parametrize(
    "value",
    [
        "repeat('title ', 800)",
        "IF(id = 7, array_repeat('tag', 400000), array())",
        "array(named_struct('titles', map(1, repeat('title ', 800))))",
    ],
)
def test_strings_are_not_broadcast_based_on_compressed_size(
    spark, skewed, capsys, value
):
    lookup_df = materialise(
        spark.range(1000).selectExpr("id AS key", f"{value} AS payload")
    )
    assert uses_salted_join(
        spark, skewed, lookup_df, 2 * estimate_size_bytes(lookup_df), capsys
    )
    assert not uses_salted_join(spark, skewed, lookup_df, 1_000_000, capsys)


def test_salted_lookup_supports_map_columns(spark, tight_limits):
    df = spark.range(300).selectExpr(
        "id % 2 AS key", "struct(map('n', id) AS extra) AS row"
    )
    unmatched_df = lookup(df, spark.range(1).toDF("key"), "key", "anti")
    assert_same_rows(
        unmatched_df.selectExpr("row.extra['n'] AS id"), spark.range(1, 300, 2)
    )


def test_lookup_rejects_join_types_incompatible_with_salting(spark, skewed):
    with pytest.raises(ValueError, match="full"):
        lookup(skewed, skewed, "key", "full")


def test_range_partitioned_ranks_match_single_window(skewed, tight_limits):
    df = skewed.filter("key IS NOT NULL")
    expected_df = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY key ORDER BY value DESC, id) AS rank",
        "count(*) OVER (PARTITION BY key) AS size",
    )
    ranked_df = rank_within(df, "key", [F.desc("value"), "id"], size_column="size")
    assert_same_rows(ranked_df, expected_df)


def test_top_per_group_applies_limit_before_shuffle(skewed, capsys):
    top_per_group(skewed, "key", ["value", "id"], 3).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_top_per_group_with_large_limit_matches_single_window(skewed):
    df = skewed.filter("key IS NOT NULL")
    ranked_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id) AS rank"
    )
    assert_same_rows(
        top_per_group(df, "key", ["id"], 1500), ranked_df.filter("rank <= 1500")
    )
