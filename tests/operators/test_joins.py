import pytest
from pyspark.sql import functions as F

from rollbook.operators.joins import (
    many_to_many_join,
    lookup,
    bounded_lookup,
    materialized_lookup,
    mark_present,
    salted_lookup,
    split_by_bloom_filter,
    exclude_keys,
)
from tests.support import collect_multiset, final_plan, create_df, settings, stop

# Simulate tables too large to broadcast, with size thresholds scaled down for test data.
LARGE_TABLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def rows(spark):
    return create_df(
        spark, "key int, value string", [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    )


@pytest.fixture
def table(spark):
    return create_df(
        spark, "key int, label string", [(1, "one"), (3, "three"), (None, "none")]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(rows, table, how):
    assert collect_multiset(lookup(rows, table, "key", how)) == collect_multiset(
        rows.join(table, "key", how)
    )


def test_bounded_lookup_matches_left_join(rows, table):
    assert collect_multiset(bounded_lookup(rows, table, "key")) == collect_multiset(
        rows.join(table, "key", "left")
    )


def test_mark_present_supports_null_safe_matching(rows, table):
    marked_df = mark_present(rows, table.select("key"), "found", nulls_match=True)
    assert set(collect_multiset(marked_df)) == {
        (1, "a", True),
        (2, "b", False),
        (None, "c", True),
    }


def test_lookup_splits_skewed_partition_between_aggregations_on_join_key(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(30_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("value")
    )
    counts_df = df.groupBy("key").count()

    def get_aggregation_plan(joined_df) -> str:
        return final_plan(joined_df.groupBy("key").agg(F.max("value"), F.max("count")))

    with settings(spark, LARGE_TABLE_CONFIG):
        assert "skew=true" not in get_aggregation_plan(
            df.join(counts_df, "key", "left")
        )
        assert "skew=true" in get_aggregation_plan(lookup(df, counts_df, "key"))
        assert (
            largest_task_share(lookup(df, counts_df, "key").filter("value <> count"))
            < 0.2
        )


def test_lookup_rejects_mismatched_join_key_types(spark, rows):
    with pytest.raises(TypeError):
        lookup(rows, spark.range(3).toDF("key"), "key")


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_preserves_duplicates_and_reduces_skew(spark, how):
    key = (
        F.when(F.col("id") % 5 < 4, F.col("id") % 2).otherwise(F.col("id")).alias("key")
    )
    df = spark.range(6000, numPartitions=8).select(key)
    lookup_df = spark.range(1, 3000).toDF("key")
    with settings(
        spark, LARGE_TABLE_CONFIG | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        joined_df = salted_lookup(df, lookup_df, ["key"], how)
        assert collect_multiset(joined_df) == collect_multiset(
            df.join(lookup_df, "key", how)
        )
        assert largest_task_share(joined_df) < 0.4


def test_salted_lookup_salts_known_hot_keys_without_frequency_sketch(
    spark, monkeypatch
):
    monkeypatch.setattr("rollbook.operators.joins.frequent_values", stop)
    key = (
        F.when(F.col("id") % 5 < 4, 0).when(F.col("id") > 50, F.col("id")).alias("key")
    )
    df = spark.range(6000, numPartitions=8).select(key)
    lookup_df = spark.range(1, 3000).toDF("key")
    hot_keys_df = spark.range(1).toDF("key")
    with settings(
        spark, LARGE_TABLE_CONFIG | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        joined_df = salted_lookup(
            df, lookup_df, ["key"], "left_anti", lambda share: hot_keys_df
        )
        assert collect_multiset(joined_df) == collect_multiset(
            df.join(lookup_df, "key", "left_anti")
        )
        assert largest_task_share(joined_df) < 0.5


def test_many_to_many_join_matches_plain_join(spark):
    """Keys 1 and 2 are hot on both sides, 3 only on the left, and 7 on neither."""
    left_df = create_df(
        spark, "key int, a int", [(n % 4 or None, n % 50) for n in range(80)] + [(7, 0)]
    )
    right_df = create_df(
        spark, "key int, b int", [(n % 3 or None, n) for n in range(40)] + [(7, 0)]
    )
    assert collect_multiset(
        many_to_many_join(left_df, right_df, "key", tile_rows=4)
    ) == collect_multiset(left_df.join(right_df, "key"))


def test_many_to_many_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(400).withColumn("key", F.floor(F.col("id") / 400))
    with settings(
        spark, LARGE_TABLE_CONFIG | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        pairs_df = many_to_many_join(
            df, df.withColumnRenamed("id", "other"), "key", tile_rows=20
        )
        assert largest_task_share(pairs_df) < 0.2


@pytest.mark.parametrize("filter_words", [1, 1024])
def test_bloom_filter_split_preserves_all_rows_even_when_undersized(
    spark, filter_words
):
    df = spark.range(5000)
    keys_df = spark.range(0, 5000, 50)
    candidate_ids, unmatched_ids = (
        {row.id for row in split_df.collect()}
        for split_df in split_by_bloom_filter(df, keys_df, filter_words)
    )
    assert set(
        range(0, 5000, 50)
    ) <= candidate_ids and candidate_ids ^ unmatched_ids == set(range(5000))
    assert len(candidate_ids) < 120 or filter_words == 1
    assert exclude_keys(df, keys_df).count() == 4900


@pytest.mark.parametrize(
    ("bound", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_materialized_lookup_broadcasts_only_within_row_threshold(
    spark, monkeypatch, bound, join
):
    monkeypatch.setattr("rollbook.operators.joins._BROADCAST_ROWS", bound)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        lookup_df = spark.range(10).withColumn("value", F.lit(1))
        assert join in final_plan(
            materialized_lookup(spark.range(20), lookup_df, ["id"])
        )
