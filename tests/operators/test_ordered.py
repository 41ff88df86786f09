from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollbook.operators.ordered import as_of_join, number_rows, with_previous_value
from tests.support import collect_multiset, create_df, collect_rows, settings


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Disable AQE partition coalescing so that small inputs still cross partition boundaries."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize(("count", "partitions"), [(0, 1), (3, 2), (500, 1), (500, 7)])
def test_row_numbers_follow_sort_order_without_gaps(spark, count, partitions):
    keys = Random(count).sample(range(-10_000, 10_000), count)
    df = create_df(spark, "key int", zip(keys)).repartition(partitions)
    numbered_df, next_value = number_rows(df, ["key"], "code", start=1000, step=5)
    assert sorted(collect_rows(numbered_df)) == list(
        zip(sorted(keys), range(1000, 10_000, 5))
    )
    assert next_value == 1000 + 5 * count


@pytest.mark.parametrize("share_with_value", [1.0, 0.01])
@pytest.mark.parametrize("direction", [F.asc, F.desc])
def test_previous_value_matches_window_function(spark, share_with_value, direction):
    rng = Random(1)
    group_keys = [*[5] * 30, None, None, None, *range(10)]
    df = create_df(
        spark,
        "key int, time int, value int",
        [
            (
                rng.choice(group_keys),
                time,
                time if rng.random() < share_with_value else None,
            )
            for time in range(600)
        ],
    )
    preceding_window = (
        Window.partitionBy("key").orderBy(direction("time")).rowsBetween(-1000, -1)
    )
    expected_df = df.withColumn(
        "found", F.last("value", ignorenulls=True).over(preceding_window)
    )
    result_df = with_previous_value(df, ["key"], [direction("time")], "value", "found")
    assert collect_multiset(result_df) == collect_multiset(expected_df)


def test_previous_value_distributes_hot_key_across_partitions(spark):
    df = spark.range(4000).withColumn("key", F.lit("hot"))
    result_df = with_previous_value(df, ["key"], ["id"], "id", "previous").filter(
        "previous = id - 1"
    )
    partition_sizes = dict(
        collect_rows(result_df.groupBy(F.spark_partition_id()).count())
    ).values()
    assert sum(partition_sizes) == 3999 and max(partition_sizes) < 2000


def test_as_of_join_returns_latest_strictly_earlier_state(spark):
    state_rows = [(1, 10, "on"), (1, 10, "on"), (1, 20, "off"), (2, 5, "other")]
    query_rows = [(key, time) for key in (1, 3) for time in range(30)]
    joined_df = as_of_join(
        create_df(spark, "key int, time int", query_rows),
        create_df(spark, "key int, time int, state string", state_rows),
        ["key"],
        ["time"],
        "state",
    )
    assert sorted(collect_rows(joined_df)) == [
        (key, time, None if key == 3 or time <= 10 else "on" if time <= 20 else "off")
        for key, time in query_rows
    ]
