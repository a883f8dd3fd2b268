"""Test the skew-aware join, window and interval operators against plain Python reference implementations."""

import itertools
import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from leadledger.operators.intervals import (
    OPEN_END_MICROS,
    join_best_interval,
    merge_intervals,
)
from leadledger.operators.joins import lookup_join, tiled_join
from leadledger.operators.ordered import apply_with_skew_handling, over_earlier_rows
from leadledger.settings import JOIN_BAND_ROWS, WINDOW_GROUP_ROWS
from tests.support import get_executed_plan, create_df, tuples

few_examples = hypothesis_settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
timestamps = st.integers(-20, 20) | st.sampled_from([-(2**62), 2**62])
interval_groups = st.lists(
    st.lists(st.tuples(timestamps, timestamps | st.just(OPEN_END_MICROS)), max_size=8),
    min_size=15,
    max_size=25,
)


def test_tiled_join_matches_inner_join(spark, tight_limits):
    rng = random.Random(1)
    left, right = (
        [(rng.choice([None, "hot", "hot", str(n)]), n % 30) for n in range(60)]
        for _ in range(2)
    )
    joined_df = tiled_join(
        create_df(spark, "key string, a int", left),
        create_df(spark, "key string, b int", right),
        ["key"],
    )
    assert tuples(joined_df) == Counter(
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key and key == right_key
    )


@pytest.mark.parametrize(
    "broadcast_keys", [10, 0], ids=["short list of keys", "long list of keys"]
)
def test_tiled_join_distributes_hot_key_across_partitions(
    spark, settings, many_slices, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(
        "leadledger.operators.joins._MAX_BROADCAST_KEYS", broadcast_keys
    )
    df = spark.range(1000).withColumn("key", expr("if(id < 0, 'cold', 'hot')"))
    with settings({JOIN_BAND_ROWS.setting: 100}):
        joined_df = tiled_join(df, df.withColumnRenamed("id", "other"), ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000**2
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_aqe_splits_skewed_lookup_join_between_aggregations_on_join_key(
    spark, settings
):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("value"), F.max("count"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(skew_join_conf):
        assert "skew=true" in get_executed_plan(joined_df)


def test_sampling_detects_large_groups(spark, settings):
    df = spark.range(600_000).selectExpr(
        "id % 100 AS even",
        "if(id % 3 = 0, 0, id) AS skewed",
        "id % 20000 AS too_many_to_list",
    )

    def count_rows(subset_df, sliced):
        return subset_df.agg(lit(sliced), count("*")).toDF("sliced", "rows")

    assert tuples(apply_with_skew_handling(count_rows, ["skewed"], df)) == Counter(
        [(True, 200_000), (False, 400_000)]
    )
    assert tuples(apply_with_skew_handling(count_rows, ["even"], df)) == Counter(
        [(False, 600_000)]
    )
    with settings({WINDOW_GROUP_ROWS.setting: 10}):
        assert tuples(
            apply_with_skew_handling(count_rows, ["too_many_to_list"], df)
        ) == Counter([(True, 600_000)])


@pytest.mark.parametrize("sliced", [False, True])
def test_running_aggregates(spark, many_slices, sliced):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, "a", "a", "a", "b"]),
            position,
            rng.choice([None, *range(50)]),
        )
        for position in range(300)
    ]
    aggregates = {"sum": (F.sum, col("value")), "max": (F.max, col("value"))}
    actual_df = over_earlier_rows(
        create_df(spark, "key string, at int, value long", rows),
        ["key"],
        ["at"],
        aggregates,
        sliced,
    )

    def build_expected_row(key, position, value):
        preceding = [
            row[2] for row in rows[:position] if row[0] == key and row[2] is not None
        ]
        return (
            key,
            position,
            value,
            sum(preceding) if preceding else None,
            max(preceding, default=None),
        )

    assert tuples(actual_df) == Counter(itertools.starmap(build_expected_row, rows))


@pytest.mark.parametrize("touching", [False, True])
@few_examples
@given(groups=interval_groups)
def test_merge_intervals(spark, touching, groups):
    expected = []
    for key, intervals in enumerate(groups):
        merged = []
        for start, end in sorted(
            interval for interval in intervals if interval[0] < interval[1]
        ):
            if merged and start < merged[-1][2] + touching:
                merged[-1][2:] = max(merged[-1][2], end), merged[-1][3] + 1
            else:
                merged.append([key, start, end, 1])
        expected += map(tuple, merged)
    rows = [
        (key, *interval)
        for key, intervals in enumerate(groups)
        for interval in intervals
    ]
    actual_df = merge_intervals(
        create_df(spark, "key int, start long, end long", rows),
        ["key"],
        False,
        touching,
    )
    assert tuples(actual_df) == Counter(expected)


@few_examples
@given(groups=interval_groups)
def test_join_best_interval(spark, groups):
    intervals = [
        (key, start, end, rank)
        for key, group in enumerate(groups)
        for rank, (start, end) in enumerate(group)
    ]
    points = list(
        itertools.product(range(len(groups)), [-(2**62), *range(-21, 22), 2**62])
    )
    actual_df = join_best_interval(
        create_df(spark, "key int, at long", points),
        create_df(spark, "key int, start long, end long, rank int", intervals),
        ["key"],
        col("rank"),
        sliced=False,
    )

    def find_best_rank(key, timestamp):
        return min(
            (
                rank
                for rank, (start, end) in enumerate(groups[key])
                if start <= timestamp < end
            ),
            default=None,
        )

    assert tuples(actual_df) == Counter(
        (*point, find_best_rank(*point)) for point in points
    )
