import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from clearshelf.jobs import JOBS
from clearshelf.operators import ordering
from clearshelf.operators.joins import tiled_join
from clearshelf.plans.files_sql import SAMPLE_PER_SOURCE_SQL
from tests.support import assert_same_rows, to_row_tuples


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_global_row_number_spans_partitions(spark, many_partitions):
    numbered_df = ordering.with_global_row_number(
        spark.range(5_000).selectExpr("-id AS value"), ["value"], "number"
    )
    assert_same_rows(numbered_df, [(-value, 5_000 - value) for value in range(5_000)])


def test_prefix_sum_spans_partitions_and_groups_null_keys(spark, many_partitions):
    df = spark.range(3_000).selectExpr("if(id < 2990, NULL, 'rare') AS key", "id")
    expected = [(None, i, sum(range(i))) for i in range(2_990)]
    expected += [("rare", i, sum(range(2_990, i))) for i in range(2_990, 3_000)]
    assert_same_rows(
        ordering.with_exclusive_prefix_sum(df, ["key"], ["id"], before=col("id")),
        expected,
    )


def test_top_per_group_handles_large_limit_on_skewed_group(spark):
    skewed_df = spark.range(9_000).selectExpr("id < 8990 AS hot", "id")
    expected = [(True, i, i + 1) for i in range(1_500)] + [
        (False, 8_990 + i, i + 1) for i in range(10)
    ]
    assert_same_rows(
        ordering.top_per_group(skewed_df, ["hot"], ["id"], 1_500), expected
    )


def test_sample_per_source_returns_all_rows_when_limit_is_zero(
    spark, odd, many_partitions
):
    expected = odd.sql(SAMPLE_PER_SOURCE_SQL.partition("WHERE position")[0])
    assert_same_rows(
        JOBS["sample_per_source"](spark, odd.folder, limit=0), to_row_tuples(expected)
    )


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_run_number_spans_partitions(spark, many_partitions, seed):
    rng = random.Random(seed)
    rows = [
        (rng.choice("hhhhc"), position, rng.choice(["a"] * 4 + [None] * 3 + ["b"]))
        for position in range(-100, 300)
    ]
    expected = [
        (*row, run_number)
        for key in "hc"
        for run_number, (_, run) in enumerate(
            groupby([row for row in rows if row[0] == key], lambda row: row[2]), 1
        )
        for row in run
    ]
    df = spark.createDataFrame(rows, "key string, at bigint, value string")
    assert_same_rows(ordering.with_run_number(df, "key", "at", "value"), expected)


def test_tiled_join_matches_plain_join_and_distributes_hot_key(spark):
    left_df, right_df = (
        spark.range(90).selectExpr("greatest(id, 80) AS key", f"id AS {alias}")
        for alias in "ab"
    )
    joined_df = tiled_join(left_df, right_df, "key", tile_rows=10)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert (
        joined_df.where("key = 80")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 4
    )
