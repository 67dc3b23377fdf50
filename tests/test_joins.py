"""Tests for joins on skewed keys, with automatic broadcasting and AQE skew handling disabled."""

import pytest
from pyspark.sql.functions import spark_partition_id

from clearshelf.jobs import JOBS
from clearshelf.operators import joins
from tests.support import assert_same_rows, to_row_tuples


@pytest.fixture
def unaided(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    unaided, monkeypatch, how
):
    monkeypatch.setattr(joins, "SALT_ROWS", 50)
    skewed_df = unaided.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = unaided.range(10_000).selectExpr(
        "nullif(id div 2, 0) AS key", "id AS value"
    )
    joined_df = joins.salted_join(skewed_df, lookup_df, "key", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )


def test_salted_join_handles_empty_input(unaided):
    assert joins.salted_join(unaided.range(0), unaided.range(5), "id").collect() == []


@pytest.mark.parametrize(
    "name", ["array_fk_check", "transitive_coherence", "citation_theme_linker"]
)
def test_result_is_unchanged_when_themes_exceed_broadcast_threshold(
    spark, odd, monkeypatch, name
):
    expected = to_row_tuples(JOBS[name](spark, odd.folder))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SALT_ROWS", 1)
    assert_same_rows(JOBS[name](spark, odd.folder), expected)
