"""Integrity constraint checks that report all violations instead of failing on the first."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from clearshelf.functions.text import to_integer
from clearshelf.operators.joins import salted_join


class ColumnCheck(NamedTuple):
    """A named check on one column, where ``violated`` is true for invalid values."""

    column: str
    name: str
    violated: Column


def not_null(*columns: str) -> list[ColumnCheck]:
    """Build checks that fail on nulls. Empty strings pass."""
    return [ColumnCheck(name, "not_null", isnull(name)) for name in columns]


def integer(*columns: str) -> list[ColumnCheck]:
    """Build checks that fail on strings that are not valid integers. Nulls pass."""
    return [
        ColumnCheck(name, "integer", isnotnull(name) & isnull(to_integer(name)))
        for name in columns
    ]


def max_length(**limits: int) -> list[ColumnCheck]:
    """Build checks that fail on strings longer than the column's character limit. Nulls pass."""
    return [
        ColumnCheck(name, "max_length", length(name) > limit)
        for name, limit in limits.items()
    ]


def count_violations(
    df: DataFrame, id_column: str, checks: Sequence[ColumnCheck]
) -> DataFrame:
    """Return one row per check with its violation count and lowest violating id, computed in a single scan."""
    aggregations = [
        struct(
            lit(check.column),
            lit(check.name),
            count("*"),
            count_if(check.violated),
            F.min(when(check.violated, col(id_column))),
        )
        for check in checks
    ]
    results = df.agg(array(*aggregations).alias("results")).select(inline("results"))
    return results.toDF(
        "column_name", "check_name", "rows_checked", "violations", "first_bad_id"
    )


def find_duplicate_keys(
    df: DataFrame, id_column: str, key_columns: Sequence[Column | str]
) -> DataFrame:
    """Return key values that occur in multiple rows, as the array ``key``. Keys containing a null are ignored."""
    key_aliases = [f"part{i}" for i in range(len(key_columns))]
    return (
        df.select(id_column, *key_columns)
        .toDF("id", *key_aliases)
        .dropna(subset=key_aliases)
        .groupBy(*key_aliases)
        .agg(
            expr("count(*) AS row_count"),
            expr("min(id) AS first_id"),
            expr("max(id) AS last_id"),
        )
        .where("row_count > 1")
        .select(
            array(*[col(name).cast("string") for name in key_aliases]).alias("key"), "*"
        )
        .drop(*key_aliases)
    )


def find_orphan_keys(foreign_keys: DataFrame, parents: DataFrame) -> DataFrame:
    """Return non-null foreign keys missing from ``parents``, as strings, with their row counts.

    Both inputs must have a single column. Keys are aggregated before the join, so a hot key is looked up only once.
    """
    key_counts = (
        foreign_keys.toDF("value")
        .dropna()
        .groupBy("value")
        .agg(expr("count(*) AS orphan_rows"))
    )
    orphans = key_counts.join(parents.toDF("value").distinct(), "value", "left_anti")
    return orphans.selectExpr("string(value) AS orphan_value", "orphan_rows")


def check_id_lists(
    elements: DataFrame, owner_column: str, id_column: str, parents: DataFrame
) -> DataFrame:
    """Check that each owner's list, given as one row per element, has only ids in ``parents`` and no duplicates.

    Lists are never collected into arrays, so even very long ones stay distributed across the cluster.
    """
    id_counts = elements.groupBy(owner_column, id_column).agg(expr("count(*) AS uses"))
    return (
        salted_join(
            id_counts,
            parents.select(id_column, lit(True).alias("known")),
            id_column,
            "left",
        )
        .withColumn("is_null", isnull(id_column))
        .groupBy(owner_column)
        .agg(
            expr("sum(uses) AS list_length"),
            expr("count(known) AS found"),
            expr("sum(if(is_null, uses, 0)) AS null_ids"),
            expr("sum(if(known IS NULL AND NOT is_null, uses, 0)) AS unknown_ids"),
            expr("sum(if(known, uses - 1, 0)) AS repeats"),
        )
        .selectExpr("*", "found = list_length AS passes")
    )
