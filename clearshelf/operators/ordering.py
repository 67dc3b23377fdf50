"""Ranking, row numbering and prefix sums within groups, designed to handle heavy data skew."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from clearshelf.functions.planning import unique_column_name
from clearshelf.sources.storage import checkpoint

# Spark applies a window group limit before the shuffle only for limits up to this threshold.
_MAP_SIDE_LIMIT = 1_000
_NUM_SALT_BUCKETS = 256

# monotonically_increasing_id keeps the position within a partition in its low 33 bits.
_POSITION_BITS = 33


def top_per_group(
    df: DataFrame, keys: list[str], order: list[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 as ``position``.

    The limit is first applied map-side or per salt bucket, so no single task receives all rows of a hot key.
    """
    if limit > _MAP_SIDE_LIMIT:
        salted = Window.partitionBy(
            *keys, pmod(xxhash64(*df.columns), lit(_NUM_SALT_BUCKETS))
        ).orderBy(*order)
        df = df.withColumn("position", row_number().over(salted)).where(
            col("position") <= limit
        )
    ranked = df.withColumn(
        "position", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col("position") <= limit)


def first_per_key(df: DataFrame, keys: list[str], *order: Column | str) -> DataFrame:
    """Return the first row for each key in the given order. Each task shuffles only its own first row per key."""
    rank_column = unique_column_name(df, "position")
    numbered = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered.where(col(rank_column) == 1).drop(rank_column)


def with_global_row_number(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number all rows from 1 in the given order, without moving them to a single partition."""
    indexed = df.sort(*order).withColumn("_place", monotonically_increasing_id())
    indexed = checkpoint(
        indexed.withColumn("_partition", shiftright("_place", _POSITION_BITS))
    )
    sizes = indexed.groupBy("_partition").agg(
        count("*").alias("rows"), F.min("_place").alias("first")
    )
    running_count = F.sum("rows").over(Window.orderBy("_partition"))
    # The offsets have one row per partition, so they are safe to broadcast.
    offsets = broadcast(
        sizes.select(
            "_partition", (running_count - expr("rows + first - 1")).alias("_shift")
        )
    )
    numbered = indexed.join(offsets, "_partition").withColumn(
        name, expr("_place + _shift")
    )
    return numbered.drop("_partition", "_place", "_shift")


def with_group_row_number(
    df: DataFrame, keys: list[str], order: list[str]
) -> DataFrame:
    """Number the rows of each group from 1 as ``position``. A group may span many partitions."""
    numbered = with_global_row_number(df, [*keys, *order], "_number")
    group_starts = numbered.groupBy(*keys).agg(F.min("_number").alias("_first"))
    return numbered.join(group_starts, keys).select(
        *df.columns, expr("_number - _first + 1 AS position")
    )


def with_exclusive_prefix_sum(
    df: DataFrame, keys: list[str], order: list[str], **values: Column
) -> DataFrame:
    """Add a column per named value with its sum over the group's preceding rows. Null is a valid group key.

    Rows are range-partitioned and summed within each partition, so a group may span many partitions. Only
    the per-partition subtotals are sorted across a whole group. The input is scanned twice.
    """
    amounts = {f"_{name}": value for name, value in values.items()}
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    rows = checkpoint(partitioned.withColumns(amounts)).withColumn(
        "_group", struct(lit(0), *keys)
    )

    def sum_preceding(amount: str, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    subtotals = rows.groupBy("_group", "_range").agg(
        *[F.sum(amount).alias(amount) for amount in amounts]
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    offsets = subtotals.select(
        "_group",
        "_range",
        *[sum_preceding(f"_{name}", group_window).alias(name) for name in values],
    )
    range_window = Window.partitionBy("_group", "_range").orderBy(*order)
    prefix_sums = [
        (col(name) + sum_preceding(f"_{name}", range_window)).alias(name)
        for name in values
    ]
    return rows.join(offsets, ["_group", "_range"]).select(*df.columns, *prefix_sums)


def with_run_number(df: DataFrame, key: str, sequence: str, value: str) -> DataFrame:
    """Add ``run``, numbering each key's runs of consecutive rows with the same ``value`` (gaps and islands).

    ``sequence`` must be unique, and value comparisons are null-safe. Rows are range-partitioned by key and
    sequence and compared within each partition. Only the per-partition summaries are sorted across a whole key.
    """
    block_window = Window.partitionBy(key, "_block").orderBy(sequence)
    has_changed = (row_number().over(block_window) > 1) & ~col(value).eqNullSafe(
        lag(value).over(block_window)
    )
    rows = checkpoint(
        checkpoint(df)
        .repartitionByRange(key, sequence)
        .withColumn("_block", spark_partition_id())
        .withColumn("_differs", has_changed)
        .withColumn("_changes", count_if("_differs").over(block_window))
    )
    blocks = rows.groupBy(key, "_block").agg(
        min_by(value, sequence).alias("first"),
        max_by(value, sequence).alias("last"),
        F.max("_changes").alias("changes"),
    )
    key_window = Window.partitionBy(key).orderBy("_block")
    is_new_run = (row_number().over(key_window) == 1) | ~col("first").eqNullSafe(
        lag("last").over(key_window)
    )
    first_run = F.sum(expr("opens + changes")).over(key_window) - col("changes")
    offsets = blocks.withColumn("opens", is_new_run.cast("int")).select(
        key, "_block", first_run.alias("_first_run")
    )
    return rows.join(offsets, [key, "_block"]).select(
        *df.columns, expr("_first_run + _changes AS run")
    )
