"""Query plan helpers: temporary column names and optimizer barriers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def optimizer_barrier(value: Column | str) -> Column:
    """Wrap a value in a single-row generator to make it opaque to the optimizer.

    This stops Spark from inlining an expensive expression into a downstream filter, or assuming that
    the rows are still partitioned by it. Use at most one such column per ``select``.
    """
    return explode(array(value))
