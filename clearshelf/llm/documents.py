"""Shared helpers for document DataFrames: row keys, sampling and Arrow UDFs over whole texts."""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    to_json,
    xxhash64,
)

from clearshelf.functions.planning import unique_column_name
from clearshelf.llm.arrays import slice_by_size
from clearshelf.operators.joins import broadcast_if_small
from clearshelf.operators.ordering import first_per_key, with_exclusive_prefix_sum
from clearshelf.sources.csv_files import column
from clearshelf.sources.storage import checkpoint

# Maximum bytes of text a task processes at a time. A larger document is processed on its own.
SLICE_BYTES = 1 << 20

_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_ROWS = 1_024


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Build a non-null join key from ``doc_id`` and the text hash, to distinguish rows with null or duplicate IDs."""
    # Cast to the type the key has when read back from a file. Mismatched join key types would add a shuffle.
    return F.struct("doc_id", xxhash64(text_or_empty())).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def with_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Add the named struct fields as columns, replacing existing columns with the same names."""
    tmp_col = unique_column_name(df, "fields")
    return (
        df.withColumn(tmp_col, struct)
        .withColumns({name: col(tmp_col)[name] for name in names})
        .drop(tmp_col)
    )


def filter_kept_rows(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the documents flagged ``kept`` in ``decisions_df`` with all their columns, deduplicated by ``row_key``."""
    key_col = unique_column_name(docs_df, "row_key")
    kept_keys_df = (
        decisions_df.where("kept").select(col("row_key").alias(key_col)).distinct()
    )
    tiebreaker = F.hash(
        to_json(F.struct(*[column(name) for name in docs_df.columns if name != "text"]))
    )
    # The deduplication and the join use the same partitioning, so the text is shuffled only once.
    deduplicated_df = first_per_key(
        docs_df.withColumn(key_col, row_key()), [key_col], tiebreaker
    )
    return deduplicated_df.join(kept_keys_df.hint("merge"), key_col, "left_semi").drop(
        key_col
    )


def bounded_sample(
    df: DataFrame, stratum: Column, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a deterministic stratified sample of distinct rows, without truncating their text.

    Both limits are split evenly across strata. Each stratum takes texts in hash order until it reaches its
    quota, so it gets at least one text and exceeds the quota by less than one text.
    """
    if min(max_rows, max_bytes) < 1:
        raise ValueError("a sample needs room for at least one row")
    hashed_df = df.withColumns({"_stratum": stratum, "_draw": xxhash64("text")})
    cost = greatest(octet_length("text"), lit(ceil(max_bytes / max_rows)))
    costs_df = checkpoint(
        hashed_df.groupBy("_stratum", "_draw").agg(F.max(cost).alias("cost"))
    )
    quota = max_bytes / max(costs_df.select("_stratum").distinct().count(), 1)
    sampled_df = with_exclusive_prefix_sum(
        costs_df, ["_stratum"], ["_draw"], spent=col("cost")
    ).where(col("spent") < quota)
    sampled_keys_df = broadcast_if_small(
        checkpoint(sampled_df.select("_stratum", "_draw").hint("rebalance"))
    )
    return (
        hashed_df.join(sampled_keys_df, ["_stratum", "_draw"], "left_semi")
        .select(*df.columns)
        .distinct()
    )


def value_lengths(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the byte length of each text or the item count of each list. Nulls have length 0."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's rows per Arrow batch. Spark's default suits numeric data but is too large for documents."""
    if not 0 < int(spark.conf.get(_BATCH_ROWS_SETTING)) <= _BATCH_ROWS:
        spark.conf.set(_BATCH_ROWS_SETTING, _BATCH_ROWS)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in an Arrow UDF that slices each batch to bound memory use. Values are never split."""
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_size(value_lengths(batch), slice_size):
                yield func(batch[batch_slice])

    return apply_in_slices
