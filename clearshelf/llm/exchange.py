"""Shuffle large numbers of small keys by batching them into arrays.

A corpus has about as many n-grams or anchors as words, and a shuffled row is several times larger than its
key. Each block of documents therefore pre-aggregates its keys, then sends each shard of the key space one
message: a single row of arrays. This limits skew, as a shard receives even a hot key only once per block.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from clearshelf.llm.arrays import lengths_to_offsets, run_offsets
from clearshelf.llm.documents import value_lengths

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def estimate_num_partitions(
    df: DataFrame, row_size: Column, partition_size: int
) -> int:
    """Return the number of partitions needed for about ``partition_size`` each, with at least one per core."""
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(total_size / partition_size),
    )


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit hash. Shards are equal ranges, so sorted keys have sorted shard ids."""
    return ((keys >> 32) * np.uint64(shards) >> 32).astype(np.int32)


def apply_per_group(
    df: DataFrame, group_key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply an Arrow function to each group, such as the rows of a block or the messages of a shard."""

    # Spark infers the grouped UDF type from its type hints.
    def apply_to_group(rows: pa.Table) -> pa.Table:
        return func(rows)

    return df.groupBy(group_key).applyInArrow(apply_to_group, schema)


def cogroup_with_replies(
    blocks: DataFrame,
    replies: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup rows and replies by block and apply an Arrow function to each cogroup."""
    cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda rows, block_replies: func(rows, block_replies), schema
    )


def pack_messages(shards: np.ndarray, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Pack values into one row per shard, with a list for each column. The input must be sorted by shard."""
    offsets = run_offsets(shards)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return pa.table({"shard": shards[offsets[:-1]], **list_columns})


def with_sender_block(block: pa.Table, messages: pa.Table) -> pa.Table:
    """Add the sender's block id to each message so that replies can be routed back."""
    return messages.append_column("block", pa.repeat(block["block"][0], len(messages)))


def flatten_column(received: pa.Table, name: str) -> pa.Array:
    """Flatten a list column across all messages into one array."""
    return pc.list_flatten(received[name]).combine_chunks()


def compress_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each message's slice of an array with zstd, which is far more compact than Spark's own compression."""
    compress = ZstdCompressor(level=1).compress
    return pa.array(
        [compress(data[start:stop]) for start, stop in pairwise(offsets)], pa.binary()
    )


def decompress_column(received: pa.Table, name: str) -> np.ndarray:
    """Decompress a column built by ``compress_column`` and concatenate the bytes of all messages."""
    frames = received[name].drop_null().to_pylist()
    return np.frombuffer(b"".join(map(ZstdDecompressor().decompress, frames)), np.uint8)


def build_replies(
    received: pa.Table, offsets: np.ndarray, name: str, values: np.ndarray
) -> pa.Table:
    """Build one reply per message, holding its slice of ``values`` and addressed to the sender's block."""
    return received.select(["block", "shard"]).append_column(
        name, pa.ListArray.from_arrays(offsets, values)
    )


def unpack_replies(replies: pa.Table, name: str) -> np.ndarray:
    """Flatten one column of a block's replies into an array in request order."""
    return flatten_column(
        replies.select(["shard", name]).sort_by("shard"), name
    ).to_numpy(zero_copy_only=False)


def count_corpus_keys(
    blocks: DataFrame, keys_of: Callable[[pa.Table], np.ndarray], shards: int
) -> DataFrame:
    """Count the hashes that ``keys_of`` extracts from each ``block``, and return the replies for ``lookup_counts``.

    Within a shard only 32 bits of a hash are compared, so collisions can occasionally inflate a count.
    Counts are never too low, and every block receives the same count for the same hash.
    """
    build_requests = partial(_build_count_requests, keys_of, shards)
    requests = apply_per_group(
        blocks,
        "block",
        build_requests,
        "shard int, keys array<int>, counts array<int>, block int",
    )
    return apply_per_group(
        requests, "shard", _sum_counts, "block int, shard int, totals array<int>"
    )


def lookup_counts(keys: np.ndarray, replies: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each of a block's keys, capped at the int32 maximum."""
    return unpack_replies(replies, "totals")[
        np.unique(keys, return_inverse=True)[1]
    ].reshape(keys.shape)


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each action ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _build_count_requests(
    keys_of: Callable[[pa.Table], np.ndarray], shards: int, block: pa.Table
) -> pa.Table:
    keys, counts = np.unique(keys_of(block), return_counts=True)
    return with_sender_block(
        block,
        pack_messages(
            assign_shards(keys, shards),
            keys=keys.astype(np.int32),
            counts=counts.astype(np.int32),
        ),
    )


def _sum_counts(received: pa.Table) -> pa.Table:
    key_indices = np.unique(
        flatten_column(received, "keys").to_numpy(), return_inverse=True
    )[1]
    totals = np.bincount(key_indices, flatten_column(received, "counts").to_numpy())
    totals = np.minimum(totals, np.iinfo(np.int32).max).astype(np.int32)
    return build_replies(
        received,
        lengths_to_offsets(value_lengths(received["keys"])),
        "totals",
        totals[key_indices],
    )
