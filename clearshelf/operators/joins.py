"""Scalable joins: size-checked broadcasts and handling of key skew on one or both sides."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from clearshelf.functions.planning import optimizer_barrier
from clearshelf.sources.storage import checkpoint, input_files

BROADCAST_BYTES = 4 << 20
TILE_ROWS = 512

# Maximum number of 64-bit words in a broadcast Bloom filter (16 MB including the word indexes).
BITMAP_WORDS = 1 << 20

# Bits set per key. Keeps the false positive rate under 1% for four million keys.
_SPARSE_BITS = 4

# Maximum number of lookup table rows to broadcast for the most frequent keys.
COMMON_ROWS = 50_000

# Rows per salt bucket. Only the hottest keys are broadcast; any other key has under 0.01% of the rows.
SALT_ROWS = 10_000
_MAX_SALTS = 10_000
_HOT_KEYS = 10_000


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame is backed by files whose total size is small enough to broadcast."""
    total_bytes = 0
    for file in input_files(df):
        total_bytes += file.size()
        if total_bytes > BROADCAST_BYTES:
            return False
    return total_bytes > 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its input files are small.

    The DataFrame must not have many more rows than those files. If they are large, or it has no input
    files, the join is left to Spark, which shuffles it and splits skewed partitions.
    """
    return broadcast(df) if is_broadcastable(df) else df


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame, bits_per_key: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key is definitely not in ``keys`` and possible matches.

    Each key sets ``bits_per_key`` bits (one to six) in one word of a fixed-size broadcast bitmap. More keys
    only raise the false positive rate. Each returned DataFrame scans ``df``.
    """

    def get_word_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value)
        first_bit = pmod(hashed, lit(64 * BITMAP_WORDS)).cast("int")
        extra_bits = [
            shiftrightunsigned(hashed, 64 - 6 * i).cast("int")
            for i in range(1, bits_per_key)
        ]
        masks = [
            call_function("shiftleft", lit(1).cast("bigint"), bit % 64)
            for bit in (first_bit, *extra_bits)
        ]
        return shiftright(first_bit, 6), reduce(
            lambda acc, bit_mask: acc.bitwiseOR(bit_mask), masks
        )

    word, mask = get_word_and_mask(col(keys.columns[0]))
    bitmap = keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    word, mask = get_word_and_mask(key)
    with_bits = df.withColumn("_word", word).join(broadcast(bitmap), "_word", "left")
    unset_bits = bitwise_not(coalesce("_bits", lit(0)))
    # Hide the membership test from the optimizer so that both outputs keep the same join and reuse one broadcast.
    flagged = with_bits.select(
        *df.columns,
        optimizer_barrier(unset_bits.bitwiseAND(mask) == 0).alias("_listed"),
    )
    return flagged.where("NOT _listed").drop("_listed"), flagged.where("_listed").drop(
        "_listed"
    )


def lookup_join(
    df: DataFrame, lookup_table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that was grouped by the join key.

    Spark's skew join optimization applies only if both sides come directly from a shuffle, and Spark
    would not reshuffle such a table if it knew its partitioning. ``df`` is never broadcast, because
    Spark greatly underestimates the row count after an ``explode``.
    """
    key = on if isinstance(on, str) else on[0]
    lookup_table = lookup_table.withColumn(key, optimizer_barrier(key))
    if how != "inner":
        return df.join(lookup_table, on, how)
    joined = df.join(lookup_table.withColumn("_found", lit(True)), on, "left")
    return (
        joined.withColumn("_found", optimizer_barrier("_found"))
        .where("_found")
        .drop("_found")
    )


def bloom_filter_join(
    df: DataFrame, lookup_table: DataFrame, on: list[str]
) -> DataFrame:
    """Run a selective inner ``lookup_join``, using a Bloom filter to drop most unmatched rows before the shuffle.

    The join keys must have the same types on both sides. The lookup table is read twice.
    """
    key = struct(*on)
    _, candidates = split_by_bloom_filter(
        df, key, lookup_table.select(key.alias("key")), _SPARSE_BITS
    )
    return lookup_join(candidates, lookup_table, on)


def hot_key_lookup_join(
    df: DataFrame, lookup_table: DataFrame, key: str, rows_per_key: int
) -> DataFrame:
    """Run an inner ``lookup_join`` on long-tailed keys, such as words, where a few hot keys cover most rows.

    The lookup table must have at most ``rows_per_key`` rows per key. Its rows for the hot keys are broadcast, so only
    rows with a rare key are shuffled, regardless of the table's size. ``df`` is read three times.
    """
    repeated_keys = df.groupBy(key).agg(expr("count(*) AS _uses")).where("_uses > 1")
    top_keys = repeated_keys.sort(desc("_uses"), key).limit(
        COMMON_ROWS // max(rows_per_key, 1)
    )
    hot_keys = broadcast(checkpoint(top_keys.select(key)))
    hot_matches = df.join(broadcast(lookup_table.join(hot_keys, key, "left_semi")), key)
    return hot_matches.unionByName(
        lookup_join(df.join(hot_keys, key, "left_anti"), lookup_table, key)
    )


def salted_join(
    df: DataFrame, lookup_table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a DataFrame that may be skewed on one key or on null to a table with few rows per key.

    A small lookup table is broadcast. Otherwise the keys are counted first, each hot key is salted across many
    tasks, and only its lookup rows are replicated. Unlike ``lookup_join``, this does not need adaptive query
    execution, which by default does not split a hot key if the next step groups by it.
    """
    if is_broadcastable(lookup_table):
        return df.join(broadcast(lookup_table), key, how)
    num_salts = least(ceil(count("*") / SALT_ROWS), lit(_MAX_SALTS))
    salt_counts = (
        df.groupBy(col(key).alias("_hot"))
        .agg(num_salts.alias("_salts"))
        .where("_salts > 1")
    )
    hot_keys = broadcast(checkpoint(salt_counts.sort(desc("_salts")).limit(_HOT_KEYS)))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = side.join(
            hot_keys, col(key).eqNullSafe(col("_hot")), "left"
        ).fillna({"_salts": 1})
        return with_salt_count.select(*side.columns, salt.alias("_salt"))

    salted = add_salt(df, pmod(xxhash64(*df.columns), col("_salts")))
    replicated_lookup = add_salt(lookup_table, explode(expr("sequence(0, _salts - 1)")))
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join on ``key``, keeping tasks balanced when a key has many rows on both sides.

    Such a key has a small input but a large output, so Spark's skew handling misses it. Its rows are
    hashed into buckets of about ``tile_rows`` rows, and each pair of buckets is joined separately.
    """
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    hot_keys = (
        tagged_keys.groupBy(key)
        .agg(
            ceil(expr("count_if(is_left)") / tile_rows).alias("_rows"),
            ceil(expr("count_if(NOT is_left)") / tile_rows).alias("_columns"),
        )
        .where("_rows * _columns > 1")
    )

    def assign_tiles(
        side: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        bucket = pmod(xxhash64(*side.columns), coalesce(bucket_col, lit(1)))
        other_buckets = explode(
            sequence(lit(0), coalesce(other_bucket_col, lit(1)) - 1)
        )
        tiled = lookup_join(side, hot_keys, key, "left").select(
            *side.columns,
            bucket.alias(bucket_col),
            other_buckets.alias(other_bucket_col),
        )
        # An explicit partition count stops Spark from coalescing partitions with small inputs but large outputs.
        num_partitions = int(side.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return tiled.repartition(num_partitions, key, "_rows", "_columns")

    joined = assign_tiles(left, "_rows", "_columns").join(
        assign_tiles(right, "_columns", "_rows"), [key, "_rows", "_columns"]
    )
    return joined.drop("_rows", "_columns")
