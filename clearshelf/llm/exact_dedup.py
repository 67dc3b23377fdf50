"""Exact deduplication with an extendible hash index (Fagin et al., 1979) on shared storage, using only the DataFrame API.

Each text is keyed by its hash. A *directory* maps the leading bits of a key to a *bucket*, a range of keys; while
any bucket overflows, the directory doubles and that bucket is split. Buckets are range partitioned, and each task
writes a file with one entry per key. An entry *chains* the distinct texts that share its key, and a document finds
its group by comparing bytes along the chain, so a hash collision never merges different texts.

A key that occurs in only one row needs no comparison, and its text is neither stored nor grouped. Duplicates are
aggregated before each shuffle, so even a very large duplicate group is a single element of one chain.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)

from clearshelf.functions.planning import optimizer_barrier
from clearshelf.llm.documents import filter_kept_rows, row_key, text_or_empty
from clearshelf.operators.joins import broadcast_if_small
from clearshelf.sources.storage import checkpoint, create_folder
from clearshelf.sources.tables import Tables


class HashDirectory(NamedTuple):
    """Extendible hash directory with one row per ``depth``-bit key prefix: ``slot``, ``bucket`` and ``local_depth``."""

    slots: DataFrame
    depth: int
    key_bits: int

    def route(self, keyed_rows: DataFrame) -> DataFrame:
        """Add the ``bucket`` of each ``key``."""
        with_slot = keyed_rows.withColumn(
            "slot", _leading_bits(self.depth, self.key_bits)
        )
        return with_slot.join(
            broadcast_if_small(self.slots.select("slot", "bucket")), "slot"
        ).drop("slot")


def exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_keys: int = 4_096,
    key_bits: int = 62,
) -> DataFrame:
    """Group documents whose texts are byte-identical after ASCII lowercasing. Null text is treated as empty.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id in its group), ``group_size``, ``kept``
    (whether ``doc_id`` equals ``keep_id``), ``text_sha256`` of the lowercased text, and ``row_key``. Duplicate rows
    are each counted and get the same result. A null id is kept only if its group has no other id. Texts of any
    length are compared in full, other columns are ignored, and empty input produces empty output.

    The ``directory`` and ``buckets`` tables are written to a new folder, by default a work folder. A bucket holds
    at most ``bucket_keys`` keys of ``key_bits`` bits. Neither setting affects the result.
    """
    if bucket_keys < 1 or not 1 <= key_bits <= 62:
        raise ValueError("a bucket holds at least one key, and a key has 1 to 62 bits")
    index = Tables(docs.sparkSession, create_folder(docs.sparkSession, index_dir))
    texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    hashed_rows = checkpoint(_with_hash_keys(texts, key_bits).drop("content"))
    key_counts = checkpoint(hashed_rows.groupBy("key").count())
    duplicate_keys = broadcast_if_small(
        checkpoint(key_counts.where("count > 1").select("key"))
    )
    unique_rows = hashed_rows.join(duplicate_keys, "key", "left_anti").withColumn(
        "content", lit(None).cast("binary")
    )
    candidate_row_keys = broadcast_if_small(
        checkpoint(
            hashed_rows.join(duplicate_keys, "key", "left_semi")
            .select("row_key")
            .distinct()
        )
    )
    candidate_rows = checkpoint(
        _with_hash_keys(
            texts.join(candidate_row_keys, "row_key", "left_semi"), key_bits
        )
    )

    directory = _grow_directory(key_counts, bucket_keys, key_bits)
    directory = directory._replace(slots=index.write("directory", directory.slots))
    bucketed_rows = directory.route(unique_rows.unionByName(candidate_rows))
    buckets = index.write("buckets", _build_bucket_entries(bucketed_rows))

    matching_link = F.filter(
        "chain", lambda link: link["content"].eqNullSafe(col("content"))
    )[0]
    matched_rows = bucketed_rows.join(buckets, ["bucket", "key"]).withColumn(
        "link", matching_link
    )
    columns = [
        "link.keep_id",
        "link.group_size",
        "row_key.doc_id <=> link.keep_id AS kept",
        "text_sha256",
        "row_key",
    ]
    return matched_rows.selectExpr("row_key.doc_id", *columns)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and all its columns. Repeated rows are dropped too."""
    return filter_kept_rows(docs, exact_duplicates(docs))


def _with_hash_keys(texts: DataFrame, key_bits: int) -> DataFrame:
    # ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = octet_length("text") == length("text")
    lowercased = when(is_ascii, lower("text")).otherwise(
        translate("text", ascii_uppercase, ascii_lowercase)
    )
    normalized = texts.select(
        "row_key", optimizer_barrier(lowercased.cast("binary")).alias("content")
    )
    key = shiftrightunsigned(xxhash64("content"), 64 - key_bits)
    return normalized.withColumns({"key": key, "text_sha256": sha2("content", 256)})


def _leading_bits(depth: int, key_bits: int) -> Column:
    return shiftright("key", key_bits - depth)


def _grow_directory(keys: DataFrame, bucket_keys: int, key_bits: int) -> HashDirectory:
    """Double the directory until no bucket exceeds ``bucket_keys`` distinct keys. Only overflowing buckets split."""
    # A smaller directory could not hold the keys even if they were evenly distributed.
    depth = max((keys.count() // bucket_keys).bit_length() - 1, 0)
    slots = keys.sparkSession.range(1 << depth).select(
        col("id").alias("slot"), lit(depth).alias("local_depth")
    )
    while True:
        slot_counts = keys.groupBy(_leading_bits(depth, key_bits).alias("slot")).count()
        overflowing_slots = checkpoint(slot_counts.where(col("count") > bucket_keys))
        if overflowing_slots.isEmpty():
            break
        slots = slots.join(overflowing_slots, "slot", "left").selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "local_depth + int(count IS NOT NULL) AS local_depth",
        )
        depth += 1
    # A bucket's id is the first key in its range.
    bucket = expr(
        f"shiftleft(shiftright(slot, {depth} - local_depth), {key_bits} - local_depth)"
    )
    return HashDirectory(slots.withColumn("bucket", bucket), depth, key_bits)


def _build_bucket_entries(bucketed_rows: DataFrame) -> DataFrame:
    """Build one index entry per key, range partitioned by bucket and sorted by key."""
    grouped = bucketed_rows.groupBy("bucket", "key", "content")
    distinct_texts = grouped.agg(
        F.max("row_key.doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    by_key = distinct_texts.repartitionByRange("bucket").groupBy("bucket", "key")
    chain = collect_list(struct("content", "keep_id", "group_size"))
    return by_key.agg(chain.alias("chain")).sortWithinPartitions("key")
