"""Upserts by natural key: the latest accepted row wins, and stored rows keep their ids."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from clearshelf.operators.joins import is_broadcastable, split_by_bloom_filter
from clearshelf.operators.ordering import with_global_row_number


def latest_per_key(df: DataFrame, keys: list[str], order: Column | str) -> DataFrame:
    """Return the latest row for each key, with the key's row count as ``versions``.

    An existing ``versions`` column is summed, so partial results can be merged in any grouping.
    """
    columns = df.columns
    values = [name for name in columns if name not in (*keys, "versions")]
    versions = F.sum("versions") if "versions" in columns else count("*")
    latest = df.groupBy(*keys).agg(
        max_by(struct(*values), order).alias("row"), versions.alias("versions")
    )
    return latest.select(*keys, "row.*", "versions")


def drop_superseded(validated: DataFrame, key: str, order: str) -> DataFrame:
    """Keep all rejected rows and the latest accepted row per key. Rejected rows never supersede other rows."""
    tagged = validated.withColumn("_rejected", when(isnotnull("reason"), col(order)))
    return latest_per_key(tagged, [key, "_rejected"], order).drop("_rejected")


def find_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return the values that occur more than once in a single-column DataFrame."""
    return keys.toDF("key").groupBy("key").count().where("count > 1").select("key")


def deduplicate_documents(
    docs: DataFrame,
    public_id: Column,
    order: str,
    validate: Callable[[DataFrame], DataFrame] = lambda df: df,
    other_feed: DataFrame | None = None,
) -> DataFrame:
    """Validate rows with large bodies and deduplicate them by ``repos_pid``, as ``drop_superseded`` would.

    Duplicates are detected from the ids alone. Only candidate duplicates are sorted and shuffled, together with
    the already validated ``other_feed``. All other rows skip the shuffle, and each row is validated once.
    """
    ids = (
        docs.select(public_id)
        if other_feed is None
        else docs.select(public_id).union(other_feed.select("repos_pid"))
    )
    unique_docs, candidates = split_by_bloom_filter(
        docs, public_id, find_duplicate_keys(ids)
    )
    validated = (
        validate(candidates)
        if other_feed is None
        else validate(candidates).unionByName(other_feed, allowMissingColumns=True)
    )
    deduplicated = drop_superseded(validated, "repos_pid", order)
    return deduplicated.unionByName(
        validate(unique_docs), allowMissingColumns=True
    ).fillna({"versions": 1})


def generate_ids_above(max_id: Column, feed: DataFrame, order: str) -> Column:
    """Generate unique ids greater than ``max_id``, in the feed's load order.

    Ids are deterministic per row, so a retried task produces the same ones. Gaps in ``order`` are preserved.
    """
    min_order = feed.agg(F.min(order)).scalar()
    return greatest(max_id, lit(0)) + 1 + (col(order) - min_order)


def assign_upsert_ids(
    incoming: DataFrame,
    stored: DataFrame,
    key: str,
    id_column: str,
    order: str,
    **remembered: Column
) -> DataFrame:
    """Assign each incoming row its stored id, or the next id above the stored maximum if its key is new.

    ``incoming`` should be narrow, with one row per key. Adds ``old_id``, ``action`` (``inserted`` or
    ``updated``) and the ``remembered`` expressions evaluated on the stored row. Apart from those, only
    the stored keys and ids are read, and the join is computed once.
    """
    old_values = [value.alias(name) for name, value in remembered.items()]
    matched = incoming.join(
        stored.select(key, col(id_column).alias("old_id"), *old_values), key, "left"
    )
    # Nulls sort first, so the inserts are numbered from 1.
    numbered = with_global_row_number(matched, ["old_id", order], "_number")
    new_id = greatest(stored.agg(F.max(id_column)).scalar(), lit(0)) + col("_number")
    action = expr("if(old_id IS NULL, 'inserted', 'updated')")
    return numbered.withColumns(
        {id_column: coalesce("old_id", new_id), "action": action}
    ).drop("_number")


def exclude_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``stored`` against a single-column DataFrame of keys, shuffling only rows that may match."""
    [key] = keys.columns
    if is_broadcastable(keys):
        return stored.join(broadcast(keys), key, "left_anti")
    unmatched, candidates = split_by_bloom_filter(stored, col(key), keys)
    return unmatched.unionByName(
        candidates.join(keys.hint("shuffle_hash"), key, "left_anti")
    )
