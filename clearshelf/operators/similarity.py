"""Exact set-similarity joins that avoid an all-pairs comparison.

Both joins use prefix filtering (Chaudhuri et al., 2006): under a global element ordering, two sets with
enough overlap must share a prefix element, so the most frequent elements can be left out of the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, expr, least, lit, xxhash64

from clearshelf.operators.joins import lookup_join, tiled_join
from clearshelf.operators.ordering import top_per_group
from clearshelf.sources.storage import checkpoint

# Floating-point tolerance, so a product such as 0.7 * 10 never exceeds its exact integer value.
_EPSILON = 1e-9

_JACCARD_EXPR = "overlap / (size + match_size - overlap) AS similarity"
_BEST_MATCH_EXPR = "min_by((match_id, similarity), (-similarity, match_id)) AS best"


def find_frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_support`` baskets, given (basket, item) rows.

    Returns ``item_a``, ``item_b``, ``shared``, ``baskets_a`` and ``baskets_b``, with ``item_a < item_b``.
    Each item's ``min_support - 1`` largest baskets are excluded from candidate generation to avoid a pair
    explosion. A frequent pair must still co-occur in a remaining basket, and the excluded baskets are
    then checked individually for each candidate pair.
    """
    basket_items = checkpoint(basket_items.toDF("basket", "item").distinct())
    frequent_items = (
        basket_items.groupBy("item")
        .agg(expr("count(*) AS baskets"))
        .where(col("baskets") >= min_support)
    )
    basket_sizes = (
        basket_items.groupBy("basket").agg(expr("count(*) AS size")).where("size > 1")
    )
    eligible = lookup_join(
        lookup_join(basket_items, frequent_items, "item", "left_semi"),
        basket_sizes,
        "basket",
    )
    largest_baskets = top_per_group(
        eligible, ["item"], [desc("size"), desc("basket")], min_support
    )
    # Baskets up to an item's ``limit`` form its prefix; ``held`` lists the excluded baskets above it.
    cutoffs = checkpoint(
        largest_baskets.groupBy("item")
        .agg(expr("sort_array(collect_list((size, basket))) AS largest"))
        .where(F.size("largest") == min_support)
        .join(frequent_items, "item")
        .selectExpr(
            "item",
            "baskets",
            "largest[0] AS limit",
            "slice(largest.basket, 2, size(largest)) AS held",
        )
    )
    prefixes = checkpoint(
        eligible.join(cutoffs, "item")
        .where("(size, basket) <= limit")
        .select("basket", "item")
    )
    candidates = (
        tiled_join(
            prefixes.toDF("basket", "item_a"),
            prefixes.toDF("basket", "item_b"),
            "basket",
        )
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(expr("count(*) AS met"))
        .join(cutoffs.toDF("item_a", "baskets_a", "limit_a", "held_a"), "item_a")
        .join(cutoffs.toDF("item_b", "baskets_b", "limit_b", "held_b"), "item_b")
    )
    # Any other shared basket must be among those excluded for the item with the lower limit.
    lookups = candidates.selectExpr(
        "*",
        "if(limit_a <= limit_b, item_b, item_a) AS item",
        "explode_outer(if(limit_a <= limit_b, held_a, held_b)) AS basket",
    )
    return (
        lookups.join(
            basket_items.withColumn("found", lit(True)), ["basket", "item"], "left"
        )
        .groupBy("item_a", "item_b", "met", "baskets_a", "baskets_b")
        .agg(expr("count(found) AS found"))
        .selectExpr(
            "item_a", "item_b", "met + found AS shared", "baskets_a", "baskets_b"
        )
        .where(col("shared") >= min_support)
    )


def find_nearest_sets(
    sets: DataFrame, threshold: float, size_cutoff: int = 256
) -> DataFrame:
    """Find the nearest candidate by Jaccard similarity for each query set (``is_candidate`` is false).

    ``sets`` must have a unique ``set_id`` and deduplicated ``tokens``. Returns ``set_id``, ``match_id``
    and ``similarity``, omitting sets whose best candidate is below the threshold.
    Tokens are compared by their 64-bit hashes.
    """
    exploded = sets.selectExpr(
        "set_id", "is_candidate", "size(tokens) AS size", "explode(tokens) AS token"
    )
    tokens = exploded.withColumn("token", xxhash64("token"))
    shared_tokens = (
        tokens.groupBy("token")
        .agg(expr("count(*) AS uses"), expr("count_if(is_candidate) AS offered"))
        .where("offered BETWEEN 1 AND uses - 1")
    )
    # With tokens sorted by ascending frequency, a match must share one of the first ``prefix`` tokens.
    prefix_length = F.size("tokens") - ceil(col("size") * threshold - _EPSILON) + 1
    ordered = checkpoint(
        lookup_join(tokens, shared_tokens, "token")
        .groupBy("set_id", "is_candidate", "size")
        .agg(expr("sort_array(collect_list((uses, token))).token AS tokens"))
        .withColumn("prefix", prefix_length)
        .where("prefix > 0")
    )
    queries = ordered.where("NOT is_candidate")
    candidates = ordered.where("is_candidate")
    size = col("size")
    short_queries = queries.where(size <= size_cutoff)
    long_queries = queries.where(size > size_cutoff)
    matches = _match_by_suffixes(
        short_queries, candidates.where(size * threshold < size_cutoff + 1), threshold
    )
    if not long_queries.isEmpty():
        matches = matches.union(
            _match_by_pairs(
                long_queries, candidates.where(size >= size_cutoff * threshold)
            )
        )
    best_matches = (
        matches.where(col("similarity") >= threshold)
        .groupBy("set_id")
        .agg(expr(_BEST_MATCH_EXPR))
    )
    return best_matches.select("set_id", "best.*")


def _match_by_suffixes(
    queries: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return matches that include each query's best, deduplicating suffixes to compare boilerplate only once.

    Two sets overlap only in the suffixes that start at their first shared token. Among candidates with
    the same suffix, the smallest set scores at least as high as the others, so only it is compared.
    """

    def explode_suffixes(sets: DataFrame) -> DataFrame:
        starts = sets.selectExpr("*", "explode(sequence(1, prefix)) AS start")
        return starts.selectExpr("set_id", "size", "slice(tokens, start, size) AS tail")

    candidate_suffixes = (
        explode_suffixes(candidates)
        .groupBy("tail")
        .agg(expr("min((size, set_id)) AS best"))
        .selectExpr(
            "tail[0] AS token",
            "tail AS offered",
            "best.size AS match_size",
            "best.set_id AS match_id",
        )
    )
    query_suffixes = (
        explode_suffixes(queries)
        .select("tail", "size")
        .distinct()
        .selectExpr("tail[0] AS token", "*")
    )
    max_overlap = least(F.size("tail"), F.size("offered"))
    best_by_suffix = (
        tiled_join(query_suffixes, candidate_suffixes, "token")
        .where(
            max_overlap * (1 + threshold)
            >= expr("size + match_size") * threshold - _EPSILON
        )
        .withColumn("overlap", expr("size(array_intersect(tail, offered))"))
        .selectExpr("*", _JACCARD_EXPR)
        .groupBy("tail", "size")
        .agg(expr(_BEST_MATCH_EXPR))
    )
    return lookup_join(
        explode_suffixes(queries), best_by_suffix, ["tail", "size"]
    ).select("set_id", "best.*")


def _match_by_pairs(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Score every pair that shares a prefix token. Used for long sets, whose suffixes are too large to materialise."""
    token = "explode(slice(tokens, 1, prefix)) AS token"
    pairs = tiled_join(
        queries.selectExpr("set_id", token),
        candidates.selectExpr("set_id AS match_id", token),
        "token",
    )
    return (
        pairs.select("set_id", "match_id")
        .distinct()
        .join(queries, "set_id")
        .join(
            candidates.selectExpr(
                "set_id AS match_id", "size AS match_size", "tokens AS offered"
            ),
            "match_id",
        )
        .withColumn("overlap", expr("size(array_intersect(tokens, offered))"))
        .selectExpr("set_id", "match_id", _JACCARD_EXPR)
    )
