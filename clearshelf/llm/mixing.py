"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source is first repeated for as many full epochs as fit into its target. For the remainder, each document gets
an exponentially distributed key whose rate is its quality, and documents are selected in key order until the target
is reached. Only the DataFrame API is used. Prefix sums run over balanced range partitions, so neither a skewed
source nor a large number of sources ends up in a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    log,
    map_from_arrays,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from clearshelf.functions.planning import optimizer_barrier, unique_column_name
from clearshelf.llm.documents import row_key, text_or_empty
from clearshelf.operators.joins import broadcast_if_small
from clearshelf.operators.ordering import (
    with_global_row_number,
    with_exclusive_prefix_sum,
)
from clearshelf.sources.storage import checkpoint

_WORD = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document for a mix of ``share`` times the corpus word count.

    ``weights`` maps each ``source`` to a weight; unlisted sources get zero. A sequence is assigned round-robin to
    the sources in code point order, nulls last. Each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed by weight. ``quality`` is a positive rate, by default the fraction of distinct words.
    A document whose rate is null or not positive is sampled last. Documents are never split, so a source misses its
    target by at most half of the boundary document. The plan is deterministic for a given input and seed.

    Returns ``doc_id``, ``source``, ``size`` (word count, split on ASCII whitespace; 0 for null text), ``source_size``,
    ``target``, ``copies`` and ``taken`` (words selected). Rows with the same id, source and text are sampled together
    and collapsed into one row, with their count in ``repeats``. Null ids and sources are treated as ordinary values,
    key ties are broken by id, other columns are ignored, and empty input produces empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, share, max_epochs) < 0:
        raise ValueError(
            "weights are needed, and neither they, share nor max_epochs may be negative"
        )
    doc_stats = checkpoint(_with_size_and_sampling_key(docs, quality, seed))
    sources = checkpoint(
        doc_stats.groupBy("source").agg(
            F.sum(expr("size * repeats")).alias("source_size")
        )
    )
    targets = _allocate_source_budgets(
        _assign_source_weights(sources, weights), share, max_epochs
    )

    prefix_sums = with_exclusive_prefix_sum(
        doc_stats, ["source"], ["key", "row_key"], before=expr("size * repeats")
    )
    with_targets = prefix_sums.withColumn("origin", struct("source")).join(
        broadcast_if_small(targets), "origin"
    )
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_epochs * col("source_size")
    copies = (
        full_epochs + (expr("before + size * repeats / 2") < remainder).cast("int")
    ).cast("int")
    columns = [
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "size * copies AS taken",
        "repeats",
        "row_key",
    ]
    return with_targets.withColumn("copies", copies).selectExpr(
        "row_key.doc_id AS doc_id", *columns
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document row by its planned number of ``copies``, leaving its columns unchanged."""
    join_key = unique_column_name(docs, "row_key")
    copies_col = unique_column_name(docs, "copies")
    copy_counts = plan.where("copies > 0").select(
        struct("row_key", "source").alias(join_key), col("copies").alias(copies_col)
    )
    keyed_docs = docs.withColumn(
        join_key, struct(row_key().alias("row_key"), _source().alias("source"))
    )
    replicated = keyed_docs.join(copy_counts.hint("merge"), join_key).withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    )
    return replicated.drop(join_key, copies_col)


def _source() -> Column:
    return col("source").cast("string")


def _with_size_and_sampling_key(
    docs: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    """Return one narrow row per distinct document, with its ``size`` and exponential sampling ``key``."""
    words = optimizer_barrier(regexp_extract_all(text_or_empty(), lit(_WORD), 0))
    quality_or_null = lit(None) if quality is None else quality
    tokenized = docs.select(
        row_key(), _source(), quality_or_null.cast("double"), words
    ).toDF("row_key", "source", "given", "words")
    rate = (
        try_divide(size(array_distinct("words")), size("words"))
        if quality is None
        else col("given")
    )
    doc_stats = tokenized.select(
        "row_key",
        "source",
        size("words").cast("bigint").alias("size"),
        rate.alias("rate"),
    )
    grouped = doc_stats.groupBy("row_key", "source", "size")
    distinct_docs = grouped.agg(
        count("*").alias("repeats"), F.max("rate").alias("rate")
    )
    uniform = (
        shiftrightunsigned(xxhash64("row_key", "source", lit(seed)), 12) + 0.5
    ) / 2.0**52
    sampling_key = when(
        (col("rate") > 0) & ~isnan("rate"), -log(uniform) / col("rate")
    ).otherwise(float("inf"))
    return distinct_docs.withColumn("key", sampling_key).drop("rate")


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)).cast("array<string>"),
            lit(list(named_weights.values())),
        )
        weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
            try_element_at(weight_map, "source")
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    numbered_sources = with_global_row_number(
        sources.withColumn("unnamed", isnull("source")), ["unnamed", "source"], "number"
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("number") - 1) % len(weights)).cast("int")
    ]
    return numbered_sources.select("source", "source_size", weight.alias("weight"))


def _allocate_source_budgets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by water-filling: each source gets ``min(cap, weight * scale)`` for a common scale.

    Sources reach their caps in order of ``cap / weight``. Treating any prefix of that order as capped gives a lower
    bound on the scale, which is exact for the correct prefix. The scale is therefore the maximum of these bounds.
    """
    with_caps = sources.withColumn(
        "cap", col("source_size").cast("double") * max_epochs
    )
    total_words, total_weight = with_caps.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weighted_sources = checkpoint(
        with_caps.where("weight > 0").withColumn("full_at", expr("cap / weight"))
    )
    prefix_sums = with_exclusive_prefix_sum(
        weighted_sources,
        [],
        ["full_at", "source"],
        caps_before=col("cap"),
        weight_before=col("weight"),
    )
    remaining_weight = greatest(lit(total_weight) - col("weight_before"), "weight")
    scale = (
        prefix_sums.agg(
            F.max((share * (total_words or 0) - col("caps_before")) / remaining_weight)
        ).first()[0]
        or 0.0
    )
    target = least("cap", col("weight") * scale)
    return with_caps.select(
        struct("source").alias("origin"), "source_size", target.alias("target")
    )
