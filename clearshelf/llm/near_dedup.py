"""Cluster near-duplicate documents using an inverted index over their MinHash signatures.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Each node is indexed by its (coordinate, value) pairs, and the posting list lengths are counted. Two nodes that
   match on enough coordinates share one of their shortest lists, so only those are kept (prefix filtering).
3. Each posting list selects a leader, and lists with the same leader are merged into a *cell*. Within a cell,
   hash collisions are counted and pairs that meet the match threshold are verified on their full shingle sets.
   Texts are fetched only for nodes with enough collisions, and a cell emits fewer edges than it has members.
4. Oversized cells are split into tiles. A second pass compares only the outliers (members not yet connected to
   the largest component) with the other members, tile by tile. The cost of a very large cluster is therefore
   proportional to its size times its outlier count, and no candidate is dropped.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from clearshelf.llm.arrays import (
    mix64,
    pack_bytes,
    run_offsets,
    slice_by_size,
    unpack_bytes,
)
from clearshelf.llm.documents import (
    SLICE_BYTES,
    filter_kept_rows,
    row_key,
    value_lengths,
    sliced_udf,
    text_or_empty,
)
from clearshelf.llm.exchange import (
    count_corpus_keys,
    estimate_num_partitions,
    lookup_counts,
    shuffle_cleanup,
    cogroup_with_replies,
)
from clearshelf.llm.signatures import (
    count_cross_component_collisions,
    match_threshold,
    min_hashes,
    shingle_sets,
    spanning_links,
)
from clearshelf.operators.graphs import connected_components
from clearshelf.operators.joins import lookup_join, broadcast_if_small
from clearshelf.operators.ordering import first_per_key
from clearshelf.sources.storage import checkpoint

_POSTINGS_PER_BLOCK = 1 << 19

# `brief` is the signature truncated to the low 16 bits of each coordinate. That is enough to distinguish the
# members of a cell and introduces no false negatives.
_SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature binary, brief binary"


class _MatchConfig(NamedTuple):
    shingle_words: int
    similarity: Fraction
    coordinates: int
    min_matches: int


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    num_hashes: int = 128,
    miss_rate: float = 1e-6,
    cell_size: int = 256,
) -> DataFrame:
    """Find connected components of documents whose word shingles have a Jaccard index of at least ``similarity``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component),
    ``kept`` (whether the row has that id) and ``row_key``. Every edge is verified on the full sets of 64-bit
    shingle hashes. The match threshold is chosen so that a pair exactly at ``similarity`` is missed with
    probability at most ``miss_rate``, and more similar pairs far less often. ``cell_size`` does not affect the result.

    Text is split on ASCII whitespace, with A-Z lowercased. Fewer than ``shingle_words`` words form one shingle.
    Null text and text without words never match. Each row is matched on its own text, so duplicate rows get the
    same result. ``component_id`` is null only if all ids in the component are null. Texts are never truncated,
    other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < similarity <= 1 or min(shingle_words, num_hashes, cell_size) < 1:
        raise ValueError("similarity must be in (0, 1], and the sizes at least 1")
    min_jaccard = Fraction(similarity).limit_denominator(1_000_000)
    rule = _MatchConfig(
        shingle_words,
        min_jaccard,
        num_hashes,
        match_threshold(num_hashes, min_jaccard, miss_rate),
    )
    texts = docs.select(row_key().alias("row_key"), text_or_empty().alias("text"))
    with shuffle_cleanup(docs.sparkSession):
        sketched = texts.select(
            "row_key",
            sliced_udf(partial(_compute_sketches, rule), _SKETCH_SCHEMA)("text").alias(
                "sketch"
            ),
        )
        sketches = checkpoint(
            sketched.select(
                "row_key", "sketch.*", monotonically_increasing_id().alias("row")
            )
        )
        node_by_digest = (
            sketches.where("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("row").alias("node"))
        )
        rows = checkpoint(
            lookup_join(sketches, node_by_digest, "digest", "left").select(
                "row_key", "n_shingles", "row", "node"
            )
        )
        excluded_rows = checkpoint(
            rows.where("NOT row <=> node").select("row").hint("rebalance")
        )
        nodes = sketches.join(
            broadcast_if_small(excluded_rows), "row", "left_anti"
        ).withColumnRenamed("row", "node")
        root_mappings = _connected_components(
            _prefix_postings(nodes, rule),
            partial(_link_cells, sketches, texts, rule),
            cell_size,
        )
        clustered = checkpoint(
            _with_component(
                rows.withColumn("node", coalesce("node", "row")), root_mappings
            )
        )

    component_ids = clustered.groupBy("component").agg(
        F.min("row_key.doc_id").alias("component_id")
    )
    return lookup_join(clustered, component_ids, "component", "left").selectExpr(
        "row_key.doc_id AS doc_id",
        "n_shingles",
        "component_id",
        "row_key.doc_id <=> component_id AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns. Duplicate rows are dropped."""
    return filter_kept_rows(docs, near_duplicates(docs, shingle_words, similarity))


def _prefix_postings(nodes: DataFrame, rule: _MatchConfig) -> DataFrame:
    """Pair each ``node`` with the ``leader`` of every posting list in its prefix. Matching nodes share a leader."""
    num_blocks = estimate_num_partitions(
        nodes, lit(rule.coordinates), _POSTINGS_PER_BLOCK
    )
    blocks = nodes.select(
        "node",
        "signature",
        pmod(xxhash64("node"), lit(num_blocks)).cast("int").alias("block"),
    )
    list_lengths = count_corpus_keys(
        blocks,
        lambda block: _binary_to_matrix(block["signature"], np.uint64),
        num_blocks,
    )
    emit_postings = partial(_emit_prefix_postings, rule)
    postings = checkpoint(
        cogroup_with_replies(
            blocks, list_lengths, emit_postings, "list bigint, node bigint, rank double"
        )
    )
    list_leaders = postings.groupBy("list").agg(
        min_by("node", "rank").alias("leader"), count("*").alias("length")
    )
    return checkpoint(
        lookup_join(postings, list_leaders.where("length > 1"), "list")
        .select("leader", "node")
        .distinct()
    )


def _connected_components(
    members: DataFrame, find_edges: Callable[[DataFrame], DataFrame], cell_size: int
) -> list[DataFrame]:
    """Return node-to-root mappings that resolve each node to its component when applied in order."""
    tile_counts = members.groupBy("leader").agg(
        ceil(count("*") / cell_size).alias("tiles")
    )
    oversized = checkpoint(tile_counts.where("tiles > 1").hint("rebalance"))
    with_tile_counts = members.join(
        broadcast_if_small(oversized), "leader", "left"
    ).fillna({"tiles": 1})
    # Replicate the leader to every tile so that a near-duplicate cluster is connected across tiles in the first pass.
    tile_ids = when(expr("node = leader"), expr("sequence(0L, tiles - 1)")).otherwise(
        array(_tile_id("tiles"))
    )
    cells = with_tile_counts.withColumn("tile", explode(tile_ids)).selectExpr(
        "xxhash64(leader, tile) AS cell", "node"
    )
    root_mappings = [
        connected_components(find_edges(cells.withColumn("component", col("node"))))
    ]
    if not oversized.isEmpty():
        oversized_members = checkpoint(
            _with_component(
                members.join(broadcast_if_small(oversized), "leader", "left_semi"),
                root_mappings,
            )
        )
        if not (
            edges := find_edges(_cross_tile_cells(oversized_members, cell_size))
        ).isEmpty():
            root_mappings.append(connected_components(edges))
    return root_mappings


def _cross_tile_cells(members: DataFrame, cell_size: int) -> DataFrame:
    """Build cells that pair each outlier (a member outside its leader's largest component) with every other member."""
    component_sizes = members.groupBy("leader", "component").count()
    tile_plans = component_sizes.groupBy("leader").agg(
        max_by("component", struct("count", "component")).alias("bulk"),
        ceil((F.sum("count") - F.max("count")) / cell_size).alias("stray_tiles"),
        ceil(F.max("count") / cell_size).alias("bulk_tiles"),
    )
    is_outlier = expr("component != bulk")
    own_tile = when(is_outlier, _tile_id("stray_tiles")).otherwise(
        col("stray_tiles") + _tile_id("bulk_tiles")
    )
    num_target_tiles = when(is_outlier, expr("stray_tiles + bulk_tiles")).otherwise(
        col("stray_tiles")
    )
    tiled = lookup_join(
        members, tile_plans.where("stray_tiles > 0"), "leader"
    ).withColumn("own", own_tile)
    tile_pairs = tiled.withColumn(
        "other", explode(sequence(lit(0), num_target_tiles - 1))
    ).where("own != other")
    return tile_pairs.selectExpr(
        "xxhash64(leader, least(own, other), greatest(own, other)) AS cell",
        "node",
        "component",
    )


def _link_cells(
    sketches: DataFrame, texts: DataFrame, rule: _MatchConfig, cells: DataFrame
) -> DataFrame:
    """Return verified edges between the components in each cell."""
    with_signatures = cells.join(
        sketches.selectExpr("row AS node", "row_key", "brief").hint("shuffle_hash"),
        "node",
    )
    candidates = checkpoint(
        _apply_per_cell(
            with_signatures,
            partial(_filter_candidates, rule),
            with_signatures.schema.toDDL(),
        )
    )
    candidate_keys = broadcast_if_small(
        checkpoint(candidates.select("row_key").distinct())
    )
    candidate_texts = first_per_key(
        texts.join(candidate_keys, "row_key", "left_semi"), ["row_key"], "row_key"
    )
    with_texts = candidates.join(candidate_texts.hint("merge"), "row_key").drop(
        "row_key"
    )
    return checkpoint(
        _apply_per_cell(
            with_texts, partial(_verify_candidates, rule), "low bigint, high bigint"
        ).distinct()
    )


def _with_component(nodes: DataFrame, root_mappings: list[DataFrame]) -> DataFrame:
    clustered = nodes.withColumn("component", col("node"))
    for mapping in root_mappings:
        joined = clustered.join(mapping.toDF("component", "root"), "component", "left")
        clustered = joined.withColumn("component", coalesce("root", "component")).drop(
            "root"
        )
    return clustered


def _tile_id(tile_count_col: str) -> Column:
    return pmod(xxhash64("leader", "node"), col(tile_count_col))


def _apply_per_cell(
    members: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete cells. Most cells are tiny, so many are batched into each call."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            last_cell_start = run_offsets(batch["cell"].to_numpy())[-2]
            if last_cell_start:
                yield from func(
                    pa.Table.from_batches([*pending, batch[:last_cell_start]])
                ).to_batches()
                pending = []
            pending.append(batch[last_cell_start:])
        if pending:
            yield from func(pa.Table.from_batches(pending)).to_batches()

    # Cells are compute-heavy for their byte size, so pin the partition count to stop AQE from coalescing partitions.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_members = members.repartition(num_partitions, "cell").sortWithinPartitions(
        "cell", "component", "node"
    )
    return sorted_members.mapInArrow(process_partition, schema)


def _compute_sketches(rule: _MatchConfig, texts: pa.Array) -> pa.Array:
    shingles = list(shingle_sets(texts, rule.shingle_words))
    signatures = min_hashes(shingles, rule.coordinates)
    fields = {
        "n_shingles": pa.array(map(len, shingles), pa.int64()),
        "digest": pa.array(map(xxhash.xxh3_128_digest, shingles), pa.binary()),
        "signature": _matrix_to_binary(signatures),
        "brief": _matrix_to_binary(signatures.astype(np.uint16)),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _emit_prefix_postings(
    rule: _MatchConfig, block: pa.Table, replies: pa.Table
) -> pa.Table:
    """Emit postings for each node's shortest lists, skipping singletons. Ties are broken by lowest coordinate."""
    signatures = _binary_to_matrix(block["signature"], np.uint64)
    nodes = block["node"].to_numpy()
    list_lengths = lookup_counts(signatures, replies)
    prefix = np.argsort(list_lengths, axis=1, kind="stable")[
        :, : rule.coordinates - rule.min_matches + 1
    ]
    is_shared = np.take_along_axis(list_lengths, prefix, axis=1) > 1
    # The node with the fewest unshared values becomes the leader: in a near-duplicate cluster, that is the original.
    ranks = (
        np.count_nonzero(~is_shared, axis=1) + mix64(nodes.view(np.uint64)) / 2.0**64
    )
    node_indices = np.nonzero(is_shared)[0]
    list_keys = np.take_along_axis(signatures, prefix, axis=1)[is_shared].view(np.int64)
    return pa.table(
        {"list": list_keys, "node": nodes[node_indices], "rank": ranks[node_indices]}
    )


def _filter_candidates(rule: _MatchConfig, members: pa.Table) -> pa.Table:
    cells = members["cell"].to_numpy()
    components = members["component"].to_numpy()
    collision_counts = count_cross_component_collisions(
        cells, components, _binary_to_matrix(members["brief"], np.uint16)
    )
    return members.filter(collision_counts >= rule.min_matches)


def _verify_candidates(rule: _MatchConfig, members: pa.Table) -> pa.Table:
    components = members["component"].to_numpy()
    short_signatures = _binary_to_matrix(members["brief"], np.uint16)
    cell_offsets = run_offsets(members["cell"].to_numpy())
    edges = []
    for chunk in slice_by_size(
        np.add.reduceat(value_lengths(members["text"]), cell_offsets[:-1]), SLICE_BYTES
    ):
        shingles = shingle_sets(
            members["text"][cell_offsets[chunk.start] : cell_offsets[chunk.stop]],
            rule.shingle_words,
        )
        for start, stop in pairwise(cell_offsets[chunk.start : chunk.stop + 1]):
            cell_shingles = [next(shingles) for _ in range(start, stop)]
            edges += spanning_links(
                components[start:stop],
                short_signatures[start:stop],
                cell_shingles,
                rule.min_matches,
                rule.similarity,
            )
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["low", "high"])


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return pack_bytes(
        matrix.ravel().view(np.uint8), np.arange(len(matrix) + 1) * matrix[0].nbytes
    ).cast(pa.binary())


def _binary_to_matrix(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return unpack_bytes(rows)[0].view(dtype).reshape(len(rows), -1)
