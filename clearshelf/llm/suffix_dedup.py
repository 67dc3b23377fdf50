"""Remove substrings duplicated from earlier documents, using a sharded suffix array.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* (minimizer) is the smallest hash among
its substrings of half that length. Equal windows have equal anchors, so partitioning the suffix array by
anchor colocates them. Adjacent windows usually share an anchor and are shuffled together as one *piece* of
text. Documents are shuffled into blocks once, and three passes reuse that shuffle:

1. Count the anchors. A window whose anchor occurs once is unique and is not sorted.
2. Send the remaining pieces to their anchor's shard. Each shard sorts their suffixes, finds runs with a common
   prefix of at least one window, and flags each window that also occurs in an earlier document.
3. Remove the bytes covered by flagged windows from each block.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from clearshelf.llm.arrays import (
    distinct,
    hash_spans,
    mix64,
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    rolling_hashes,
    run_offsets,
    unpack_bytes,
)
from clearshelf.llm.documents import value_lengths, text_or_empty
from clearshelf.llm.exchange import (
    build_replies,
    unpack_replies,
    compress_column,
    flatten_column,
    count_corpus_keys,
    estimate_num_partitions,
    lookup_counts,
    decompress_column,
    pack_messages,
    apply_per_group,
    with_sender_block,
    assign_shards,
    cogroup_with_replies,
)
from clearshelf.llm.suffix_array import lcp_array, suffix_array
from clearshelf.operators.joins import split_by_bloom_filter
from clearshelf.operators.merging import find_duplicate_keys
from clearshelf.sources.storage import checkpoint

_PIECE_WINDOWS = 32
_HASH_BATCH_SIZE = 1 << 15
_MAX_ID = np.iinfo(np.int64).max

_PIECES_SCHEMA = (
    "shard int, lengths array<int>, holders array<bigint>, texts binary, block int"
)
_REPEAT_FLAGS_SCHEMA = "block int, shard int, repeated array<boolean>"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


class _DedupConfig(NamedTuple):
    min_length: int
    shards: int
    crowded: int


class _Block(NamedTuple):
    """A block's documents, sorted by id so that every pass sees the same byte layout."""

    doc_ids: pa.ChunkedArray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Block":
        rows = rows.sort_by([("doc_id", "ascending"), ("content", "ascending")])
        return cls(rows["doc_id"], *unpack_bytes(rows["content"]))

    def holders(self, positions: np.ndarray) -> np.ndarray:
        """Return the id of the document containing each byte position."""
        return self.doc_ids.fill_null(_MAX_ID).to_numpy()[
            np.searchsorted(self.offsets, positions, "right") - 1
        ]


class _Pieces(NamedTuple):
    """Runs of consecutive windows in a block, each with a start offset, window count and shard key."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def take(self, selector: np.ndarray) -> "_Pieces":
        return self._make(column[selector] for column in self)

    def split(self, max_windows: np.ndarray) -> "_Pieces":
        """Split each piece into pieces of at most ``max_windows`` windows."""
        counts = -(-self.windows // max_windows)
        parent = np.repeat(np.arange(len(counts)), counts)
        offsets = concat_ranges(np.zeros_like(counts), counts) * max_windows[parent]
        window_counts = np.minimum(self.windows[parent] - offsets, max_windows[parent])
        return self._make(
            [self.starts[parent] + offsets, window_counts, self.keys[parent]]
        )


class _DuplicatePieces(NamedTuple):
    """Block-local duplicate pieces that skip the shuffle, with the start offsets of their first occurrences."""

    pieces: _Pieces
    originals: np.ndarray


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = 4 << 20,
    crowded: int = 50_000,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans of the UTF-8 text
    (zero-based, end-exclusive) and the ``kept`` bytes. ``kept`` is binary because a span may end mid-character.
    Matches are found in the original input and never cross document boundaries. The result is exact, since
    hashes are only used for routing.

    Null text is treated as empty. Rows sharing an id, such as duplicate rows, are not deduplicated against each
    other, and null ids sort last. Other columns are ignored, and empty input returns no rows. Each task holds
    ``block_bytes`` of text, or a single longer text. To limit skew, windows whose anchor occurs more than
    ``crowded`` times are distributed across all shards by their own hashes. Neither setting affects the result.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    rows = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().cast("binary").alias("content"),
    )
    num_blocks = estimate_num_partitions(rows, octet_length("content") + 8, block_bytes)
    blocks = assign_blocks(rows, num_blocks)
    layout = _DedupConfig(min_length, 2 * num_blocks, crowded)
    counts = count_corpus_keys(
        blocks,
        lambda block: _group_windows_by_anchor(_Block.of(block), min_length).keys,
        num_blocks,
    )
    pieces = cogroup_with_replies(
        blocks, counts, partial(_send_pieces, layout), _PIECES_SCHEMA
    )
    repeat_flags = apply_per_group(
        pieces,
        "shard",
        partial(_flag_repeated_windows, min_length),
        _REPEAT_FLAGS_SCHEMA,
    )
    replies = counts.unionByName(repeat_flags, allowMissingColumns=True)
    return cogroup_with_replies(
        blocks, replies, partial(_remove_repeated_spans, layout), _RESULT_SCHEMA
    )


def assign_blocks(rows: DataFrame, num_blocks: int) -> DataFrame:
    """Add a ``block`` column in ``[0, num_blocks)`` that is balanced despite duplicates and stable across task retries.

    Rows are hash-partitioned by id. Rows sharing an id use a serial number instead, which is checkpointed first.
    """

    def add_block_column(df: DataFrame, key_col: str) -> DataFrame:
        return df.select(
            *rows.columns,
            pmod(xxhash64(key_col), lit(num_blocks)).cast("int").alias("block"),
        )

    duplicate_ids = checkpoint(find_duplicate_keys(rows.select("doc_id")))
    if duplicate_ids.isEmpty():
        return add_block_column(rows, "doc_id")
    unique_rows, candidate_duplicates = split_by_bloom_filter(
        rows, col("doc_id"), duplicate_ids
    )
    numbered_rows = checkpoint(
        candidate_duplicates.withColumn("serial", monotonically_increasing_id())
    )
    return add_block_column(unique_rows, "doc_id").union(
        add_block_column(numbered_rows, "serial")
    )


def _send_pieces(layout: _DedupConfig, rows: pa.Table, replies: pa.Table) -> pa.Table:
    block = _Block.of(rows)
    sent, _ = _choose_pieces(block, replies, layout)
    (data, offsets), shards = unpack_bytes(
        _piece_texts(block, sent, layout.min_length)
    ), assign_shards(sent.keys, layout.shards)
    messages = pack_messages(
        shards,
        lengths=np.diff(offsets).astype(np.int32),
        holders=block.holders(sent.starts),
    )
    return with_sender_block(
        rows,
        messages.append_column(
            "texts", compress_column(data, offsets[run_offsets(shards)])
        ),
    )


def _flag_repeated_windows(min_length: int, received: pa.Table) -> pa.Table:
    """Build one shard's suffix array and flag each window that also occurs in a document with a smaller id."""
    doc_ids = flatten_column(received, "holders").to_numpy()
    texts, inverse = distinct(
        pack_bytes(
            decompress_column(received, "texts"),
            lengths_to_offsets(flatten_column(received, "lengths").to_numpy()),
        )
    )
    data, offsets = unpack_bytes(texts)
    window_counts = np.diff(offsets) - min_length + 1
    text_min_ids = np.full(len(texts), _MAX_ID)
    np.minimum.at(text_min_ids, inverse, doc_ids)

    starts = concat_ranges(offsets[:-1], window_counts)
    order = suffix_array(data, starts, min_length)
    is_run_start = lcp_array(data, order, min_length) < min_length

    window_index = np.zeros(len(data), np.int32)
    window_index[starts] = np.arange(len(starts))
    order = window_index[order]
    min_ids = np.repeat(text_min_ids, window_counts)
    min_ids[order] = np.minimum.reduceat(min_ids[order], np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]

    piece_sizes = window_counts[inverse]
    repeated = min_ids[
        concat_ranges(lengths_to_offsets(window_counts)[inverse], piece_sizes)
    ] < np.repeat(doc_ids, piece_sizes)
    return build_replies(
        received,
        lengths_to_offsets(piece_sizes)[
            lengths_to_offsets(value_lengths(received["lengths"]))
        ],
        "repeated",
        repeated,
    )


def _remove_repeated_spans(
    layout: _DedupConfig, rows: pa.Table, replies: pa.Table
) -> pa.Table:
    block = _Block.of(rows)
    sent, local_duplicates = _choose_pieces(block, replies, layout)
    repeated = np.zeros(len(block.data), bool)
    repeated[concat_ranges(sent.starts, sent.windows)] = unpack_replies(
        replies, "repeated"
    )
    for (starts, window_counts, _), originals in reversed(local_duplicates):
        in_later_doc = np.repeat(
            block.holders(starts) > block.holders(originals), window_counts
        )
        repeated[concat_ranges(starts, window_counts)] = (
            repeated[concat_ranges(originals, window_counts)] | in_later_doc
        )

    starts, ends, doc_indices = _covered_spans(
        repeated, block.offsets, layout.min_length
    )
    span_offsets = np.searchsorted(starts, block.offsets)
    doc_starts = block.offsets[doc_indices]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    retained = block.data[~_span_mask(starts, ends, len(block.data))]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": pack_bytes(
                retained,
                block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ).cast(pa.binary()),
        }
    )


def _group_windows_by_anchor(block: _Block, min_length: int) -> _Pieces:
    """Group all windows in a block into consecutive runs that share an anchor."""
    width = min_length // 2
    text_starts = block.offsets[:-1]
    is_window_start = _span_mask(
        text_starts,
        np.maximum(block.offsets[1:] - min_length + 1, text_starts),
        len(block.data),
    )
    batches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for batch_start in range(0, len(block.data) - min_length + 1, _HASH_BATCH_SIZE):
        hashes = rolling_hashes(
            block.data[batch_start : batch_start + _HASH_BATCH_SIZE + min_length - 1],
            width,
        )
        anchors = _sliding_minimum(hashes, min_length - width + 1)
        is_valid = is_window_start[batch_start : batch_start + len(anchors)]
        runs = run_offsets(anchors, run_offsets(is_valid))
        starts = runs[:-1][is_valid[runs[:-1]]]
        window_counts = np.diff(runs)[is_valid[runs[:-1]]]
        batches.append((batch_start + starts, window_counts, mix64(anchors[starts])))
    return _Pieces(*map(np.concatenate, zip(*batches)))


def _choose_pieces(
    block: _Block, replies: pa.Table, layout: _DedupConfig
) -> tuple[_Pieces, list[_DuplicatePieces]]:
    """Return the distinct pieces to send for suffix sorting, in shard order, and their block-local duplicates."""
    anchored = _group_windows_by_anchor(block, layout.min_length)
    counts = lookup_counts(anchored.keys, replies)
    candidates = anchored.take(counts > 1)
    hot_keys = anchored.keys[counts > layout.crowded]
    pieces, duplicates = _deduplicate_pieces(
        block,
        candidates.split(np.full(len(candidates.keys), _PIECE_WINDOWS)),
        layout.min_length,
    )
    local_duplicates = [duplicates]
    if len(hot_keys):
        pieces = pieces.split(
            np.where(np.isin(pieces.keys, hot_keys), 1, _PIECE_WINDOWS)
        )
        is_hot = np.isin(pieces.keys, hot_keys)
        pieces.keys[is_hot] = hash_spans(
            block.data, pieces.starts[is_hot], pieces.starts[is_hot] + layout.min_length
        )
        pieces, duplicates = _deduplicate_pieces(block, pieces, layout.min_length)
        local_duplicates.append(duplicates)
    return pieces.take(np.argsort(pieces.keys, kind="stable")), local_duplicates


def _deduplicate_pieces(
    block: _Block, pieces: _Pieces, min_length: int
) -> tuple[_Pieces, _DuplicatePieces]:
    """Split pieces into first occurrences, which have the smallest document id, and duplicates."""
    _, inverse = distinct(_piece_texts(block, pieces, min_length))
    is_first = np.diff(np.maximum.accumulate(inverse), prepend=-1) > 0
    unique_pieces = pieces.take(is_first)
    return unique_pieces, _DuplicatePieces(
        pieces.take(~is_first), unique_pieces.starts[inverse[~is_first]]
    )


def _piece_texts(block: _Block, pieces: _Pieces, min_length: int) -> pa.Array:
    max_length = _PIECE_WINDOWS + min_length - 1
    lengths = pieces.windows + min_length - 1
    rows = sliding_window_view(np.pad(block.data, (0, max_length)), max_length)[
        pieces.starts
    ]
    return pack_bytes(
        rows[np.tri(max_length, dtype=bool)[lengths - 1]], lengths_to_offsets(lengths)
    ).cast(pa.binary())


def _covered_spans(
    repeated: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the start, end and document index of each maximal byte span covered by flagged windows."""
    edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
    starts = edges[::2]
    ends = edges[1::2] + min_length - 1
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    spans = run_offsets(doc_indices, np.flatnonzero(starts[1:] > ends[:-1]) + 1)
    return starts[spans[:-1]], ends[spans[1:] - 1], doc_indices[spans[:-1]]


def _span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by the spans, which must be sorted and non-overlapping."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
