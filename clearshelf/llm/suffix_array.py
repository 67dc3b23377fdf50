"""Two-stage suffix sorting, based on Itoh and Tanaka (1999) and Ko and Aluru (2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clearshelf.llm.arrays import concat_ranges, run_offsets

_COMPARE_BATCH_SIZE = 1 << 14


def suffix_array(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. Each must be at least that long.

    Only S-type suffixes (those smaller than their successor) are sorted by comparison. They are placed at the
    tail of their first byte's bucket. L-type suffixes are then induced: a left-to-right scan of the buckets
    reaches each one's successor before its own slot, and inserts the suffix at its bucket's head pointer.
    """
    # The ascending padding ensures that every suffix is followed by a directly sorted S-type suffix.
    text = np.concatenate([data, np.array([0] + [255] * depth, np.uint8)])
    is_s_type = _s_type_mask(text)
    is_requested = np.zeros(len(text), bool)
    is_requested[starts] = True
    is_needed = _with_successors(is_requested, is_s_type)

    s_suffixes = np.flatnonzero(is_needed & is_s_type)
    s_suffixes = s_suffixes[
        np.argsort(
            sliding_window_view(text, depth)[s_suffixes].view(f"S{depth}").ravel()
        )
    ]
    bucket_sizes = np.bincount(text[is_needed], minlength=256)
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    order = np.empty(bucket_ends[-1], np.int64)
    order[concat_ranges(bucket_ends - s_counts, s_counts)] = s_suffixes

    needs_induction = is_needed & ~is_s_type
    bucket_heads = bucket_ends - bucket_sizes
    for byte in np.flatnonzero(bucket_sizes):
        cursor = bucket_ends[byte] - bucket_sizes[byte]
        while cursor < bucket_ends[byte]:
            # A bucket's L-type region grows during the scan. Once it stops growing, the whole bucket is in place.
            stop = (
                bucket_heads[byte] if cursor < bucket_heads[byte] else bucket_ends[byte]
            )
            induced = order[cursor:stop] - 1
            induced = induced[needs_induction[induced]]
            counts = np.bincount(text[induced], minlength=256)
            order[concat_ranges(bucket_heads, counts)] = induced[
                np.argsort(text[induced], kind="stable")
            ]
            bucket_heads += counts
            cursor = stop
    return order[is_requested[order]]


def lcp_array(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix length of each suffix and the previous one in ``order``, capped at ``depth``."""
    lengths = np.zeros(len(order), np.int32)
    for start in range(1, len(order), _COMPARE_BATCH_SIZE):
        prefixes = sliding_window_view(data, depth)[
            order[start - 1 : start + _COMPARE_BATCH_SIZE]
        ]
        differs = prefixes[1:] != prefixes[:-1]
        lengths[start : start + _COMPARE_BATCH_SIZE] = np.where(
            differs.any(axis=1), differs.argmax(axis=1), depth
        )
    return lengths


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes: those where the first byte that differs from the leading byte is larger than it."""
    runs = run_offsets(text)
    values = text[runs[:-1]]
    return np.repeat(np.append(values[:-1] < values[1:], False), np.diff(runs))


def _with_successors(is_requested: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend the mask of requested suffixes with the successors they are induced from."""
    is_needed = is_requested.copy()
    frontier = np.flatnonzero(is_requested)
    while len(frontier):
        frontier = frontier[~is_s_type[frontier]] + 1
        frontier = frontier[~is_needed[frontier]]
        is_needed[frontier] = True
    return is_needed
