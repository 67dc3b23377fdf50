"""Vectorised tokenisation and hashing of text batches stored as flat NumPy arrays.

A ragged array is a flat array with ``offsets``: item ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# The fractional part of the golden ratio in 64 bits, a standard odd multiplier for hashing.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Mask n keeps the first n bytes of a little-endian word, for n from 0 to 8.
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Maximum span length for vectorised hashing, eight bytes at a time. Longer spans are hashed individually.
_SHORT_SPAN = 64

_IS_WORD_BYTE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Combine each sequence hash with the next item of its sequence."""
    return mix64(hashes * GOLDEN_RATIO + items)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index for each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single index array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(
    values: np.ndarray, split_points: np.ndarray | None = None
) -> np.ndarray:
    """Return the offsets of runs of equal values, also splitting runs at ``split_points``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    if split_points is not None:
        is_boundary[split_points] = True
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def unpack_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array from bytes and their offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance, and the dictionary index of each input value."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    windows = _uint64_windows(data)
    lengths = ends - starts
    hashes = extend_hashes(
        lengths.astype(np.uint64), windows[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    )
    active_spans = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SPAN))
    for offset in range(8, _SHORT_SPAN, 8):
        remaining = lengths[active_spans] - offset
        blocks = (
            windows[starts[active_spans] + offset]
            & _BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active_spans] = extend_hashes(hashes[active_spans], blocks)
        active_spans = active_spans[remaining > 8]
    for span in np.flatnonzero(lengths > _SHORT_SPAN):
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of every full sliding window of ``width`` bytes."""
    num_windows = max(len(data) - width + 1, 0)
    block_hashes = mix64(
        (_uint64_windows(data) & _BYTE_MASKS[min(width, 8)]) + GOLDEN_RATIO
    )
    hashes = block_hashes[:num_windows]
    for offset in range(8, width, 8):
        start = min(offset, width - 8)
        hashes = hashes * GOLDEN_RATIO + block_hashes[start : start + num_windows]
    return hashes


def token_spans(
    data: np.ndarray, offsets: np.ndarray, class_table: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end positions of all tokens, and the token offsets of each text.

    ``class_table`` maps each byte value to a class. A token is a run of bytes of the same nonzero class.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    boundaries = run_offsets(byte_classes, offsets)
    token_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[token_indices]
    return starts, boundaries[token_indices + 1], np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes and each text's word offsets, splitting on ASCII whitespace and lowercasing A-Z."""
    data, offsets = unpack_bytes(texts)
    starts, ends, word_offsets = token_spans(data, offsets, _IS_WORD_BYTE)
    return (
        hash_spans(np.frombuffer(data.tobytes().lower(), np.uint8), starts, ends),
        word_offsets,
    )


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
