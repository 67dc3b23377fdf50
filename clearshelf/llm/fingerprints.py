"""Context-triggered piecewise hashing (Kornblum, 2006): short fuzzy hashes that stay similar when a text is edited.

A chunk ends wherever the rolling hash of the last few bytes falls below a threshold, about once per *block size*.
Each chunk contributes one signature character, so an edit changes only the characters of the affected chunks.
The fingerprint format is ``block size:signature:signature at twice that size``.

The block size is the smallest at which the whole text fits into one signature. Signatures are never truncated,
so every part of a text has equal weight.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    isnotnull,
    length,
    levenshtein,
    lit,
    split_part,
    when,
)

from clearshelf.llm.arrays import rolling_hashes, unpack_bytes
from clearshelf.llm.documents import sliced_udf

WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3
SIGNATURE_LENGTH = 64

# Each chunk hash is encoded as one Base64 digit.
_BASE64_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic fingerprint of the full text, at any length. Null is treated as empty and gives ``3::``.

    The result depends on no other row or column, so duplicate rows and empty tables need no special handling.
    """
    return sliced_udf(_fingerprint_batch, "string")(coalesce(text, lit("")))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    Signatures with the same block size are compared by edit distance, normalized by the longer length, and the
    best score is returned. Equal fingerprints score 1, and those with no block size in common score 0.
    """
    scores = [
        when(
            left_size == right_size,
            1 - levenshtein(left_sig, right_sig) / _max_length(left_sig, right_sig),
        ).otherwise(0.0)
        for left_size, left_sig in _parse_signatures(left)
        for right_size, right_sig in _parse_signatures(right)
    ]
    return when(isnotnull(left) & isnotnull(right), greatest(*scores))


def _parse_signatures(fingerprint_col: Column | str) -> list[tuple[Column, Column]]:
    block_size, fine_sig, coarse_sig = (
        split_part(fingerprint_col, lit(":"), lit(part)) for part in (1, 2, 3)
    )
    return [
        (block_size.try_cast("bigint"), fine_sig),
        (2 * block_size.try_cast("bigint"), coarse_sig),
    ]


def _max_length(left: Column, right: Column) -> Column:
    return greatest(length(left), length(right), lit(1))


def _fingerprint_batch(texts: pa.Array) -> pa.Array:
    data, offsets = unpack_bytes(texts)
    return pa.array(
        [_compute_fingerprint(data[start:stop]) for start, stop in pairwise(offsets)],
        pa.string(),
    )


def _compute_fingerprint(data: np.ndarray) -> str:
    hashes = rolling_hashes(data[:-1], WINDOW_BYTES)
    block_size = MIN_BLOCK_SIZE
    if len(hashes) >= SIGNATURE_LENGTH:
        max_threshold = int(
            np.partition(hashes, SIGNATURE_LENGTH - 1)[SIGNATURE_LENGTH - 1]
        )
        while max_threshold < _boundary_threshold(block_size):
            block_size *= 2
    return f"{block_size}:{_compute_signature(data, hashes, block_size)}:{_compute_signature(data, hashes, 2 * block_size)}"


def _compute_signature(data: np.ndarray, hashes: np.ndarray, block_size: int) -> str:
    content = memoryview(data)
    boundaries = (
        np.flatnonzero(hashes < np.uint64(_boundary_threshold(block_size)))
        + WINDOW_BYTES
    )
    chunks = pairwise([0, *boundaries.tolist(), len(data)] if len(data) else [])
    return "".join(
        [
            _BASE64_ALPHABET[
                xxhash.xxh3_64_intdigest(content[start:stop]) % len(_BASE64_ALPHABET)
            ]
            for start, stop in chunks
        ]
    )


def _boundary_threshold(block_size: int) -> int:
    return 2**64 // block_size
