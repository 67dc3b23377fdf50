"""Shingling, MinHash signatures and task-local posting list merging."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa

from clearshelf.llm.arrays import (
    distinct,
    extend_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_by_size,
    word_hashes,
)
from clearshelf.llm.documents import SLICE_BYTES, value_lengths

_PERMUTATION_BATCH_SIZE = 512


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct 64-bit shingle hashes. Fewer than ``shingle_words`` words form one shingle."""
    for batch in slice_by_size(value_lengths(texts), SLICE_BYTES):
        words, offsets = word_hashes(texts[batch])
        word_counts = np.diff(offsets)
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        starts = concat_ranges(offsets[:-1], shingle_counts)
        ends = np.repeat(offsets[1:], shingle_counts)
        shingles = words[starts]
        for step in range(1, shingle_words):
            extended = extend_hashes(shingles, words.take(starts + step, mode="clip"))
            shingles = np.where(starts + step < ends, extended, shingles)
        for start, stop in pairwise(lengths_to_offsets(shingle_counts)):
            sorted_hashes = np.sort(shingles[start:stop])
            yield sorted_hashes[run_offsets(sorted_hashes)[:-1]]


def min_hashes(sets: list[np.ndarray], num_perm: int) -> np.ndarray:
    """Return one MinHash signature per set, hashing each permutation's minimum together with its multiplier."""
    multipliers = mix64(np.arange(1, num_perm + 1, dtype=np.uint64)) | np.uint64(1)
    min_values = np.full((len(sets), num_perm), np.iinfo(np.uint64).max, np.uint64)
    for row, shingles in zip(min_values, sets):
        for start in range(0, len(shingles), _PERMUTATION_BATCH_SIZE):
            permuted = (
                multipliers[:, None] * shingles[start : start + _PERMUTATION_BATCH_SIZE]
            )
            np.minimum(row, permuted.min(axis=1), out=row)
    return extend_hashes(multipliers, min_values)


def match_threshold(num_perm: int, similarity: Fraction, miss_rate: float) -> int:
    """Return the highest match threshold (at least 1) with a false negative rate <= ``miss_rate`` at ``similarity``."""
    probabilities = (
        comb(num_perm, matches)
        * similarity**matches
        * (1 - similarity) ** (num_perm - matches)
        for matches in range(num_perm)
    )
    return max(
        1, sum(cumulative <= miss_rate for cumulative in accumulate(probabilities))
    )


def count_cross_component_collisions(
    cells: np.ndarray, components: np.ndarray, signatures: np.ndarray
) -> np.ndarray:
    """Count the signature positions at which each member collides with another component in the same cell."""
    cell_prefixes = np.unique(cells, return_inverse=True)[1] << 16
    collision_counts = np.zeros(len(cells), np.int32)
    for values in signatures.T:
        keys = cell_prefixes | values
        order = np.argsort(keys)
        offsets = run_offsets(keys[order])
        posting_components = components[order]
        changes = np.cumsum(
            np.diff(posting_components, prepend=posting_components[:1]) != 0
        )
        collision_counts[order] += np.repeat(
            changes[offsets[1:] - 1] > changes[offsets[:-1]], np.diff(offsets)
        )
    return collision_counts


def spanning_links(
    components: np.ndarray,
    signatures: np.ndarray,
    sets: list[np.ndarray],
    min_matches: int,
    similarity: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges between the components connected by similar members of one cell.

    Each member probes the posting lists of the preceding members. Any member matching it in ``min_matches``
    signature positions must appear in one of its shortest lists, so only those are merged (prefix filtering).
    The long lists are binary-searched for the resulting candidates only. Candidates that reach the threshold
    are verified on their full shingle sets, and candidates that are already connected are skipped.
    """
    num_members, num_perm = signatures.shape
    list_keys = (np.arange(num_perm) << 16 | signatures) * num_members
    member_postings = list_keys + np.arange(num_members)[:, None]
    postings = np.sort(member_postings, axis=None)
    members = postings % num_members
    list_starts = np.searchsorted(postings, list_keys)
    lengths = np.searchsorted(postings, member_postings) - list_starts
    labels = components.copy()
    full_sets = _ShingleSets(sets)

    for probe in np.flatnonzero(np.count_nonzero(lengths, axis=1) >= min_matches):
        if (labels[:probe] == labels[probe]).all():
            continue
        prefix, long_lists = np.split(
            np.argsort(lengths[probe]), [num_perm - min_matches + 1]
        )
        collisions = np.bincount(
            members[concat_ranges(list_starts[probe, prefix], lengths[probe, prefix])]
        )
        candidates = np.argsort(-collisions, kind="stable")[
            : np.count_nonzero(collisions)
        ]
        # In a duplicate cluster the top candidate links immediately, so the rest are skipped as already connected.
        for batch in (candidates[:1], candidates[1:8], candidates[8:]):
            if len(batch := batch[labels[batch] != labels[probe]]):
                targets = list_keys[probe, long_lists, None] + batch
                matches = collisions[batch] + (
                    postings[np.searchsorted(postings, targets)] == targets
                ).sum(axis=0)
                linked = full_sets.similar(
                    probe, batch[matches >= min_matches], similarity
                )
                for label in set(labels[linked].tolist()):
                    low, high = sorted((label, int(labels[probe])))
                    labels[labels == high] = low
                    yield low, high


class _ShingleSets:
    """A cell's shingle sets, dictionary-encoded so that a set can be represented as a boolean mask."""

    def __init__(self, sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in sets])
        shingles, shingle_ids = distinct(pa.array(np.concatenate(sets)))
        self._sets = np.split(shingle_ids, np.cumsum(self._sizes[:-1]))
        self._marked = np.zeros(len(shingles), bool)

    def similar(
        self, probe: int, candidates: np.ndarray, similarity: Fraction
    ) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to the probe is at least ``similarity``."""
        self._marked[self._sets[probe]] = True
        overlaps = np.array(
            [
                np.count_nonzero(self._marked.take(self._sets[idx]))
                for idx in candidates
            ],
            np.int64,
        )
        self._marked[self._sets[probe]] = False
        union_sizes = self._sizes[probe] + self._sizes[candidates] - overlaps
        return candidates[
            overlaps * similarity.denominator >= union_sizes * similarity.numerator
        ]
