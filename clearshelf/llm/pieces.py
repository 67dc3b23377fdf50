"""Encode texts as the most likely sequence of SentencePiece pieces (Kudo, 2018), and decode them back to text.

Texts are not normalized, so the round trip is lossless. As in SentencePiece, a space is prepended to each text,
pieces represent spaces as U+2581, and characters not covered by any piece use byte fallback.
A literal U+2581 in the input also uses byte fallback.
"""

import os
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8
from sentencepiece import SentencePieceProcessor

from clearshelf.llm.arrays import (
    distinct,
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    run_offsets,
    unpack_bytes,
)
from clearshelf.llm.documents import value_lengths, sliced_udf
from clearshelf.llm.trie import Trie

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"

# Score penalty for a fallback byte, relative to the least likely piece.
_FALLBACK_PENALTY = 10.0
_SLICE_TOKENS = 1 << 18
_LATTICE_WINDOW = 1 << 14


class Vocabulary(NamedTuple):
    """The bytes and log score of each token id, the 256 byte-fallback ids, and a trie of the regular pieces.

    ``joined[a, b]`` is true if any piece contains byte ``a`` immediately followed by byte ``b``.
    """

    surfaces: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: Trie
    joined: np.ndarray

    @classmethod
    def of(
        cls, surfaces: list[bytes], scores: list[float], byte_ids: list[int]
    ) -> "Vocabulary":
        """Build a vocabulary from the bytes and score of each id. Control ids have no bytes."""
        if [surfaces[piece_id] for piece_id in byte_ids] != [
            bytes([byte]) for byte in range(256)
        ]:
            raise ValueError(
                "the vocabulary needs a fallback piece for each of the 256 bytes"
            )
        fallback_ids = set(byte_ids)
        pieces = {
            surface: piece_id
            for piece_id, surface in enumerate(surfaces)
            if surface and piece_id not in fallback_ids
        }
        log_scores = np.array(scores, float)
        joined = np.zeros((256, 256), bool)
        log_scores[byte_ids] = (
            log_scores[list(pieces.values())].min(initial=0) - _FALLBACK_PENALTY
        )
        for piece in pieces:
            joined[list(piece[:-1]), list(piece[1:])] = True
        return cls(
            pa.array(surfaces, pa.binary()),
            log_scores,
            np.array(byte_ids, np.int32),
            Trie.of(pieces),
            joined,
        )


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Unigram model scores are already log probabilities. BPE models store ranks instead, which are converted to log
    probabilities using Zipf's law. Token ids are unchanged, but segmentation may differ from merge-based BPE.
    """
    model = SentencePieceProcessor(
        model_file=model_path
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    ids = range(model.get_piece_size())
    scores = [model.get_score(piece_id) for piece_id in ids]
    if all(score.is_integer() for score in scores):
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum()).tolist()
    surfaces = [_piece_bytes(model, piece_id) for piece_id in ids]
    return Vocabulary.of(
        surfaces, scores, sorted(filter(model.is_byte, ids), key=surfaces.__getitem__)
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as the token ids of its highest-scoring segmentation.

    Null input returns null, and empty text returns an empty array. Ties are broken by the longer last piece.
    Texts are never truncated. Rows are encoded independently of other rows and columns, so duplicate rows and
    empty DataFrames need no special handling.
    """
    return sliced_udf(partial(_encode, vocabulary), "array<int>")(text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text. Null input returns null.

    Control ids, null ids and ids outside the vocabulary are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """
    decoded_bytes = sliced_udf(
        partial(_decode, vocabulary.surfaces), "binary", _SLICE_TOKENS
    )(ids)
    return make_valid_utf8(decoded_bytes.cast("string"))


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of the encoded ``ids`` and their ``decoded`` bytes, computed in a single Python worker."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _encode(vocabulary, texts)
        return pa.StructArray.from_arrays(
            [ids, _decode(vocabulary.surfaces, ids)], ["ids", "decoded"]
        )

    return sliced_udf(round_trip, "ids array<int>, decoded binary")(text)


def _piece_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    is_special = (
        model.is_control(piece_id)
        or model.is_unknown(piece_id)
        or model.is_unused(piece_id)
    )
    return b"" if is_special else piece.replace(SPACE_MARKER, " ").encode()


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    data, offsets = unpack_bytes(texts)
    lengths = np.diff(offsets)
    data = np.insert(data, offsets[:-1][lengths > 0], ord(" "))
    offsets = lengths_to_offsets(lengths + (lengths > 0))
    # Split texts into words at byte pairs that no piece spans. Most words repeat, so encode each distinct word once.
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joined[data[:-1], data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words, word_indices = distinct(pack_bytes(data, boundaries))
    ids, id_offsets = _viterbi(vocabulary, *unpack_bytes(words))
    counts = np.diff(id_offsets)[word_indices]
    text_offsets = lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]
    return pa.ListArray.from_arrays(
        text_offsets,
        ids[concat_ranges(id_offsets[word_indices], counts)],
        mask=texts.is_null(),
    )


def _viterbi(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of each word's best segmentation, and the per-word offsets into those ids.

    The search is vectorized across words, one byte position at a time. The lattice is built one window at a time,
    so memory use does not depend on how many pieces match.
    """
    lengths = np.diff(offsets)
    offsets = offsets.astype(np.int32)
    depths = np.arange(len(data), dtype=np.int32) - np.repeat(offsets[:-1], lengths)
    depths = depths.astype(np.min_scalar_type(lengths.max(initial=0)))
    word_ends = np.repeat(offsets[1:], lengths)
    by_depth = np.argsort(depths, kind="stable").astype(np.int32)

    # best[i] is the best score of a word up to position i. Every word starts from best[0], which stays 0.
    best = np.concatenate([[0], np.full(len(data), -np.inf)])
    last_ids, backpointers = np.zeros((2, len(best)), np.int32)
    for window_start in range(0, len(data), _LATTICE_WINDOW):
        starts, ends, ids = _lattice_edges(
            vocabulary,
            data,
            by_depth[window_start : window_start + _LATTICE_WINDOW],
            word_ends,
            depths,
        )
        sources = np.where(depths[starts] > 0, starts, 0)
        scores = vocabulary.scores[ids]
        prev_best = best[ends]
        for start, stop in pairwise(run_offsets(depths[ends - 1]).tolist()):
            np.maximum.at(
                best, ends[start:stop], best[sources[start:stop]] + scores[start:stop]
            )
        # Break ties by the longest edge, which is in the earliest window and comes last within that window.
        best_edges = np.flatnonzero(
            (best[sources] + scores == best[ends]) & (best[ends] > prev_best)
        )[::-1]
        positions, first_indices = np.unique(ends[best_edges], return_index=True)
        last_ids[positions], backpointers[positions] = (
            ids[best_edges[first_indices]],
            sources[best_edges[first_indices]],
        )

    on_path = np.zeros(len(best), bool)
    positions = offsets[1:]
    while len(positions):
        on_path[positions] = True
        positions = backpointers[positions]
        positions = positions[positions > 0]
    return last_ids[on_path], np.cumsum(on_path, dtype=np.int32)[offsets]


def _lattice_edges(
    vocabulary: Vocabulary,
    data: np.ndarray,
    positions: np.ndarray,
    word_ends: np.ndarray,
    depths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and id of each byte and piece matching at ``positions``, sorted by end depth, then length."""
    fallback_edges = (positions, positions + 1, vocabulary.byte_ids[data[positions]])
    starts, ends, ids = map(
        np.concatenate,
        zip(fallback_edges, vocabulary.trie.matches(data, positions, word_ends)),
    )
    order = np.argsort(depths[ends - 1], kind="stable")
    return starts[order].astype(np.intp), ends[order].astype(np.intp), ids[order]


def _decode(surfaces: pa.Array, encoded: pa.Array) -> pa.Array:
    ids = pc.list_flatten(encoded).fill_null(-1).to_numpy()
    data, piece_offsets = unpack_bytes(
        surfaces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(surfaces))))
    )
    texts = pack_bytes(
        data, piece_offsets[lengths_to_offsets(value_lengths(encoded))]
    ).cast(pa.binary())
    texts = pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )
    return pc.if_else(encoded.is_null(), None, texts)
