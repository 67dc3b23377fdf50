import os
import random
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from clearshelf.llm import pieces as tokenizer
from clearshelf.llm.pieces import (
    DEFAULT_MODEL,
    SPACE_MARKER,
    Vocabulary,
    decode,
    encode,
    load_vocabulary,
)
from clearshelf.llm.queries import tokenize_documents
from clearshelf.llm.trie import Trie
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    collect_sorted_rows,
    add_conflicting_columns,
)

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def encode_texts(spark, vocabulary, texts):
    rows = (
        create_documents_df(spark, enumerate(texts))
        .select("doc_id", encode("text", vocabulary))
        .collect()
    )
    return [token_ids for _, token_ids in sorted(rows)]


def serialize_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize piece scores as a SentencePiece unigram model protobuf, with byte fallback and no normalization."""

    def serialize_piece(piece, score, piece_type):
        body = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(body), body)

    serialized_pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    serialized_pieces += [
        serialize_piece(piece, score, 1) for piece, score in scores.items()
    ]
    return (
        b"".join(serialized_pieces)
        + b"\x12\x05\x18\x01\x98\x02\x01"
        + b"\x1a\x02\x20\x00"
    )


@given(st.sets(st.text("ab\0ÿ", min_size=1, max_size=4)), st.text("ab\0ÿ", max_size=30))
def test_trie_finds_every_occurrence(keys, text):
    entries = {key.encode(): key_id for key_id, key in enumerate(keys)}
    data = text.encode()
    matches = Trie.of(entries).matches(
        np.frombuffer(data, np.uint8),
        np.arange(len(data)),
        np.full(len(data), len(data)),
    )
    spans = [
        (start, end)
        for start in range(len(data))
        for end in range(start + 1, len(data) + 1)
    ]
    assert sorted(zip(*matches)) == [
        (start, end, entries[data[start:end]])
        for start, end in spans
        if data[start:end] in entries
    ]


def test_unigram_encoding_matches_sentencepiece(spark, tmp_path):
    rng = random.Random(1)
    alphabet = f"abcé{SPACE_MARKER}"
    pieces = sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(300)}
        | {*alphabet}
    )
    path = tmp_path / "made-up.model"
    path.write_bytes(
        serialize_unigram_model({piece: -rng.uniform(1, 12) for piece in pieces})
    )
    texts = [
        "".join(rng.choices("aabbccé  z漢", k=rng.randrange(40))) for _ in range(300)
    ]
    vocabulary = load_vocabulary(str(path))
    processor = SentencePieceProcessor(model_file=str(path))
    # Compare sorted token IDs, because segmentations with tied scores contain the same pieces in a different order.
    assert list(map(sorted, encode_texts(spark, vocabulary, texts))) == list(
        map(sorted, processor.encode(texts))
    )


def test_prefers_best_path_over_longest_match_and_breaks_ties_by_longest_last_piece(
    spark,
):
    piece_scores = {
        b" ": -1,
        b"abc": -9,
        b"ab": -2,
        b"cd": -2,
        b"d": -2,
        b"x": -1,
        b"xx": -2,
    }
    vocabulary = Vocabulary.of(
        [*piece_scores, *BYTE_TOKENS],
        [*piece_scores.values()] + [0] * 256,
        list(range(7, 263)),
    )
    assert encode_texts(spark, vocabulary, ["abcd", "xxx", "é", "", None]) == [
        [0, 2, 3],
        [0, 5, 6],
        [0, 202, 176],
        [],
        None,
    ]


def test_encode_decode_round_trip_is_lossless(spark, vocabulary):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces  ",
        "<s> <0x41>",
        "a" * 70_000,
        " " * 300,
        generate_text(rng, 250_000),
    ]
    texts += [generate_text(rng, 50, language) for language in SYLLABLES] * 2
    result_df = tokenize_documents(
        add_conflicting_columns(
            create_documents_df(spark, [(None, text) for text in texts])
        ),
        vocabulary,
    )
    assert collect_sorted_rows(result_df, "lossless") == [(True,)] * len(texts)
    assert (
        tokenize_documents(create_documents_df(spark, []), vocabulary).collect() == []
    )


def test_sentencepiece_decodes_token_ids_and_finds_no_higher_scoring_path(
    spark, vocabulary
):
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, 40, language)}\n\t😀  1984." for language in SYLLABLES
    ]
    processor = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    for text, token_ids in zip(texts, encode_texts(spark, vocabulary, texts)):
        assert processor.decode(token_ids) == text
        assert (
            vocabulary.scores[token_ids].sum()
            >= vocabulary.scores[processor.encode(text)].sum() - 1e-9
        )


@pytest.mark.parametrize("window", [1, 7])
def test_token_ids_do_not_depend_on_lattice_window_size(
    vocabulary, monkeypatch, window
):
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS,
            "=" * 101,
            "a" * 50,
            " " * 77,
            generate_text(random.Random(4), 80, "dd"),
        ]
    )
    single_window_ids = tokenizer._encode(vocabulary, texts)
    monkeypatch.setattr(tokenizer, "_LATTICE_WINDOW", window)
    assert tokenizer._encode(vocabulary, texts) == single_window_ids


def test_peak_memory_is_bounded_for_long_run_with_many_matching_pieces(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(tokenizer, "_LATTICE_WINDOW", 512)
    tracemalloc.start()
    try:
        tokenizer._encode(vocabulary, pa.array([" " * 50_000]))
        assert tracemalloc.get_traced_memory()[1] < 100 * 50_000
    finally:
        tracemalloc.stop()


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary):
    letter_id = int(vocabulary.byte_ids[ord("A")])
    invalid_utf8_id = int(vocabulary.byte_ids[0xFF])
    rows = enumerate(
        [
            None,
            [],
            [1, letter_id, 2],
            [None, -4, letter_id, 10**6],
            [invalid_utf8_id, letter_id],
        ]
    )
    decoded_df = spark.createDataFrame(list(rows), "n int, ids array<int>").select(
        "n", decode("ids", vocabulary)
    )
    assert [text for _, text in collect_sorted_rows(decoded_df)] == [
        None,
        "",
        "A",
        "A",
        "�A",
    ]


def test_vocabulary_requires_byte_fallback():
    with pytest.raises(ValueError):
        Vocabulary.of([b"a"], [-1.0], [])
