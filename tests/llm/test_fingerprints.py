import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from clearshelf.llm.arrays import rolling_hashes
from clearshelf.llm.fingerprints import (
    SIGNATURE_LENGTH,
    WINDOW_BYTES,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)


def compute_similarity_scores(spark, pairs, fingerprint_fn=fingerprint):
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    scores_df = pairs_df.coalesce(2).select(
        "n", fingerprint_similarity(fingerprint_fn("a"), fingerprint_fn("b"))
    )
    return [score for _, score in sorted(scores_df.collect())]


def count_chunks(text, block_size):
    """Count the chunks in a text at the given block size, hashing each window independently."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    windows = [data[end - WINDOW_BYTES : end] for end in range(WINDOW_BYTES, len(data))]
    return sum(
        int(rolling_hashes(window, WINDOW_BYTES)[0]) < 2**64 // block_size
        for window in windows
    ) + bool(text)


def test_uses_smallest_block_size_that_fits_signature_length(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 900,
        "\0" * 900,
        "ab" * 400,
        *(generate_text(rng, 2**n, "dd") for n in range(10)),
    ]
    rows = (
        add_conflicting_columns(create_documents_df(spark, enumerate(texts * 2)))
        .select("text", fingerprint("text"))
        .collect()
    )
    assert len(set(rows)) == len(texts)
    assert dict(rows)[None] == dict(rows)[""] == "3::"
    for text, text_fingerprint in set(rows):
        block_size, fine, coarse = text_fingerprint.split(":")
        assert (len(fine), len(coarse)) == (
            count_chunks(text, int(block_size)),
            count_chunks(text, 2 * int(block_size)),
        )
        assert len(fine) <= SIGNATURE_LENGTH
        assert (
            block_size == "3"
            or count_chunks(text, int(block_size) // 2) > SIGNATURE_LENGTH
        )


def test_similarity_is_high_for_edited_texts_and_low_for_unrelated_texts(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randrange(100, 3_000)) for _ in range(40)]
    assert (
        min(
            compute_similarity_scores(
                spark,
                [
                    (text, f"new start {apply_random_edits(rng, text, 3)}")
                    for text in texts
                ],
            )
        )
        > 0.6
    )
    assert (
        max(
            compute_similarity_scores(
                spark, [(text, generate_text(rng, len(text.split()))) for text in texts]
            )
        )
        < 0.25
    )


def test_weights_start_and_end_of_long_text_equally(spark):
    rng = random.Random(3)
    prefix, suffix, replacement = (generate_text(rng, 100_000) for _ in range(3))
    versions = [prefix + suffix, prefix + replacement, replacement + suffix]
    identical_score, new_suffix_score, new_prefix_score = compute_similarity_scores(
        spark, [(versions[0], version) for version in versions]
    )
    assert identical_score == 1
    assert 0.25 < new_suffix_score < 0.75 and 0.25 < new_prefix_score < 0.75


def test_similarity_uses_edit_distance_at_common_block_size(spark):
    expected = {
        ("6:ABCD:EF", "6:ABXD:GH"): 0.75,
        ("6:ABCD:EF", "12:EFG:H"): pytest.approx(2 / 3),
        ("12:EFG:H", "6:ABCD:EF"): pytest.approx(2 / 3),
        ("6:ABCD:EF", "24:ABCD:EF"): 0,
        ("3::", "3::"): 1,
        ("3::", "3:A:A"): 0,
        ("3::", None): None,
        ("no fingerprint", "3:A:A"): 0,
    }
    assert compute_similarity_scores(spark, expected, col) == list(expected.values())


def test_handles_empty_input(spark):
    assert compute_similarity_scores(spark, []) == []
