import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clearshelf.llm.suffix_array import lcp_array, suffix_array
from clearshelf.llm.suffix_dedup import assign_blocks, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)


def brute_force_suffix_dedup(rows, min_length):
    encoded_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in encoded_docs:
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            min_rank_by_window[window] = min(rank, min_rank_by_window.get(window, rank))
    for doc_id, rank, data in encoded_docs:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if min_rank_by_window[data[start : start + min_length]] < rank:
                duplicate_mask[start : start + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        yield doc_id, len(data), list(
            zip(boundaries[::2], boundaries[1::2])
        ), np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()


def found(df):
    rows = df.collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=6, max_size=80),
    st.integers(1, 6),
    st.randoms(),
)
def test_two_stage_sort_matches_naive_sort(values, depth, rng):
    text = bytes(values)
    starts = [start for start in range(len(text) - depth + 1) if rng.random() < 0.6]
    suffix_order = suffix_array(
        np.array(values, np.uint8), np.array(starts, np.int64), depth
    )
    prefixes = [text[start : start + depth] for start in suffix_order]
    assert sorted(suffix_order) == starts
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        lcp_array(np.array(values, np.uint8), suffix_order, depth).tolist()
        == expected_lcp
    )


@pytest.mark.parametrize("options", [{}, {"block_bytes": 20_000, "crowded": 3}])
def test_remove_repeats_matches_brute_force(spark, options):
    rng = random.Random(1)
    passage = generate_text(rng, 60, "cc")
    long_text = generate_text(rng, 25_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[70_000:] + "!",
        "a" * 49,
        "a" * 50,
        "a" * 9_000,
        "ab" * 70,
        "\0" * 60,
    ]
    for _ in range(60):
        texts.append(
            f"{generate_text(rng, 9)} {passage[: rng.randrange(30, 300)]}{generate_text(rng, 9)}"
        )
    texts += [apply_random_edits(rng, passage, rng.randrange(4)) for _ in range(40)]
    # These two would match the passage only if a substring could span a document boundary.
    texts += [passage[:25], passage[25:55]]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    duplicate_text = generate_text(rng, 30)
    rows += [
        (900, duplicate_text),
        (900, duplicate_text),
        (None, duplicate_text),
        (None, "z" * 70),
        (None, "z" * 70),
        (2**62, passage),
    ]
    result_df = remove_repeats(
        add_conflicting_columns(create_documents_df(spark, rows)), **options
    )
    assert found(result_df) == sort_rows(brute_force_suffix_dedup(rows, 50))


@pytest.mark.parametrize("length", [2, 19])
def test_custom_min_length_matches_brute_force_on_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("aab", k=rng.randrange(120))))
        for doc_id in range(150)
    ]
    assert found(
        remove_repeats(create_documents_df(spark, rows), length, crowded=40)
    ) == sort_rows(brute_force_suffix_dedup(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_null_or_short_texts(spark, rows):
    assert found(remove_repeats(create_documents_df(spark, rows))) == sort_rows(
        brute_force_suffix_dedup(rows, 50)
    )


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_blocks_stay_balanced_with_skewed_duplicate_rows(spark, hot_id):
    skewed_df = spark.range(6_000).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id", "binary('same') AS content"
    )
    block_sizes = [
        size
        for _, size in assign_blocks(skewed_df, 20).groupBy("block").count().collect()
    ]
    assert sum(block_sizes) == 6_000 and max(block_sizes) < 400
