import random
from fractions import Fraction
from itertools import combinations

import pytest

from clearshelf.llm.near_dedup import drop_near_duplicates, near_duplicates
from clearshelf.llm.signatures import match_threshold
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    add_conflicting_columns,
    tokenize_words,
)

COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def brute_force_near_dedup(rows, width):
    tokenized_docs = [tokenize_words(text) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        - {()}
        for words in tokenized_docs
    ]
    component_labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (
            component_labels[a] != component_labels[b]
            and shingle_sets[a]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 80 * len(shingle_sets[a] | shingle_sets[b])
        ):
            old_label, new_label = component_labels[a], component_labels[b]
            component_labels = [
                new_label if label == old_label else label for label in component_labels
            ]
    for (doc_id, _), shingles, doc_label in zip(rows, shingle_sets, component_labels):
        member_ids = [
            other_id
            for (other_id, _), label in zip(rows, component_labels)
            if label == doc_label and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), doc_id == min(
            member_ids, default=None
        )


def build_corpus():
    rng = random.Random(2)
    original = generate_text(rng, 120)
    long_text = generate_text(rng, 6_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 50),
    ]
    texts += [original.upper(), "one two", "two one"]
    texts += [apply_random_edits(rng, original, rng.randrange(14)) for _ in range(120)]
    texts += [generate_text(rng, 100)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        f"{generate_text(rng, rng.randrange(40))} {original[:300]}" for _ in range(40)
    ]
    # With two-word shingles, the first two have a Jaccard similarity of exactly 0.8; the third is below the threshold.
    texts += ["q w e r t", "q w e r t y", "p q w e r"]
    rows = list(zip(rng.sample(range(-900, 900), len(texts)), texts))
    return [
        *rows,
        rows[40],
        (None, original),
        (None, "all alone"),
        (1_000, "one id"),
        (1_000, "another text"),
    ]


@pytest.mark.parametrize("width, cell_size", [(2, 512), (2, 6), (5, 16)])
def test_components_match_brute_force(spark, width, cell_size):
    result_df = near_duplicates(
        add_conflicting_columns(create_documents_df(spark, build_corpus())),
        width,
        cell_size=cell_size,
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == sort_rows(
        brute_force_near_dedup(build_corpus(), width)
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = random.Random(3)
    text = generate_text(rng, 200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, generate_text(rng, 50)),
        (1, None),
        (2, ""),
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (1, "mine"),
        (2, "mine"),
        (3, "mine"),
        (9, "mine"),
    ]


def test_handles_empty_input(spark):
    assert near_duplicates(create_documents_df(spark, [])).collect() == []


def test_match_threshold_follows_the_binomial_tail():
    assert match_threshold(128, Fraction(4, 5), 1e-6) == 79
    assert match_threshold(128, Fraction(1), 1e-6) == 128
    assert match_threshold(4, Fraction(1, 2), 1e-6) == 1
