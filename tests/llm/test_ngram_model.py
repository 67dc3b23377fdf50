import random
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clearshelf.llm.hash_arrays import HashArrays, Shard
from clearshelf.llm.ngram_model import load_ngram_model, score_texts, train_ngram_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
    tokenize_words,
)

START, END = 0, 1


class BruteForceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {
            length: self.estimate(Counter(counts.values()))
            for length, counts in self.counts.items()
        }
        self.totals = Counter()
        self.freed = defaultdict(float)
        for length, counts in self.counts.items():
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]

    @staticmethod
    def estimate(n):
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + tokenize_words(text) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        count = self.counts[len(ngram)][ngram]
        lower_order_prob = self.chance(ngram[1:])
        if not (context_total := self.totals[ngram[:-1]]):
            return lower_order_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[ngram[:-1]] * lower_order_prob
        ) / context_total

    def score(self, text):
        return sum(log10(self.chance(ngram)) for ngram in self.ngrams(text))


@pytest.mark.parametrize("order, waves", [(1, 1), (2, 3), (3, 2), (4, 1)])
def test_scores_match_brute_force(spark, order, waves):
    rng = random.Random(order)
    train_texts = [generate_text(rng, rng.randrange(80)) for _ in range(150)]
    train_texts += [
        *EDGE_CASE_TEXTS,
        *train_texts[:20],
        *train_texts[:9],
        *train_texts[:4],
        "w" * 5_000,
        "again " * 3_000,
    ]
    eval_texts = [
        *train_texts,
        *(generate_text(rng, 30, language) for language in ["aa", "aa", "dd"]),
        train_texts[0].upper(),
    ]
    model = train_ngram_model(
        add_conflicting_columns(
            create_documents_df(spark, [(None, text) for text in train_texts])
        ),
        order,
        waves=waves,
    )
    reference_model = BruteForceKneserNey(train_texts, order)
    vocabulary = {word for text in train_texts for word in tokenize_words(text)}
    assert model.tokens == sum(len(tokenize_words(text)) + 1 for text in train_texts)
    assert [level.ngrams for level in model.levels] == [
        len(reference_model.counts[i + 1]) for i in range(order)
    ]
    rows = score_texts(
        add_conflicting_columns(create_documents_df(spark, enumerate(eval_texts))),
        model,
    ).collect()
    assert len(rows) == len(eval_texts)
    for row in rows:
        words = tokenize_words(row.text)
        assert (row.n_tokens, row.n_known) == (
            len(words) + 1,
            sum(word in vocabulary for word in words) + 1,
        )
        assert row.score == pytest.approx(reference_model.score(row.text), rel=1e-9)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_reference_model_probabilities_sum_to_one():
    rng = random.Random(5)
    model = BruteForceKneserNey([generate_text(rng, 60) for _ in range(80)], 3)
    outcomes = [word for word, in model.counts[1]] + ["never seen"]
    for context in [
        (START, START),
        ("th", "er"),
        ("never seen", "on"),
        ("never", "seen"),
    ]:
        assert sum(
            model.chance((*context, word)) for word in outcomes
        ) == pytest.approx(1)


def test_saved_model_scores_very_long_text(spark, tmp_path):
    text = generate_text(random.Random(6), 2_000) + " "
    trained_model = train_ngram_model(
        create_documents_df(spark, [(1, text)]), 2, str(tmp_path / "model"), waves=1
    )
    loaded_model = load_ngram_model(spark, str(tmp_path / "model"))
    assert loaded_model == trained_model
    row = (
        score_texts(create_documents_df(spark, [(1, text * 250)]), loaded_model)
        .select("n_known", "score")
        .first()
    )
    assert (row.n_known, row.score) == (
        500_001,
        pytest.approx(BruteForceKneserNey([text], 2).score(text * 250)),
    )
    with pytest.raises(FileExistsError):
        train_ngram_model(
            create_documents_df(spark, []), folder=str(tmp_path / "model")
        )


def test_handles_empty_input(spark):
    model = train_ngram_model(create_documents_df(spark, []), 2, waves=1)
    assert score_texts(create_documents_df(spark, []), model).collect() == []
    assert score_texts(create_documents_df(spark, [(1, "a b")]), model).first()[2:] == (
        3,
        0,
        0.0,
        0.0,
        1.0,
    )


@given(
    st.sets(st.integers(0, 2**56 - 1), max_size=200),
    st.lists(st.integers(0, 2**56 - 1)),
)
def test_shard_lookup_handles_skewed_hashes(stored_keys, extra_keys):
    keys = np.array(list(stored_keys), np.uint64)
    lookup_keys = np.array([*stored_keys, *extra_keys], np.uint64)
    matches, rows = Shard.of(keys, keys[:, None] % 100).find(lookup_keys)
    assert lookup_keys[matches].tolist() == [
        key for key in lookup_keys.tolist() if key in stored_keys
    ]
    assert np.array_equal(rows.view(float), lookup_keys[matches] % 100)


def test_missing_shard_raises_file_not_found(tmp_path):
    table = HashArrays(f"file:{tmp_path}", 2, 1)
    keys = np.array([5, 9], np.uint64)
    table.write_shard(0, keys, np.array([[7], [2**40]]))
    assert table.open()(np.array([9, 6, 5, 9], np.uint64)).ravel().tolist() == [
        2**40,
        0,
        7,
        2**40,
    ]
    with pytest.raises(FileNotFoundError):
        table.open()(np.array([2**63], np.uint64))
