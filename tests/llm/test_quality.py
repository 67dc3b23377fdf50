import random

import numpy as np
import pytest

from clearshelf.llm.network import fit_network, fit_temperature
from clearshelf.llm.quality import drop_low_quality, score_quality, train_quality_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_sorted_rows,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_labeled_examples(seed, count):
    """Yield (doc_id, text, quality) rows, deliberately corrupting the text of low-quality examples."""
    rng = random.Random(seed)
    for doc_id in range(count):
        words = generate_text(rng, rng.randrange(30, 150)).split()
        corrupted_texts = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:2] * 40),
        ]
        yield (
            (doc_id, " ".join(words), 1)
            if doc_id % 2
            else (doc_id, rng.choice(corrupted_texts), 0)
        )


def train_model(spark, num_partitions):
    rows = list(generate_labeled_examples(1, 300))
    docs_df = create_documents_df(
        spark,
        [row[:2] for row in rows + rows[:5]]
        + [(None, "no id"), (400, None), (401, "no label")],
    )
    labels = [(doc_id, quality) for doc_id, _, quality in rows + rows[:9]]
    labels += [(None, 1), (400, 0), (401, None), (999, 1)]
    labels = add_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    return train_quality_model(
        add_conflicting_columns(docs_df).repartition(num_partitions),
        labels,
        sample_rows=250,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, 2)


def test_accuracy_on_held_out_texts(spark, model):
    scored_rows = score_quality(
        add_conflicting_columns(
            create_documents_df(spark, generate_labeled_examples(2, 200), "truth int")
        ),
        model,
    ).collect()
    assert np.mean([row.predicted == row.truth for row in scored_rows]) >= 0.98
    assert np.mean([abs(row.score - row.truth) for row in scored_rows]) < 0.1


def test_training_does_not_depend_on_partitioning(spark, model):
    retrained_model = train_model(spark, 5)
    assert np.array_equal(retrained_model.vectors, model.vectors)
    assert np.allclose(retrained_model.network.layers[0], model.network.layers[0])


def test_scores_edge_case_and_very_long_texts(spark, model):
    clean_text = generate_text(random.Random(3), 100)
    texts = [*EDGE_CASE_TEXTS, clean_text, clean_text, clean_text + " | spam" * 300_000]
    scores = [
        row.score
        for row in score_quality(create_documents_df(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1])
    assert scores[-3] == pytest.approx(scores[-2])
    assert scores[-2] > 0.5 > scores[-1]


def test_drop_low_quality_preserves_columns(spark, model):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [row[:2] for row in generate_labeled_examples(4, 6)])
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (1, "mine"),
        (3, "mine"),
        (5, "mine"),
    ]
    assert drop_low_quality(create_documents_df(spark, []), model).collect() == []


def test_empty_training_set_yields_neutral_score(spark):
    model = train_quality_model(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        score_quality(create_documents_df(spark, [(1, "any text")]), model),
        "score",
        "predicted",
    ) == [(0.5, 1)]


def test_hidden_layer_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3_000, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    network = fit_network(features[:2_000], labels[:2_000], 16)
    assert (
        np.mean((network.probabilities(features[2_000:]) > 0.5) == labels[2_000:])
        > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
