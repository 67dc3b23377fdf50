import random

import pytest

from clearshelf.llm.language import identify_language, train_language_model
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = ["aa"] * 200 + ["bb", "cc"] * 20 + ["dd"]
    rows = [
        (n, generate_text(rng, 60, language), language)
        for n, language in enumerate(languages)
    ]
    rows += [
        rows[0],
        (None, None, "ee"),
        (1, "123", "ff"),
        (2, "words without a language", None),
    ]
    return train_language_model(
        add_conflicting_columns(create_documents_df(spark, rows, "lang string")),
        sample_rows=60,
    )


def collect_predictions(spark, model, texts):
    rows = (
        identify_language(
            add_conflicting_columns(create_documents_df(spark, enumerate(texts))), model
        )
        .sort("doc_id")
        .collect()
    )
    assert all(0 <= row.score <= 1 for row in rows)
    return [(row.lang_pred, row.score) for row in rows]


def test_small_training_sample_includes_every_language(model):
    assert sorted(model.languages) == sorted(SYLLABLES)
    assert len(model.features[0].hashes) <= 60 * 60


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 25
    texts = [generate_text(rng, 8, language).title() for language in languages]
    assert [
        language for language, _ in collect_predictions(spark, model, texts)
    ] == languages


def test_unseen_words_back_off_to_shorter_ngrams(spark, model):
    texts = ["schungkeitlichverzuach", "«EAUMENTQUEELLEEUXOI»", "wwжww", "yyüyy"]
    assert [language for language, _ in collect_predictions(spark, model, texts)] == [
        "bb",
        "cc",
        "dd",
        "bb",
    ]


def test_known_word_takes_precedence_over_ngrams(spark):
    rows = [(1, "ababab abababab ababa", "aa"), (2, "xyz abab zyx", "bb")]
    model = train_language_model(create_documents_df(spark, rows, "lang string"))
    assert [
        language
        for language, _ in collect_predictions(spark, model, ["abab", "ababababab"])
    ] == ["bb", "aa"]


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    text = (
        f"{generate_text(rng, 2_000, 'aa')} " * 60
        + f"{generate_text(rng, 2_000, 'bb')} " * 180
    )
    assert collect_predictions(spark, model, [text, "sch" * 100_000])[0][0] == "bb"


def test_handles_texts_without_known_features(spark, model):
    assert (
        collect_predictions(spark, model, [None, "", " \n", "12 + 3 €", "😀", "́"])
        == [("und", 0.0)] * 6
    )
    assert (
        collect_predictions(spark, model, ["漢字", "漢字"])
        == [(model.languages[0], 0.25)] * 2
    )
    assert collect_predictions(spark, model, [None]) == [("und", 0.0)]
    assert collect_predictions(spark, model, []) == []


def test_treats_invalid_utf8_bytes_as_word_separators(spark, model):
    # The 0xFF byte is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 'ungkeit' || string(X'FF') || 'verlich' AS text")
    assert (
        identify_language(docs_df, model).select("lang_pred").first().lang_pred == "bb"
    )


def test_predicts_undetermined_when_training_set_is_empty(spark):
    model = train_language_model(create_documents_df(spark, [], "lang string"))
    assert collect_predictions(spark, model, ["some words"]) == [("und", 0.0)]
