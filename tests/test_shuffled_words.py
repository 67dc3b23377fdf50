"""Check on synthetic text that jobs avoid per-word shuffles when labels, cues and models are too large to broadcast."""

import pytest

from clearshelf.jobs import JOBS
from clearshelf.operators import classifiers, joins
from clearshelf.sources import storage
from tests import awkward
from tests.support import assert_same_rows, count_shuffled_rows, write_tables

TEXTS, WORDS = 40, 500
FILLER_TEXT = " ".join(f"w{i}" for i in range(WORDS))


@pytest.fixture
def session(spark):
    """Return a Spark session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffled(monkeypatch) -> list[int]:
    """Record the number of rows shuffled for each checkpoint in the test."""
    row_counts, original_keep = [], storage._keep

    def record_shuffled_rows(df, *args):
        row_counts.append(count_shuffled_rows(df))
        return original_keep(df, *args)

    monkeypatch.setattr(storage, "_keep", record_shuffled_rows)
    return row_counts


@pytest.fixture
def wordy_laws(tmp_path) -> str:
    """Write laws with three long sentences: one names a theme, one has a vague citation and one has no citation."""
    template = "Lot {0} {1} must follow Road Code. Lot {0} {1} may consult good practice. Lot {0} {1}."
    docs = [
        (
            doc_id,
            "lex:xa",
            4,
            f"act:2020:{doc_id}",
            awkward.make_law_xml(template.format(doc_id, FILLER_TEXT)),
        )
        for doc_id in range(TEXTS)
    ]
    citation_examples = [
        ("cite", "obligation", "It must follow Norm 1"),
        ("vague", "voluntary", "It may consult good practice"),
    ]
    curated_citations = [
        (citation_id, *[None] * 6, *values)
        for citation_id, values in enumerate(citation_examples * 3)
    ]
    tables = {
        **awkward.make_registries(),
        "docs": docs,
        "themes": [(1, "Road Code")],
        "citations": curated_citations,
    }
    return write_tables(tmp_path, **tables).folder


def test_law_text_audit_avoids_per_word_shuffle(session, wordy_laws, shuffled):
    audit_df = JOBS["law_text_audit"](session, wordy_laws)
    assert_same_rows(
        audit_df.select("doc_id", "named_themes", "unresolved"),
        [(doc_id, 1, 0) for doc_id in range(TEXTS)],
    )
    assert 0 < sum(shuffled) < TEXTS * WORDS / 2


def test_citation_extraction_avoids_per_word_shuffle(session, wordy_laws, shuffled):
    citations_df = storage.checkpoint(
        JOBS["law_citation_extraction"](session, wordy_laws)
    )
    assert_same_rows(
        citations_df.select("doc_id", "sentence", "theme_id", "citation_rule"),
        [
            (doc_id, *values)
            for doc_id in range(TEXTS)
            for values in [(1, 1, "obligation"), (2, None, "voluntary")]
        ],
    )
    assert 0 < sum(shuffled) < TEXTS * WORDS / 2


def test_citation_extraction_avoids_sentence_shuffle_for_paragraphs_without_theme_label(
    session, shuffled, tmp_path
):
    unmatched_paragraph = (
        "Nothing is cited here. " * WORDS + "It may consult good practice."
    )
    law_xml = awkward.make_law_xml(
        unmatched_paragraph, "Scope. It must follow St. Mary Code."
    )
    docs = [
        (doc_id, "lex:xa", 4, f"act:2020:{doc_id}", law_xml) for doc_id in range(TEXTS)
    ]
    curated_citations = [
        (citation_id, *[None] * 6, "vague", "voluntary", "It may consult good practice")
        for citation_id in range(3)
    ]
    data = write_tables(
        tmp_path, docs=docs, themes=[(1, "St. Mary Code")], citations=curated_citations
    )
    citations_df = storage.checkpoint(
        JOBS["law_citation_extraction"](session, data.folder)
    )
    expected_per_doc = [
        (1, WORDS + 1, None, "It may consult good practice."),
        (2, 2, 1, "It must follow St. Mary Code."),
    ]
    assert_same_rows(
        citations_df.select(
            "doc_id", "paragraph", "sentence", "theme_id", "citation_text"
        ),
        [(doc_id, *values) for doc_id in range(TEXTS) for values in expected_per_doc],
    )
    assert 0 < sum(shuffled) < TEXTS * WORDS / 4


def test_scoring_shuffles_fewer_rows_than_text_label_pairs(session, shuffled):
    num_texts, num_labels = 1_000, 20
    label_expr = f"string(id % {num_labels})"
    df = session.range(num_texts).selectExpr(
        f"{label_expr} AS label", f"array('all', {label_expr}, 'own' || id) AS terms"
    )
    model = storage.checkpoint(classifiers.train(df))
    shuffled.clear()
    predictions_df = storage.checkpoint(classifiers.predict(model, df))
    assert predictions_df.where("predicted = label").count() == num_texts
    assert 0 < sum(shuffled) < num_texts * num_labels


def test_multi_model_scoring_matches_individual_predictions(session):
    df = session.range(60).selectExpr(
        "id", "array('a' || id % 3, 'b' || id % 10) AS terms"
    )
    first_model, second_model = (
        storage.checkpoint(
            classifiers.train(
                df.selectExpr("terms", f"string(id % {num_labels}) AS label")
            )
        )
        for num_labels in (3, 10)
    )
    second_only_df = classifiers.predict(second_model, df).selectExpr(
        "id", "predicted AS second", "string(NULL) AS empty"
    )
    multi_model_df = classifiers.predict(
        first_model, df, second=second_model, empty=first_model.limit(0)
    )
    columns = ["id", "predicted", "confidence", "second", "empty"]
    assert_same_rows(
        multi_model_df.select(columns),
        classifiers.predict(first_model, df).join(second_only_df, "id").select(columns),
    )


def test_common_terms_are_scored_without_shuffle(session, shuffled):
    examples = [
        (label, [label, f"own{i}", *FILLER_TEXT.split()])
        for i, label in enumerate("ab" * TEXTS)
    ]
    df = session.createDataFrame(examples, "label string, terms array<string>")
    model = storage.checkpoint(classifiers.train(df))
    shuffled.clear()
    predictions_df = storage.checkpoint(classifiers.predict(model, df))
    assert predictions_df.where("predicted = label").count() == len(examples)
    assert 0 < sum(shuffled) < len(examples) * WORDS / 4


@pytest.mark.parametrize("common_rows", [1, 6, 1_000])
def test_hot_key_lookup_join_matches_plain_join_for_any_broadcast_size(
    session, monkeypatch, common_rows
):
    monkeypatch.setattr(joins, "COMMON_ROWS", common_rows)
    df = session.range(200).selectExpr("nullif(int(sqrt(id)), 12) AS key", "id")
    lookup_df = session.range(26).selectExpr(
        "nullif(int(id / 2), 3) AS key", "id AS value"
    )
    assert_same_rows(
        joins.hot_key_lookup_join(df, lookup_df, "key", rows_per_key=2),
        df.join(lookup_df, "key"),
    )


@pytest.mark.parametrize("bitmap_words", [1, 1 << 20])
def test_bloom_filter_join_matches_plain_join_for_any_bitmap_size(
    session, monkeypatch, bitmap_words
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", bitmap_words)
    df = session.range(3_000).selectExpr(
        "string(id % 1000) AS a", "nullif(id % 4, 0) AS b", "id"
    )
    lookup_df = session.range(600).selectExpr(
        "string(id % 300) AS a", "nullif(id % 4, 0) AS b", "id AS value"
    )
    assert_same_rows(
        joins.bloom_filter_join(df, lookup_df, ["a", "b"]),
        df.join(lookup_df, ["a", "b"]),
    )
