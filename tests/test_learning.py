"""Tests for the machine learning jobs, evaluated on held-out data."""

from collections import Counter

import pytest

from clearshelf import Tables
from clearshelf.jobs import JOBS
from clearshelf.operators import classifiers
from tests.awkward import article, make_permissions_xml
from tests.brute_force.basics import first, normalize_text, select_texts, split_words
from tests.brute_force.licensing import articles
from tests.support import assert_same_rows, write_tables


def assign_split(row_id, label):
    return "predict" if label is None else "train" if row_id % 5 else "test"


def get_license_notice_labels(data):
    for row in articles(data):
        if split_words(first(select_texts(row.xml, "//permissions/license"))):
            label = row.link_key and row.link_key.split("/")[0]
            yield row.doc_id, "house" if label and label.startswith("house-") else label


def get_article_type_labels(data):
    return [
        (
            row.doc_id,
            normalize_text(first(select_texts(row.xml, "/*/@article-type"))) or None,
        )
        for row in articles(data)
    ]


def get_citation_rule_labels(data):
    rules_by_id = {
        row.citation_id: normalize_text(row.citation_rule)
        for row in data.citations
        if normalize_text(row.citation_text)
    }
    return [
        (citation_id, rule if rule in ("obligation", "voluntary") else None)
        for citation_id, rule in rules_by_id.items()
    ]


def make_citation(citation_id, text, theme_id=None, rule=None):
    return {
        "citation_id": citation_id,
        "citation_text": text,
        "theme_id": theme_id,
        "citation_rule": rule,
    }


LABEL_FUNCTIONS = {
    "license_prose_classifier": get_license_notice_labels,
    "article_type_classifier": get_article_type_labels,
    "citation_rule_classifier": get_citation_rule_labels,
}


@pytest.mark.parametrize(
    ("job", "margin"), list(zip(LABEL_FUNCTIONS, [0.25, 0.08, 0.15]))
)
def test_held_out_accuracy_beats_majority_class_baseline(
    spark, sample, tmp_path, job, margin
):
    rows = JOBS[job](spark, sample.folder, str(tmp_path)).collect()
    train_label_counts = Counter(row.label for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = sum(row.label == row.predicted for row in test_rows) / len(test_rows)
    baseline = sum(
        row.label == train_label_counts.most_common(1)[0][0] for row in test_rows
    ) / len(test_rows)
    assert accuracy >= baseline + margin
    metrics_df = Tables(spark, str(tmp_path)).written("accuracy")
    assert_same_rows(
        metrics_df, [(train_label_counts.total(), len(test_rows), accuracy, baseline)]
    )


@pytest.mark.parametrize("job", LABEL_FUNCTIONS)
def test_edge_case_rows_get_label_split_and_prediction(spark, odd, job):
    rows = JOBS[job](spark, odd.folder).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (row_id, label, assign_split(row_id, label))
            for row_id, label in LABEL_FUNCTIONS[job](odd)
        ],
    )
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if row.split == "train"
    }
    assert all(0 <= row[4] <= 1 for row in rows)


def test_training_is_deterministic_and_does_not_leak_held_out_labels(
    spark, odd, tmp_path
):
    def relabel_if_held_out(doc):
        xml = doc.xcontent and doc.xcontent.replace(
            'article-type="research-article"', 'article-type="leak"'
        )
        return vars(doc) if doc.doc_id % 5 else vars(doc) | {"xcontent": xml}

    relabeled_data = write_tables(
        tmp_path, docs=map(relabel_if_held_out, reversed(odd.docs))
    )
    result_dfs = [
        JOBS["article_type_classifier"](spark, data.folder)
        for data in (odd, relabeled_data)
    ]
    before, after = (
        sorted(df.select("doc_id", "predicted", "confidence").collect())
        for df in result_dfs
    )
    assert before == after
    assert {
        row.disputed for row in result_dfs[1].where("label = 'leak'").collect()
    } == {True}


def test_saved_model_classifies_unseen_notices(spark, tmp_path):
    notices = [("by/4.0", "Copy freely."), ("house-x/1", "Ask the house first.")] * 2
    docs = [
        (doc_id, "r", 1, str(doc_id), article(make_permissions_xml(*notice)))
        for doc_id, notice in enumerate(notices, 1)
    ]
    JOBS["license_prose_classifier"](
        spark, write_tables(tmp_path / "in", docs=docs).folder, f"{tmp_path}/out"
    )
    model = Tables(spark, f"{tmp_path}/out").written("model")
    unseen_df = classifiers.with_notice_terms(
        spark.createDataFrame([("ASK first",), ("copy it",)], "notice string")
    )
    predictions_df = classifiers.predict(model, unseen_df).select("notice", "predicted")
    assert_same_rows(predictions_df, [("ASK first", "house"), ("copy it", "by")])


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], (None, None)),
        ([make_citation(1, "may", rule="voluntary")], ("voluntary", 0.0)),
    ],
)
def test_handles_empty_or_single_class_training_set(
    spark, tmp_path, training, expected
):
    data = write_tables(
        tmp_path,
        citations=[
            *training,
            make_citation(5, "must", rule="obligation"),
            make_citation(6, "?!"),
        ],
    )
    predictions_df = JOBS["citation_rule_classifier"](spark, data.folder)
    assert_same_rows(
        predictions_df.select("predicted", "p_obligation").distinct(), [expected]
    )


def test_classifier_learns_all_labels_and_rare_terms(spark):
    separable_examples = [
        (f"label {i}", ["shared", f"own{i}"]) for i in range(600) for _ in range(2)
    ]
    common_examples = [("a", ["shall"])] * 1_400 + [("b", ["may"])] * 600
    rare_examples = [("a", ["deve", "seguir"])] * 5 + [("b", ["pode", "consultar"])] * 5
    for examples in (separable_examples, common_examples + rare_examples):
        df = spark.createDataFrame(examples, "label string, terms array<string>")
        assert classifiers.predict(classifiers.train(df), df).where(
            "predicted = label"
        ).count() == len(examples)


def test_falls_back_to_majority_class_prior_without_known_terms(spark):
    df = spark.createDataFrame(
        [("b", [])] * 3 + [("a", ["rare"])], "label string, terms array<string>"
    )
    predictions_df = classifiers.predict(classifiers.train(df), df.where("label = 'b'"))
    assert_same_rows(
        predictions_df.select("predicted", "confidence"), [("b", 0.75)] * 3
    )


def test_theme_linker_meets_held_out_accuracy_threshold(spark, sample, tmp_path):
    known_theme_ids = {theme.theme_id for theme in sample.themes}
    citations_with_text = [
        row for row in sample.citations if normalize_text(row.citation_text)
    ]
    labels = {
        row.citation_id: row.theme_id if row.theme_id in known_theme_ids else None
        for row in citations_with_text
    }
    expected = [
        (row_id, assign_split(row_id, label), label)
        for row_id, label in labels.items()
        if assign_split(row_id, label) != "train"
    ]
    rows = JOBS["citation_theme_linker"](spark, sample.folder, str(tmp_path)).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(
        (theme_id, score) == (None, None)
        or (theme_id in known_theme_ids and 0 <= score <= 1)
        for *_, theme_id, score in rows
    )
    is_correct = [
        row.true_theme_id == row.suggested_theme_id
        for row in rows
        if row.split == "test"
    ]
    assert sum(is_correct) / len(is_correct) >= 0.85
    assert_same_rows(
        Tables(spark, str(tmp_path)).written("accuracy"),
        [(len(is_correct), sum(is_correct) / len(is_correct))],
    )


def test_theme_linker_prefers_label_matches_and_does_not_leak_true_theme(
    spark, tmp_path
):
    themes = [(1, "Road Code"), (2, "road code"), (3, "Road Code 2"), (4, None)]
    train_rows = [
        make_citation(1, "see the Road Code", 2),
        make_citation(2, "the blue book", 4),
    ]
    query_rows = [
        make_citation(5, "ROAD-CODE applies", 1),
        make_citation(6, "road code 2", 99),
        make_citation(7, "blue"),
        make_citation(10, "x", 3),
    ]
    data = write_tables(tmp_path, themes=themes, citations=train_rows + query_rows)
    predictions_df = JOBS["citation_theme_linker"](spark, data.folder)
    assert_same_rows(
        predictions_df.select("citation_id", "suggested_theme_id"),
        [(5, 2), (6, 3), (7, 4), (10, None)],
    )
