"""Integration tests that run the jobs and the corpus pipeline on Parquet tables."""

import zlib
from collections import Counter
from hashlib import sha256
from statistics import fmean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clearshelf import Tables, cli
from clearshelf.jobs import discover_jobs
from clearshelf.llm import queries, queries_sql
from tests.llm import test_near_dedup, test_suffix_dedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lowercase_ascii,
    collect_sorted_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, to_row_tuples


def read_input_table(dataset, name):
    return pq.read_table(f"{dataset.folder}/{name}.parquet")


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def run_sql(dataset, statement):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{dataset.folder}/{name}.parquet'"
        )
    folds = [
        (doc_id, assign_fold(doc_id, 10) == 0)
        for doc_id in read_input_table(dataset, "documents")["doc_id"].to_pylist()
    ]
    connection.execute(
        f"CREATE VIEW folds(doc_id, held_out) AS VALUES {', '.join(map(str, folds))}"
    )
    return pa.table(connection.sql(statement))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            queries.exact_dedup, queries_sql.EXACT_DEDUP_SQL, id="exact copies"
        ),
        pytest.param(
            queries.minhash_dedup, queries_sql.MINHASH_DEDUP_SQL, id="near copies"
        ),
        pytest.param(
            queries.warc_revisits, queries_sql.WARC_REVISITS_SQL, id="revisits"
        ),
    ],
)
def test_job_matches_reference_sql(spark, sample, job, statement):
    actual_df = job(spark, sample.folder)
    expected = run_sql(sample, statement)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, to_row_tuples(expected))


def test_ngram_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    actual_df = queries.lm_scoring(spark, sample.folder)
    expected = run_sql(sample, queries_sql.UNIGRAM_BASELINE_SQL)
    assert_same_rows(actual_df.select(expected.column_names), to_row_tuples(expected))
    assert (
        actual_df.where("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )


def test_suffix_dedup_matches_brute_force(spark, sample):
    reference_rows = test_suffix_dedup.brute_force_suffix_dedup(
        to_row_tuples(read_input_table(sample, "documents").select(["doc_id", "text"])),
        50,
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_rows
    ]
    assert_same_rows(queries.suffix_dedup(spark, sample.folder), expected)


def test_language_id_accuracy_on_held_out_documents(spark, sample):
    true_languages = dict(
        to_row_tuples(read_input_table(sample, "documents").select(["doc_id", "lang"]))
    )
    rows = queries.language_id(spark, sample.folder).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, assign_fold(doc_id, 3) == 1) for doc_id in true_languages],
    )
    assert (
        fmean(
            row.lang_pred == true_languages[row.doc_id] for row in rows if row.held_out
        )
        >= 0.97
    )


def test_quality_classifier_accuracy_on_held_out_documents(spark, sample):
    true_labels = dict(
        to_row_tuples(read_input_table(sample, "labels").select(["doc_id", "quality"]))
    )
    rows = queries.quality_classifier(spark, sample.folder).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    assert (
        fmean(
            row.predicted == true_labels[row.doc_id]
            for row in rows
            if row.held_out and row.doc_id in true_labels
        )
        >= 0.97
    )


def test_tokenization_encodes_each_text_once_without_shuffle(spark, sample):
    plan = get_physical_plan(queries.sentencepiece_tokens(spark, sample.folder))
    assert plan.count("in_slices(") == 1 and "Exchange" not in plan


def test_cli_writes_source_mix_plan(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        ["source_mix", sample.folder, "--weights", "[1]", "--result", f"{tmp_path}/r"],
        discover_jobs(queries),
    )
    plan = pq.read_table(tmp_path / "r").to_pandas()
    assert len(plan) == len(read_input_table(sample, "documents"))
    assert plan["taken"].sum() == pytest.approx(plan["size"].sum(), rel=0.02)


def test_each_stage_processes_previous_stage_output(spark, sample, tmp_path):
    tokens_df = corpus_pipeline.run(spark, sample.folder, f"{tmp_path}/out")
    stage_dfs = [
        Tables(spark, f"{tmp_path}/out").written(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == read_input_table(sample, "documents").column_names
        for df in stage_dfs
    )
    quality_filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_dfs
    )

    labels = to_row_tuples(
        read_input_table(sample, "labels").select(["doc_id", "quality"])
    )
    assert (
        fmean(
            (doc_id in dict(quality_filtered)) == quality for doc_id, quality in labels
        )
        >= 0.99
    )
    assert set(exact_deduped) == set(
        {
            lowercase_ascii(text): (doc_id, text)
            for doc_id, text in sorted(quality_filtered)
        }.values()
    )
    assert set(dict(near_deduped)) == {
        doc_id
        for doc_id, *_, is_retained in test_near_dedup.brute_force_near_dedup(
            exact_deduped, 5
        )
        if is_retained
    }
    assert (
        len(quality_filtered) > len(exact_deduped) > len(near_deduped) > len(set(mixed))
    )
    assert set(mixed) <= set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert_same_rows(
        tokens_df.select("doc_id", "lossless"), [(doc_id, True) for doc_id, _ in mixed]
    )


@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS * 2], ids=["no rows", "odd rows"]
)
@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_returns_only_unmodified_input_rows(spark, sample, stage, texts):
    rows = [
        (-1 - i % 9 if i % 4 else None, text, [None, "s"][i % 2])
        for i, text in enumerate(texts)
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, rows + rows[:5], "source string")
    )
    result_df = stage(spark, docs_df, sample.folder)
    output_rows = set(collect_sorted_rows(result_df))
    assert result_df.columns == docs_df.columns
    assert output_rows <= set(collect_sorted_rows(docs_df)) and bool(
        output_rows
    ) == bool(texts)
