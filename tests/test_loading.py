"""Tests for the load jobs: outputs, idempotency and failure recovery."""

import json
from pathlib import Path

import pytest
from pyspark import TaskContext

from clearshelf import Tables, Versions
from clearshelf.jobs import JOBS
from clearshelf.operators import joins
from clearshelf.plans import loading_sql, registries_sql
from clearshelf.plans.inputs import load_license_degrees
from clearshelf.plans.resumable import BatchedLoad
from tests import awkward
from tests.brute_force import metadata
from tests.brute_force.basics import public_id
from tests.support import assert_same_rows, to_row_tuples, write_table, write_tables


def run_and_read_latest_tables(spark, job, data_dir, output_dir, **options) -> Tables:
    JOBS[job](spark, str(data_dir), str(output_dir), **options)
    return Versions(spark, str(output_dir)).latest()


def compute_reload_counts(data):
    """Yield the expected counts of rows read, rejected and stored for each reload step."""
    family_statuses = [
        row[1] for row in to_row_tuples(data.sql(registries_sql.FAMILY_DEGREES_SQL))
    ]
    rule_statuses = [
        row[1] for row in to_row_tuples(data.sql(registries_sql.RULE_LOAD_SQL))
    ]
    family_by_line_id = {
        row[0]: row[3]
        for row in to_row_tuples(data.sql(registries_sql.RESOLVE_FAMILY_SQL))
    }
    invalid_license_count = sum(
        None in (row.id_label, row.lic_name)
        or max(len(row.id_label), len(row.id_version or ""), len(row.lic_name) / 2) > 32
        or family_by_line_id[row.line_id] == "unknown"
        for row in data.license_feed
    )
    law_counts = {
        row[0]: row[-1]
        for row in to_row_tuples(data.sql(loading_sql.LAW_DOCS_LOAD_SQL))
    }
    latest_files = metadata.get_latest_valid_files(data)
    counts_by_source = {
        "license_families": (
            family_statuses.count("invalid"),
            len(family_statuses) - family_statuses.count("invalid"),
        ),
        "license_feed": (
            invalid_license_count,
            data.sql(registries_sql.LICENSE_UPSERT_SQL).num_rows,
        ),
        "xpath_rules": (
            len(rule_statuses) - rule_statuses.count("loaded"),
            rule_statuses.count("loaded"),
        ),
        "repositories": (0, len(data.repositories)),
        "law_docs": (
            len(data.law_docs) - sum(law_counts.values()),
            len(set(law_counts) - set(latest_files)),
        ),
        "xml_files": (
            sum(bool(file.reason) for file in metadata.validate_files(data)),
            len(latest_files),
        ),
    }
    for step, (source, (rejected_count, stored_count)) in enumerate(
        counts_by_source.items(), 1
    ):
        read_count = len(getattr(data, source))
        yield step, source, read_count, rejected_count, read_count - rejected_count - stored_count, stored_count


def test_reload_row_counts_reconcile(spark, data):
    assert_same_rows(
        JOBS["catalog_reload"](spark, data.folder), compute_reload_counts(data)
    )


def test_reload_overwrites_all_but_dtds_and_prefers_files_over_law_docs(
    spark, odd, tmp_path
):
    JOBS["catalog_reload"](spark, odd.folder, str(tmp_path / "out"))
    new_data = write_tables(
        tmp_path / "in",
        **awkward.make_registries() | {"dtds": None},
        law_docs=[(90, "xa", "act", "2020", "1"), (91, "xa", "act", "2020", "2")],
        xml_files=[(1, "law", "lex:xb", "act:2020:1.xml", "<!DOCTYPE act-v1><act/>")],
    )
    counts_df = JOBS["catalog_reload"](spark, new_data.folder, str(tmp_path / "out"))
    assert_same_rows(
        counts_df.where("step > 4"),
        [(5, "law_docs", 2, 0, 1, 1), (6, "xml_files", 1, 0, 0, 1)],
    )
    catalog = Tables(spark, str(tmp_path / "out"))
    docs_df = catalog["docs"].select(
        "doc_id", "repos_pid", "repo_label", "dtd_id", "xcontent"
    )
    assert_same_rows(
        docs_df,
        [
            (3, "act:2020:1", "lex:xb", 4, "<act/>"),
            (2, "act:2020:2", "lex:xa", None, None),
        ],
    )
    assert_same_rows(catalog["dtds"], awkward.DTDS)


def test_rejected_files_are_quarantined_with_reason(spark, odd, tmp_path):
    output = run_and_read_latest_tables(spark, "xml_corpus_load", odd.folder, tmp_path)
    expected = [
        (file.file_id, file.reason)
        for file in metadata.validate_files(odd)
        if file.reason
    ]
    assert {reason for _, reason in expected} == {
        "empty",
        "malformed",
        "unknown_repo",
        "unknown_dtd",
    }
    assert_same_rows(output.written("quarantine").select("file_id", "reason"), expected)
    stored_docs = {
        doc.repos_pid: (doc.xcontent, json.loads(doc.kx or "{}"))
        for doc in output["docs"].collect()
    }
    assert stored_docs == {
        pid: (file.body, file.values)
        for pid, file in metadata.get_latest_valid_files(odd).items()
    }


@pytest.mark.parametrize("job", ["doc_upsert", "law_docs_upsert"])
def test_upsert_preserves_ids_and_is_idempotent(spark, odd, tmp_path, job):
    merged_df = run_and_read_latest_tables(spark, job, odd.folder, tmp_path / "out")[
        "docs"
    ]
    ids_before = {doc.repos_pid: doc.doc_id for doc in odd.docs}
    ids_after = dict(merged_df.select("repos_pid", "doc_id").collect())
    assert len(set(ids_after.values())) == merged_df.count() > len(ids_before)
    assert all(
        (
            doc_id == ids_before[pid]
            if pid in ids_before
            else doc_id > max(ids_before.values())
        )
        for pid, doc_id in ids_after.items()
    )
    rerun_df = JOBS[job](spark, [f"{tmp_path}/out", odd.folder], f"{tmp_path}/out")
    assert rerun_df.where("action = 'inserted'").isEmpty()
    assert_same_rows(Tables(spark, f"{tmp_path}/out")["docs"], merged_df)


def test_new_doc_ids_are_consecutive_for_sparse_file_ids(spark, tmp_path):
    files = [
        (file_id, "sci", "shelf", f"{file_id}.xml", "<a/>")
        for file_id in (-(2**62), 0, 2**62)
    ]
    data = write_tables(
        tmp_path,
        **awkward.make_registries(),
        docs=[(2**62, "shelf", 1, "old")],
        xml_files=files,
    )
    assert_same_rows(
        JOBS["doc_upsert"](spark, data.folder).select("doc_id"),
        [(2**62 + offset,) for offset in range(4)],
    )


def test_upsert_without_broadcast_keys_writes_each_body_once(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "BITMAP_WORDS", 2)
    assert_same_rows(
        JOBS["doc_upsert"](spark, odd.folder, str(tmp_path)).drop("doc_id"),
        metadata.doc_upsert(odd),
    )
    assert {table_dir.name for table_dir in tmp_path.glob("*/table=*")} == {
        "table=docs",
        "table=changes",
        "table=quarantine",
    }


def test_cached_audits_match_uncached_audits_after_refresh(spark, odd, tmp_path):
    JOBS["metadata_refresh"](spark, odd.folder, str(tmp_path))
    for job in ("doc_listing", "research_abstracts", "missing_license_audit"):
        assert_same_rows(
            JOBS[job](spark, str(tmp_path), cached=True), JOBS[job](spark, odd.folder)
        )
    audit_output = run_and_read_latest_tables(
        spark, "stored_cache_audit", tmp_path, tmp_path / "audit", merge=False
    )
    assert "docs" not in audit_output
    expected_df = JOBS["missing_license_audit"](spark, odd.folder).select(
        "doc_id", "license_xml"
    )
    assert_same_rows(
        audit_output.written("review_list").select("doc_id", "xml"), expected_df
    )


def test_interrupted_upsert_rolls_back_to_previous_version(
    spark, odd, tmp_path, monkeypatch
):
    previous_version = run_and_read_latest_tables(
        spark, "law_docs_upsert", odd.folder, tmp_path
    )

    def raise_interrupt(*_args, **_kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Tables, "extend", raise_interrupt)
        JOBS["law_docs_upsert"](spark, odd.folder, str(tmp_path))
    assert list(tmp_path.iterdir()) == [Path(previous_version.folder)]
    assert_same_rows(
        run_and_read_latest_tables(spark, "law_docs_upsert", odd.folder, tmp_path)[
            "docs"
        ],
        previous_version["docs"],
    )


def test_task_retries_do_not_lose_or_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stopped by the test")

    df = spark.range(0, 100_000, numPartitions=2).selectExpr(
        "id", "if(id % 10 = 0, 'bad', NULL) AS reason"
    )
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    with Versions(spark, str(tmp_path)).commit() as output:
        accepted_df, rejected_df = output.write_screened("numbers", flaky_df)
    assert (
        accepted_df.count(),
        accepted_df.distinct().count(),
        rejected_df.count(),
    ) == (90_000, 90_000, 10_000)


def test_resumed_load_reuses_committed_batches_and_ignores_uncommitted_ones(
    spark, odd, tmp_path
):
    assert not BatchedLoad(Tables(spark, odd.folder), str(tmp_path)).advance(
        max_batches=1
    )
    [committed_dir] = tmp_path.glob("batches/v000001-*")
    # Simulate a killed process by leaving rows in an uncommitted batch directory.
    Tables(spark, f"{tmp_path}/batches/v000002-dead").write(
        "docs", Tables(spark, str(committed_dir)).written("docs")
    )
    counts_df = BatchedLoad(Tables(spark, odd.folder), str(tmp_path)).finish()
    assert list(tmp_path.glob("batches/v000001-*")) == [committed_dir]
    assert_same_rows(counts_df, metadata.corpus_load_resume(odd))
    uninterrupted_output = run_and_read_latest_tables(
        spark, "xml_corpus_load", odd.folder, tmp_path / "unbroken"
    )
    assert_same_rows(Tables(spark, str(tmp_path))["docs"], uninterrupted_output["docs"])


def test_resume_rejects_different_input_files(spark, odd, sample, tmp_path):
    BatchedLoad(Tables(spark, odd.folder), str(tmp_path)).advance(max_batches=0)
    with pytest.raises(ValueError, match="other files"):
        BatchedLoad(Tables(spark, sample.folder), str(tmp_path)).advance()


def test_strict_load_stops_at_first_invalid_file_per_directory(spark, sample, tmp_path):
    first_failures = {
        row[:2]: (row[5], row[4])
        for row in metadata.strict_corpus_load(sample)
        if row[6]
    }
    expected_file_ids = {
        public_id(file): file.file_id
        for file in metadata.validate_files(sample)
        if (dir_key := (file.domain_dir, file.repo_label)) not in first_failures
        or (file.file_name, file.file_id) < first_failures[dir_key]
    }
    docs_df = run_and_read_latest_tables(
        spark, "strict_corpus_load", sample.folder, tmp_path
    ).written("docs")
    assert_same_rows(docs_df.select("repos_pid", "file_id"), expected_file_ids.items())
    assert docs_df.where("kx IS NOT NULL").count()


@pytest.mark.parametrize(
    ("first_id", "last_id", "expected"),
    [(None, 1, [1, 2, 3]), (2, None, [2]), (2, 3, [2, 3]), (3, 2, [])],
)
def test_metadata_refresh_id_bounds(spark, tmp_path, first_id, last_id, expected):
    docs = [
        (doc_id, "r", 1, str(doc_id), "<a>new</a>", None, "old") for doc_id in (1, 2, 3)
    ]
    data = write_tables(
        tmp_path / "in",
        dtds=awkward.DTDS,
        xpath_rules=[(1, "1", "k", "0", "/a/text()")],
        docs=docs,
    )
    output = run_and_read_latest_tables(
        spark,
        "metadata_refresh_ids",
        data.folder,
        tmp_path / "out",
        first_id=first_id,
        last_id=last_id,
    )
    assert_same_rows(
        output["docs"],
        [
            (*doc[:6], '{"k":"new"}' if doc[0] in expected else "old", None)
            for doc in docs
        ],
    )


def test_export_partitions_by_repository_and_replaces_previous_export(
    spark, odd, tmp_path
):
    previous_ids = {
        row.doc_id
        for row in JOBS["open_corpus_export"](
            spark, odd.folder, str(tmp_path), threshold=0
        ).collect()
    }
    manifest = JOBS["open_corpus_export"](spark, odd.folder, str(tmp_path)).collect()
    output = Tables(spark, str(tmp_path))
    exported_ids = {row.doc_id for row in manifest}
    expected = [
        (doc.doc_id, doc.xcontent) for doc in odd.docs if doc.doc_id in exported_ids
    ]
    assert_same_rows(output.written("articles").select("doc_id", "xcontent"), expected)
    assert len(list(Path(output.path("articles")).glob("repository=*"))) == len(
        {row.repo_label for row in manifest}
    )
    assert (
        {row.doc_id for row in output.written("withdrawn").collect()}
        == previous_ids - exported_ids
        != set()
    )


def test_package_export_round_trips_arbitrary_text(spark, tmp_path):
    special_strings = [
        "",
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "\x00",
        "\ufeff",
        "𝛼",
        "null",
    ]
    values = [left + right for left in special_strings for right in special_strings] + [
        "x" * 3_000_000
    ]
    docs = [
        (doc_id, value, None, f"{value}{doc_id}", None, value)
        for doc_id, value in enumerate(values)
    ]
    data = write_tables(tmp_path / "in", docs=docs)
    round_trip_df = JOBS["package_export"](spark, data.folder, str(tmp_path / "out"))
    assert_same_rows(
        round_trip_df,
        [
            (f"{value}{doc_id}", value, "", "", value)
            for doc_id, value in enumerate(values)
        ],
    )
    [package_dir] = (tmp_path / "out").iterdir()
    resources = json.loads((package_dir / "datapackage.json").read_text())["resources"]
    assert sorted(package_dir / resource["path"] for resource in resources) == sorted(
        package_dir.glob("data/*.csv")
    )
    fields_with_role = [
        field["name"] for field in resources[0]["schema"]["fields"] if "role" in field
    ]
    assert fields_with_role == ["repo_label", "repos_pid"]
