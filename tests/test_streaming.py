"""Tests for streaming queries with late data, restarts and replayed micro-batches."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clearshelf import Tables
from clearshelf.jobs import JOBS
from clearshelf.plans.inputs import load_license_degrees
from clearshelf.streaming import citations, deliveries
from clearshelf.streaming.landing import read_landing_stream
from tests.awkward import START, article, make_permissions_xml
from tests.brute_force import metadata
from tests.support import assert_same_rows, write_table, write_tables


class LandingDirectory:
    """A streaming source directory that tests populate one Parquet file at a time."""

    def __init__(self, spark, folder: Path, name: str):
        self.folder, self.name = folder / name, name
        self.folder.mkdir()
        self.stream = read_landing_stream(spark, str(self.folder), name)

    def receive(self, *rows) -> None:
        write_table(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet", self.name, rows
        )


def process_available_and_read(table):
    table.start().awaitTermination()
    return table.read()


def inject_failure_after_commit(table, monkeypatch) -> None:
    """Fail between the table commit and Spark's checkpoint commit, so the batch is replayed on restart."""
    original_commit = table.commit_batch

    def commit_and_fail(batch_df, batch_id):
        original_commit(batch_df, batch_id)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(table, "commit_batch", commit_and_fail)
        process_available_and_read(table)


def make_delivery_row(file_id, link=None, name="a.xml", title="T"):
    return (
        file_id,
        "sci",
        "shelf",
        name,
        article(f"<article-title>{title}</article-title>{make_permissions_xml(link)}"),
    )


def make_citation_row(citation_id, offset_days, is_open="no"):
    event_time = None if offset_days is None else START + timedelta(days=offset_days)
    return (
        citation_id,
        "xa;north",
        "act",
        "2020",
        "1",
        1,
        is_open,
        None,
        "obligation",
        None,
        None,
        None,
        event_time,
    )


def make_law_row(line_id, offset_days):
    return (
        line_id,
        "xa",
        "act",
        "2020",
        "1",
        "by/4.0",
        None,
        None,
        None,
        START + timedelta(days=offset_days),
    )


def test_document_upsert_handles_out_of_order_files_replay_and_compaction(
    spark, odd, tmp_path, monkeypatch
):
    source = LandingDirectory(spark, tmp_path, "xml_files")
    table = deliveries.maintain_documents(
        source.stream, Tables(spark, odd.folder), f"{tmp_path}/out"
    )
    files = [
        vars(file) for file in sorted(odd.xml_files, key=lambda file: -file.file_id)
    ]
    assert table.read().isEmpty()
    source.receive(*files[:70])
    inject_failure_after_commit(table, monkeypatch)
    source.receive(*files[70:150])
    process_available_and_read(table)
    table.rewrite_share = 100
    source.receive(*files[150:])
    process_available_and_read(table)
    assert ["whole" in batch for _, batch in table.batches.newest_first()] == [
        False,
        True,
        False,
    ]
    latest_files = metadata.get_latest_valid_files(odd)
    expected = [
        (pid, file_id, count, latest_files[pid].body)
        for pid, file_id, *_, count in metadata.stream_doc_upsert(odd)
    ]
    assert_same_rows(
        table.read().select("repos_pid", "file_id", "versions", "xcontent"), expected
    )
    rejected = [
        (file.file_id, file.reason)
        for file in metadata.validate_files(odd)
        if file.reason
    ]
    assert_same_rows(table.quarantine().select("file_id", "reason"), rejected)


def test_files_without_timestamp_are_quarantined(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "xml_files")
    table = deliveries.maintain_daily_counts(source.stream, f"{tmp_path}/out")
    source.receive(
        (1, "sci", "shelf", "a", "<a/>", START), (2, "sci", "shelf", "b", "<a/>", None)
    )
    process_available_and_read(table)
    source.receive((3, "sci", "shelf", "c", "é", START - timedelta(hours=23)))
    assert_same_rows(
        process_available_and_read(table).drop("undated_file", "reason"),
        [("shelf", START.date(), 2, 0, 1, 6)],
    )
    assert_same_rows(
        table.quarantine().select("undated_file.file_id", "reason"), [(2, "no_time")]
    )


def test_license_alerts_are_deduplicated_by_content(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path, "xml_files")
    table = deliveries.maintain_license_alerts(source.stream, f"{tmp_path}/out")
    source.receive(make_delivery_row(1), make_delivery_row(2))
    assert process_available_and_read(table).count() == 1
    source.receive(
        make_delivery_row(3),
        make_delivery_row(4, title="Revised"),
        make_delivery_row(5, "by/4.0"),
    )
    assert_same_rows(
        process_available_and_read(table).select("title"), [("T",), ("Revised",)]
    )


def test_license_change_is_retracted_when_late_data_cancels_it(spark, odd, tmp_path):
    source = LandingDirectory(spark, tmp_path, "xml_files")
    table = deliveries.maintain_license_changes(
        source.stream,
        load_license_degrees(Tables(spark, odd.folder)),
        f"{tmp_path}/out",
    )
    source.receive(make_delivery_row(5, "by/4.0"), make_delivery_row(6, "by-nc/4.0"))
    assert_same_rows(
        process_available_and_read(table),
        [("a", 5, 6, "by/4.0", "by-nc/4.0", "less_open")],
    )
    source.receive(make_delivery_row(1, "by-nc/4.0"))
    assert process_available_and_read(table).where("direction IS NOT NULL").isEmpty()


def test_citations_are_counted_once_with_disk_backed_state_and_batch_replay(
    spark, tmp_path, monkeypatch
):
    source = LandingDirectory(spark, tmp_path, "citations")
    table = citations.maintain_blocked_laws(source.stream, f"{tmp_path}/out")
    original_conf = spark.conf.getAll
    source.receive(
        make_citation_row(1, 400),
        make_citation_row(2, None),
        make_citation_row(3, 0, "yes"),
    )
    inject_failure_after_commit(table, monkeypatch)
    source.receive(make_citation_row(1, 400), make_citation_row(4, -400))
    expected = [("xa:act:2020:1", 4, 3, True, START - timedelta(days=400))]
    assert_same_rows(process_available_and_read(table), expected)
    assert spark.conf.getAll == original_conf


def test_stream_join_matches_late_data_on_either_side(spark, tmp_path, monkeypatch):
    citation_source = LandingDirectory(spark, tmp_path, "citations")
    law_source = LandingDirectory(spark, tmp_path, "law_docs")
    table = citations.maintain_law_matches(
        citation_source.stream, law_source.stream, f"{tmp_path}/out"
    )
    citation_source.receive(make_citation_row(1, 0), make_citation_row(2, None))
    law_source.receive(make_law_row(10, 300), make_law_row(11, 1))
    inject_failure_after_commit(table, monkeypatch)
    law_source.receive(
        make_law_row(12, -7), make_law_row(13, 7), make_law_row(14, 7.001)
    )
    process_available_and_read(table)
    citation_source.receive(
        make_citation_row(1, 0), make_citation_row(3, 293), make_citation_row(3, 293)
    )
    assert_same_rows(
        process_available_and_read(table).select("citation_id", "line_id"),
        [(1, 11), (1, 12), (1, 13), (3, 10)],
    )


def test_stream_join_with_hot_key_prunes_and_compacts_time_partitions(spark, tmp_path):
    citation_source = LandingDirectory(spark, tmp_path, "citations")
    law_source = LandingDirectory(spark, tmp_path, "law_docs")
    table = citations.maintain_law_matches(
        citation_source.stream, law_source.stream, f"{tmp_path}/out"
    )
    table.max_slot_folders = 2
    law_source.receive(
        make_law_row(-1, -20_000), *[make_law_row(line_id, 1) for line_id in range(600)]
    )
    process_available_and_read(table)
    [oldest_partition_dir] = table.slot_folders()[min(table.slot_folders())]
    for file in Path(table.batches.root, oldest_partition_dir).glob("*.parquet"):
        file.write_text("spoiled by the test, so that reading it would fail")
    for start_id in (0, 600):
        citation_source.receive(
            *[
                make_citation_row(citation_id, 1)
                for citation_id in range(start_id, start_id + 700)
            ]
        )
        matches_df = process_available_and_read(table)
    assert matches_df.count() == matches_df.distinct().count() == 600 * 1_300
    assert [len(folders) for folders in table.slot_folders().values()] == [1, 1]


def test_multi_batch_backfill_is_idempotent_and_rejects_changed_input(
    spark, odd, tmp_path
):
    for _ in range(2):
        assert_same_rows(
            JOBS["stream_load_counts"](spark, odd.folder, str(tmp_path)),
            metadata.stream_load_counts(odd),
        )
        assert len(list(tmp_path.glob("batches/v*"))) == 3
    changed_data = write_tables(
        tmp_path / "other", xml_files=[*map(vars, odd.xml_files), make_delivery_row(7)]
    )
    with pytest.raises(ValueError, match="put new files into"):
        JOBS["stream_load_counts"](spark, changed_data.folder, str(tmp_path))
