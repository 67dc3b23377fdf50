"""Tests for CSV and directory tree sources, and for job output directories."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from clearshelf import Tables, Versions
from clearshelf.jobs import JOBS
from clearshelf.plans.catalog import register_views
from clearshelf.plans.files_sql import XML_CORPUS_SCAN_SQL
from clearshelf.sources import storage
from clearshelf.sources.csv_files import read_csv_records
from clearshelf.sources.folders import read_xml_tree, atomic_write, write_xml_tree
from clearshelf.sources.standard_dtds import STANDARD_DTDS
from clearshelf.sources.storage import get_shared_folder
from tests import awkward
from tests.support import assert_same_rows, to_row_tuples, write_tables

# Synthetic input files sorted by path, with names that file systems or Spark are likely to mishandle.
FILES = [
    (1, "law", "lex:xa", "act:2020:1.xml", "<!DOCTYPE act-v1>\r\n<act/>"),
    (2, "sci", "dépôt one", ".hidden.gz", "<a>𝛼</a>"),
    (3, "sci", "dépôt one", "_50%25 [a]*.xml", ""),
    (4, "sci", "dépôt one", "same.xml", "<a>first</a>"),
    (5, "sci", "shelf", "n" * 255, "<a>"),
    (
        6,
        "sci",
        "shelf",
        "same.XML",
        "<!DOCTYPE article-v1>"
        + awkward.article(awkward.make_permissions_xml("by/4.0")),
    ),
]


def put(path: Path, content: str | bytes | None) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        content if isinstance(content, bytes) else (content or "").encode()
    )


def test_directory_tree_and_table_sources_return_same_rows(spark, tmp_path, caplog):
    table_source = write_tables(
        tmp_path / "table", **awkward.make_registries(), xml_files=FILES
    )
    tree_source = write_tables(
        tmp_path / "a tree", **awkward.make_registries(), xml_files=None
    )
    for _, *path_parts, text in FILES:
        put(Path(tree_source.folder, "xml_files", *path_parts), text)
    for ignored_path in ("notes.txt", "sci/notes.txt", "sci/shelf/deeper/x.xml"):
        put(Path(tree_source.folder, "xml_files", ignored_path), "<a/>")
    for source in (table_source, tree_source):
        assert_same_rows(
            JOBS["xml_corpus_scan"](spark, source.folder),
            to_row_tuples(table_source.sql(XML_CORPUS_SCAN_SQL)),
        )
    assert_same_rows(
        JOBS["xml_corpus_load"](spark, tree_source.folder),
        JOBS["xml_corpus_load"](spark, table_source.folder),
    )
    assert "3 entries" in caplog.text
    assert Tables(spark, tree_source.folder).size("xml_files") == sum(
        len(file[-1].encode()) for file in FILES
    )


def test_corpus_scan_with_unpack_matches_reference_sql(spark, odd):
    assert_same_rows(
        JOBS["xml_corpus_scan"](spark, odd.folder, unpack=True),
        to_row_tuples(odd.sql(XML_CORPUS_SCAN_SQL)),
    )


def test_non_utf8_file_is_rejected_as_malformed(spark, tmp_path):
    put(tmp_path / "xml_files/sci/shelf/old.xml", "<a>é</a>".encode("latin-1"))
    assert_same_rows(
        JOBS["xml_validate"](spark, str(tmp_path)),
        [(1, "malformed", None, "not UTF-8")],
    )


def test_write_xml_tree_only_writes_inside_new_directory(spark, tmp_path):
    schema = "file_id bigint, domain_dir string, repo_label string, file_name string, file_text string"
    write_xml_tree(spark.createDataFrame(FILES, schema), f"{tmp_path}/tree")
    assert_same_rows(
        read_xml_tree(spark, f"{tmp_path}/tree").drop("modified_at"), FILES
    )
    with pytest.raises(FileExistsError):
        write_xml_tree(spark.createDataFrame(FILES, schema), f"{tmp_path}/tree")
    with pytest.raises((PySparkException, Py4JJavaError), match="not a file path"):
        write_xml_tree(
            spark.createDataFrame([(1, "..", "outside", "x.xml", "")], schema),
            f"{tmp_path}/other",
        )
    assert not (tmp_path / "outside").exists()


def test_atomic_write_publishes_file_only_on_success(tmp_path):
    with pytest.raises(OSError), atomic_write(f"file:{tmp_path}", "a") as stream:
        stream.write(b"half")
        raise OSError("stopped by the test")
    assert not (tmp_path / "a").exists()
    for _ in range(2):
        with atomic_write(f"file:{tmp_path}", "a") as stream:
            stream.write(b"whole")
    assert (tmp_path / "a").read_text() == "whole"


def test_csv_load_preserves_file_order_and_quarantines_ragged_records(spark, tmp_path):
    write_tables(tmp_path, **awkward.make_registries(), law_docs=None)
    header = "country,doc-type,doc-year,doc-code,license,licenseMode\r\n"
    put(
        tmp_path / "law_docs.csv/1.csv",
        header + 'xa,act,2020,007,old,\r\n\r\nxa,act\r\nxa,act,2020,," a,""b""",x\r\n',
    )
    put(
        tmp_path / "law_docs.csv/2.csv",
        header + 'xb,act,2020,007,"two\nlines",\r\n,,,,,\r\nxa,act,1,2,3,4,5\r\n',
    )
    loaded_df = JOBS["law_docs_load"](spark, str(tmp_path), f"{tmp_path}/out").drop(
        "url_html", "url_pdf"
    )
    expected = [
        ("act:2020:", 3, "lex:xa", ' a,"b"', "x", 1),
        ("act:2020:007", 4, "lex:xb", "two\nlines", "", 2),
    ]
    assert_same_rows(loaded_df, [*expected, ("::", 5, "lex:", "", "", 1)])
    ragged_df = Tables(spark, f"{tmp_path}/out").written("ragged_records")
    assert sorted(row.record.strip() for row in ragged_df.collect()) == [
        "xa,act",
        "xa,act,1,2,3,4,5",
    ]


def test_non_multiline_csv_splits_into_partitions_and_preserves_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.clearshelf.csv.lineBreaks", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    put(
        tmp_path / "law_docs.csv",
        "country,doc-code\n"
        + "".join(f'xa,"{line_id}"\n' for line_id in range(1, 3_000)),
    )
    assert (
        read_csv_records(session, f"{tmp_path}/law_docs.csv").rdd.getNumPartitions() > 4
    )
    lines_df = Tables(session, str(tmp_path))["law_docs"].select("line_id", "doc_code")
    assert_same_rows(lines_df, [(line_id, str(line_id)) for line_id in range(1, 3_000)])


def test_catalog_reloads_from_csv_files_and_directories(spark, tmp_path):
    csv_tables = {
        "dtds": [["dtd_id", "dtd_label"], [1, "article-v1"], [4, "act-v1"]],
        "repositories": [
            ["repo-label", "repo-name"],
            ["shelf", "S"],
            ["lex:xa", "L"],
            ["dépôt one", "D"],
        ],
        "license_families": [["fam_name", "fam_info"], ["by", '{"reuse": 4}']],
        "license_feed": [
            ["id_label", "lic_name", "fam_name"],
            ["by", "BY", "by"],
            ["by", "BY", ""],
            ["short"],
        ],
        "xpath_rules": [
            ["jkey", "transducer", "xpath_str"],
            ["kind", 2, "/*/@article-type"],
        ],
        "law_docs": [
            ["country", "doc-type", "doc-year", "doc-code"],
            ["xa", "act", 2020, 1],
            ["xa", "act", 2020, 2],
        ],
    }
    for name, rows in csv_tables.items():
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(rows)
    for _, *path_parts, text in FILES:
        put(Path(tmp_path, "xml_files", *path_parts), text)
    counts_df = JOBS["catalog_reload"](spark, str(tmp_path), f"{tmp_path}/out").drop(
        "source"
    )
    expected = [
        (1, 0, 0, 1),
        (3, 1, 1, 1),
        (1, 0, 0, 1),
        (3, 0, 0, 3),
        (2, 0, 1, 1),
        (6, 2, 1, 3),
    ]
    assert_same_rows(counts_df, [(step, *row) for step, row in enumerate(expected, 1)])
    metadata_df = (
        Tables(spark, f"{tmp_path}/out")["docs"]
        .where("kx IS NOT NULL")
        .select("repos_pid", "kx")
    )
    assert_same_rows(metadata_df, [("same", '{"kind":"research-article"}')])


def test_initial_catalog_load_defaults_to_standard_dtds(spark, tmp_path):
    files = [
        (
            1,
            "sci",
            "shelf",
            "a.xml",
            f"<!DOCTYPE {STANDARD_DTDS[0][5]}>{awkward.article()}",
        )
    ]
    data = write_tables(
        tmp_path / "in", **awkward.make_registries() | {"dtds": None}, xml_files=files
    )
    JOBS["catalog_reload"](spark, data.folder, f"{tmp_path}/out")
    register_views(Tables(spark, f"{tmp_path}/out"), "docs", "dtds", "licenses")
    docs_df = spark.sql(
        "SELECT dtd_label, get_json_object(kx, '$.article_type') FROM docs JOIN dtds USING (dtd_id)"
    )
    assert_same_rows(docs_df, [("jats-v1.0", "research-article")])
    assert spark.sql("SELECT * FROM licenses").count()


def test_missing_columns_use_default_values(spark, tmp_path):
    write_tables(tmp_path, **awkward.make_registries())
    for name, column, default in [
        ("xpath_rules", "jkey_group", "1"),
        ("license_feed", "id_version", ""),
    ]:
        path = tmp_path / f"{name}.parquet"
        pq.write_table(pq.read_table(path).drop_columns(column), path)
        assert_same_rows(
            Tables(spark, str(tmp_path))[name].select(column).distinct(), [(default,)]
        )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="docs"):
        JOBS["xpath_first"](spark, str(tmp_path))


def test_only_committed_versions_are_visible(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    assert versions.latest() is None
    for row_count in (1, 2):
        with versions.commit() as output:
            output.write("numbers", spark.range(row_count))
            assert versions.next_number() == row_count - 1
    put(tmp_path / "v000007-dead/table=numbers/part-0", "half written")
    assert [number for number, _ in versions.newest_first()] == [1, 0]
    assert Tables(spark, str(tmp_path)).written("numbers").count() == 2


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_storage_check_accepts_mounted_directory_and_cleans_up(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    storage.require_shared_storage(spark, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_cluster_rejects_directory_not_visible_to_executors(
    spark, tmp_path, monkeypatch
):
    original_read_text = type(spark.read).text

    def delete_after_listing(reader, paths):
        df = original_read_text(reader, paths)
        storage.Location(spark, paths[0]).discard()
        return df

    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(type(spark.read), "text", delete_after_listing)
    with pytest.raises(RuntimeError, match="not mounted"):
        storage.create_folder(spark, f"file:{tmp_path}/tree")
    with pytest.raises(RuntimeError, match="not mounted"), Versions(
        spark, f"{tmp_path}/catalogue"
    ).commit():
        pass
