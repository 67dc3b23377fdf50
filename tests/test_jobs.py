"""Tests for the CLI and for behavior shared by all jobs."""

import pytest

from clearshelf import Tables, cli
from clearshelf.jobs import JOBS
from tests.support import assert_same_rows, write_tables

# These reports return a fixed set of rows, even for empty input.
EMPTY_INPUT_ROW_COUNTS = {"catalog_reload": 6, "column_check": 18}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(result_of, empty, name):
    plan, table = result_of(name, empty)
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoop", "BatchEvalPython")
    )
    assert table.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_cli_passes_options_and_chains_jobs(spark, odd, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "xml_corpus_load",
            odd.folder,
            "--output-dir",
            f"{tmp_path}/out",
            "--run-time",
            "2030-01-01",
        ]
    )
    assert "repos_pid" in capsys.readouterr().out
    docs_df = Tables(spark, f"{tmp_path}/out")["docs"]
    assert_same_rows(
        docs_df.selectExpr("unix_seconds(info_modified)").distinct(), [(1_893_456_000,)]
    )
    options = [
        "--path",
        "/x:a",
        "--bindings",
        '{"x": "u"}',
        "--result",
        f"{tmp_path}/r",
    ]
    cli.main(["xpath_all", f"{tmp_path}/out", *options])
    assert (
        spark.read.parquet(f"{tmp_path}/r").where("value = ''").count()
        == docs_df.count()
    )


def test_cli_help_lists_all_jobs():
    assert all(name in cli.build_parser().format_help() for name in JOBS)
