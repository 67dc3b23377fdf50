"""Compare every job that has an exact result with a reference implementation in SQL or plain Python."""

import pytest

from clearshelf.jobs import JOBS
from clearshelf.plans import (
    catalog_sql,
    coherence_sql,
    files_sql,
    integrity_sql,
    licensing_sql,
    loading_sql,
    metadata_sql,
    registries_sql,
)
from clearshelf.streaming import citations_sql
from tests.brute_force import laws, licensing, metadata, packages
from tests.support import assert_same_rows, to_row_tuples

SQL_MODULES = [
    catalog_sql,
    coherence_sql,
    files_sql,
    integrity_sql,
    licensing_sql,
    loading_sql,
    metadata_sql,
]
SQL_STATEMENTS = {
    name: getattr(module, f"{name.upper()}_SQL")
    for module in [*SQL_MODULES, registries_sql, citations_sql]
    for name in JOBS
    if hasattr(module, f"{name.upper()}_SQL")
}
BRUTE_FORCE_FUNCTIONS = {
    name: getattr(module, name)
    for module in (metadata, packages, licensing, laws)
    for name in JOBS
    if hasattr(module, name)
}

# Columns that can legitimately differ between implementations. Other tests check their invariants.
IGNORED_COLUMNS = {
    "doc_upsert": ["doc_id"],
    "xml_validate": ["problem"],
    "research_abstracts": ["abstract_xml"],
    "missing_license_audit": ["license_xml"],
    "xpath_fragment": ["fragment"],
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql_reference(result_of, data, name):
    actual = result_of(name, data).table
    expected = data.sql(SQL_STATEMENTS[name])
    assert expected.num_rows and actual.column_names == expected.column_names
    assert_same_rows(to_row_tuples(actual), to_row_tuples(expected))


@pytest.mark.parametrize("name", BRUTE_FORCE_FUNCTIONS)
def test_job_matches_brute_force_reference(result_of, data, name):
    actual = result_of(name, data).table
    expected = list(BRUTE_FORCE_FUNCTIONS[name](data))
    assert expected
    assert_same_rows(
        to_row_tuples(actual.drop_columns(IGNORED_COLUMNS.get(name, []))), expected
    )
