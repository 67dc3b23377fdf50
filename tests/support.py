"""Test helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path
from types import SimpleNamespace
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from clearshelf.sources.schemas import SCHEMAS


class JobResult(NamedTuple):
    plan: str
    table: pa.Table


class Dataset:
    """A directory of input tables, each exposed as an attribute that returns its rows as SimpleNamespace objects."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    def __getattr__(self, name: str) -> list[SimpleNamespace]:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return _read_rows(f"{self.folder}/{name}.parquet")

    def sql(self, statement: str) -> pa.Table:
        connection = duckdb.connect()
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{self.folder}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


@cache
def _read_rows(path: str) -> list[SimpleNamespace]:
    return [SimpleNamespace(**row) for row in pq.read_table(path).to_pylist()]


def write_table(path: Path, name: str, rows: Iterable[dict | Sequence]) -> None:
    """Write rows (dicts or positional sequences) to a single Parquet file. Missing values are written as null."""
    column_names = SCHEMAS[name].names
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name])), path)


def write_tables(folder: Path, **tables: Iterable[dict | Sequence] | None) -> Dataset:
    """Write all input tables. Unspecified tables are written empty; tables passed as None are skipped."""
    for name in SCHEMAS:
        if (rows := tables.get(name, [])) is not None:
            write_table(folder / f"{name}.parquet", name, rows)
    return Dataset(folder)


def to_row_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a relative tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, to_row_tuples(rows) if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row!r} is not {expected_row!r}"
    assert len(actual_rows) == len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_records_written(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_records_written(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


def _row_sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.5e}" if isinstance(value, float) else repr(value) for value in row
    ]


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
