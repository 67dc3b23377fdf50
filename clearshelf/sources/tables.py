"""Read input tables from folders and write result tables to them, by table name."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    lit,
    sha2,
    struct,
    to_json,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from clearshelf.functions.licenses import resolve_default_license
from clearshelf.session import run_concurrently
from clearshelf.sources.csv_files import (
    column,
    read_feed,
    read_csv_records,
    split_ragged,
)
from clearshelf.sources.folders import read_package_tree, read_xml_tree, xml_tree_size
from clearshelf.sources.schemas import (
    COLUMN_DEFAULTS,
    INFO_COLUMNS,
    LOADED_TABLE_NAMES,
    REGISTRIES,
    SCHEMAS,
)
from clearshelf.sources.storage import Location, list_committed_versions, input_files

# A single folder, or several to search in order.
Folders = str | Sequence[str]

_TREE_READERS = {"xml_files": read_xml_tree, "package_files": read_package_tree}

# Minimum on-disk input size that justifies a separate task.
_MIN_TASK_BYTES = 256 << 10

# Spark's default lower and upper bounds on file split size.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20

# Spark escapes partition values a second time, and folder names are limited to 255 bytes.
_MAX_FOLDER_NAME = 120


class _Source(NamedTuple):
    format: str
    path: str


class Tables:
    """Named tables in one or more folders. A job's output folder resolves to its committed versions, newest first.

    Table ``name`` resolves to the first existing path among ``name.parquet``, ``table=name`` (Parquet
    job output), ``name.csv`` and, for ``xml_files`` and ``package_files``, a folder tree ``name``.
    Tables are written to ``folder``, which is the first location searched.
    """

    def __init__(self, spark: SparkSession, folders: Folders):
        self.spark = spark
        self._roots = [
            str(root).rstrip("/")
            for root in (folders if isinstance(folders, list | tuple) else [folders])
        ]
        self._sources: dict[str, _Source] = {}
        self._frames: dict[str, DataFrame] = {}
        self._ragged: list[DataFrame] = []
        self.folder = next(self._folders())

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        """Return an input table with its declared schema."""
        return (
            self.with_info(name).drop(INFO_COLUMNS[name])
            if name in INFO_COLUMNS
            else self.with_info(name)
        )

    def with_info(self, name: str) -> DataFrame:
        """Return an input table, including its extra columns as a JSON object if it is in ``INFO_COLUMNS``."""
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def sheet(self, name: str) -> DataFrame:
        """Read the well-formed records of a CSV file with any schema, numbered from 1 in ``_number``."""
        return self._whole_records(
            name,
            *split_ragged(
                read_csv_records(self.spark, self._source(name).path), "_number"
            ),
        )

    def size(self, name: str) -> int:
        """Return a table's on-disk size in bytes. XML trees have too many files to measure in a single process."""
        path = self._source(name).path
        is_xml_tree = name == "xml_files" and self.is_tree(name)
        return (
            xml_tree_size(self.spark, path)
            if is_xml_tree
            else Location(self.spark, path).size()
        )

    def is_tree(self, name: str) -> bool:
        """Return whether a table is stored as a folder tree."""
        return self._source(name).format == "tree"

    def spread(self, name: str, num_batches: int = 1) -> DataFrame:
        """Return an input table partitioned for expensive per-row work, to be read in ``num_batches`` batches.

        A small table is repartitioned if its scan has too few splits to use the available cores.
        All other tables are returned without a shuffle.
        """
        df = self[name]
        num_cores = self.spark.sparkContext.defaultParallelism
        if (
            self.is_tree(name)
            or not _MIN_TASK_BYTES
            < (size := self.size(name))
            < num_cores * _MAX_SPLIT_BYTES
        ):
            return df
        num_tasks = min(num_cores, ceil(size / _MIN_TASK_BYTES))
        split_counts = (
            min(file.row_groups(), ceil(file.size() / _MIN_SPLIT_BYTES))
            for file in input_files(df)
        )
        if any(
            2 * total_splits > num_tasks * num_batches
            for total_splits in accumulate(split_counts)
        ):
            return df
        return df.repartition(num_tasks, SCHEMAS[name].names[0])

    def ragged_records(self) -> DataFrame | None:
        """Return records with the wrong field count from the CSV inputs read so far, or None if no CSV was read."""
        return reduce(DataFrame.unionByName, self._ragged) if self._ragged else None

    def path(self, name: str) -> str:
        """Return the output path for a table."""
        return f"{self.folder}/table={name}"

    def written(self, name: str) -> DataFrame:
        """Read any table written by a job, with all its columns."""
        return self.spark.read.parquet(self._source(name).path)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new table and read it back."""
        df.write.parquet(self.path(name))
        return self._read_back(name, df.schema)

    def extend(self, name: str, df: DataFrame, schema: StructType) -> DataFrame:
        """Append rows to a table in an uncommitted version and return the full table. Missing columns are null."""
        _cast_to_schema(df, schema, {}).write.mode("append").parquet(self.path(name))
        return self._read_back(name, schema)

    def write_all(self, **dfs: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        writes = [partial(self.write, name, df) for name, df in dfs.items()]
        return dict(zip(dfs, run_concurrently(self.spark, *writes)))

    def write_in_folders(
        self, name: str, df: DataFrame, source_col: str, partition_col: str
    ) -> DataFrame:
        """Write a table partitioned by ``partition_col``, derived from ``source_col``, and read it back.

        Partition values are URL-encoded, or hashed if too long, so ``source_col`` also stays in the files.
        Rebalancing writes a rare value to one file and splits a skewed value across many tasks.
        """
        encoded = url_encode(source_col)
        partition_value = when(length(encoded) <= _MAX_FOLDER_NAME, encoded).otherwise(
            sha2(source_col, 256)
        )
        rebalanced = df.withColumn(partition_col, partition_value).hint(
            "rebalance", partition_col
        )
        rebalanced.write.partitionBy(partition_col).parquet(self.path(name))
        return self._read_back(name, rebalanced.schema).drop(partition_col)

    def write_screened(self, name: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Write rows with a null ``reason`` to ``name`` and the rest to ``quarantine``, and return both tables.

        Both are written in a single pass, so validation runs once and no documents need to be cached.
        """
        if name in self or "quarantine" in self:
            raise FileExistsError(f"{self.folder} already holds {name} or a quarantine")
        target_table = when(isnull("reason"), name).otherwise("quarantine")
        df.withColumn("table", target_table).write.partitionBy("table").mode(
            "append"
        ).parquet(self.folder)
        accepted, rejected = (
            (
                self._read_back(table, df.schema)
                if table in self
                else self.write(table, df.limit(0))
            )
            for table in (name, "quarantine")
        )
        return accepted.drop("reason"), rejected

    def _whole_records(
        self, name: str, well_formed: DataFrame, ragged: DataFrame
    ) -> DataFrame:
        self._ragged.append(ragged.select(lit(name).alias("source"), "*"))
        return well_formed

    def _read_back(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _folders(self) -> Iterator[str]:
        for root in self._roots:
            yield from (
                version_path
                for _, version_path in list_committed_versions(self.spark, root)
            )
            yield root

    def _find(self, name: str) -> _Source | None:
        formats = {
            f"{name}.parquet": "parquet",
            f"table={name}": "parquet",
            f"{name}.csv": "csv",
        }
        if name in LOADED_TABLE_NAMES:
            formats[f"table={LOADED_TABLE_NAMES[name]}"] = "parquet"
        if name in _TREE_READERS:
            formats[name] = "tree"
        candidates = (
            _Source(formats[entry], f"{folder}/{entry}")
            for folder in self._folders()
            for entry in formats
        )
        return next(
            (
                source
                for source in candidates
                if Location(self.spark, source.path).exists()
            ),
            None,
        )

    def _source(self, name: str) -> _Source:
        if name not in self._sources:
            if (source := self._find(name)) is None:
                raise FileNotFoundError(
                    f"there is no table {name!r} in {' or '.join(self._roots)}"
                )
            self._sources[name] = source
        return self._sources[name]

    def _read(self, name: str) -> DataFrame:
        source = self._source(name)
        if source.format == "tree":
            return _TREE_READERS[name](self.spark, source.path)
        if source.format == "csv":
            return conform_to_schema(
                self._whole_records(name, *read_feed(self.spark, source.path, name)),
                name,
            )
        if name in COLUMN_DEFAULTS or name in INFO_COLUMNS:
            df = conform_to_schema(self.spark.read.parquet(source.path), name)
        else:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(source.path)
        # A tiny registry is read by one task anyway. An explicit coalesce(1) lets aggregations skip the shuffle.
        return (
            df.coalesce(1)
            if name in REGISTRIES and self.size(name) <= _MIN_TASK_BYTES
            else df
        )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast a feed to its declared schema, filling missing columns with their default or null.

    For a registry with an info column, all undeclared columns are stored there as JSON.
    """
    schema = SCHEMAS[table]
    if info_col := INFO_COLUMNS.get(table):
        extra_cols = [column(name) for name in df.columns if name not in schema.names]
        if extra_cols and info_col not in df.columns:
            df = df.withColumn(info_col, to_json(struct(*extra_cols)))
        schema = StructType([*schema]).add(info_col, "string")
    if table == "repositories" and "url_dft_license" in df.columns:
        declared_license = (
            col("dft_license") if "dft_license" in df.columns else lit(None)
        )
        df = df.withColumn(
            "dft_license",
            resolve_default_license(declared_license, col("url_dft_license")),
        )
    return _cast_to_schema(df, schema, COLUMN_DEFAULTS.get(table, {}))


def _cast_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, str]
) -> DataFrame:
    if missing_cols := set(schema.names) - set(df.columns):
        df = df.withColumns({name: lit(defaults.get(name)) for name in missing_cols})
    casts = [
        f"try_cast({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return df.selectExpr(*casts)
