"""List, read and write directory trees of XML files and data packages on the executors.

Spark's ``binaryFile`` source is unsuitable here: it skips zero-byte files and names that start with
'_' or '.', fails on the colons in law file names, and holds the entire listing on the driver.
"""

import logging
import os
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    desc,
    exists,
    lit,
    raise_error,
    split,
    timestamp_micros,
    when,
)

from clearshelf.operators.ordering import first_per_key, with_global_row_number
from clearshelf.sources.storage import Location, checkpoint, create_folder

# Pickle the task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

XML_PATH_PARTS = ["domain_dir", "repo_label", "file_name"]

_ENTRY_SCHEMA = "path string, is_file boolean, micros bigint, size bigint"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_file": pa.bool_(),
        "micros": pa.int64(),
        "size": pa.int64(),
    }
)
_IS_XML_FILE = "is_file AND size(split(path, '/')) = 3"
_BATCH_BYTES = 32 << 20
_FILES_PER_TASK = 5_000


def read_xml_tree(spark: SparkSession, root: str, numbered: bool = True) -> DataFrame:
    """Read the files at ``root/domain/repository/file`` into the ``xml_files`` schema.

    ``file_id`` is assigned in name order, which requires a sort; pass ``numbered=False`` to skip it.
    Files above that depth and directories at that depth are skipped with a warning.
    """
    listing = checkpoint(_list_entries(spark, root, levels=3, then_all=False))
    skipped_count, example_path = (
        listing.where(f"NOT ({_IS_XML_FILE})")
        .selectExpr("count(*)", "min(path)")
        .first()
    )
    if skipped_count:
        log.warning(
            "%d entries of %s are no domain/repository/file, such as %s",
            skipped_count,
            root,
            example_path,
        )
    entries = listing.where(_IS_XML_FILE)
    parsed_entries = entries.withColumns(
        {name: split("path", "/")[level] for level, name in enumerate(XML_PATH_PARTS)}
    )
    files = _read(
        root,
        (
            with_global_row_number(parsed_entries, XML_PATH_PARTS, "file_id")
            if numbered
            else parsed_entries
        ),
    )
    columns = [
        *XML_PATH_PARTS,
        "file_text",
        timestamp_micros("micros").alias("modified_at"),
    ]
    return files.select("file_id", *columns) if numbered else files.select(*columns)


def xml_tree_size(spark: SparkSession, root: str) -> int:
    """Return the total size in bytes of the files that ``read_xml_tree`` reads."""
    return (
        _list_entries(spark, root, levels=3, then_all=False)
        .where(_IS_XML_FILE)
        .agg(F.sum("size"))
        .first()[0]
        or 0
    )


def read_package_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the files under ``root/package`` into the ``package_files`` schema, numbered in name order."""
    entries = _list_entries(spark, root, levels=2, then_all=True).where(
        "is_file AND contains(path, '/')"
    )
    path_parts = split("path", "/", 2)
    parsed_entries = entries.withColumns(
        {"package_name": path_parts[0], "file_path": path_parts[1]}
    )
    files = _read(
        root,
        with_global_row_number(
            parsed_entries, ["package_name", "file_path"], "file_id"
        ),
    )
    return files.select("file_id", "package_name", "file_path", "file_text")


def write_xml_tree(xml_files: DataFrame, root: str) -> None:
    """Write the latest file for each path to a new directory. Null text produces a zero-byte file.

    An invalid path component fails the job, which prevents writes outside the directory. Task retries
    are idempotent: they write the same bytes to the same paths.
    """
    root_uri = create_folder(xml_files.sparkSession, root)
    path = concat_ws("/", *XML_PATH_PARTS)
    is_unsafe = exists(
        array(*XML_PATH_PARTS), lambda name: name.rlike(r"\A\.{0,2}\z|[/\x00]")
    )
    files = first_per_key(xml_files, XML_PATH_PARTS, desc("file_id")).select(
        when(is_unsafe, raise_error(concat(lit("not a file path: "), path))).otherwise(
            path
        ),
        coalesce("file_text", lit("")).cast("binary"),
    )
    written_paths = files.toDF("path", "content").mapInArrow(
        partial(_write_files, root_uri), "path string"
    )
    written_paths.write.format("noop").mode("append").save()


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop URI to a PyArrow file system and path for use in a task."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.strip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


@contextmanager
def atomic_write(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, and rename the file to ``name`` on success.

    Each attempt uses its own hidden file, so a failed or retried task never leaves a partial target file.
    """
    file_system, directory = resolve_file_system(folder_uri)
    temp_path = f"{directory}/.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, f"{directory}/{name}")


def _list_entries(
    spark: SparkSession, root: str, levels: int, then_all: bool
) -> DataFrame:
    """List the entries at depth ``levels`` and any shallower files. With ``then_all``, include all deeper entries."""
    uri = Location(spark, root).qualified()
    entries = spark.sql("SELECT '' AS path, false AS is_file, 0L AS micros, 0L AS size")
    for level in range(1, levels + 1):
        if level == levels:
            entries = entries.repartition(spark.sparkContext.defaultParallelism, "path")
        entries = entries.mapInArrow(
            partial(_expand_folders, uri, then_all and level == levels), _ENTRY_SCHEMA
        )
    return entries


def _read(root: str, files: DataFrame) -> DataFrame:
    """Repartition files by path to avoid directory skew, and add ``file_text``, which is read only if used."""
    spark = files.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, files.count() // _FILES_PER_TASK
    )
    uri = Location(spark, root).qualified()

    @arrow_udf("binary")
    def read_files(paths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _read_contents(uri, paths)

    return files.repartition(num_partitions, "path").withColumn(
        "file_text", read_files("path").cast("string")
    )


def _expand_folders(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and replace each directory entry with its contents."""
    file_system, root = resolve_file_system(uri)
    for batch in batches:
        yield batch.filter(batch["is_file"]).cast(_ENTRY_ARROW_SCHEMA)
        for path in batch["path"].filter(pc.invert(batch["is_file"])).to_pylist():
            yield from _entry_batches(
                root,
                _iter_entries(file_system, f"{root}/{path}".rstrip("/"), recursive),
            )


def _entry_batches(
    root: str, entries: Iterator[fs.FileInfo]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(entries, _FILES_PER_TASK)):
        columns = [
            [entry.path[len(root) + 1 :] for entry in chunk],
            [entry.is_file for entry in chunk],
            [entry.mtime_ns and entry.mtime_ns // 1000 for entry in chunk],
            [entry.size for entry in chunk],
        ]
        yield pa.record_batch(columns, schema=_ENTRY_ARROW_SCHEMA)


def _iter_entries(
    file_system: fs.FileSystem, directory: str, recursive: bool
) -> Iterator[fs.FileInfo]:
    """Yield directory entries. PyArrow materializes whole listings, so non-recursive local ones use ``os.scandir``."""
    if recursive or not isinstance(file_system, fs.LocalFileSystem):
        yield from file_system.get_file_info(
            fs.FileSelector(directory, recursive=recursive)
        )
        return
    with os.scandir(directory.encode()) as entries:
        yield from (file_system.get_file_info(entry.path.decode()) for entry in entries)


def _read_contents(uri: str, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    file_system, root = resolve_file_system(uri)
    for paths in batches:
        contents, buffered_bytes = [], 0
        for files_read, path in enumerate(paths.to_pylist(), 1):
            with file_system.open_input_file(f"{root}/{path}") as stream:
                contents.append(stream.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or files_read == len(paths):
                yield pa.array(contents, pa.binary())
                contents, buffered_bytes = [], 0


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_file_system(uri)
    for batch in batches:
        paths = batch["path"].to_pylist()
        for directory in {path.rpartition("/")[0] for path in paths}:
            file_system.create_dir(f"{root}/{directory}")
        for path, content in zip(paths, batch["content"].to_pylist()):
            with file_system.open_output_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                stream.write(content)
        yield batch.select(["path"])
