"""Versioned output folders that become visible only once committed.

Jobs never overwrite data. Each run writes a new folder and adds the commit marker last, so an
interrupted job leaves the previous version readable and is safe to rerun.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clearshelf.sources.storage import (
    COMMIT_MARKER,
    Location,
    list_committed_versions,
    require_shared_storage,
    unique_work_path,
)
from clearshelf.sources.tables import Tables

log = logging.getLogger(__name__)


class Versions:
    """Manages the versions under a root folder. Concurrent writers to the same root are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def newest_first(self) -> Iterator[tuple[int, Tables]]:
        """Yield the number and tables of each committed version, newest first."""
        return (
            (version, Tables(self.spark, folder))
            for version, folder in list_committed_versions(self.spark, self.root)
        )

    def latest(self) -> Tables | None:
        """Return the tables of the latest version, or None before the first commit."""
        return next((tables for _, tables in self.newest_first()), None)

    def read_all(self, name: str, schema: StructType) -> DataFrame:
        """Read the union of a table across all committed versions, each of which must contain it."""
        return self.spark.read.schema(schema).parquet(
            *[tables.path(name) for _, tables in self.newest_first()]
        )

    def next_number(self) -> int:
        """Return the highest committed version number plus one, or 0 before the first commit."""
        return next((version + 1 for version, _ in self.newest_first()), 0)

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator[Tables]:
        """Yield a new version to write to. Commit it if the block succeeds, and delete it otherwise."""
        require_shared_storage(self.spark, self.root)
        version = self.next_number() if version is None else version
        folder = f"{self.root}/v{version:06d}-{uuid.uuid4().hex}"
        try:
            yield Tables(self.spark, folder)
        except BaseException:
            Location(self.spark, folder).discard()
            raise
        Location(self.spark, f"{folder}/{COMMIT_MARKER}").create()
        log.info("committed %s", folder)


@contextmanager
def publish(inputs: Tables, output_dir: str | None) -> Iterator[Tables]:
    """Write the next version of ``output_dir``, or the first version of a new work folder if it is None.

    If any inputs were read from CSV, their ragged records are saved in that version as ``ragged_records``.
    """
    with Versions(
        inputs.spark, output_dir or unique_work_path(inputs.spark)
    ).commit() as output:
        yield output
        if (ragged := inputs.ragged_records()) is not None:
            output.write("ragged_records", ragged)
