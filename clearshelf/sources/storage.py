"""Shared file system utilities for file sizes, small control files, work folders and checkpoints."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME = re.compile(r"v([0-9]+)-[0-9a-f]+")

# The (application ID, folder) pairs already verified by ``require_shared_storage``.
_verified_shared_folders: set[tuple[str, str]] = set()


class Location:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def row_groups(self) -> int:
        """Return the number of row groups in a Parquet file, which caps its scan parallelism."""
        package = "org.apache.parquet.hadoop"
        file = getattr(self._jvm, f"{package}.util.HadoopInputFile").fromPath(
            self._path, self._files.getConf()
        )
        with closing(
            getattr(self._jvm, f"{package}.ParquetFileReader").open(file)
        ) as reader:
            return reader.getRowGroups().size()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names matching a glob, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path, glob_filter)
        )

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.qualified()} to {target.qualified()}")

    def discard(self) -> None:
        """Recursively delete the file or folder. Use only on paths created by the current job."""
        self._files.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Delete the folder when the application exits. Use only on folders created by the current job."""
        self._files.deleteOnExit(self._path)


def list_committed_versions(
    spark: SparkSession, root: str
) -> Iterator[tuple[int, str]]:
    """Yield the number and path of each committed version under ``root``, newest first."""
    matches = filter(
        None, map(_VERSION_NAME.fullmatch, Location(spark, root).names("v*"))
    )
    for version, name in sorted(
        ((int(match[1]), match[0]) for match in matches), reverse=True
    ):
        if Location(spark, f"{root}/{name}/{COMMIT_MARKER}").exists():
            yield version, f"{root}/{name}"


def input_files(frame: DataFrame) -> Iterator[Location]:
    """Return the locations of a DataFrame's input files."""
    return (Location(frame.sparkSession, unquote(uri)) for uri in frame.inputFiles())


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if _is_cluster(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="clearshelf-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    require_shared_storage(spark, folder)
    return folder.rstrip("/")


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """On a cluster, verify that a ``file:`` folder is shared by reading a probe file with one task per core.

    If it is not mounted on every node, executors write to their local disks and those rows are silently lost.
    """
    if not _is_cluster(spark) or urlparse(folder).scheme not in ("", "file"):
        return
    sc = spark.sparkContext
    probe = Location(spark, f"{folder}/clearshelf-probe-{uuid.uuid4().hex}")
    if (
        sc.applicationId,
        folder,
    ) in _verified_shared_folders or not probe.qualified().startswith("file:"):
        return
    probe.create("shared")
    try:
        paths = [probe.qualified()] * sc.defaultParallelism
        if spark.read.option("ignoreMissingFiles", True).text(paths).count() < len(
            paths
        ):
            raise RuntimeError(f"{folder} is not mounted on every executor")
    finally:
        probe.discard()
    _verified_shared_folders.add((sc.applicationId, folder))


def unique_work_path(spark: SparkSession) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/clearshelf-{uuid.uuid4().hex}"


def create_folder(spark: SparkSession, path: str | None = None) -> str:
    """Create a folder and return its qualified path, failing if it already exists.

    If ``path`` is omitted, create a temporary work folder that is deleted when the application exits.
    """
    folder = Location(spark, path or unique_work_path(spark))
    if folder.exists():
        raise FileExistsError(path)
    folder.make_folder()
    if path:
        require_shared_storage(spark, path)
    else:
        folder.discard_at_exit()
    return folder.qualified()


def checkpoint(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared folder, so that it survives executor loss.

    Unlike ``DataFrame.checkpoint``, this allows downstream column pruning and gives the planner the
    actual size, whereas an estimate would compound with every loop iteration. Filters on
    ``partition_by`` columns benefit from partition pruning.
    """
    return _keep(frame, unique_work_path(frame.sparkSession), *partition_by)


class IterationCheckpointer:
    """Checkpoints a loop in which each iteration needs only the previous one. Only the latest stays on disk."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def checkpoint(self, frame: DataFrame) -> DataFrame:
        """Checkpoint the current iteration, then delete the previous checkpoint."""
        previous_folder, self._folder = self._folder, unique_work_path(
            frame.sparkSession
        )
        checkpointed = _keep(frame, self._folder)
        if previous_folder:
            Location(frame.sparkSession, previous_folder).discard()
        return checkpointed


def native_checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder with ``DataFrame.checkpoint``, which has less startup cost per scan."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def _is_cluster(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] != "local"


def _keep(frame: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    frame.write.parquet(folder, partitionBy=list(partition_by) or None)
    Location(frame.sparkSession, folder).discard_at_exit()
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
