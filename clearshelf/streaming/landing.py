"""Stream Parquet files from landing folders, and backfill streams through those folders."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from clearshelf.sources.schemas import SCHEMAS
from clearshelf.sources.storage import Location, unique_work_path
from clearshelf.sources.tables import Tables
from clearshelf.sources.versions import Versions
from clearshelf.streaming.sinks import StreamTable

# The checksum is independent of row order and file layout.
_ROW_HASH_EXPR = "xxhash64(*) AS _hash"
_CHECKSUM_EXPR = (
    "concat_ws(' ', count(*), sum(cast(_hash AS decimal(20, 0)))) AS checksum"
)


def read_landing_stream(
    spark: SparkSession, folder: str, table: str, max_files: int = 10_000
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        recursiveFileLookup="true", maxFilesPerTrigger=max_files
    ).parquet(folder)


class Backfill:
    """Replays stored tables through a stream to initialise it with all historical data.

    Rows are landed unchanged in a few batches (``waves``). After each wave, the query processes all
    available data and stops, then restarts from its checkpoint for the next. An interrupted backfill
    resumes where it left off. An output folder is backfilled only once, and rerunning with different
    rows raises an error: put later files in ``output_dir/landing/<table>``.
    """

    def __init__(self, tables: Tables, output_dir: str | None, waves: int = 3):
        self.tables = tables
        self.spark = tables.spark
        self.output_dir = output_dir or unique_work_path(self.spark)
        self.waves = waves
        self.names: list[str] = []

    def stream(self, name: str) -> DataFrame:
        """Register a table for backfill and return a streaming DataFrame over its landing folder."""
        self.names.append(name)
        Location(self.spark, self._landing(name)).make_folder()
        return read_landing_stream(self.spark, self._landing(name), name)

    def run(self, sink: StreamTable) -> DataFrame:
        """Run the sink's streaming query for each wave and return the resulting table."""
        staged = self._stage()
        for wave in range(self.waves):
            for name in self.names:
                wave_folder = Location(self.spark, f"{staged.path(name)}/wave={wave}")
                if wave_folder.exists():
                    wave_folder.move_to(
                        Location(self.spark, f"{self._landing(name)}/backfill-{wave}")
                    )
            sink.start().awaitTermination()
        return sink.read()

    def _landing(self, name: str) -> str:
        return f"{self.output_dir}/landing/{name}"

    def _stage(self) -> Tables:
        """Hash-partition each table into even waves in a single pass, or verify checksums if already staged."""
        staging = Versions(self.spark, f"{self.output_dir}/staging")
        if staged := staging.latest():
            for name in self.names:
                expected = Location(
                    self.spark, f"{staged.folder}/{name}.checksum"
                ).read_text()
                if (
                    self.tables[name]
                    .selectExpr(_ROW_HASH_EXPR)
                    .selectExpr(_CHECKSUM_EXPR)
                    .first()
                    .checksum
                    != expected
                ):
                    raise ValueError(
                        f"other {name} have been backfilled; put new files into {self._landing(name)}"
                    )
            return staged
        with staging.commit() as staged:
            for name in self.names:
                wave, observation = (
                    pmod(xxhash64(SCHEMAS[name].names[0]), lit(self.waves)),
                    Observation(),
                )
                df = (
                    self.tables.spread(name)
                    .selectExpr("*", _ROW_HASH_EXPR)
                    .observe(observation, expr(_CHECKSUM_EXPR))
                )
                df.drop("_hash").withColumn("wave", wave).write.partitionBy(
                    "wave"
                ).parquet(staged.path(name))
                Location(self.spark, f"{staged.folder}/{name}.checksum").create(
                    observation.get["checksum"]
                )
        return staged
