"""Exactly-once streaming sinks whose tables can be read while the query is running."""

import json
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from clearshelf.operators.ordering import first_per_key
from clearshelf.sources.storage import Location
from clearshelf.sources.tables import Tables
from clearshelf.sources.versions import Versions

# State is never evicted, so store it on disk with RocksDB rather than on the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

Transform = Callable[[DataFrame], DataFrame]
BatchMatcher = Callable[[DataFrame, DataFrame], DataFrame]


class BatchVersions(Versions):
    """Committed micro-batch versions. Caches recent commits to avoid listing the full history on every batch."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.recent: deque[tuple[int, str]] = deque(maxlen=1_000)

    def newest_first(self) -> Iterator[tuple[int, Tables]]:
        cached = dict(self.recent.copy())
        yield from (
            (number, Tables(self.spark, path)) for number, path in cached.items()
        )
        yield from (
            version for version in super().newest_first() if version[0] not in cached
        )

    @contextmanager
    def commit(self, number: int | None = None) -> Iterator[Tables]:
        number = self.next_number() if number is None else number
        with super().commit(number) as output:
            yield output
        self.recent.appendleft((number, output.folder))


class StreamTable:
    """An append-only Parquet sink that stores its data and checkpoint under ``output_dir``."""

    def __init__(self, stream_df: DataFrame, output_dir: str):
        self.rows = stream_df
        self.spark = stream_df.sparkSession
        self.output_dir = output_dir
        self.batches = BatchVersions(self.spark, f"{output_dir}/batches")

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        Triggers at ``interval`` (e.g. '1 minute') if given; otherwise processes all available input and stops.
        The first run permanently fixes the number of state partitions at ``spark.sql.shuffle.partitions``.
        """
        # Invalidate the cache, as another process may have committed batches since the last run.
        self.batches.recent.clear()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self._writer()
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.output_dir}/progress")
        )
        with _temporary_conf(self.spark, ROCKSDB_STATE_CONF):
            return writer.start()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.spark.read.schema(self.rows.schema).parquet(
            f"{self.output_dir}/rows"
        )

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.format("parquet").option(
            "path", f"{self.output_dir}/rows"
        )

    def _no_rows(self) -> DataFrame:
        return self.spark.read.schema(self.rows.schema).parquet()


class MergedTable(StreamTable):
    """A merge-on-read table that uses ``merge`` to reduce all batches to one row per key.

    ``merge`` must give the same result however the rows are batched. Each batch commits a delta
    (``changes``). The table is also compacted into a snapshot (``whole``) when the pending deltas
    exceed ``rewrite_share`` of the base size or their count reaches ``max_pending_batches``. This
    avoids rewriting a large table for a small batch, and reads only need to merge in pending deltas.

    If there is a ``reason`` column, rows with a reason go to the batch's ``quarantine`` instead.
    If ``merge`` scans its input more than once, also pass ``prepare``, which is applied in its place
    to each batch before the delta is written.
    """

    output_mode = "append"
    rewrite_share = 0.25
    max_pending_batches = 200

    def __init__(
        self,
        stream_df: DataFrame,
        output_dir: str,
        merge: Transform,
        prepare: Transform | None = None,
    ):
        super().__init__(stream_df, output_dir)
        self.merge = merge
        self.prepare = prepare or merge

    def read(self) -> DataFrame:
        return self._merged(self._parts(Versions(self.spark, self.batches.root)))

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows from all committed batches."""
        return self.batches.read_all("quarantine", self._schema)

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch idempotently, compacting the table if needed."""
        if batch_id < self.batches.next_number():
            # The query stopped after this batch was committed. Evaluate the replay so Spark saves its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.batches.commit(batch_id) as output:
            write = (
                output.write_screened if "reason" in batch_df.columns else output.write
            )
            write("changes", self._changes(batch_df, batch_id))
            paths = [output.path("changes"), *self._parts(self.batches)]
            *delta_sizes, base_size = [
                Location(self.spark, path).size() for path in paths
            ]
            if (
                len(delta_sizes) >= self.max_pending_batches
                or sum(delta_sizes) > self.rewrite_share * base_size
            ):
                output.write("whole", self._merged(paths))

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self.commit_batch
        )

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self.prepare(batch_df)

    def _parts(self, batches: Versions) -> list[str]:
        """Return the pending delta paths, newest first, followed by the latest snapshot path if there is one."""
        paths = []
        for _, batch in batches.newest_first():
            if "whole" in batch:
                return [*paths, batch.path("whole")]
            paths.append(batch.path("changes"))
        return paths

    def _merged(self, paths: list[str]) -> DataFrame:
        df = self.spark.read.schema(self._schema).parquet(*paths)
        return (
            df
            if all(path.endswith("=whole") for path in paths)
            else self.merge(df).select(*df.columns)
        )

    @cached_property
    def _schema(self) -> StructType:
        return self._changes(self._no_rows(), 0).schema


class UpdatedTable(MergedTable):
    """An upsert sink for update-mode streaming aggregations that keeps the latest totals for each key."""

    output_mode = "update"

    def __init__(self, stream_df: DataFrame, output_dir: str, keys: list[str]):
        super().__init__(
            stream_df, output_dir, lambda df: first_per_key(df, keys, desc("batch_id"))
        )

    def read(self) -> DataFrame:
        return super().read().drop("batch_id")

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))


class MatchedTable(StreamTable):
    """A sink that joins each micro-batch to previously seen rows within a time range.

    A stream-stream join that must not drop late data would keep every row in executor state
    indefinitely. Instead, history is stored in Parquet, partitioned by ``micros`` into time slots of
    width ``reach``, and each batch reads only its own and adjacent slots. ``unseen`` deduplicates the
    batch against that history, and ``match`` returns the output rows that the new rows produce.

    Each commit writes a manifest of the directories in each slot and compacts slots that have too many
    into one directory, so the cost of a batch does not grow with the number of previous batches.
    """

    max_slot_folders = 16

    def __init__(
        self,
        stream_df: DataFrame,
        output_dir: str,
        reach: int,
        unseen: BatchMatcher,
        match: BatchMatcher,
    ):
        super().__init__(stream_df, output_dir)
        self.unseen = unseen
        self.match = match
        self._slot = expr(f"(micros - pmod(micros, {reach})) DIV {reach} AS slot")

    def read(self) -> DataFrame:
        return self.batches.read_all(
            "matches", self.match(self._no_rows(), self._no_rows()).schema
        )

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's new rows and matches, skipping empty or already committed batches."""
        slots = {slot for slot, in batch_df.select(self._slot).distinct().collect()}
        if not slots or batch_id < self.batches.next_number():
            return
        manifest = self.slot_folders()
        history_df = self._seen(
            manifest, {slot + offset for slot in slots for offset in (-1, 0, 1)}
        )
        slots_to_compact = {
            slot
            for slot in slots
            if len(manifest.get(slot, [])) >= self.max_slot_folders
        }
        with self.batches.commit(batch_id) as output:
            new_df = output.write("new", self.unseen(batch_df, history_df))
            output.write("matches", self.match(new_df, history_df))
            seen_df = new_df.unionByName(self._seen(manifest, slots_to_compact)).select(
                "*", self._slot
            )
            seen_df.hint("rebalance", "slot").write.partitionBy("slot").parquet(
                output.path("seen")
            )
            for name in Location(self.spark, output.path("seen")).names("slot=*"):
                slot, slot_dir = (
                    int(name.removeprefix("slot=")),
                    f"{output.path('seen')}/{name}",
                )
                retained_dirs = (
                    [] if slot in slots_to_compact else manifest.get(slot, [])
                )
                manifest[slot] = [
                    *retained_dirs,
                    slot_dir.removeprefix(f"{self.batches.root}/"),
                ]
            Location(self.spark, f"{output.folder}/slots.json").create(
                json.dumps(list(manifest.items()))
            )

    def slot_folders(self) -> dict[int, list[str]]:
        """Read the latest manifest, which maps each slot to its directories relative to the batches root."""
        latest = self.batches.latest()
        return (
            dict(
                json.loads(
                    Location(self.spark, f"{latest.folder}/slots.json").read_text()
                )
            )
            if latest
            else {}
        )

    def _seen(
        self, manifest: Mapping[int, list[str]], slots: Iterable[int]
    ) -> DataFrame:
        paths = [
            f"{self.batches.root}/{slot_dir}"
            for slot in slots
            for slot_dir in manifest.get(slot, [])
        ]
        return self.spark.read.schema(self.rows.schema).parquet(*paths)

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.foreachBatch(self.commit_batch)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. A query copies the config at startup, so it keeps the overrides."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
