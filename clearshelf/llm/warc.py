"""Write web pages as deduplicated WARC archives, read archives, and resolve revisits to their responses.

Only headers are shuffled by payload digest. Each file is written or read in full by a single task. Every
record is a separate gzip member, so it can later be fetched by offset.
"""

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    raise_error,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clearshelf.llm.exchange import estimate_num_partitions
from clearshelf.llm.warc_records import (
    Capture,
    Record,
    read_records,
    response_record,
    revisit_record,
)
from clearshelf.operators.joins import salted_join
from clearshelf.operators.merging import exclude_keys
from clearshelf.sources.folders import resolve_file_system, atomic_write
from clearshelf.sources.storage import (
    COMMIT_MARKER,
    Location,
    checkpoint,
    create_folder,
)

# Below this payload size, a revisit record would be larger than the response it replaces.
MIN_REVISIT_BYTES = 100

_GZIP_LEVEL = 3
_READ_BYTES_PER_TASK = 64 << 20
_BATCH_BYTES = 8 << 20

_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "stated_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str | None = None,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = 256 << 20,
) -> str:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory and return its path.

    Among identical payloads of at least ``min_revisit_bytes``, the smallest id is written as a response and larger
    ids as revisits. Rows tied for the smallest id, such as duplicate rows, and rows with a null id are responses.
    Null ``html`` is treated as empty, a missing ``url`` becomes ``about:blank``, and other columns are ignored.
    ``html`` may be binary and of any length. Empty input produces no archives.

    ``output_dir`` defaults to a work directory and ``captured_at`` to the current time. Files roll over after
    ``archive_bytes``. The output is complete once ``_COMMITTED`` exists; a retried task overwrites its own files.
    """
    spark = pages.sparkSession
    root = create_folder(pages.sparkSession, output_dir)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    columns = [
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload,
        length(payload),
    ]
    records = pages.select(*columns, sha2(payload, 256)).toDF(
        "page_id", "url", "payload", "size", "digest"
    )

    eligible = records.where(
        (col("size") >= min_revisit_bytes) & col("page_id").isNotNull()
    )
    revisits = _find_revisits(checkpoint(eligible.drop("payload")))
    capture_key = struct("page_id", "digest").alias("capture")
    responses = exclude_keys(
        records.select("*", capture_key), revisits.select(capture_key)
    ).drop("capture")
    resolved = responses.unionByName(revisits, allowMissingColumns=True)

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    sorted_records = resolved.sortWithinPartitions("page_id", "url", "digest")
    archives = sorted_records.mapInArrow(
        partial(_write_partition, root, date, archive_bytes), "archive string"
    )
    archives.write.format("noop").mode("append").save()
    Location(spark, f"{root}/{COMMIT_MARKER}").create()
    return root


def read_archives(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Recursively read ``.warc`` and ``.warc.gz`` files into one row per record. A corrupt file fails the job.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed from the stored payload, while ``stated_digest``
    comes from the header. With ``payloads=False``, the ``payload`` column is dropped inside the reader.
    """
    options = {"recursiveFileLookup": "true", "pathGlobFilter": "*.{warc,warc.gz}"}
    files = (
        spark.read.format("binaryFile")
        .options(**options)
        .load(input_dir)
        .select("path", "length")
    )
    num_partitions = estimate_num_partitions(files, col("length"), _READ_BYTES_PER_TASK)
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )
    return files.repartition(num_partitions).mapInArrow(
        partial(_read, schema), from_arrow_schema(schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the responses and revisits from ``read_archives``, filling revisit payload columns from the response.

    The join key is ``stated_digest``, and ``refers_to`` is the smallest page id among the matching responses.
    Unmatched revisits are retained with nulls. The input is scanned multiple times.
    """
    payload_cols = [
        name
        for name in ("payload_bytes", "payload_digest", "payload")
        if name in records.columns
    ]
    responses = records.where("record_type = 'response'")
    originals = responses.groupBy("stated_digest").agg(
        F.min("page_id").alias("refers_to"),
        *[F.min(name).alias(name) for name in payload_cols],
    )
    revisits = records.where("record_type = 'revisit'").drop("refers_to", *payload_cols)
    resolved = salted_join(revisits, originals, "stated_digest", "left")
    return responses.withColumn("refers_to", lit(None).cast("bigint")).unionByName(
        resolved
    )


def rewrite_archives(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> str:
    """Deduplicate across all archives under ``input_dir``, write them to a new directory and return its path.

    Page ids, URLs and payloads are preserved; all headers are regenerated. A missing page id defaults to a hash of
    the record id. A revisit with no matching response fails the job to avoid silently losing its payload.
    """
    missing_error = raise_error(
        concat_ws(" ", lit("no response for the revisit"), "record_id", "url")
    )
    pages = resolve_revisits(read_archives(spark, input_dir)).select(
        coalesce("page_id", xxhash64("record_id")),
        "url",
        coalesce("payload", missing_error),
    )
    return write_archives(checkpoint(pages.toDF("page_id", "url", "html")), output_dir)


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return the headers that share a digest with a smaller page id, with the first such page as ``original``."""
    first = F.min(struct("page_id", "url")).alias("original")
    last = F.max("page_id").alias("last")
    originals = checkpoint(
        headers.groupBy("digest")
        .agg(first, last)
        .where("original.page_id < last")
        .drop("last")
    )
    return checkpoint(
        salted_join(headers, originals, "digest").where("original.page_id < page_id")
    )


def _write_partition(
    root: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in batch[start:][:256].to_pylist()
    )
    members = (
        gzip.compress(_serialise(row, date), _GZIP_LEVEL, mtime=0) for row in rows
    )
    for file_index, first_member in zip(count(), members):
        file_name = (
            f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        )
        with atomic_write(root, file_name) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                if stream.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"archive": [file_name]})


def _serialise(row: dict, date: str) -> bytes:
    capture = Capture(row["page_id"], row["url"], row["digest"])
    if row["original"] is None:
        return response_record(capture, row["payload"], date)
    return revisit_record(
        capture, capture._replace(**row["original"]), row["size"], date
    )


def _read(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, path = resolve_file_system(archive)
        with file_system.open_input_stream(path, compression="detect") as stream:
            for record in read_records(io.BufferedReader(stream)):
                rows.append(_record_to_row(archive, record))
                buffered_bytes += len(record.payload) + sum(
                    map(len, record.fields.values())
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(archive: str, record: Record) -> dict:
    get_header = record.fields.get
    raw_page_id = record.fields.get("warc-page-id", "")
    return {
        "archive": archive,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "page_id": (
            int(raw_page_id) if raw_page_id.removeprefix("-").isdecimal() else None
        ),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "stated_digest": get_header("warc-payload-digest"),
        "refers_to_record": get_header("warc-refers-to"),
        "payload_bytes": len(record.payload),
        "payload_digest": hashlib.sha256(record.payload).hexdigest(),
        "payload": record.payload,
    }
