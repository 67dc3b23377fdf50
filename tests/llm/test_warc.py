import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest

from clearshelf.llm.warc import (
    read_archives,
    resolve_revisits,
    rewrite_archives,
    write_archives,
)
from clearshelf.llm.warc_records import read_records
from clearshelf.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    add_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_TIMESTAMP = datetime(2024, 5, 1, 12, tzinfo=UTC)

# Synthetic archive mimicking a third-party crawler, with a folded header and a revisit whose response is missing.
EXTERNAL_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://a.example/\r\nWARC-Payload-Digest: sha1:AAAA\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:AAAA\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:BBBB\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def build_pages():
    rng = random.Random(1)
    payloads = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "x" * 100,
        "é" * 50,
        EXTERNAL_WARC.decode(),
        generate_text(rng, 200_000),
    ] * 2
    payloads += ["<p>the same page</p>" * 20] * 40 + [
        generate_text(rng, 80) for _ in range(30)
    ]
    urls = [
        None,
        "",
        "http://a.example/é b",
        "http://a.example/\r\nWARC-Type: revisit",
        "http://a.example/%20?a=1",
    ]
    page_ids = rng.sample(range(-300, 300), len(payloads))
    rows = [
        (page_id, rng.choice(urls), html) for page_id, html in zip(page_ids, payloads)
    ]
    return [
        *rows,
        (None, None, "x" * 100),
        (-999, "u", "y" * 200),
        (-999, "u", "y" * 200),
        (999, "u", "y" * 200),
    ]


def compute_expected_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        original_id = min(
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        )
        is_revisit = (
            len(payload) >= 100 and page_id is not None and original_id < page_id
        )
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        yield page_id, *type_and_reference, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), payload


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "archives of today"
    write_archives(
        add_conflicting_columns(spark.createDataFrame(build_pages(), PAGES_SCHEMA)),
        str(path),
        WARC_TIMESTAMP,
        archive_bytes=3_000,
    )
    return path


def test_archive_round_trip_preserves_payloads(spark, folder):
    resolved_df = resolve_revisits(read_archives(spark, str(folder)))
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    assert collect_sorted_rows(resolved_df, *columns) == sort_rows(
        compute_expected_records(build_pages())
    )


def test_archive_round_trip_when_revisits_exceed_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SALT_ROWS", 5)
    resolved_df = resolve_revisits(
        read_archives(
            spark, write_archives(spark.createDataFrame(build_pages(), PAGES_SCHEMA))
        )
    )
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    assert collect_sorted_rows(resolved_df, *columns) == sort_rows(
        compute_expected_records(build_pages())
    )


def test_revisits_omit_payload_and_reference_original_response(folder):
    files = list(folder.glob("*.warc.gz"))
    assert any(file.name.endswith("-0001.warc.gz") for file in files)
    assert (folder / "_COMMITTED").exists()
    records = [
        record
        for file in files
        for record in read_records(io.BytesIO(gzip.decompress(file.read_bytes())))
    ]
    records_by_id = {record.fields["warc-record-id"]: record for record in records}
    revisits = [record for record in records if record.fields["warc-type"] == "revisit"]
    assert len(revisits) == sum(
        row[1] == "revisit" for row in compute_expected_records(build_pages())
    )
    for fields, payload in revisits:
        original = records_by_id[fields["warc-refers-to"]]
        assert payload == b""
        assert (
            fields["warc-payload-digest"]
            == f"sha256:{hashlib.sha256(original.payload).hexdigest()}"
        )
        assert fields["warc-refers-to-target-uri"] == original.fields["warc-target-uri"]
        assert (
            fields["warc-refers-to-date"]
            == original.fields["warc-date"]
            == "2024-05-01T12:00:00Z"
        )


def test_rewriting_deduplicates_across_crawls(spark, tmp_path):
    for crawl_name, page_ids in {"monday": [4, 5], "tuesday": [2, 3]}.items():
        write_archives(
            spark.createDataFrame(
                [(page_id, "u", "z" * 100) for page_id in page_ids], PAGES_SCHEMA
            ),
            str(tmp_path / crawl_name),
        )
    resolved_df = resolve_revisits(
        read_archives(spark, rewrite_archives(spark, str(tmp_path)))
    )
    assert collect_sorted_rows(resolved_df, "page_id", "refers_to") == [
        (2, None),
        (3, 2),
        (4, 2),
        (5, 2),
    ]


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(EXTERNAL_WARC)
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(
        resolved_df, "record_type", "url", "payload"
    ) == sort_rows(
        [
            ("response", "http://a.example/", b"body"),
            ("revisit", None, b"body"),
            ("revisit", None, None),
        ]
    )


@pytest.mark.parametrize(
    "damaged", [EXTERNAL_WARC[:20], EXTERNAL_WARC[:220], b"not an archive"]
)
def test_corrupt_archive_raises_value_error(damaged):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(damaged)))


def test_handles_empty_input_and_rejects_overwrite(spark, folder):
    empty_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert (
        resolve_revisits(read_archives(spark, write_archives(empty_df))).collect() == []
    )
    with pytest.raises(FileExistsError):
        write_archives(empty_df, str(folder))
