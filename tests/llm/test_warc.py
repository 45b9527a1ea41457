import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from lendrank.llm import queries, warc
from tests.llm.samples import random_text, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic crawler records with a repeated header field and a content block larger than one chunk.
WARC_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: %b\r\nWARC-Record-ID: <urn:test:%b>\r\nX-Note: a\r\nX-Note: b\r\n"
    b"content-length: %d\r\n\r\n%b\r\n\r\n"
    % (record_type, record_type, len(block), block)
    for record_type, block in [
        (b"warcinfo", b""),
        (b"resource", bytes(range(256)) * 10_000),
        (b"metadata", b"\r\n\r\nWARC/"),
    ]
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def normalize_and_read_index(spark, tmp_path, content):
    (tmp_path / "crawl").mkdir(exist_ok=True)
    (tmp_path / "crawl" / "first.warc.gz").write_bytes(content)
    warc.normalize_archives(
        warc.list_archives(spark, str(tmp_path / "crawl")), str(tmp_path / "indexed")
    )
    return warc.read_index(spark, str(tmp_path / "indexed"))


def test_pages_round_trip_and_duplicate_payloads_refer_to_max_page_id(
    spark, tmp_path, either_plan
):
    htmls = [
        "<p>é😀</p>",
        None,
        "\r\n\r\nWARC/1.1\r\n\x00",
        "<p>é😀</p>",
        "",
        random_text(400_000, 1),
        "<p>é😀</p>",
    ] * 2
    urls = [
        "https://example.org/é?a=b c",
        None,
        "",
        "http://example.org/\r\nContent-Length: 0",
    ]
    pages = table(
        spark,
        [(n - 3, urls[n % 4], html) for n, html in enumerate(htmls)],
        PAGES_SCHEMA,
    )
    with_conflicting_columns(pages, "payload", "archive", "record_id").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    canonical_ids = {html or "": n - 3 for n, html in enumerate(htmls)}
    expected = [
        (
            page_id,
            len(html.encode()),
            digest(html),
            *(
                ("response", None)
                if canonical_id == page_id
                else ("revisit", canonical_id)
            ),
        )
        for page_id, html in enumerate((html or "" for html in htmls), -3)
        for canonical_id in [canonical_ids[html]]
    ]
    assert sorted(queries.archived_pages(spark, str(tmp_path)).collect()) == expected


def test_handles_duplicate_rows_null_ids_and_small_payloads(spark, tmp_path):
    rows = [
        (1, "u", "long enough"),
        (1, "u", "long enough"),
        (None, "u", "long enough"),
        (2, "u", "a"),
        (3, "u", "a"),
    ]
    manifest = warc.write_archives(
        table(spark, rows, PAGES_SCHEMA), str(tmp_path / "raw crawl"), archive_bytes=1
    )
    written_archives = warc.normalize_archives(
        manifest, str(tmp_path / "out"), warc.plan_revisits(manifest, 2)
    ).collect()
    assert [row.n_records for row in written_archives] == [1] * 5
    pages = warc.resolve_revisits(
        warc.read_indexed_records(warc.read_index(spark, str(tmp_path / "out")))
    )
    assert pages.select("page_id", "record_type", "refers_to").orderBy(
        "page_id", "record_type"
    ).collect() == [
        (None, "revisit", 1),
        (1, "response", None),
        (1, "revisit", 1),
        (2, "response", None),
        (3, "response", None),
    ]


def test_written_archive_is_single_gzip_stream(spark, tmp_path):
    pages = table(
        spark,
        [(n, "https://example.org/", "<p>hi</p>") for n in range(4)],
        PAGES_SCHEMA,
    ).coalesce(1)
    (archive_uri,) = {
        row.archive for row in warc.write_archives(pages, str(tmp_path)).collect()
    }
    decompressor = zlib.decompressobj(wbits=31)
    assert (
        decompressor.decompress(to_local_path(archive_uri).read_bytes()).count(
            b"WARC/1.1\r\n"
        )
        == 4
    )
    assert decompressor.unused_data == b""


def test_normalize_is_idempotent_and_indexes_one_gzip_member_per_record(
    spark, tmp_path
):
    for _ in range(2):
        index = normalize_and_read_index(
            spark, tmp_path, gzip.compress(b"".join(WARC_RECORDS))
        )
    entries = index.orderBy("offset").collect()
    archive_data = to_local_path(entries[0].archive).read_bytes()
    assert [
        gzip.decompress(archive_data[entry.offset : entry.offset + entry.length])
        for entry in entries
    ] == WARC_RECORDS
    assert sum(entry.length for entry in entries) == len(archive_data)
    (record,) = warc.read_indexed_records(
        index.filter("record_type = 'metadata'")
    ).collect()
    assert (record.record_id, record.payload) == (
        "<urn:test:metadata>",
        b"\r\n\r\nWARC/",
    )


# Synthetic examples of corrupt archives.
@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(WARC_RECORDS[1])[:-200],
        gzip.compress(WARC_RECORDS[1][:-200]),
        gzip.compress(b"<html>\n\n"),
        b"plain",
    ],
    ids=["cut stream", "cut record", "no records", "no gzip"],
)
def test_corrupt_archive_raises_with_file_name_and_is_not_indexed(
    spark, tmp_path, content
):
    with pytest.raises(PythonException, match="DamagedArchiveError.*first.warc.gz"):
        normalize_and_read_index(spark, tmp_path, content)
    assert warc.read_index(spark, str(tmp_path / "indexed")).count() == 0


def test_payload_digest_mismatch_raises(spark, tmp_path):
    corrupt_record = WARC_RECORDS[2].replace(
        b"X-Note: a", b"WARC-Payload-Digest: sha1:" + digest("other").encode()
    )  # Synthetic mismatch.
    with pytest.raises(PythonException, match="does not match its digest"):
        warc.read_indexed_records(
            normalize_and_read_index(spark, tmp_path, gzip.compress(corrupt_record))
        ).collect()


def test_empty_input_yields_no_records(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
