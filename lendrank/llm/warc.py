"""Write WARC archives, make them splittable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start.
`normalize_archives` decompresses such a file once, rewrites each record as its own gzip member, and writes the member
offsets to a sidecar index. Any task can then seek to any record.

Payloads are never shuffled: duplicates are detected by digest and replaced with revisit records during the rewrite.
Tasks access storage through Arrow file systems. A file becomes visible only when complete, under a name derived from
its content or source, so task retries are idempotent.
"""

import gzip
import hashlib
import io
import json
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendrank.llm.batches import map_partition_rows
from lendrank.llm.corpus import sanitize_text
from lendrank.llm.skew import with_group_aggregates
from lendrank.llm.warc_records import (
    END_OF_HEADER,
    DamagedArchiveError,
    Record,
    StagedFile,
    open_for_reading,
    payload_digest,
    read_records,
)
from lendrank.session import get_shuffle_partitions
from lendrank.sources import files
from lendrank.sources.scratch import materialize

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".idx.jsonl"
_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"
_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, captured_at string, page_id long, refers_to_record string, "
    "payload_digest string, payload binary"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_MAX_TASKS = 100_000


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    archive_bytes: int = 64 << 20,
) -> DataFrame:
    """Write one response record per row (`page_id`, `url`, `html`) to archives that are each a single gzip stream.

    Returns the manifest: `archive`, `record_id`, `page_id`, `payload_digest` and `payload_bytes` for every record.
    Only archives listed in the manifest are valid output. Files roll over after `archive_bytes` of headers and payloads.
    A null `html` becomes an empty payload, a null `url` becomes `about:blank`, and a null id is omitted from the header.
    Duplicate rows each get a record, extra columns are ignored, and empty input writes no files.
    """
    output_dir = files.ensure_directory(pages.sparkSession, output_dir)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        partition_id = TaskContext.get().partitionId()
        responses = (
            _build_response_record(page, f"{output_dir}/{partition_id}/{i}", warc_date)
            for i, page in enumerate(rows)
        )
        for first_response in responses:
            yield from _write_archive(
                chain([first_response], responses), output_dir, archive_bytes
            )

    sanitized = pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary"),
    )
    schema = "archive string, record_id string, page_id long, payload_digest string, payload_bytes long"
    return materialize(
        map_partition_rows(
            sanitized.toDF("page_id", "url", "payload"), write_partition, schema
        )
    )


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the URI of each `archive` under a directory, such as a crawler's output directory."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}", recursiveFileLookup=True
    )
    return reader.load(directory).select(F.col("path").alias("archive"))


def plan_revisits(manifest: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Return `archive`, `record_id` and `original_id` for each record whose payload duplicates another record's.

    Only payloads of at least `min_payload_bytes` are deduplicated. The record with the largest page id is kept as the
    original, with null ids sorting lowest.
    """
    eligible = manifest.filter(F.col("payload_bytes") >= min_payload_bytes)
    original_id = F.max(F.struct("page_id", "record_id"))["record_id"].alias(
        "original_id"
    )
    aggregates = [original_id, F.count("*").alias("records")]
    duplicates = with_group_aggregates(
        eligible,
        "payload_digest",
        aggregates,
        spread_by=["record_id"],
        where="records > 1",
    )
    return duplicates.filter("record_id != original_id").select(
        "archive", "record_id", "original_id"
    )


def normalize_archives(
    archives: DataFrame, output_dir: str, revisits: DataFrame | None = None
) -> DataFrame:
    """Rewrite each `archive` to `output_dir` with one gzip member per record and a sidecar index of their offsets.

    Returns `source`, `archive` and `n_records` for each file. Records are copied byte for byte, in bounded memory,
    except for the `revisits` from `plan_revisits`. A corrupt archive fails the job and is named in the error.
    """
    output_dir = files.ensure_directory(archives.sparkSession, output_dir)

    def normalize_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for source, entries in groupby(rows, itemgetter("archive")):
            original_ids = {
                entry["record_id"]: entry["original_id"]
                for entry in entries
                if entry.get("record_id")
            }
            yield _normalize_archive(source, output_dir, original_ids)

    sources = archives.select("archive").dropna().distinct()
    work_items = (
        sources
        if revisits is None
        else sources.unionByName(revisits, allowMissingColumns=True)
    )
    # These rows are small but expensive to process, so base the partition count on file count rather than data size.
    partitioned = work_items.repartition(
        min(2 * sources.count() + 1, _MAX_TASKS), "archive"
    ).sortWithinPartitions("archive")
    return materialize(
        map_partition_rows(
            partitioned,
            normalize_partition,
            "source string, archive string, n_records long",
        )
    )


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read `archive`, `offset`, `length`, `record_id`, `record_type` and `url` for each record in a normalized directory."""
    entries = spark.read.schema(_INDEX_SCHEMA).json(
        directory, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return entries.withColumn(
        "archive",
        F.concat(F.lit(f"{files.ensure_directory(spark, directory)}/"), "archive"),
    )


def read_indexed_records(index: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Read the records referenced by an index. Filter the index first to read a subset.

    The columns are `record_id`, `record_type`, `url`, `captured_at`, `page_id`, `refers_to_record`, `payload`, and
    `payload_digest`, which is computed from the bytes read and validated against the header's SHA-1, if present.
    `payload` and `payload_digest` are null for revisit records.
    Archives are read in splits of `split_bytes`, so even a single archive is read in parallel.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for archive, entries in groupby(rows, itemgetter("archive")):
            with open_for_reading(archive) as file:
                for entry in entries:
                    member = io.BytesIO(file.read_at(entry["length"], entry["offset"]))
                    yield from (
                        _record_to_row(record, archive)
                        for record in read_records(member, archive)
                    )

    num_partitions = get_shuffle_partitions(index.sparkSession)
    byte_ranges = index.select("archive", "offset", "length")
    partitioned = byte_ranges.repartition(
        num_partitions, "archive", F.floor(F.col("offset") / split_bytes)
    )
    return map_partition_rows(
        partitioned.sortWithinPartitions("archive", "offset"),
        read_partition,
        _RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` for each record.

    A revisit takes its size and digest from the original response, and `refers_to` is that response's page id.
    """
    metadata = materialize(
        records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload", "url"
        )
    )
    originals = metadata.filter("record_type != 'revisit'").select(
        F.col("record_id").alias("holder"),
        F.col("page_id").alias("holder_page"),
        "payload_bytes",
        "payload_digest",
    )
    is_revisit = F.col("record_type") == "revisit"
    original_id = F.when(is_revisit, F.col("refers_to_record")).otherwise(
        F.col("record_id")
    )
    resolved = metadata.select(
        "page_id", "record_type", original_id.alias("holder")
    ).join(originals, "holder", "left")
    refers_to = F.when(is_revisit, F.col("holder_page")).alias("refers_to")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def _build_response_record(
    page: dict, row_key: str, warc_date: str
) -> tuple[Record, dict]:
    """Build the response record and manifest entry for a page."""
    payload = page["payload"]
    url = quote(page["url"], safe=string.punctuation) or "about:blank"
    digest = payload_digest(payload)
    record_key = f"{row_key} {warc_date} {page['page_id']} {url} {digest}"
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    entry = dict(
        record_id=record_id,
        page_id=page["page_id"],
        payload_digest=digest,
        payload_bytes=len(payload),
    )
    return (
        Record.of(
            fields, _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + payload
        ),
        entry,
    )


def _write_archive(
    responses: Iterator[tuple[Record, dict]], output_dir: str, archive_bytes: int
) -> list[dict]:
    """Write responses until one archive is full, and return its manifest entries.

    The compression level is low because the archive is rewritten before it is read.
    """
    staged_file = StagedFile(output_dir)
    entries = []
    bytes_written = 0
    with gzip.GzipFile(
        fileobj=staged_file.stream, mode="wb", compresslevel=1, mtime=0
    ) as stream:
        for record, entry in responses:
            record.write_to(stream)
            entries.append(entry)
            bytes_written += len(record.header) + entry["payload_bytes"]
            if bytes_written >= archive_bytes:
                break
    archive_uri = staged_file.publish(
        _short_digest("".join(entry["record_id"] for entry in entries)) + ARCHIVE_SUFFIX
    )
    return [entry | {"archive": archive_uri} for entry in entries]


def _normalize_archive(
    source: str, output_dir: str, original_ids: dict[str, str]
) -> dict:
    stem = source.rpartition("/")[2].removesuffix(ARCHIVE_SUFFIX).lstrip("._")
    archive_name = f"{stem}-{_short_digest(source)}{ARCHIVE_SUFFIX}"
    archive_file = StagedFile(output_dir)
    index_file = StagedFile(output_dir)
    num_records = 0
    with open_for_reading(source) as file:
        for record in read_records(file, source):
            fields, offset = record.fields(), archive_file.stream.tell()
            original_id = original_ids.get(fields.get("warc-record-id"))
            with gzip.GzipFile(
                fileobj=archive_file.stream, mode="wb", compresslevel=6, mtime=0
            ) as member:
                (record.as_revisit(original_id) if original_id else record).write_to(
                    member
                )
            entry = {
                "archive": archive_name,
                "offset": offset,
                "length": archive_file.stream.tell() - offset,
                "record_id": fields.get("warc-record-id"),
                "record_type": "revisit" if original_id else fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
            }
            index_file.stream.write(json.dumps(entry).encode() + b"\n")
            num_records += 1
    # Publish the index last, since readers use it to discover records.
    archive_uri = archive_file.publish(archive_name)
    index_file.publish(archive_name + INDEX_SUFFIX)
    return {"source": source, "archive": archive_uri, "n_records": num_records}


def _record_to_row(record: Record, archive: str) -> dict:
    fields = record.fields()
    block = b"".join(record.block)
    page_id = fields.get("warc-page-id", "")
    row = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "refers_to_record": fields.get("warc-refers-to"),
    }
    if row["record_type"] == "revisit":
        return row
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(END_OF_HEADER)[2] if is_http else block
    digest = payload_digest(payload)
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if (
        algorithm == "SHA1"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        raise DamagedArchiveError(
            f"The payload of {row['record_id']} in {archive} does not match its digest."
        )
    return row | {"payload": payload, "payload_digest": digest}


def _short_digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
