"""Read and write web archives as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory. ``bundles`` holds ``.warc.zst`` files, in which records are grouped into
independent frames. ``index`` is a Parquet table that maps each record ID to its bundle, frame and
offset in that frame, so reading a record decompresses only one frame.

Each task attempt writes uniquely named bundles, and Spark commits the index rows of only one
attempt. Readers use the index, so orphaned files from a lost executor are never read. The
directory must be on a file system that PyArrow can access from every executor.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from annals.llm.expressions import digest
from annals.llm.frames import stored
from annals.llm.seekable import FrameReader, FrameWriter
from annals.operators.skew import lookup_join, shuffle_partitions
from annals.sources.files import Location

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PLACEHOLDER_URI = "about:invalid#unknown"
_BLANK_LINE = b"\r\n\r\n"


def write_archive(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    frame_bytes: int = 1 << 20,
    bundle_frames: int = 1024,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row (``page_id``, ``url``, ``html``) to a new archive.

    Returns the index. The payload is the full HTML in UTF-8. Identical payloads of at least
    ``revisit_from_bytes`` are deduplicated: the page with the largest ID becomes the response, and
    the others become revisit records that refer to it. A frame is flushed once it reaches
    ``frame_bytes``; records are never split. ``captured_at`` sets the record date (default: now).

    A null ``html`` is written as an empty payload. Null IDs and URLs read back as null; a null ID
    sorts lowest, and the record ID breaks ties. Characters that are invalid in a URI are
    percent-encoded. Duplicate rows produce duplicate records, and empty input an empty archive.
    """
    spark = pages.sparkSession
    bundles_path = (Location(spark, folder) / "bundles").absolute()
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = _file_system(bundles_path)
        frames = _iter_frames(_iter_rows(batches), warc_date, frame_bytes)
        for first_frame in frames:
            fs.create_dir(directory)
            bundle_name = f"{uuid.uuid4().hex}.warc.zst"
            with fs.open_output_stream(
                f"{directory}/{bundle_name}", compression=None
            ) as stream:
                writer = FrameWriter(stream)
                for content, entries in chain(
                    [first_frame], islice(frames, bundle_frames - 1)
                ):
                    location = {"bundle": bundle_name, "frame": writer.append(content)}
                    yield pa.RecordBatch.from_pylist(
                        [entry | location for entry in entries], _INDEX_SCHEMA
                    )
                writer.finish()

    index = _with_response_refs(pages, revisit_from_bytes).mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(str(Location(spark, folder) / "index"))
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: ``record_id``, ``page_id``, ``bundle``, ``frame`` and ``offset``."""
    reader = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA))
    return reader.parquet(str(Location(spark, folder) / "index"))


def read_records(entries: DataFrame, folder: str) -> DataFrame:
    """Read the records for the given index entries, loading only the frames that contain them.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest`` (SHA-1
    in Base32), ``payload`` (for responses) and ``refers_to`` (for revisits, the response's record
    ID). A frame or payload checksum mismatch fails the job.
    """
    spark = entries.sparkSession
    bundles_path = (Location(spark, folder) / "bundles").absolute()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = _file_system(bundles_path)
        for bundle_name, bundle_entries in groupby(
            _iter_rows(batches), itemgetter("bundle")
        ):
            with fs.open_input_file(f"{directory}/{bundle_name}") as stream:
                reader = FrameReader(stream)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    content = reader.read(frame_index)
                    records = [
                        parse_record(content, entry["offset"])
                        for entry in frame_entries
                    ]
                    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    # Index entries are far smaller than their records, so Spark must not coalesce partitions by size.
    return (
        entries.select("bundle", "frame", "offset")
        .repartition(shuffle_partitions(spark), "bundle", "frame")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
    )


def format_record(page: dict, warc_date: str) -> bytes:
    """Serialize a page as a revisit if its ``response`` is another record, else as a response."""
    payload = page["payload"]
    response = page["response"]
    is_revisit = response is not None and response["record_id"] != page["record_id"]
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if is_revisit else payload
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _as_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE_URI
        headers["WARC-Refers-To"] = f"<{response['record_id']}>"
        headers["WARC-Refers-To-Target-URI"] = _as_uri(response["url"])
        headers["WARC-Refers-To-Date"] = warc_date
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse_record(content: bytes, offset: int) -> dict:
    """Parse the record at ``offset`` into the fields documented in ``read_records``."""
    if not content.startswith(b"WARC/", offset):
        raise ValueError(f"no record begins at offset {offset}")
    header_end = content.index(_BLANK_LINE, offset)
    _, *lines = content[offset:header_end].decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(_BLANK_LINE)
    block = content[block_start : block_start + int(headers["Content-Length"])]
    record = {
        "record_id": headers["WARC-Record-ID"].strip("<>"),
        "record_type": headers["WARC-Type"],
        "page_id": int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
        "url": (
            None
            if headers["WARC-Target-URI"] == _PLACEHOLDER_URI
            else headers["WARC-Target-URI"]
        ),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
    }
    if record["record_type"] == "revisit":
        return record | {"refers_to": headers["WARC-Refers-To"].strip("<>")}
    payload = block.partition(_BLANK_LINE)[2]
    if _sha1(payload) != record["payload_digest"]:
        raise ValueError(
            f"the payload of {record['record_id']} doesn't match its digest"
        )
    return record | {"payload": payload}


def _with_response_refs(pages: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Add a ``record_id`` to each page, and a ``response`` reference for duplicate payloads.

    Groups by digest rather than payload, and joins the pages only to the duplicated digests.
    """
    identity_hash = md5(to_json(struct("page_id", "url", "key")))
    # Use a name-based (version 3) UUID so that record IDs are deterministic across runs.
    record_id = regexp_replace(
        identity_hash,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$",
        "urn:uuid:$1-$2-3$3-8$4-$5",
    )
    keyed_pages = (
        pages.select(
            col("page_id").cast("bigint"),
            make_valid_utf8(col("url").cast("string")).alias("url"),
            coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
        )
        .withColumn("key", digest(col("payload")))
        .withColumn("record_id", record_id)
    )
    responses = (
        keyed_pages.where(length("payload") >= revisit_from_bytes)
        .groupBy("key")
        .agg(
            expr("max(struct(page_id, record_id, url)) AS response"),
            count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    return lookup_join(keyed_pages, stored(responses, "responses"), ["key"]).drop("key")


def _iter_frames(
    pages: Iterable[dict], warc_date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list]]:
    """Yield each frame's uncompressed content and the index entries of its records."""
    content, entries = bytearray(), []
    for page in pages:
        entries.append(
            {
                "record_id": page["record_id"],
                "page_id": page["page_id"],
                "offset": len(content),
            }
        )
        content += format_record(page, warc_date)
        if len(content) >= frame_bytes:
            yield bytes(content), entries
            content, entries = bytearray(), []
    if entries:
        yield bytes(content), entries


def _iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            yield from batch.slice(offset, chunk_size).to_pylist()


def _file_system(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _as_uri(url: str | None) -> str:
    return _PLACEHOLDER_URI if url is None else quote(url, safe=string.punctuation)


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
