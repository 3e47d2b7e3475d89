"""Read and write web pages as ``.warc.zst`` archives on any file system that Spark can access."""

import io
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, struct
from pyspark.sql.types import StructType

from lendwright.llm import warc_format
from lendwright.llm.batches import (
    Batches,
    Columns,
    arrow_schema,
    map_batches,
    rebatch_by_rows,
    take_up_to,
)
from lendwright.llm.joins import filter_by_group_totals, join_sparse
from lendwright.scratch import Scratch
from lendwright.session import map_concurrently
from lendwright.sources.files import SharedPath

ARCHIVE_BYTES = 32 << 20
MIN_REVISIT_BYTES = 100
LOADED_ARCHIVE_BYTES = 128 << 20

_SUFFIX = ".warc.zst"
_SAMPLE_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_SCHEMA = (
    "path string, offset long, length long, record_type string, url string, headers map<string, string>, "
    "http_headers map<string, string>, payload binary, payload_bytes long, error string"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 3,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to archives in ``folder``, which must not exist.

    The payload is the UTF-8 encoded HTML, or empty for NULL. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id becomes a response record, and the others become revisit records that
    refer to it and have no payload. A page with a NULL id is always a response, and rows that share an id each get a
    record. A NULL url is written as ``about:blank``. Ids are stored in the ``Page-ID`` and ``Refers-To-Page-ID``
    headers. Other columns are ignored, and empty input produces no records.

    Each task trains a compression dictionary on its first records and rolls to a new archive after ``archive_bytes``.
    """
    spark, captured = pages.sparkSession, (
        captured or datetime.now(timezone.utc)
    ).astimezone(timezone.utc)
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    df = pages.select(
        col("page_id").cast("long").alias("page_id"), col("url").cast("string"), payload
    )
    df = df.withColumn("digest", sha2("payload", 256))

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        date = f"{captured:%Y-%m-%dT%H:%M:%SZ}"
        timestamp = captured.isoformat()
        records = (
            _build_page_record(page, date, timestamp)
            for batch in rebatch_by_rows(batches)
            for page in _iter_pages(batch)
        )
        return (
            {"archive": [archive]}
            for archive in _build_archives(records, archive_bytes, level)
        )

    with Scratch(spark) as scratch:
        join_key = struct("page_id", "digest")
        aggs = {"first": F.min("page_id"), "last": F.max("page_id")}
        digests = scratch.store(
            df.filter(length("payload") >= min_revisit_bytes).select(
                "page_id", "digest"
            )
        )
        is_duplicate = col("first") < col("last")
        duplicates = filter_by_group_totals(
            digests, ["digest"], "page_id", is_duplicate, scratch.store, **aggs
        )
        revisits = duplicates.filter("page_id > first").select(
            join_key.alias("key"), col("first").alias("refers_to")
        )
        joined = join_sparse(
            df, join_key, scratch.store(revisits.distinct()), by="page_id"
        )
        archives = map_batches(joined, encode_partition, "archive binary")
        # The text writer copies bytes unchanged, and its commit protocol discards files from failed task attempts.
        writer = archives.select(col("archive").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(folder, compression="none", lineSep="\n")

    def rename_part(name: str) -> None:
        SharedPath(spark, f"{folder}/{name}").move_to(
            f"{folder}/{name.removesuffix('.txt')}{_SUFFIX}"
        )

    map_concurrently(
        spark,
        rename_part,
        (
            name
            for name in SharedPath(spark, folder).names()
            if name.startswith("part-")
        ),
    )


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = warc_format.MAX_RECORD_BYTES,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read all ``.warc.zst`` files under ``path``, one row per record. Each archive is read by a single task.

    Spark loads archives of up to ``LOADED_ARCHIVE_BYTES``. Larger ones are streamed through Arrow's file systems, so
    a task never holds them in memory. Nothing is skipped silently: a corrupt frame, a missing header, or a length or
    digest mismatch produces a row with the reason in ``error``.

    Spark cannot push column pruning into a Python task, so pass the ``columns`` you need. Every record is still fully
    decoded and validated.

    Returns:
        The frame's ``path``, ``offset`` and ``length``; ``record_type`` and ``url``; ``headers`` and ``http_headers``,
        keyed by lower-case name; the ``payload`` as stored, without HTTP headers; ``payload_bytes``, which for a
        revisit is its HTTP Content-Length; and ``error``, which is NULL for a valid record.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True)
        .load(path)
    )
    loaded = files.filter(col("length") <= LOADED_ARCHIVE_BYTES).select(
        "path", "content"
    )
    streamed = files.filter(col("length") > LOADED_ARCHIVE_BYTES).select("path")
    # Skip the union if possible: both scans schedule tasks for all files, and even empty tasks call a Python worker.
    archives = (
        loaded
        if streamed.isEmpty()
        else loaded.unionByName(streamed, allowMissingColumns=True)
    )
    full_schema = StructType.fromDDL(_RECORD_SCHEMA)
    schema = StructType([full_schema[name] for name in columns or full_schema.names])
    batch_schema = arrow_schema(schema)

    def read_rows(path: pa.Scalar, content: pa.Scalar) -> Iterator[dict]:
        with (
            io.BytesIO(content.as_py()) if content.is_valid else _open(path.as_py())
        ) as stream:
            for record in warc_format.read_archive(stream, max_record_bytes):
                yield _record_to_row(path.as_py(), record)

    def decode_partition(batches: Batches) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for file in zip(batch["path"], batch["content"])
            for row in read_rows(*file)
        )
        while chunk := take_up_to(
            rows, _BATCH_BYTES, lambda row: 1024 + len(row["payload"] or b"")
        ):
            yield pa.RecordBatch.from_pylist(chunk, batch_schema)

    return map_batches(archives, decode_partition, schema)


def _iter_pages(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over rows as ``(page_id, refers_to, url, payload, digest)`` tuples."""
    # NumPy converts strings much faster than ``to_pylist``, but would cast id columns containing NULLs to float.
    ids = (batch[name].to_pylist() for name in ("page_id", "refers_to"))
    texts = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("url", "payload", "digest")
    )
    return zip(*ids, *texts)


def _build_page_record(page: tuple, date: str, timestamp: str) -> bytes:
    """Serialise a page. ``date`` is the WARC-Date header; the exact capture ``timestamp`` is hashed into record ids."""
    page_id, original_id, url, payload, digest = page

    def make_record_id(target_page_id: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str((target_page_id, digest, timestamp)))}>"

    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["Page-ID"] = page_id
    if original_id is not None:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original_id),
        }
        headers["Refers-To-Page-ID"] = original_id
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_format.serialise_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if original_id is None else b""
    )
    return warc_format.serialise(headers, block)


def _build_archives(
    records: Iterator[bytes], archive_bytes: int, level: int
) -> Iterator[bytes]:
    """Yield complete archives. Each ends with a skippable frame header so readers ignore the text writer's newline."""
    samples = take_up_to(records, _SAMPLE_BYTES, len)
    dictionary_frame, compressor = warc_format.start_archive(samples, level)
    frames = map(compressor.compress, chain(samples, records))
    while archive_frames := take_up_to(frames, archive_bytes, len):
        yield b"".join(
            [dictionary_frame, *archive_frames, warc_format.skippable_frame_header(1)]
        )


def _open(uri: str) -> io.BufferedReader:
    fs, path = FileSystem.from_uri(uri)
    return io.BufferedReader(fs.open_input_file(path), _BATCH_BYTES)


def _record_to_row(path: str, record: warc_format.Record) -> dict:
    headers = record.headers
    payload = record.block
    error = record.error
    http_headers = None
    if payload is not None and headers.get("content-type", "").startswith(
        "application/http"
    ):
        raw_headers, _, payload = payload.partition(warc_format.BLANK_LINE)
        http_headers = warc_format.parse_headers(raw_headers)[1]
    if headers.get("warc-type") == "revisit":
        payload = None
        size = warc_format.parse_content_length(http_headers or {})
    else:
        size = None if payload is None else len(payload)
    is_complete = (
        payload is not None
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    if is_complete and "transfer-encoding" not in (http_headers or {}):
        if not error and warc_format.digest_differs(
            headers.get("warc-payload-digest"), payload
        ):
            error = "wrong payload digest"
    return {
        "path": path,
        "offset": record.offset,
        "length": record.length,
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "payload_bytes": size,
        "error": error,
    }
