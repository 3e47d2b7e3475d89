import io
import random
import re
import struct
import uuid
from datetime import datetime
from hashlib import sha256

import pytest
import zstandard

from lendwright.llm import queries, sql, warc
from lendwright.llm.warc import read_warc, write_warc
from lendwright.llm.warc_format import read_archive, serialise, start_archive
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_same_rows, get_physical_plan, run_sql

# All pages and corrupted archives in these tests are synthetic.
PAGES_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "metadata",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}
RECORD = serialise(HEADERS, b"block\r\n\r\n")


def read_all(*frames, **limits):
    return list(read_archive(io.BytesIO(b"".join(frames)), **limits))


def test_archived_pages_matches_sql(spark, sample_folder):
    assert_same_rows(
        queries.archived_pages(spark, sample_folder),
        run_sql(sql.ARCHIVED_PAGES, sample_folder),
    )


def test_edge_case_and_skewed_payloads_match_sql(spark, tmp_path, as_if_large):
    payloads = [*EDGE_CASE_TEXTS, "é" * 50, "a" * 99, "WARC/1.1\r\n\r\n" * 20] * 2 + [
        "hot" * 40
    ] * 200
    rows = [
        (-page_id, None if page_id % 2 else "a\r\nWARC-Type: x", html)
        for page_id, html in enumerate(payloads)
    ]
    folder = write_tables(
        tmp_path,
        pages=with_conflicting_columns(create_corpus_df(spark, rows, PAGES_SCHEMA)),
    )
    assert_same_rows(
        queries.archived_pages(spark, folder), run_sql(sql.ARCHIVED_PAGES, folder)
    )


def test_pages_round_trip_with_in_memory_and_streaming_reads(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(12)
    rows = [
        (page_id, f"http://example.com/é/{page_id}", generate_text(rng, 200, "bb"))
        for page_id in range(300)
    ]
    rows += [rows[0], (None, *rows[1][1:])]
    folder = tmp_path / "archives"
    write_warc(
        create_corpus_df(spark, rows, PAGES_SCHEMA), str(folder), archive_bytes=20_000
    )
    archives = [path.read_bytes() for path in folder.glob("*.warc.zst")]
    assert sum(archive.startswith(b"\x5d\x2a\x4d\x18") for archive in archives) > 5

    expected = [(url, html.encode(), None) for _, url, html in rows]
    assert_same_rows(
        read_warc(spark, str(folder)).select("url", "payload", "error"), expected
    )
    monkeypatch.setattr(warc, "LOADED_ARCHIVE_BYTES", 0)
    assert_same_rows(
        read_warc(spark, str(folder)).select("url", "payload", "error"), expected
    )


def test_duplicate_and_null_ids_are_distinguished_by_payload(
    spark, tmp_path, as_if_large
):
    a, b, c = "a" * 100, "b" * 101, "c" * 102
    pages = [
        (1, a),
        (1, a),
        (2, b),
        (3, a),
        (3, a),
        (3, b),
        (3, c),
        (3, None),
        (None, a),
        (None, a),
        (4, ""),
    ]
    folder = write_tables(
        tmp_path,
        pages=create_corpus_df(
            spark, [(page_id, None, html) for page_id, html in pages], PAGES_SCHEMA
        ),
    )
    original_ids = {(3, a): 1, (3, b): 2}
    expected = [
        (page_id, len(html or ""), original_ids.get((page_id, html)))
        for page_id, html in pages
    ]
    assert_same_rows(
        queries.archived_pages(spark, folder).select(
            "page_id", "payload_bytes", "refers_to"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "second, scans", [("b" * 100, 1), ("a" * 100, 2)], ids=["distinct", "copies"]
)
def test_revisit_lookup_uses_id_and_is_skipped_without_duplicates(
    spark, tmp_path, monkeypatch, second, scans
):
    plans, map_batches = [], warc.map_batches

    def spy_map_batches(df, *args):
        plans.append(get_physical_plan(df))
        return map_batches(df, *args)

    monkeypatch.setattr(warc, "map_batches", spy_map_batches)
    folder = write_tables(
        tmp_path,
        pages=create_corpus_df(
            spark, [(1, None, "a" * 100), (2, None, second)], PAGES_SCHEMA
        ),
    )
    write_warc(spark.read.parquet(f"{folder}/pages.parquet"), f"{folder}/archives")
    assert len(re.findall(r"FileScan.*html#", plans[0])) == scans
    assert not re.search(r"xxhash64\([^)]*digest", plans[0])


def test_archived_pages_scans_small_archives_once_and_prunes_payload_column(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path, pages=create_corpus_df(spark, [(1, None, "a")], PAGES_SCHEMA)
    )
    plan = get_physical_plan(queries.archived_pages(spark, folder))
    assert plan.count("FileScan") == 1
    assert "payload#" not in plan


def test_payload_is_validated_even_when_not_selected(spark, tmp_path):
    corrupt_record = serialise(HEADERS | {"WARC-Payload-Digest": "sha256:00"}, b"block")
    (tmp_path / "a.warc.zst").write_bytes(
        zstandard.compress(RECORD) + zstandard.compress(corrupt_record)
    )
    records_df = read_warc(spark, str(tmp_path), columns=["error", "payload_bytes"])
    assert_same_rows(records_df, [(None, 9), ("wrong payload digest", 5)])


def test_headers_preserve_large_ids_escaped_urls_and_capture_time(spark, tmp_path):
    first_id = 2**62 + 1
    html = "a" * 99 + "\0"
    folder = str(tmp_path / "archives")
    pages_df = create_corpus_df(
        spark,
        [(first_id, "a\rb", html), (first_id + 2, "a\nb", html), (None, None, html)],
        PAGES_SCHEMA,
    ).coalesce(1)
    write_warc(
        pages_df,
        folder,
        captured=datetime.fromisoformat("2020-01-01T03:04:05.678+01:00"),
    )
    headers_by_url = {
        row.url: row.headers
        for row in read_warc(spark, folder).filter("error IS NULL").collect()
    }

    assert {headers["warc-date"] for headers in headers_by_url.values()} == {
        "2020-01-01T02:04:05Z"
    }
    for url, page_id in {
        "a%0Db": first_id,
        "a%0Ab": first_id + 2,
        "about:blank": None,
    }.items():
        uuid_name = str(
            (
                page_id,
                sha256(html.encode()).hexdigest(),
                "2020-01-01T02:04:05.678000+00:00",
            )
        )
        assert (
            headers_by_url[url]["warc-record-id"]
            == f"<{uuid.uuid5(uuid.NAMESPACE_OID, uuid_name).urn}>"
        )
        assert headers_by_url[url].get("page-id") == (page_id and str(page_id))
    assert (
        headers_by_url["a%0Ab"]["warc-refers-to"]
        == headers_by_url["a%0Db"]["warc-record-id"]
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        queries.archived_pages(
            spark,
            write_tables(tmp_path, pages=create_corpus_df(spark, [], PAGES_SCHEMA)),
        ).count()
        == 0
    )


def test_dictionary_is_required_and_may_be_compressed_or_uncompressed():
    samples = [
        serialise(HEADERS, generate_text(random.Random(seed), 100).encode())
        for seed in range(200)
    ]
    compressed_frame, compressor = start_archive(samples, level=3)
    dictionary = zstandard.decompress(compressed_frame[8:])
    uncompressed_frame = struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary
    for dictionary_frame in (compressed_frame, uncompressed_frame):
        (record,) = read_all(dictionary_frame, compressor.compress(RECORD))
        assert (record.offset, record.block, record.error) == (
            len(dictionary_frame),
            b"block\r\n\r\n",
            None,
        )
    assert "unreadable" in read_all(compressor.compress(samples[0]))[0].error


@pytest.mark.parametrize(
    "frame, error",
    [
        (zstandard.compress(RECORD.replace(b"WARC/1.1", b"WARC/9")), "malformed"),
        (
            zstandard.compress(RECORD.replace(b"WARC-Date", b"Other")),
            "missing header warc-date",
        ),
        (
            zstandard.compress(RECORD.replace(b"metadata", b"response")),
            "missing header warc-target-uri",
        ),
        (
            zstandard.compress(RECORD.replace(b"Length: 9", b"Length: 8")),
            "stated length",
        ),
        (zstandard.compress(RECORD * 2), "stated length"),
        (
            zstandard.compress(RECORD.replace(b"block\r", b"clock\r")),
            "wrong block digest",
        ),
        (zstandard.compress(serialise(HEADERS, bytes(5000))), "more than 2000 bytes"),
        (b"stray bytes" * 2000, "unreadable"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_invalid_frame_and_continues(frame, error):
    valid_frame = zstandard.compress(RECORD)
    before, invalid, after = read_all(
        valid_frame, frame, valid_frame, max_record_bytes=2000
    )
    assert error in invalid.error
    assert (before.error, after.error, invalid.length) == (None, None, len(frame))


def test_truncated_archive_is_reported():
    assert "ends inside" in read_all(zstandard.compress(RECORD)[:-5])[0].error
    assert (
        "ends inside" in read_all(struct.pack("<II", 0x184D2A50, 99), b"short")[0].error
    )
