"""Test that WARC archives round-trip byte for byte in bounded memory. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from collections import defaultdict
from pathlib import Path

import pytest

from tenura.llm import jobs, warc
from tenura.llm.specifications import ARCHIVED_PAGES_SQL
from tenura.llm.warc_format import Chunk, read_chunks, write_records
from tests.llm.corpus import run_corpus_sql, make_documents
from tests.support import assert_same_table, collect_multiset, collect_tuples

DUPLICATE_HTML = "é" * 500
PAGES = [
    (1, "https://a.example/", DUPLICATE_HTML),
    (7, "https://b.example/\r\nWARC-Type: forged", DUPLICATE_HTML),
    (None, "https://c.example/", DUPLICATE_HTML),
    (2, "https://d.example/", "x" * 999),
    (3, None, "x" * 999),
    (4, "https://é.example/", None),
    (5, "", ""),
    (
        6,
        "https://f.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0霧" * 3000,
    ),
    *[(8, "https://g.example/", "y" * 1400)] * 2,
]


def create_pages_df(spark, rows):
    return make_documents(spark, rows, "page_id bigint, url string, html string")


def write_page_archives(spark, rows, output_dir, **options):
    chunks_df = warc.pages_to_chunks(
        create_pages_df(spark, rows), "2024-01-01T00:00:00Z", chunk_bytes=700
    )
    return warc.write_archives(chunks_df, str(output_dir), in_order=True, **options)


def make_warc_record(headers, block):
    return b"WARC/1.0\r\n%bcontent-length: %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def test_edge_case_pages_round_trip_with_revisits_and_running_digests(spark, tmp_path):
    chunks_df = warc.read_archives(
        write_page_archives(spark, PAGES, tmp_path / "with space", archive_bytes=600),
        chunk_bytes=333,
    )
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        is_revisit = page_id in (1, None)
        type_and_reference = ("revisit", 7) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert collect_multiset(
        warc.archived_pages(chunks_df).drop("url", "chunks")
    ) == collect_multiset(expected)
    payloads = defaultdict(bytes)
    for chunk in sorted(
        chunks_df.dropDuplicates(["record_id", "chunk_no"]).collect(),
        key=lambda row: row.chunk_no,
    ):
        page_id = chunk.headers.get(warc.PAGE_ID_FIELD)
        payloads[page_id] += chunk.data
        assert len(chunk.data) <= 333 and chunk.intact is not False
        assert chunk.running_sha1 == hashlib.sha1(payloads[page_id]).hexdigest()
    assert (payloads["6"], payloads["1"]) == (PAGES[7][2].encode(), b"")


def test_archives_use_standard_format_and_shuffled_chunks_write_same_records(
    spark, tmp_path
):
    chunks_df = warc.read_archives(
        write_page_archives(spark, PAGES[:-1], tmp_path / "first"), chunk_bytes=500
    )
    warc.write_archives(chunks_df.repartition(5), str(tmp_path / "second"))
    first, second = (
        b"".join(
            gzip.decompress(file.read_bytes())
            for file in Path(tmp_path, name).glob("*.warc.gz")
        )
        for name in ("first", "second")
    )
    assert sorted(first.split(b"WARC/1.1\r\nWARC-Type: ")) == sorted(
        second.split(b"WARC/1.1\r\nWARC-Type: ")
    )
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 999\r\n\r\n"
        + b"x" * 999
    )
    assert (
        first.count(b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)) == 2
    )
    assert b"\nWARC-Type: forged" not in first


def test_ignores_orphan_files_and_rejects_existing_output_dir(spark, tmp_path):
    write_page_archives(spark, PAGES[:1], tmp_path / "out")
    (archive_path,) = (tmp_path / "out").glob("*.warc.gz")
    (tmp_path / "out/lost.warc.gz").write_bytes(archive_path.read_bytes())
    assert (
        warc.read_archives(
            warc.read_archive_index(spark, str(tmp_path / "out"))
        ).count()
        == 1
    )
    with pytest.raises(FileExistsError):
        write_page_archives(spark, PAGES, tmp_path / "out")


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.archived_pages(
        warc.read_archives(write_page_archives(spark, [], tmp_path / "out"))
    ).isEmpty()


def test_reads_external_archives_and_verifies_digests(spark, tmp_path):
    digest_header = b"WARC-Payload-Digest: sha1:%b\r\n" % base64.b32encode(
        hashlib.sha1(b"body").digest()
    )
    response_headers = (
        b"Content-Type: application/http;\r\n msgtype=response\r\n" + digest_header
    )
    records = make_warc_record(
        b"WARC-Type: warcinfo\r\n", b"a: b\r\n"
    ) + make_warc_record(response_headers, b"HTTP/1.0 200 OK\n\nbody")
    (tmp_path / "plain.warc").write_bytes(records)
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(make_warc_record(digest_header, b"changed"))
    )
    chunks_df = warc.read_archives(warc.find_archives(spark, f"{tmp_path}/*.warc*"))
    assert collect_multiset(chunks_df.select("data", "intact")) == collect_multiset(
        [(b"a: b\r\n", None), (b"body", True), (b"changed", False)]
    )


@pytest.mark.parametrize(
    "content",
    [
        b"<html>",
        b"WARC/1.1\r\n\r\n",
        make_warc_record(b"", b"body")[:-6],
        make_warc_record(b"", b"body")[:-4] + b"more",
    ],
)
def test_rejects_corrupt_archives(content):
    with pytest.raises(ValueError):
        list(read_chunks(io.BytesIO(content), 100))


@pytest.mark.parametrize("numbers", [[1, 0], [0], [0, 2], [0, 0]])
def test_rejects_missing_or_out_of_order_chunks(numbers):
    with pytest.raises(ValueError):
        write_records(
            (Chunk("id", chunk_no, {}, b"", 4, b"ab") for chunk_no in numbers),
            io.BytesIO(),
            1000,
            1,
        )


def test_writes_and_reads_large_record_in_bounded_memory():
    chunk_data = bytes(1 << 16)
    num_chunks = 2000
    buffer = io.BytesIO()
    tracemalloc.start()
    write_records(
        (
            Chunk("id", chunk_no, {}, b"", num_chunks * len(chunk_data), chunk_data)
            for chunk_no in range(num_chunks)
        ),
        buffer,
        1,
        1,
    )
    buffer.seek(0)
    bytes_read = sum(
        len(chunk.data) for chunk in read_chunks(gzip.open(buffer), len(chunk_data))
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == num_chunks * len(chunk_data) > 30 * peak_memory


def test_archived_pages_matches_sql_specification(spark, large):
    actual = jobs.archived_pages(spark, large).toArrow()
    assert_same_table(actual, run_corpus_sql(large, ARCHIVED_PAGES_SQL))
    assert collect_tuples(actual)
