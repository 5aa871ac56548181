"""Tests for WARC round trips, deterministic output and corruption detection."""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from feedtide.llm.queries import warc_round_trip
from feedtide.llm.warc import WarcLayout, read_warc, with_referred_pages, write_warc
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import index_by_id, prose, read_table_rows
from tests.tables import make_df

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = WarcLayout(shard_bytes=40_000, file_bytes=8_000)


def make_pages() -> list[tuple]:
    return [
        (n, f"https://example.org/{n}", prose(n if n % 3 else 0, 100))
        for n in range(150)
    ]


def read_output_files(folder: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted((folder / "files").iterdir())
    }


def test_round_trip_preserves_edge_case_pages(spark, tmp_path):
    # The first page is crafted to mimic WARC record framing.
    rows = [
        (
            7,
            "http://a/\r\nWARC-Type: x",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        ),
        (5, None, None),
        (9, "", ""),
        (3, "http://b/é", "é😀\x00"),
        (-2, "http://c", "é😀\x00"),
        (2**62, "http://d", prose(1, 700_000)),
        (None, "http://e", "é😀\x00"),
    ]
    archive_uri = f"file://{tmp_path}/an archive"
    write_warc(
        make_df(spark, [(*row, 1) for row in rows], f"{PAGE_SCHEMA}, payload int"),
        archive_uri,
    )
    records = index_by_id(with_referred_pages(read_warc(spark, archive_uri)))
    assert {
        n: row.refers_to for n, row in records.items() if row.record_type == "revisit"
    } == {9: 5, 3: -2}
    for page_id, _, html in rows:
        row, payload = records[page_id], (html or "").encode()
        assert records[row.refers_to or page_id].payload == payload
        assert row.payload_bytes == len(payload)
    assert [records[n].url for n in (7, 5)] == [
        "http://a/%0D%0AWARC-Type:%20x",
        "about:blank",
    ]


def test_files_are_sorted_size_limited_and_independent_of_row_order(spark, tmp_path):
    manifest = (
        write_warc(
            make_df(spark, make_pages(), PAGE_SCHEMA), str(tmp_path / "a"), SMALL_LAYOUT
        )
        .sort("file")
        .collect()
    )
    write_warc(
        make_df(spark, make_pages()[::-1], PAGE_SCHEMA).repartition(3),
        str(tmp_path / "b"),
        SMALL_LAYOUT,
    )
    files = read_output_files(tmp_path / "a")
    assert files == read_output_files(tmp_path / "b")
    assert [(row.file, row.bytes, row.sha256) for row in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert 1 < len({name.split("-")[1] for name in files}) < len(files)
    assert max(map(len, files.values())) <= SMALL_LAYOUT.file_bytes
    assert [
        n for row in manifest for n in range(row.first_page_id, row.last_page_id + 1)
    ] == list(range(150))


def test_write_is_idempotent_and_ignores_orphaned_temp_files(spark, tmp_path):
    pages_df = make_df(spark, make_pages(), PAGE_SCHEMA)
    write_warc(pages_df, str(tmp_path), SMALL_LAYOUT)
    (tmp_path / "files" / ".pages-000001-00000-lost.open").write_bytes(b"half a rec")
    files_before = read_output_files(tmp_path)
    write_warc(pages_df, str(tmp_path), SMALL_LAYOUT)
    assert read_output_files(tmp_path) == files_before
    assert collect_sorted_rows(read_warc(spark, str(tmp_path)), "page_id") == [
        (n,) for n in range(150)
    ]


def test_revisit_records_handle_small_payloads_and_duplicate_rows(spark, tmp_path):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        *[(3, "u", "abc")] * 2,
        *[(4, "u", "abc")] * 2,
    ]
    write_warc(
        make_df(spark, rows, PAGE_SCHEMA),
        str(tmp_path),
        WarcLayout(min_revisit_bytes=3),
    )
    actual = collect_sorted_rows(
        with_referred_pages(read_warc(spark, str(tmp_path))), "page_id", "refers_to"
    )
    assert actual == [(1, None), (2, None), (3, None), (3, None), (4, 3), (4, 3)]


def test_read_fails_on_corrupted_payload(spark, tmp_path):
    write_warc(make_df(spark, [(1, "u", "genuine")], PAGE_SCHEMA), str(tmp_path))
    (path,) = (tmp_path / "files").iterdir()
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"genuine", b"altered")
        )
    )
    with pytest.raises(PythonException, match="cut off or altered"):
        read_warc(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(make_df(spark, [], PAGE_SCHEMA), str(tmp_path)).collect() == []
    assert with_referred_pages(read_warc(spark, str(tmp_path))).collect() == []


def test_round_trip_report_matches_sample_data(spark, sample_dir):
    payloads = {
        row["page_id"]: row["html"].encode()
        for row in read_table_rows(sample_dir, "pages")
    }
    assert collect_sorted_rows(warc_round_trip(spark, sample_dir)) == [
        (
            page_id,
            len(payload),
            b32encode(hashlib.sha1(payload).digest()).decode(),
            "response",
            None,
        )
        for page_id, payload in sorted(payloads.items())
    ]
