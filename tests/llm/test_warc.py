"""Test WARC archive layout, revisit records and lossless round trips. All pages are synthetic."""

import base64
import hashlib
import io
from pathlib import Path

import pytest
import zstandard

from tallywatch.llm import jobs, warc, warc_format
from tests.llm.corpora import create_df, sort_rows, generate_text, read_rows

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (1, "http://a.example/1", "<p>shared é</p>"),
    (3, "http://b.example/ü?x=1#top", "<p>shared é</p>"),
    (None, "http://a.example/nameless", "<p>shared é</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://a.example/twice", "twice"),
    (6, "http://a.example/twice", "twice"),
    (7, "http://a.example/7", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (8, "http://a.example/long", generate_text("long", 1_000_000)),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_pages_round_trip_across_multiple_archives(spark, tmp_path):
    archive_dir = str(tmp_path / "with space")
    files_df = warc.write_warc(
        create_df(spark, PAGES, SCHEMA), archive_dir, warc.ArchiveParams(0, 2**20)
    )
    records_df = warc.read_warc(spark, archive_dir)
    rows = records_df.drop("payload").collect()
    assert files_df.count() > 1 and len({row.record_id for row in rows}) == len(PAGES)
    revisits = [
        (row.page_id, row.refers_to) for row in rows if row.record_type == "revisit"
    ]
    assert sort_rows(revisits) == sort_rows([(1, 3), (None, 3), (4, 5), (6, 6)])
    assert sort_rows(
        (row.page_id, row.payload_bytes, row.payload_digest) for row in rows
    ) == sort_rows(
        (page_id, len((html or "").encode()), digest(html))
        for page_id, _, html in PAGES
    )
    restored = sort_rows(map(tuple, warc.restore_pages(records_df).collect()))
    assert restored == sort_rows(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )


def test_skips_revisits_for_small_payloads_and_prevents_header_injection(
    spark, tmp_path
):
    pages = [(1, "http://a.example/\r\nWARC-Type: revisit", "abc"), (2, "x", "abc")]
    archive_dir = f"file://{tmp_path}/archives"
    warc.write_warc(
        create_df(spark, pages, SCHEMA),
        archive_dir,
        warc.ArchiveParams(min_revisit_bytes=4),
    )
    assert sorted(
        warc.read_warc(spark, archive_dir).select("url", "record_type").collect()
    ) == [
        ("http://a.example/%0D%0AWARC-Type:%20revisit", "response"),
        ("x", "response"),
    ]
    with pytest.raises(Exception, match="already exists"):
        warc.write_warc(create_df(spark, pages[:1], SCHEMA), archive_dir)
    assert warc.read_warc(spark, archive_dir).count() == 2


def test_job_writes_zstd_dictionary_and_one_frame_per_record(
    spark, small_dir, tmp_path
):
    archive_dir = tmp_path / "archives"
    pages = read_rows(small_dir, "pages", "page_id", "url", "html")
    assert sorted(
        jobs.warc_round_trip(spark, small_dir, str(archive_dir)).collect()
    ) == sorted(
        (page_id, len(html.encode()), digest(html), "response", None, url)
        for page_id, url, html in pages
    )
    record = warc.read_warc(spark, str(archive_dir)).orderBy("offset").tail(1)[0]
    archive = (archive_dir / Path(record.archive).name).read_bytes()
    dictionary = warc_format.read_dictionary(archive)
    last_frame = archive[record.offset :]
    assert archive[:4] == bytes.fromhex("5d2a4d18")
    assert (
        zstandard.get_frame_parameters(last_frame).dict_id == dictionary.dict_id() != 0
    )
    content = zstandard.ZstdDecompressor(dictionary).decompress(last_frame)
    assert content.startswith(b"WARC/1.1\r\n") and content.endswith(
        record.payload + b"\r\n\r\n"
    )
    assert len(last_frame) < len(zstandard.compress(content))


def test_truncated_archive_raises_error():
    buffer = io.BytesIO()
    warc_format.write_archive(
        buffer, [warc_format.format_record({"WARC-Type": "resource"}, b"x")], 3
    )
    assert [block for _, _, block in warc_format.read_archive(buffer.getvalue())] == [
        b"x"
    ]
    with pytest.raises(ValueError, match="cut off"):
        list(warc_format.read_archive(buffer.getvalue()[:-3]))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        warc.write_warc(create_df(spark, [], SCHEMA), f"{tmp_path}/none").collect()
        == []
    )
    assert warc.read_warc(spark, f"{tmp_path}/none").collect() == []
