import gzip
import hashlib
import json
import zlib

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, create_df, collect_rows
from yearbook.llm.jobs import archived_pages
from yearbook.llm.jobs_sql import ARCHIVED_PAGES
from yearbook.llm.warc import (
    normalise_archives,
    read_index,
    read_pages,
    read_records,
    write_archives,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def round_trip(pages_df, base_dir):
    write_archives(pages_df, f"{base_dir}/streams")
    normalise_archives(
        pages_df.sparkSession, f"{base_dir}/streams", f"{base_dir}/seekable"
    )
    return read_pages(pages_df.sparkSession, f"{base_dir}/seekable")


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def record(record_type, block, extra_headers=b""):
    return b"WARC/1.0\r\nWARC-Type: %s\r\n%scontent-LENGTH: %d\r\n\r\n%s\r\n\r\n" % (
        record_type,
        extra_headers,
        len(block),
        block,
    )


def test_round_trip_preserves_pages_and_stores_large_duplicates_as_revisits(
    spark, tmp_path, either_size
):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = prose(1, 500_000)
    rows = [
        (1, large_html),
        (9, large_html),
        (9, large_html),
        (4, large_html),
        (4, large_html),
        (None, large_html),
        (2, small_html),
        (3, small_html),
    ]
    rows += [
        (-5, huge_html),
        (5, huge_html),
        (6, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
        *enumerate(EDGE_CASE_TEXTS, 20),
    ]
    pages_df = with_conflicting_columns(
        create_df(
            spark,
            [(page_id, "http://a.test/", html) for page_id, html in rows],
            PAGES_SCHEMA,
        )
    )
    revisit_targets = {1: 9, 4: 9, -5: 5}
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            payload,
            record_type,
            revisit_targets.get(page_id),
        )
        for page_id, html in rows
        for payload, record_type in [
            (
                (html or "").encode(),
                "revisit" if page_id in revisit_targets else "response",
            )
        ]
    ]
    assert_same_rows(
        [row[:6] for row in round_trip(pages_df, tmp_path / "a b%20").collect()],
        expected,
    )
    streams = [
        list(iter_gzip_members(path.read_bytes()))
        for path in tmp_path.glob("*/streams/*.gz")
    ]
    assert {len(members) for members in streams} == {1}
    assert sum(members[0].count(huge_html.encode()) for members in streams) == 1


def test_urls_are_sanitised_to_prevent_header_injection(spark, tmp_path):
    pages_df = create_df(
        spark,
        [(1, None, "a"), (2, "http://é.test/a b\r\nWARC-Type: revisit", "b")],
        PAGES_SCHEMA,
    )
    assert sorted(
        collect_rows(round_trip(pages_df, tmp_path), "page_id", "url", "record_type")
    ) == [
        (1, "about:blank", "response"),
        (2, "http://é.test/a%20b%0D%0AWARC-Type:%20revisit", "response"),
    ]


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    records = [
        record(b"warcinfo", b""),
        record(b"resource", bytes(range(256)) * 9000, b"WARC-Target-URI: a\r\n b\r\n"),
        record(b"metadata", b"WARC/1.0\r\n\r\n"),
    ]
    warc_bytes = b"".join(records)
    (tmp_path / "in/2017").mkdir(parents=True)
    (tmp_path / "in/crawl.warc.gz").write_bytes(gzip.compress(warc_bytes))
    (tmp_path / "in/2017/crawl.warc.gz").write_bytes(
        gzip.compress(warc_bytes[:99]) + gzip.compress(warc_bytes[99:])
    )
    report_df = normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert sorted(collect_rows(report_df)) == [
        ("2017/crawl.warc.gz", 3, None),
        ("crawl.warc.gz", 3, None),
    ]

    for name in ("crawl.warc.gz", "2017/crawl.warc.gz"):
        data = (tmp_path / "out" / name).read_bytes()
        index = map(
            json.loads,
            (tmp_path / "out" / f"{name}.index.jsonl").read_text().splitlines(),
        )
        assert list(iter_gzip_members(data)) == records
        assert [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in index
        ] == records
    filtered_index_df = read_index(spark, f"{tmp_path}/out").filter(
        "url = 'a b' AND archive = 'crawl.warc.gz'"
    )
    assert collect_rows(
        read_records(filtered_index_df, f"{tmp_path}/out"), "payload"
    ) == [(bytes(range(256)) * 9000,)]
    with pytest.raises(FileExistsError):
        normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")


def test_reports_corrupt_files_and_recovers_complete_records(spark, tmp_path):
    # The corruption is synthetic.
    short_record = record(b"resource", b"fine")
    long_record = record(b"resource", prose(1, 90_000).encode())
    files = {
        "cut-stream": gzip.compress(short_record + long_record)[:-5000],
        "cut-record": gzip.compress(short_record + long_record[:500]),
        "junk": gzip.compress(short_record + b"junk\r\n" + short_record),
        "plain": short_record,
    }
    (tmp_path / "in").mkdir()
    for name, data in files.items():
        (tmp_path / f"in/{name}.warc.gz").write_bytes(data)
    report_rows = normalise_archives(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    ).collect()
    recovered_counts = {
        row.archive.partition(".")[0]: row.n_records for row in report_rows if row.error
    }
    assert recovered_counts == {"cut-stream": 1, "cut-record": 1, "junk": 1, "plain": 0}
    assert (
        collect_rows(
            read_records(read_index(spark, f"{tmp_path}/out"), f"{tmp_path}/out"),
            "payload",
        )
        == [(b"fine",)] * 3
    )


def test_round_trip_handles_empty_input(spark, tmp_path):
    assert round_trip(create_df(spark, [], PAGES_SCHEMA), tmp_path).collect() == []


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(archived_pages(spark, sample_dir), ARCHIVED_PAGES, sample_dir)
