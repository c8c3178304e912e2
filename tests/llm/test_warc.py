"""Tests for WARC archives and their merged capture index. All pages and URLs are synthetic."""

import gzip
import hashlib
import re
from collections import Counter
from datetime import datetime, timedelta
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayline.llm import queries
from quayline.llm.capture_index import SORT_KEY, loser_tree_merge
from quayline.llm.warc import read_capture_index, read_warc, write_warc
from quayline.llm.warc_format import (
    Capture,
    build_capture_record,
    parse_record,
    url_key,
)
from tests.llm.corpora import table

PAGE_SCHEMA = "page_id bigint, url string, html string"


def expected_record_summaries(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_reference = (
            ("revisit", first_id) if first_id < page_id else ("response", None)
        )
        rows.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    return sorted(rows)


def summarise_records(records) -> list[tuple]:
    return sorted(
        map(
            itemgetter(
                "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
            ),
            records,
        )
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.com:443/a?y=1&x=2#top", "com,example)/a?x=2&y=1"),
        ("http://user@blog.example.org:8080", "org,example,blog:8080)/"),
        ("no url\r\n", "no%20url%0d%0a"),
        ("", "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_rejects_payload_digest_mismatch():
    with pytest.raises(ValueError, match="digest"):
        parse_record(
            build_capture_record(
                Capture(1, "", "2022-01-01T00:00:00Z", "0" * 64), b"changed", None
            )
        )


def test_capture_index_is_sorted_and_splits_hot_url_across_key_ranges(
    shuffling_spark, chance, tmp_path
):
    urls = ["http://busy.example/"] * 40 + [
        f"https://www.site{number}.example/page" for number in range(40)
    ]
    times = [
        datetime(2022, 3, 13) + timedelta(minutes=chance.randrange(300))
        for _ in range(2000)
    ]
    pages = [
        (page_id, chance.choice(urls), f"{page_id % 9}" * 200, time)
        for page_id, time in enumerate(times)
    ]
    folder = str(tmp_path / "crawl")
    pages_df = table(shuffling_spark, pages, f"{PAGE_SCHEMA}, at timestamp_ntz")
    write_warc(pages_df, folder, F.col("at"), archive_bytes=30_000)

    index = read_capture_index(shuffling_spark, folder).collect()
    expected = sorted(
        (url_key(url), f"{time:%Y%m%d%H%M%S}", page_id)
        for page_id, url, _, time in pages
    )
    assert [tuple(row[name] for name in SORT_KEY[:3]) for row in index] == expected
    assert len({row.file for row in index}) > 20
    assert max(Counter(row.key_range for row in index).values()) < len(pages) / 3
    assert read_capture_index(
        shuffling_spark, folder, "https://BUSY.example"
    ).collect() == [row for row in index if row.url_key == "example,busy)/"]


def test_edge_case_rows_round_trip_through_well_formed_archives(spark, tmp_path):
    warc_like = "é\r\n\r\nWARC/1.1\r\n" * 20
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "a b\r\nX: y", warc_like),
        (3, "a b\r\nX: y", warc_like),
        (4, "é", warc_like),
    ]
    pages += [
        (4, "é", warc_like),
        (5, "u", "x" * 99),
        (6, "u", "x" * 99),
        (8, "u", "é" * 50),
        (-7, "u", "é" * 50),
    ]
    pages.append((9, "u", "long " * 2_000_000))
    write_warc(
        table(spark, [*pages, (None, "u", warc_like)], PAGE_SCHEMA),
        str(tmp_path / "crawl"),
    )
    records = read_warc(spark, str(tmp_path / "crawl")).collect()
    assert summarise_records(records) == expected_record_summaries(pages)
    payloads = {
        row.page_id: row.payload for row in records if row.record_type == "response"
    }
    assert payloads == {
        page_id: (html or "").encode()
        for page_id, _, html in pages
        if page_id not in (4, 8)
    }

    headers = []
    for archive in tmp_path.glob("crawl/archives/*.warc.gz"):
        remaining = gzip.decompress(archive.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            size = int(headers[-1]["Content-Length"])
            assert header.startswith(b"WARC/1.1\r\n")
            assert remaining[size : size + 4] == b"\r\n\r\n"
            remaining = remaining[size + 4 :]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert [
        header["WARC-Refers-To"] in response_ids
        for header in headers
        if header["WARC-Type"] == "revisit"
    ] == [True] * 3


def test_handles_empty_table(spark, tmp_path):
    write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path / "crawl"))
    assert read_warc(spark, str(tmp_path / "crawl")).collect() == []


def test_query_returns_a_summary_for_every_page(spark, sample_dir):
    pages = queries.read(spark, sample_dir, "pages").collect()
    records = (
        queries.archived_pages(spark, sample_dir)
        .orderBy("url_key", "page_id")
        .collect()
    )
    assert summarise_records(records) == expected_record_summaries(pages)
    assert [row.position for row in records] == list(range(len(pages)))
