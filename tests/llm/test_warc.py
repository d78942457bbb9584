"""Test that WARC archives round-trip and that reads access only the selected records."""

import base64
import gzip
import hashlib
import random
import re

import pytest
from pyspark.errors import PySparkException

from blotter.llm.warc import Archive, coalesce_ranges
from tests.compare import assert_same_rows, rows
from tests.faults import fail_first_task_attempt
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df

_SCHEMA = "page_id long, url string, html string"

# Synthetic values that mimic record boundaries and header injection.
_HTML = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    "<p>plain</p>",
]
_URLS = [
    "https://example.org/a?b=c%20d",
    None,
    "http://example.org/é\r\nWARC-Type: revisit",
]
_PAGES = [(i - 3, _URLS[i % 3], _HTML[i % 12]) for i in range(40)]


@pytest.mark.parametrize("least", [0, 10])
def test_round_trip_preserves_all_pages_with_task_retries(spark, tmp_path, least):
    pages = [*_PAGES, _PAGES[0], _PAGES[30]]
    archive = Archive(spark, str(tmp_path / "an archive"))
    archive.write(
        fail_first_task_attempt(make_df(spark, pages, _SCHEMA)), least, file_bytes=1000
    )

    expected, first_id_by_payload = [], {}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = ("response", None, payload)
        if original_id != page_id and len(payload) >= least:
            record_fields = ("revisit", original_id, None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *record_fields))
    columns = [
        "page_id",
        "payload_bytes",
        "digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_same_rows(rows(archive.read(read_bytes=700).select(*columns)), expected)


def test_files_contain_concatenated_warc_records(spark, tmp_path):
    Archive(spark, str(tmp_path)).write(make_df(spark, _PAGES, _SCHEMA))
    count = 0
    for file in tmp_path.glob("records/*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and header.count(b"\nWARC-Type: ") == 1
            )
            length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            remaining = remaining[length + 4 :]
            count = count + 1
    assert count == len(_PAGES)


def test_corrupt_record_fails_only_reads_that_select_it(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(make_df(spark, _PAGES, _SCHEMA))
    [entry] = archive.index().filter("page_id = 8").collect()
    with open(tmp_path / "records" / entry.file, "r+b") as file:
        file.seek(entry.offset + 20)
        file.write(b"damaged on purpose")

    selected_df = archive.read(f"url = '{_URLS[0]}'")
    assert sorted(row.page_id for row in selected_df.collect()) == list(
        range(-3, 37, 3)
    )
    with pytest.raises(PySparkException):
        archive.read("page_id = 8").collect()


def test_rebuilt_index_matches_original(spark, tmp_path):
    original = Archive(spark, str(tmp_path))
    random_payload = random.Random(19).randbytes(400_000).hex()
    original.write(make_df(spark, [*_PAGES, (99, None, random_payload)], _SCHEMA))
    reindexed = Archive(
        spark, str(tmp_path / "again"), records=str(tmp_path / "records")
    )
    reindexed.build_index()
    assert_same_rows(rows(reindexed.index()), rows(original.index()))


def test_indexes_and_reads_third_party_warc_files(spark, tmp_path):
    # Synthetic crawl data.
    blocks = {
        "warcinfo": ("application/warc-fields", "software: none"),
        "response": (
            "application/http; msgtype=response",
            "HTTP/1.0 404 Gone\r\n\r\nsorry",
        ),
        "revisit": ("message/http", ""),
    }
    header = "WARC/1.0\r\nwarc-type: {0}\r\nWARC-Record-ID: <urn:{0}>\r\nContent-Type: {1}\r\n"
    data = b"".join(
        gzip.compress(
            f"{header.format(record_type, content_type)}Content-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()
        )
        for record_type, (content_type, body) in blocks.items()
    )
    (tmp_path / "crawl.warc.gz").write_bytes(data)
    archive = Archive(spark, str(tmp_path / "whole"), records=str(tmp_path))
    archive.build_index()
    actual_df = archive.read("record_type != 'warcinfo'").select(
        "page_id", "record_id", "payload"
    )
    assert rows(actual_df) == [
        (None, "urn:response", b"sorry"),
        (None, "urn:revisit", None),
    ]

    (tmp_path / "crawl.warc.gz").write_bytes(data[:-9])
    with pytest.raises(PySparkException, match="cut off"):
        Archive(spark, str(tmp_path / "cut"), records=str(tmp_path)).build_index()


def test_coalesces_nearby_ranges_within_same_file_split():
    locations = [
        ("a", 0, 0),
        ("a", 0, 10),
        ("a", 0, 25),
        ("a", 0, 41),
        ("a", 1, 51),
        ("b", 1, 61),
    ]
    entries = [
        dict(file=f, stretch=s, offset=offset, length=10) for f, s, offset in locations
    ]
    groups = [
        [entry["offset"] for entry in group]
        for group in coalesce_ranges(entries, gap_bytes=5)
    ]
    assert groups == [[0, 10, 25], [41], [51], [61]]
