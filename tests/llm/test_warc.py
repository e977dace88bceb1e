from __future__ import annotations

import gzip

import pytest

from tests.llm.support import (
    edge_case_rows,
    generate_text,
    sha256,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_CONF, to_multiset, make_df, to_local_path
from tierlake.llm.warc import WebArchive, batch_records, coalesce_ranges
from tierlake.llm.warc_records import parse_page_record
from tierlake.session import temporary_settings

# Synthetic pages and URLs.
PAGES = [
    *(
        (n, f"https://example.org/{n}", f"<p>{generate_text(n % 30, 40, 'cc')}</p>")
        for n in range(50)
    ),
    *((n, "https://example.org/hot", "hot " * 50) for n in range(400, 100, -1)),
    *((n, None, "é" * 49 + "!") for n in (60, 61)),
    *((n, "", "é" * 50) for n in (63, 62, None)),
    (64, "https://example.org/é x\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n"),
    *((page_id, "https://example.org/odd", html) for page_id, html in edge_case_rows()),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )


def expected_records():
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = min(
            (n for n, _, other in PAGES if other == html and n is not None),
            default=None,
        )
        if len(payload) >= 100 and canonical_id not in (page_id, None):
            yield page_id, "revisit", canonical_id, len(payload), sha256(payload), None
        else:
            yield page_id, "response", None, len(payload), sha256(payload), payload


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive = WebArchive(
        spark, str(tmp_path_factory.mktemp("archives") / "100% my archive")
    )
    with temporary_settings(spark, NO_BROADCAST_CONF):
        archive.write(make_pages_df(spark, PAGES), file_bytes=20_000)
    return archive


def test_round_trip_returns_all_pages_and_ignores_orphan_files(archive):
    (to_local_path(archive.files_path) / "lost.warc.gz").write_bytes(b"cut short")
    assert to_multiset(archive.read().drop("url")) == to_multiset(expected_records())
    assert to_multiset(archive.index().select("page_id", "url")) == to_multiset(
        page[:2] for page in PAGES
    )


def test_index_entries_are_complete_records_covering_each_file(archive):
    end_offsets = {}
    for entry in archive.index().orderBy("file", "offset").collect():
        content = (to_local_path(archive.files_path) / entry.file).read_bytes()
        record = gzip.decompress(content[entry.offset : entry.offset + entry.length])
        assert record.startswith(
            b"WARC/1.1\r\nWARC-Type: " + entry.record_type.encode()
        )
        assert end_offsets.get(entry.file, entry.offset) == entry.offset < 20_000
        end_offsets[entry.file] = entry.offset + entry.length
    assert all(
        (to_local_path(archive.files_path) / f).stat().st_size == end
        for f, end in end_offsets.items()
    )


def test_filtered_read_returns_only_matching_records(archive):
    result_df = archive.read("page_id IN (3, 60, 64)", max_gap_bytes=0).select(
        "page_id", "url"
    )
    assert dict(result_df.collect()) == {
        3: "https://example.org/3",
        60: "about:blank",
        64: "https://example.org/%C3%A9%20x%0D%0AWARC-Type:%20forged",
    }


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [(0, 10), (10, 10), (25, 10), (100, 10), (110, 500), (610, 10)]
    groups = coalesce_ranges(
        ({"offset": a, "length": n} for a, n in ranges), max_gap=5, max_read=100
    )
    offsets = [[entry["offset"] for entry in group] for group in groups]
    assert offsets == [[0, 10, 25], [100], [110], [610]]


def test_corrupted_payload_fails_digest_check(archive):
    entry = archive.index().filter("page_id = 3").first()
    content = (to_local_path(archive.files_path) / entry.file).read_bytes()
    record = gzip.decompress(content[entry.offset : entry.offset + entry.length])
    # Simulate payload corruption.
    with pytest.raises(ValueError, match="digest"):
        parse_page_record(gzip.compress(record.replace(b"<p>", b"<b>")))


def test_empty_input_creates_empty_archive(spark, tmp_path):
    empty_archive = WebArchive(spark, str(tmp_path))
    empty_archive.write(make_pages_df(spark, []))
    assert empty_archive.read().collect() == []


def test_batches_respect_byte_and_row_limits():
    payloads = [bytes(3 * 2**20)] * 7 + [None, b"small"] * 200
    batches = list(batch_records({"payload": payload} for payload in payloads))
    assert [len(batch["payload"]) for batch in batches] == [3, 3, 256, 145]
    assert [payload for batch in batches for payload in batch["payload"]] == payloads
