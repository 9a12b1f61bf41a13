"""Test writing and reading WARC archives."""

import gzip
import hashlib
import io
from collections import Counter

import pytest

from airshed.llm.warc import read_warc, write_warc
from airshed.llm.warc_format import build_page_record, parse_records
from airshed.runtime import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import SimulatedJobFailure, stopping_at

PAGES_SCHEMA = "page_id long, url string, html string"


def test_round_trip_with_revisits(session, tmp_path):
    bodies = [*EDGE_CASE_TEXTS, "é" * 50, "y" * 99, "WARC/1.1\r\n\r\n" * 20]
    rows = [
        (n - 3, f"http://example.org/{-n}", bodies[n % len(bodies)]) for n in range(30)
    ]
    rows += [
        (None, None, "é" * 50),
        (None, "", "z" * 200),
        (50, "http://a/ü b\r\nWARC-Type: x", "w" * 200),
    ] * 2
    archive_dir = f"{tmp_path}/an archive"
    write_warc(
        with_conflicting_columns(create_small_df(session, rows, PAGES_SCHEMA)),
        archive_dir,
        shards=3,
    )
    records = read_warc(session, archive_dir).collect()

    def build_expected_record(page_id, html):
        payload = (html or "").encode()
        canonical_id = min(
            (
                other_id
                for other_id, _, other_html in rows
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 100 and canonical_id != page_id
        record_fields = (
            ("revisit", canonical_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        return (
            page_id,
            len(payload),
            f"sha256:{hashlib.sha256(payload).hexdigest()}",
            *record_fields,
        )

    actual = [
        (
            r.page_id,
            r.payload_bytes,
            r.payload_digest,
            r.record_type,
            r.refers_to,
            r.payload,
        )
        for r in records
    ]
    assert Counter(actual) == Counter(
        build_expected_record(page_id, html) for page_id, _, html in rows
    )
    response_page_ids = {
        record.record_id: record.page_id
        for record in records
        if record.record_type == "response"
    }
    assert all(
        response_page_ids[r.refers_to_record] == r.refers_to
        for r in records
        if r.record_type == "revisit"
    )
    assert {"about:blank", "http://a/%C3%BC%20b%0D%0AWARC-Type:%20x"} < {
        record.url for record in records
    }


def test_files_are_sorted_size_limited_and_deterministic(spark, tmp_path):
    rows = [
        (n - 100, f"http://example.org/{n % 3 and n * 7 % 40}", generate_prose(n, 200))
        for n in range(300)
    ]
    pages_df = create_small_df(spark, rows, PAGES_SCHEMA)
    with stopping_at(f"{tmp_path}/a/manifest"), pytest.raises(SimulatedJobFailure):
        write_warc(pages_df, f"{tmp_path}/a", file_bytes=20_000, shards=4)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, f"{tmp_path}/a")
    manifest, repartitioned_manifest = (
        write_warc(partitioned_df, f"{tmp_path}/{name}", file_bytes=20_000, shards=4)
        .sort("file")
        .collect()
        for name, partitioned_df in (
            ("a", pages_df.coalesce(1)),
            ("b", pages_df.repartition(7)),
        )
    )
    assert (
        manifest == repartitioned_manifest
        and len(manifest) > 12
        and len({entry.shard for entry in manifest}) == 4
    )
    assert sorted(path.name for path in (tmp_path / "a/files").iterdir()) == [
        entry.file for entry in manifest
    ]

    sort_keys = []
    for entry in manifest:
        content = (tmp_path / "a/files" / entry.file).read_bytes()
        assert (
            len(content) == entry.n_bytes <= 20_000
            and hashlib.sha256(content).hexdigest() == entry.sha256
        )
        warcinfo, *page_headers = (
            headers
            for headers, _ in parse_records(io.BytesIO(gzip.decompress(content)))
        )
        assert warcinfo["warc-type"] == "warcinfo"
        sort_keys += [
            (headers["warc-target-uri"], int(headers["warc-page-id"]))
            for headers in page_headers
        ]
    assert sort_keys == sorted((url, page_id) for page_id, url, _ in rows)


def test_rejects_corrupted_records():
    record = build_page_record(
        1, "http://example.org/", b"hello", "2025-01-01T00:00:00Z", None
    )
    # Deliberately corrupted records.
    for corrupted_record in (
        record.replace(b"hello", b"jello"),
        record[:-9],
        record[1:],
    ):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupted_record)))


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(create_small_df(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).collect() == []
