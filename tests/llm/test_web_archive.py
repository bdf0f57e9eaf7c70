"""Round-trip tests for WARC files and their capture index. All pages and URLs are synthetic."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from closebell.llm.capture_index import (
    KEY_LENGTH,
    CaptureIndex,
    find_overlapping_entries,
    to_surt_key,
)
from closebell.llm.warc import (
    format_record,
    parse_record,
    read_records,
    with_revisited_payloads,
    write_archives,
)
from tests.llm.corpora import count_rows_by, table

SCHEMA = "page_id BIGINT, url STRING, html STRING"
NOON = datetime(2024, 5, 6, 12, tzinfo=UTC)
SHARED, SHORT = "é" * 50, "x" * 99
PAGES = [
    *(
        (page_id, "https://example.org/hot", f"<p>{page_id}</p>")
        for page_id in range(100, 160)
    ),
    *(
        (page_id, f"http://s{page_id % 5}.example.net/docs/{page_id}", "<p>")
        for page_id in range(200, 240)
    ),
    (7, "http://example.net/", SHARED),
    *2 * [(3, "http://www.example.net/b", SHARED)],
    (None, "http://example.network/", SHARED),
    (4, "http://example.net:8080/", SHORT),
    (5, None, SHORT),
    (6, "", None),
    (
        8,
        "http://exämple.com/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    ),
    (9, "http://example.com/" + "a" * 5000, "<p>" * 2_000_000),
]


@pytest.fixture(scope="module")
def archive(session, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web") / "an archive"
    captures_df = write_archives(
        table(session, PAGES, SCHEMA), str(archive_dir), NOON, file_bytes=4000
    )
    CaptureIndex.build(captures_df, f"{archive_dir}/index", block_lines=4)
    return archive_dir, captures_df, CaptureIndex.open(session, f"{archive_dir}/index")


def test_all_pages_round_trip_through_index(archive):
    _, captures_df, index = archive
    records_df = with_revisited_payloads(
        read_records(index.find(captures_df)), captures_df
    )
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 3) if html == SHARED and page_id != 3 else ("response", None)
        )
        expected[
            page_id,
            *type_and_ref,
            payload,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        ] += 1
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert count_rows_by(records_df, *columns) == expected


def test_archives_are_standard_gzipped_warc_files(archive):
    files = list(archive[0].glob("*.warc.gz"))
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert len(files) > 3 and not list(archive[0].rglob("*.open"))
    assert content.count(b"WARC/1.1\r\nWARC-Type: re") == len(PAGES)
    assert (
        content.count(b"\r\nWARC-Type: revisit") == content.count(SHARED.encode()) == 2
    )
    referenced_id = content.partition(b"WARC-Refers-To: ")[2].partition(b"\r\n")[0]
    assert b"WARC-Record-ID: " + referenced_id in content


@pytest.mark.parametrize(
    ("match", "url", "page_ids"),
    [
        ("exact", "HTTP://www.example.org:80/hot/#top", range(100, 160)),
        ("exact", "http://example.org/ho", []),
        ("exact", PAGES[-2][1], [8]),
        ("prefix", "s1.example.net/docs/21", [211, 216]),
        ("host", "example.net/anything", [3, 3, 7]),
        ("domain", "example.net", [3, 3, 4, 7, *range(200, 240)]),
    ],
)
def test_lookup_returns_exactly_the_matching_captures(
    session, archive, match, url, page_ids
):
    matches_df = archive[2].find(
        table(session, [(url,), (url,), ("zz.zz",), (None,)], "url STRING"), match
    )
    assert count_rows_by(matches_df, "page_id", "timestamp") == Counter(
        (page_id, "20240506120000") for page_id in page_ids
    )


def test_lookup_distinguishes_long_urls_by_full_key(session, tmp_path):
    prefix = "http://example.com/" + "é" * (KEY_LENGTH - len("com,example)/"))
    urls = [
        prefix[:-1],
        prefix,
        f"{prefix}a",
        f"{prefix}ab",
        f"{prefix}b",
        *(f"{prefix}c{n}" for n in range(9)),
    ]
    pages_df = table(
        session, [(page_id, url, "<p>") for page_id, url in enumerate(urls)], SCHEMA
    )
    captures_df = write_archives(pages_df, f"{tmp_path}/archive", NOON)
    index = CaptureIndex.build(captures_df, f"{tmp_path}/index", block_lines=2)
    for match, url, page_ids in [
        ("exact", prefix, [1]),
        ("exact", f"{prefix}a", [2]),
        ("exact", f"{prefix}z", []),
        ("prefix", f"{prefix}a", [2, 3]),
        ("prefix", prefix, range(1, len(urls))),
    ]:
        matches_df = index.find(table(session, [(url,)], "url STRING"), match)
        assert count_rows_by(matches_df, "page_id") == Counter(zip(page_ids))


def test_lookup_prunes_blocks_by_key_range():
    directory = [
        (min_key, max_key, "file", i, 1)
        for i, (min_key, max_key) in enumerate(["ab", "bb", "bd", "fg"])
    ]
    blocks = {
        prefix: [entry[3] for entry in find_overlapping_entries(directory, prefix)]
        for prefix in ("b ", "c", "e", "g ", "h", "")
    }
    assert blocks == {
        "b ": [0, 1, 2],
        "c": [2],
        "e": [],
        "g ": [3],
        "h": [],
        "": [0, 1, 2, 3],
    }


def test_surt_keys_reverse_host_labels(session):
    keys = {
        "https://www.Shop.example.org:443/a?y=2&x=1#top": "org,example,shop)/a?x=1&y=2",
        "http://user@example.org.:8080/a/b/": "org,example:8080)/a/b",
        "example.org?": "org,example)/",
        None: ")/",
    }
    assert (
        dict(
            table(session, zip(keys), "url STRING")
            .select("url", to_surt_key(F.col("url")))
            .collect()
        )
        == keys
    )


def test_rejects_corrupt_records():
    page = {
        "page_id": 1,
        "url": None,
        "payload": b"text",
        "payload_digest": hashlib.sha256(b"text").hexdigest(),
    }
    record = format_record(page | {"original_id": None}, NOON)
    assert parse_record(record)["payload"] == b"text"
    # Both records are corrupted on purpose.
    for corrupt_record in (record[:-5], record.replace(b"\r\ntext", b"\r\ntest")):
        with pytest.raises(ValueError):
            parse_record(corrupt_record)


def test_empty_input_returns_no_records(session, tmp_path):
    captures_df = write_archives(
        table(session, [], SCHEMA), str(tmp_path / "none"), NOON
    )
    index = CaptureIndex.build(captures_df, str(tmp_path / "index"))
    assert (
        read_records(
            index.find(table(session, [("example.org",)], "url STRING"))
        ).collect()
        == []
    )
