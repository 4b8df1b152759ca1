import base64
import gzip
import hashlib
from pathlib import Path
from unittest import mock

import pytest

from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import create_df, rows
from tillbook.llm import capture_index
from tillbook.llm.capture_index import CaptureIndex, url_key
from tillbook.llm.warc import WarcCollection

DDL = "page_id long, url string, html string"

# Synthetic pages, including a URL and a payload that attempt WARC header injection.
PAGES = [
    (7, "https://example.org/a", "<p>same</p>"),
    (3, "http://www.Example.org/a#top", "<p>same</p>"),
    (9, "https://blog.example.org/ü b", "<p>same</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://x.test/\r\nWARC-Type: forged", "é\r\n\r\nWARC/1.1\r\n\r\n"),
    (8, "http://long.test/" + "x" * 5000, generate_text(1, 200_000)),
    *((100 + n, "http://hot.test/", f"<p>{n}</p>") for n in range(30)),
    *((200 + n, f"http://site{n}.example.com/{n}", f"<b>{n}</b>") for n in range(60)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("crawl") / "with space"


@pytest.fixture(scope="module")
def collection(spark, folder):
    warc_collection = WarcCollection(spark, str(folder))
    warc_collection.index = CaptureIndex(
        spark, f"{folder}/index", block_lines=4, shard_blocks=3
    )
    dirty_df = create_df(
        spark, DDL, *PAGES, PAGES[0], (None, "http://no.id/", "x")
    ).coalesce(2)
    warc_collection.write(with_conflicting_columns(dirty_df), archive_bytes=5000)
    return warc_collection


def create_urls_df(spark, *urls):
    return create_df(spark, "url string", *zip(urls))


def test_read_returns_all_pages_with_digests_and_revisit_references(collection):
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    expected = []
    for page_id, payload in sorted(payloads.items()):
        canonical_id = min(
            other_id for other_id, content in payloads.items() if content == payload
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None, payload)
            if canonical_id == page_id
            else ("revisit", canonical_id, None)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    columns = "page_id payload_bytes payload_digest record_type refers_to payload"
    assert rows(collection.read(), columns) == expected


def test_archives_are_valid_warc_files_and_roll_over(collection, folder):
    archives = list(Path(folder, "warc").glob("*.warc.gz"))
    record_ids, referenced_ids = set(), set()
    for archive in archives:
        with gzip.open(archive) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                header = iter(stream.readline, b"\r\n")
                fields = dict(line.strip().split(b": ", 1) for line in header)
                assert stream.read(int(fields[b"Content-Length"])).startswith(
                    b"HTTP/1.1 200"
                )
                assert stream.read(4) == b"\r\n\r\n"
                record_ids.add(fields[b"WARC-Record-ID"])
                referenced_ids.add(fields.get(b"WARC-Refers-To"))
    assert len(archives) > 2
    assert len(record_ids) == len(PAGES)
    assert len(referenced_ids & record_ids) == 2


def test_fetch_matches_on_canonical_url(spark, collection):
    urls_df = create_urls_df(
        spark,
        "http://EXAMPLE.org:80/a",
        "https://example.org/a",
        "http://unknown.test/",
    )
    assert rows(collection.fetch(urls_df), "page_id") == [(3,), (7,)]


def test_lookup_of_all_urls_returns_each_capture_once(spark, collection):
    captures_df = collection.index.look_up(create_df(spark, DDL, *PAGES))
    assert rows(captures_df, "page_id url") == sorted(page[:2] for page in PAGES)


def test_prefix_scan_returns_all_captures_for_domain(collection):
    assert rows(collection.index.scan("com,example,"), "page_id") == list(
        zip(range(200, 260))
    )


def test_shard_search_decompresses_only_matching_block(spark, collection, folder):
    key = url_key("http://site17.example.com/17")
    shards = spark.read.parquet(f"{folder}/index/shards").collect()
    (shard,) = [row.shard for row in shards if row.first_key <= key <= row.last_key]
    key_ranges = [{"low": key, "high": key}]
    with mock.patch("gzip.decompress", wraps=gzip.decompress) as mock_decompress:
        captures = list(
            capture_index._search_shard(
                f"file:{folder}/index/blocks", shard, key_ranges
            )
        )
    assert [capture["page_id"] for capture in captures] == [217]
    assert len(shards) > 5 and mock_decompress.call_count == 1


def test_write_fails_if_collection_is_already_indexed(spark, collection):
    with pytest.raises(FileExistsError):
        collection.write(create_df(spark, DDL))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, store_dir):
    warc_collection = WarcCollection(spark, store_dir)
    warc_collection.write(
        create_df(spark, DDL, *PAGES[:5]).coalesce(1), min_revisit_bytes=1
    )
    assert dict(rows(warc_collection.read(), "page_id refers_to")) == {
        3: None,
        4: None,
        5: None,
        7: 3,
        9: 3,
    }


def test_empty_input_writes_empty_collection(spark, store_dir):
    empty_collection = WarcCollection(spark, store_dir)
    empty_collection.write(create_df(spark, DDL))
    assert (
        rows(empty_collection.read())
        == rows(empty_collection.fetch(create_urls_df(spark, "http://a.test/")))
        == []
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://WWW.Example.org/a?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://user@a.b.example:8080", "example,b,a:8080)/"),
        ("no scheme/é", "no%20scheme)/%C3%A9"),
        (None, ")/"),
    ],
)
def test_url_key_reverses_host_labels(url, key):
    assert url_key(url) == key
