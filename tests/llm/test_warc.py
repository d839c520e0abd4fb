"""Tests for WARC archives, using synthetic pages and simulated corruption."""

import gzip
import re
from hashlib import sha256

import pytest
from pyspark.errors import AnalysisException, PythonException

from hirelake.llm.warc import ByteRange, coalesce_ranges, read_records, write_archive
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows, create_df

DUPLICATE_HTML = "é" * 50
PAGES = [
    (7, "http://a.test/7", DUPLICATE_HTML),
    (3, "http://a.test/3", DUPLICATE_HTML),
    (9, "http://a.test/9", DUPLICATE_HTML),
    (4, "http://a.test/\r\nWARC-Type: request", "x" * 99),
    (5, None, "x" * 99),
    (6, "", None),
    (8, "u", ""),
    (10, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
    (11, "u", generate_text(0, 200_000)),
]
EDGE_CASE_PAGES = [PAGES[0], (None, "u", "no id"), (8, "a", "lesser version")]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_path = tmp_path_factory.mktemp("warc") / "100% of it"
    pages_df = with_conflicting_columns(
        create_df(
            spark, "page_id long, url string, html string", PAGES + EDGE_CASE_PAGES
        )
    )
    return archive_path, write_archive(pages_df, str(archive_path), file_bytes=900)


def expected_records():
    for page_id, url, html in PAGES:
        type_and_reference = ("revisit", 3) if page_id in (7, 9) else ("response", None)
        yield page_id, url, *type_and_reference, (html or "").encode()


def test_pages_round_trip_with_duplicate_payloads_as_revisits(archive):
    archive_path, index_df = archive
    assert_rows(read_records(index_df, str(archive_path)), expected_records())


def test_revisit_resolves_payload_when_response_is_filtered_out(archive):
    archive_path, index_df = archive
    result_df = read_records(
        index_df.filter("url LIKE '%/9'"), str(archive_path), max_gap=0
    )
    assert_rows(result_df.select("page_id", "payload"), [(9, DUPLICATE_HTML.encode())])


def test_index_covers_files_with_contiguous_gzipped_records(archive):
    archive_path, index_df = archive
    payloads = {row[0]: row[-1] for row in expected_records()}
    end_offsets = {}
    for entry in index_df.orderBy("offset").collect():
        assert entry.offset == end_offsets.get(entry.file, 0)
        end_offsets[entry.file] = entry.offset + entry.length
        compressed = (archive_path / "records" / entry.file).read_bytes()[
            entry.offset : end_offsets[entry.file]
        ]
        header, block = gzip.decompress(compressed).split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\n") and header.count(b"\nWARC-Type: ") == 1
        )
        assert int(re.search(rb"\nContent-Length: (\d+)", header)[1]) == len(block) - 4
        payload = payloads[entry.page_id]
        assert block[:-4].split(b"\r\n\r\n", 1)[1] == (
            b"" if entry.refers_to else payload
        )
        assert (entry.digest, entry.payload_bytes) == (
            sha256(payload).hexdigest(),
            len(payload),
        )
    assert len(end_offsets) > 1
    assert end_offsets == {
        file.name: file.stat().st_size for file in (archive_path / "records").iterdir()
    }


@pytest.mark.parametrize(
    "damage", ["offset + 1 AS offset", "sha2('other', 256) AS digest"]
)
def test_read_fails_when_index_does_not_match_records(archive, damage):
    archive_path, index_df = archive
    unchanged_columns = [name for name in index_df.columns if not damage.endswith(name)]
    with pytest.raises(PythonException, match="DamagedArchive"):
        read_records(
            index_df.selectExpr(*unchanged_columns, damage), str(archive_path)
        ).collect()


def test_write_fails_when_archive_exists(spark, archive):
    with pytest.raises(AnalysisException):
        write_archive(
            create_df(spark, "page_id long, url string, html string", []),
            str(archive[0]),
        )


def test_coalesces_nearby_byte_ranges():
    a = ByteRange("f", 0, 10)
    b = ByteRange("f", 15, 5)
    distant = ByteRange("f", 26, 1)
    other_file = ByteRange("g", 27, 1)
    assert list(coalesce_ranges([other_file, b, distant, a, b], max_gap=5)) == [
        [a, b],
        [distant],
        [other_file],
    ]
