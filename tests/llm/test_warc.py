"""Tests for writing and reading WARC files. All pages and record corruption are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.errors import PySparkException

from heliovane.llm import queries
from heliovane.llm.warc import read_crawl, read_warc, write_warc
from heliovane.llm.warc_records import gzip_record, read_records
from tests.llm.corpus import make_pages_df, generate_text, write_corpus
from tests.support import assert_same_rows

RECORD_LIKE_PAYLOAD = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"

# Each case is a (page_id, url, html) row and the ID of the page it revisits, if any.
PAGES = [
    ((5, "https://a.example/", "<p>é</p>"), -3),
    ((-3, "https://b.example/ü x\r\nWARC-Type: forged", "<p>é</p>"), None),
    ((-3, "https://c.example/", "<p>é</p>"), None),
    ((9, None, "<p>é</p>"), -3),
    ((9, None, "<p>é</p>"), -3),
    ((9, None, "same id, other page"), None),
    ((None, "https://d.example/", "<p>é</p>"), None),
    ((10, "", None), None),
    ((11, "https://e.example/", ""), 10),
    ((12, "https://f.example/", RECORD_LIKE_PAYLOAD), None),
    ((2**62, "https://g.example/", generate_text(1, 300_000)), None),
]


@pytest.mark.parametrize("cases", [PAGES, []], ids=["awkward", "empty"])
def test_every_page_round_trips_as_response_or_revisit(spark, tmp_path, cases):
    def build_expected_row(page, original_page_id):
        payload = (page[2] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page[0],
            len(payload),
            digest,
            "response" if original_page_id is None else "revisit",
            original_page_id,
        )

    records = queries.warc_round_trip(
        spark, write_corpus(tmp_path, pages=[page for page, _ in cases])
    )
    assert_same_rows(records, [build_expected_row(*case) for case in cases])


def test_each_record_is_a_standard_gzip_member_at_its_offset(spark, tmp_path):
    write_warc(make_pages_df(spark, [page for page, _ in PAGES]), str(tmp_path))
    records = read_crawl(spark, f"{tmp_path}/*.warc.gz").collect()
    responses = {
        record.record_id: record
        for record in records
        if record.record_type == "response"
    }
    assert {record.payload for record in responses.values()} == {
        (page[2] or "").encode() for page, _ in PAGES
    }
    for record in records:
        with open(record.path.removeprefix("file:"), "rb") as file:
            file.seek(record.offset)
            prefix = f"WARC/1.1\r\nWARC-Type: {record.record_type}\r\nWARC-Record-ID: {record.record_id}\r\n".encode()
            assert gzip.GzipFile(fileobj=file).read(len(prefix)) == prefix
        if record.record_type == "revisit":
            assert (
                responses[record.refers_to_record].payload_digest
                == record.payload_digest
                and not record.payload
            )

    truncated_file = min(tmp_path.glob("*.warc.gz"))
    truncated_file.write_bytes(truncated_file.read_bytes()[:-3])
    assert (
        read_warc(spark, str(tmp_path), strict=False)
        .filter("problem IS NOT NULL")
        .count()
        == 1
    )
    with pytest.raises(PySparkException, match="ends inside"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "old, new, problem",
    [
        (b"body", b"bodY", "wrong block digest"),
        (b"md5:84", b"md5:85", "wrong payload digest"),
        (b"Length: 4", b"Length: 3", "the block does not have the stated length"),
        (b"Length: 4", b"Length: 999", "the block does not have the stated length"),
        (b"Length: 4", b"Length: -4", "no WARC header with a length"),
        (b"\r\n\r\n", b"\n", "the header has no end"),
    ],
)
def test_corrupt_record_is_reported_and_reading_continues(old, new, problem):
    valid_record = gzip_record(
        {"WARC-Payload-Digest": "md5:" + hashlib.md5(b"body").hexdigest()}, b"body", 6
    )
    corrupt_record = gzip.compress(gzip.decompress(valid_record).replace(old, new))
    records = list(
        read_records(io.BytesIO(valid_record + corrupt_record + valid_record))
    )
    assert [record.problem for record in records] == [None, problem, None]
    assert (records[2].offset, records[2].payload) == (
        len(valid_record + corrupt_record),
        b"body",
    )


def test_records_are_read_lazily():
    stream = io.BytesIO(
        b"".join(
            gzip_record({}, generate_text(seed, 2000).encode(), 1) for seed in range(50)
        )
    )
    assert next(read_records(stream)).payload == generate_text(0, 2000).encode()
    assert stream.tell() < len(stream.getvalue()) / 10
