import gzip
import re
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PySparkException

from siltbed.llm import jobs
from siltbed.llm.warc import ByteRange, WarcArchive, coalesce_ranges
from tests.llm.support import (
    frame,
    random_words,
    sample_rows,
    collect_tuples,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
METADATA_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]

# The pages, including the injected headers in two of them, are synthetic test data.
ROWS = [
    (n, f"http://example.com/{n}", f"<p>page {n % 30} é</p>") for n in range(10, 70)
]
ROWS += [
    (1, None, None),
    (2, "", ""),
    (3, "http://example.com/a b\r\nWARC-Type: x", "ab"),
]
ROWS += [
    (4, "u", "ab"),
    (4, "u", "ab"),
    (None, "u", "ab"),
    (5, "u", "\r\n\r\nWARC/1.1\r\n\r\n"),
]
ROWS += [
    (6, "u", " ".join(random_words(0, 100_000))),
    (7, "u", "same"),
    (7, "u", "same"),
]


def expected_metadata(rows: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    payloads_with_id = (payload for payload in payloads if payload[0] is not None)
    canonical_ids = {
        data: page_id for page_id, data in sorted(payloads_with_id, reverse=True)
    }
    records = []
    for page_id, data in payloads:
        is_revisit = (
            page_id not in (None, canonical_ids.get(data))
            and len(data) >= min_revisit_bytes
        )
        record_fields = (
            ("revisit", canonical_ids[data], None)
            if is_revisit
            else ("response", None, data)
        )
        records.append(
            (
                page_id,
                len(data),
                b32encode(sha1(data).digest()).decode(),
                *record_fields,
            )
        )
    return sorted(records, key=repr)


@pytest.mark.parametrize("min_revisit_bytes", [0, 3])
def test_archive_round_trips_all_pages(spark, tmp_path, min_revisit_bytes):
    pages_df = with_conflicting_columns(
        frame(spark, ROWS, PAGE_SCHEMA), "payload", "refers_to", "content"
    )
    archive = WarcArchive.write(
        pages_df, str(tmp_path), min_revisit_bytes, file_bytes=2_000
    )
    expected = expected_metadata(ROWS, min_revisit_bytes)
    assert (
        collect_tuples(archive.read().select(*METADATA_COLUMNS, "payload")) == expected
    )
    assert collect_tuples(archive.index.select(METADATA_COLUMNS)) == [
        record[:-1] for record in expected
    ]


def test_index_locates_complete_records_and_supports_selective_reads(spark, tmp_path):
    archive = WarcArchive.write(frame(spark, ROWS, PAGE_SCHEMA), str(tmp_path))
    record_ids, referenced_ids = set(), set()
    for entry in archive.index.collect():
        gzip_member = (tmp_path / entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
        header, _, block = gzip.decompress(gzip_member).decode().partition("\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header))
        assert (
            header.startswith("WARC/1.1\r\n")
            and fields["WARC-Type"] == entry.record_type
        )
        assert block.encode()[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        record_ids.add(fields["WARC-Record-ID"])
        referenced_ids.add(fields.get("WARC-Refers-To"))
    assert referenced_ids - record_ids == {None}

    selected_df = archive.index.where(
        "url IN ('http://example.com/11', 'http://example.com/65')"
    )
    payloads_df = archive.read(archive.originals(selected_df)).select(
        "page_id", "payload"
    )
    assert collect_tuples(payloads_df) == [
        (11, "<p>page 11 é</p>".encode()),
        (35, "<p>page 5 é</p>".encode()),
    ]


def test_read_raises_on_payload_digest_mismatch(spark, tmp_path):
    pages_df = frame(spark, [(1, "u", "honest")], PAGE_SCHEMA)
    archive = WarcArchive.write(pages_df, str(tmp_path), compression_level=0)
    entry = archive.index.first()
    content = (tmp_path / entry.file).read_bytes()
    # Simulate payload corruption.
    corrupted_record = gzip.decompress(content[entry.offset :]).replace(
        b"honest", b"forged"
    )
    (tmp_path / entry.file).write_bytes(
        content[: entry.offset] + gzip.compress(corrupted_record, 0)
    )
    with pytest.raises(PySparkException, match="digest"):
        archive.read().collect()


def test_coalesces_nearby_ranges_up_to_size_limit():
    ranges = [(0, 10), (10, 5), (20, 5), (31, 4), (35, 9 << 20), (35 + (9 << 20), 1)]
    reads = coalesce_ranges(
        (ByteRange(*byte_range) for byte_range in ranges), most_gap=5
    )
    assert list(reads) == [ranges[:3], ranges[3:4], ranges[4:5], ranges[5:]]


def test_empty_input_yields_empty_archive(spark, tmp_path):
    assert (
        WarcArchive.write(frame(spark, [], PAGE_SCHEMA), str(tmp_path)).read().collect()
        == []
    )


def test_job_returns_metadata_for_every_sample_page(spark, sample_dir):
    expected = expected_metadata(
        sample_rows(sample_dir, "pages", "page_id", "url", "html")
    )
    assert collect_tuples(jobs.archived_pages(spark, sample_dir)) == [
        record[:-1] for record in expected
    ]
