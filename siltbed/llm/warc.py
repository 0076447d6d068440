"""Read and write indexed web archives (WARC 1.1).

Each record is a separate gzip member, and the Parquet table ``index`` stores its file, offset,
length, URL and digest. To read selected index rows, their byte ranges are sorted and nearby ranges
are coalesced into one read. Files missing from the index are orphans left by failed tasks.
"""

import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from hashlib import sha1
from itertools import batched, chain, groupby
from operator import itemgetter
from string import punctuation
from typing import NamedTuple, Self
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from siltbed.llm.cluster import (
    CheckpointStore,
    with_join_hint,
    column,
    resolve_filesystem,
    distribute_package,
    compute_task_count,
    to_utf8_bytes,
    with_key_aggregates,
)
from siltbed.operators.joins import present_in
from siltbed.storage import unique_name

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
    ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()),
]
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(_METADATA_FIELDS + _LOCATION_FIELDS)
_RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BYTES_PER_READ = 4 << 20
_BYTES_PER_TASK = 32 << 20


class ByteRange(NamedTuple):
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


class WarcArchive:
    """The WARC files stored in ``folder`` and their ``index``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{folder}/index"
        )

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        min_revisit_bytes: int = 0,
        file_bytes: int = 1 << 30,
        compression_level: int = 3,
        id_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
    ) -> Self:
        """Write one record per row, with the UTF-8 encoded HTML as its payload (empty if null).

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id is written as
        a response record and larger ids as revisit records. Rows with a null id are always
        responses, and duplicate rows each get a record. A null URL is written as ``about:blank``,
        and whitespace and other invalid URL characters are percent-encoded; the index keeps the
        original URL. Other columns are ignored. Fails if ``folder`` already has an index.
        """
        spark = pages.sparkSession
        distribute_package(spark)
        pages = pages.select(
            column(id_col).cast("long").alias("page_id"),
            column(url_col).cast("string").alias("url"),
            to_utf8_bytes(html_col).alias("payload"),
        ).withColumn("content", F.unhex(F.sha2("payload", 256)))
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        writer = _Writer(folder, uuid.uuid4(), date, file_bytes, compression_level)

        with CheckpointStore(spark, "archive") as store:
            large_pages = pages.where(F.length("payload") >= min_revisit_bytes)
            content_hashes = store.save(large_pages.select("page_id", "content"))
            original_id = F.min("page_id").alias("refers_to")
            references = with_key_aggregates(
                content_hashes, "content", "page_id", original_id
            )
            revisits = references.where("page_id > refers_to").distinct()
            joined_df = pages.join(
                with_join_hint(store.save(revisits)), ["page_id", "content"], "left"
            )
            index = joined_df.select(
                "page_id", "url", "refers_to", "payload"
            ).mapInArrow(writer.write, from_arrow_schema(_INDEX_SCHEMA))
            index.write.parquet(f"{folder}/index")
        return cls(spark, folder)

    def read(
        self, selected: DataFrame | None = None, most_gap: int = 64 << 10
    ) -> DataFrame:
        """Read the records for the ``selected`` index rows (default: all) as stored in the files.

        Returns the index's metadata columns plus ``payload``, which is null for revisit records.
        Fails if a payload does not match its digest. Records at most ``most_gap`` bytes apart are
        fetched in one read.
        """
        selected = self.index if selected is None else selected
        folder = self.folder
        distribute_package(selected.sparkSession)

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for filename, locations in groupby(_rows(batches), itemgetter(0)):
                fs, path = resolve_filesystem(f"{folder}/{filename}")
                with fs.open_input_file(path) as source:
                    for group in coalesce_ranges(
                        (ByteRange(*span) for _, *span in locations), most_gap
                    ):
                        start = group[0].offset
                        data = source.read_at(group[-1].end - start, start)
                        members = (
                            data[span.offset - start : span.end - start]
                            for span in group
                        )
                        yield _batch(map(_parse_record, members), _RECORD_SCHEMA)

        n_bytes = selected.agg(F.sum("length")).first()[0] or 0
        n_tasks = compute_task_count(selected.sparkSession, n_bytes, _BYTES_PER_TASK)
        return (
            selected.select("file", "offset", "length")
            .repartition(n_tasks, "file", F.expr(f"offset DIV {_BYTES_PER_READ}"))
            .sortWithinPartitions("file", "offset")
            .mapInArrow(read_ranges, from_arrow_schema(_RECORD_SCHEMA))
        )

    def originals(self, selected: DataFrame) -> DataFrame:
        """Resolve ``selected`` rows to the index rows of the records that store their payloads."""
        keys_df = selected.selectExpr(
            "coalesce(refers_to, page_id) AS page_id", "payload_digest"
        )
        return present_in(self.index, keys_df, keys_df.columns)


def coalesce_ranges(
    ranges: Iterable[ByteRange], most_gap: int
) -> Iterator[list[ByteRange]]:
    """Group sorted ranges into reads of bounded size, with no gap over ``most_gap`` bytes."""
    group: list[ByteRange] = []
    for span in ranges:
        exceeds_gap = group and span.offset - group[-1].end > most_gap
        if exceeds_gap or group and span.end - group[0].offset > _BYTES_PER_READ:
            yield group
            group = []
        group.append(span)
    if group:
        yield group


@dataclass(frozen=True)
class _Writer:
    folder: str
    archive_id: uuid.UUID
    date: str
    file_bytes: int
    compression_level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = _rows(batches)
        for first_page in pages:
            for entries in batched(self._fill_file(chain([first_page], pages)), 10_000):
                yield _batch(entries, _INDEX_SCHEMA)

    def _fill_file(self, pages: Iterator[tuple]) -> Iterator[tuple]:
        filename = f"{unique_name('pages')}.warc.gz"
        fs, path = resolve_filesystem(self.folder)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{filename}", compression=None) as sink:
            fields = {
                "WARC-Filename": filename,
                "Content-Type": "application/warc-fields",
            }
            format_line = b"format: WARC File Format 1.1\r\n"
            offset = sink.write(self._member("warcinfo", filename, fields, format_line))
            for page in pages:
                metadata, member = self._record(*page)
                yield *metadata, filename, offset, len(member)
                offset += sink.write(member)
                if offset >= self.file_bytes:
                    return

    def _record(
        self,
        page_id: int | None,
        url: str | None,
        refers_to: int | None,
        payload: bytes,
    ) -> tuple[tuple, bytes]:
        digest = _digest(payload)
        warc_type = "response" if refers_to is None else "revisit"
        fields = {
            "WARC-Target-URI": quote(url or _PLACEHOLDER_URL, safe=punctuation),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if page_id is not None:
            fields["Page-ID"] = page_id
        block = _HTTP_HEADER_TEMPLATE % len(payload) + _BLANK_LINE
        if refers_to is None:
            block += payload
        else:
            fields["WARC-Profile"] = _REVISIT_PROFILE
            fields["WARC-Refers-To"] = self._record_id(f"{refers_to} {digest}")
            fields["WARC-Refers-To-Date"] = self.date
            fields["Refers-To-Page-ID"] = refers_to
        member = self._member(warc_type, f"{page_id} {digest}", fields, block)
        return (page_id, url, warc_type, refers_to, digest, len(payload)), member

    def _record_id(self, key: str) -> str:
        return f"<{uuid.uuid5(self.archive_id, key).urn}>"

    def _member(
        self, warc_type: str, key: str, fields: dict[str, object], block: bytes
    ) -> bytes:
        header = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": self._record_id(key),
            "WARC-Date": self.date,
        }
        header |= fields | {"Content-Length": len(block)}
        lines = "WARC/1.1" + "".join(
            [f"\r\n{name}: {value}" for name, value in header.items()]
        )
        record = _BLANK_LINE.join([lines.encode(), block, b""])
        return zlib.compress(record, self.compression_level, _GZIP_WBITS)


def _parse_record(member: bytes) -> tuple:
    header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _BLANK_LINE
    )
    warc_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if warc_type == "revisit":
        payload = None
        size = int(http_header.rpartition(b" ")[2])
    elif _digest(payload) == digest:
        size = len(payload)
    else:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not fit its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        page_id,
        fields["WARC-Target-URI"],
        warc_type,
        refers_to,
        digest,
        size,
        payload,
    )


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload, usedforsecurity=False).digest()).decode()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from zip(
                *(values.to_pylist() for values in batch.slice(start, 256).columns)
            )


def _batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(values) for values in zip(*rows)], schema=schema)
