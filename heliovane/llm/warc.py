"""Read and write web pages as WARC archives. Each file is streamed by a single task."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from heliovane.functions import alias_exprs
from heliovane.llm import files
from heliovane.llm.texts import CHUNK_BYTES, cast_to_long, to_utf8
from heliovane.llm.warc_records import (
    Record,
    gzip_record,
    compute_sha1_digest,
    read_records,
)
from heliovane.operators.keys import join_salted
from heliovane.session import spread, stage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Printable ASCII characters allowed in a URI. All others are percent-encoded.
_URI_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]"

# Maps output columns to the record headers they are read from.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "url": "warc-target-uri",
    "page_id": "warc-page-id",
    "payload_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "refers_to": "warc-refers-to-page-id",
}
_RECORDS_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64()}
    | dict.fromkeys([*_HEADER_COLUMNS, "http_length"], pa.string())
    | {"payload": pa.binary(), "problem": pa.string()}
)


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime | None = None, level: int = 6
) -> DataFrame:
    """Write one WARC record per row of `pages` to an empty `folder` and return the manifest.

    Payloads are deduplicated: the page with the lowest `page_id` is written as a `response`, and its duplicates as
    `revisit` records that refer to it. Null `html` becomes an empty payload, and a null `url` becomes `about:blank`.
    Rows without an id are always responses. Duplicate rows each get a record. Records are timestamped with
    `captured_at`, which defaults to the current time.
    """
    spark = pages.sparkSession
    files.require_empty_folder(spark, folder)
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    payloads = spread(
        pages.select(
            cast_to_long("page_id"), url.alias("url"), to_utf8("html").alias("payload")
        )
    )
    # Deduplicate on SHA-256, because the SHA-1 digest stored in the records has known collisions.
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))

    pages_with_id = stage(payloads.drop("payload").where("page_id IS NOT NULL"))
    groups = pages_with_id.groupBy("content").agg(
        *alias_exprs(original="min(struct(page_id, url))", last="max(page_id)")
    )
    originals = groups.where("last > original.page_id").select("content", "original")
    revisits = join_salted(
        pages_with_id.drop("url"), originals, ["content"], salt="page_id"
    )
    revisits = stage(revisits.where("page_id > original.page_id").distinct())

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = payloads.join(revisits, ["page_id", "content"], "left")
    manifest = records.mapInArrow(
        partial(_write_file, folder, date, level),
        "file string, n_records long, n_bytes long",
    )
    manifest.write.parquet(f"{folder}/{files.MANIFEST}")
    return spark.read.parquet(f"{folder}/{files.MANIFEST}")


def read_warc(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read the `write_warc` output in `folder` as one row per record, verifying block and payload digests.

    The columns are `path`, `offset`, `record_type`, `record_id`, `date`, `url`, `page_id`, `payload_digest`,
    `refers_to_record`, `refers_to` (a page id), `payload`, `problem` and `payload_bytes`. A revisit has an empty
    `payload` but reports the size and digest of the original. A corrupt record fails the job if `strict` is set,
    and is otherwise returned with the error in `problem`.
    """
    manifest = files.read_manifest(spark, folder)
    return _load_records(
        manifest.select(F.concat(F.lit(f"{folder}/"), "file").alias("path")), strict
    )


def read_crawl(spark: SparkSession, pattern: str, strict: bool = True) -> DataFrame:
    """Like `read_warc`, but read any archives matching a path `pattern`. Requires one gzip member per record."""
    matched_files = (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("path", "length AS n_bytes")
    )
    return _load_records(
        files.repartition_by_file_size(matched_files).select("path"), strict
    )


def _load_records(paths: DataFrame, strict: bool) -> DataFrame:
    records = paths.mapInArrow(
        partial(_read_files, strict), from_arrow_schema(_RECORDS_SCHEMA)
    )
    size_expr = (
        "IF(record_type = 'revisit', try_cast(http_length AS BIGINT), length(payload))"
    )
    id_casts = {name: F.col(name).try_cast("long") for name in ("page_id", "refers_to")}
    return records.withColumns(id_casts | {"payload_bytes": F.expr(size_expr)}).drop(
        "http_length"
    )


def _write_file(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    file_name = f"pages-{TaskContext.get().partitionId():07}.warc.gz"
    n_records = 0
    with files.create_file(folder, file_name) as stream:
        for page in chain([first_page], pages):
            stream.write(gzip_record(*_build_page_record(page, date), level))
            n_records += 1
        n_bytes = stream.tell()
    yield pa.record_batch(
        dict(file=[file_name], n_records=[n_records], n_bytes=[n_bytes])
    )


def _build_page_record(page: dict, date: str) -> tuple[dict[str, object], bytes]:
    def build_record_id(target_page: dict) -> str:
        name = f"{target_page['page_id']} {page['content'].hex()} {date} {target_page['url']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    payload = page["payload"]
    original = page["original"]
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_SAFE_CHARACTERS),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": compute_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return headers, http_header + payload
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URI_SAFE_CHARACTERS),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return headers | revisit_headers, http_header


def _read_files(
    strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with files.open_file(path) as stream:
            for record in read_records(stream):
                if strict and record.problem:
                    raise ValueError(
                        f"{path} is damaged at byte {record.offset}: {record.problem}."
                    )
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.payload) + sum(
                    map(len, record.headers.values())
                )
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _record_to_row(path: str, record: Record) -> dict:
    header_fields = {
        column: record.headers.get(header) for column, header in _HEADER_COLUMNS.items()
    }
    content_fields = dict(
        http_length=record.http_headers.get("content-length"),
        payload=record.payload,
        problem=record.problem,
    )
    return dict(path=path, offset=record.offset) | header_fields | content_fields
