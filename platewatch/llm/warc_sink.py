"""Write web pages to WARC files with payload deduplication."""

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnull,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from platewatch.llm.batches import split_batches, configure_session
from platewatch.llm.files import resolve_filesystem, create_output_folder
from platewatch.llm.warc_records import pack_record
from platewatch.llm.warc_source import MANIFEST
from platewatch.operators.joins import lookup_join
from platewatch.sources.paths import StoragePath
from platewatch.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**30,
    fetched_at: datetime | None = None,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new folder.

    The payload is the UTF-8 encoded HTML. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest id gets a response record, and its duplicates get
    revisit records without the payload. The `Page-ID` and `Refers-To-Page-ID` headers hold the ids.
    The writer rolls over to a new archive on reaching `archive_bytes`. The manifest is written last
    and lists only archives from successful tasks, so orphaned files from a lost executor are never
    read.

    A null `html` becomes an empty payload. A null `url` becomes `about:blank`, and spaces and
    control characters in URLs are percent-encoded. When choosing the original page, null ids sort
    last and ties are broken by URL. Rows that match on all three columns produce identical records.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    configure_session(pages.sparkSession)
    uri = create_output_folder(pages.sparkSession, folder)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "payload")
        )
        for first_row in rows:
            file_name = (
                f"part-{TaskContext.get().partitionId():06d}-{uuid4().hex}.warc.gz"
            )
            with filesystem.open_output_stream(
                f"{root}/.{file_name}", None, 2**20
            ) as archive:
                for row in chain([first_row], rows):
                    archive.write(_build_record(row, date))
                    if archive.tell() >= archive_bytes:
                        break
            filesystem.move(f"{root}/.{file_name}", f"{root}/{file_name}")
            yield pa.record_batch({"name": [file_name]})

    archives = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_archives, "name string"
    )
    file_names = sorted(row["name"] for row in archives.collect())
    (StoragePath(pages.sparkSession, folder) / MANIFEST).write_text(
        "\n".join(file_names)
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each `page` with its `payload` and the `original` page it duplicates, if any.

    The deduplication key is the payload's SHA-256, since SHA-1 is vulnerable to collision attacks.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        struct(isnull("page_id").alias("lacks_id"), "page_id", "url").alias("page"),
        unhex(sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    originals = (
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    originals = materialize(originals, "originals")
    joined = lookup_join(hashed_pages, originals, "content", spread_by="page")
    return joined.selectExpr("page", "payload", "nullif(original, page) AS original")


def _build_record(row: dict, date: str) -> bytes:
    page = row["page"]
    payload = row["payload"]
    original = row["original"]
    digest = "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()

    def build_target_uri(page_ref: dict) -> str:
        return re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), page_ref["url"] or "about:blank"
        )

    def build_record_id(page_ref: dict) -> str:
        record_key = " ".join(
            [build_target_uri(page_ref), str(page_ref["page_id"]), date, digest]
        )
        return f"<{uuid5(NAMESPACE_URL, record_key).urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": build_target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return pack_record(headers, http_header.encode() + (b"" if original else payload))
