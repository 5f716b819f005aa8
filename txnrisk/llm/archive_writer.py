"""Write pages as WACZ packages: ZIP files containing a WARC file (ZIP_STORED), its index and a manifest.

Each task attempt writes to unique file names, and only attempts that Spark commits are listed in the
packages table. Orphaned files from a lost executor are therefore never read.
"""

import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from txnrisk.llm.documents import sanitize_text
from txnrisk.llm.texts import chunks
from txnrisk.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    build_http_header,
    compute_warc_digest,
    serialize_record,
)
from txnrisk.operators.joins import LookupTable
from txnrisk.sources.workspace import write_and_reload

PAGE_ID_HEADER = "Page-ID"
MAX_PACKAGE_BYTES = 1 << 30
MAX_PACKAGE_RECORDS = 100_000

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdx.gz"
_PAGES = "pages/pages.jsonl"
# Characters allowed unescaped in a URL, in addition to letters and digits.
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


class _WarcRecord(NamedTuple):
    stored: bytes
    url: str
    mime: str
    digest: str


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = MAX_PACKAGE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Returns the ``path`` and ``n_records`` of each package, also saved in ``output_dir`` as ``packages.parquet``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as a
    response and the others as revisits of it. Null HTML is treated as empty, and a null URL as ``about:blank``.
    A page with a null ID is always a response, and duplicate input rows each produce a record.
    """
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{capture_time:%Y%m%d%H%M%S}"
    df = pages_df.select(
        col("page_id").cast("bigint"),
        sanitize_text("url").alias("url"),
        col("html").cast("binary"),
    )
    df = df.withColumn("html", coalesce("html", lit(b""))).withColumn(
        "content", unhex(sha2("html", 256))
    )
    is_dedup_eligible = col("page_id").isNotNull() & (
        octet_length("html") >= min_revisit_bytes
    )
    original_page = F.min(struct("page_id", "url")).alias("original")
    payload_groups_df = (
        df.where(is_dedup_eligible)
        .groupBy("content")
        .agg(original_page, count("*").alias("pages"))
    )
    originals_lookup = LookupTable.of(
        payload_groups_df.where("pages > 1").drop("pages"), ["content"]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_pages = (
            page
            for batch in batches
            for chunk in chunks(batch["html"])
            for page in batch[chunk].to_pylist()
        )
        records = (_build_record(page, warc_date) for page in task_pages)
        for first_record in records:
            path = f"{output_dir}/{uuid.uuid4().hex}.wacz"
            n_records = _write_package(
                path,
                chain([first_record], records),
                warc_date,
                cdx_timestamp,
                package_bytes,
            )
            yield pa.record_batch({"path": [path], "n_records": [n_records]})

    joined_df = originals_lookup.attach(df, spread_by="page_id").drop("content")
    return write_and_reload(
        joined_df.mapInArrow(write_partition, "path string, n_records bigint"),
        f"{output_dir}/packages.parquet",
    )


def _build_record(page: dict, warc_date: str) -> _WarcRecord:
    payload = page["html"]
    original = page["original"]
    digest = compute_warc_digest(page["html"])

    def build_target_uri(row: dict) -> str:
        return quote(row["url"], safe=_URL_SAFE_CHARS) or "about:blank"

    def build_record_id(row: dict) -> str:
        name = f"{row['url']} {row['page_id']} {warc_date} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    url = build_target_uri(page)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = str(page["page_id"])
    if original is None or page["page_id"] in (None, original["page_id"]):
        return _WarcRecord(
            serialize_record(headers, build_http_header(len(payload)) + payload),
            url,
            "text/html",
            digest,
        )
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": build_target_uri(original),
        "WARC-Refers-To-Date": warc_date,
    }
    return _WarcRecord(
        serialize_record(headers, build_http_header(len(payload))),
        url,
        "warc/revisit",
        digest,
    )


def _write_package(
    path: str,
    records: Iterator[_WarcRecord],
    warc_date: str,
    cdx_timestamp: str,
    package_bytes: int,
) -> int:
    """Stream records into one package up to its size or record limit. Only their index lines are held in memory."""
    file_system, location = fs.FileSystem.from_uri(path)
    file_system.create_dir(location.rpartition("/")[0])
    index_lines = []
    page_lines = ['{"format": "json-pages-1.0", "id": "pages"}\n']
    size = 0
    checksum = hashlib.sha256()
    with file_system.open_output_stream(location) as file, zipfile.ZipFile(
        file, "w"
    ) as package:
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for record_bytes, url, mime, digest in records:
                byte_range = {
                    "offset": size,
                    "length": len(record_bytes),
                    "filename": _ARCHIVE.partition("/")[2],
                }
                entry = {
                    "url": url,
                    "mime": mime,
                    "status": 200,
                    "digest": digest,
                    **byte_range,
                }
                index_lines.append(
                    f"{_to_surt_key(url)} {cdx_timestamp} {json.dumps(entry)}\n"
                )
                page_lines.append(json.dumps({"url": url, "ts": warc_date}) + "\n")
                checksum.update(record_bytes)
                size += archive.write(record_bytes)
                if size >= package_bytes or len(index_lines) == MAX_PACKAGE_RECORDS:
                    break
        resources = [_build_resource_entry(_ARCHIVE, size, checksum.hexdigest())]
        metadata_files = {
            _INDEX: gzip.compress("".join(sorted(index_lines)).encode(), 6),
            _PAGES: "".join(page_lines).encode(),
        }
        for name, content in metadata_files.items():
            package.writestr(name, content)
            resources.append(
                _build_resource_entry(
                    name, len(content), hashlib.sha256(content).hexdigest()
                )
            )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def _build_resource_entry(path: str, size: int, sha256: str) -> dict:
    return {
        "name": path.partition("/")[2],
        "path": path,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }


def _to_surt_key(url: str) -> str:
    """Convert a URL to its SURT index sort key, with the host labels reversed: ``org,example)/path``."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"
