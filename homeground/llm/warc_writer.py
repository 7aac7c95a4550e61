"""Write pages as WARC 1.1 records into ZIP packages with a CDXJ index, deduplicating identical payloads."""

from __future__ import annotations

import hashlib
import io
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeground.folders import Folder, resolve_arrow_filesystem
from homeground.llm.batches import map_rows, text_or_empty
from homeground.operators.joins import left_join_adaptive

MANIFEST = "manifest"
BYTES_PER_PACKAGE = 32 << 20
MIN_REVISIT_BYTES = 1000

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
# The WARC 1.1 profile URI for revisit records with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_packages(
    pages: DataFrame,
    folder: Folder,
    smallest_revisited: int = MIN_REVISIT_BYTES,
    package_bytes: int = BYTES_PER_PACKAGE,
) -> None:
    """Write one record per `(page_id, url, html)` row into a new folder, in packages of about `package_bytes`.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least `smallest_revisited` bytes are
    deduplicated: rows with the largest `page_id` become responses and the rest become revisits; null IDs sort first.
    Duplicate rows each get a record. Spaces and control characters in a URL are percent-encoded.

    Each task attempt writes uniquely named files, and Spark commits only the names from successful attempts
    to the folder's manifest. Readers that use the manifest never see files from failed or duplicate attempts.
    """
    uri, now = folder.uri, datetime.now(UTC)
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    duplicate_digests = (
        pages.filter(F.length("payload") >= smallest_revisited)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    pages = left_join_adaptive(
        pages, duplicate_digests, ["digest"], F.struct("page_id", "url")
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple[str, int]]:
        fs, root = resolve_arrow_filesystem(uri)
        fs.create_dir(root)
        for first_row in rows:
            content, record_count = _build_package(
                chain([first_row], rows), now, package_bytes
            )
            with fs.open_output_stream(
                f"{root}/{(name := f'{uuid.uuid4().hex}.wacz')}"
            ) as stream:
                stream.write(content)
            yield name, record_count

    pages = pages.select("page_id", "url", "payload", "digest", "original")
    map_rows(pages, write_partition, "file string, records int").write.parquet(
        (folder / MANIFEST).path
    )


def _build_package(
    rows: Iterator[tuple], now: datetime, max_bytes: int
) -> tuple[memoryview, int]:
    """Consume rows until the archive reaches `max_bytes`, and return the package bytes and record count."""
    archive = bytearray()
    index = []
    date = f"{now:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{now:%Y%m%d%H%M%S}"
    for page_id, url, payload, digest, original_id in rows:
        url = url and re.sub(r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url)
        record = _serialize_record(
            page_id,
            url,
            payload,
            digest,
            None if original_id == page_id else original_id,
            date,
        )
        record = zlib.compress(record, 3, 16 + zlib.MAX_WBITS)
        location = {
            "filename": _ARCHIVE.split("/")[-1],
            "offset": len(archive),
            "length": len(record),
        }
        index.append(
            f"{_to_surt_key(url)} {timestamp} {json.dumps({'url': url, 'digest': f'sha1:{digest}'} | location)}\n"
        )
        archive += record
        if len(archive) >= max_bytes:
            break
    members = {_ARCHIVE: archive, _INDEX: "".join(sorted(index)).encode()}
    resources = [_build_resource_entry(path, data) for path, data in members.items()]
    members["datapackage.json"] = json.dumps(
        {"profile": "data-package", "resources": resources}
    ).encode()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for path, data in members.items():
            package.writestr(
                path,
                data,
                zipfile.ZIP_STORED if path == _ARCHIVE else zipfile.ZIP_DEFLATED,
            )
    return buffer.getbuffer(), len(index)


def _build_resource_entry(path: str, data: bytes) -> dict[str, object]:
    digest = hashlib.sha256(data).hexdigest()
    return {
        "name": path.split("/")[-1],
        "path": path,
        "bytes": len(data),
        "hash": f"sha256:{digest}",
    }


def _to_surt_key(url: str | None) -> str:
    """Convert a URL to the SURT form used as the index sort key, e.g. `org,example)/path`."""
    host, _, path = (
        (url or "").lower().split("://", 1)[-1].partition("#")[0].partition("/")
    )
    return f"{quote(','.join(reversed(host.split('.'))), ',:')})/{path}"


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"


def _serialize_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
    date: str,
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original_id is None:
        block += payload
    else:
        fields |= {"WARC-Type": "revisit", "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE}
        fields["WARC-Refers-To"] = _make_record_id(original_id, digest)
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)
