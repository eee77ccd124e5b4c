"""Read and write web pages as indexed WARC 1.1 archives, so selective reads fetch only the bytes they need.

An archive is a directory of ``part-*.warc.gz`` files, in which each record is a separate gzip member, plus ``index/``:
Parquet with the file, offset, length, URL and payload digest of every record. A reader filters the index first, then
fetches the byte ranges in sorted order, coalescing adjacent ranges into one read.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, sha2, unhex

from playmart import filesystem
from playmart.llm.corpus import Corpus, join_by_doc_id, stored
from playmart.llm.files import Records, SharedFolder, read_ranges
from playmart.llm.text import slice_batches
from playmart.operators.joins import lookup
from playmart.shipping import ship_package

INDEX_SCHEMA = (
    "page_id bigint, url string, payload_digest string, record_type string, refers_to bigint, "
    "file string, offset bigint, length bigint"
)
RECORDS_SCHEMA = (
    "page_id bigint, url string, payload_digest string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload binary"
)

_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
    }
)
_RECORD_ARROW_SCHEMA = pa.schema(
    [*_ENTRY_ARROW_SCHEMA, ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)

# The standard WARC profile for a revisit whose payload is identical to that of another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Placeholder target URI for pages without a URL, since the standard requires one.
_NO_URL = "urn:playmart:no-url"
# Non-alphanumeric characters that are allowed in a URI.
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1000,
    captured: datetime | None = None,
    level: int = 6,
) -> DataFrame:
    """Write one record per page (page_id, url, html) to a new archive and return its index.

    The payload is the UTF-8 encoded html. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    highest page_id becomes a response record, and the others become revisit records that refer to it and have no
    payload. All records are dated ``captured``, which defaults to the current time.

    Null html becomes an empty payload, and a null URL is read back as null. Invalid URI characters are percent-encoded
    in records; the index keeps the original URL. Empty input produces an empty index. Null and duplicate page_ids are
    handled as in ``Corpus``, and other columns are ignored. An existing archive raises ``FileExistsError``.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, f"{path}/index"):
        raise FileExistsError(f"There already is an archive at {path}.")
    folder = SharedFolder.create(spark, path)
    warc_date = (
        (captured or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    columns = ("doc_id", "make_valid_utf8(row.url) AS url", "binary(text) AS text")
    docs = Corpus(pages, "page_id", "html").rows.selectExpr(*columns)

    def encode_records(batches: Iterator[pa.RecordBatch]) -> Records:
        for batch in slice_batches(batches):
            entries, records = zip(
                *(_format_record(page, warc_date) for page in batch.to_pylist())
            )
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_ARROW_SCHEMA), [
                zlib.compress(record, level, _GZIP_WBITS) for record in records
            ]

    docs_with_revisits = join_by_doc_id(docs, _find_revisits(docs, min_revisit_bytes))
    entries = docs_with_revisits.mapInArrow(
        lambda batches: folder.write_part(".warc.gz", encode_records(batches)),
        INDEX_SCHEMA,
    )
    entries.write.parquet(f"{path}/index")
    return read_warc_index(spark, path)


def read_warc_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's index. Filter it to select the records that ``read_warc`` reads."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_warc(
    spark: SparkSession, path: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read and parse the WARC records for the given index entries (default: all).

    The size and digest always describe the full payload, but ``payload`` is null for revisit records. The read fails
    if a payload does not match its recorded digest.
    """
    ship_package(spark)

    def decode_records(_: pa.RecordBatch, members: list[memoryview]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [_parse_record(zlib.decompress(m, _GZIP_WBITS)) for m in members],
            _RECORD_ARROW_SCHEMA,
        )

    ranges = (read_warc_index(spark, path) if entries is None else entries).select(
        "file", "offset", "length"
    )
    return read_ranges(
        SharedFolder.at(spark, path), ranges, decode_records, RECORDS_SCHEMA
    )


def read_pages(
    spark: SparkSession, path: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read (page_id, url, html) for the given index entries (default: all), resolving revisits to their responses."""
    index = read_warc_index(spark, path)
    requested_pages = (index if entries is None else entries).selectExpr(
        "page_id", "url", "nvl(refers_to, page_id) AS holder"
    )
    response_entries = index.join(
        requested_pages.selectExpr("holder AS page_id").distinct(),
        "page_id",
        "left_semi",
    )
    payloads = read_warc(spark, path, response_entries).selectExpr(
        "page_id AS holder", "string(payload) AS html"
    )
    return lookup(requested_pages, payloads, ["holder"]).drop("holder")


def _find_revisits(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return (doc_id, refers_to, refers_to_url) per revisit. Matches on SHA-256, as SHA-1 collisions can be forged."""
    large_docs = docs.filter(octet_length("text") >= min_bytes)
    digests = stored(
        large_docs.select("doc_id", "url", unhex(sha2("text", 256)).alias("digest")),
        "digests",
    )
    responses = digests.groupBy("digest").agg(
        F.max("doc_id").alias("refers_to"), count("*").alias("pages")
    )
    revisits = lookup(
        digests.drop("url"), responses.filter("pages > 1"), ["digest"]
    ).filter("doc_id != refers_to")
    urls = digests.selectExpr("doc_id AS refers_to", "url AS refers_to_url")
    return lookup(revisits.select("doc_id", "refers_to"), urls, ["refers_to"])


def _format_record(page: dict, warc_date: str) -> tuple[dict, bytes]:
    """Return a page's index entry and its serialized WARC record."""
    payload = page["text"]
    refers_to = page["refers_to"]
    digest = hashlib.sha1(payload)
    record_type = "response" if refers_to is None else "revisit"
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(page["doc_id"], warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest.digest()).decode()}",
        "Page-ID": page["doc_id"],
    }
    if refers_to is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(refers_to, warc_date),
            "WARC-Refers-To-Target-URI": _target_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": refers_to,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    entry = dict(
        zip(
            _ENTRY_ARROW_SCHEMA.names,
            (page["doc_id"], page["url"], digest.hexdigest(), record_type, refers_to),
        )
    )
    return entry, _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    fields, body = _parse_header(record)
    http_headers, payload = _parse_header(body[: int(fields["Content-Length"])])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"The payload of record {fields['WARC-Record-ID']} does not have its digest."
        )
    return {
        "page_id": int(fields["Page-ID"]),
        "url": (
            None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"]
        ),
        "payload_digest": digest.hex(),
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["Refers-To-Page-ID"]) if is_revisit else None,
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _format_header(first_line: str, fields: dict) -> bytes:
    return (
        "\r\n".join(
            [first_line, *(f"{name}: {value}" for name, value in fields.items())]
        ).encode()
        + _BLANK_LINE
    )


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _record_id(page_id: int, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}').urn}>"


def _target_uri(url: str | None) -> str:
    return _NO_URL if url is None else quote(url, _URI_SAFE_CHARS)
