"""Derive WAT-style metadata and WET-style plain-text records from WARC responses."""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from wardflow.llm.frames import iter_text_slices
from wardflow.llm.warc import Headers, Record, headers_to_dict, digest, split_message
from wardflow.llm.web_pages import read_page

_METADATA_COLUMNS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "block_digest",
    "payload_digest",
    "fault",
)
_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in _METADATA_COLUMNS), ("record", pa.binary())]
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a metadata record and a plain-text conversion from each response in the binary ``record`` column.

    Both reference the response in ``WARC-Refers-To``, copy its target URI and date, and have their own block
    digests. The metadata is JSON containing all WARC and HTTP response headers in their original order, the
    computed digests, and the page title and links; it references the conversion in ``WARC-Concurrent-To``. Record
    IDs are derived from the response ID, so retries produce byte-identical output. No shuffle is required.

    Returns the new ``record`` with its ``warc_type``, ``record_id``, ``refers_to``, ``target_uri`` and
    ``block_digest``, the response's ``payload_digest``, and any error message in ``fault``.

    Other record types are skipped. Non-text or unreadable responses produce only a metadata record. Empty pages
    produce an empty conversion, and long pages are not truncated. Null or malformed input produces a row with
    only ``fault`` set. Rows are not deduplicated, other columns are ignored, and an empty input returns an
    empty DataFrame.
    """
    return records.select("record").mapInArrow(
        _derive_batches, from_arrow_schema(_SCHEMA)
    )


def _derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for records in iter_text_slices(batch["record"]):
            yield pa.RecordBatch.from_pylist(
                [
                    row
                    for raw in records.to_pylist()
                    for row in _derive_from_record(raw)
                ],
                _SCHEMA,
            )


def _derive_from_record(raw: bytes | None) -> list[dict]:
    try:
        response = Record.parse(raw or b"")
    except ValueError as error:
        return [{"fault": str(error)}]
    warc_headers = headers_to_dict(response.headers)
    if warc_headers.get("warc-type") != "response":
        return []
    if not warc_headers.get("warc-record-id"):
        return [{"fault": "the response has no id"}]

    is_http = response.block.startswith(b"HTTP/")
    status, http_headers, body = (
        split_message(response.block) if is_http else (None, [], response.block)
    )
    digests = {"block": digest(response.block), "payload": digest(body)}
    try:
        page, fault = read_page(
            body, headers_to_dict(http_headers) if is_http else warc_headers
        ), _check_digests(warc_headers, digests)
    except ValueError as error:
        page, fault = None, str(error)
    envelope = {
        "warc_headers": response.headers,
        "http": {"status": status, "headers": http_headers},
        "digests": digests,
        "payload_length": len(body),
        "page": page and {"title": page.title, "links": page.links},
    }
    conversions = (
        [
            _build_derived_record(
                "conversion", warc_headers, page.text.encode(errors="replace"), []
            )
        ]
        if page
        else []
    )
    concurrent_headers = [
        ("WARC-Concurrent-To", conversion["record_id"]) for conversion in conversions
    ]
    metadata = _build_derived_record(
        "metadata", warc_headers, json.dumps(envelope).encode(), concurrent_headers
    )
    common_fields = {
        "payload_digest": warc_headers.get("warc-payload-digest", digests["payload"]),
        "fault": fault,
    }
    return [row | common_fields for row in (metadata, *conversions)]


def _check_digests(warc_headers: dict[str, str], digests: dict[str, str]) -> str | None:
    """Return an error message on a digest mismatch. Digests in other formats are preserved but not validated."""
    for part, computed in digests.items():
        declared = warc_headers.get(f"warc-{part}-digest", "")
        if (
            declared.startswith("sha1:")
            and len(declared) == len(computed)
            and declared.upper() != computed.upper()
        ):
            return f"the {part} does not match its digest"
    return None


def _build_derived_record(
    warc_type: str, source_headers: dict[str, str], block: bytes, extra_headers: Headers
) -> dict:
    refers_to = source_headers["warc-record-id"]
    target_uri = source_headers.get("warc-target-uri")
    date = source_headers.get("warc-date")
    record_id, block_digest = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to}#{warc_type}').urn}>",
        digest(block),
    )
    headers = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", date),
        ("WARC-Target-URI", target_uri),
        ("WARC-Refers-To", refers_to),
        *extra_headers,
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", _CONTENT_TYPES[warc_type]),
        ("Content-Length", str(len(block))),
    ]
    return {
        "warc_type": warc_type,
        "record_id": record_id,
        "refers_to": refers_to,
        "target_uri": target_uri,
        "block_digest": block_digest,
        "record": bytes(
            Record(
                [(name, value) for name, value in headers if value is not None], block
            )
        ),
    }
