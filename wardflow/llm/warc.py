"""Read and write WARC files (ISO 28500) as DataFrames with a binary ``record`` column."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Headers = list[tuple[str, str]]

_BATCH_BYTES = 8 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")


def split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP message into its start line, ordered headers and body."""
    header, *body = _BLANK_LINE.split(message, maxsplit=1)
    start_line, *lines = _HEADER_FOLD.sub(" ", header.decode("utf-8", "replace")).split(
        "\n"
    )
    fields = (line.partition(":") for line in lines)
    return (
        start_line.strip(),
        [(name.strip(), value.strip()) for name, sep, value in fields if sep],
        b"".join(body),
    )


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


@dataclass(frozen=True)
class Record:
    headers: Headers
    block: bytes

    @classmethod
    def parse(cls, record: bytes) -> "Record":
        """Parse a WARC record. Raises ValueError if it is malformed or its block is shorter than Content-Length."""
        version, headers, body = split_message(record)
        length = _parse_content_length(version, headers)
        if len(body) < length:
            raise ValueError("the block is cut short")
        return cls(headers, body[:length])

    def __bytes__(self) -> bytes:
        fields = "".join(f"{name}: {value}\r\n" for name, value in self.headers)
        return f"WARC/1.1\r\n{fields}\r\n".encode() + self.block


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path`` as one row per ``record``, with its source ``file``.

    Each task holds one compressed file in memory (Spark limits this to 2 GB) and decompresses it record by
    record. A file that cannot be split into records fails the job, to avoid silently losing its remaining data.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "file string, record binary")


def write_warc(records: DataFrame, path: str) -> None:
    """Write the ``record`` column to a new directory, as one gzipped WARC file per partition."""
    # Spark strings can hold arbitrary bytes, so we can reuse the text writer and its commit protocol.
    text_df = records.where("record IS NOT NULL").selectExpr("string(record)")
    text_df.write.text(path, compression="gzip", lineSep="\r\n\r\n")


def _parse_content_length(version: str, headers: Headers) -> int:
    length = headers_to_dict(headers).get("content-length", "")
    if not (version.startswith("WARC/") and length.isdecimal()):
        raise ValueError("no WARC header with a length")
    return int(length)


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    header = b""
    while line := stream.readline():
        if line.strip():
            header += line
        elif header:
            yield header + line + stream.read(
                _parse_content_length(*split_message(header)[:2])
            )
            header = b""
    if header:
        yield header


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"], batch["content"].to_pylist(), strict=True
        ):
            stream = (
                gzip.open(io.BytesIO(content))
                if content.startswith(b"\x1f\x8b")
                else io.BytesIO(content)
            )
            records, size = [], 0
            for record in _iter_records(stream):
                records.append(record)
                if (size := size + len(record)) >= _BATCH_BYTES:
                    yield pa.record_batch(
                        {"file": pa.repeat(path, len(records)), "record": records}
                    )
                    records, size = [], 0
            if records:
                yield pa.record_batch(
                    {"file": pa.repeat(path, len(records)), "record": records}
                )
