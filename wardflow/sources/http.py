"""Send a DataFrame of HTTP requests from the executors."""

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Takes a request row as a dict and returns the status and the body. A null status or an OSError means
# that no response was received.
Sender = Callable[[dict], tuple[int | None, str | None]]

HTTP_OK = 200

_RESPONSE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "calls": pa.int32(),
        "http_status": pa.int32(),
        "payload": pa.string(),
    }
)
_MAX_SEQUENTIAL_CALLS = 250


def make_get_sender(timeout: float = 30.0) -> Sender:
    """Return a sender that issues a GET to each request's ``url``, which must use HTTP or HTTPS."""

    def send(request: dict) -> tuple[int | None, str | None]:
        if not request["url"].startswith(("http://", "https://")):
            return None, None
        try:
            with urllib.request.urlopen(request["url"], timeout=timeout) as response:
                charset = response.headers.get_content_charset("utf-8")
                return response.status, response.read().decode(charset, "replace")
        except urllib.error.HTTPError as error:
            return error.code, None
        except (HTTPException, LookupError, ValueError):
            return None, None

    return send


def fetch(
    requests_df: DataFrame, send: Sender, retries: int = 1, calls_per_task: int = 8
) -> DataFrame:
    """Send every request, retrying up to ``retries`` times until it returns HTTP 200.

    Returns ``url``, the number of ``calls``, the last ``http_status`` and, on success, the ``payload``.
    Each task runs ``calls_per_task`` requests concurrently. Every evaluation of the result resends the
    requests, so write it to storage before using it.
    """

    # Nested functions are serialized by value, so this package need not be installed on the executors.
    def send_with_retries(request: dict) -> dict:
        for attempt in range(1, retries + 2):
            try:
                status, body = send(request)
            except OSError:
                status, body = None, None
            if status == HTTP_OK:
                return {
                    "url": request["url"],
                    "calls": attempt,
                    "http_status": status,
                    "payload": body,
                }
        return {
            "url": request["url"],
            "calls": attempt,
            "http_status": status,
            "payload": None,
        }

    def fetch_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [send_with_retries(request) for request in chunk.to_pylist()],
            _RESPONSE_SCHEMA,
        )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                size = min(len(batch) // calls_per_task + 1, _MAX_SEQUENTIAL_CALLS)
                yield from pool.map(
                    fetch_chunk,
                    (batch.slice(start, size) for start in range(0, len(batch), size)),
                )

    # Requests are small but slow, so partition by core count rather than by data size.
    partitioned_df = requests_df.repartition(
        requests_df.sparkSession.sparkContext.defaultParallelism
    )
    return partitioned_df.mapInArrow(
        fetch_partition, from_arrow_schema(_RESPONSE_SCHEMA)
    )
