"""Fetch a DataFrame of URLs over HTTP with per-host rate limiting."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, pmod, xxhash64
from pyspark.sql.types import StructType

from gleanery.functions.charsets import decode_page
from gleanery.functions.urls import host_from_url
from gleanery.operators.skew import repartition_by_keys
from gleanery.schemas import RESPONSE_COLUMNS, TableSchema
from gleanery.scratch import materialize

HttpGet = Callable[[str], tuple[int, str]]
"""Takes a URL and returns the status code and response body, or raises."""
Transport = Callable[[], AbstractContextManager[HttpGet]]
"""Opens a connection for one task."""

DEFAULT_HEADERS = {
    "User-Agent": "gleanery/0.1",
    "Accept": "text/html,application/xhtml+xml,*/*;q=0.5",
    "Accept-Language": "en",
}
PAGES_PER_BATCH = 100


@dataclass(frozen=True)
class HttpTransport:
    """An HTTP GET transport with fixed headers and a timeout that reuses connections within a task."""

    headers: Mapping[str, str] = field(default_factory=lambda: DEFAULT_HEADERS)
    timeout_s: float = 30.0

    @contextmanager
    def __call__(self) -> Iterator[HttpGet]:
        import requests

        with requests.Session() as session:
            session.headers.update(self.headers)

            def get(url: str) -> tuple[int, str]:
                response = session.get(url, timeout=self.timeout_s)
                return (
                    response.status_code,
                    decode_page(
                        response.content, response.headers.get("Content-Type", "")
                    )[1],
                )

            yield get


class Clock:
    """A wall clock that reports Unix time in seconds and can sleep until a given timestamp."""

    def now(self) -> float:
        return time.time()

    def wait_until(self, timestamp: float) -> None:
        time.sleep(max(0.0, timestamp - self.now()))


def fetch_pages(
    requests: DataFrame,
    transport: Transport | None = None,
    max_parallel: int = 5,
    pause_s: float = 1.0,
    clock: Clock | None = None,
) -> DataFrame:
    """Fetch each row's ``url`` and add ``status``, ``html``, ``error`` and ``fetched_at``.

    Each host's URLs are hashed into ``max_parallel`` queues (``_lane``). A queue runs in a single task and waits
    ``pause_s`` before each request, so the rate limit holds at any cluster size, provided ``spark.speculation`` is off.
    Errors produce rows with a null status. The responses are materialized before they are returned, so reading them
    never refetches, and losing an executor reruns only its unfinished tasks.
    """
    transport, clock = transport or HttpTransport(), clock or Clock()
    columns = requests.columns
    response_types = (pa.int32(), pa.string(), pa.string(), pa.timestamp("us", "UTC"))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started_at, last_response_at = clock.now(), {}
        with transport() as get:

            def fetch(url: str, queue_id: str) -> tuple:
                clock.wait_until(last_response_at.get(queue_id, started_at) + pause_s)
                try:
                    result = (*get(url), None)
                except Exception as error:
                    result = (None, None, f"{type(error).__name__}: {error}")
                last_response_at[queue_id] = clock.now()
                return (*result, round(last_response_at[queue_id] * 1e6))

            for batch in batches:
                for start in range(0, batch.num_rows, PAGES_PER_BATCH):
                    chunk = batch.slice(start, PAGES_PER_BATCH)
                    responses = zip(
                        *map(
                            fetch, chunk["url"].to_pylist(), chunk["_lane"].to_pylist()
                        )
                    )
                    arrays = [
                        *chunk.select(columns).columns,
                        *map(pa.array, responses, response_types),
                    ]
                    yield pa.record_batch(arrays, names=[*columns, *RESPONSE_COLUMNS])

    queued_df = requests.withColumn(
        "_lane",
        concat_ws(" ", host_from_url("url"), pmod(xxhash64("url"), max_parallel)),
    )
    # Interleave a task's queues round-robin, so that one can fetch while another waits out its delay.
    position = expr("row_number() OVER (PARTITION BY _lane ORDER BY url)")
    interleaved_df = (
        repartition_by_keys(queued_df, "_lane")
        .withColumn("_turn", position)
        .sortWithinPartitions("_turn", "_lane")
    )
    schema = StructType(
        [*requests.schema, *StructType.fromDDL(TableSchema(RESPONSE_COLUMNS).ddl)]
    )
    return materialize(interleaved_df.mapInArrow(fetch_partition, schema))
