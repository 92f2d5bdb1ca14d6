"""Page source that fetches from a live HTTP endpoint on the executors."""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.pandas.types import to_arrow_schema

from hopyard.functions.dates import DateLike, date_text, today
from hopyard.schemas import RESPONSE_SCHEMA
from hopyard.session import materialize_with_metrics
from hopyard.sources.paged import record_count


@dataclass(frozen=True)
class HttpSource:
    """Page source for a single run against a live endpoint.

    Attributes:
        url: may contain ``{page}`` and ``{per_page}`` placeholders. Without ``{page}``, both are
            appended as query parameters.
        timeout: request timeout in seconds.
        pause: seconds between requests, as a rate limit across all connections.
        connections: number of concurrent fetch tasks.
        first_wave: number of pages in the first batch. Each subsequent batch doubles in size.
    """

    url: str
    run_date: DateLike = field(default_factory=today)
    attempt: int = 1
    headers: Mapping[str, str] = field(default_factory=dict)
    timeout: float = 15.0
    pause: float = 0.2
    connections: int = 4
    first_wave: int = 64

    def responses(self, spark: SparkSession, per_page: int) -> DataFrame:
        """Fetch batches of pages on the executors until a page is empty or fails.

        Each batch is materialized, so reading the result never calls the endpoint again.
        """
        batch_dfs = []
        start_page = 1
        batch_size = self.first_wave
        while True:
            first_pages_df = spark.range(
                start_page, start_page + self.connections, 1, self.connections
            )
            batch_df, metrics = materialize_with_metrics(
                first_pages_df.mapInArrow(
                    self._fetcher(per_page, start_page + batch_size), RESPONSE_SCHEMA
                ),
                "responses",
                taken=count_if(record_count() > 0),
            )
            batch_dfs.append(batch_df)
            if metrics["taken"] < batch_size:
                return reduce(DataFrame.union, batch_dfs)
            start_page = start_page + batch_size
            batch_size = 2 * batch_size

    def _fetcher(self, per_page: int, end_page: int) -> Callable[[Iterator], Iterator]:
        """Build the ``mapInArrow`` function that fetches a connection's pages below ``end_page``.

        Pages are assigned round-robin, so all connections stay busy wherever pagination ends. The
        closure captures only plain values, so executors do not need to import this package.
        """
        url = self.url
        if "{page}" not in url:
            url += ("&" if "?" in url else "?") + "per_page={per_page}&page={page}"
        url = url.replace("{per_page}", str(per_page))
        headers = {
            "Accept": "application/json",
            "User-Agent": "hopyard",
            **self.headers,
        }
        run_key = {"run_date": date_text(self.run_date), "attempt": self.attempt}
        timeout = self.timeout
        step = self.connections
        delay = self.pause * self.connections
        schema = to_arrow_schema(RESPONSE_SCHEMA)

        def request_page(page: int) -> tuple[int | None, str | None]:
            request = urllib.request.Request(
                url.replace("{page}", str(page)), headers=headers
            )
            try:
                with urllib.request.urlopen(request, timeout=timeout) as response:
                    return response.status or 200, response.read().decode()
            except urllib.error.HTTPError as error:
                return error.code, None
            except (OSError, http.client.HTTPException, UnicodeDecodeError):
                return None, None

        def has_records(body: str) -> bool:
            try:
                payload = json.loads(body)
            except ValueError:
                return False
            return isinstance(payload, list) and bool(payload)

        def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            [first_page] = (
                number for batch in batches for number in batch["id"].to_pylist()
            )
            for page in range(first_page, end_page, step):
                status, body = request_page(page)
                row = {**run_key, "page": page, "http_status": status, "body": body}
                yield pa.RecordBatch.from_pylist([row], schema)
                if status != 200 or not has_records(body):
                    return
                time.sleep(delay)

        return fetch_pages
