"""Distributed fetching of requests, over HTTP or from recorded responses. Failures are returned as rows."""

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotesieve.functions.tasks import map_rows
from quotesieve.operators.joins import bloom_join
from quotesieve.schemas import BINARY, INT, LONG, STRING, TIMESTAMP, record
from quotesieve.session import checkpoint

_MAX_IN_FLIGHT = 64
_TOO_MANY_REQUESTS = 429


def http_get(url: str, timeout: float) -> bytes:
    """Fetch the body of an HTTP(S) URL. URLs come from scraped pages, so other schemes like ``file:`` are rejected."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("not a web address")
    with urlopen(
        Request(url, headers={"User-Agent": "quotesieve"}), timeout=timeout
    ) as response:
        return response.read()


class ResponseSource(Protocol):
    """Interface for fetching responses to a DataFrame of requests."""

    def download(self, requests: DataFrame) -> DataFrame:
        """Add ``fetched_at``, ``http_status``, ``error`` and ``content`` to requests that each have a distinct ``url``.

        Every action on the result may resend the requests, so materialize it before use.
        """

    def with_segments(self, days: DataFrame) -> DataFrame:
        """Expand each day to one row per ``segment``, i.e. per file published for the day's ``url``."""


@dataclass(frozen=True)
class Downloader:
    """HTTP response source. Concurrency is capped at ``tasks`` times ``threads`` requests, regardless of cluster size.

    ``get`` runs on the executors and must be idempotent, because a retried task resends its requests.
    """

    get: Callable[[str, float], bytes] = http_get
    timeout: float = 10.0
    attempts: int = 3
    first_pause: float = 1.0
    tasks: int = 8
    threads: int = 2

    def download(self, requests: DataFrame) -> DataFrame:
        url_index = requests.columns.index("url")

        def fetch_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            with ThreadPoolExecutor(self.threads) as pool:
                while chunk := list(islice(rows, _MAX_IN_FLIGHT)):
                    yield from pool.map(
                        lambda row: (*row, *self._fetch(row[url_index])), chunk
                    )

        schema = record(
            *requests.schema,
            fetched_at=TIMESTAMP,
            http_status=INT,
            error=STRING,
            content=BINARY,
        )
        return map_rows(
            requests.repartition(self.tasks, "url"),
            fetch_partition,
            schema,
            _MAX_IN_FLIGHT,
        )

    def with_segments(self, days: DataFrame) -> DataFrame:
        return days.withColumn("segment", F.lit(0).cast(LONG))

    def _fetch(self, url: str) -> tuple[datetime, int | None, str | None, bytes | None]:
        """Fetch ``url``, retrying transient failures with exponential backoff."""
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause * 2 ** (attempt - 1))
            try:
                content = self.get(url, self.timeout)
                return datetime.now(UTC), 200, None, content
            except HTTPError as http_error:
                status, error = http_error.code, str(http_error.reason).lower()
                if status < 500 and status != _TOO_MANY_REQUESTS:
                    break
            except ValueError:
                status, error = None, "bad address"
                break
            except Exception as exc:
                cause = getattr(exc, "reason", exc)
                status, error = None, (
                    "timeout"
                    if isinstance(cause, TimeoutError)
                    else str(cause) or repr(cause)
                )
        return datetime.now(UTC), status, error, None


@dataclass(frozen=True)
class RecordedResponses:
    """Replays responses from a table like ``file_answers`` or ``site_answers``, for clusters without internet access.

    Each request gets the response with the highest ``try_no`` not exceeding its own (default 1), with ties broken by
    lowest id. Unmatched requests get status 404. Responses slower than ``timeout`` seconds are reported as timeouts.
    """

    answers: DataFrame
    timeout: float | None = None

    def download(self, requests: DataFrame) -> DataFrame:
        join_keys = [
            name for name in ("url", "segment") if name in self.answers.columns
        ]
        attempts = requests.withColumn(
            "asked", F.col("try_no") if "try_no" in requests.columns else F.lit(1)
        )
        rank = F.when(
            F.col("answered") <= F.col("asked"),
            F.struct(-F.col("answered"), "answer_id"),
        )
        candidates = self.answers.select(
            *join_keys, F.col("try_no").alias("answered"), "answer_id"
        )
        # Select responses on metadata alone, so that only the selected bodies are shuffled.
        selected = attempts.join(candidates, join_keys, "left").groupBy(
            *requests.columns
        )
        selected = checkpoint(selected.agg(F.min(rank)["answer_id"].alias("answer_id")))
        body = (
            F.col("content" if "content" in self.answers.columns else "body")
            .cast(BINARY)
            .alias("content")
        )
        filtered_responses = bloom_join(self.answers, selected.select("answer_id"))
        bodies = filtered_responses.select("answer_id", "http_status", "delay_ms", body)

        timed_out = (
            F.lit(False)
            if self.timeout is None
            else F.col("delay_ms") > 1000 * self.timeout
        )
        status = F.when(F.col("answer_id").isNull(), 404).otherwise(
            F.col("http_status")
        )
        error = F.when(timed_out, "timeout").when(status.isNull(), "reset")
        return selected.join(bodies.hint("merge"), "answer_id", "left").select(
            *requests.columns,
            F.lit(datetime.now(UTC)).alias("fetched_at"),
            F.when(error.isNull(), status).alias("http_status"),
            error.alias("error"),
            F.when(error.isNull(), F.col("content")).alias("content"),
        )

    def with_segments(self, days: DataFrame) -> DataFrame:
        return days.join(
            self.answers.select("url", "segment").distinct(), "url", "left"
        ).fillna({"segment": 0})
