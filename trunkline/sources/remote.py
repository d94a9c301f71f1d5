"""Page sources that fetch from a live system or replay previously fetched pages.

A page source maps a DataFrame of requests to a DataFrame of responses. A request has the page's key
columns, plus ``host`` (the target), ``params`` (the request parameters) and ``turn`` (its position in
the host's queue). Credentials never enter a DataFrame: they stay in the caller's ``fetch``.
"""

import re
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trunkline.operators.paging import join_unique_pages
from trunkline.sources.tables import PAGE_KEYS
from trunkline.workspace import get_task_slots

RESPONSE_SCHEMA = "fetched_at timestamp_ntz, http_status int, final_url string, body string, fetch_error string"
_REQUEST_ONLY_COLUMNS = ["host", "params", "turn"]
_RESPONSES_PER_BATCH = 64
# HTTP statuses that indicate overload or a timeout, so a retry may succeed.
_TRANSIENT_STATUSES = (408, 429, 502, 503, 504)
_URL_PATTERN = re.compile(r"\w+://\S+|(?<=url: )\S+")
_URL_CREDENTIALS_PATTERN = re.compile(r"(?<=://)[^/@]*@")
_URL_PARAM_VALUE_PATTERN = re.compile(r"(?<==)[^?&;#]+")
# Shorter or all-digit secrets are not redacted from bodies because they could match real data.
_MIN_BODY_SECRET_LENGTH = 8


class RateLimit(NamedTuple):
    """The number of request queues per host, and the delay in seconds between requests in a queue."""

    connections: int
    pause: float


# Switches also carry live calls, so they are throttled. The other two systems are designed for pagination.
DEFAULT_RATE_LIMITS = {
    "cdr_pages": RateLimit(16, 0.0),
    "campaign_pages": RateLimit(4, 0.0),
    "sip_polls": RateLimit(1, 0.6),
    "sip_pages": RateLimit(1, 0.6),
}


class Response(NamedTuple):
    """A remote system's response, with the final URL after any redirects."""

    status: int
    body: str | None
    url: str | None = None


# Fetches the page described by the parameters from a host. Returns None if the page does not exist.
FetchFn = Callable[[str, dict[str, str]], Response | None]


class PageSource(Protocol):
    """Resolves page requests to responses.

    ``read_ahead`` is the number of pages a scan requests initially, and the number of additional pages
    for each page found to exist. At 1, a scan requests at most twice as many pages as it needs.
    """

    read_ahead: int

    def answer(self, requests: DataFrame, table: str) -> DataFrame:
        """Return at most one page per request, as a row of the raw ``table``."""


@dataclass(frozen=True)
class ReplaySource:
    """Serves pages from raw ``tables``, keyed by name, to replay a scan without calling the remote system."""

    tables: Mapping[str, DataFrame]
    read_ahead: int = 31

    def answer(self, requests: DataFrame, table: str) -> DataFrame:
        return join_unique_pages(
            self.tables[table], requests.select(PAGE_KEYS[table]), PAGE_KEYS[table]
        )


@dataclass(frozen=True)
class LiveSource:
    """Fetches pages by calling ``fetch`` on the executors.

    Hosts are queried in parallel. Each host gets at most ``connections`` queues, whose requests run
    sequentially, ``pause`` seconds apart; both default to the table's entry in ``DEFAULT_RATE_LIMITS``. A fetch
    that raises or returns a transient status is tried up to ``attempts`` times with exponential ``backoff``.
    It is then recorded as a failed page, without affecting other requests.

    URLs are redacted from error messages, query values from URLs, and ``secrets`` from both. To avoid corrupting
    data, a secret is redacted from a body only if it is a standalone token and is neither short nor all digits.
    """

    fetch: FetchFn
    pause: float | None = None
    connections: int | None = None
    read_ahead: int = 1
    attempts: int = 3
    backoff: float = 1.0
    secrets: Sequence[str] = field(default=(), repr=False)
    clock: Callable[[], datetime] = datetime.now

    def answer(self, requests: DataFrame, table: str) -> DataFrame:
        keys = PAGE_KEYS[table]
        defaults = DEFAULT_RATE_LIMITS[table]
        rate_limit = RateLimit(
            self.connections or defaults.connections,
            defaults.pause if self.pause is None else self.pause,
        )
        queue_id = F.pmod(F.xxhash64(*keys), F.lit(rate_limit.connections))
        # Sorting by turn interleaves hosts within a task, so one is queried during another's rate limit delay.
        queued = requests.repartition(
            get_task_slots(requests.sparkSession), "host", queue_id
        ).sortWithinPartitions("turn", *keys)
        response_schema = StructType.fromDDL(RESPONSE_SCHEMA)
        fetch_partition = partial(
            self._work_queue,
            pause=rate_limit.pause,
            answer_schema=to_arrow_schema(response_schema),
        )
        return queued.mapInArrow(
            fetch_partition,
            StructType(
                [*requests.drop(*_REQUEST_ONLY_COLUMNS).schema, *response_schema]
            ),
        )

    def _work_queue(
        self, batches: Iterable[pa.RecordBatch], pause: float, answer_schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        ready_at: dict[str, float] = {}
        for batch in batches:
            for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                requests, responses = batch.slice(start, _RESPONSES_PER_BATCH), []
                for host, params in zip(
                    requests["host"].to_pylist(), requests["params"].to_pylist()
                ):
                    time.sleep(max(ready_at.get(host, 0) - time.monotonic(), 0))
                    responses.append(self._insist(host, dict(params), pause))
                    ready_at[host] = time.monotonic() + pause
                matched = requests.drop_columns(_REQUEST_ONLY_COLUMNS).filter(
                    [response is not None for response in responses]
                )
                pages = pa.RecordBatch.from_pylist(
                    list(filter(None, responses)), answer_schema
                )
                yield pa.record_batch(
                    matched.columns + pages.columns,
                    matched.column_names + pages.column_names,
                )

    def _insist(self, host: str, params: dict[str, str], pause: float) -> dict | None:
        response = self._ask(host, params)
        for retry in range(self.attempts - 1):
            if (
                response is None
                or "fetch_error" not in response
                and response["http_status"] not in _TRANSIENT_STATUSES
            ):
                break
            time.sleep(max(pause, self.backoff * 2**retry))
            response = self._ask(host, params)
        return response

    def _ask(self, host: str, params: dict[str, str]) -> dict | None:
        try:
            response = self.fetch(host, params)
        except Exception as error:
            message = _URL_PATTERN.sub("<address>", f"{type(error).__name__}: {error}")
            return {"fetched_at": self.clock(), "fetch_error": self._redact(message)}
        if response is None:
            return None
        return {
            "fetched_at": self.clock(),
            "http_status": response.status,
            "final_url": response.url and self._redact(_redact_url(response.url)),
            "body": response.body and self._redact_body(response.body),
        }

    def _redact(self, text: str) -> str:
        for secret in filter(None, self.secrets):
            text = text.replace(secret, "***")
        return text

    def _redact_body(self, body: str) -> str:
        for secret in self.secrets:
            if (
                len(secret) >= _MIN_BODY_SECRET_LENGTH
                and not secret.isdigit()
                and secret in body
            ):
                body = re.sub(rf"(?<![^\W_]){re.escape(secret)}(?![^\W_])", "***", body)
        return body


def _redact_url(url: str) -> str:
    """Redact a URL's credentials and parameter values, keeping the word "login" so login redirects can be detected."""
    stripped_url = _URL_CREDENTIALS_PATTERN.sub("", url)
    return _URL_PARAM_VALUE_PATTERN.sub(
        lambda match: "login" if "login" in match[0].lower() else "***", stripped_url
    )
