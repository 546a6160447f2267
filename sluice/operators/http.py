"""HTTP requests from Spark tasks: bounded concurrency, fixed-delay retries.

Requests are rows; each task sends its rows through a small thread pool and
returns one outcome row per request with the input columns carried along, so
the answers can be joined, flattened and landed like any other data.  Task
retries and repeated actions resend requests (at-least-once delivery), so land
the outcomes before reusing them.  Credentials go in ``headers`` or ``auth``,
never in a column.
"""

from __future__ import annotations

import base64
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame

# transport(method, url, body, headers, timeout) -> (status, text)
Transport = Callable[[str, str, "str | None", dict, float], tuple[int, str]]

OUTCOME_SCHEMA = "status INT, body STRING, attempts INT, error STRING"


def urllib_transport(method: str, url: str, body: str | None, headers: dict, timeout: float) -> tuple[int, str]:
    data = body.encode("utf-8") if body is not None else None
    request = urllib.request.Request(url, data=data, method=method, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class RetryPolicy:
    attempts: int = 3
    delay: float = 1.0
    timeout: float = 10.0
    retry_statuses: tuple[int, ...] = (429, 500, 502, 503, 504)

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("attempts must be at least 1")
        if self.delay < 0:
            raise ValueError("delay must not be negative")


@dataclass(frozen=True)
class HttpClient:
    method: str = "GET"
    policy: RetryPolicy = field(default_factory=RetryPolicy)
    headers: tuple[tuple[str, str], ...] = ()
    auth: tuple[str, str] | None = None
    concurrency: int = 4
    transport: Transport = urllib_transport

    def __post_init__(self):
        if self.method not in ("GET", "POST"):
            raise ValueError("method must be GET or POST")

    def _headers(self) -> dict:
        headers = dict(self.headers)
        if self.auth:
            token = base64.b64encode(f"{self.auth[0]}:{self.auth[1]}".encode()).decode()
            headers["Authorization"] = f"Basic {token}"
        if self.method == "POST":
            headers.setdefault("Content-Type", "application/json")
        return headers

    def send(self, url: str, body: str | None = None) -> tuple[int | None, str | None, int, str | None]:
        """One request with retries: ``(status, body, attempts used, last error)``."""
        headers = self._headers()
        status, text, error = None, None, None
        for attempt in range(1, self.policy.attempts + 1):
            try:
                status, text = self.transport(self.method, url, body, headers, self.policy.timeout)
                error = None if 200 <= status < 300 else f"HTTP {status}"
                if status not in self.policy.retry_statuses:
                    return status, text, attempt, error
            except Exception as exc:  # network errors are outcomes, not task failures
                status, text, error = None, None, f"{type(exc).__name__}: {exc}"
            if attempt < self.policy.attempts and self.policy.delay:
                time.sleep(self.policy.delay)
        return status, text, self.policy.attempts, error


ANSWERS_HELD = 32


def fetch_with_retry(requests: DataFrame, client: HttpClient, url: str = "url", body: str | None = None) -> DataFrame:
    """Send the request of every row and append ``status, body, attempts, error``.

    The input columns travel with the outcome.  Requests are dealt over as many
    tasks as the session runs at once (a given number, since adaptive execution
    would merge such small rows into one task); at most ``tasks x concurrency``
    are in flight, and a task holds at most ``ANSWERS_HELD`` answers.
    """
    out_schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in requests.schema.fields)}, " \
                 f"{OUTCOME_SCHEMA.replace('body STRING', 'response STRING')}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=max(1, client.concurrency)) as pool:
            for batch in (b.iloc[i:i + ANSWERS_HELD] for b in batches for i in range(0, len(b), ANSWERS_HELD)):
                bodies = batch[body] if body else [None] * len(batch)
                results = list(pool.map(lambda args: client.send(*args), zip(batch[url], bodies)))
                out = batch.copy()
                out["status"] = pd.array([r[0] for r in results], dtype="Int32")
                out["response"] = [r[1] for r in results]
                out["attempts"] = pd.array([r[2] for r in results], dtype="Int32")
                out["error"] = [r[3] for r in results]
                yield out

    tasks = requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(tasks).mapInPandas(run, out_schema)


def http_lookup(df: DataFrame, url: Column, client: HttpClient) -> DataFrame:
    """Look up every row's request and attach the answer to the row.

    ``url`` builds each row's request (see
    :func:`sluice.functions.keys.request_url`); the row keeps all its columns
    and gains ``status, response, attempts, error``.  Each distinct request
    is sent once and its answer joined back to all rows that ask it, so a key
    that repeats across many rows costs one request, not one per row.  The
    answers are one row per request, so Spark broadcasts them when they are
    small and otherwise splits a hot request's rows over several join tasks.
    """
    rows = df.withColumn("url", url)
    answers = fetch_with_retry(rows.select("url").distinct(), client).withColumnRenamed("url", "_asked")
    joined = rows.join(answers, rows["url"].eqNullSafe(answers["_asked"]), "left")
    return joined.select(*[rows[c] for c in rows.columns], "status", "response", "attempts", "error")
