"""Text-model enrichment: send each distinct request once, throttled, with failures as values.

The model is an external service reached through a client supplied by the
caller: ``client_factory()`` is called once per task on the executor and
must return an object with ``complete(model, messages, max_tokens,
temperature) -> str | None``.  Requests are de-duplicated by
``request_key`` and spread over ``partitions`` tasks by hash, so equal
requests meet in one task and are sent once.  Every task throttles itself
to its share of a global request rate.  A failed call becomes a row with an
error code and never stops the batch.

Model calls are paid side effects inside a lazy plan: a second action, or a
downstream operator that reads the result twice, would call again.  Callers
therefore write the result of :func:`complete_requests` to a table once and
read it back (see :func:`materialize`).  A task that is retried after a lost
executor repeats its calls, so calls are at-least-once; keep speculative
execution off for these jobs.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotale.functions.text import strip_ws

# Text given to a successful call that returned nothing.
NO_CONTENT = "No content generated"

# Error codes of failed calls.
ERROR_CODES: tuple[str, ...] = ("authentication_error", "rate_limit_error", "api_error", "general_error")

CALL_SCHEMA = (
    "request_key string, text string, error string, model_used string, attempts int, generated_at timestamp_ntz"
)

REQUEST_COLUMNS = ("request_key", "model", "messages", "max_tokens", "temperature")


class ModelClient(Protocol):
    def complete(self, model: str, messages: list[dict[str, str]], max_tokens: int, temperature: float) -> str | None: ...


class ModelError(Exception):
    """A failed model call; ``code`` is one of :data:`ERROR_CODES`."""

    code = "general_error"


class AuthenticationError(ModelError):
    code = "authentication_error"


class RateLimitError(ModelError):
    code = "rate_limit_error"


class APIError(ModelError):
    code = "api_error"


def classify_error(exc: BaseException) -> str:
    """Error code of a failed call, from the exception's code, status or class name."""
    code = getattr(exc, "code", None)
    if code in ERROR_CODES:
        return code
    status = getattr(exc, "status_code", None) or getattr(exc, "status", None)
    name = type(exc).__name__.lower()
    if "authentication" in name or status == 401:
        return "authentication_error"
    if "ratelimit" in name or status == 429:
        return "rate_limit_error"
    if "apierror" in name or (isinstance(status, int) and status >= 500):
        return "api_error"
    return "general_error"


def reply_text(content: str | None) -> str:
    """The stored text of a successful call: outer white space removed, a fixed notice when empty."""
    if content is None or content == "":
        return NO_CONTENT
    return content.strip()


class Throttle:
    """Keeps at least ``interval`` seconds between the starts of two calls of one task."""

    def __init__(self, interval: float):
        self.interval = max(0.0, interval)
        self._next = 0.0

    def wait(self) -> None:
        if self.interval <= 0:
            return
        now = time.monotonic()
        if now < self._next:
            time.sleep(self._next - now)
            now = self._next
        self._next = now + self.interval


def _messages(value: Any) -> list[dict[str, str]]:
    return [{"role": m["role"], "content": m["content"]} for m in value]


def call_partition(
    client_factory: Callable[[], ModelClient],
    interval: float,
    max_attempts: int,
    retry_on: tuple[str, ...],
    stamp: dt.datetime,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The per-task function: one client and one throttle for all requests of the task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        throttle = Throttle(interval)
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                text = error = None
                attempts = 0
                while True:
                    attempts += 1
                    throttle.wait()
                    try:
                        content = client.complete(row.model, _messages(row.messages), int(row.max_tokens), float(row.temperature))
                        text, error = reply_text(content), None
                        break
                    except Exception as exc:  # a failed call is a value, never a failed task
                        error = classify_error(exc)
                        text = f"Error: {error}"
                        if error not in retry_on or attempts >= max_attempts:
                            break
                out.append((row.request_key, text, error, row.model, attempts, None if error else stamp))
            yield pd.DataFrame(out, columns=["request_key", "text", "error", "model_used", "attempts", "generated_at"])

    return run


def complete_requests(
    requests: DataFrame,
    client_factory: Callable[[], ModelClient],
    partitions: int | None = None,
    requests_per_second: float | None = None,
    max_attempts: int = 1,
    retry_on: tuple[str, ...] = ("rate_limit_error",),
    generated_at: dt.datetime | None = None,
) -> DataFrame:
    """Send each distinct request of ``requests`` to the model once.

    ``requests`` has request_key, model, messages, max_tokens and
    temperature; rows with a null key are skipped.  The result has one row
    per distinct key: request_key, text (reply, or ``Error: <code>``), error
    (null on success), model_used, attempts and generated_at (one stamp for
    the whole run, null on failure).  With ``requests_per_second`` each of
    the ``partitions`` tasks gets an equal share of that rate.
    """
    spark = requests.sparkSession
    p = partitions or spark.sparkContext.defaultParallelism
    stamp = generated_at or dt.datetime.now().replace(tzinfo=None)
    interval = p / requests_per_second if requests_per_second else 0.0
    distinct = (
        requests.where(F.col("request_key").isNotNull())
        .select(*REQUEST_COLUMNS)
        .dropDuplicates(["request_key"])
        .repartition(p, "request_key")
    )
    return distinct.mapInPandas(call_partition(client_factory, interval, max_attempts, retry_on, stamp), CALL_SCHEMA)


def cached_replies(cache: DataFrame) -> DataFrame:
    """Rows of a reply cache (request_key, content, requested_at, model) in the shape of call results."""
    return cache.select(
        "request_key",
        strip_ws(F.col("content")).alias("text"),
        F.lit(None).cast("string").alias("error"),
        F.col("model").alias("model_used"),
        F.lit(0).alias("attempts"),
        F.col("requested_at").cast("timestamp_ntz").alias("generated_at"),
    )


def complete_with_cache(
    requests: DataFrame, cache: DataFrame | None, client_factory: Callable[[], ModelClient], **options: Any
) -> DataFrame:
    """Answer requests from the reply cache where possible and call the model for the rest.

    Only requests whose key has no cached reply reach the model
    (``left_anti``); cached answers carry ``attempts`` 0.
    """
    if cache is None:
        return complete_requests(requests, client_factory, **options)
    keys = requests.where(F.col("request_key").isNotNull())
    hits = cached_replies(cache.join(keys.select("request_key").distinct(), "request_key", "left_semi"))
    misses = keys.join(cache.select("request_key"), "request_key", "left_anti")
    return hits.unionByName(complete_requests(misses, client_factory, **options))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` (a shared folder) and read it back, so its calls are never repeated."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
