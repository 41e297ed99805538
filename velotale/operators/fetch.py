"""Bulk fetch of one payload per key from a web service, with the two-attempt authentication rule.

The service is reached through a transport supplied by the caller:
``transport_factory()`` is called once per task on the executor and returns
an object with

* ``get(key, credentials) -> (status, body)``: one HTTP call;
* ``credentials() -> object``: the credentials to use now;
* ``refresh() -> object | None``: new credentials after an authentication
  failure, or None when they cannot be renewed.  Many tasks may call it at
  once, so it must hand out the current credentials from a store the caller
  owns rather than renew a refresh token itself (a renewal replaces the
  token every other task holds).

A key is fetched at most twice: the second attempt happens only after a 401
whose body does not name a missing permission, and only when ``refresh``
returned new credentials, which the retry then uses.  Any other outcome
ends after one attempt.  Keys are de-duplicated and spread over tasks by
hash; each task throttles itself to its share of a global request rate.
Failures are rows, never failed tasks.  As with model calls, callers write
the result once (fetches are side effects) and read it back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotale.operators.enrich import Throttle

FETCH_SCHEMA = "key long, http_status int, body string, error string, attempts int, fetched_at timestamp_ntz"

# Lower-cased markers of a permission problem that a new token cannot fix.
NO_RETRY_MARKERS: tuple[str, ...] = ("activity:read_permission", "missing")


class Transport(Protocol):
    def get(self, key: int, credentials: Any) -> tuple[int, str]: ...

    def credentials(self) -> Any: ...

    def refresh(self) -> Any: ...


def may_retry(status: int | None, body: str | None) -> bool:
    """A 401 whose body names no missing permission is worth one retry with new credentials."""
    if status != 401:
        return False
    text = (body or "").lower()
    return not any(m in text for m in NO_RETRY_MARKERS)


def fetch_partition(
    transport_factory: Callable[[], Transport], interval: float, stamp: dt.datetime
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The per-task function: one transport and one throttle for all keys of the task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        throttle = Throttle(interval)
        creds = transport.credentials()
        for pdf in batches:
            out = []
            for key in pdf["key"].tolist():
                status = body = error = None
                attempts = 0
                while attempts < 2:
                    attempts += 1
                    throttle.wait()
                    try:
                        status, body = transport.get(int(key), creds)
                        error = None if status == 200 else f"http_{status}"
                    except Exception as exc:  # a failed call is a value, never a failed task
                        status, body, error = None, None, type(exc).__name__
                        break
                    if attempts == 1 and may_retry(status, body):
                        fresh = transport.refresh()
                        if fresh is None:
                            error = "refresh_failed"
                            break
                        creds = fresh
                        continue
                    break
                out.append((int(key), status, body, error, attempts, stamp))
            yield pd.DataFrame(out, columns=["key", "http_status", "body", "error", "attempts", "fetched_at"])

    return run


def fetch_by_key(
    ids: DataFrame,
    key: str,
    transport_factory: Callable[[], Transport],
    partitions: int | None = None,
    requests_per_second: float | None = None,
    fetched_at: dt.datetime | None = None,
) -> DataFrame:
    """Fetch one payload per distinct non-null ``key`` of ``ids``.

    Result: key, http_status (null when the call raised), body, error
    (null for a 200, ``http_<status>``, ``refresh_failed`` or the exception
    name), attempts (1 or 2) and fetched_at (one stamp for the run).
    """
    spark = ids.sparkSession
    p = partitions or spark.sparkContext.defaultParallelism
    stamp = fetched_at or dt.datetime.now().replace(tzinfo=None)
    interval = p / requests_per_second if requests_per_second else 0.0
    keys = ids.select(F.col(key).cast("long").alias("key")).where(F.col("key").isNotNull()).distinct().repartition(p, "key")
    return keys.mapInPandas(fetch_partition(transport_factory, interval, stamp), FETCH_SCHEMA).withColumnRenamed("key", key)
