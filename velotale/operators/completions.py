"""The text-model call log: reply cache, pending requests, retries, costs and errors.

Each row of the log is one call.  A request (``request_key``) may be tried
several times; copies of a call share its ``call_id``.  Aggregations first
reduce copies per call, then work per request, model or kind, always with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotale.functions.text import is_blank, strip_ws

OK = "ok"


def distinct_calls(completions: DataFrame) -> DataFrame:
    """One row per call; rows equal in ``call_id`` are copies."""
    return completions.dropDuplicates(["call_id"])


def usable_reply(status: Column | None = None, content: Column | None = None) -> Column:
    """A successful call whose content holds a non-white-space character."""
    s = F.col("status") if status is None else status
    c = F.col("content") if content is None else content
    return (s == OK) & ~is_blank(c)


def model_key(model: Column | None = None) -> Column:
    """Model name with outer white space removed and lower-cased."""
    return F.lower(strip_ws(F.col("model") if model is None else model))


def completion_cache(completions: DataFrame) -> DataFrame:
    """The newest usable reply per request (ties to the larger call id), content stripped."""
    newest = (
        completions.where(usable_reply())
        .groupBy("request_key")
        .agg(
            F.max_by(
                F.struct("call_id", "kind", "model", "content", "requested_at"),
                F.struct("requested_at", "call_id"),
            ).alias("_c")
        )
    )
    return newest.select(
        "request_key",
        "_c.call_id",
        "_c.kind",
        "_c.model",
        strip_ws(F.col("_c.content")).alias("content"),
        "_c.requested_at",
    )


def pending_requests(completions: DataFrame) -> DataFrame:
    """Requests without a usable reply: attempts so far and the status of the newest call.

    An ``ok`` call with blank content reports status ``empty``.
    """
    status = F.when((F.col("status") == OK) & is_blank(F.col("content")), F.lit("empty")).otherwise(F.col("status"))
    per_key = completions.groupBy("request_key").agg(
        F.count_distinct("call_id").cast("int").alias("attempts"),
        F.max_by(F.struct(F.col("kind"), status.alias("s")), F.struct("requested_at", "call_id")).alias("_l"),
        F.max(usable_reply().cast("int")).alias("_usable"),
    )
    return per_key.where(F.col("_usable") == 0).select(
        "request_key", F.col("_l.kind").alias("kind"), "attempts", F.col("_l.s").alias("last_status")
    )


def retry_accounting(completions: DataFrame) -> DataFrame:
    """Attempts per request, the first attempt that succeeded and the total latency of distinct calls."""
    calls = distinct_calls(completions)
    return calls.groupBy("request_key").agg(
        F.count("*").cast("int").alias("attempts"),
        F.min(F.when(usable_reply(), F.col("attempt"))).alias("first_ok_attempt"),
        F.max(usable_reply()).alias("succeeded"),
        F.sum("latency_ms").cast("long").alias("total_latency_ms"),
    )


def completion_costs(completions: DataFrame) -> DataFrame:
    """Calls and token sums per stored model name, kind and UTC day."""
    from velotale.operators.common import utc_date

    calls = distinct_calls(completions)
    return calls.groupBy("model", "kind", utc_date(F.col("requested_at")).alias("day")).agg(
        F.count("*").alias("calls"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("long").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("long").alias("completion_tokens"),
    )


def completion_error_rates(completions: DataFrame) -> DataFrame:
    """Failure share per normalized model name and kind, with rate-limit and auth failures counted."""
    calls = distinct_calls(completions)
    return (
        calls.groupBy(model_key().alias("model_key"), "kind")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("status") != OK).alias("errors"),
            F.count_if(F.col("status") == "rate_limit_error").alias("rate_limited"),
            F.count_if(F.col("status") == "authentication_error").alias("auth_failed"),
        )
        .withColumn("error_rate", F.col("errors") / F.col("calls"))
    )


def completion_latency_quantiles(completions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 latency per kind, with the exact call count.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    task, so a kind holding most calls needs no more memory than any other;
    its rank error is at most ``calls / accuracy``.
    """
    calls = distinct_calls(completions).where(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return calls.groupBy("kind").agg(F.count("*").alias("calls"), q.alias("_q")).select(
        "kind",
        "calls",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def model_names(completions: DataFrame) -> DataFrame:
    """Spelling variants per normalized model name, with call counts and first and last use."""
    calls = distinct_calls(completions)
    return calls.groupBy(model_key().alias("model_key")).agg(
        F.count_distinct("model").cast("int").alias("variants"),
        F.count("*").alias("calls"),
        F.min("requested_at").alias("first_seen"),
        F.max("requested_at").alias("last_seen"),
    )
